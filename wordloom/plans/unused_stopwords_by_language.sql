-- Live entries of each language's list that no word of its lines equals.
WITH lines AS (
  SELECT line_id, book, lower(trim(lang)) AS lang_code, text FROM text_lines
  WHERE text IS NOT NULL AND lower(trim(lang)) IN (SELECT lang_code FROM languages)
),
pieces AS (
  SELECT line_id, book, lang_code, unnest(regexp_split_to_array(text, '[ \r\n]')) AS piece,
         generate_subscripts(regexp_split_to_array(text, '[ \r\n]'), 1) AS pos
  FROM lines
),
words AS (
  SELECT line_id, book, lang_code, CAST(pos AS INTEGER) AS pos, regexp_replace(lower(replace(regexp_replace(piece, '(\p{L})Σ($|[^\p{L}])', '\1ς\2', 'g'), 'İ', 'i̇')), '[\t\x0B\f0-9+\p{P}]', '', 'g') AS word FROM pieces
),
live AS (SELECT DISTINCT lang_code, entry FROM stopword_entries WHERE entry <> '' AND regexp_replace(lower(entry), '[ \t\n\x0B\f\r0-9+\p{P}]', '', 'g') = entry)
SELECT lang_code, entry FROM live
WHERE NOT EXISTS (SELECT 1 FROM words w WHERE w.lang_code = live.lang_code AND w.word = live.entry)
