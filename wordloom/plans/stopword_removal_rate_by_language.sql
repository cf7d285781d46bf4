-- Words before and after stopword removal per language.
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
marked AS (
  SELECT lang_code, word,
         EXISTS (SELECT 1 FROM stopword_entries s WHERE s.lang_code = w.lang_code AND s.entry = w.word) AS is_stop
  FROM words w WHERE word <> ''
)
SELECT lang_code, count(*) AS words, count(*) FILTER (WHERE NOT is_stop) AS content_words,
       count(*) FILTER (WHERE is_stop) AS removed, count(*) FILTER (WHERE is_stop) / count(*) AS removed_share
FROM marked GROUP BY lang_code
