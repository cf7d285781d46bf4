-- Total, distinct, hapax words and type-token ratio per language.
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
content AS (
  SELECT * FROM words w
  WHERE word <> ''
    AND NOT EXISTS (SELECT 1 FROM stopword_entries s WHERE s.lang_code = w.lang_code AND s.entry = w.word)
),
counts AS (
  SELECT lang_code, word, count(*) AS freq FROM content GROUP BY lang_code, word
)
SELECT lang_code, CAST(sum(freq) AS BIGINT) AS total_words, count(*) AS distinct_words,
       count(*) FILTER (WHERE freq = 1) AS hapax_words, count(*) / sum(freq) AS type_token_ratio
FROM counts GROUP BY lang_code
