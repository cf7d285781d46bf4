-- Top ten and total of the English lines.
WITH lines AS (
  SELECT line_id, book, 'en' AS lang_code, text FROM text_lines
  WHERE text IS NOT NULL AND lower(trim(lang)) = 'en'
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
),
ranked AS (
  SELECT lang_code, word, freq,
         row_number() OVER (PARTITION BY lang_code ORDER BY freq DESC, word) AS rank
  FROM counts
)
SELECT coalesce((SELECT list({'word': word, 'freq': freq} ORDER BY rank) FROM ranked WHERE rank <= 10), []) AS top_words,
       (SELECT CAST(count(*) AS BIGINT) FROM content) AS total_words
