-- Top ten and total of every book.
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
), bc AS (SELECT book, word, count(*) AS freq FROM content GROUP BY book, word),
br AS (SELECT *, row_number() OVER (PARTITION BY book ORDER BY freq DESC, word) AS rank FROM bc),
bp AS (SELECT book, list({'word': word, 'freq': freq} ORDER BY rank) AS top_words FROM br WHERE rank <= 10 GROUP BY book),
bt AS (SELECT book, CAST(sum(freq) AS BIGINT) AS total_words FROM bc GROUP BY book)
SELECT b.book, coalesce(bp.top_words, []) AS top_words, coalesce(bt.total_words, 0) AS total_words
FROM (SELECT DISTINCT book FROM text_lines) b LEFT JOIN bp USING (book) LEFT JOIN bt USING (book)
