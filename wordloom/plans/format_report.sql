-- The two report lines of every in-run language.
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
),
ranked AS (
  SELECT lang_code, word, freq,
         row_number() OVER (PARTITION BY lang_code ORDER BY freq DESC, word) AS rank
  FROM counts
),
packed AS (
  SELECT lang_code,
         list({'word': word, 'freq': freq} ORDER BY rank) AS top_words
         FROM ranked WHERE rank <= 10 GROUP BY lang_code
), totals AS (
  SELECT lang_code, CAST(sum(freq) AS BIGINT) AS total_words FROM counts GROUP BY lang_code
)
SELECT l.lang_code,
       'top 10 words for language ' || l.lang_name || ': [' ||
         coalesce(array_to_string(list_transform(p.top_words, lambda x: x.word || '=' || CAST(x.freq AS VARCHAR)), ', '), '') || '] ' AS top_line,
       'total number of words: ' || CAST(coalesce(t.total_words, 0) AS VARCHAR) AS total_line
FROM languages l LEFT JOIN packed p USING (lang_code) LEFT JOIN totals t USING (lang_code)
WHERE l.in_run
