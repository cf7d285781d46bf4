-- Lines, empty lines, words and content words per book.
WITH tl AS (
  SELECT line_id, book, text, l.lang_code FROM text_lines t LEFT JOIN languages l ON l.lang_code = lower(trim(t.lang))
), p AS (
  SELECT line_id, book, lang_code, unnest(regexp_split_to_array(text, '[ \r\n]')) AS piece FROM tl WHERE text IS NOT NULL
), w AS (
  SELECT line_id, book, lang_code, regexp_replace(lower(replace(regexp_replace(piece, '(\p{L})Σ($|[^\p{L}])', '\1ς\2', 'g'), 'İ', 'i̇')), '[\t\x0B\f0-9+\p{P}]', '', 'g') AS word FROM p
), ww AS (SELECT * FROM w WHERE word <> ''),
per_line AS (SELECT line_id, count(*) AS n FROM ww GROUP BY line_id),
listed AS (SELECT DISTINCT lang_code FROM stopword_entries),
wb AS (
  SELECT book, count(*) AS words,
         count(*) FILTER (WHERE lang_code IN (SELECT lang_code FROM listed)
                          AND NOT EXISTS (SELECT 1 FROM stopword_entries s WHERE s.lang_code = ww.lang_code AND s.entry = ww.word))
           AS content_words
  FROM ww GROUP BY book
), lb AS (
  SELECT book, count(*) AS lines, count(*) FILTER (WHERE coalesce(n, 0) = 0) AS empty_lines
  FROM tl LEFT JOIN per_line USING (line_id) GROUP BY book
)
SELECT lb.book, lb.lines, lb.empty_lines, CAST(coalesce(wb.words, 0) AS BIGINT) AS words,
       CAST(coalesce(wb.content_words, 0) AS BIGINT) AS content_words
FROM lb LEFT JOIN wb USING (book)
