-- Ten most frequent content words per known language of text_lines.
WITH lines AS (
  SELECT lower(trim(lang)) AS lang_code, text FROM text_lines
  WHERE text IS NOT NULL AND lower(trim(lang)) IN (SELECT lang_code FROM languages)
), pieces AS (
  SELECT lang_code, unnest(regexp_split_to_array(text, '[ \r\n]')) AS piece FROM lines
), words AS (
  SELECT lang_code,
         regexp_replace(lower(replace(regexp_replace(piece, '(\p{L})Σ($|[^\p{L}])', '\1ς\2', 'g'), 'İ', 'i̇')),
                        '[\t\x0B\f0-9+\p{P}]', '', 'g') AS word
  FROM pieces
), counts AS (
  SELECT lang_code, word, count(*) AS freq FROM words w
  WHERE word <> ''
    AND NOT EXISTS (SELECT 1 FROM stopword_entries s WHERE s.lang_code = w.lang_code AND s.entry = w.word)
  GROUP BY lang_code, word
)
SELECT lang_code,
       CAST(row_number() OVER (PARTITION BY lang_code ORDER BY freq DESC, word) AS BIGINT) AS rank,
       word, freq
FROM counts
QUALIFY rank <= 10
