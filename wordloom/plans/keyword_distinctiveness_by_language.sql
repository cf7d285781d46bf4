-- Ten words most over-represented in each language against the others (log-odds z-scores).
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
wt AS (SELECT word, sum(freq) AS yw FROM counts GROUP BY word),
gt AS (SELECT lang_code, sum(freq) AS ni FROM counts GROUP BY lang_code),
n AS (SELECT sum(freq) AS n FROM counts),
scored AS (
  SELECT c.lang_code, c.word, c.freq,
         (ln((c.freq + wt.yw) / (gt.ni + n.n - c.freq - wt.yw))
          - ln((wt.yw - c.freq + wt.yw) / ((n.n - gt.ni) + n.n - (wt.yw - c.freq) - wt.yw)))
         / sqrt(1.0 / (c.freq + wt.yw) + 1.0 / (wt.yw - c.freq + wt.yw)) AS z
  FROM counts c JOIN wt USING (word) JOIN gt USING (lang_code), n
)
SELECT lang_code, CAST(row_number() OVER (PARTITION BY lang_code ORDER BY z DESC, word) AS BIGINT) AS rank, word, freq, z
FROM scored QUALIFY rank <= 10
