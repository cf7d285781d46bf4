-- Stopword-hit language guess for lines without a usable language.
WITH open_lines AS (
  SELECT line_id, text FROM text_lines
  WHERE text IS NOT NULL AND (lang IS NULL OR lower(trim(lang)) NOT IN (SELECT lang_code FROM languages))
), p AS (
  SELECT line_id, unnest(regexp_split_to_array(text, '[ \r\n]')) AS piece FROM open_lines
), w AS (SELECT line_id, regexp_replace(lower(replace(regexp_replace(piece, '(\p{L})Σ($|[^\p{L}])', '\1ς\2', 'g'), 'İ', 'i̇')), '[\t\x0B\f0-9+\p{P}]', '', 'g') AS word FROM p),
stop AS (SELECT DISTINCT lang_code, entry FROM stopword_entries),
hits AS (
  SELECT w.line_id, s.lang_code, count(*) AS hits FROM w JOIN stop s ON s.entry = w.word
  WHERE w.word <> '' GROUP BY w.line_id, s.lang_code
), best AS (
  SELECT line_id, max(hits) AS top, count(*) FILTER (WHERE 1 = 1) AS n FROM hits GROUP BY line_id
), winners AS (
  SELECT h.line_id, h.lang_code, h.hits FROM hits h JOIN best b ON b.line_id = h.line_id AND h.hits = b.top
), picked AS (
  SELECT line_id, CASE WHEN count(*) = 1 THEN min(lang_code) END AS detected_lang, max(hits) AS hits
  FROM winners GROUP BY line_id
)
SELECT o.line_id, p.detected_lang, CAST(coalesce(p.hits, 0) AS BIGINT) AS hits
FROM open_lines o LEFT JOIN picked p USING (line_id)
