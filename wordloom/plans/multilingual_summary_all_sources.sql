-- Top ten and total per in-run language over its book files and its lines together.
WITH req AS (
  SELECT lang_code, corpus_dir FROM languages WHERE in_run
), txt AS (
  SELECT r.lang_code, f.lang_dir, f.rel_path,
         regexp_split_to_array(regexp_replace(decode(f.content), '^\x{FEFF}', ''), '\r\n|\r|\n') AS parts
  FROM corpus_files f JOIN req r ON r.corpus_dir = f.lang_dir
  WHERE f.rel_path LIKE '%.txt'
), trimmed AS (
  SELECT lang_code, lang_dir, rel_path,
         CASE WHEN parts[len(parts)] = '' THEN parts[1:len(parts) - 1] ELSE parts END AS lines
  FROM txt
), file_lines AS (
  SELECT lang_code, lang_dir, rel_path, unnest(lines) AS text,
         CAST(generate_subscripts(lines, 1) AS BIGINT) AS line_no
  FROM trimmed
),
all_lines AS (
  SELECT lang_code, text FROM file_lines
  UNION ALL
  SELECT lower(trim(lang)), text FROM text_lines
  WHERE text IS NOT NULL AND lower(trim(lang)) IN (SELECT lang_code FROM languages)
), ap AS (
  SELECT lang_code, unnest(regexp_split_to_array(text, '[ \r\n]')) AS piece FROM all_lines
), aw AS (
  SELECT lang_code, regexp_replace(lower(replace(regexp_replace(piece, '(\p{L})Σ($|[^\p{L}])', '\1ς\2', 'g'), 'İ', 'i̇')), '[\t\x0B\f0-9+\p{P}]', '', 'g') AS word FROM ap
), ac AS (
  SELECT lang_code, word, count(*) AS freq FROM aw
  WHERE word <> '' AND NOT EXISTS (SELECT 1 FROM stopword_entries s WHERE s.lang_code = aw.lang_code AND s.entry = aw.word)
  GROUP BY lang_code, word
),
r AS (SELECT *, row_number() OVER (PARTITION BY lang_code ORDER BY freq DESC, word) AS rank FROM ac),
p AS (SELECT lang_code, list({'word': word, 'freq': freq} ORDER BY rank) AS top_words FROM r WHERE rank <= 10 GROUP BY lang_code),
t AS (SELECT lang_code, CAST(sum(freq) AS BIGINT) AS total_words FROM ac GROUP BY lang_code)
SELECT l.lang_code, coalesce(p.top_words, []) AS top_words, coalesce(t.total_words, 0) AS total_words
FROM languages l LEFT JOIN p USING (lang_code) LEFT JOIN t USING (lang_code) WHERE l.in_run
