-- Lines of the first stored text file in (lang_dir, rel_path) order.
WITH one AS (
  SELECT content FROM corpus_files WHERE rel_path LIKE '%.txt' ORDER BY lang_dir, rel_path LIMIT 1
), parts AS (
  SELECT regexp_split_to_array(regexp_replace(decode(content), '^\x{FEFF}', ''), '\r\n|\r|\n') AS p FROM one
), trimmed AS (
  SELECT CASE WHEN p[len(p)] = '' THEN p[1:len(p) - 1] ELSE p END AS lines FROM parts
)
SELECT CAST(generate_subscripts(lines, 1) AS BIGINT) AS line_no, unnest(lines) AS text FROM trimmed
