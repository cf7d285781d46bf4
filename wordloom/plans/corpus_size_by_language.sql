-- Per directory: read files, their bytes, lines and files that are not valid UTF-8.
WITH bytes AS (
  SELECT file_id, lang_dir, rel_path, content, size_bytes,
         regexp_extract_all(hex(content), '..') AS b
  FROM corpus_files
), breaks AS (
  SELECT *, len(b) AS n,
         len(list_filter(range(1, len(b) + 1), lambda i: b[i] = '0D' AND i < len(b) AND b[i + 1] = '0A')) AS crlf,
         len(list_filter(range(1, len(b) + 1), lambda i: b[i] = '0D' AND (i = len(b) OR b[i + 1] <> '0A'))) AS cr,
         len(list_filter(range(1, len(b) + 1), lambda i: b[i] = '0A' AND (i = 1 OR b[i - 1] <> '0D'))) AS lf
  FROM bytes
), counted AS (
  SELECT *, CASE WHEN n = 0 THEN 0
                 ELSE crlf + cr + lf + CASE WHEN b[n] IN ('0A', '0D') THEN 0 ELSE 1 END END AS line_count,
         try(decode(content)) IS NOT NULL AS valid_utf8
  FROM breaks
)
SELECT lang_dir,
       count(*) FILTER (WHERE rel_path LIKE '%.txt') AS files,
       CAST(coalesce(sum(size_bytes) FILTER (WHERE rel_path LIKE '%.txt'), 0) AS BIGINT) AS bytes,
       CAST(coalesce(sum(line_count) FILTER (WHERE rel_path LIKE '%.txt'), 0) AS BIGINT) AS lines,
       count(*) FILTER (WHERE rel_path LIKE '%.txt' AND NOT valid_utf8) AS invalid_files
FROM counted GROUP BY lang_dir
