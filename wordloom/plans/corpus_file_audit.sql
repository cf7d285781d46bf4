-- Per stored file: read or not, valid UTF-8, BOM, line-break kind and line count.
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
SELECT file_id, lang_dir, rel_path, rel_path LIKE '%.txt' AS is_read, valid_utf8,
       hex(content) LIKE 'EFBBBF%' AS has_bom,
       CASE WHEN (crlf > 0)::INT + (cr > 0)::INT + (lf > 0)::INT = 0 THEN 'none'
            WHEN (crlf > 0)::INT + (cr > 0)::INT + (lf > 0)::INT > 1 THEN 'mixed'
            WHEN crlf > 0 THEN 'crlf' WHEN cr > 0 THEN 'cr' ELSE 'lf' END AS line_break,
       CASE WHEN valid_utf8 THEN CAST(line_count AS BIGINT) END AS lines
FROM counted
