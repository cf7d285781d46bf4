-- Lines of the in-run languages' book files.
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
)
SELECT lang_dir, rel_path, line_no, text FROM file_lines
