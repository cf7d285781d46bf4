-- Lines of the in-run languages.
SELECT line_id, lower(trim(lang)) AS lang_code, text FROM text_lines
WHERE lower(trim(lang)) IN (SELECT lang_code FROM languages WHERE in_run)
