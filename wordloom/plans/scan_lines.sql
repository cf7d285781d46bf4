-- Every line with its normalised known language.
SELECT t.line_id, l.lang_code, t.text FROM text_lines t LEFT JOIN languages l ON l.lang_code = lower(trim(t.lang))
