-- Pieces of every line with text.
SELECT line_id, regexp_split_to_array(text, '[ \r\n]') AS pieces FROM text_lines WHERE text IS NOT NULL
