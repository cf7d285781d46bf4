-- One row per piece of every line.
WITH pieces AS (
  SELECT line_id, unnest(regexp_split_to_array(text, '[ \r\n]')) AS token,
         CAST(generate_subscripts(regexp_split_to_array(text, '[ \r\n]'), 1) AS INTEGER) AS pos
  FROM text_lines WHERE text IS NOT NULL
)
SELECT line_id, pos, token FROM pieces
