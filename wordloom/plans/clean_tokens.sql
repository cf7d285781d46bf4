-- Every distinct non-empty piece with its cleaned word.
WITH pieces AS (
  SELECT line_id, unnest(regexp_split_to_array(text, '[ \r\n]')) AS token,
         CAST(generate_subscripts(regexp_split_to_array(text, '[ \r\n]'), 1) AS INTEGER) AS pos
  FROM text_lines WHERE text IS NOT NULL
)
SELECT DISTINCT token, regexp_replace(lower(replace(regexp_replace(token, '(\p{L})Σ($|[^\p{L}])', '\1ς\2', 'g'), 'İ', 'i̇')), '[\t\x0B\f0-9+\p{P}]', '', 'g') AS word FROM pieces WHERE token <> ''
