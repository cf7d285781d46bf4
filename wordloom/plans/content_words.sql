-- Content words of the documents table with positions.
WITH stop(lang, word) AS (
  SELECT * FROM (VALUES ('en','the'),('en','of'),('en','and'),('en','to'),('en','in'),('en','is'),
                        ('de','der'),('de','die'),('de','das'),('de','und'),('de','den'),('de','von'),
                        ('fr','le'),('fr','la'),('fr','les'),('fr','de'),('fr','des'),('fr','et'),
                        ('es','el'),('es','la'),('es','los'),('es','de'),('es','que'),('es','y'))
), dp AS (
  SELECT doc_id, lang, unnest(regexp_split_to_array(text, '[ \r\n]')) AS piece,
         CAST(generate_subscripts(regexp_split_to_array(text, '[ \r\n]'), 1) AS INTEGER) AS pos
  FROM documents WHERE text IS NOT NULL
), dw AS (
  SELECT doc_id, pos, lang, regexp_replace(lower(replace(regexp_replace(piece, '(\p{L})Σ($|[^\p{L}])', '\1ς\2', 'g'), 'İ', 'i̇')), '[\t\x0B\f0-9+\p{P}]', '', 'g') AS word FROM dp
), dc AS (
  SELECT * FROM dw WHERE word <> '' AND NOT EXISTS (SELECT 1 FROM stop s WHERE s.lang = dw.lang AND s.word = dw.word)
), dcounts AS (
  SELECT lang, word, count(*) AS freq FROM dc GROUP BY lang, word
)
SELECT doc_id, pos, lang, word FROM dc
