-- Shared and unshared distinct entries of every pair of languages' lists.
WITH d AS (SELECT DISTINCT lang_code, entry FROM stopword_entries),
sizes AS (SELECT lang_code, count(*) AS n FROM d GROUP BY lang_code),
pairs AS (SELECT a.lang_code AS lang_a, b.lang_code AS lang_b, a.n AS na, b.n AS nb FROM sizes a, sizes b WHERE a.lang_code < b.lang_code),
shared AS (SELECT a.lang_code AS lang_a, b.lang_code AS lang_b, count(*) AS shared
           FROM d a JOIN d b ON a.entry = b.entry AND a.lang_code < b.lang_code GROUP BY 1, 2)
SELECT p.lang_a, p.lang_b, coalesce(s.shared, 0) AS shared, p.na - coalesce(s.shared, 0) AS only_a,
       p.nb - coalesce(s.shared, 0) AS only_b
FROM pairs p LEFT JOIN shared s USING (lang_a, lang_b)
