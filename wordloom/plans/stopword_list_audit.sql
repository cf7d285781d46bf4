-- Size, repeats, blanks and dead entries of each configured language's list.
WITH per_file AS (
  SELECT list_file, count(*) AS entries, count(DISTINCT entry) AS distinct_entries,
         count(*) FILTER (WHERE entry = '') AS blank,
         count(*) FILTER (WHERE entry = '' OR regexp_replace(lower(entry), '[ \t\n\x0B\f\r0-9+\p{P}]', '', 'g') <> entry) AS dead
  FROM stopword_entries GROUP BY list_file
)
SELECT l.lang_code, f.list_file IS NOT NULL AS has_list,
       coalesce(f.entries, 0) AS entries, coalesce(f.distinct_entries, 0) AS distinct_entries,
       coalesce(f.entries - f.distinct_entries, 0) AS repeated,
       coalesce(f.blank, 0) AS blank, coalesce(f.dead, 0) AS dead
FROM languages l LEFT JOIN per_file f ON f.list_file = l.stopword_file
