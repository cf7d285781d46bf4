-- Stopword entry rows that can never equal a cleaned word.
SELECT entry_id, lang_code, entry FROM stopword_entries WHERE entry = '' OR regexp_replace(lower(entry), '[ \t\n\x0B\f\r0-9+\p{P}]', '', 'g') <> entry
