-- Each in-run language's list, distinct entries verbatim.
SELECT DISTINCT l.lang_code, s.entry AS word FROM languages l JOIN stopword_entries s ON s.list_file = l.stopword_file
WHERE l.in_run
