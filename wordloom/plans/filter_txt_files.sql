-- Stored files that count as corpus text.
SELECT lang_dir, rel_path, size_bytes FROM corpus_files WHERE rel_path LIKE '%.txt'
