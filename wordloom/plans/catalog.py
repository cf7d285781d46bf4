"""Every ready-made batch job by name, for the command line and the tests."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wordloom.plans import analysis, books, corrections, documents, files, incremental, likeness, lines, mixed, periods

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    # lines table, per language
    "word_counts_by_language": lines.word_counts_by_language,
    "top_words_by_language": lines.top_words_by_language,
    "sort_by_frequency": lines.sort_by_frequency,
    "pack_top_words": lines.pack_top_words,
    "language_summary": lines.language_summary,
    "format_report": lines.format_report,
    "sink_frequencies": lines.sink_frequencies,
    "sink_report": lines.sink_report,
    # lines table, one language
    "word_counts": lines.word_counts,
    "total_words": lines.total_words,
    "top_words": lines.top_words,
    "corpus_summary": lines.corpus_summary,
    "remove_stopwords": lines.remove_stopwords,
    "remove_stopwords_by_language": lines.remove_stopwords_by_language,
    # pieces and tokens
    "split_text": lines.split_text,
    "explode_tokens": lines.explode_tokens,
    "lowercase_tokens": lines.lowercase_tokens,
    "clean_tokens": lines.clean_tokens,
    "filter_empty_tokens": lines.filter_empty_tokens,
    "scan_lines": lines.scan_lines,
    "filter_languages": lines.filter_languages,
    # per book
    "word_counts_by_book": lines.word_counts_by_book,
    "top_words_by_book": lines.top_words_by_book,
    "book_summaries": lines.book_summaries,
    "keywords_by_book": books.keywords_by_book,
    "stopword_candidates_by_language": books.stopword_candidates_by_language,
    "word_index": books.word_index,
    "word_counts_by_book_and_language_from_files": books.word_counts_by_book_and_language_from_files,
    "line_stats_by_book": analysis.line_stats_by_book,
    # stored files
    "scan_corpus": files.scan_corpus,
    "scan_text_file": files.scan_text_file,
    "scan_stopwords": files.scan_stopwords,
    "filter_txt_files": files.filter_txt_files,
    "union_texts": files.union_texts,
    "word_counts_by_file": files.word_counts_by_file,
    "word_counts_by_language_from_files": files.word_counts_by_language_from_files,
    "top_words_by_language_from_files": files.top_words_by_language_from_files,
    "language_report_from_files": files.language_report_from_files,
    "multilingual_summary_all_sources": files.multilingual_summary_all_sources,
    "incremental_frequencies_from_new_files": incremental.incremental_frequencies_from_new_files,
    "corpus_file_audit": analysis.corpus_file_audit,
    "corpus_size_by_language": analysis.corpus_size_by_language,
    # vocabulary statistics
    "vocabulary_size_by_language": analysis.vocabulary_size_by_language,
    "frequency_spectrum_by_language": analysis.frequency_spectrum_by_language,
    "word_length_distribution_by_language": analysis.word_length_distribution_by_language,
    "word_language_spread": analysis.word_language_spread,
    "zipf_exponent_by_language": analysis.zipf_exponent_by_language,
    "keyword_distinctiveness_by_language": analysis.keyword_distinctiveness_by_language,
    "stopword_removal_rate_by_language": analysis.stopword_removal_rate_by_language,
    # sketches
    "approx_vocabulary_size_by_language": analysis.approx_vocabulary_size_by_language,
    "approx_top_words_by_language": analysis.approx_top_words_by_language,
    "approx_word_frequency_quantiles_by_language": analysis.approx_word_frequency_quantiles_by_language,
    # stopword lists
    "dead_stopword_entries": analysis.dead_stopword_entries,
    "stopword_list_audit": analysis.stopword_list_audit,
    "stopword_overlap_between_languages": analysis.stopword_overlap_between_languages,
    "unused_stopwords_by_language": analysis.unused_stopwords_by_language,
    # books and words that are alike, vocabularies over time
    "stylistic_neighbours_by_book": likeness.stylistic_neighbours_by_book,
    "book_topics_by_language": likeness.book_topics_by_language,
    "spelling_variants_by_language": likeness.spelling_variants_by_language,
    "similar_words_by_language": likeness.similar_words_by_language,
    "vocabulary_size_by_period": periods.vocabulary_size_by_period,
    "frequencies_with_corrections": corrections.frequencies_with_corrections,
    # language identification
    "language_switches_in_lines": mixed.language_switches_in_lines,
    "detect_language_by_stopwords": analysis.detect_language_by_stopwords,
    "train_language_classifier": analysis.train_language_classifier,
    "predict_missing_languages": analysis.predict_missing_languages,
    # documents table
    "content_words": documents.content_words,
    "documents_word_counts_by_language": documents.documents_word_counts_by_language,
    "documents_top_words_by_language": documents.documents_top_words_by_language,
    "documents_language_summary": documents.documents_language_summary,
    "documents_phrases_by_language": documents.documents_phrases_by_language,
}
