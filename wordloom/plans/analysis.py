"""Corpus analysis jobs: vocabulary statistics, sketches, stopword and file
audits, and language identification.  Each is a function ``(spark, root)``
returning a DataFrame over the tables in folder ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.functions.text import is_live_entry, words_array
from wordloom.operators import audit, language_id, sketches, stats, tokens
from wordloom.plans import lines as lines_jobs
from wordloom.sources import lines as src_lines
from wordloom.sources import stopwords as src_stop
from wordloom.sources import tables

LANG = ("lang_code",)


# ---------------------------------------------------------------- vocabulary


def vocabulary_size_by_language(spark: SparkSession, root: str) -> DataFrame:
    """Per language: total_words, distinct_words, hapax_words and
    type_token_ratio of its content words."""
    counts = lines_jobs.language_counts(spark, root)
    return stats.vocabulary_size(counts, LANG).select(
        "lang_code", "total_words", "distinct_words", "hapax_words", "type_token_ratio"
    )


def frequency_spectrum_by_language(spark: SparkSession, root: str) -> DataFrame:
    """Per language and frequency value: how many words occur that often."""
    return stats.frequency_spectrum(lines_jobs.language_counts(spark, root), LANG).select(
        "lang_code", "freq", "words"
    )


def word_length_distribution_by_language(spark: SparkSession, root: str) -> DataFrame:
    """Per language and word length: occurrences and distinct words."""
    return stats.word_length_distribution(lines_jobs.language_counts(spark, root), LANG).select(
        "lang_code", "length", "occurrences", "distinct_words"
    )


def word_language_spread(spark: SparkSession, root: str) -> DataFrame:
    """Content words found in at least two languages."""
    return stats.word_spread(lines_jobs.language_counts(spark, root)).select("word", "languages", "freq")


def keyword_distinctiveness_by_language(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` content words most characteristic of each language against
    the other languages (log-odds z-scores)."""
    return stats.distinctive_words(lines_jobs.language_counts(spark, root), k)


def zipf_exponent_by_language(spark: SparkSession, root: str) -> DataFrame:
    """Maximum-likelihood Zipf exponent of each language's ranking."""
    return stats.zipf_exponent(lines_jobs.language_counts(spark, root), LANG)


def stopword_removal_rate_by_language(spark: SparkSession, root: str) -> DataFrame:
    """Per language: words before and after stopword removal."""
    lines, langs, entries = tables.text_lines(spark, root), tables.languages(spark, root), tables.stopword_entries(spark, root)
    known = src_lines.known_language_lines(lines, langs)
    words = tokens.explode_words(known, ["lang_code"], with_pos=False)
    stop = src_stop.lists_by_code(entries).withColumn("_stop", F.lit(True))
    marked = words.join(stop, ["lang_code", "word"], "left")
    out = marked.groupBy("lang_code").agg(
        F.count(F.lit(1)).alias("words"),
        F.count(F.when(F.col("_stop").isNull(), True)).alias("content_words"),
    )
    return out.select(
        "lang_code",
        "words",
        "content_words",
        (F.col("words") - F.col("content_words")).alias("removed"),
        ((F.col("words") - F.col("content_words")) / F.col("words")).alias("removed_share"),
    )


def line_stats_by_book(spark: SparkSession, root: str) -> DataFrame:
    """Per book: lines, empty_lines (null text or no words), words (any
    language) and content_words (words of lines whose language has a list,
    minus that list's entries)."""
    lines, langs, entries = tables.text_lines(spark, root), tables.languages(spark, root), tables.stopword_entries(spark, root)
    tagged = src_lines.with_language(lines.select("book", "lang", "text"), langs)
    # A line without words gives one row without a word, so one pass counts both.
    words = tagged.select("book", "lang_code", F.posexplode_outer(words_array("text")).alias("_pos", "word"))
    lists = src_stop.lists_by_code(entries)
    words = words.join(lists.select("lang_code", F.lit(True).alias("_listed")).distinct(), "lang_code", "left")
    words = words.join(lists.withColumn("_stop", F.lit(True)), ["lang_code", "word"], "left")
    return words.groupBy("book").agg(
        F.count_if(F.coalesce("_pos", F.lit(0)) == 0).alias("lines"),
        F.count_if(F.col("word").isNull()).alias("empty_lines"),
        F.count("word").alias("words"),
        F.count_if(F.col("word").isNotNull() & F.col("_listed").isNotNull() & F.col("_stop").isNull()).alias("content_words"),
    )


# ------------------------------------------------------------------ sketches


def approx_vocabulary_size_by_language(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct content words per language (HyperLogLog++)."""
    return sketches.approx_distinct_words(lines_jobs.content_words(spark, root), LANG)


def approx_top_words_by_language(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Estimated top ``k`` content words per language (Misra-Gries)."""
    return sketches.approx_top_words(lines_jobs.content_words(spark, root), k, LANG)


def approx_word_frequency_quantiles_by_language(spark: SparkSession, root: str) -> DataFrame:
    """Approximate q50, q90 and q99 of each language's per-word counts."""
    return sketches.approx_count_quantiles(lines_jobs.language_counts(spark, root))


# ------------------------------------------------------------------- audits


def dead_stopword_entries(spark: SparkSession, root: str) -> DataFrame:
    """Stopword entry rows that can never match a cleaned word."""
    return audit.dead_entries(tables.stopword_entries(spark, root))


def stopword_list_audit(spark: SparkSession, root: str) -> DataFrame:
    """Size, repeats, blanks and dead entries of every language's list."""
    return audit.stopword_list_audit(tables.stopword_entries(spark, root), tables.languages(spark, root))


def stopword_overlap_between_languages(spark: SparkSession, root: str) -> DataFrame:
    """Entries shared by, and unique to, every pair of languages' lists."""
    return audit.stopword_overlap(tables.stopword_entries(spark, root))


def unused_stopwords_by_language(spark: SparkSession, root: str) -> DataFrame:
    """Live entries of each language's list that no word of its lines
    equals.  Words are first reduced to those equal to some entry (a
    broadcast semi-join), so only hits are aggregated."""
    lines, langs, entries = tables.text_lines(spark, root), tables.languages(spark, root), tables.stopword_entries(spark, root)
    live = (
        entries.where(is_live_entry("entry"))
        .select("lang_code", F.col("entry").alias("word"))
        .distinct()
    )
    known = src_lines.known_language_lines(lines, langs)
    words = tokens.explode_words(known, ["lang_code"], with_pos=False)
    hits = words.join(live, ["lang_code", "word"], "left_semi").distinct()
    return live.join(hits, ["lang_code", "word"], "left_anti").select(
        "lang_code", F.col("word").alias("entry")
    )


def corpus_file_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per stored file: read or not, valid UTF-8, BOM, line breaks, lines."""
    return audit.file_audit(tables.corpus_files(spark, root))


def corpus_size_by_language(spark: SparkSession, root: str) -> DataFrame:
    """Per directory: read files, bytes, lines and invalid files."""
    return audit.corpus_size(tables.corpus_files(spark, root))


# ---------------------------------------------------- language identification


def detect_language_by_stopwords(spark: SparkSession, root: str) -> DataFrame:
    """Lines with text but no usable language, guessed from stopword hits."""
    lines, langs, entries = tables.text_lines(spark, root), tables.languages(spark, root), tables.stopword_entries(spark, root)
    unknown = src_lines.unknown_language_lines(lines, langs).select("line_id", "text")
    return language_id.detect_by_stopwords(unknown, src_stop.lists_by_code(entries))


def _labelled_and_open(spark: SparkSession, root: str, holdout_modulus: int = 10):
    lines, langs = tables.text_lines(spark, root), tables.languages(spark, root)
    labelled = language_id.with_words(src_lines.known_language_lines(lines, langs, null_text=True).select("line_id", "lang_code", "text"))
    unknown = language_id.with_words(src_lines.unknown_language_lines(lines, langs).select("line_id", "text"))
    held_out = F.col("line_id") % holdout_modulus == 0
    return labelled.where(~held_out), labelled.where(held_out), unknown


def predict_missing_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every line whose language is null or unknown,
    and of the held-out labelled lines (line_id divisible by 10), from a
    naive Bayes model trained on the other labelled lines."""
    train, held_out, unknown = _labelled_and_open(spark, root)
    model = language_id.train_classifier(train)
    targets = held_out.select("line_id", "text", "words").unionByName(unknown.select("line_id", "text", "words"))
    return language_id.predict(model, targets)


def train_language_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Train the language model on labelled lines (all but those with
    line_id divisible by 10) and report, per language, the training lines
    and the accuracy on the held-out labelled lines with at least one word."""
    train, held_out, _ = _labelled_and_open(spark, root)
    model = language_id.train_classifier(train)
    scored = language_id.predict(model, held_out.where(F.size("words") > 0).select("line_id", "words"))
    truth = held_out.select("line_id", "lang_code")
    evaluated = scored.join(truth, "line_id")
    quality = evaluated.groupBy("lang_code").agg(
        F.count(F.lit(1)).alias("held_out_lines"),
        F.avg((F.col("predicted_lang") == F.col("lang_code")).cast("double")).alias("held_out_accuracy"),
    )
    trained = train.where(F.size("words") > 0).groupBy("lang_code").agg(F.count(F.lit(1)).alias("training_lines"))
    return trained.join(quality, "lang_code", "left").select(
        "lang_code", "training_lines", "held_out_lines", "held_out_accuracy"
    )

