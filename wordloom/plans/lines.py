"""Jobs over the lines table (``text_lines``).

Every function takes ``(spark, root)``, where ``root`` is the folder holding
the tables, and returns a lazy DataFrame.  Shared rules:

* A line's language is ``lang`` trimmed and lower-cased; lines whose
  language is null or not in ``languages``, and lines with null text, are
  left out of per-language results.
* Words follow :mod:`wordloom.functions.text`.
* Stopwords are each language's ``stopword_entries``, verbatim.  A language
  without a list keeps all its words.
* Ranks order by frequency descending, then word in code-point order.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.functions.text import normalize_language
from wordloom.operators import frequency as freq
from wordloom.operators import sinks, tokens
from wordloom.sources import lines as src_lines
from wordloom.sources import stopwords as src_stop
from wordloom.sources import tables
from wordloom.storage import location_key, shared_path

LANG = ("lang_code",)


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        tables.text_lines(spark, root),
        tables.languages(spark, root),
        tables.stopword_entries(spark, root),
    )


def known_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines with text and a configured language, tagged with lang_code."""
    lines, langs, _ = _inputs(spark, root)
    return src_lines.known_language_lines(lines, langs)


def content_words(spark: SparkSession, root: str, keep: Iterable[str] = (), with_pos: bool = False) -> DataFrame:
    """Content words of every known-language line: keep, lang_code, [pos], word."""
    lines, langs, entries = _inputs(spark, root)
    known = src_lines.known_language_lines(lines, langs)
    stop = src_stop.lists_by_code(entries)
    return tokens.content_words(known, stop, by=LANG, keep=tuple(keep), with_pos=with_pos)


def language_counts(spark: SparkSession, root: str) -> DataFrame:
    """lang_code, word, freq over the whole lines table."""
    return freq.word_counts(content_words(spark, root), LANG)


# ---------------------------------------------------------------- per language


def word_counts_by_language(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of each content word per language."""
    return language_counts(spark, root).select("lang_code", "word", "freq")


def top_words_by_language(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent content words of every language."""
    return freq.top_words(language_counts(spark, root), k, LANG)


def sort_by_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Each language's whole vocabulary with its rank; no limit."""
    return freq.rank_words(language_counts(spark, root), LANG)


def pack_top_words(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Each language's top ``k`` as one ordered list of (word, freq)."""
    return freq.pack_top_words(top_words_by_language(spark, root, k), LANG)


def _require_lists(requested: DataFrame, entries: DataFrame) -> None:
    missing = requested.join(
        entries.select("lang_code").distinct(), "lang_code", "left_anti"
    ).select("lang_code")
    first = missing.limit(1).collect()
    if first:
        raise ValueError(f"no stopword list for language {first[0]['lang_code']}")


def language_summary(
    spark: SparkSession, root: str, codes: Iterable[str] | None = None, k: int = 10
) -> DataFrame:
    """Top ``k`` and content-word total per requested language (default:
    the ``in_run`` languages); a language without words gets ``[]`` and 0.
    Fails, naming the language, when a requested language has no list."""
    _, langs, entries = _inputs(spark, root)
    requested = src_lines.requested_languages(langs, codes).select("lang_code")
    _require_lists(requested, entries)
    summary = freq.summarize(language_counts(spark, root), k, LANG, groups=requested)
    return summary.select("lang_code", "top_words", "total_words")


def format_report(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The two report lines of every ``in_run`` language."""
    _, langs, _ = _inputs(spark, root)
    requested = langs.where(F.col("in_run")).select("lang_code", "lang_name")
    summary = freq.summarize(language_counts(spark, root), k, LANG, groups=requested)
    return summary.select(
        "lang_code",
        freq.top_line(F.col("lang_name"), F.col("top_words"), k).alias("top_line"),
        freq.total_line(F.col("total_words")).alias("total_line"),
    )


def report_lines(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The text report of every ``in_run`` language in ``run_order``: its top
    line, its total line and a rule of dashes; ``line_no`` numbers the
    report's lines from 1."""
    _, langs, _ = _inputs(spark, root)
    requested = langs.where(F.col("in_run")).select("lang_code", "lang_name", "run_order")
    summary = freq.summarize(language_counts(spark, root), k, LANG, groups=requested)
    return sinks.report_from_summary(summary, k)


def sink_frequencies(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the full per-language frequency table, partitioned by
    lang_code, to ``out_dir`` (default: below the shared checkpoint folder),
    replacing earlier content; return the written table read back."""
    out = out_dir or shared_path(spark, "sink_frequencies", location_key(root))
    sinks.write_frequencies(language_counts(spark, root), out)
    return spark.read.parquet(out).select("lang_code", "word", "freq")


def sink_report(spark: SparkSession, root: str, out_dir: str | None = None, k: int = 10) -> DataFrame:
    """Write the text report to ``out_dir`` (default: below the shared
    checkpoint folder) and return it read back as (line_no, line)."""
    out = out_dir or shared_path(spark, "sink_report", location_key(root))
    sinks.write_report(report_lines(spark, root, k), out)
    return sinks.read_report(spark, out)


# ------------------------------------------------------------- one language


def _one_language_words(spark: SparkSession, root: str, lang: str, with_pos: bool = False, keep=()) -> DataFrame:
    lines, _, entries = _inputs(spark, root)
    corpus = src_lines.filter_languages(lines.where(F.col("text").isNotNull()), [lang])
    stop = src_stop.lists_by_code(entries, [lang])
    return tokens.content_words(corpus, stop, by=LANG, keep=tuple(keep), with_pos=with_pos)


def word_counts(spark: SparkSession, root: str, lang: str = "en") -> DataFrame:
    """Occurrences of each content word of one language's lines."""
    return freq.word_counts(_one_language_words(spark, root, lang), ()).select("word", "freq")


def total_words(spark: SparkSession, root: str, lang: str = "en") -> DataFrame:
    """One row: the number of content-word occurrences of one language."""
    counts = freq.word_counts(_one_language_words(spark, root, lang), ())
    return freq.total_words(counts, ())


def top_words(spark: SparkSession, root: str, lang: str = "en", k: int = 10) -> DataFrame:
    """The ``k`` most frequent content words of one language's lines."""
    counts = freq.word_counts(_one_language_words(spark, root, lang), ())
    return freq.top_words(counts, k, ())


def corpus_summary(spark: SparkSession, root: str, lang: str = "en", k: int = 10) -> DataFrame:
    """One row: top ``k`` and total of one language's lines with its list."""
    counts = freq.word_counts(_one_language_words(spark, root, lang), ())
    return freq.summarize(counts, k, ()).select("top_words", "total_words")


def remove_stopwords(spark: SparkSession, root: str, lang: str = "en") -> DataFrame:
    """Every kept word of one language's lines: line_id, pos, word."""
    return _one_language_words(spark, root, lang, with_pos=True, keep=("line_id",)).select(
        "line_id", "pos", "word"
    )


def remove_stopwords_by_language(spark: SparkSession, root: str) -> DataFrame:
    """Every kept word of every known-language line, each filtered with its
    own language's list: line_id, pos, lang_code, word."""
    return content_words(spark, root, keep=("line_id",), with_pos=True).select(
        "line_id", "pos", "lang_code", "word"
    )


# ------------------------------------------------------- pieces and tokens


def split_text(spark: SparkSession, root: str) -> DataFrame:
    """line_id and the array of the line's pieces."""
    return tokens.split_text(tables.text_lines(spark, root), ["line_id"])


def explode_tokens(spark: SparkSession, root: str) -> DataFrame:
    """One row per piece: line_id, pos, token."""
    return tokens.explode_pieces(tables.text_lines(spark, root), ["line_id"])


def lowercase_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct non-empty piece and its lower case."""
    return tokens.lowercase_tokens(explode_tokens(spark, root))


def clean_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct non-empty piece and the word it cleans to."""
    return tokens.clean_tokens(explode_tokens(spark, root))


def filter_empty_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Words of every line (any language) before stopword removal."""
    return tokens.explode_words(tables.text_lines(spark, root), ["line_id"])


def scan_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line with its normalised, known language (else null)."""
    lines, langs, _ = _inputs(spark, root)
    return src_lines.with_language(lines, langs).select("line_id", "lang_code", "text")


def filter_languages(spark: SparkSession, root: str, codes: Iterable[str] | None = None) -> DataFrame:
    """Lines of the requested languages (default: ``in_run``)."""
    lines, langs, _ = _inputs(spark, root)
    if codes is None:
        requested = langs.where(F.col("in_run")).select(F.col("lang_code").alias("_code"))
        norm = lines.withColumn("lang_code", normalize_language("lang"))
        kept = norm.join(requested, norm["lang_code"] == requested["_code"], "left_semi")
    else:
        kept = src_lines.filter_languages(lines, codes)
    return kept.select("line_id", "lang_code", "text")


# ------------------------------------------------------------------ per book


def book_counts(spark: SparkSession, root: str) -> DataFrame:
    """book, word, freq: content words of each book, each line filtered
    with its own language's list."""
    return freq.word_counts(content_words(spark, root, keep=("book",)), ("book",))


def word_counts_by_book(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of each content word per book."""
    return book_counts(spark, root).select("book", "word", "freq")


def top_words_by_book(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent content words of every book."""
    return freq.top_words(book_counts(spark, root), k, ("book",))


def book_summaries(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Per book (every distinct value): top ``k`` and content-word total."""
    books = tables.text_lines(spark, root).select("book").distinct()
    return freq.summarize(book_counts(spark, root), k, ("book",), groups=books).select(
        "book", "top_words", "total_words"
    )
