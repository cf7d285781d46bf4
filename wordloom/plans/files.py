"""Jobs over stored book files (``corpus_files``): the directory-tree side.

A run reads, for every requested language (default: ``in_run``), the corpus
text files of its ``corpus_dir`` -- names ending in ``.txt`` at any depth,
hidden-looking names included -- decodes them as UTF-8 (failing with the
file's name on invalid bytes), drops a leading byte order mark and cuts
lines at CRLF, CR or LF.  Words and stopword removal are as everywhere else;
a language's list is the ``stopword_entries`` of its ``stopword_file``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.operators import frequency as freq
from wordloom.operators.sinks import report_from_summary, write_frequencies, write_report
from wordloom.operators import tokens
from wordloom.sources import files as src_files
from wordloom.sources import lines as src_lines
from wordloom.sources import stopwords as src_stop
from wordloom.sources import tables
from wordloom.storage import location_key, shared_path

LANG = ("lang_code",)


def _requested(spark: SparkSession, root: str, codes: Iterable[str] | None) -> DataFrame:
    return src_lines.requested_languages(tables.languages(spark, root), codes)


def _require_lists(requested: DataFrame, lists: DataFrame) -> None:
    missing = requested.join(lists.select("lang_code").distinct(), "lang_code", "left_anti")
    first = missing.select("lang_code").limit(1).collect()
    if first:
        raise ValueError(f"no stopword list for language {first[0]['lang_code']}")


def language_file_lines(
    spark: SparkSession, root: str, codes: Iterable[str] | None = None, check: bool = True
) -> DataFrame:
    """Lines of the requested languages' corpus text files:
    lang_code, lang_dir, rel_path, line_no, text.

    With ``check``, fails naming the language when its directory holds no
    stored files."""
    files = tables.corpus_files(spark, root)
    requested = _requested(spark, root, codes)
    if check:
        src_files.require_files(files, requested)
    tagged = src_files.language_files(files.select("lang_dir", "rel_path", "content"), requested)
    return src_files.file_lines(tagged, keep=("lang_code", "lang_dir", "rel_path"))


def _file_counts(spark: SparkSession, root: str, codes: Iterable[str] | None, by=LANG, keep=()) -> DataFrame:
    lines = language_file_lines(spark, root, codes)
    lists = src_stop.lists_by_file(tables.stopword_entries(spark, root), tables.languages(spark, root))
    words = tokens.content_words(lines, lists, by=LANG, keep=tuple(keep))
    return freq.word_counts(words, tuple(dict.fromkeys([*keep, *by])))


# ------------------------------------------------------------------ sources


def scan_corpus(spark: SparkSession, root: str, codes: Iterable[str] | None = None) -> DataFrame:
    """One row per line of the requested languages' book files:
    lang_dir, rel_path, line_no, text."""
    return language_file_lines(spark, root, codes).select("lang_dir", "rel_path", "line_no", "text")


def scan_text_file(
    spark: SparkSession, root: str, lang_dir: str | None = None, rel_path: str | None = None
) -> DataFrame:
    """The lines of one stored file: line_no, text.

    Without a name, the first corpus text file in (lang_dir, rel_path)
    order is read.  Fails when the named file does not exist."""
    files = tables.corpus_files(spark, root)
    if lang_dir is None or rel_path is None:
        first = (
            src_files.text_files(files)
            .select(F.min(F.struct("lang_dir", "rel_path")).alias("f"))
            .collect()[0]["f"]
        )
        if first is None:
            raise FileNotFoundError("no stored text files")
        lang_dir, rel_path = first["lang_dir"], first["rel_path"]
    one = files.where((F.col("lang_dir") == lang_dir) & (F.col("rel_path") == rel_path))
    if one.limit(1).count() == 0:
        raise FileNotFoundError(f"no such file: {lang_dir}/{rel_path}")
    return src_files.file_lines(one, keep=()).select("line_no", "text")


def scan_stopwords(spark: SparkSession, root: str, codes: Iterable[str] | None = None) -> DataFrame:
    """Each requested language's list, entries verbatim: lang_code, word.

    Fails, naming the language, when a requested language has no list."""
    requested = _requested(spark, root, codes)
    lists = src_stop.lists_by_file(tables.stopword_entries(spark, root), requested)
    _require_lists(requested.select("lang_code"), lists)
    return lists


def filter_txt_files(spark: SparkSession, root: str) -> DataFrame:
    """The stored files that count as corpus text: lang_dir, rel_path, size_bytes."""
    return src_files.text_files(tables.corpus_files(spark, root)).select("lang_dir", "rel_path", "size_bytes")


def union_texts(spark: SparkSession, root: str) -> DataFrame:
    """Lines of the in-run languages' book files and of the lines table
    (non-null text), duplicates kept: origin, lang_code, text."""
    from_files = language_file_lines(spark, root, None, check=False).select(
        F.lit("file").alias("origin"), "lang_code", "text"
    )
    from_table = (
        tables.text_lines(spark, root)
        .where(F.col("text").isNotNull())
        .select(F.lit("table").alias("origin"), F.lower(F.trim("lang")).alias("lang_code"), "text")
    )
    return from_files.unionByName(from_table)


# ------------------------------------------------------------------- counts


def word_counts_by_file(spark: SparkSession, root: str, codes: Iterable[str] | None = None) -> DataFrame:
    """Content words per book file: lang_dir, rel_path, word, freq."""
    counts = _file_counts(spark, root, codes, by=(), keep=("lang_dir", "rel_path"))
    return counts.select("lang_dir", "rel_path", "word", "freq")


def word_counts_by_language_from_files(
    spark: SparkSession, root: str, codes: Iterable[str] | None = None
) -> DataFrame:
    """The full frequency table of the requested languages' book files:
    lang_code, word, freq (what the report job writes)."""
    return _file_counts(spark, root, codes).select("lang_code", "word", "freq")


def top_words_by_language_from_files(
    spark: SparkSession, root: str, codes: Iterable[str] | None = None, k: int = 10
) -> DataFrame:
    """Top ``k`` content words per requested language from its book files."""
    return freq.top_words(_file_counts(spark, root, codes), k, LANG)


def language_report_from_files(
    spark: SparkSession,
    root: str,
    codes: Iterable[str] | None = None,
    k: int = 10,
    out_dir: str | None = None,
) -> DataFrame:
    """The main report job over the language directories.

    Writes the full frequency table (partitioned by ``lang_code``) and the
    text report below ``out_dir`` (default: the shared checkpoint folder),
    then returns, per requested language, lang_code, lang_name, top_words
    and total_words, computed from the written table.  Fails naming the
    language when its directory or stopword list is missing, and naming the
    file on invalid UTF-8."""
    out = out_dir or shared_path(spark, "language_report_from_files", location_key(root))
    requested = _requested(spark, root, codes)
    lists = src_stop.lists_by_file(tables.stopword_entries(spark, root), tables.languages(spark, root))
    _require_lists(requested.select("lang_code"), lists)
    counts = _file_counts(spark, root, codes)
    freq_dir = f"{out}/frequencies"
    write_frequencies(counts, freq_dir)
    stored = spark.read.parquet(freq_dir)
    groups = requested.select("lang_code", "lang_name", "run_order")
    summary = freq.summarize(stored, k, LANG, groups=groups)
    write_report(report_from_summary(summary, k), f"{out}/report")
    return summary.select("lang_code", "lang_name", "top_words", "total_words")


def multilingual_summary_all_sources(
    spark: SparkSession, root: str, codes: Iterable[str] | None = None, k: int = 10
) -> DataFrame:
    """Per requested language: top ``k`` and total over its book files and
    its lines in the lines table together."""
    requested = _requested(spark, root, codes)
    file_lines = language_file_lines(spark, root, codes, check=False).select("lang_code", "text")
    table_lines = src_lines.known_language_lines(
        tables.text_lines(spark, root), tables.languages(spark, root)
    ).select("lang_code", "text")
    lists = src_stop.lists_by_code(tables.stopword_entries(spark, root))
    words = tokens.content_words(file_lines.unionByName(table_lines), lists, by=LANG)
    counts = freq.word_counts(words, LANG)
    summary = freq.summarize(counts, k, LANG, groups=requested.select("lang_code"))
    return summary.select("lang_code", "top_words", "total_words")
