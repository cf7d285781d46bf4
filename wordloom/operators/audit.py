"""Checks of the inputs before a run: stopword lists and stored files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.functions.text import is_live_entry
from wordloom.sources.files import is_text_file


def dead_entries(entries: DataFrame) -> DataFrame:
    """Entry rows that can never equal a cleaned word (empty, or changed
    by cleaning): entry_id, lang_code, entry."""
    return entries.where(~is_live_entry("entry")).select("entry_id", "lang_code", "entry")


def stopword_list_audit(entries: DataFrame, languages: DataFrame) -> DataFrame:
    """Per configured language: has_list, entries, distinct_entries,
    repeated, blank and dead counts of the list named by its
    ``stopword_file`` (all 0 without a list)."""
    per_file = entries.groupBy("list_file").agg(
        F.count(F.lit(1)).alias("entries"),
        F.countDistinct("entry").alias("distinct_entries"),
        F.count(F.when(F.col("entry") == "", True)).alias("blank"),
        F.count(F.when(~is_live_entry("entry"), True)).alias("dead"),
    )
    joined = languages.select("lang_code", "stopword_file").join(
        per_file,
        F.col("stopword_file") == F.col("list_file"),
        "left",
    )

    def n(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("long")

    return joined.select(
        "lang_code",
        F.col("list_file").isNotNull().alias("has_list"),
        n("entries").alias("entries"),
        n("distinct_entries").alias("distinct_entries"),
        (n("entries") - n("distinct_entries")).alias("repeated"),
        n("blank").alias("blank"),
        n("dead").alias("dead"),
    )


def stopword_overlap(entries: DataFrame) -> DataFrame:
    """For every unordered pair of languages with entries (lang_a < lang_b):
    shared distinct entries and those only in one of the two lists.

    Pairs come from exploding the set of language codes, one short string
    for each configured language.
    The shared counts come from an equi-join on the entry, which pairs at
    most the languages listing that entry."""
    distinct = entries.select("lang_code", "entry").distinct()
    codes = distinct.select("lang_code").distinct()
    sizes = distinct.groupBy("lang_code").agg(F.count(F.lit(1)).alias("_n"))
    pairs = (
        codes.agg(F.sort_array(F.collect_set("lang_code")).alias("_c"))
        .select(F.explode(F.col("_c")).alias("lang_a"), F.col("_c"))
        .select("lang_a", F.explode("_c").alias("lang_b"))
        .where(F.col("lang_a") < F.col("lang_b"))
    )
    a = distinct.select(F.col("lang_code").alias("lang_a"), "entry")
    b = distinct.select(F.col("lang_code").alias("lang_b"), "entry")
    shared = (
        a.join(b, "entry")
        .where(F.col("lang_a") < F.col("lang_b"))
        .groupBy("lang_a", "lang_b")
        .agg(F.count(F.lit(1)).alias("shared"))
    )
    size_a = sizes.select(F.col("lang_code").alias("lang_a"), F.col("_n").alias("_na"))
    size_b = sizes.select(F.col("lang_code").alias("lang_b"), F.col("_n").alias("_nb"))
    out = pairs.join(shared, ["lang_a", "lang_b"], "left").join(size_a, "lang_a").join(size_b, "lang_b")
    shared_n = F.coalesce(F.col("shared"), F.lit(0)).cast("long")
    return out.select(
        "lang_a",
        "lang_b",
        shared_n.alias("shared"),
        (F.col("_na") - shared_n).alias("only_a"),
        (F.col("_nb") - shared_n).alias("only_b"),
    )


# --------------------------------------------------------------- stored files

_CRLF = "\r\n"


def _break_counts(text: Column) -> tuple[Column, Column, Column]:
    crlf = F.regexp_count(text, F.lit(_CRLF))
    cr = F.regexp_count(text, F.lit("\r(?!\n)"))
    lf = F.regexp_count(text, F.lit("(?<!\r)\n"))
    return crlf, cr, lf


def line_count(content: Column | str = "content") -> Column:
    """Lines a file's bytes hold when read: line breaks (CRLF, CR or LF),
    plus one when the content is non-empty and does not end in a break."""
    c = F.col(content) if isinstance(content, str) else content
    text = c.cast("string")
    crlf, cr, lf = _break_counts(text)
    ends = F.hex(F.substring(c, -1, 1)).isin("0A", "0D")
    return F.when(F.length(c) == 0, F.lit(0)).otherwise(
        crlf + cr + lf + F.when(ends, 0).otherwise(1)
    ).cast("long")


def file_audit(files: DataFrame) -> DataFrame:
    """One row per stored file: file_id, lang_dir, rel_path, is_read,
    valid_utf8, has_bom, line_break ('none', 'lf', 'crlf', 'cr' or
    'mixed') and lines (null when not valid UTF-8)."""
    text = F.col("content").cast("string")
    crlf, cr, lf = _break_counts(text)
    kinds = (
        F.when(crlf > 0, 1).otherwise(0) + F.when(cr > 0, 1).otherwise(0) + F.when(lf > 0, 1).otherwise(0)
    )
    line_break = (
        F.when(kinds == 0, "none")
        .when(kinds > 1, "mixed")
        .when(crlf > 0, "crlf")
        .when(cr > 0, "cr")
        .otherwise("lf")
    )
    valid = F.is_valid_utf8(text)
    return files.select(
        "file_id",
        "lang_dir",
        "rel_path",
        is_text_file("rel_path").alias("is_read"),
        valid.alias("valid_utf8"),
        (F.hex(F.substring("content", 1, 3)) == "EFBBBF").alias("has_bom"),
        line_break.alias("line_break"),
        F.when(valid, line_count("content")).alias("lines"),
    )


def corpus_size(files: DataFrame) -> DataFrame:
    """Per directory with at least one stored file: read files, their
    bytes, their lines and how many of them are not valid UTF-8."""
    read = is_text_file("rel_path")
    return files.groupBy("lang_dir").agg(
        F.count(F.when(read, True)).alias("files"),
        F.coalesce(F.sum(F.when(read, F.col("size_bytes"))), F.lit(0)).cast("long").alias("bytes"),
        F.coalesce(F.sum(F.when(read, line_count("content"))), F.lit(0)).cast("long").alias("lines"),
        F.count(F.when(read & ~F.is_valid_utf8(F.col("content").cast("string")), True)).alias(
            "invalid_files"
        ),
    )

