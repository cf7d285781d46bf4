"""Lines from a table with a text column.

``text_lines`` tags each line with a free-form ``lang`` value.  A line's
language is that value trimmed of spaces and lower-cased, and it is *known*
when it is one of the configured ``languages.lang_code`` values.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.functions.text import normalize_language


def _codes(languages: DataFrame) -> DataFrame:
    return languages.select(F.col("lang_code").alias("_code")).distinct()


def with_language(lines: DataFrame, languages: DataFrame, lang_col: str = "lang") -> DataFrame:
    """``lines`` plus ``lang_code``: the normalised language, null if unknown.

    Every input row is kept.
    """
    norm = lines.withColumn("_norm", normalize_language(lang_col))
    codes = _codes(languages)
    return norm.join(codes, norm["_norm"] == codes["_code"], "left").withColumn(
        "lang_code", F.col("_code")
    ).drop("_norm", "_code")


def known_language_lines(
    lines: DataFrame, languages: DataFrame, lang_col: str = "lang", null_text: bool = False
) -> DataFrame:
    """Lines whose normalised language is configured; those with a null text
    only if ``null_text`` is set."""
    norm = lines.where(F.col("text").isNotNull() | F.lit(null_text)).withColumn("lang_code", normalize_language(lang_col))
    codes = _codes(languages)
    return norm.join(codes, norm["lang_code"] == codes["_code"], "left_semi")


def unknown_language_lines(lines: DataFrame, languages: DataFrame, lang_col: str = "lang") -> DataFrame:
    """Lines with non-null text whose language is null or not configured."""
    norm = lines.where(F.col("text").isNotNull()).withColumn("_norm", normalize_language(lang_col))
    codes = _codes(languages)
    return norm.join(codes, norm["_norm"] == codes["_code"], "left_anti").drop("_norm")


def filter_languages(lines: DataFrame, codes: Iterable[str], lang_col: str = "lang") -> DataFrame:
    """Lines whose normalised language is one of ``codes``; null text kept."""
    return lines.withColumn("lang_code", normalize_language(lang_col)).where(
        F.col("lang_code").isin(list(codes))
    )


def requested_languages(languages: DataFrame, codes: Iterable[str] | None = None) -> DataFrame:
    """The languages of a run: those listed in ``codes``, else ``in_run``.

    Fails, naming them, if some of ``codes`` are not configured.
    """
    if codes is None:
        return languages.where(F.col("in_run"))
    codes = list(codes)
    requested = languages.where(F.col("lang_code").isin(codes))
    missing = set(codes) - {row["lang_code"] for row in requested.select("lang_code").distinct().collect()}
    if missing:
        raise ValueError(f"languages not configured: {', '.join(sorted(missing))}")
    return requested
