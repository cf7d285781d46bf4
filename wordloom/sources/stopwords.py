"""Stopword lists.

A list is used verbatim: entries are never trimmed, case-folded or cleaned,
so an entry such as ``don't`` can never equal the cleaned word ``dont``.
All functions return ``(lang_code, word)`` rows, one per distinct entry.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T



def lists_by_code(entries: DataFrame, codes: Iterable[str] | None = None) -> DataFrame:
    """Each language's list, taken from the entries tagged with its code."""
    df = entries
    if codes is not None:
        df = df.where(F.col("lang_code").isin(list(codes)))
    return df.select("lang_code", F.col("entry").alias("word")).distinct()


def lists_by_file(entries: DataFrame, languages: DataFrame) -> DataFrame:
    """Each configured language's list: the entries of its ``stopword_file``.

    Languages without a file get no rows.
    """
    files = languages.where(F.col("stopword_file").isNotNull()).select(
        "lang_code", F.col("stopword_file").alias("list_file")
    )
    return (
        entries.select("list_file", F.col("entry").alias("word"))
        .join(files, "list_file")
        .select("lang_code", "word")
        .distinct()
    )


def lists_from_mapping(spark: SparkSession, lists: Mapping[str, str], key: str = "lang_code") -> DataFrame:
    """A small fixed list per language, given as space-separated words."""
    rows = [(code, word) for code, words in lists.items() for word in words.split(" ") if word]
    schema = T.StructType(
        [T.StructField(key, T.StringType(), False), T.StructField("word", T.StringType(), False)]
    )
    return spark.createDataFrame(rows, schema).distinct()
