"""Sinks: the full frequency table and the text report.

The frequency table is written partitioned by language, so a reader of one
language touches only its folder.  The report is a few lines per language
and is written as one ordered text file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordloom.operators import frequency as freq


def write_frequencies(counts: DataFrame, path: str) -> None:
    """Write a (lang_code, word, freq) table partitioned by language,
    replacing what was there."""
    counts.write.mode("overwrite").partitionBy("lang_code").parquet(path)


def report_from_summary(summary: DataFrame, k: int = 10, rule_width: int = 46) -> DataFrame:
    """Report lines (line_no, line) from a summary holding lang_name,
    run_order, top_words and total_words: per language in run order, its
    top line, its total line and a rule."""
    position = F.row_number().over(Window.orderBy("run_order", "lang_name"))
    block = summary.select(
        position.alias("_block"),
        F.array(
            freq.top_line(F.col("lang_name"), F.col("top_words"), k),
            freq.total_line(F.col("total_words")),
            F.lit("-" * rule_width),
        ).alias("_lines"),
    )
    return block.select("_block", F.posexplode("_lines").alias("_i", "line")).select(
        ((F.col("_block") - 1) * 3 + F.col("_i") + 1).cast("long").alias("line_no"), "line"
    )


def write_report(report: DataFrame, path: str) -> None:
    """Write report lines as one text file, in line order.

    A report has three lines per language, so one task writes it."""
    report.coalesce(1).sortWithinPartitions("line_no").select("line").write.mode("overwrite").text(path)


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """A written report back as (line_no, line)."""
    raw = spark.read.text(path).withColumn("_at", F.monotonically_increasing_id())
    return raw.select(
        F.row_number().over(Window.orderBy("_at")).cast("long").alias("line_no"),
        F.col("value").alias("line"),
    )
