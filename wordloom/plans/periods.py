"""Vocabulary sizes of any range of days, from small stored summaries.

A summary is a HyperLogLog sketch of the distinct content words of one language
and day, 16 KB at most.  Sketches can be united without counting a word twice, so
a range of days is answered from its days' sketches, without reading text.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.plans.lines import content_words
from wordloom.storage import location_key, shared_path

#: The sketches have 2 to this power registers: a standard error of 0.8 percent.
REGISTERS_LOG2 = 14


def utc_day(time: Column) -> Column:
    """The UTC day of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(time) / 86_400_000_000).cast("int"))


def store_daily_vocabulary(spark: SparkSession, root: str, store: str, days: tuple[date, date] | None = None) -> None:
    """Writes one sketch for each language and day with content words.

    With ``days`` (first and last), only those days are read and replaced."""
    words = content_words(spark, root, keep=("loaded_at",)).withColumn("day", utc_day(F.col("loaded_at")))
    if days:
        words = words.where(F.col("day").between(*map(F.lit, days)))
    sketches = words.groupBy("lang_code", "day").agg(F.hll_sketch_agg("word", F.lit(REGISTERS_LOG2)).alias("words"))
    mode = "dynamic" if days else "static"
    sketches.repartition("day").write.mode("overwrite").option("partitionOverwriteMode", mode).partitionBy("day").parquet(store)


def vocabulary_size(sketches: DataFrame, *by: str) -> DataFrame:
    """Estimated distinct words of all ``sketches`` of a group together."""
    return sketches.groupBy(*by).agg(F.hll_sketch_estimate(F.hll_union_agg("words")).cast("double").alias("distinct_words_estimate"))


def vocabulary_size_between(spark: SparkSession, store: str, first: date, last: date) -> DataFrame:
    """Per language, the estimated distinct content words from ``first`` to ``last``."""
    return vocabulary_size(spark.read.parquet(store).where(F.col("day").between(F.lit(first), F.lit(last))), "lang_code")


def vocabulary_size_by_period(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Distinct content words of each language in every day, week (from Monday)
    and calendar month that has any, from the summaries in ``store`` (default:
    below the shared checkpoint folder), which are made anew."""
    store = store or shared_path(spark, "daily_vocabulary", location_key(root))
    store_daily_vocabulary(spark, root, store)
    day = F.col("day").cast("date")
    starts = {"day": day, "week": F.trunc(day, "week"), "month": F.trunc(day, "month")}
    period = F.explode(F.array(*(F.struct(F.lit(p).alias("period"), d.alias("first_day")) for p, d in starts.items()))).alias("p")
    return vocabulary_size(spark.read.parquet(store).select("lang_code", "words", period).select("lang_code", "words", "p.*"), "lang_code", "period", "first_day")
