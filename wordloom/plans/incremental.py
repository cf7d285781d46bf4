"""Keeping a stored per-language frequency table current, file by file.

Each run takes the stored files whose ``modified_at`` lies after the
previous run's cut-off and at or before its own, counts their content words
and merges them into the stored table (adding to known words, inserting new
ones).  The store is a folder holding

* ``table/version=<n>`` -- the full (lang_code, word, freq) table after run
  ``n``, and
* ``runs/`` -- one row per finished run: version, cutoff, files.

A run writes its table version first and its run row last.  A run that
stops before its run row is written is redone from the previous version
(its partial version is overwritten), and a rerun of a finished run finds
no new files, so no file is ever lost or counted twice.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wordloom.operators import frequency as freq
from wordloom.operators import tokens
from wordloom.sources import files as src_files
from wordloom.sources import lines as src_lines
from wordloom.sources import stopwords as src_stop
from wordloom.sources import tables
from wordloom.storage import location_key, shared_path

LANG = ("lang_code",)
RUNS_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType(), False),
        T.StructField("cutoff", T.TimestampType(), False),
        T.StructField("files", T.LongType(), False),
    ]
)


def read_or_none(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame | None:
    """The Parquet data at ``path``, or None if there is none yet."""
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        df = reader.parquet(path)
        df.limit(1).collect()
        return df
    except Exception as err:  # a store that has not been written yet
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def last_run(spark: SparkSession, store: str) -> tuple[int, datetime | None]:
    """(version, cutoff) of the newest finished run; (0, None) if none."""
    runs = read_or_none(spark, f"{store}/runs", RUNS_SCHEMA)
    if runs is None:
        return 0, None
    row = runs.agg(F.max_by(F.struct("version", "cutoff"), "version").alias("r")).collect()[0]["r"]
    return (0, None) if row is None else (row["version"], row["cutoff"])


def stored_table(spark: SparkSession, store: str) -> DataFrame:
    """The stored table as of the newest finished run."""
    version, _ = last_run(spark, store)
    if version == 0:
        return spark.createDataFrame([], "lang_code string, word string, freq bigint")
    table = spark.read.parquet(f"{store}/table")
    return table.where(F.col("version") == version).drop("version").select("lang_code", "word", "freq")


def refresh(
    spark: SparkSession,
    root: str,
    store: str,
    cutoff: datetime,
    codes: Iterable[str] | None = None,
) -> int:
    """One run: merge files with modified_at in (last cut-off, cutoff] into
    the store.  Returns the number of files merged."""
    version, previous = last_run(spark, store)
    if previous is not None and cutoff <= previous:
        return 0
    files = tables.corpus_files(spark, root)
    window = F.col("modified_at") <= F.lit(cutoff)
    if previous is not None:
        window = window & (F.col("modified_at") > F.lit(previous))
    langs = tables.languages(spark, root)
    requested = src_lines.requested_languages(langs, codes)
    new_files = src_files.language_files(files.where(window).select("lang_dir", "rel_path", "content"), requested)
    n_files = new_files.count()
    lines = src_files.file_lines(new_files, keep=("lang_code",))
    lists = src_stop.lists_by_file(tables.stopword_entries(spark, root), langs)
    added = freq.word_counts(tokens.content_words(lines, lists, by=LANG), LANG)
    if version > 0:
        current = stored_table(spark, store)
        merged = (
            current.unionByName(added)
            .groupBy("lang_code", "word")
            .agg(F.sum("freq").cast("long").alias("freq"))
        )
    else:
        merged = added
    nxt = version + 1
    (
        merged.withColumn("version", F.lit(nxt).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("version")
        .parquet(f"{store}/table")
    )
    run = spark.createDataFrame([(nxt, cutoff, n_files)], RUNS_SCHEMA)
    run.write.mode("append").parquet(f"{store}/runs")
    return n_files


def pending_cutoffs(spark: SparkSession, root: str, store: str, steps: int = 4) -> list[datetime]:
    """Cut-offs that catch a store up in ``steps`` runs of similar size:
    approximate quantiles of the pending files' modified_at, ending with
    the latest."""
    _, previous = last_run(spark, store)
    files = src_files.text_files(tables.corpus_files(spark, root))
    if previous is not None:
        files = files.where(F.col("modified_at") > F.lit(previous))
    probs = [i / steps for i in range(1, steps)]
    row = files.agg(
        F.max("modified_at").alias("hi"),
        F.percentile_approx(F.unix_micros("modified_at"), probs, 10_000).alias("q") if probs else F.lit(None),
    ).collect()[0]
    if row["hi"] is None:
        return []
    cuts = sorted({datetime.fromtimestamp(us / 1e6, tz=row["hi"].tzinfo) for us in (row["q"] or [])})
    return [c for c in cuts if c < row["hi"]] + [row["hi"]]


def store_for(spark: SparkSession, root: str) -> str:
    """Default store of a file table: below the shared checkpoint folder,
    one per input location."""
    return shared_path(spark, "incremental_frequencies", location_key(root))


def incremental_frequencies_from_new_files(
    spark: SparkSession, root: str, store: str | None = None, steps: int = 4
) -> DataFrame:
    """Bring the store up to the latest stored file in ``steps`` runs and
    return the stored table."""
    where = store or store_for(spark, root)
    for cutoff in pending_cutoffs(spark, root, where, steps):
        refresh(spark, root, where, cutoff)
    return stored_table(spark, where)
