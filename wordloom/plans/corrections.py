"""Stored word frequencies that stay right when books are replaced or deleted.

The store is a log of signed changes.  A run takes the files that came since the
last one.  For every book they touch, it writes the word counts of the book's
newest file and, with a minus, what the log holds for the book so far; all other
books are left alone.  The sum of the log is the word count of all current texts.

    changes/run=<n>   lang_code, title, word, change
    runs/             one row per finished run, written last

A run that stops early has no row, so the next one does its work again and
overwrites what it left.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.operators import frequency as freq
from wordloom.operators import tokens
from wordloom.plans.incremental import read_or_none
from wordloom.sources import files as src_files
from wordloom.sources import lines as src_lines
from wordloom.sources import stopwords as src_stop
from wordloom.sources import tables
from wordloom.storage import location_key, shared_path

BOOK = ("lang_code", "title")
RUNS = "run bigint, until timestamp, settings string"


def _runs(spark: SparkSession, store: str) -> tuple[int, datetime | None, str | None]:
    """Number, last moment and settings of the newest finished run."""
    runs = read_or_none(spark, f"{store}/runs", RUNS)
    last = runs.orderBy(F.desc("run")).first() if runs is not None else None
    return tuple(last) if last else (0, None, None)


def _changes(spark: SparkSession, store: str, run: int) -> DataFrame:
    """The log of all runs up to ``run``."""
    if run == 0:
        return spark.createDataFrame([], "lang_code string, title string, word string, change bigint")
    return spark.read.parquet(f"{store}/changes").where(F.col("run") <= run).drop("run")


def stored_frequencies(spark: SparkSession, store: str) -> DataFrame:
    """lang_code, word and freq of all current texts, as of the newest finished run."""
    log = _changes(spark, store, _runs(spark, store)[0])
    return log.groupBy("lang_code", "word").agg(F.sum("change").alias("freq")).where("freq > 0")


def apply_changes(spark: SparkSession, root: str, store: str, until: datetime, table: str = "volume_files") -> None:
    """One run: takes the files of ``table`` that were modified after the last
    run's ``until`` and not after this one's.

    A book is a title in a language's directory; of several files the one
    modified last counts, then the one with the largest file_id.  An empty file
    deletes the book.  Fails with the file's name on invalid UTF-8, and if the
    languages or stopword lists are not those the store was made with."""
    run, previous, made_with = _runs(spark, store)
    if previous is not None and until <= previous:
        return
    languages = tables.languages(spark, root)
    requested = src_lines.requested_languages(languages)
    lists = src_stop.lists_by_code(tables.stopword_entries(spark, root))
    used = requested.select("lang_code", "corpus_dir").union(lists)
    settings = str(used.agg(F.sum(F.xxhash64(*used.columns).cast("decimal(38,0)"))).first()[0])
    if made_with not in (None, settings):
        raise ValueError(f"languages or stopword lists have changed since {store} was made: start a new store")

    since = F.col("modified_at") > F.lit(previous) if previous else F.lit(True)
    new = src_files.language_files(tables.read_table(spark, root, table).where(since & (F.col("modified_at") <= F.lit(until))), requested)
    broken = new.where(~F.is_valid_utf8(F.col("content").cast("string"))).select(src_files.file_name()).first()
    if broken:
        raise ValueError(f"invalid UTF-8 in file {broken[0]}")
    newest = (
        new.withColumn("title", src_files.book_title(F.col("rel_path")))
        .groupBy(*BOOK)
        .agg(F.max(F.struct("modified_at", "file_id")).alias("last"))
        .select(*BOOK, "last.file_id")
    )
    lines = src_files.file_lines(new.join(newest, ["lang_code", "file_id"]), keep=BOOK)
    added = freq.word_counts(tokens.content_words(lines, lists, keep=BOOK), BOOK).withColumnRenamed("freq", "change")
    before = _changes(spark, store, run).join(newest.select(*BOOK), list(BOOK), "left_semi").withColumn("change", -F.col("change"))
    changes = added.unionByName(before).groupBy(*BOOK, "word").agg(F.sum("change").alias("change")).where("change <> 0")
    changes.write.mode("overwrite").parquet(f"{store}/changes/run={run + 1}")
    spark.createDataFrame([(run + 1, until, settings)], RUNS).coalesce(1).write.mode("append").parquet(f"{store}/runs")


def frequencies_with_corrections(spark: SparkSession, root: str, store: str | None = None, steps: int = 3) -> DataFrame:
    """Brings the store (default: below the shared checkpoint folder) up to the
    latest file in about ``steps`` runs and returns the frequencies."""
    store = store or shared_path(spark, "frequencies_with_corrections", location_key(root))
    shares = [(i + 1) / steps for i in range(steps)]
    times = tables.read_table(spark, root, "volume_files").select(F.percentile_approx("modified_at", shares).alias("t"), F.max("modified_at").alias("last")).first()
    for until in sorted({*(times["t"] or []), times["last"]} - {None}):
        apply_changes(spark, root, store, until)
    return stored_frequencies(spark, store)
