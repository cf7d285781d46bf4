"""Readers for the input tables.

Each table is one Parquet dataset named ``<root>/<name>.parquet``.  Readers
return lazy DataFrames; column pruning and filters reach the Parquet scan
through Catalyst.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from wordloom.operators.partitioning import spread


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under folder ``root``."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of folder ``root``."""
    return spark.read.parquet(table_path(root, name))


def text_lines(spark: SparkSession, root: str) -> DataFrame:
    """Book lines: line_id, book, lang, line_no, text, loaded_at.

    Spread over the default parallelism when stored in fewer splits."""
    return spread(read_table(spark, root, "text_lines"))


def languages(spark: SparkSession, root: str) -> DataFrame:
    """Language configuration: lang_code, lang_name, corpus_dir,
    stopword_file, in_run, run_order."""
    return read_table(spark, root, "languages")


def stopword_entries(spark: SparkSession, root: str) -> DataFrame:
    """Stopword file lines: entry_id, list_file, lang_code, line_no, entry."""
    return read_table(spark, root, "stopword_entries")


def corpus_files(spark: SparkSession, root: str) -> DataFrame:
    """Stored files: file_id, lang_dir, rel_path, content, size_bytes,
    modified_at.

    Spread over the default parallelism when stored in fewer splits."""
    return spread(read_table(spark, root, "corpus_files"))


def line_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Arriving messages: arrival_id, channel, lang, text, event_time,
    arrival_time."""
    return read_table(spark, root, "line_arrivals")


def documents(spark: SparkSession, root: str) -> DataFrame:
    """Shared documents: doc_id, text, lang, source, n_chars.

    Spread over the default parallelism when stored in fewer splits."""
    return spread(read_table(spark, root, "documents"))
