"""Spreading inputs that arrive in few splits.

A Parquet file is split by row groups, so a small table written as a single
row group is read by one task, and all text work then runs on one core.  Where
that matters, set ``spark.wordloom.spreadInputs`` to ``true``: every input is
then shuffled over the cluster's default parallelism before its text is read.
It is off by default, because large tables have splits enough and their text
is better left where it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

SETTING = "spark.wordloom.spreadInputs"


def spread(df: DataFrame) -> DataFrame:
    """``df``, spread round-robin if the session's setting asks for it."""
    if df.isStreaming or df.sparkSession.conf.get(SETTING, "false") != "true":
        return df
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)
