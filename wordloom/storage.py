"""Where jobs keep files that must outlive a task: the shared checkpoint
folder the cluster names in ``spark.checkpoint.dir``.

Lineage is cut with ``DataFrame.checkpoint()`` (which writes there) or with
tables written below it, never with machine-local folders, so a lost
executor costs only recomputation of unfinished tasks.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; an error if none is set."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder on shared storage "
            "(HDFS, S3, ...) that every executor can reach"
        )
    return base.rstrip("/")


def shared_path(spark: SparkSession, *parts: str) -> str:
    """A path below ``<spark.checkpoint.dir>/wordloom``."""
    return "/".join([checkpoint_root(spark), "wordloom", *parts])


def location_key(location: str) -> str:
    """A short stable name for an input location, so that default outputs
    of runs over different inputs never share a folder."""
    return hashlib.sha1(location.encode("utf-8")).hexdigest()[:16]
