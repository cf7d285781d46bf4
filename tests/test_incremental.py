"""The incremental frequency store equals a full recount."""

import tempfile

from pyspark.sql import functions as F

from wordloom.plans import files as file_jobs
from wordloom.plans import incremental


def _as_set(df):
    return {(r.lang_code, r.word, r.freq) for r in df.collect()}


def test_runs_merge_to_full_recount_and_reruns_change_nothing(spark, medium):
    store = tempfile.mkdtemp(prefix="wordloom-store-")
    cutoffs = incremental.pending_cutoffs(spark, medium, store, steps=3)
    assert len(cutoffs) >= 2 and cutoffs == sorted(cutoffs)
    merged = 0
    for c in cutoffs:
        merged += incremental.refresh(spark, medium, store, c)
    want = _as_set(file_jobs.word_counts_by_language_from_files(spark, medium))
    assert _as_set(incremental.stored_table(spark, store)) == want
    # A rerun at the last cut-off finds nothing new.
    assert incremental.refresh(spark, medium, store, cutoffs[-1]) == 0
    assert _as_set(incremental.stored_table(spark, store)) == want
    assert merged > 0


def test_run_stopped_before_its_record_is_redone(spark, medium):
    store = tempfile.mkdtemp(prefix="wordloom-store-")
    cutoffs = incremental.pending_cutoffs(spark, medium, store, steps=2)
    incremental.refresh(spark, medium, store, cutoffs[0])
    # A stopped run: its table version was written, its run record was not.
    partial = incremental.stored_table(spark, store).withColumn("freq", F.col("freq") * 100)
    partial.withColumn("version", F.lit(2).cast("long")).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("version").parquet(f"{store}/table")
    incremental.refresh(spark, medium, store, cutoffs[-1])
    assert _as_set(incremental.stored_table(spark, store)) == _as_set(file_jobs.word_counts_by_language_from_files(spark, medium))
