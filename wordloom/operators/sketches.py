"""Approximate statistics with bounded memory.

* Distinct words: HyperLogLog++ (``approx_count_distinct``), merged from
  per-task partial sketches; the vocabulary is never shuffled.
* Quantiles of per-word counts: ``percentile_approx`` (a mergeable
  quantile summary) over the counts table.
* Frequent words: Misra-Gries summaries.  Every task folds its words into
  at most ``capacity`` counters per group, a large chunk of words at a
  time, and ships only those, so the shuffle carries at most
  ``tasks x groups x capacity`` rows instead of the vocabulary.  Summaries
  from different tasks are merged by adding counters (Agarwal et al.,
  "Mergeable Summaries", PODS 2012).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

LANG = ("lang_code",)


def approx_distinct_words(words: DataFrame, by: Sequence[str] = LANG, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct words per group, as a double."""
    return words.groupBy(*by).agg(
        F.approx_count_distinct("word", rsd).cast("double").alias("distinct_words_estimate")
    )


def approx_count_quantiles(
    counts: DataFrame,
    probabilities: Sequence[float] = (0.5, 0.9, 0.99),
    names: Sequence[str] = ("q50", "q90", "q99"),
    by: Sequence[str] = LANG,
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate quantiles of the per-word counts of each group.

    Each result is one of the counts, and its rank is within
    ``1/accuracy`` of the number of distinct words from the exact rank."""
    q = F.percentile_approx("freq", list(probabilities), accuracy)
    out = counts.groupBy(*by).agg(q.alias("_q"))
    return out.select(*by, *[F.col("_q")[i].cast("long").alias(n) for i, n in enumerate(names)])


# Words collected from Arrow batches before they are folded into the
# summary; each fold is one vectorised group-by over at most this many rows
# plus the kept counters.
FOLD_ROWS = 500_000


def _misra_gries(keys: list[str], capacity: int, fold_rows: int = FOLD_ROWS):
    """Per-task Misra-Gries summary over Arrow batches of (keys..., word).

    Emits (keys..., word, count, slack) rows: one per kept counter with
    slack 0, and one per group with word null, count 0 and slack equal to
    the total amount subtracted from that group's counters in this task.
    Every counter under-counts its word by at most the group's slack, and a
    word without a counter occurred at most that often in the task.

    Everything the executors run is defined inside this function, so it
    travels with the task and needs no import of this package there.
    """

    def _prune(counters: pd.DataFrame, keys: list[str], capacity: int) -> tuple[pd.DataFrame, pd.DataFrame]:
        """Cut every group down to ``capacity`` counters: subtract the group's
        (capacity + 1)-th largest count from all its counters and drop those
        left at zero or below.  Returns the counters and the amount cut per
        group."""
        ordered = counters.sort_values(
            [*keys, "count"], ascending=[True] * len(keys) + [False], na_position="first", kind="stable"
        )
        position = ordered.groupby(keys, sort=False, dropna=False).cumcount()
        cut = ordered.loc[position == capacity, [*keys, "count"]].rename(columns={"count": "cut"})
        if cut.empty:
            return counters, cut
        merged = ordered.merge(cut, on=keys, how="left")
        merged["count"] = merged["count"] - merged["cut"].fillna(0).astype("int64")
        return merged.loc[merged["count"] > 0, [*keys, "word", "count"]], cut

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.DataFrame(columns=[*keys, "word", "count"])
        slack: list[pd.DataFrame] = []
        pending: list[pd.DataFrame] = []
        pending_rows = 0

        def fold() -> None:
            nonlocal counters, pending, pending_rows
            fresh = pd.concat(pending, ignore_index=True).groupby([*keys, "word"], dropna=False).size()
            fresh = fresh.rename("count").reset_index()
            both = pd.concat([counters, fresh], ignore_index=True)
            both["count"] = both["count"].astype("int64")
            summed = both.groupby([*keys, "word"], dropna=False, sort=False)["count"].sum().reset_index()
            counters, cut = _prune(summed, keys, capacity)
            if not cut.empty:
                slack.append(cut)
            pending, pending_rows = [], 0

        for batch in batches:
            if batch.empty:
                continue
            pending.append(batch[[*keys, "word"]])
            pending_rows += len(batch)
            if pending_rows >= fold_rows:
                fold()
        if pending:
            fold()
        frames = []
        if len(counters):
            kept = counters.copy()
            kept["slack"] = 0
            frames.append(kept)
        if slack:
            total = pd.concat(slack, ignore_index=True).groupby(keys, dropna=False)["cut"].sum().reset_index()
            total = total.rename(columns={"cut": "slack"})
            total["word"] = None
            total["count"] = 0
            frames.append(total)
        if frames:
            out = pd.concat(frames, ignore_index=True)[[*keys, "word", "count", "slack"]]
            out["count"] = out["count"].astype("int64")
            out["slack"] = out["slack"].astype("int64")
            yield out

    return run


def approx_top_words(
    words: DataFrame,
    k: int = 10,
    by: Sequence[str] = LANG,
    capacity: int = 2000,
    fold_rows: int = FOLD_ROWS,
) -> DataFrame:
    """Estimated top ``k`` words per group: group columns, rank, word,
    freq_estimate.

    For a group with N words spread over any number of tasks, every
    estimate satisfies ``f <= freq_estimate <= f + N / (capacity + 1)``
    (the counters under-count by at most the subtracted slack, which is
    added back), and every word whose count exceeds that bound is among the
    kept counters."""
    keys = list(by)
    schema = T.StructType(
        [*[words.schema[c] for c in keys]]
        + [
            T.StructField("word", T.StringType()),
            T.StructField("count", T.LongType()),
            T.StructField("slack", T.LongType()),
        ]
    )
    partial = words.select(*keys, "word").mapInPandas(_misra_gries(keys, capacity, fold_rows), schema)
    # One aggregate merges the counters (word set) and the slack (word null).
    # It holds at most tasks x groups x capacity rows; checkpointing it
    # makes both halves below read one copy, so the summaries are built once.
    merged = (
        partial.groupBy(*keys, "word")
        .agg(F.sum("count").alias("count"), F.sum("slack").alias("slack"))
        .checkpoint(eager=True)
    )
    slack = merged.where(F.col("word").isNull()).select(*keys, F.col("slack").alias("_slack"))
    estimates = (
        merged.where(F.col("word").isNotNull())
        .join(slack, keys, "left")
        .select(*keys, "word", (F.col("count") + F.coalesce("_slack", F.lit(0))).alias("freq_estimate"))
    )
    w = Window.partitionBy(*keys).orderBy(F.desc("freq_estimate"), F.asc("word"))
    return (
        estimates.withColumn("rank", F.row_number().over(w).cast("long"))
        .where(F.col("rank") <= k)
        .select(*keys, "rank", "word", "freq_estimate")
    )
