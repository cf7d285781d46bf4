"""Counting, ranking and summarising words per group.

``by`` names the grouping columns: ``("lang_code",)`` for one result per
language, ``("book",)`` per book, ``()`` for a single corpus.  The same code
serves all of them; an empty ``by`` is run as one constant group.

Ranking order is frequency descending, then word in code-point order (Spark
compares strings by their UTF-8 bytes, which is code-point order), so every
rank is well defined.

Scale notes:

* ``word_counts`` is a two-phase hash aggregate: a hot word is pre-combined
  in every map task, so no task receives more than one row per hot word and
  map partition.
* ``top_words`` filters ``row_number() <= k``; Spark plans this as a
  ``WindowGroupLimit`` before the shuffle, so each map task ships at most
  ``k`` rows per group and a large group never lands whole in one task.
* ``rank_words`` numbers whole vocabularies without a per-group window
  (see ``running_totals``): it range-partitions the counts over all tasks,
  numbers rows inside each task, and adds per-task offsets computed from a
  small table of task spans.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_ALL = "_corpus"

TOP_WORDS_TYPE = T.ArrayType(
    T.StructType([T.StructField("word", T.StringType()), T.StructField("freq", T.LongType())])
)


def _keys(df: DataFrame, by: Sequence[str]) -> tuple[DataFrame, list[str]]:
    if by:
        return df, list(by)
    return df.withColumn(_ALL, F.lit(0)), [_ALL]


def _drop_all(df: DataFrame) -> DataFrame:
    return df.drop(_ALL) if _ALL in df.columns else df


def rank_order() -> list[Column]:
    """Frequency descending, then word ascending."""
    return [F.desc("freq"), F.asc("word")]


def word_counts(words: DataFrame, by: Sequence[str] = ("lang_code",)) -> DataFrame:
    """One row per (group, word): ``freq``, the number of occurrences."""
    return words.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("freq"))


def total_words(counts: DataFrame, by: Sequence[str] = ("lang_code",)) -> DataFrame:
    """One row per group with at least one word: ``total_words``."""
    if not by:
        return counts.agg(F.coalesce(F.sum("freq"), F.lit(0)).cast("long").alias("total_words"))
    return counts.groupBy(*by).agg(F.sum("freq").cast("long").alias("total_words"))


def top_words(counts: DataFrame, k: int = 10, by: Sequence[str] = ("lang_code",)) -> DataFrame:
    """The first ``k`` words of each group: group columns, rank, word, freq."""
    if not by:
        ranked = counts.orderBy(*rank_order()).limit(k)
        w = Window.orderBy(*rank_order())
        return ranked.select(F.row_number().over(w).cast("long").alias("rank"), "word", "freq")
    w = Window.partitionBy(*by).orderBy(*rank_order())
    return (
        counts.withColumn("rank", F.row_number().over(w).cast("long"))
        .where(F.col("rank") <= k)
        .select(*by, "rank", "word", "freq")
    )


def running_totals(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    weight: Column | None = None,
    partitions: int | None = None,
    name: str = "running",
) -> DataFrame:
    """``df`` plus column ``name``: per group of ``by``, the sum of
    ``weight`` (default 1, giving a row number) over the group's rows up to
    and including this one in ``order``, which must be a total order within
    a group.

    Computed without a per-group window: the rows are range-partitioned on
    (group, order) over ``partitions`` tasks (default: the session's
    shuffle partitions) and checkpointed, so both passes below read one
    copy; sums are taken within each (task, group) piece, and the group's
    total in earlier tasks is added from a small table with one row per
    (task, group) pair.  No task ever holds a whole group.  Row numbers
    (no ``weight``) come from each row's position in its sorted task, with
    no further shuffle; weighted sums use a window over the pieces.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed, keys = _keys(df, by)
    full_order = [*[F.asc(c) for c in keys], *order]
    ranged = keyed.repartitionByRange(n, *full_order)
    if weight is None:
        pieces = (
            ranged.sortWithinPartitions(*full_order)
            .withColumn("_task", F.spark_partition_id())
            .withColumn("_row", F.monotonically_increasing_id())
            .checkpoint(eager=True)
        )
        spans = pieces.groupBy("_task", *keys).agg(
            F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_piece")
        )
        within = F.col("_row") - F.col("_first") + 1
        helper = ["_row", "_first"]
    else:
        pieces = ranged.withColumn("_w", weight).withColumn("_task", F.spark_partition_id()).checkpoint(eager=True)
        spans = pieces.groupBy("_task", *keys).agg(F.sum("_w").alias("_piece"), F.lit(0).alias("_first"))
        frame = Window.partitionBy("_task", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
        within = F.sum("_w").over(frame)
        helper = ["_w", "_first"]
    earlier = Window.partitionBy(*keys).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("_before", F.coalesce(F.sum("_piece").over(earlier), F.lit(0)))
    spans = spans.select("_task", *keys, "_first", "_before")
    out = (
        pieces.join(spans, ["_task", *keys])
        .withColumn(name, F.col("_before") + within)
        .drop("_task", "_before", *helper)
    )
    return _drop_all(out)


def rank_words(
    counts: DataFrame,
    by: Sequence[str] = ("lang_code",),
    partitions: int | None = None,
) -> DataFrame:
    """Every word of every group with its rank (1, 2, 3, ... per group),
    frequency descending then word, by :func:`running_totals`."""
    ranked = running_totals(counts, by, rank_order(), partitions=partitions, name="rank")
    return ranked.select(*by, F.col("rank").cast("long").alias("rank"), "word", "freq")


def pack_top_words(top: DataFrame, by: Sequence[str] = ("lang_code",)) -> DataFrame:
    """Ranked rows packed into one ordered list per group:
    ``top_words array<struct<word, freq>>``.  Groups hold at most k rows."""
    df, keys = _keys(top, by)
    packed = df.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct("rank", "word", "freq"))).alias("_ranked")
    )
    packed = packed.select(
        *keys,
        F.transform("_ranked", lambda s: F.struct(s["word"].alias("word"), s["freq"].alias("freq"))).alias(
            "top_words"
        ),
    )
    return _drop_all(packed)


def summarize(
    counts: DataFrame,
    k: int = 10,
    by: Sequence[str] = ("lang_code",),
    groups: DataFrame | None = None,
) -> DataFrame:
    """Per group: ``top_words`` (first k, in rank order), ``total_words``
    and ``distinct_words``.

    The top rows (at most k per group, limited before the shuffle) and the
    counts are stacked and folded in one aggregate: counts add to the total
    and to the number of distinct words, top rows to the list.  With ``groups`` (a DataFrame holding the
    ``by`` columns and any extra columns to carry), every listed group gets
    a row, with ``[]`` and 0 when it has no words.  Without it, groups with
    words get a row; an empty ``by`` always gives exactly one row.
    """
    keys = list(by)
    if keys:
        w = Window.partitionBy(*keys).orderBy(*rank_order())
        top = counts.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= k)
    else:
        top = counts.orderBy(*rank_order()).limit(k)
        top = top.withColumn("_rank", F.row_number().over(Window.orderBy(*rank_order())))
    stacked = counts.select(*keys, F.lit(None).cast("int").alias("_rank"), "word", "freq").unionByName(
        top.select(*keys, F.col("_rank").cast("int").alias("_rank"), "word", "freq")
    )
    folds = [
        F.sum(F.when(F.col("_rank").isNull(), F.col("freq"))).cast("long").alias("total_words"),
        F.count(F.when(F.col("_rank").isNull(), True)).alias("distinct_words"),
        F.sort_array(
            F.collect_list(F.when(F.col("_rank").isNotNull(), F.struct("_rank", "word", "freq")))
        ).alias("_ranked"),
    ]
    result = stacked.groupBy(*keys).agg(*folds) if keys else stacked.agg(*folds)
    if groups is not None:
        result = groups.join(result, keys, "left")
    result = result.withColumn(
        "top_words",
        F.coalesce(
            F.transform("_ranked", lambda s: F.struct(s["word"].alias("word"), s["freq"].alias("freq"))),
            F.array().cast(TOP_WORDS_TYPE),
        ),
    ).withColumn("total_words", F.coalesce(F.col("total_words"), F.lit(0)).cast("long")).withColumn(
        "distinct_words", F.coalesce(F.col("distinct_words"), F.lit(0)).cast("long")
    )
    return result.drop("_ranked")


def top_line(name: Column, top: Column, k: int = 10) -> Column:
    """'top <k> words for language <name>: [w=n, w=n] ' (trailing space)."""
    pairs = F.array_join(F.transform(top, lambda s: F.concat(s["word"], F.lit("="), s["freq"].cast("string"))), ", ")
    return F.concat(F.lit(f"top {k} words for language "), name, F.lit(": ["), pairs, F.lit("] "))


def total_line(total: Column) -> Column:
    """'total number of words: <n>'."""
    return F.concat(F.lit("total number of words: "), total.cast("string"))
