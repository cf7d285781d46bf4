"""Distributed ranking and top-k against brute force."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from wordloom.operators import frequency as freq


def _counts(spark, n_groups=4, n_words=500, seed=7):
    rnd = random.Random(seed)
    rows = []
    for g in range(n_groups):
        for i in range(n_words // (g + 1)):
            # Many ties: frequencies from a small range.
            rows.append((f"g{g}", f"w{rnd.randrange(10**6):06d}{i}", rnd.choice([1, 1, 1, 2, 2, 3, 5, 8])))
    # A group with one word and a word repeated across groups.
    rows.append(("solo", "only", 4))
    rows.append(("g0", "shared", 9))
    rows.append(("g1", "shared", 9))
    return spark.createDataFrame(rows, "lang_code string, word string, freq long")


def _brute(counts, by):
    w = Window.partitionBy(*by).orderBy(F.desc("freq"), F.asc("word"))
    return counts.select(*by, F.row_number().over(w).cast("long").alias("rank"), "word", "freq")


def test_rank_words_matches_window_ranking(spark):
    counts = _counts(spark)
    for partitions in (1, 3, 16):
        got = sorted(freq.rank_words(counts, ("lang_code",), partitions=partitions).collect())
        want = sorted(_brute(counts, ("lang_code",)).collect())
        assert got == want


def test_rank_words_single_corpus(spark):
    counts = _counts(spark, n_groups=1).drop("lang_code").dropDuplicates(["word"])
    got = sorted(freq.rank_words(counts, (), partitions=5).collect())
    w = Window.orderBy(F.desc("freq"), F.asc("word"))
    want = sorted(counts.select(F.row_number().over(w).cast("long").alias("rank"), "word", "freq").collect())
    assert got == want


def test_top_words_is_prefix_of_full_ranking(spark):
    counts = _counts(spark)
    top = sorted(freq.top_words(counts, 10, ("lang_code",)).collect())
    full = sorted(r for r in _brute(counts, ("lang_code",)).collect() if r.rank <= 10)
    assert top == full


def test_top_words_plan_limits_before_the_shuffle(spark):
    counts = _counts(spark)
    plan = freq.top_words(counts, 10, ("lang_code",))._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_summary_total_is_sum_of_counts(spark):
    counts = _counts(spark)
    got = {r.lang_code: r.total_words for r in freq.summarize(counts, 10, ("lang_code",)).collect()}
    want = {r.lang_code: r.t for r in counts.groupBy("lang_code").agg(F.sum("freq").alias("t")).collect()}
    assert got == want


def test_running_totals_match_window_sums(spark):
    rows = [(g, i, (i * 7) % 5 + 1) for g in ("a", "b", "c") for i in range(200)] + [("d", 0, 9)]
    df = spark.createDataFrame(rows, "g string, i long, w long")
    got = sorted(
        (r.g, r.i, r.running) for r in freq.running_totals(df, ("g",), [F.desc("i")], weight=F.col("w"), partitions=7).collect()
    )
    win = Window.partitionBy("g").orderBy(F.desc("i")).rowsBetween(Window.unboundedPreceding, 0)
    want = sorted((r.g, r.i, r.s) for r in df.withColumn("s", F.sum("w").over(win)).collect())
    assert got == want
