"""Vocabulary statistics over a (group, word, freq) counts table.

All of these aggregate the counts table, which is already one row per
distinct word, so none of them touches the raw text again.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordloom.operators.frequency import running_totals

LANG = ("lang_code",)


def vocabulary_size(counts: DataFrame, by: Sequence[str] = LANG) -> DataFrame:
    """total_words, distinct_words, hapax_words (seen once) and
    type_token_ratio per group."""
    return counts.groupBy(*by).agg(
        F.sum("freq").cast("long").alias("total_words"),
        F.count(F.lit(1)).alias("distinct_words"),
        F.count(F.when(F.col("freq") == 1, True)).alias("hapax_words"),
    ).withColumn("type_token_ratio", F.col("distinct_words") / F.col("total_words"))


def frequency_spectrum(counts: DataFrame, by: Sequence[str] = LANG) -> DataFrame:
    """For each frequency value of a group: how many words have it."""
    return counts.groupBy(*by, "freq").agg(F.count(F.lit(1)).alias("words"))


def word_length_distribution(counts: DataFrame, by: Sequence[str] = LANG) -> DataFrame:
    """Occurrences and distinct words per word length in code points."""
    return counts.groupBy(*by, F.length("word").alias("length")).agg(
        F.sum("freq").cast("long").alias("occurrences"),
        F.count(F.lit(1)).alias("distinct_words"),
    )


def word_spread(counts: DataFrame, min_groups: int = 2) -> DataFrame:
    """Words found in at least ``min_groups`` groups: word, number of
    groups, occurrences over all groups.  Counts hold one row per (group,
    word), so the number of rows per word is the number of groups."""
    return (
        counts.groupBy("word")
        .agg(F.count(F.lit(1)).alias("languages"), F.sum("freq").cast("long").alias("freq"))
        .where(F.col("languages") >= min_groups)
    )


def distinctive_words(counts: DataFrame, k: int = 10, by: str = "lang_code") -> DataFrame:
    """The ``k`` words most over-represented in each group against all the
    others: group, rank, word, freq and z.

    z is the log-odds ratio with an informative Dirichlet prior (Monroe,
    Colaresi and Quinn, "Fightin' Words", Political Analysis 2008), divided
    by its standard deviation; the prior for a word is its count over all
    groups.  Word totals come from one aggregate joined back on the word;
    group totals are one row per group.
    """
    word_totals = counts.groupBy("word").agg(F.sum("freq").alias("_yw"))
    # One row per group; the grand total is summed over those few rows.
    group_totals = counts.groupBy(by).agg(F.sum("freq").alias("_ni"))
    group_totals = group_totals.withColumn("_n", F.sum("_ni").over(Window.partitionBy()))
    df = counts.join(word_totals, "word").join(group_totals, by)
    y_in = F.col("freq")
    prior = F.col("_yw")
    y_out = F.col("_yw") - F.col("freq")
    n_in = F.col("_ni")
    n_out = F.col("_n") - F.col("_ni")
    a0 = F.col("_n")
    delta = F.log((y_in + prior) / (n_in + a0 - y_in - prior)) - F.log(
        (y_out + prior) / (n_out + a0 - y_out - prior)
    )
    z = delta / F.sqrt(1 / (y_in + prior) + 1 / (y_out + prior))
    scored = df.select(by, "word", "freq", z.alias("z"))
    w = Window.partitionBy(by).orderBy(F.desc("z"), F.asc("word"))
    return (
        scored.withColumn("rank", F.row_number().over(w).cast("long"))
        .where(F.col("rank") <= k)
        .select(by, "rank", "word", "freq", "z")
    )


# ------------------------------------------------------------------ Zipf fit

# Terms k < _EXACT_TERMS of sum k^-s are added exactly; the rest of the sum
# is taken by the Euler-Maclaurin formula, whose error at this cut-off is far
# below double precision for every s in the search range.
_EXACT_TERMS = 50


def _log_gamma(x: Column) -> Column:
    """ln Gamma(x) for x >= 1: Stirling's series at x + 8, shifted back."""
    y = x + 8
    series = (
        (y - 0.5) * F.log(y)
        - y
        + 0.5 * math.log(2 * math.pi)
        + 1 / (12 * y)
        - 1 / (360 * F.pow(y, 3))
        + 1 / (1260 * F.pow(y, 5))
        - 1 / (1680 * F.pow(y, 7))
    )
    shift = F.log(x)
    for i in range(1, 8):
        shift = shift + F.log(x + i)
    return series - shift


def _harmonic(v: Column, s: Column) -> Column:
    """sum_{k=1..v} k^-s (generalised harmonic number)."""
    m = _EXACT_TERMS
    head = F.aggregate(
        F.sequence(F.lit(1).cast("long"), F.least(v, F.lit(m - 1)).cast("long")),
        F.lit(0.0),
        lambda acc, k: acc + F.pow(k.cast("double"), -s),
    )
    vd = v.cast("double")
    integral = F.when(F.abs(s - 1) < 1e-12, F.log(vd / m)).otherwise(
        (F.pow(vd, 1 - s) - F.lit(float(m)) ** (1 - s)) / (1 - s)
    )
    tail = (
        integral
        + (F.pow(F.lit(float(m)), -s) + F.pow(vd, -s)) / 2
        + s / 12 * (F.pow(F.lit(float(m)), -s - 1) - F.pow(vd, -s - 1))
        - s * (s + 1) * (s + 2) / 720 * (F.pow(F.lit(float(m)), -s - 3) - F.pow(vd, -s - 3))
    )
    return F.when(v < m, head).otherwise(head + tail)


def zipf_exponent(
    counts: DataFrame,
    by: Sequence[str] = LANG,
    low: float = 0.01,
    high: float = 5.0,
) -> DataFrame:
    """Maximum-likelihood Zipf exponent per group.

    With the counts ranked 1..V, the log-likelihood of exponent s is
    ``-s * sum_r c_r ln r - N ln H(V, s)``.  The first sum depends only on
    the frequency spectrum: the words of frequency c occupy a contiguous
    block of ranks, whose log-sum is a difference of log-gamma values, so
    it is computed from the spectrum table (one row per distinct
    frequency), never from a ranking of the whole vocabulary.  The likelihood is concave in s; it is maximised
    on a coarse grid over [low, high] and then on a fine grid around the
    best coarse point.  Groups with fewer than two words get no row.
    """
    spectrum = counts.groupBy(*by, "freq").agg(F.count(F.lit(1)).alias("_n"))
    # Words of higher frequency come first; running_totals adds them up
    # without holding a whole spectrum in one task.
    spectrum = running_totals(spectrum, by, [F.desc("freq")], weight=F.col("_n"), name="_through")
    spectrum = spectrum.withColumn("_start", F.col("_through") - F.col("_n") + 1)
    block = F.col("freq") * (_log_gamma(F.col("_start") + F.col("_n")) - _log_gamma(F.col("_start")))
    stats = (
        spectrum.groupBy(*by)
        .agg(
            F.sum("_n").cast("long").alias("vocabulary"),
            F.sum(F.col("freq") * F.col("_n")).cast("long").alias("total_words"),
            F.sum(block).alias("_a"),
        )
        .where(F.col("vocabulary") >= 2)
    )

    def best(df: DataFrame, grid: Column) -> DataFrame:
        s = F.col("_s")
        loglik = -s * F.col("_a") - F.col("total_words") * F.log(_harmonic(F.col("vocabulary"), s))
        return (
            df.withColumn("_s", F.explode(grid))
            .withColumn("_ll", loglik)
            .groupBy(*by, "vocabulary", "total_words", "_a")
            .agg(F.max_by("_s", "_ll").alias("_best"))
        )

    coarse_step = 0.01
    steps = int(round((high - low) / coarse_step))
    coarse = best(
        stats, F.transform(F.sequence(F.lit(0), F.lit(steps)), lambda i: F.lit(low) + i * coarse_step)
    )
    fine_step = 1e-5
    fine_steps = int(round(2 * coarse_step / fine_step))
    fine_grid = F.filter(
        F.transform(
            F.sequence(F.lit(0), F.lit(fine_steps)),
            lambda i: F.col("_best") - coarse_step + i * fine_step,
        ),
        lambda x: (x >= low) & (x <= high),
    )
    fine = best(coarse, fine_grid)
    return fine.select(*by, "vocabulary", "total_words", F.col("_best").alias("s"))
