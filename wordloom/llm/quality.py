"""Document quality by Bradley-Terry ranking.

People, or rules, find it easier to say which of two documents is better than
to grade one.  Each document gets a score, a weighted sum of simple traits of
its text, such that the difference of two scores gives the odds of one being
preferred.  A quantile of the scores then separates what to keep.
"""

from __future__ import annotations

from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.operators.frequency import running_totals

#: Classes of bytes whose shares are traits: capitals, digits, white space, sentence marks, other symbols.
CLASSES = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r\n\v\f", b".,;:?'\"()-", b"!#$%&*+/<=>@[\\]^_`{|}~")
CLASS_OF = np.zeros(256, np.uint8)
for _number, _class in enumerate(CLASSES, 1):
    CLASS_OF[list(_class)] = _number
TRAITS = 13
#: Labelled documents of the rarer kind that are paired with others at a time, and the pairs of each document.
GROUP, PARTNERS = 200, 20


def traits(text: str) -> list[float]:
    """Numbers between about 0 and 1 that describe the whole of ``text``."""
    raw, words = text.encode("utf-8", "replace"), text.split()
    if not words:
        return [0.0] * TRAITS
    shares = np.bincount(CLASS_OF[np.frombuffer(raw, np.uint8)], minlength=6) / len(raw)
    n, lines = len(words), text.split("\n")
    distinct = len(set(words))
    return [
        1.0,
        *shares[1:].tolist(),
        shares[5] > 0.02,
        shares[1] > 0.2,
        sum(map(eq, words, words[1:])) / n,
        distinct / n,
        np.log(distinct) / np.log(n + 1),
        len(set(lines)) / len(lines),
        min(1.0, len(raw) / n / 20),
    ]


def _trait_table(texts: pa.Array) -> np.ndarray:
    return np.array([traits(t.as_py() or "") for t in texts], float).reshape(-1, TRAITS)


def _pairs(good: np.ndarray, poor: np.ndarray) -> np.ndarray:
    """Differences of good and poor rows, each row in ``PARTNERS`` random pairs or more."""
    random, n = np.random.default_rng(0), PARTNERS * max(len(good), len(poor))
    return good[random.permutation(np.arange(n) % len(good))] - poor[random.permutation(np.arange(n) % len(poor))]


def preference_weights(groups: DataFrame, ridge: float = 1e-3) -> np.ndarray:
    """Weights under which good rows outscore poor ones: the smallest logistic
    loss over the differences of random pairs, by Newton's method.

    Each row of ``groups`` has the traits of some ``good`` and some ``poor``
    documents, which are paired with each other.  Every step adds up the slopes
    and curves of all groups; only these sums reach the driver."""

    def sums(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        def add(batches):
            total = np.zeros((TRAITS + 1, TRAITS + 1))
            for batch in batches:
                for good, poor in zip(batch["good"], batch["poor"]):
                    gap = _pairs(*(side.values.flatten().to_numpy().reshape(-1, TRAITS) for side in (good, poor)))
                    wrong = 1 / (1 + np.exp(np.clip(gap @ weights, -30, 30)))
                    total[0, 0] += len(gap)
                    total[0, 1:] += gap.T @ wrong
                    total[1:, 1:] += (gap.T * (wrong * (1 - wrong))) @ gap
            yield pa.RecordBatch.from_arrays([pa.array([total.ravel().tolist()], pa.list_(pa.float64()))], ["sums"])

        parts = groups.mapInArrow(add, "sums array<double>").collect()
        total = np.sum([r.sums for r in parts], axis=0).reshape(TRAITS + 1, TRAITS + 1)
        return total[0, 1:] / total[0, 0], total[1:, 1:] / total[0, 0]

    weights = np.zeros(TRAITS)
    slope, curve = sums(weights)
    square = 4 * np.diag(curve)  # without weights, each pair counts a quarter
    square = np.where(square < 1e-18, 1.0, square)
    for _ in range(25):
        step = np.linalg.solve(curve + ridge * np.diag(square), slope - ridge * square * weights)
        weights = weights + step
        if np.abs(step * np.sqrt(square)).max() < 1e-6:
            break
        slope, curve = sums(weights)
    return weights


def labelled_traits(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``traits`` of every labelled document, whether it is ``good``, and a number
    to ``deal`` it to a group by.  The traits are taken where the texts are, so the
    join with the labels moves a few numbers a document and no text."""

    def table(batches):
        for batch in batches:
            values = pa.array(_trait_table(batch["text"]).tolist(), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], values, batch["deal"]], ["doc_id", "traits", "deal"])

    known = labels.select("doc_id", (F.col("quality") > 0).alias("good")).dropna()
    texts = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("deal"))
    described = texts.mapInArrow(table, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, traits array<double>, deal bigint")
    return described.join(known, "doc_id").select("traits", "good", "deal")


def learn(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> tuple[np.ndarray, float]:
    """Weights and offset of the score, from all ``labels`` (``doc_id`` and
    ``quality``, 1 for good).

    The offset puts the score's ``threshold`` at the quantile of the labelled
    documents' scores that the share of poor ones gives.  Without both kinds of
    label every document scores the share of good ones, or 0.5 without any label.
    """

    rows = labelled_traits(docs, labels).checkpoint()
    count = {r.good: r["count"] for r in rows.groupBy("good").count().collect()}
    good, poor = count.get(True, 0), count.get(False, 0)
    if not good or not poor:
        share = np.clip(good / (good + poor) if good + poor else 0.5, 0.01, 0.99)
        return np.zeros(TRAITS), float(np.log(share / (1 - share)))
    sides = [F.collect_list(F.when(F.col("good") == kind, F.col("traits"))).alias(name) for kind, name in ((True, "good"), (False, "poor"))]
    groups = rows.groupBy(F.pmod("deal", F.lit(max(1, min(good, poor) // GROUP)))).agg(*sides)
    weights = preference_weights(groups.select("good", "poor").where("size(good) > 0 and size(poor) > 0").checkpoint())
    total = F.aggregate(F.zip_with("traits", F.array(*map(F.lit, weights.tolist())), lambda a, b: a * b), F.lit(0.0), lambda a, b: a + b)
    ranked = running_totals(rows.select(total.alias("score")), [], [F.asc("score")], name="row")
    cut = ranked.where(F.col("row").isin(poor, poor + 1)).agg(F.avg("score")).first()[0]
    return weights, float(np.log(threshold / (1 - threshold)) - cut)


def score(text: Column, weights: np.ndarray, offset: float) -> Column:
    """Quality of each text between 0 and 1; null counts as empty."""

    def of(texts: pa.Array) -> pa.Array:
        return pa.array(1 / (1 + np.exp(-np.clip(_trait_table(texts) @ weights + offset, -500, 500))))

    return F.arrow_udf(of, "double").asNondeterministic()(text)
