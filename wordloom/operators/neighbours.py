"""The nearest neighbours of every item of a group, exactly, in blocks.

Items are dealt out to blocks of bounded size, and every pair of blocks is
compared by one task, which keeps only the best few for each item.  So no table
of all pairs is ever made, and more items mean more tasks, not larger ones.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 500
DECIMALS = 6
#: Differences held at a time while two blocks are compared.
CELLS = 1 << 22


def mean_difference(ones: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Mean absolute difference of every one of ``ones`` to every one of ``others``."""
    rows = max(1, CELLS // max(1, others.size))
    parts = [np.abs(ones[i : i + rows, None] - others).mean(axis=2) for i in range(0, len(ones), rows)]
    return np.concatenate(parts)


def cosine_distance(ones: np.ndarray, others: np.ndarray) -> np.ndarray:
    """1 minus the cosine; a zero vector is at distance 1 from everything."""
    ones, others = (x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-300) for x in (ones, others))
    return 1 - ones @ others.T


def nearest(items: DataFrame, k: int, distance=mean_difference, by: Sequence[str] = ("lang_code",), block: int = BLOCK) -> DataFrame:
    """The ``k`` nearest other items of the same group: group columns, name,
    rank, neighbour, distance.

    ``items`` has the ``by`` columns, ``name`` (unique in its group) and
    ``vector`` (array<double>, of one length).  Distances count as equal if they
    agree to 6 decimals; the neighbour that comes first in code-point order is
    then the nearer one.
    """
    keys = list(by)
    schema = items.select(*keys, "name").schema
    names = schema["name"].dataType.simpleString()

    def compare(pair: pa.Table) -> pa.Table:
        name, own = np.array(pair["name"].to_pylist(), object), pair["block"].to_numpy()
        vectors = np.array(pair["vector"].to_pylist(), np.float64).reshape(len(name), -1)
        order = np.array(sorted(range(len(name)), key=name.__getitem__), np.int64)
        name, own, vectors = name[order], own[order], vectors[order]
        found = []
        low, high = pair["low"][0].as_py(), pair["high"][0].as_py()
        for one, other in {(low, high), (high, low)}:
            mine, theirs = np.flatnonzero(own == one), np.flatnonzero(own == other)
            if not len(mine) or not len(theirs):
                continue
            apart = distance(vectors[mine], vectors[theirs])
            apart[mine[:, None] == theirs] = np.inf
            best = np.argsort(np.round(apart, DECIMALS), axis=1, kind="stable")[:, :k]
            near = np.take_along_axis(apart, best, axis=1)
            row, column = np.nonzero(np.isfinite(near))
            found.append((name[mine[row]], name[theirs[best[row, column]]], near[row, column]))
        one, other, apart = (np.concatenate(x) for x in zip(*found)) if found else [[]] * 3
        group = [pa.array([pair[c][0].as_py()] * len(one), pair[c].type) for c in keys]
        return pa.table([*group, pa.array(one, pair["name"].type), pa.array(other, pair["name"].type), pa.array(apart, pa.float64())], [*keys, "name", "neighbour", "distance"])

    sizes = items.groupBy(*keys).agg(F.ceil(F.count("*") / block).alias("blocks"))
    dealt = items.join(sizes, keys).withColumn("block", F.pmod(F.xxhash64("name"), "blocks"))
    pairs = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
    pairs = pairs.select(*keys, "name", "vector", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    output = ", ".join([*(f"{c} {schema[c].dataType.simpleString()}" for c in keys), f"name {names}", f"neighbour {names}", "distance double"])
    found = pairs.groupBy(*keys, "low", "high").applyInArrow(compare, output)
    best = Window.partitionBy(*keys, "name").orderBy(F.round("distance", DECIMALS), "neighbour")
    ranked = found.withColumn("rank", F.row_number().over(best).cast("bigint")).where(F.col("rank") <= k)
    return ranked.select(*keys, "name", "rank", "neighbour", "distance")
