"""Near-duplicate embeddings by NN-descent.

Every vector keeps a short list of its nearest neighbours.  A round brings the
neighbours of each vector together, in both directions, and lets them compare
with each other: neighbours of neighbours are often neighbours.  Lists start
from groups of vectors on the same side of random planes.

Lists too short for all of a vector's links are saturated.  For those the list
is enlarged to the vector's whole component, within which all links are then
counted in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordloom.llm.components import connected_components

PAIR = "a bigint, b bigint, cosine double"


def _groups(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rows with equal ``key`` that stand together, at most ``most`` at once,
    with their unit vectors as a matrix."""

    rest = None
    for batch in chain(batches, [None]):
        if batch is not None:
            rows = pa.Table.from_batches([batch])
            rest = rows if rest is None else pa.concat_tables([rest, rows])
        if rest is None or not rest.num_rows:
            continue
        keys, start = rest["key"].to_numpy(), 0
        for end in [*(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]:
            whole = end < len(keys) or batch is None
            while start < end and (whole or end - start >= most):
                size = min(most, end - start)
                yield _with_matrix(rest.slice(start, size))
                start += size
        rest = rest.slice(start)


def _with_matrix(rows: pa.Table) -> tuple[pa.Table, np.ndarray]:
    flat = rows["v"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    matrix = flat.astype(np.float64).reshape(rows.num_rows, -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)  # so that squares stay in range
    return rows, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _compare(groups: DataFrame, k: int, threshold: float) -> DataFrame:
    """For each row of a sorted run of ``key``: its ``k`` nearest others there,
    and the smallest id there that it links with."""

    def nearest(batches):
        for rows, unit in _groups(batches, 256):
            n = rows.num_rows
            if n < 2:
                continue
            ids, cosine = rows["id"].to_numpy(), unit @ unit.T
            np.fill_diagonal(cosine, -2)
            best = np.argpartition(-cosine, min(k, n - 1) - 1, axis=1)[:, :k]
            lowest = np.where(cosine >= threshold, ids, np.iinfo(np.int64).max).argmin(axis=1)
            picks = np.column_stack((best, lowest))
            a, values = np.repeat(ids, picks.shape[1]), np.take_along_axis(cosine, picks, 1).ravel()
            real = values > -2
            yield pa.RecordBatch.from_arrays([pa.array(x[real]) for x in (a, ids[picks].ravel(), values)], ["a", "b", "cosine"])

    return groups.select("key", "id", "v").mapInArrow(nearest, PAIR)


def _planes(points: DataFrame, tables: int, bits: int, seed: int) -> DataFrame:
    """Each point once per table, with the sides of ``bits`` random planes on
    which it lies as ``key`` and its place along one more direction."""

    def sides(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            sizes = batch["v"].value_lengths().to_numpy()
            for size in np.unique(sizes).tolist():
                rows = batch.filter(pa.array(sizes == size))
                _, unit = _with_matrix(pa.Table.from_batches([rows]))
                for table in range(tables):
                    spread = unit @ np.random.default_rng([seed, table, size]).standard_normal((size, bits + 1))
                    side = (spread[:, :bits] > 0) @ (1 << np.arange(bits, dtype=np.int64))
                    key = ((size % 1024) * 1024 + table) << 40 | side
                    yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(spread[:, bits]), rows["id"], rows["v"]], ["key", "place", "id", "v"])

    return points.select("id", "v").mapInArrow(sides, f"key bigint, place double, id bigint, v {points.schema['v'].dataType.simpleString()}")


def _best(pairs: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("a").orderBy(F.desc("cosine"), "b"))
    return pairs.groupBy("a", "b").agg(F.max("cosine").alias("cosine")).withColumn("rank", rank).where(F.col("rank") <= k).drop("rank")


def neighbour_links(points: DataFrame, threshold: float, k: int, seed: int, rounds: int = 4, tables: int = 8) -> DataFrame:
    """Links (``a``, ``b``) with a cosine of at least ``threshold`` that
    NN-descent finds among ``points`` (``id`` and ``v``)."""
    parts = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bits = max(1, int(np.log2(max(2, points.count() / 64))))
    placed = _planes(points, tables, min(bits, 40), seed).repartitionByRange(parts, "key", "place")
    found = _compare(placed.sortWithinPartitions("key", "place"), k, threshold).checkpoint()
    close = F.col("cosine") >= threshold
    links, lists = found.where(close).select("a", "b"), _best(found, k).checkpoint()
    for _ in range(rounds):
        both = lists.select("a", "b").union(lists.select("b", "a")).distinct().toDF("key", "id")
        met = both.join(points.select("id", "v"), "id").repartition(parts, "key").sortWithinPartitions("key", "id")
        found = _compare(met, k, threshold).checkpoint()
        links = links.union(found.where(close).select("a", "b"))
        better = _best(lists.union(found), k).checkpoint()
        new = better.join(lists, ["a", "b"], "left_anti").count()
        lists = better
        if new <= 0.01 * lists.count():
            break
    return links


def count_links(members: DataFrame, threshold: float, block: int = 512) -> DataFrame:
    """``id`` and ``n``: the copies of other members of the same component that
    each member links with.  ``members`` has component, id, copies and v.

    Components are cut into blocks and every two blocks meet in one group, so
    that no task holds more than two blocks and only counts leave it.
    """
    sizes = members.groupBy("component").agg(F.ceil(F.count("*") / block).alias("blocks"))
    placed = members.join(sizes, "component").withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    paired = placed.select("component", "id", "copies", "v", "own", other).withColumn(
        "key", F.xxhash64("component", F.least("own", "other"), F.greatest("own", "other"))
    )

    def counts(batches):
        for rows, unit in _groups(batches, 4 * block):
            own, ids = rows["own"].to_numpy(), rows["id"].to_numpy()
            linked = (unit @ unit.T >= threshold) & (ids[:, None] != ids)
            if (own != own[0]).any():  # two blocks: those within one are counted where it meets itself
                linked &= own[:, None] != own
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(linked @ rows["copies"].to_numpy())], ["id", "n"])

    parts = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    runs = paired.repartition(parts, "key").sortWithinPartitions("key").select("key", "id", "copies", "own", "v")
    return runs.mapInArrow(counts, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n"))


def audit_recall(points: DataFrame, counted: DataFrame, threshold: float, sample: int = 2048, large: int = 100) -> float:
    """Share of its true links that a point has in ``counted`` (id, n and
    component), on average over sampled points with links.

    Up to ``sample`` points are compared with all others, and as many again from
    components of more than ``large`` points.  Those are judged apart, so that
    they can't hide missing links elsewhere; the lower share counts.
    """
    sizes = counted.groupBy("component").agg((F.count("*") > large).alias("crowded"))
    judged = points.join(counted.join(sizes, "component").select("id", "n", "crowded"), "id", "left")
    judged = judged.select("id", "v", F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("crowded", F.lit(False)).alias("crowded"))
    known, asked = {}, {}
    for crowded in (False, True):
        some = judged.where(F.col("crowded") == crowded).orderBy(F.xxhash64("id")).limit(sample)
        for row in some.select("id", "v", "n").toArrow().to_pylist():
            unit = np.array(row["v"], float) / np.abs(row["v"]).max()
            known[row["id"]] = crowded, row["n"]
            asked.setdefault(len(unit), []).append((row["id"], unit / np.linalg.norm(unit)))
    queries = {size: (np.array([i for i, _ in found]), np.array([u for _, u in found])) for size, found in asked.items()}

    def true_links(batches):
        for batch in batches:
            for size, (ids, units) in queries.items():
                rows = batch.filter(pa.array(batch["v"].value_lengths().to_numpy() == size))
                if rows.num_rows:
                    _, unit = _with_matrix(pa.Table.from_batches([rows]))
                    others, copies = rows["id"].to_numpy(), rows["copies"].to_numpy()
                    for at in range(0, len(ids), 256):
                        some = ids[at : at + 256]
                        linked = (units[at : at + 256] @ unit.T >= threshold) & (some[:, None] != others)
                        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(linked @ copies)], ["id", "truth"])

    truth = points.select("id", "copies", "v").mapInArrow(true_links, "id bigint, truth bigint").groupBy("id").agg(F.sum("truth").alias("truth"))
    shares = {False: [], True: []}
    for row in truth.where(F.col("truth") > 0).toArrow().to_pylist():
        crowded, n = known[row["id"]]
        shares[crowded].append(min(1.0, n / row["truth"]))
    return min((float(np.mean(found)) for found in shares.values() if found), default=1.0)


def near_duplicates(vectors: DataFrame, threshold: float = 0.95, k: int = 8, recall: float = 0.98, passes: int = 16) -> DataFrame:
    """Links and group of every vector.

    ``vectors`` has ``vec_id`` and ``embedding``; further columns are ignored.
    Vectors link if their cosine in double precision is at least ``threshold``.
    Null, empty and zero vectors and those with null or non-finite components
    link with nothing, nor do vectors of different lengths.  Returns vec_id,
    ``n_links`` (other vectors linked directly), ``component_id`` (smallest
    vec_id reachable) and ``kept`` (whether that is the vector itself).

    Equal vectors are one point with a number of copies.  After each pass the
    links of a sample are compared with the truth, and while a vector has less
    than ``recall`` of its links on average, another pass with other planes adds
    to them.  If ``passes`` of them are not enough, that is an error.
    """
    vectors = vectors.select("vec_id", F.col("embedding").alias("v"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists("v", lambda x: x != 0), F.lit(False))
    points = vectors.where(usable).groupBy("v").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")).checkpoint()
    links, counted = None, None
    for number in range(passes):
        more = neighbour_links(points, threshold, k, seed=number)
        links = more if links is None else links.union(more)
        component = connected_components(links).withColumnRenamed("node", "id")
        roots = component.select(F.col("component").alias("id"), "component").distinct()
        component = component.union(roots).checkpoint()
        counted = count_links(points.join(component, "id"), threshold).checkpoint()
        found = audit_recall(points, counted.join(component, "id"), threshold)
        if found >= recall:
            break
    else:
        raise RuntimeError(f"after {passes} passes vectors have {found:.4f} of their links on average, less than {recall}")
    known = points.join(component, "id", "left").join(counted, "id", "left")
    known = known.select("v", F.coalesce("component", "id").alias("component_id"), (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    linked = vectors.where(usable).join(known, "v").select("vec_id", "n_links", "component_id")
    alone = vectors.where(~usable).select("vec_id", F.lit(0).cast("bigint"), "vec_id")
    return linked.union(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))
