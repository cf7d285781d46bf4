"""A Merkle manifest of a dataset: one digest that vouches for every row.

Every row is a leaf.  The leaves of a group stand in order, and each run of
three nodes has a parent, the digest of their digests, until one node is left:
the group's root.  The groups' roots are joined in the same way to the root of
the dataset.  Whoever knows that root can check a single row with the digests of
its siblings on the way up, without reading any other row.

All nodes above the leaves form one table of rows that name their parent, so a
recursive query can climb from every leaf at once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.operators.frequency import running_totals

RUN = 3
#: Spark stops recursive queries beyond so many rows in all; a climb has a row for each leaf and level.
ROW_LIMIT = "spark.sql.cteRecursionRowLimit"
#: A node's id is its place among the table's rows or groups times 64, plus its level.
LEVELS, LINK, TOP = 64, 39, 40

#: The upper levels of all trees are broadcast, as many as have so many nodes in all (about 170 bytes each).
BROADCAST_NODES = 5_000

CLIMB = """
WITH RECURSIVE climb AS (
  SELECT row, step, parent, place, folded, siblings FROM {start}
  UNION ALL
  SELECT c.row, c.step + 1, n.parent, n.place,
         CASE WHEN n.is_link THEN c.folded
              ELSE unhex(sha2(array_join(transform(n.kids, (kid, i) -> lower(hex(CASE WHEN i = c.place THEN c.folded ELSE kid END))), ''), 256)) END,
         concat(CASE WHEN c.place = 0 THEN X'' ELSE n.kids[0] END,
                CASE WHEN c.place = 1 OR size(n.kids) < 2 THEN X'' ELSE n.kids[1] END,
                CASE WHEN c.place = 2 OR size(n.kids) < 3 THEN X'' ELSE n.kids[2] END)
  FROM climb c JOIN {nodes} n ON c.parent = n.node
)
SELECT * FROM climb
"""


def digest_of(*values: Column) -> Column:
    """SHA-256 of values such that no two rows of values run together alike:
    each is written as its length in bytes, a colon and itself, a null as "-"."""
    texts = [v.cast("string") for v in values]
    written = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*written), 256)


def _linked(nodes: DataFrame, level: int) -> DataFrame:
    """``nodes`` (start of their tree, size of its level, pos, ...) with their id,
    their parent's and the place in it.  The last node of a group's tree leads on
    to the group's link, that of the top tree has no parent."""
    last = F.lit(None).cast("bigint") if level >= TOP else F.col("start") * LEVELS + LINK
    split = F.col("size") > 1
    return (
        nodes.withColumn("node", (F.col("start") + F.col("pos")) * LEVELS + level)
        .withColumn("parent", F.when(split, (F.col("start") + F.floor(F.col("pos") / RUN)) * LEVELS + level + 1).otherwise(last))
        .withColumn("place", F.when(split, F.col("pos") % RUN).otherwise(0).cast("int"))
    )


def _grow(leaves: DataFrame, level: int) -> tuple[list[DataFrame], DataFrame]:
    """All levels above ``leaves`` (start, size, pos, digest), which are at
    ``level``, and each tree's last node."""
    levels, last, nodes = [], [leaves.where("size = 1").select("start", "digest")], leaves
    left = leaves.agg(F.max("size")).first()[0] or 1
    tasks = int(leaves.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    while left > 1:
        left, level, tasks = -(-left // RUN), level + 1, -(-tasks // RUN)  # every level is a third of the last
        runs = nodes.where("size > 1").groupBy(
            "start", F.ceil(F.col("size") / RUN).alias("size"), F.floor(F.col("pos") / RUN).alias("pos")
        )
        kids = runs.agg(F.sort_array(F.collect_list(F.struct("pos", "digest")))["digest"].alias("kids"))
        nodes = kids.withColumn("digest", F.sha2(F.array_join("kids", ""), 256)).coalesce(tasks).checkpoint()
        levels.append(_linked(nodes, level).select("node", "parent", "place", "kids", F.lit(False).alias("is_link")))
        last.append(nodes.where("size = 1").select("start", "digest"))
    return levels, reduce(DataFrame.union, last)


def _climb(start: DataFrame, nodes: DataFrame) -> DataFrame:
    """A row for every leaf of ``start`` and every node above it, with the
    siblings there and the digest that follows for the node.

    The lower levels are joined, the upper ones, which have few nodes but are
    most of the way, are broadcast."""
    spark = start.sparkSession
    sizes, upper, first = nodes.groupBy((F.col("node") % LEVELS).alias("level")).count().collect(), 0, LEVELS
    for level, count in sorted(sizes, reverse=True):
        if (upper := upper + count) > BROADCAST_NODES:
            break
        first = level
    is_upper = F.coalesce(F.col("parent") % LEVELS >= first, F.lit(True))
    done = None
    if any(level < first for level, _ in sizes):
        lower = spark.sql(CLIMB, start=start, nodes=nodes.where(F.col("node") % LEVELS < first)).checkpoint()
        done, start = lower.where(~is_upper), lower.where(is_upper)
    climbed = spark.sql(CLIMB, start=start, nodes=F.broadcast(nodes.where(F.col("node") % LEVELS >= first)))
    return done.union(climbed) if done else climbed


def prove(leaves: DataFrame) -> DataFrame:
    """Builds the manifest of ``leaves`` and checks every row against its root.

    ``leaves`` has ``doc_id``, ``source`` (the group), ``leaf`` (the row's
    digest when the manifest is made) and ``claimed`` (its digest now).  Returns
    doc_id, leaf, ``subroot`` (of the group), ``root``, ``proof`` (the sibling
    digests on the way up, one after the other, 32 bytes each), ``folded_root`` (the root
    that follows from the claimed digest and the siblings) and ``verified``,
    whether that is the root.

    Groups are ordered by name, a null one first, their rows by doc_id, nulls
    first.  Rows that repeat an id are leaves of their own, in the order of their
    digests.  An empty table gives no rows.
    """
    spark = leaves.sparkSession
    group = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("-"))  # a null one comes first
    stored = leaves.select(group.alias("group"), "doc_id", F.col("leaf").alias("digest"), "claimed").checkpoint()
    placed = running_totals(stored, [], [F.asc("group"), F.asc("doc_id"), F.asc("digest")], name="row")
    trees = placed.groupBy("group").agg(F.min("row").alias("start"), F.count("*").alias("size")).checkpoint()
    placed = placed.join(trees, "group").select("row", "doc_id", "digest", "claimed", "start", "size", (F.col("row") - F.col("start")).alias("pos")).checkpoint()
    levels, subroots = _grow(placed, 0)

    subroots = subroots.checkpoint()
    groups = running_totals(subroots, [], [F.asc("start")], name="number").select(
        F.lit(0).cast("bigint").alias("start"), F.lit(subroots.count()).alias("size"), (F.col("number") - 1).alias("pos"), "digest", F.col("start").alias("group")
    )
    upper, root = _grow(groups, TOP)
    root = root.first()
    links = _linked(groups, TOP).select(
        (F.col("group") * LEVELS + LINK).alias("node"), "parent", "place", F.array("digest").alias("kids"), F.lit(True).alias("is_link")
    )
    nodes = reduce(DataFrame.union, [*levels, links, *upper]).withColumn("kids", F.transform("kids", F.unhex)).repartition("node").checkpoint()

    start = _linked(placed, 0).select(
        "row", F.lit(0).alias("step"), "parent", "place", F.unhex("claimed").alias("folded"), F.lit(b"").alias("siblings")
    )
    limit = spark.conf.get(ROW_LIMIT)
    spark.conf.set(ROW_LIMIT, "-1")
    try:
        on_the_way = _climb(start, nodes).where((F.octet_length("siblings") > 0) | F.col("parent").isNull())
        rows = placed.select("row", "doc_id", F.col("digest").alias("leaf"), "start").join(subroots.toDF("start", "subroot"), "start")
        rows = rows.drop("start").unionByName(on_the_way, allowMissingColumns=True)
        siblings = F.sort_array(F.collect_list(F.when(F.col("siblings").isNotNull(), F.struct("step", "siblings"))))
        is_root = F.col("folded").isNotNull() & F.col("parent").isNull()
        climbed = (
            rows.groupBy("row")
            .agg(
                *(F.max(c).alias(c) for c in ("doc_id", "leaf", "subroot")),
                F.lower(F.hex(F.max(F.when(is_root, F.col("folded"))))).alias("folded_root"),
                F.aggregate(siblings["siblings"], F.lit(b""), lambda proof, more: F.concat(proof, more)).alias("proof"),
            )
            .checkpoint()
        )
    finally:
        spark.conf.set(ROW_LIMIT, limit)
    top = F.lit(root["digest"] if root else None)
    return climbed.select(
        "doc_id", "leaf", "subroot", top.alias("root"), "proof", "folded_root", (F.col("folded_root") == top).alias("verified")
    )
