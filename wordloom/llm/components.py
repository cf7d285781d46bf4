"""Connected components of a links table, as joins that any cluster size can run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked node but its smallest one.

    ``links`` has two columns of the same orderable type; null ends, loops and
    repeats do no harm.  Returns ``node`` and ``component`` (the smallest node
    reachable); nodes that are their own component are not listed, so callers
    join from the left and fall back on the node itself.

    Every round first links each node's larger neighbours to its smallest one,
    then its smaller neighbours too, until nothing changes: a few rounds even
    for long chains.  A node with very many links is only ever aggregated and
    joined, never gathered.  Each round is checkpointed.
    """
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to")).where(F.col("node") > F.col("to")).distinct()
    state = None
    while True:
        downward = edges.groupBy("node").agg(F.min("to").alias("lowest"))
        upward = edges.select(F.col("to").alias("node"), F.col("to").alias("lowest")).distinct()
        lowest = downward.unionByName(upward).groupBy("node").agg(F.min("lowest").alias("lowest"))
        edges = edges.join(lowest.withColumnRenamed("node", "to"), "to").select("node", F.col("lowest").alias("to")).distinct()

        lowest = edges.groupBy("node").agg(F.min("to").alias("lowest"))
        smaller = edges.join(lowest, "node").where(F.col("to") > F.col("lowest")).select(F.col("to").alias("node"), "lowest")
        edges = smaller.union(lowest).toDF("node", "to").distinct().checkpoint()
        before, state = state, edges.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if before == state:
            return edges.withColumnRenamed("to", "component")
