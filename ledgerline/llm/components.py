"""Connected components of a graph too large for one machine."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.sources.tables import ensure_checkpoint_dir


def local_roots(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For nodes 0 .. n-1 with links a-b: the smallest node that each one reaches."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _least_neighbour(edges: DataFrame, parts: int) -> DataFrame:
    """Each node with the smallest of its neighbours. The exchange of its own lets
    adaptive execution split the join that follows when one node has very many links."""
    return edges.groupBy("a").agg(F.min("b").alias("low")).repartition(parts)


def connected_components(links: DataFrame) -> DataFrame:
    """links: columns a and b (long), in any direction, repeated or not. Returns one row
    (node, component) for each node with a link to another; component is the smallest
    node it reaches.

    Alternating stars: every node hands its larger neighbours to its smallest neighbour,
    then its smaller ones, until all point at their component's smallest node. This takes
    a number of passes that grows with the logarithm of the longest chain. Each pass is
    written to the shared checkpoint folder, so a lost executor costs one pass at most.
    """
    spark = links.sparkSession
    ensure_checkpoint_dir(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct().checkpoint()
    seen = None
    while True:
        state = down.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or state[0] == 0:
            return down.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                down.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        seen = state
        both = down.union(down.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (
            both.join(_least_neighbour(both, parts), "a")
            .where("b > a")
            .select(F.col("b").alias("a"), F.least("a", "low").alias("b"))
            .distinct()
        )
        down = (
            large.join(_least_neighbour(large, parts), "a")
            .select(F.explode(F.array(F.struct(F.col("a"), F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
            .select("e.*")
            .where("a <> b")
            .distinct()
            .checkpoint()
        )
