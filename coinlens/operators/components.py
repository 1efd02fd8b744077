"""Connected components of large graphs with the alternating large-star / small-star method.

The method (Kiveris et al., "Connected Components in MapReduce and Beyond", SoCC
2014) repeatedly re-points every node's edges at the smallest node in reach.  It
needs O(log^2 n) rounds, never builds an adjacency list in one task, and every
round is two aggregations and joins -- so a hub node touching a tenth of all
edges is handled by partial aggregation and skew-aware joins rather than a single
task.  Each round is written to shared storage to cut the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinlens.session import scratch_path


def _large_star(edges: DataFrame) -> DataFrame:
    """Point every neighbour larger than a node at the smallest node in its neighbourhood."""
    sym = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    low = sym.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("mu"))
    return sym.join(low, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("mu").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Point a node and its smaller neighbours at the smallest of those neighbours."""
    oriented = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    low = oriented.groupBy("u").agg(F.min("v").alias("mu"))
    moved = oriented.join(low, "u").select(F.col("v").alias("u"), F.col("mu").alias("v")).where(F.col("u") != F.col("v"))
    return moved.unionByName(low.select("u", F.col("mu").alias("v"))).distinct()


def _are_stars(edges: DataFrame) -> bool:
    """True when every node has at most one edge and it leads to a node without edges.

    Edges then form one star per component around its smallest node, which is the
    fixed point of the two operations.
    """
    counts = edges.agg(F.count(F.lit(1)).alias("n"), F.countDistinct("u").alias("nodes")).first()
    if counts["n"] != counts["nodes"]:
        return False
    chained = edges.join(edges.select(F.col("u").alias("v")).distinct(), "v", "left_semi")
    return chained.limit(1).count() == 0


def connected_components(nodes: DataFrame, edges: DataFrame, store: str | None = None) -> DataFrame:
    """Component label (smallest node in binary string order) of every node.

    ``nodes`` has a column ``node``; ``edges`` has ``u`` and ``v`` (undirected).
    Returns ``node, component``; a node without edges is its own component.
    """
    spark = nodes.sparkSession
    root = store or scratch_path(spark, "components")
    # Edges are often the end of a long plan, and a round reads them several times.
    # From the larger node to the smaller one, as in a finished star.
    ends = edges.select(F.col("u").cast("string"), F.col("v").cast("string")).where(
        F.col("u").isNotNull() & F.col("v").isNotNull() & (F.col("u") != F.col("v"))
    )
    ends.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct().write.parquet(f"{root}/edges")
    current = spark.read.parquet(f"{root}/edges")
    settled, round_no = _are_stars(current), 0
    while not settled:
        round_no += 1
        # Both half-steps are written out: each reads its input several times, and a
        # recomputed large-star plan inside the small-star would multiply the work.
        large = f"{root}/round={round_no:04d}/large"
        _large_star(current).write.mode("overwrite").parquet(large)
        small = f"{root}/round={round_no:04d}/small"
        _small_star(spark.read.parquet(large)).write.mode("overwrite").parquet(small)
        current = spark.read.parquet(small)
        settled = _are_stars(current)
    # Every non-root node now has exactly one edge, to its root.
    labels = current.select("u", F.col("v").alias("component"))
    return nodes.select("node").distinct().join(labels, F.col("node") == F.col("u"), "left").select(
        "node", F.coalesce(F.least("component", "node"), F.col("node")).alias("component")
    )


def component_sizes(labels: DataFrame, weight: str | None = None) -> DataFrame:
    """``component, component_size`` (optionally summing a multiplicity column)."""
    size = F.sum(weight) if weight else F.count(F.lit(1))
    return labels.groupBy("component").agg(size.cast("bigint").alias("component_size"))
