"""Address groupings by graph connectivity: common-input wallets and radius components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinlens.functions.kernels import DEFAULT_RADIUS
from coinlens.operators.components import connected_components
from coinlens.operators.meanshift import collapse_points
from coinlens.operators.neighbors import radius_join


def cospend_wallet_groups(ledger: DataFrame, store: str | None = None) -> DataFrame:
    """Group addresses spent together in one transaction, transitively.

    Instead of linking every pair of a transaction's inputs (quadratic for a
    300-input consolidation), each input address is linked to the smallest input
    address of its transaction -- a star with the same connectivity.  Returns
    ``address, group_id, group_size`` for every address that appears in an input.
    """
    inputs = ledger.where((F.col("direction") == "input") & F.col("address").isNotNull()).select("hash", "address")
    hubs = inputs.groupBy("hash").agg(F.min("address").alias("hub"))
    edges = inputs.join(hubs, "hash").where(F.col("address") != F.col("hub")).select(
        F.col("address").alias("u"), F.col("hub").alias("v")
    ).distinct()
    nodes = inputs.select(F.col("address").alias("node")).distinct()
    labels = connected_components(nodes, edges, store)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "component").select(
        F.col("node").alias("address"), F.col("component").alias("group_id"), "group_size"
    )


def radius_components(points: DataFrame, radius: float = DEFAULT_RADIUS, id_col: str = "address", store: str | None = None) -> DataFrame:
    """Connected components of the radius graph (single linkage at ``radius``).

    Coincident points are collapsed first (they are trivially connected), links come
    from the grid radius join between distinct positions, and component labels are
    the smallest member id.  Returns ``address, component_id, component_size``.
    """
    features = ["x", "y", "z"]
    members, distinct = collapse_points(points, id_col, features)
    pairs = radius_join(distinct, distinct, features, radius).where(F.col("pid") < F.col("n_pid"))
    edges = pairs.select(F.col("pid").alias("u"), F.col("n_pid").alias("v"))
    nodes = distinct.select(F.col("pid").alias("node"))
    labels = connected_components(nodes, edges, store)
    weighted = labels.join(distinct.select(F.col("pid").alias("node"), "m"), "node")
    sizes = weighted.groupBy("component").agg(F.sum("m").cast("bigint").alias("component_size"))
    per_pid = labels.join(sizes, "component")
    return members.join(per_pid.withColumnRenamed("node", "pid"), "pid").select(
        id_col, F.col("component").alias("component_id"), "component_size"
    )


def cospend_group_categories(groups: DataFrame, known: DataFrame) -> DataFrame:
    """Known categories carried over to common-input groups.

    For every group with at least one listed address and every category present in
    it: ``labelled``, its listed addresses of that category; ``group_size``; and
    ``share`` = labelled / group_size.  Addresses spent together usually belong to
    one owner, so a listed exchange address marks its whole group as exchange-like.
    ``known`` is small (the lists do not grow with the ledger); pass it through a
    size-checked broadcast.
    """
    hits = groups.join(known, "address").groupBy("group_id", "category").agg(F.count(F.lit(1)).alias("labelled"))
    sizes = groups.select("group_id", "group_size").distinct()
    return hits.join(sizes, "group_id").select(
        "group_id", "category", "labelled", "group_size", (F.col("labelled") / F.col("group_size")).alias("share")
    )


def cospend_group_profiles(groups: DataFrame, profiles: DataFrame) -> DataFrame:
    """Behaviour profiles of whole wallets: address profiles summed per common-input group.

    Every profiled address belongs to its group from :func:`cospend_wallet_groups`;
    an address that never spent forms a group of its own.  Returns ``group_id,
    group_size, input_total, output_total, num_legs`` -- the same profile shape, so
    wallets can be clustered like addresses.  Partial aggregation keeps a very large
    group from being gathered into one task.
    """
    keyed = profiles.join(groups.select("address", "group_id"), "address", "left").withColumn(
        "group_id", F.coalesce("group_id", "address")
    )
    return keyed.groupBy("group_id").agg(
        F.count(F.lit(1)).alias("group_size"),
        F.sum("input_total").cast("bigint").alias("input_total"),
        F.sum("output_total").cast("bigint").alias("output_total"),
        F.sum("num_legs").cast("bigint").alias("num_legs"),
    )
