"""Clusters from converged positions, and their comparison with known wallets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Decimal places at which converged positions must coincide to share a cluster.
CLUSTER_DECIMALS = 4


def cluster_points(points: DataFrame, keys: list[str] | tuple[str, ...] = (), decimals: int = CLUSTER_DECIMALS,
                   id_col: str = "pid", features: tuple[str, ...] = ("x", "y", "z")) -> DataFrame:
    """Add ``cluster_id`` to positions: rows whose features round (half away from zero)
    to the same values share a cluster, named after its smallest id.

    Works on any table with ``id_col``, ``keys`` and ``features``; a distinct-position
    table (``pid``) gives the same clusters as the per-address table because ``pid`` is
    the smallest address at its position.  The grouping aggregates partially before
    the shuffle and the id is joined back, so one huge cluster is never gathered into
    a single task.
    """
    keys = list(keys)
    rounded = [F.round(F.col(f), decimals).alias(f"_r_{f}") for f in features]
    tagged = points.select("*", *rounded)
    rcols = [f"_r_{f}" for f in features]
    ids = tagged.groupBy(*keys, *rcols).agg(F.min(id_col).alias("cluster_id"))
    return tagged.join(ids, keys + rcols).drop(*rcols)


def assign_clusters(positions: DataFrame, id_col: str = "address", keys: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """``address, cluster_id`` from per-address converged positions."""
    return cluster_points(positions, keys, id_col=id_col).select(id_col, *keys, "cluster_id")


def cluster_summary_from_points(points: DataFrame, features: tuple[str, ...] = ("x", "y", "z")) -> DataFrame:
    """Size and centre per cluster from a clustered distinct-position table (with ``m``)."""
    centre = [(F.sum(F.col("m") * F.col(f)) / F.sum("m")).alias("c" + f) for f in features]
    return points.groupBy("cluster_id").agg(F.sum("m").cast("bigint").alias("size"), *centre)


def cluster_summary(clustered: DataFrame) -> DataFrame:
    """Size and centre (mean of unrounded positions) per cluster from per-address rows."""
    return clustered.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("size"), F.avg("x").alias("cx"), F.avg("y").alias("cy"), F.avg("z").alias("cz")
    )


def cluster_size_distribution(summary: DataFrame) -> DataFrame:
    """How many clusters there are of each size."""
    return summary.groupBy("size").agg(F.count(F.lit(1)).alias("clusters"))


def label_wallets(assignments: DataFrame, known: DataFrame) -> DataFrame:
    """Clustered addresses with each of their known categories; unknown ones get null."""
    return assignments.join(known, "address", "left").select("address", "cluster_id", "category")


def compare_clusters(labelled: DataFrame) -> DataFrame:
    """Per cluster and category: count, share of the cluster's labelled rows, majority flag.

    The majority is the largest count, ties going to the alphabetically first
    category.  The window runs over (cluster, category) counts -- at most four rows
    per cluster -- never over the addresses themselves.
    """
    counts = labelled.where(F.col("category").isNotNull()).groupBy("cluster_id", "category").agg(
        F.count(F.lit(1)).alias("n")
    )
    per_cluster = Window.partitionBy("cluster_id")
    ranked = Window.partitionBy("cluster_id").orderBy(F.col("n").desc(), F.col("category").asc())
    return counts.select(
        "cluster_id",
        "category",
        "n",
        (F.col("n") / F.sum("n").over(per_cluster)).alias("share"),
        (F.row_number().over(ranked) == 1).alias("is_majority"),
    )


def cluster_label_purity(comparison: DataFrame) -> DataFrame:
    """Share of labelled rows in their cluster's majority category, in one row."""
    return comparison.agg(
        F.countDistinct("cluster_id").alias("labelled_clusters"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("labelled_rows"),
        F.try_divide(F.sum(F.when(F.col("is_majority"), F.col("n"))).cast("double"), F.sum("n").cast("double")).alias(
            "purity"
        ),
    )


def known_wallet_clusters(known: DataFrame, clustered: DataFrame) -> DataFrame:
    """Per listed (address, category) that was profiled: its cluster, cluster size and
    how many other addresses in that cluster carry the same category."""
    sizes = clustered.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    rows = known.join(clustered.select("address", "cluster_id"), "address").join(sizes, "cluster_id")
    same = rows.groupBy("cluster_id", "category").agg(F.count(F.lit(1)).alias("_same"))
    return rows.join(same, ["cluster_id", "category"]).select(
        "address", "category", "cluster_id", "cluster_size", (F.col("_same") - 1).cast("bigint").alias("same_category")
    )


def multi_category_wallets(known: DataFrame) -> DataFrame:
    """Addresses listed under two or more categories, with the sorted categories."""
    return (
        known.groupBy("address")
        .agg(F.array_sort(F.collect_set("category")).alias("categories"))
        .where(F.size("categories") >= 2)
    )


def known_wallet_activity(known: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per category: listed addresses, those seen in the ledger and their profile sums."""
    joined = known.join(profiles, "address", "left")
    seen = F.col("num_legs").isNotNull()
    return joined.groupBy("category").agg(
        F.countDistinct("address").alias("listed"),
        F.countDistinct(F.when(seen, F.col("address"))).alias("seen"),
        F.coalesce(F.sum("input_total"), F.lit(0)).cast("bigint").alias("input_total"),
        F.coalesce(F.sum("output_total"), F.lit(0)).cast("bigint").alias("output_total"),
        F.coalesce(F.sum("num_legs"), F.lit(0)).cast("bigint").alias("num_legs"),
    )


def category_payments(ledger: DataFrame, known: DataFrame) -> DataFrame:
    """Monthly payments between known categories: ``period, payer, payee, payments, value``.

    A transaction's payers are the categories of the addresses it spends from; addresses in
    no list are ``unknown``, which counts only if there is no other.  Every output counts as
    a payment from each payer to each category of its address, except change returned to an
    address that the transaction spends from.

    Change is found by grouping each transaction's legs by address, which moves no rows as the
    ledger is dealt by hash already.  Rows move once to find their addresses' categories, and
    those that matter once more to bring payers and payments of a transaction together.
    """
    marks = known.groupBy("address").agg(F.collect_set("category").alias("categories"))
    legs = ledger.where(F.col("address").isNotNull())
    # Legs without a hash belong to no transaction: nothing is change there.
    # With the month's text among the results Spark sorts the legs, instead of holding all groups in memory.
    sides = legs.groupBy("hash", "address").agg(
        F.max("period").alias("period"),
        F.max((F.col("direction") == "input") & F.col("hash").isNotNull()).alias("spent"),
        F.count_if(F.col("direction") == "output").alias("payments"),
        F.sum(F.when(F.col("direction") == "output", F.col("value"))).alias("value"),
    )
    listed = sides.join(marks, "address", "left").where("if(spent, categories is not null, payments > 0)").drop("address")
    payers = F.array_distinct(F.flatten(F.collect_set(F.when(F.col("spent"), F.col("categories"))).over(Window.partitionBy("hash"))))
    paid = listed.withColumn("payers", payers).where("not spent")
    unknown = F.array(F.lit("unknown"))
    pairs = paid.select("period", "payments", "value", F.explode(F.when(F.size("payers") > 0, F.col("payers")).otherwise(unknown)).alias("payer"), "categories").select(
        "period", "payments", "value", "payer", F.explode(F.coalesce("categories", unknown)).alias("payee")
    )
    return pairs.groupBy("period", "payer", "payee").agg(F.sum("payments").alias("payments"), F.coalesce(F.sum("value"), F.lit(0)).cast("bigint").alias("value"))


def category_monthly_flows(ledger: DataFrame, known: DataFrame) -> DataFrame:
    """Per month and category: legs, distinct listed addresses, spent and received.

    ``known`` is small (the lists do not grow with the ledger), so Spark can broadcast
    it and the large ledger needs no shuffle for this join.
    """
    is_in = F.col("direction") == "input"
    value = F.coalesce(F.col("value"), F.lit(0))
    per_address = (
        ledger.where(F.col("address").isNotNull())
        .join(known, "address")
        .groupBy("period", "category", "address")
        .agg(
            F.count(F.lit(1)).alias("legs"),
            F.sum(F.when(is_in, value).otherwise(0)).alias("spent"),
            F.sum(F.when(is_in, 0).otherwise(value)).alias("received"),
        )
    )
    return per_address.groupBy("period", "category").agg(
        F.sum("legs").cast("bigint").alias("legs"),
        F.count(F.lit(1)).alias("addresses"),
        F.sum("spent").cast("bigint").alias("spent"),
        F.sum("received").cast("bigint").alias("received"),
    )


def chain_cluster_categories(clustered: DataFrame, known: DataFrame) -> DataFrame:
    """Per clustered address: cluster, cluster size and its sorted known categories."""
    sizes = clustered.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    cats = known.groupBy("address").agg(F.array_sort(F.collect_set("category")).alias("categories"))
    return (
        clustered.select("address", "cluster_id")
        .join(sizes, "cluster_id")
        .join(cats, "address", "left")
        .select(
            "address",
            "cluster_id",
            "cluster_size",
            F.coalesce("categories", F.array().cast("array<string>")).alias("categories"),
        )
    )


# -- Reference SQL (DuckDB, over ``chain_tx``, ``ledger_lines`` and ``wallet_lists``) -------------


def _label_sql() -> dict[str, str]:
    from coinlens.operators.ledger import LEDGER_CTES
    from coinlens.operators.profiles import PROFILE_CTES
    from coinlens.sources.known_wallets import KNOWN_CTE

    return {
        "KNOWN_WALLET_ACTIVITY_SQL": f"""WITH {PROFILE_CTES}, {KNOWN_CTE}
SELECT category, count(DISTINCT k.address) AS listed, count(DISTINCT p.address) AS seen,
       CAST(coalesce(sum(p.input_total), 0) AS BIGINT) AS input_total,
       CAST(coalesce(sum(p.output_total), 0) AS BIGINT) AS output_total,
       CAST(coalesce(sum(p.num_legs), 0) AS BIGINT) AS num_legs
FROM known k LEFT JOIN profiles p USING (address) GROUP BY category""",
        "CATEGORY_MONTHLY_FLOWS_SQL": f"""WITH {LEDGER_CTES}, {KNOWN_CTE}
SELECT period, category, count(*) AS legs, count(DISTINCT address) AS addresses,
       CAST(sum(CASE WHEN direction = 'input' THEN coalesce(value, 0) ELSE 0 END) AS BIGINT) AS spent,
       CAST(sum(CASE WHEN direction = 'input' THEN 0 ELSE coalesce(value, 0) END) AS BIGINT) AS received
FROM ledger JOIN known USING (address) GROUP BY period, category""",
    }


_SQL = _label_sql()
KNOWN_WALLET_ACTIVITY_SQL = _SQL["KNOWN_WALLET_ACTIVITY_SQL"]
CATEGORY_MONTHLY_FLOWS_SQL = _SQL["CATEGORY_MONTHLY_FLOWS_SQL"]
