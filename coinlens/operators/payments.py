"""Payments between wallets, and how much of the money flow each wallet attracts."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinlens.operators.spending import Coins
from coinlens.session import scratch_path

#: Share of its rank that a wallet passes on to those it pays.
DAMPING = 0.85

#: Steps that are worked out in one query before their result is stored.
STEPS = 5


def wallet_payments(coins: Coins, wallets: DataFrame) -> DataFrame:
    """``payer, payee, value``: all that one wallet pays another, where it is more than nothing.

    All addresses that a transaction spends from belong to one wallet, which pays its outputs.
    """
    payers = coins.spends.groupBy(F.col("spender").alias("hash")).agg(F.min("address").alias("address"))
    payers = payers.join(wallets, "address").select("hash", F.col("wallet_id").alias("payer"))
    paid = coins.outputs.where("value > 0").join(payers, "hash").groupBy("payer", "address").agg(F.sum("value").alias("value"))
    pairs = paid.join(wallets, "address").where("payer != wallet_id")
    return pairs.groupBy("payer", F.col("wallet_id").alias("payee")).agg(F.sum("value").alias("value"))


def wallet_payment_rank(coins: Coins, wallets: DataFrame, known: DataFrame, tolerance: float = 1e-10, store: str | None = None) -> DataFrame:
    """Rank wallets by the money that reaches them, directly or through others.

    A wallet hands 85 % of its rank to those it pays, in proportion to the sums; the rest, and
    all of a wallet that pays nobody, is spread evenly.  Ranks add up to 1.  Returns
    ``wallet_id, received, paid, rank, categories``, with the categories that ``known``
    (``address, category``) gives the wallet's addresses.

    What is spread evenly reaches all wallets alike, so it only scales the ranks.  Each wallet
    therefore starts with 1 and adds what it is handed until no wallet grows by more than
    ``tolerance`` of its own size; only then are the numbers divided by their sum.  Wallets
    that nobody pays stay at 1 and are not stored.
    """
    spark = wallets.sparkSession
    root = store or scratch_path(spark, "payment-rank")
    wallet_payments(coins, wallets).write.parquet(f"{root}/payments")
    payments = spark.read.parquet(f"{root}/payments")
    paid = payments.groupBy(F.col("payer").alias("wallet_id")).agg(F.sum("value").alias("paid"))
    # Every step joins the shares and hands weights on: by number, which takes far less room than by name.
    payments.select(F.col("payee").alias("wallet_id")).distinct().select("wallet_id", F.monotonically_increasing_id().alias("number")).write.parquet(f"{root}/numbers")
    numbers = spark.read.parquet(f"{root}/numbers")
    shares = payments.join(paid.withColumnRenamed("wallet_id", "payer"), "payer").select("payer", "payee", (F.col("value") / F.col("paid") * DAMPING).alias("share"))
    shares = shares.join(numbers.select(F.col("wallet_id").alias("payee"), F.col("number").alias("to")), "payee")
    shares = shares.join(numbers.select(F.col("wallet_id").alias("payer"), F.col("number").alias("from")), "payer", "left")
    # Wallets that nobody pays stay at 1, so what they hand on is always the same.
    shares.groupBy("to").agg(1 + F.coalesce(F.sum(F.when(F.col("from").isNull(), F.col("share"))), F.lit(0.0))).toDF("to", "base").write.parquet(f"{root}/base")
    shares.where(F.col("from").isNotNull()).select("from", "to", "share").write.parquet(f"{root}/shares")
    # Dealt like the weights, shares and bases stay where they are in all steps; only what is handed on moves.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    base = spark.read.parquet(f"{root}/base").repartition(parts, "to").persist(StorageLevel.MEMORY_AND_DISK)
    shares = spark.read.parquet(f"{root}/shares").repartition(parts, "from").persist(StorageLevel.MEMORY_AND_DISK)
    weights, turn, growth = base.select("to", F.lit(1.0).alias("weight")), 0, 1.0
    try:
        while growth > tolerance:
            after = weights
            for _ in range(STEPS):
                handed = shares.join(after.withColumnRenamed("to", "from"), "from").groupBy("to").agg(F.sum(F.col("share") * F.col("weight")).alias("handed"))
                after = base.join(handed, "to", "left").select("to", (F.col("base") + F.coalesce("handed", F.lit(0.0))).alias("weight"))
            turn += 1
            after.write.parquet(f"{root}/weights-{turn}")
            after = spark.read.parquet(f"{root}/weights-{turn}")
            grown = after.join(weights.withColumnRenamed("weight", "before"), "to")
            growth = grown.agg(F.max(1 - F.col("before") / F.col("weight"))).first()[0] or 0.0
            weights = after
    finally:
        shares.unpersist()
        base.unpersist()
    weights = weights.join(numbers.withColumnRenamed("number", "to"), "to").select("wallet_id", "weight")
    received = payments.groupBy(F.col("payee").alias("wallet_id")).agg(F.sum("value").alias("received"))
    categories = wallets.join(known, "address").groupBy("wallet_id").agg(F.sort_array(F.collect_set("category")).alias("categories"))
    each = wallets.select("wallet_id").distinct()
    total = each.count() + (weights.agg(F.sum(F.col("weight") - 1)).first()[0] or 0.0)
    nothing = F.lit(0).cast("bigint")
    return each.join(received, "wallet_id", "left").join(paid, "wallet_id", "left").join(weights, "wallet_id", "left").join(categories, "wallet_id", "left").select(
        "wallet_id",
        F.coalesce("received", nothing).alias("received"),
        F.coalesce("paid", nothing).alias("paid"),
        (F.coalesce("weight", F.lit(1.0)) / F.lit(float(total))).alias("rank"),
        F.coalesce("categories", F.array().cast("array<string>")).alias("categories"),
    )
