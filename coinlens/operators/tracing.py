"""Following money from transaction to transaction: traces of known funds, and peeling chains."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinlens.operators.spending import Coins, change_outputs
from coinlens.session import scratch_path


def trace_known_funds(coins: Coins, known: DataFrame, store: str | None = None) -> DataFrame:
    """Where money from known wallets goes, per category, and after how many transactions.

    A transaction that spends an output of a known wallet reaches its own outputs with
    ``hops`` 1, those that spend these with 2, and so on; the fewest hops count.  A trace
    ends at an output of a known wallet.  ``known`` has ``address, category``.  Returns
    ``category, hash, output_index, address, value, hops, ended``.

    The search runs over transactions, for all categories at once.  Every step only joins
    the transactions reached last, and is written to ``store``.
    """
    spark = known.sparkSession
    root = store or scratch_path(spark, "trace")
    coin = ["hash", "output_index"]
    marks = known.groupBy("address").agg(F.collect_set("category").alias("categories"))
    marked = coins.spends.join(marks, "address", "left")
    marked.where("categories is not null").select(F.explode("categories").alias("category"), F.col("spender").alias("hash")).distinct().write.parquet(f"{root}/hops/hops=1")
    marked.where("categories is null").select("hash", "spender").distinct().write.parquet(f"{root}/onward")
    onward, hops = spark.read.parquet(f"{root}/onward"), 1

    def reached() -> DataFrame:
        return spark.read.schema("category string, hash string, hops int").parquet(f"{root}/hops")

    while not (newest := reached().where(F.col("hops") == hops)).isEmpty():
        following = newest.join(onward, "hash").select("category", F.col("spender").alias("hash")).distinct()
        hops += 1
        # Those reached before have fewer hops, and are not followed again.
        following.join(reached(), ["category", "hash"], "left_anti").write.parquet(f"{root}/hops/hops={hops}")
    found = reached()
    spent = coins.spends.select(*coin).distinct().withColumn("spent", F.lit(True))
    outputs = coins.outputs.join(spent, coin, "left").join(marks, "address", "left")
    ended = F.col("categories").isNotNull() | F.col("spent").isNull()
    return found.join(outputs.select(*coin, "address", "value", ended.alias("ended")), "hash").select("category", *coin, "address", "value", "hops", "ended")


def peeling_chains(coins: Coins, store: str | None = None) -> DataFrame:
    """Runs of transactions that each spend nothing but the change of the one before.

    Where several spend the same change, the earliest goes on with the chain, ties going
    to the smallest hash; closed loops are left out.  Returns ``first_hash, last_hash,
    links, start_value, paid, rest`` of each run of two or more.

    Every link points at the one before it.  In each round all links take over the pointer
    of the link they point at, so distances double and long chains need few rounds.
    """
    spark = coins.outputs.sparkSession
    root = store or scratch_path(spark, "chains")
    change_outputs(coins).write.parquet(f"{root}/change")
    change = spark.read.parquet(f"{root}/change")
    single = coins.transactions.where("n_inputs = 1").select("hash", "ts")
    links = change.join(single, "hash").select("hash", "ts", F.col("output_index").alias("change_index"), F.col("value").alias("rest"))
    inputs = coins.spends.select(F.col("spender").alias("hash"), F.col("hash").alias("before"), F.col("output_index").alias("change_index"), F.col("value").alias("start_value"))
    follows = links.select("hash", "ts").join(inputs, "hash").join(links.select(F.col("hash").alias("before"), "change_index"), ["before", "change_index"])
    first = follows.groupBy("before").agg(F.min(F.struct("ts", "hash")).alias("next")).select("before", "next.hash")
    links.select("hash").join(first, "hash", "left").select("hash", F.col("before").alias("at"), F.when(F.col("before").isNull(), 0).otherwise(1).cast("bigint").alias("steps")).write.parquet(f"{root}/round=0")
    now, turn = spark.read.parquet(f"{root}/round=0"), 0
    # ``at`` is ``steps`` links back; it is null at the first link, and points there once a link has arrived.
    now = now.withColumn("done", F.col("at").isNull()).withColumn("at", F.coalesce("at", "hash"))
    limit = max(1, now.count()).bit_length() + 1
    while turn < limit and not now.where("not done").isEmpty():
        turn += 1
        ahead = now.select(F.col("hash").alias("at"), F.col("at").alias("to"), F.col("steps").alias("more"), F.col("done").alias("arrived"))
        open_links = now.where("not done").join(ahead, "at").select("hash", F.col("to").alias("at"), (F.col("steps") + F.col("more")).alias("steps"), F.col("arrived").alias("done"))
        open_links.unionByName(now.where("done")).write.parquet(f"{root}/round={turn}")
        now = spark.read.parquet(f"{root}/round={turn}")
    # Links of a closed loop never arrive.
    paid = coins.outputs.join(change.select("hash", F.col("output_index").alias("own")), "hash").where("output_index != own")
    paid = paid.groupBy("hash").agg(F.sum(F.coalesce("value", F.lit(0))).alias("paid"))
    ranked = now.where("done").join(links.select("hash", "rest"), "hash").join(paid, "hash", "left")
    chains = ranked.groupBy(F.col("at").alias("first_hash")).agg(
        F.max(F.struct("steps", "hash", "rest")).alias("last"), F.count(F.lit(1)).alias("links"), F.coalesce(F.sum("paid"), F.lit(0)).cast("bigint").alias("paid")
    )
    start = inputs.select(F.col("hash").alias("first_hash"), "start_value")
    return chains.where("links > 1").join(start, "first_hash", "left").select("first_hash", F.col("last.hash").alias("last_hash"), "links", "start_value", "paid", F.col("last.rest").alias("rest"))
