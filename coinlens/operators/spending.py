"""Outputs, the inputs that spend them, and the wallets behind their addresses.

In a node export an input names the output it spends by transaction hash and position.
Joining the two gives every coin's life: where it was created, when it was spent and by
whom.  The reports on balances, change, age and chains of payments all start from it.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coinlens.functions.addresses import composite_address
from coinlens.functions.periods import period_of
from coinlens.operators.components import connected_components
from coinlens.operators.transactions import distinct_transactions, not_coinbase
from coinlens.session import scratch_path

_COIN = ["hash", "output_index"]


class Coins(NamedTuple):
    """``transactions``: hash, ts, is_coinbase, n_inputs.  ``outputs``: hash, output_index, address,
    value, ts.  ``spends``: one row for each input that names an output of the table, with that
    output's hash, output_index, address and value, and the spender's hash and time as
    ``spender, spent_ts``."""

    transactions: DataFrame
    outputs: DataFrame
    spends: DataFrame


def link_spends(tx: DataFrame, store: str | None = None) -> Coins:
    """Split transactions into outputs and the inputs that spend them, each written to ``store``.

    Every hash counts once.  Inputs that name no output of the table are left out of
    ``spends`` and still count in ``n_inputs``.
    """
    spark = tx.sparkSession
    root = store or scratch_path(spark, "coins")
    one = distinct_transactions(tx.select("hash", F.col("block_timestamp").alias("ts"), "is_coinbase", "inputs", "outputs"))
    one.write.parquet(f"{root}/distinct")
    one = spark.read.parquet(f"{root}/distinct")
    legs = one.select("hash", "ts", F.posexplode("outputs").alias("output_index", "leg"))
    legs.select(*_COIN, composite_address("leg.addresses").alias("address"), F.col("leg.value").alias("value"), "ts").write.parquet(f"{root}/outputs")
    outputs = spark.read.parquet(f"{root}/outputs")
    inputs = one.select(F.col("hash").alias("spender"), F.col("ts").alias("spent_ts"), F.explode("inputs").alias("i"))
    inputs = inputs.select("spender", "spent_ts", F.col("i.spent_hash").alias("hash"), F.col("i.spent_index").alias("output_index"))
    inputs.join(outputs.drop("ts"), _COIN).write.parquet(f"{root}/spends")
    facts = one.select("hash", "ts", "is_coinbase", F.size("inputs").alias("n_inputs"))
    return Coins(facts, outputs, spark.read.parquet(f"{root}/spends"))


def coin_wallets(coins: Coins, store: str | None = None) -> DataFrame:
    """``address, wallet_id`` of every address that has an output.

    Addresses that one transaction spends from share a wallet, transitively, which is named
    after its smallest address.  Each is linked to the smallest of its transaction, which
    connects them as well as all pairs would.
    """
    payers = coins.spends.where(F.col("address").isNotNull()).select("spender", "address").distinct()
    hubs = payers.groupBy("spender").agg(F.min("address").alias("hub"))
    edges = payers.join(hubs, "spender").where("address != hub").select(F.col("address").alias("u"), F.col("hub").alias("v"))
    nodes = coins.outputs.where(F.col("address").isNotNull()).select(F.col("address").alias("node"))
    return connected_components(nodes, edges, store).select(F.col("node").alias("address"), F.col("component").alias("wallet_id"))


def _amount(value: str = "value") -> Column:
    return F.coalesce(F.col(value), F.lit(0).cast("bigint"))


def first_spends(coins: Coins) -> DataFrame:
    """Each spent output once, with the time of the earliest transaction that spends it."""
    return coins.spends.groupBy(*_COIN).agg(F.first("address").alias("address"), F.first("value").alias("value"), F.min("spent_ts").alias("spent_ts"))


def wallet_balances_by_month(coins: Coins, wallets: DataFrame) -> DataFrame:
    """What each wallet received and spent in a month, and its balance at the month's end.

    One row for each month in which the wallet received or spent an output.  Sums are taken
    per address and month before wallets are looked up, so a busy address is a few rows.
    """
    received = coins.outputs.select("address", period_of("ts").alias("period"), _amount().alias("received"), F.lit(0).cast("bigint").alias("spent"))
    spent = first_spends(coins).select("address", period_of("spent_ts").alias("period"), F.lit(0).cast("bigint").alias("received"), _amount().alias("spent"))
    moved = [F.sum("received").alias("received"), F.sum("spent").alias("spent")]
    per_address = received.unionByName(spent).where(F.col("address").isNotNull()).groupBy("address", "period").agg(*moved)
    months = per_address.join(wallets, "address").groupBy("wallet_id", "period").agg(*moved)
    upto = Window.partitionBy("wallet_id").orderBy("period").rowsBetween(Window.unboundedPreceding, 0)
    return months.withColumn("balance", F.sum(F.col("received") - F.col("spent")).over(upto))


def new_addresses(outputs: DataFrame) -> DataFrame:
    """``address, hash``: the transaction in which an address is new.

    It is new where no other transaction of the same time or earlier pays it.  An address
    that several transactions of its first time pay is new in none.
    """
    times = outputs.where(F.col("address").isNotNull()).groupBy("address", "ts").agg(F.min("hash").alias("hash"), F.max("hash").alias("other"))
    first = times.groupBy("address").agg(F.min(F.struct("ts", "hash", "other")).alias("first"))
    return first.where("first.hash = first.other").select("address", "first.hash")


def change_outputs(coins: Coins) -> DataFrame:
    """The output of each transaction that returns change to its payer: ``hash, output_index, address, value``.

    That is the only output to a new address, if the transaction isn't a miner payout, has
    inputs and at least two outputs with an address, and pays none of the addresses it
    spends from.
    """
    payable = coins.outputs.where(F.col("address").isNotNull())
    several = payable.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    own = coins.spends.select(F.col("spender").alias("hash"), "address")
    returned = payable.join(own, ["hash", "address"], "left_semi").select("hash")
    fresh = payable.join(new_addresses(coins.outputs), ["address", "hash"], "left_semi")
    only = fresh.groupBy("hash").agg(F.count(F.lit(1)).alias("n"), *[F.first(c).alias(c) for c in ("output_index", "address", "value")]).where("n = 1")
    paying = coins.transactions.where(not_coinbase() & (F.col("n_inputs") > 0))
    kept = only.drop("n").join(paying.select("hash"), "hash", "left_semi").join(several, "hash", "left_semi").join(returned, "hash", "left_anti")
    return kept.select("hash", "output_index", "address", "value")


def change_with_payers(coins: Coins, wallets: DataFrame) -> DataFrame:
    """:func:`change_outputs` with ``payer_wallet``, null if no input leads to an address."""
    payers = coins.spends.groupBy(F.col("spender").alias("hash")).agg(F.min("address").alias("payer"))
    payers = payers.join(wallets.withColumnRenamed("address", "payer"), "payer").select("hash", F.col("wallet_id").alias("payer_wallet"))
    return change_outputs(coins).join(payers, "hash", "left")


def month_number(period: Column) -> Column:
    """Months since year 0 of a ``yyyy_MM`` label."""
    return F.substring(period, 1, 4).cast("int") * 12 + F.substring(period, 6, 2).cast("int") - 1


def _month_label(number: Column) -> Column:
    return F.format_string("%04d_%02d", F.floor(number / 12), number % 12 + 1)


def unspent_value_by_age(coins: Coins) -> DataFrame:
    """Outputs still unspent at each month's end and their value, by month of creation.

    Outputs are first counted by the months of their creation and spending; only these
    counts are spread over the months between.
    """
    spent = coins.spends.groupBy(*_COIN).agg(F.min("spent_ts").alias("spent_ts"))
    lives = coins.outputs.join(spent, _COIN, "left").groupBy(month_number(period_of("ts")).alias("born"), month_number(period_of("spent_ts")).alias("gone"))
    lives = lives.agg(F.count(F.lit(1)).alias("outputs"), F.sum(_amount()).alias("value"))
    last = F.lit(coins.transactions.agg(month_number(period_of(F.max("ts")))).first()[0]).cast("int")
    resting = lives.withColumn("until", F.least(last, F.coalesce(F.col("gone") - 1, last))).where("until >= born")
    months = resting.withColumn("month", F.explode(F.sequence("born", "until")))
    return months.groupBy("month", "born").agg(F.sum("outputs").alias("outputs"), F.sum("value").alias("value")).select(
        _month_label(F.col("month")).alias("period"), _month_label(F.col("born")).alias("created"), (F.col("month") - F.col("born")).alias("age_months"), "outputs", "value"
    )


def resolve_inputs(tx: DataFrame) -> DataFrame:
    """Transactions of a node export with the address and value behind every input.

    Miner payouts are dropped after their outputs have been looked up.  ``inputs`` keep
    their order; one that names no output of the table has no addresses and a null value.
    Counts, totals and ``fee`` come from the legs: a total is null if a value in it is.
    """
    one = distinct_transactions(tx.select("hash", "block_timestamp", "is_coinbase", "inputs", "outputs"))
    coins = one.select(F.col("hash").alias("spent_hash"), F.posexplode("outputs").alias("spent_index", "leg"))
    kept = one.where(not_coinbase()).drop("is_coinbase")
    named = kept.select("hash", F.posexplode("inputs").alias("place", "i")).select("hash", "place", "i.spent_hash", "i.spent_index")
    addresses = F.when(F.col("leg").isNull(), F.array().cast("array<string>")).otherwise(F.col("leg.addresses"))
    found = named.join(coins, ["spent_hash", "spent_index"], "left").select("hash", "place", addresses.alias("addresses"), "leg.value")
    sides = found.groupBy("hash").agg(F.sort_array(F.collect_list(F.struct("place", "addresses", "value"))).alias("legs"))
    legs = F.transform("legs", lambda leg: F.struct(leg["addresses"].alias("addresses"), leg["value"].alias("value")))
    rows = kept.drop("inputs").join(sides, "hash", "left").withColumn("inputs", F.coalesce(legs, F.array().cast("array<struct<addresses:array<string>,value:bigint>>")))

    def total(side: str) -> Column:
        return F.aggregate(side, F.lit(0).cast("bigint"), lambda acc, leg: acc + leg["value"])

    rows = rows.withColumns({"input_count": F.size("inputs").cast("bigint"), "output_count": F.size("outputs").cast("bigint"), "input_value": total("inputs"), "output_value": total("outputs")})
    fee = F.when(F.col("input_count") == 0, F.lit(0).cast("bigint")).otherwise(F.col("input_value") - F.col("output_value"))
    return rows.select("hash", "block_timestamp", period_of("block_timestamp").alias("period"), "input_count", "output_count", "input_value", "output_value", fee.alias("fee"), "inputs", "outputs")
