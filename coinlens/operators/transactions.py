"""Operators on nested transactions: de-duplication, checks, filters and monthly totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinlens.functions.periods import month_start, next_month_start, period_of


def not_coinbase() -> Column:
    """True for transactions whose coinbase flag is false or missing.

    Written with a null-safe comparison so the predicate reaches the Parquet scan.
    """
    return ~F.col("is_coinbase").eqNullSafe(F.lit(True))


def distinct_transactions(tx: DataFrame) -> DataFrame:
    """One row per hash.  Copies of a hash are identical, so any copy represents it.

    The rows are hash-partitioned on ``hash`` first, so the de-duplication runs in
    the reduce tasks only: one shuffle and one sort, instead of a map-side sort whose
    partial result barely shrinks (copies are rare and far apart in the input).
    Select only the columns you need before calling this: the shuffle carries every
    remaining column.
    """
    return tx.repartition("hash").dropDuplicates(["hash"])


def dedupe_transactions(tx: DataFrame) -> DataFrame:
    """One row per distinct hash with how many stored rows carried it (``copies``)."""
    return tx.groupBy("hash").agg(
        F.first("block_number").alias("block_number"),
        F.first("block_timestamp").alias("block_timestamp"),
        F.first("is_coinbase", ignorenulls=True).alias("is_coinbase"),
        F.count(F.lit(1)).alias("copies"),
    )


def filter_time_range(tx: DataFrame, lo: str = "2017-01-01 00:00:00", hi: str = "2018-12-31 23:59:59") -> DataFrame:
    """Transactions with ``lo <= block_timestamp <= hi`` (UTC, both ends included)."""
    lo_ts = F.lit(lo + "+00:00").cast("timestamp")
    hi_ts = F.lit(hi + "+00:00").cast("timestamp")
    return tx.where(F.col("block_timestamp").between(lo_ts, hi_ts))


def drop_coinbase(tx: DataFrame) -> DataFrame:
    """Remove miner payouts; transactions with a false or null flag stay."""
    return tx.where(not_coinbase())


def assign_month(tx: DataFrame) -> DataFrame:
    """Tag each transaction with its UTC month label and the month's bounds."""
    ts = F.col("block_timestamp")
    return tx.select(
        "hash",
        "block_timestamp",
        period_of(ts).alias("period"),
        month_start(ts).alias("month_start"),
        next_month_start(ts).alias("next_month_start"),
    )


def tx_summary(tx: DataFrame, assume_distinct: bool = False) -> DataFrame:
    """Stored summary fields of each distinct non-coinbase transaction, tagged with its month.

    Values are the stored ones, never recomputed from the legs.  Pass
    ``assume_distinct=True`` when ``tx`` already holds one row per hash.
    """
    fields = ["hash", "block_number", "input_count", "output_count", "input_value", "output_value", "fee"]
    kept = tx.where(not_coinbase()).select(*fields, period_of("block_timestamp").alias("period"))
    return kept if assume_distinct else distinct_transactions(kept)


def _leg_sum(legs: str) -> Column:
    return F.aggregate(F.col(legs), F.lit(0).cast("bigint"), lambda acc, leg: acc + F.coalesce(leg["value"], F.lit(0)))


def _any_leg(legs: str, pred) -> Column:
    return F.exists(F.col(legs), pred)


def validation_failures(tx: DataFrame) -> DataFrame:
    """Per distinct hash, one row per failed check: ``hash, reason``.

    Reasons: ``input_count``/``output_count`` (count differs from the legs),
    ``input_value``/``output_value`` (total differs from the legs, or a leg value is
    null), ``fee`` (not coinbase and fee differs from inputs minus outputs),
    ``negative`` (a total, fee or leg value below zero), ``coinbase_inputs``
    (coinbase with inputs) and ``coinbase_flag`` (flag missing).
    """
    coinbase = F.col("is_coinbase")
    checks = [
        ("input_count", F.col("input_count") != F.size("inputs")),
        ("output_count", F.col("output_count") != F.size("outputs")),
        ("input_value", (F.col("input_value") != _leg_sum("inputs")) | _any_leg("inputs", lambda l: l["value"].isNull())),
        ("output_value", (F.col("output_value") != _leg_sum("outputs")) | _any_leg("outputs", lambda l: l["value"].isNull())),
        ("fee", ~coinbase.eqNullSafe(True) & (F.col("fee") != F.col("input_value") - F.col("output_value"))),
        (
            "negative",
            (F.col("input_value") < 0)
            | (F.col("output_value") < 0)
            | (F.col("fee") < 0)
            | _any_leg("inputs", lambda l: l["value"] < 0)
            | _any_leg("outputs", lambda l: l["value"] < 0),
        ),
        ("coinbase_inputs", coinbase.eqNullSafe(True) & (F.size("inputs") > 0)),
        ("coinbase_flag", coinbase.isNull()),
    ]
    reasons = F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks]),
        lambda r: r.isNotNull(),
    )
    cols = ["hash", "input_count", "output_count", "input_value", "output_value", "fee", "is_coinbase", "inputs", "outputs"]
    failing = tx.select(*cols).select("hash", reasons.alias("reasons")).where(F.size("reasons") > 0)
    return failing.select("hash", F.explode("reasons").alias("reason")).distinct()


def split_valid(tx: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(clean, failures)``: transactions passing every check, and the failure rows."""
    failures = validation_failures(tx)
    clean = tx.join(failures.select("hash").distinct(), "hash", "left_anti")
    return clean, failures


def monthly_value_flows(tx: DataFrame) -> DataFrame:
    """Per UTC month over distinct hashes: transactions, coinbase payouts, minted value,
    and sums of stored input value, output value and fee of the non-coinbase ones."""
    one = distinct_transactions(
        tx.select("hash", "block_timestamp", "is_coinbase", "input_value", "output_value", "fee")
    ).withColumn("period", period_of("block_timestamp"))
    cb = F.col("is_coinbase").eqNullSafe(True)

    def when_normal(c: str) -> Column:
        return F.when(~cb, F.col(c))

    return one.groupBy("period").agg(
        F.count(F.when(~cb, 1)).alias("tx_count"),
        F.count(F.when(cb, 1)).alias("coinbase_count"),
        F.coalesce(F.sum(F.when(cb, F.col("output_value"))), F.lit(0)).alias("minted"),
        F.coalesce(F.sum(when_normal("input_value")), F.lit(0)).alias("input_value"),
        F.coalesce(F.sum(when_normal("output_value")), F.lit(0)).alias("output_value"),
        F.coalesce(F.sum(when_normal("fee")), F.lit(0)).alias("fee"),
    )


# -- Reference SQL (DuckDB, over a view ``chain_tx``) stating what the operators return ----------

#: One row per hash (copies are identical, so any copy stands for it).
DISTINCT_TX_CTE = "tx AS (SELECT * FROM chain_tx QUALIFY row_number() OVER (PARTITION BY hash ORDER BY hash) = 1)"
#: UTC month label of ``block_timestamp``.
PERIOD_SQL = "strftime(block_timestamp AT TIME ZONE 'UTC', '%Y_%m')"

DEDUPE_TRANSACTIONS_SQL = """
SELECT hash, any_value(block_number) AS block_number, any_value(block_timestamp) AS block_timestamp,
       any_value(is_coinbase) AS is_coinbase, count(*) AS copies
FROM chain_tx GROUP BY hash
"""

FILTER_TIME_RANGE_SQL = """
SELECT hash, block_number, block_timestamp, is_coinbase FROM chain_tx
WHERE block_timestamp BETWEEN TIMESTAMPTZ '2017-01-01 00:00:00+00' AND TIMESTAMPTZ '2018-12-31 23:59:59+00'
"""

DROP_COINBASE_SQL = """
SELECT hash, is_coinbase, input_count, output_count FROM chain_tx WHERE is_coinbase IS DISTINCT FROM true
"""

TX_SUMMARY_SQL = f"""
WITH {DISTINCT_TX_CTE}
SELECT hash, block_number, input_count, output_count, input_value, output_value, fee, {PERIOD_SQL} AS period
FROM tx WHERE is_coinbase IS DISTINCT FROM true
"""

ASSIGN_MONTH_SQL = f"""
WITH {DISTINCT_TX_CTE}
SELECT hash, block_timestamp, {PERIOD_SQL} AS period,
       date_trunc('month', block_timestamp AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS month_start,
       (date_trunc('month', block_timestamp AT TIME ZONE 'UTC') + INTERVAL 1 MONTH) AT TIME ZONE 'UTC' AS next_month_start
FROM tx
"""

MONTHLY_VALUE_FLOWS_SQL = f"""
WITH {DISTINCT_TX_CTE}
SELECT {PERIOD_SQL} AS period,
       count(*) FILTER (WHERE is_coinbase IS DISTINCT FROM true) AS tx_count,
       count(*) FILTER (WHERE is_coinbase) AS coinbase_count,
       CAST(coalesce(sum(output_value) FILTER (WHERE is_coinbase), 0) AS BIGINT) AS minted,
       CAST(coalesce(sum(input_value) FILTER (WHERE is_coinbase IS DISTINCT FROM true), 0) AS BIGINT) AS input_value,
       CAST(coalesce(sum(output_value) FILTER (WHERE is_coinbase IS DISTINCT FROM true), 0) AS BIGINT) AS output_value,
       CAST(coalesce(sum(fee) FILTER (WHERE is_coinbase IS DISTINCT FROM true), 0) AS BIGINT) AS fee
FROM tx GROUP BY 1
"""

VALIDATE_TRANSACTIONS_SQL = f"""
WITH {DISTINCT_TX_CTE},
c AS (
  SELECT hash, input_count, output_count, input_value, output_value, fee, is_coinbase,
         len(inputs) AS n_in, len(outputs) AS n_out,
         coalesce(list_sum([coalesce(l.value, 0) FOR l IN inputs]), 0) AS s_in,
         coalesce(list_sum([coalesce(l.value, 0) FOR l IN outputs]), 0) AS s_out,
         coalesce(list_bool_or([l.value IS NULL FOR l IN inputs]), false) AS null_in,
         coalesce(list_bool_or([l.value IS NULL FOR l IN outputs]), false) AS null_out,
         coalesce(list_bool_or([coalesce(l.value < 0, false) FOR l IN list_concat(inputs, outputs)]), false) AS neg_leg
  FROM tx)
SELECT hash, 'input_count' AS reason FROM c WHERE input_count <> n_in
UNION ALL SELECT hash, 'output_count' FROM c WHERE output_count <> n_out
UNION ALL SELECT hash, 'input_value' FROM c WHERE input_value <> s_in OR null_in
UNION ALL SELECT hash, 'output_value' FROM c WHERE output_value <> s_out OR null_out
UNION ALL SELECT hash, 'fee' FROM c WHERE is_coinbase IS DISTINCT FROM true AND fee <> input_value - output_value
UNION ALL SELECT hash, 'negative' FROM c WHERE input_value < 0 OR output_value < 0 OR fee < 0 OR neg_leg
UNION ALL SELECT hash, 'coinbase_inputs' FROM c WHERE is_coinbase AND n_in > 0
UNION ALL SELECT hash, 'coinbase_flag' FROM c WHERE is_coinbase IS NULL
"""
