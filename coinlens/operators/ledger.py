"""The flat ledger: one row per input or output leg of every non-coinbase transaction.

The explode happens in one generator over the concatenated input and output legs,
so the nested table is scanned once and only the leg fields in use are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coinlens.functions.addresses import composite_address
from coinlens.functions.periods import period_of
from coinlens.operators.transactions import distinct_transactions, not_coinbase

_LEGS_TYPE = "array<struct<addresses:array<string>,value:bigint>>"


def _empty_legs() -> Column:
    return F.array().cast(_LEGS_TYPE)


def _legs(side: str, direction: str) -> Column:
    """Legs of one side tagged with direction and their 0-based position."""
    return F.transform(
        F.coalesce(F.col(side), _empty_legs()),
        lambda leg, i: F.struct(
            F.lit(direction).alias("direction"),
            i.alias("leg_index"),
            leg["addresses"].alias("addresses"),
            leg["value"].alias("value"),
        ),
    )


def _kept_transactions(tx: DataFrame, sides: list[str], assume_distinct: bool = False) -> DataFrame:
    kept = tx.where(not_coinbase()).select("hash", F.col("block_timestamp").alias("ts"), *sides)
    return kept if assume_distinct else distinct_transactions(kept)


def _explode(tx: DataFrame, sides: list[tuple[str, str]], assume_distinct: bool = False) -> DataFrame:
    kept = _kept_transactions(tx, [s for s, _ in sides], assume_distinct)
    legs = _legs(*sides[0]) if len(sides) == 1 else F.concat(*[_legs(s, d) for s, d in sides])
    return kept.select("hash", "ts", F.inline(legs))


def explode_inputs(tx: DataFrame) -> DataFrame:
    """One spending row per input leg of every distinct non-coinbase transaction.

    Returns ``hash, leg_index, direction ('input'), ts, addresses, value``; the
    address list is as stored and a null value stays null.
    """
    return _explode(tx, [("inputs", "input")]).select("hash", "leg_index", "direction", "ts", "addresses", "value")


def explode_outputs(tx: DataFrame) -> DataFrame:
    """One receiving row per output leg, each recipient taken from its own output leg."""
    return _explode(tx, [("outputs", "output")]).select("hash", "leg_index", "direction", "ts", "addresses", "value")


def build_ledger(tx: DataFrame, assume_distinct: bool = False) -> DataFrame:
    """All input and output legs of distinct non-coinbase transactions in one table.

    Identical legs stay separate rows.  ``address`` is the composite key of the leg's
    address list (sorted, joined by '+', null when empty) and ``period`` the UTC month.
    Returns ``hash, leg_index, direction, ts, addresses, address, value, period``.
    Pass ``assume_distinct=True`` when ``tx`` already holds one row per hash.
    """
    legs = _explode(tx, [("inputs", "input"), ("outputs", "output")], assume_distinct)
    return legs.select(
        "hash",
        "leg_index",
        "direction",
        "ts",
        "addresses",
        composite_address("addresses").alias("address"),
        "value",
        period_of("ts").alias("period"),
    )


def key_by_address(tx: DataFrame) -> DataFrame:
    """Every distinct stored address list of any leg (coinbase included) with its composite key."""
    none = F.array().cast("array<array<string>>")
    lists = F.concat(
        F.coalesce(F.transform(F.col("inputs"), lambda leg: leg["addresses"]), none),
        F.coalesce(F.transform(F.col("outputs"), lambda leg: leg["addresses"]), none),
    )
    return (
        tx.select(F.explode(lists).alias("addresses"))
        .distinct()
        .select("addresses", composite_address("addresses").alias("address"))
    )


def _received(value: str = "value") -> Column:
    return F.coalesce(F.col(value), F.lit(0))


def address_periods(ledger: DataFrame) -> DataFrame:
    """Per address and month: first and last activity, leg count, spent and received.

    A pre-aggregation that later per-address and per-month reports share; partial
    aggregation before the shuffle keeps a very busy address from swamping one task.
    """
    is_in = F.col("direction") == "input"
    return (
        ledger.where(F.col("address").isNotNull())
        .groupBy("address", "period")
        .agg(
            F.min("ts").alias("first_seen"),
            F.max("ts").alias("last_seen"),
            F.count(F.lit(1)).alias("legs"),
            F.sum(F.when(is_in, _received())).alias("spent"),
            F.sum(F.when(~is_in, _received())).alias("received"),
        )
    )


def address_activity_span(ledger: DataFrame) -> DataFrame:
    """Per address: first and last activity, active months, legs, spent and received."""
    return address_periods(ledger).groupBy("address").agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.count(F.lit(1)).alias("active_periods"),
        F.sum("legs").alias("legs"),
        F.coalesce(F.sum("spent"), F.lit(0)).cast("bigint").alias("spent"),
        F.coalesce(F.sum("received"), F.lit(0)).cast("bigint").alias("received"),
    )


def new_addresses_by_month(ledger: DataFrame) -> DataFrame:
    """Per month: addresses active in it, and addresses first seen in it."""
    per = address_periods(ledger)
    active = per.groupBy("period").agg(F.count(F.lit(1)).alias("active"))
    first = (
        per.groupBy("address")
        .agg(F.min("first_seen").alias("first_seen"))
        .groupBy(period_of("first_seen").alias("period"))
        .agg(F.count(F.lit(1)).alias("new"))
    )
    return active.join(first, "period", "left").select(
        "period", "active", F.coalesce("new", F.lit(0)).cast("bigint").alias("new")
    )


def top_receivers(ledger: DataFrame, k: int = 10) -> DataFrame:
    """Per month, the ``k`` addresses that received the most value.

    Ties go to the smaller address.  The rank filter lets Spark keep only the top
    ``k`` rows per month in each task before the shuffle (window group limit).
    """
    received = (
        ledger.where((F.col("direction") == "output") & F.col("address").isNotNull())
        .groupBy("period", "address")
        .agg(F.sum(_received()).alias("received"))
    )
    w = Window.partitionBy("period").orderBy(F.col("received").desc(), F.col("address").asc())
    return (
        received.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("period", F.col("rank").cast("int"), "address", F.col("received").cast("bigint"))
    )


def reconcile_summary_ledger(tx: DataFrame) -> DataFrame:
    """Per month, stored totals against leg values, over distinct non-coinbase transactions.

    The leg sums are folded inside each transaction row with array aggregates, which
    equals summing the exploded ledger without materialising it.
    """

    def leg_sum(side: str) -> Column:
        return F.aggregate(F.col(side), F.lit(0).cast("bigint"), lambda acc, leg: acc + F.coalesce(leg["value"], F.lit(0)))

    def null_legs(side: str) -> Column:
        return F.size(F.filter(F.col(side), lambda leg: leg["value"].isNull()))

    kept = distinct_transactions(
        tx.where(not_coinbase()).select("hash", "block_timestamp", "input_value", "output_value", "inputs", "outputs")
    )
    per_tx = kept.select(
        period_of("block_timestamp").alias("period"),
        "input_value",
        "output_value",
        leg_sum("inputs").alias("ledger_input"),
        leg_sum("outputs").alias("ledger_output"),
        (null_legs("inputs") + null_legs("outputs")).alias("null_legs"),
    )
    out = per_tx.groupBy("period").agg(
        F.sum("input_value").alias("summary_input"),
        F.sum("output_value").alias("summary_output"),
        F.sum("ledger_input").alias("ledger_input"),
        F.sum("ledger_output").alias("ledger_output"),
        F.sum("null_legs").cast("bigint").alias("null_legs"),
    )
    return out.select(
        "period",
        "summary_input",
        "summary_output",
        "ledger_input",
        "ledger_output",
        "null_legs",
        (F.col("summary_input") - F.col("ledger_input")).alias("input_gap"),
        (F.col("summary_output") - F.col("ledger_output")).alias("output_gap"),
    )


# -- Reference SQL (DuckDB, over a view ``chain_tx``) stating what the operators return ----------

#: The flat ledger as CTEs ``kept``, ``legs`` and ``ledger``.
LEDGER_CTES = """
kept AS (
  SELECT hash, block_timestamp AS ts, inputs, outputs FROM chain_tx
  WHERE is_coinbase IS DISTINCT FROM true
  QUALIFY row_number() OVER (PARTITION BY hash ORDER BY hash) = 1),
legs AS (
  SELECT hash, ts, 'input' AS direction, CAST(unnest(range(len(inputs))) AS INTEGER) AS leg_index, unnest(inputs) AS leg FROM kept
  UNION ALL
  SELECT hash, ts, 'output', CAST(unnest(range(len(outputs))) AS INTEGER), unnest(outputs) FROM kept),
ledger AS (
  SELECT hash, leg_index, direction, ts, leg.addresses AS addresses,
         CASE WHEN len(leg.addresses) > 0 THEN array_to_string(list_sort(leg.addresses), '+') END AS address,
         leg.value AS value, strftime(ts AT TIME ZONE 'UTC', '%Y_%m') AS period
  FROM legs)
"""

EXPLODE_INPUTS_SQL = f"WITH {LEDGER_CTES} SELECT hash, leg_index, direction, ts, addresses, value FROM ledger WHERE direction = 'input'"
EXPLODE_OUTPUTS_SQL = f"WITH {LEDGER_CTES} SELECT hash, leg_index, direction, ts, addresses, value FROM ledger WHERE direction = 'output'"
BUILD_LEDGER_SQL = f"WITH {LEDGER_CTES} SELECT hash, leg_index, direction, ts, addresses, address, value, period FROM ledger"

KEY_BY_ADDRESS_SQL = """
WITH lists AS (
  SELECT unnest(list_concat([l.addresses FOR l IN inputs], [l.addresses FOR l IN outputs])) AS addresses FROM chain_tx)
SELECT DISTINCT addresses, CASE WHEN len(addresses) > 0 THEN array_to_string(list_sort(addresses), '+') END AS address
FROM lists
"""

ADDRESS_ACTIVITY_SPAN_SQL = f"""
WITH {LEDGER_CTES}
SELECT address, min(ts) AS first_seen, max(ts) AS last_seen, count(DISTINCT period) AS active_periods,
       count(*) AS legs,
       CAST(coalesce(sum(coalesce(value, 0)) FILTER (WHERE direction = 'input'), 0) AS BIGINT) AS spent,
       CAST(coalesce(sum(coalesce(value, 0)) FILTER (WHERE direction = 'output'), 0) AS BIGINT) AS received
FROM ledger WHERE address IS NOT NULL GROUP BY address
"""

NEW_ADDRESSES_BY_MONTH_SQL = f"""
WITH {LEDGER_CTES},
a AS (SELECT * FROM ledger WHERE address IS NOT NULL),
active AS (SELECT period, count(DISTINCT address) AS active FROM a GROUP BY period),
firsts AS (SELECT address, strftime(min(ts) AT TIME ZONE 'UTC', '%Y_%m') AS period FROM a GROUP BY address),
fresh AS (SELECT period, count(*) AS new FROM firsts GROUP BY period)
SELECT active.period, active.active, coalesce(fresh.new, 0) AS new FROM active LEFT JOIN fresh USING (period)
"""

TOP_RECEIVERS_SQL = f"""
WITH {LEDGER_CTES},
r AS (SELECT period, address, CAST(sum(coalesce(value, 0)) AS BIGINT) AS received
      FROM ledger WHERE direction = 'output' AND address IS NOT NULL GROUP BY period, address),
ranked AS (SELECT period, CAST(row_number() OVER (PARTITION BY period ORDER BY received DESC, address ASC) AS INTEGER) AS rank,
                  address, received FROM r)
SELECT * FROM ranked WHERE rank <= 10
"""

RECONCILE_SUMMARY_LEDGER_SQL = f"""
WITH {LEDGER_CTES},
s AS (SELECT strftime(ts AT TIME ZONE 'UTC', '%Y_%m') AS period, sum(t.input_value) AS summary_input, sum(t.output_value) AS summary_output
      FROM kept JOIN (SELECT DISTINCT hash, input_value, output_value FROM chain_tx) t USING (hash) GROUP BY 1),
l AS (SELECT period,
             sum(coalesce(value, 0)) FILTER (WHERE direction = 'input') AS ledger_input,
             sum(coalesce(value, 0)) FILTER (WHERE direction = 'output') AS ledger_output,
             count(*) FILTER (WHERE value IS NULL) AS null_legs
      FROM ledger GROUP BY period)
SELECT s.period, CAST(summary_input AS BIGINT) AS summary_input, CAST(summary_output AS BIGINT) AS summary_output,
       CAST(coalesce(ledger_input, 0) AS BIGINT) AS ledger_input, CAST(coalesce(ledger_output, 0) AS BIGINT) AS ledger_output,
       coalesce(null_legs, 0) AS null_legs,
       CAST(summary_input - coalesce(ledger_input, 0) AS BIGINT) AS input_gap,
       CAST(summary_output - coalesce(ledger_output, 0) AS BIGINT) AS output_gap
FROM s LEFT JOIN l USING (period)
"""

CHAIN_PROFILES_SQL = f"""
WITH {LEDGER_CTES}
SELECT address,
       CAST(coalesce(sum(coalesce(value, 0)) FILTER (WHERE direction = 'input'), 0) AS BIGINT) AS input_total,
       CAST(coalesce(sum(coalesce(value, 0)) FILTER (WHERE direction <> 'input'), 0) AS BIGINT) AS output_total,
       count(*) AS num_legs
FROM ledger WHERE address IS NOT NULL GROUP BY address
"""
