"""Per-address behaviour profiles: total spent, total received and number of legs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinlens.functions.periods import period_of


def encode_direction(parsed: DataFrame) -> DataFrame:
    """Each parsed leg with an address as a ``spent, received, legs`` vector.

    Only the exact direction ``input`` counts as spent; anything else (``INPUT``,
    ``Output``, ``input `` with a space) counts as received.  A null value is 0.
    """
    is_in = F.coalesce(F.col("direction") == F.lit("input"), F.lit(False))
    value = F.coalesce(F.col("value"), F.lit(0)).cast("bigint")
    return parsed.where(F.col("address").isNotNull()).select(
        "address",
        F.when(is_in, value).otherwise(F.lit(0).cast("bigint")).alias("spent"),
        F.when(is_in, F.lit(0).cast("bigint")).otherwise(value).alias("received"),
        F.lit(1).cast("bigint").alias("legs"),
    )


def _profile_aggs():
    return [
        F.sum("spent").cast("bigint").alias("input_total"),
        F.sum("received").cast("bigint").alias("output_total"),
        F.count(F.lit(1)).alias("num_legs"),
    ]


def wallet_profiles(parsed: DataFrame) -> DataFrame:
    """Per address: ``input_total`` (spent), ``output_total`` (received), ``num_legs``.

    Legs are counted, not distinct transactions.  Sums stay exact 64-bit integers;
    the aggregation is partial before the shuffle, so a very busy address costs one
    row per task, not one per leg.
    """
    return encode_direction(parsed).groupBy("address").agg(*_profile_aggs())


def period_profiles(parsed: DataFrame, unit: str = "month") -> DataFrame:
    """Profiles per address and UTC period; rows without a time form a null period."""
    is_in = F.coalesce(F.col("direction") == F.lit("input"), F.lit(False))
    value = F.coalesce(F.col("value"), F.lit(0)).cast("bigint")
    rows = parsed.where(F.col("address").isNotNull()).select(
        "address",
        period_of("ts", unit).alias("period"),
        F.when(is_in, value).otherwise(F.lit(0).cast("bigint")).alias("spent"),
        F.when(is_in, F.lit(0).cast("bigint")).otherwise(value).alias("received"),
    )
    return rows.groupBy("address", "period").agg(*_profile_aggs())


def chain_profiles(ledger: DataFrame) -> DataFrame:
    """Profiles straight from the flat ledger of nested transactions.

    ``direction`` there is always exactly ``input`` or ``output``.
    """
    return wallet_profiles(ledger.select("direction", "address", "value"))


def profile_points(profiles: DataFrame, id_col: str = "address") -> DataFrame:
    """Profiles as unscaled double points ``x, y, z``."""
    return profiles.select(
        id_col,
        F.col("input_total").cast("double").alias("x"),
        F.col("output_total").cast("double").alias("y"),
        F.col("num_legs").cast("double").alias("z"),
    )


def log_scaled_profiles(profiles: DataFrame, id_col: str = "address") -> DataFrame:
    """Profiles on a natural-log scale: ``x = ln(1 + input_total)`` and so on.

    Satoshi totals and leg counts can then share one radius; order is kept on each
    axis and an address that never spent has ``x = 0``.
    """
    return profiles.select(
        id_col,
        F.log1p(F.col("input_total").cast("double")).alias("x"),
        F.log1p(F.col("output_total").cast("double")).alias("y"),
        F.log1p(F.col("num_legs").cast("double")).alias("z"),
    )


# -- Reference SQL (DuckDB, over a view ``ledger_lines``) stating what the operators return ----------


def _profiles_sql() -> dict[str, str]:
    from coinlens.sources.ledger_text import PARSED_LINES_CTES

    enc = f"""{PARSED_LINES_CTES},
enc AS (
  SELECT address, ts,
         CASE WHEN direction = 'input' THEN coalesce(value, 0) ELSE 0 END AS spent,
         CASE WHEN direction = 'input' THEN 0 ELSE coalesce(value, 0) END AS received
  FROM parsed WHERE address IS NOT NULL),
profiles AS (
  SELECT address, CAST(sum(spent) AS BIGINT) AS input_total, CAST(sum(received) AS BIGINT) AS output_total,
         count(*) AS num_legs
  FROM enc GROUP BY address)"""
    return {
        "PROFILE_CTES": enc,
        "ENCODE_DIRECTION_SQL": f"WITH {enc} SELECT address, CAST(spent AS BIGINT) AS spent, CAST(received AS BIGINT) AS received, 1 AS legs FROM enc",
        "WALLET_PROFILES_SQL": f"WITH {enc} SELECT * FROM profiles",
        "PERIOD_PROFILES_SQL": f"""WITH {enc}
SELECT address, strftime(ts AT TIME ZONE 'UTC', '%Y_%m') AS period, CAST(sum(spent) AS BIGINT) AS input_total,
       CAST(sum(received) AS BIGINT) AS output_total, count(*) AS num_legs
FROM enc GROUP BY 1, 2""",
        "LOG_SCALED_PROFILES_SQL": f"""WITH {enc}
SELECT address, ln(1 + input_total) AS x, ln(1 + output_total) AS y, ln(1 + num_legs) AS z FROM profiles""",
    }


_SQL = _profiles_sql()
#: Profiles as CTEs (``parsed``, ``enc``, ``profiles``) for other reference queries.
PROFILE_CTES = _SQL["PROFILE_CTES"]
ENCODE_DIRECTION_SQL = _SQL["ENCODE_DIRECTION_SQL"]
WALLET_PROFILES_SQL = _SQL["WALLET_PROFILES_SQL"]
PERIOD_PROFILES_SQL = _SQL["PERIOD_PROFILES_SQL"]
LOG_SCALED_PROFILES_SQL = _SQL["LOG_SCALED_PROFILES_SQL"]
