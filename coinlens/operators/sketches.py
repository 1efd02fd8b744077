"""Approximate aggregates with stated error bounds, for cheap monitoring of huge ledgers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_by(df: DataFrame, group: str, col: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct ``col`` values per ``group``.

    With ``rsd = 0.01`` the relative standard error is 1 %, so a 5 % bound is five
    standard errors.  Groups themselves are exact.
    """
    return df.groupBy(group).agg(F.approx_count_distinct(col, rsd).cast("double").alias("approx_count"))


def approx_quantiles(df: DataFrame, group: str, col: str, qs: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Per group, an observed value at each quantile ``q`` (rank error at most ``n / accuracy``)."""
    arr = F.percentile_approx(F.col(col), F.array(*[F.lit(q) for q in qs]), accuracy)
    per = df.where(F.col(col).isNotNull()).groupBy(group).agg(arr.alias("_vals"))
    zipped = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_vals").alias("value"))
    return per.select(group, F.inline(zipped))


def heavy_hitters(df: DataFrame, col: str, share: float = 0.01) -> DataFrame:
    """Items holding at least ``share`` of the rows where ``col`` is set, with their exact counts.

    Rows are counted before they travel, so a heavy item costs one row per task.
    Returns ``item, estimate``.
    """
    if not 0 < share < 1:
        raise ValueError("share must lie strictly between 0 and 1")
    items = df.select(F.col(col).cast("string").alias("item")).where(F.col("item").isNotNull())
    total = items.agg(F.count(F.lit(1)).alias("total"))
    counts = items.groupBy("item").agg(F.count(F.lit(1)).cast("double").alias("estimate"))
    return counts.join(F.broadcast(total), F.col("estimate") / F.col("total") >= share).select("item", "estimate")
