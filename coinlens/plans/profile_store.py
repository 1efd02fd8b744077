"""A profile store that months are merged into one at a time (upsert by address).

Each merge writes the month's own profiles as the next part of a table of sums, and
then the list of periods merged so far.  A version counts only when that list carries
the committer's ``_SUCCESS`` marker, so a merge cut off part way is simply redone.
Readers add up the parts, which are merged as they grow in number; the store is not
rewritten for each month.  Merging a period that is already in the list changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coinlens.functions.periods import period_of
from coinlens.operators.profiles import wallet_profiles
from coinlens.session import path_exists
from coinlens.sources.partial_sums import PartialSums

PROFILE_SCHEMA = "address string, input_total bigint, output_total bigint, num_legs bigint"
PERIODS_SCHEMA = T.StructType([T.StructField("period", T.StringType())])


class ProfileStore:
    """Versioned per-address profiles plus the set of merged periods."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.sums = PartialSums(spark, f"{self.root}/profiles", PROFILE_SCHEMA, ["address"])

    def _version_path(self, v: int) -> str:
        return f"{self.root}/version={v:06d}"

    def _complete(self, v: int) -> bool:
        return path_exists(self.spark, f"{self._version_path(v)}/periods/_SUCCESS")

    def current_version(self) -> int:
        """The newest complete version (0 for an empty store)."""
        step = 1
        while self._complete(step):
            step *= 2
        v = 0  # all versions up to the newest are complete, so halving steps find it
        while step:
            if self._complete(v + step):
                v += step
            step //= 2
        return v

    def profiles(self, version: int | None = None) -> DataFrame:
        """Profiles of a version (default: the newest)."""
        return self.sums.total(self.current_version() if version is None else version)

    def periods(self, version: int | None = None) -> DataFrame:
        """Periods merged into a version (default: the newest)."""
        v = self.current_version() if version is None else version
        if v == 0:
            return self.spark.createDataFrame([], PERIODS_SCHEMA)
        return self.spark.read.schema(PERIODS_SCHEMA).parquet(f"{self._version_path(v)}/periods")

    def merge(self, month_rows: DataFrame, period: str) -> DataFrame:
        """Upsert one month's parsed ledger rows; a period merged before is a no-op."""
        v = self.current_version()
        merged = self.periods(v)
        if merged.where(F.col("period") == period).limit(1).count() > 0:
            return self.profiles(v)
        self.sums.write(wallet_profiles(month_rows.where(period_of("ts") == F.lit(period))), v)
        target = self._version_path(v + 1)
        periods = merged.unionByName(self.spark.range(1).select(F.lit(period).alias("period"))).distinct()
        periods.coalesce(1).write.mode("overwrite").parquet(f"{target}/periods")
        return self.profiles(v + 1)


def merge_month_into_profiles(spark: SparkSession, parsed: DataFrame, store_root: str, period: str) -> DataFrame:
    """Merge the parsed ledger rows of ``period`` (UTC month of ``ts``) into the store."""
    return ProfileStore(spark, store_root).merge(parsed, period)
