"""Sums by key that grow part by part: a stream's batches, or months."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinlens.session import path_exists


class PartialSums:
    """Parts of a table of sums, numbered from 0, each in its own folder below ``path``.

    ``keys`` are the columns to group by; all others of ``schema`` are added up.  Writing a
    part again replaces it, so a repeated batch never counts twice.  Every ``fan`` parts are
    merged into one part of the next level, and so on: a row is rewritten once a level, and
    a reader opens fewer than ``fan`` folders of each.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, keys: list[str], fan: int = 16):
        self.spark, self.path, self.schema, self.keys, self.fan = spark, path.rstrip("/"), schema, keys, fan

    def _folder(self, level: int, number: int) -> str:
        return f"{self.path}/level={level}/part={number}"

    def _complete(self, level: int, number: int) -> bool:
        return path_exists(self.spark, f"{self._folder(level, number)}/_SUCCESS")

    def _summed(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.keys).agg(*[F.sum(c).cast("bigint").alias(c) for c in rows.columns if c not in self.keys])

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def write(self, rows: DataFrame, number: int) -> None:
        """Add up ``rows`` as part ``number``, and merge the parts that it completes."""
        self._summed(rows).write.mode("overwrite").parquet(self._folder(0, number))
        level = 0
        while (number + 1) % self.fan == 0:
            merged = self._read([self._folder(level, n) for n in range(number + 1 - self.fan, number + 1)])
            level, number = level + 1, number // self.fan
            self._summed(merged).write.mode("overwrite").parquet(self._folder(level, number))

    def folders(self, parts: int | None = None) -> list[str]:
        """The fewest folders that hold the first ``parts`` parts (default: all), each part once."""
        level, found, done = 0, [], 0
        while self._complete(level + 1, 0):
            level += 1
        for level in range(level, -1, -1):
            size = self.fan**level
            while (parts is None or done + size <= parts) and self._complete(level, done // size):
                found.append(self._folder(level, done // size))
                done += size
        return found

    def total(self, parts: int | None = None) -> DataFrame:
        """The sums over the first ``parts`` parts (default: all)."""
        return self._summed(self._read(self.folders(parts)))
