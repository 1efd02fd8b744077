"""Storing the steps of a long job."""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Whether Spark removes shuffle files when a query ends, and not only when the driver collects garbage.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(step: DataFrame, path: str, codec: str = "snappy") -> DataFrame:
    """Write a step's result and read it back; the step's shuffle files, needed no more, are removed at once."""
    spark = step.sparkSession
    before = spark.conf.get(CLEANUP)
    spark.conf.set(CLEANUP, "true")
    try:
        step.write.option("compression", codec).parquet(path)
    finally:
        spark.conf.set(CLEANUP, before)
    return spark.read.parquet(path)
