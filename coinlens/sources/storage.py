"""Partitioned stores: writing tables by period and reading them back.

Writes use dynamic partition overwrite, so rewriting some months replaces exactly
those partitions and leaves the others untouched; a reader that filters on
``period`` touches only the matching partition folders (partition pruning).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_col: str = "period",
    fmt: str = "parquet",
    files_per_partition: int | None = None,
    spread_by: list[str] | None = None,
    replaced: list[str] | None = None,
) -> None:
    """Write ``df`` partitioned by ``partition_col``, replacing only the partitions it holds.

    Rows are clustered by the partition column and a deterministic hash bucket, so
    each partition is written by up to ``files_per_partition`` tasks (default: the
    session's ``spark.sql.shuffle.partitions``, the knob sized to the cluster): few
    files for a small month, yet a large month is never funnelled through a single
    writer.  The bucket comes from a hash of ``spread_by`` (default: all columns),
    so a retried task writes the same rows.

    Of the partitions in ``replaced`` those that ``df`` has no rows for are emptied (Parquet
    only).  They are noted while the rows are written, so ``df`` is not worked out again.
    """
    if files_per_partition is None:
        files_per_partition = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    cols = spread_by or [c for c in df.columns if c != partition_col]
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(max(1, files_per_partition)))
    rows, seen = df.repartition(partition_col, bucket), Observation()
    if replaced:
        # Behind the shuffle: Spark drops what lies before it, and the note, if there are no rows at all.
        rows = rows.observe(seen, F.collect_set(partition_col).alias("values"))
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .format(fmt)
        .save(path)
    )
    if replaced:
        empty_partitions(df, path, sorted(set(replaced) - set(seen.get["values"])), partition_col)


def empty_partitions(df: DataFrame, path: str, values: list[str], partition_col: str = "period") -> None:
    """Replace partitions of a Parquet store that :func:`write_partitioned` finds no rows for.

    A dynamic overwrite leaves those as they were.  Each gets a file without rows, which
    also keeps the schema of a store that holds nothing else.
    """
    for value in values:
        df.where(F.lit(False)).drop(partition_col).write.mode("overwrite").parquet(f"{path}/{partition_col}={value}")


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write (replace) a whole table."""
    df.write.mode("overwrite").format(fmt).save(path)


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType | None = None, partition_col: str = "period") -> DataFrame:
    """Read a period-partitioned store; the partition column stays a string."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.option("basePath", path).parquet(path)
    return df.withColumn(partition_col, F.col(partition_col).cast("string"))


def write_text_lines(lines: DataFrame, path: str, partition_col: str | None = "period") -> None:
    """Write a ``line`` column as text files, optionally one folder per period.

    As in :func:`write_partitioned`, several tasks write each period's lines.
    """
    if partition_col:
        tasks = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
        (
            lines.select("line", partition_col)
            .repartition(partition_col, F.pmod(F.xxhash64("line"), F.lit(tasks)))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(partition_col)
            .text(path)
        )
    else:
        lines.select("line").write.mode("overwrite").text(path)


def read_text_lines(spark: SparkSession, path: str, partition_col: str | None = "period") -> DataFrame:
    """Read text lines written by :func:`write_text_lines`: ``line`` (and the partition column)."""
    df = spark.read.text(path).withColumnRenamed("value", "line")
    if partition_col and partition_col in df.columns:
        df = df.withColumn(partition_col, F.col(partition_col).cast("string"))
    return df
