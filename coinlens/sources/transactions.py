"""Scanning nested transactions with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from coinlens.schemas import TRANSACTIONS, transactions_schema


def _compatible(declared: T.DataType, found: T.DataType) -> bool:
    if isinstance(declared, T.StructType):
        if not isinstance(found, T.StructType):
            return False
        found_fields = {f.name: f.dataType for f in found.fields}
        return all(f.name not in found_fields or _compatible(f.dataType, found_fields[f.name]) for f in declared.fields)
    if isinstance(declared, T.ArrayType):
        return isinstance(found, T.ArrayType) and _compatible(declared.elementType, found.elementType)
    if isinstance(declared, T.TimestampType):
        return isinstance(found, (T.TimestampType, T.TimestampNTZType))
    return type(declared) is type(found)


def check_schema(found: T.StructType, declared: T.StructType = TRANSACTIONS) -> None:
    """Raise ``TypeError`` when stored columns contradict the declared types."""
    found_fields = {f.name: f.dataType for f in found.fields}
    missing = [f.name for f in declared.fields if f.name not in found_fields]
    if missing:
        raise TypeError(f"transaction input lacks columns {missing}")
    wrong = [
        f"{f.name}: declared {f.dataType.simpleString()}, stored {found_fields[f.name].simpleString()}"
        for f in declared.fields
        if not _compatible(f.dataType, found_fields[f.name])
    ]
    if wrong:
        raise TypeError("transaction input contradicts the declared schema: " + "; ".join(wrong))


def scan_transactions(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    columns: list[str] | None = None,
    leg_fields: tuple[str, ...] | None = None,
) -> DataFrame:
    """Read nested transactions with the declared schema, unchanged.

    Repeated rows, nulls and the order of legs and of addresses inside a leg are
    kept; nothing is recomputed.  The stored schema is checked first (metadata
    only), so a file whose types contradict the declaration fails at once instead
    of half way through a job.  ``columns`` narrows the scan to those columns and
    ``leg_fields`` the legs to those nested fields (``("value",)`` or
    ``("addresses",)``), so unused nested data is never read.
    """
    if fmt == "parquet":
        check_schema(spark.read.parquet(path).schema)
    reader = spark.read.schema(transactions_schema(leg_fields)).format(fmt)
    if fmt == "json":
        reader = reader.option("mode", "FAILFAST").option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX")
    df = reader.load(path)
    return df.select(*columns) if columns else df
