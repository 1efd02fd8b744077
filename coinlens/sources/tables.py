"""Locating the project's tables inside a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coinlens.schemas import LEDGER_LINES, LINKED_TRANSACTIONS, WALLET_LISTS
from coinlens.sources.transactions import scan_transactions


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` (one Parquet file or folder) inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def transactions(spark: SparkSession, data_dir: str, leg_fields: tuple[str, ...] | None = None) -> DataFrame:
    """The nested transaction table, read with the declared schema (legs optionally narrowed)."""
    return scan_transactions(spark, table_path(data_dir, "chain_tx"), leg_fields=leg_fields)


def linked_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions of a node export, whose inputs name the outputs they spend."""
    return spark.read.schema(LINKED_TRANSACTIONS).parquet(table_path(data_dir, "linked_tx"))


def ledger_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw ledger text lines: ``source_file, line``."""
    return spark.read.schema(LEDGER_LINES).parquet(table_path(data_dir, "ledger_lines"))


def wallet_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw known-wallet list lines: ``list_file, line``."""
    return spark.read.schema(WALLET_LISTS).parquet(table_path(data_dir, "wallet_lists"))
