"""Monthly extract: nested transactions to a period-partitioned summary and ledger.

The transactions of the chosen months are de-duplicated once (one shuffle by
hash) and stored, and both outputs are written from there; the time range is a
predicate on the scan, so Parquet row groups outside it are skipped.  Writes use
dynamic partition overwrite: rerunning some months replaces exactly their
partitions, which is what makes a stopped run restartable month by month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinlens.functions.periods import period_after, period_of, period_start
from coinlens.operators.ledger import build_ledger
from coinlens.operators.spending import resolve_inputs
from coinlens.operators.transactions import distinct_transactions, not_coinbase, tx_summary
from coinlens.schemas import SUMMARY_COLUMNS
from coinlens.session import scratch_path
from coinlens.sources.storage import read_partitioned, write_partitioned, write_table
from coinlens.sources.transactions import scan_transactions

#: Columns of the per-month manifest of an extract.
MANIFEST_COLUMNS = ["period", "tx_count", "input_legs", "output_legs", "input_value", "output_value", "fee"]


def summary_path(root: str) -> str:
    """Folder of the summary store below an extract root."""
    return f"{root.rstrip('/')}/summary"


def ledger_path(root: str) -> str:
    """Folder of the ledger store below an extract root."""
    return f"{root.rstrip('/')}/ledger"


def _month_bounds(first: str, last: str):
    lo = F.lit(period_start(first) + "+00:00").cast("timestamp")
    hi = F.lit(period_start(period_after(last)) + "+00:00").cast("timestamp")
    return lo, hi


def months_between(first: str, last: str) -> list[str]:
    """Month labels from ``first`` to ``last`` inclusive."""
    out, cur = [], first
    while cur <= last:
        out.append(cur)
        cur = period_after(cur)
    return out


def kept_transactions(tx: DataFrame, months: list[str]) -> DataFrame:
    """Distinct non-coinbase transactions whose UTC month is in ``months``."""
    if not months:
        raise ValueError("no months given")
    lo, hi = _month_bounds(min(months), max(months))
    ts = F.col("block_timestamp")
    ranged = tx.where((ts >= lo) & (ts < hi) & not_coinbase())
    picked = ranged.where(period_of(ts).isin(sorted(set(months))))
    return distinct_transactions(picked)


def write_extract(kept: DataFrame, root: str, files_per_partition: int | None = None, months: list[str] | None = None) -> None:
    """Write the summary and the ledger of already distinct, kept transactions.

    Both outputs hold nothing for those of ``months`` that have no rows, whatever was there before.
    """
    spark = kept.sparkSession
    staged = scratch_path(spark, "kept-transactions")
    write_table(kept, staged)
    kept = spark.read.parquet(staged)
    for rows, path in ((tx_summary(kept, assume_distinct=True), summary_path(root)), (build_ledger(kept, assume_distinct=True), ledger_path(root))):
        write_partitioned(rows, path, files_per_partition=files_per_partition, spread_by=["hash"], replaced=months)


def manifest(spark: SparkSession, root: str) -> DataFrame:
    """Per-month counts and totals read back from a stored extract."""
    summary = read_partitioned(spark, summary_path(root))
    ledger = read_partitioned(spark, ledger_path(root))
    is_in = F.col("direction") == "input"
    value = F.coalesce(F.col("value"), F.lit(0))
    s = summary.groupBy("period").agg(F.count(F.lit(1)).alias("tx_count"), F.sum("fee").alias("fee"))
    legs = ledger.groupBy("period").agg(
        F.count(F.when(is_in, 1)).alias("input_legs"),
        F.count(F.when(~is_in, 1)).alias("output_legs"),
        F.sum(F.when(is_in, value).otherwise(0)).alias("input_value"),
        F.sum(F.when(~is_in, value).otherwise(0)).alias("output_value"),
    )
    joined = s.join(legs, "period", "left")
    return joined.select(
        "period",
        "tx_count",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ["input_legs", "output_legs", "input_value", "output_value"]],
        F.coalesce("fee", F.lit(0)).cast("bigint").alias("fee"),
    )


def extract_monthly_ledger(
    spark: SparkSession,
    transactions_path: str,
    root: str,
    first: str = "2017_01",
    last: str = "2018_12",
    fmt: str = "parquet",
) -> DataFrame:
    """Extract months ``first``..``last``: write the summary and ledger by month, return the manifest."""
    tx = scan_transactions(spark, transactions_path, fmt)
    months = months_between(first, last)
    write_extract(kept_transactions(tx, months), root, months=months)
    return manifest(spark, root)


def restage_months(spark: SparkSession, transactions_path: str, root: str, months: list[str], fmt: str = "parquet") -> DataFrame:
    """Rerun the extract for ``months`` only, replacing their partitions in the store.

    Partial or doubled partitions left by a stopped run are overwritten whole;
    months outside the list are not touched; running it again rewrites the same
    content.  Returns the manifest over the whole store.
    """
    tx = scan_transactions(spark, transactions_path, fmt)
    write_extract(kept_transactions(tx, months), root, months=months)
    return manifest(spark, root)


def stage_monthly(spark: SparkSession, tx: DataFrame, root: str, months: list[str] | None = None) -> DataFrame:
    """Store distinct transactions (coinbase included) partitioned by UTC month.

    With ``months`` only those partitions are (re)written.  Returns ``period,
    tx_count`` read back from storage.
    """
    ts = F.col("block_timestamp")
    staged = tx.withColumn("period", period_of(ts))
    if months:
        lo, hi = _month_bounds(min(months), max(months))
        staged = staged.where((ts >= lo) & (ts < hi) & F.col("period").isin(sorted(set(months))))
    write_partitioned(distinct_transactions(staged), root, spread_by=["hash"], replaced=months)
    stored = read_partitioned(spark, root)
    return stored.groupBy("period").agg(F.countDistinct("hash").alias("tx_count"))


def extract_node_export(spark: SparkSession, tx: DataFrame, root: str) -> DataFrame:
    """Monthly extract of a node export, whose inputs name outputs instead of addresses.

    Writes ``root/transactions``, and from it ``root/summary`` and ``root/ledger``, both
    partitioned by month.  Returns the transactions, their inputs resolved.
    """
    write_table(resolve_inputs(tx), f"{root}/transactions")
    found = spark.read.parquet(f"{root}/transactions")
    write_partitioned(found.select(*[c for c in SUMMARY_COLUMNS if c != "block_number"]), f"{root}/summary", spread_by=["hash"])
    write_partitioned(build_ledger(found.withColumn("is_coinbase", F.lit(False)), assume_distinct=True), f"{root}/ledger", spread_by=["hash"])
    return found


# -- Reference SQL (DuckDB, over ``chain_tx``): the manifest of a clean 2017_01..2018_12 extract ----


def _manifest_sql() -> str:
    from coinlens.operators.ledger import LEDGER_CTES

    window = "ts >= TIMESTAMPTZ '2017-01-01 00:00:00+00' AND ts < TIMESTAMPTZ '2019-01-01 00:00:00+00'"
    return f"""WITH {LEDGER_CTES},
s AS (SELECT strftime(k.ts AT TIME ZONE 'UTC', '%Y_%m') AS period, count(*) AS tx_count, sum(t.fee) AS fee
      FROM kept k JOIN (SELECT DISTINCT hash, fee FROM chain_tx) t USING (hash) WHERE {window.replace('ts', 'k.ts')} GROUP BY 1),
l AS (SELECT period, count(*) FILTER (WHERE direction = 'input') AS input_legs,
             count(*) FILTER (WHERE direction = 'output') AS output_legs,
             sum(coalesce(value, 0)) FILTER (WHERE direction = 'input') AS input_value,
             sum(coalesce(value, 0)) FILTER (WHERE direction = 'output') AS output_value
      FROM ledger WHERE {window} GROUP BY period)
SELECT s.period, s.tx_count, coalesce(l.input_legs, 0) AS input_legs, coalesce(l.output_legs, 0) AS output_legs,
       CAST(coalesce(l.input_value, 0) AS BIGINT) AS input_value, CAST(coalesce(l.output_value, 0) AS BIGINT) AS output_value,
       CAST(s.fee AS BIGINT) AS fee
FROM s LEFT JOIN l USING (period)"""


EXTRACT_MANIFEST_SQL = _manifest_sql()

#: Distinct transactions per month, coinbase included.
STAGED_MONTHS_SQL = """
SELECT strftime(block_timestamp AT TIME ZONE 'UTC', '%Y_%m') AS period, count(DISTINCT hash) AS tx_count
FROM chain_tx GROUP BY 1
"""


def write_ledger(ledger: DataFrame, path: str, as_text: bool = False) -> None:
    """Store ledger rows by month: Parquet, or text lines in the ledger layout.

    The text form (``direction, timestamp, ['addr', ...], value``) is what older
    extracts delivered; :func:`coinlens.sources.ledger_text.parse_ledger` reads it back.
    """
    if not as_text:
        write_partitioned(ledger, path, spread_by=["hash"])
        return
    from coinlens.functions.text import ledger_line
    from coinlens.sources.storage import write_text_lines

    lines = ledger.select(ledger_line("direction", "ts", "addresses", "value").alias("line"), "period")
    write_text_lines(lines, path)


def write_tx_summary(summary: DataFrame, path: str, as_text: bool = False) -> None:
    """Store summary rows by month: Parquet, or text lines in the summary layout."""
    if not as_text:
        write_partitioned(summary, path, spread_by=["hash"])
        return
    from coinlens.functions.text import summary_line
    from coinlens.sources.storage import write_text_lines

    fields = ["hash", "block_number", "input_count", "output_count", "input_value", "output_value", "fee"]
    write_text_lines(summary.select(summary_line(*fields).alias("line"), "period"), path)


def read_summary_lines(spark: SparkSession, path: str) -> DataFrame:
    """Summary text lines written by :func:`write_tx_summary` back as typed rows."""
    from coinlens.sources.storage import read_text_lines

    parts = F.split(F.col("line"), ", ")

    def field(i: int, kind: str):
        text = F.get(parts, i)
        return F.when(text != "None", text.try_cast(kind)).alias(["hash", "block_number", "input_count", "output_count", "input_value", "output_value", "fee"][i])

    lines = read_text_lines(spark, path)
    return lines.select(field(0, "string"), *[field(i, "bigint") for i in range(1, 7)], "period")
