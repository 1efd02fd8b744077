"""Streaming extract, monthly totals, profiles and known-wallet legs.

Every job reads a file stream, keeps its progress in a checkpoint folder and
writes exactly once, so it can stop between batches and restart where it left off:

* Repeated hashes are dropped with streaming de-duplication on ``hash`` (state in
  the checkpoint; no watermark, because copies may arrive any time apart).  For very
  large state use the RocksDB state store provider.
* Aggregates are written per micro-batch as partial sums, in a part numbered after
  the batch.  A batch replayed after a restart overwrites its own part, so nothing is
  counted twice; old parts are merged, and readers add up the few that remain.  No
  aggregation state grows with the number of addresses, and no lateness limit drops
  late rows.
* A batch takes new files up to a number of bytes, whether they are few or many.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinlens.operators.ledger import build_ledger
from coinlens.operators.transactions import not_coinbase
from coinlens.functions.periods import period_of
from coinlens.operators.profiles import encode_direction
from coinlens.schemas import LEDGER_LINES, TRANSACTIONS
from coinlens.sources.ledger_text import classify_ledger_lines
from coinlens.sources.partial_sums import PartialSums


#: Bytes of new files that one batch reads.
BATCH_BYTES = 16 << 30

PERIOD_SUMS = "period string, tx_count bigint, input_value bigint, output_value bigint, fee bigint"
PROFILE_SUMS = "address string, input_total bigint, output_total bigint, num_legs bigint"


def _sub(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def stream_location(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """Folder to watch and file-name filter for ``path``.

    A file stream watches a folder.  When ``path`` names a single file, its folder
    is watched with a filter on the file's name.
    """
    files = spark.read.parquet(path).inputFiles()
    target = path.rstrip("/")
    if len(files) == 1 and files[0].rstrip("/").endswith(target.lstrip("/")) and files[0].endswith(target.split("/")[-1]):
        folder, name = target.rsplit("/", 1)
        return folder or "/", name
    return target, None


def _file_stream(spark: SparkSession, schema, path: str, batch_bytes: int) -> DataFrame:
    folder, name = stream_location(spark, path)
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
    if name is not None:
        reader = reader.option("pathGlobFilter", name)
    return reader.parquet(folder)


def transaction_stream(spark: SparkSession, path: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Nested transactions arriving as Parquet files in ``path`` (a folder, or one file)."""
    return _file_stream(spark, TRANSACTIONS, path, batch_bytes)


def ledger_line_stream(spark: SparkSession, path: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Ledger text lines (``source_file, line``) arriving as Parquet files in ``path``."""
    return _file_stream(spark, LEDGER_LINES, path, batch_bytes)


def _run(query_builder, available_now: bool = True, timeout: float | None = None):
    writer = query_builder.trigger(availableNow=True) if available_now else query_builder
    query = writer.start()
    query.awaitTermination(timeout)
    if query.exception() is not None:
        raise query.exception()
    return query


def stream_ledger(spark: SparkSession, source: str, root: str, available_now: bool = True) -> DataFrame:
    """Append the ledger rows of every distinct non-coinbase transaction as it arrives.

    Returns the rows written so far, read back from ``root/ledger``.
    """
    tx = transaction_stream(spark, source).where(not_coinbase()).dropDuplicates(["hash"])
    ledger = build_ledger(tx, assume_distinct=True)
    _run(
        ledger.writeStream.format("parquet")
        .option("path", _sub(root, "ledger"))
        .option("checkpointLocation", _sub(root, "checkpoint-ledger"))
        .outputMode("append"),
        available_now,
    )
    return spark.read.parquet(_sub(root, "ledger"))


def stream_period_summary(spark: SparkSession, source: str, root: str, available_now: bool = True) -> DataFrame:
    """Monthly totals of distinct non-coinbase transactions, kept up to date as they arrive."""
    tx = (
        transaction_stream(spark, source)
        .where(not_coinbase())
        .select("hash", "block_timestamp", "input_value", "output_value", "fee")
        .dropDuplicates(["hash"])
    )

    totals = PartialSums(spark, _sub(root, "partials"), PERIOD_SUMS, ["period"])

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(period_of("block_timestamp").alias("period"), F.lit(1).alias("tx_count"), "input_value", "output_value", "fee")
        totals.write(rows, batch_id)

    _run(tx.writeStream.foreachBatch(write).option("checkpointLocation", _sub(root, "checkpoint-summary")), available_now)
    return totals.total()


def stream_wallet_profiles(spark: SparkSession, source: str, root: str, available_now: bool = True) -> DataFrame:
    """Per-address profiles kept up to date while ledger lines arrive.

    Each batch is parsed once: rejected lines go to ``root/rejects`` and the batch's
    partial profile sums to ``root/partials``, both under the batch's own number.
    Identical lines are legitimate, so nothing is de-duplicated.
    """
    lines = ledger_line_stream(spark, source)
    rejects_path = _sub(root, "rejects")
    totals = PartialSums(spark, _sub(root, "partials"), PROFILE_SUMS, ["address"])

    def write(batch: DataFrame, batch_id: int) -> None:
        classified = classify_ledger_lines(batch).persist()
        try:
            bad = classified.where(F.col("reason").isNotNull()).select("source_file", "line", "reason")
            good = classified.where(F.col("reason").isNull())
            (
                bad.withColumn("batch", F.lit(batch_id))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("batch")
                .parquet(rejects_path)
            )
            legs = encode_direction(good).select("address", F.col("spent").alias("input_total"), F.col("received").alias("output_total"), F.col("legs").alias("num_legs"))
            totals.write(legs, batch_id)
        finally:
            classified.unpersist()

    _run(lines.writeStream.foreachBatch(write).option("checkpointLocation", _sub(root, "checkpoint-profiles")), available_now)
    return totals.total()


def stream_known_wallet_legs(
    spark: SparkSession, source: str, known: DataFrame, root: str, available_now: bool = True
) -> DataFrame:
    """Emit every ledger leg touching a known wallet, once per hash and category.

    ``known`` (``address, category``) is a small fixed table joined to the stream
    (broadcast once its size is checked); the stream is de-duplicated on ``hash``
    before exploding.
    """
    tx = transaction_stream(spark, source).where(not_coinbase()).dropDuplicates(["hash"])
    legs = build_ledger(tx, assume_distinct=True).where(F.col("address").isNotNull())
    hits = legs.join(known, "address").select(
        "hash", "direction", "leg_index", "address", "category", "ts", "value"
    )
    _run(
        hits.writeStream.format("parquet")
        .option("path", _sub(root, "legs"))
        .option("checkpointLocation", _sub(root, "checkpoint-legs"))
        .outputMode("append"),
        available_now,
    )
    return spark.read.parquet(_sub(root, "legs"))
