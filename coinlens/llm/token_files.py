"""Token ids in compressed files by a static range asymmetric numeral system (rANS).

One frequency table, counted over the whole corpus, is shared by all blocks.  A
block holds the ids of consecutive documents and can be read alone: interleaved
lanes are coded side by side, so a numpy step codes one id of every lane, and a
checkpoint every ``CHECK_STEPS`` steps keeps the lanes' states and the place in the
code, so readers can start in the middle.  A CRC-32 of the ids guards each block.

Layout of a block (little-endian): uint32 ids, uint32 lanes, uint32 checkpoints,
uint32 CRC-32 of the ids as uint32; for each checkpoint a uint64 place in the code
and the lanes' uint64 states; then the code as uint32 words.  Blocks are rows of a
Parquet folder: ``part=N`` holds the N-th range of document ids, and ``first_id``
orders the blocks within it.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from coinlens.llm.textblocks import blocks
from coinlens.llm.vocab import vocabulary
from coinlens.session import scratch_path
from coinlens.sources.tables import table_path

#: The frequency table's total is a power of two; states stay between 2**31 and 2**63.
TOTAL_BITS = 20
LOW = np.uint64(1 << 31)
LANES = 1024
CHECK_STEPS = 256
BLOCK_IDS = 1 << 20

BLOCK_SCHEMA = "part int, block bigint, first_id bigint, n_ids bigint, doc_ids array<bigint>, lengths array<bigint>, code binary"


def frequency_table(counts: np.ndarray) -> np.ndarray:
    """Counts scaled to add up to 2**TOTAL_BITS, with at least one for every id that occurs."""
    total = 1 << TOTAL_BITS
    used = counts > 0
    if not used.any():
        return counts.astype(np.uint32)
    if used.sum() > total:
        raise ValueError(f"more than {total} different ids")
    scaled = np.where(used, np.maximum(1, np.floor(counts * (total / counts.sum()))), 0).astype(np.int64)
    excess = int(scaled.sum()) - total
    for i in np.argsort(-scaled, kind="stable"):  # the largest give or take what rounding left
        change = min(excess, scaled[i] - 1) if excess > 0 else excess
        scaled[i] -= change
        excess -= change
        if not excess:
            break
    return scaled.astype(np.uint32)


class Coder:
    """Codes blocks of ids with one frequency table."""

    def __init__(self, frequencies: np.ndarray):
        self.size = frequencies.astype(np.uint64)
        self.start = np.cumsum(self.size) - self.size
        self.symbol = np.repeat(np.arange(len(frequencies), dtype=np.uint32), frequencies)

    def encode(self, ids: np.ndarray) -> bytes:
        """One block; every id must have a frequency."""
        n = len(ids)
        if n and not self.size[ids].all():
            raise ValueError("an id has no frequency")
        lanes = max(1, min(LANES, n))
        state = np.full(lanes, LOW, np.uint64)
        words, checks, placed = [], [], 0
        steps = -(-n // lanes)
        for step in reversed(range(steps)):  # what is coded last is read first
            own = ids[step * lanes : (step + 1) * lanes]
            size, start, x = self.size[own], self.start[own], state[: len(own)]
            full = x >= size << np.uint64(63 - TOTAL_BITS)
            words.append((x[full] & np.uint64(0xFFFFFFFF)).astype(np.uint32)[::-1])
            placed += len(words[-1])
            x = np.where(full, x >> np.uint64(32), x)
            quotient = x // size
            state[: len(own)] = (quotient << np.uint64(TOTAL_BITS)) + (x - quotient * size) + start
            if step % CHECK_STEPS == 0:
                checks.append((placed, state.copy()))
        code = np.concatenate(words)[::-1] if words else np.zeros(0, np.uint32)
        head = np.array([n, lanes, len(checks), zlib.crc32(ids.astype("<u4").tobytes())], "<u4").tobytes()
        marks = b"".join(np.array([placed - at], "<u8").tobytes() + x.astype("<u8").tobytes() for at, x in reversed(checks))
        return head + marks + code.astype("<u4").tobytes()

    def decode(self, block: bytes, first: int = 0, last: int | None = None) -> np.ndarray:
        """The ids of a block, or those between two checkpoints; whole blocks are checked against their CRC."""
        n, lanes, checks, crc = np.frombuffer(block, "<u4", 4).tolist()
        width = 8 * (1 + lanes)
        code = np.frombuffer(block, "<u4", offset=16 + checks * width)
        last = checks if last is None else last
        if first >= last:
            return np.zeros(0, np.uint32)
        mark = np.frombuffer(block, "<u8", 1 + lanes, 16 + first * width)
        at, state = int(mark[0]), mark[1:].astype(np.uint64)
        begin, end = first * CHECK_STEPS * lanes, min(n, last * CHECK_STEPS * lanes)
        out = np.empty(end - begin, np.uint32)
        for i in range(0, end - begin, lanes):
            x = state[: min(lanes, end - begin - i)]
            slot = x & np.uint64((1 << TOTAL_BITS) - 1)
            ids = self.symbol[slot.astype(np.int64)]
            x = self.size[ids] * (x >> np.uint64(TOTAL_BITS)) + slot - self.start[ids]
            low = np.flatnonzero(x < LOW)
            x[low] = (x[low] << np.uint64(32)) | code[at : at + len(low)]
            at += len(low)
            out[i : i + len(ids)] = ids
            state[: len(ids)] = x
        if (first, last) == (0, checks) and zlib.crc32(out.astype("<u4").tobytes()) != crc:
            raise ValueError("a block's checksum doesn't match its ids")
        return out


def tokenize(docs: DataFrame, tokenizer: str, end_id: int, width: str = "<u4") -> DataFrame:
    """``doc_id, ids`` of whole texts, each closed by ``end_id``; ids are binary numbers of type ``width``."""
    end = np.array([end_id], width).tobytes()
    size = len(end)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                ids, starts = vocabulary(tokenizer).encode(block)
                raw, cuts = ids.astype(width).tobytes(), (size * starts).tolist()
                rows = [raw[a:b] + end for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0)[block.first : block.last], pa.array(rows, pa.binary())], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id bigint, ids binary")


def count_ids(ids: DataFrame, width: str) -> np.ndarray:
    """How often each id occurs: one number for each entry of the vocabulary."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, np.int64)
        for batch in batches:
            data = b"".join(x.as_py() for x in batch.column(0))
            own = np.bincount(np.frombuffer(data, width), minlength=len(counts))
            own[: len(counts)] += counts
            counts = own
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["id", "n"])

    found = ids.select("ids").mapInArrow(run, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(int(found["id"].max()) + 1 if len(found) else 1, np.int64)
    counts[found["id"].to_numpy()] = found["n"].to_numpy()
    return counts


def write_token_files(docs: DataFrame, tokenizer: str, path: str, end_id: int = 1) -> np.ndarray:
    """Write the ids of all texts to ``path`` in ascending order of ``doc_id``.

    Returns the frequency table, which readers need.  Null texts count as empty, null ids
    come first, an empty table gives an empty folder, and columns beside ``doc_id`` and
    ``text`` are ignored.
    """
    spark = docs.sparkSession
    width = "<u2" if max(Tokenizer.from_file(tokenizer).get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4"
    staged = scratch_path(spark, "token-ids")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.select("doc_id", "text").repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
    tokenize(ordered, tokenizer, end_id, width).withColumn("part", F.spark_partition_id()).write.option("compression", "zstd").parquet(staged)
    ids = spark.read.schema("doc_id bigint, ids binary, part int").parquet(staged)
    table = frequency_table(count_ids(ids, width))
    shared = spark.sparkContext.broadcast(table)  # one number for each entry of the vocabulary

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, task, made = Coder(shared.value), TaskContext.get().partitionId(), 0
        doc_ids, rows, held, part = [], [], 0, None

        def block() -> pa.RecordBatch:
            lengths = [len(x) // np.dtype(width).itemsize for x in rows]
            code = coder.encode(np.frombuffer(b"".join(rows), width).astype(np.uint32))
            row = {"part": part, "block": task << 32 | made, "first_id": doc_ids[0], "n_ids": sum(lengths), "doc_ids": doc_ids, "lengths": lengths, "code": code}
            return pa.RecordBatch.from_pylist([row], schema)

        def before(a: int | None, b: int | None) -> bool:
            return b is not None and (a is None or a < b)

        for batch in batches:
            for doc_id, x, own in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist(), strict=True):
                if rows and (own != part or held >= BLOCK_IDS * np.dtype(width).itemsize or before(doc_id, doc_ids[-1])):
                    yield block()
                    doc_ids, rows, held, made = [], [], 0, made + 1
                part = own
                doc_ids.append(doc_id)
                rows.append(x.as_py())
                held += len(rows[-1])
        if rows:
            yield block()

    schema = pa.schema([("part", pa.int32()), ("block", pa.int64()), ("first_id", pa.int64()), ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("code", pa.binary())])
    ids.mapInArrow(run, BLOCK_SCHEMA).write.partitionBy("part").option("compression", "uncompressed").parquet(path)
    return table


def read_token_files(spark: SparkSession, path: str, table: np.ndarray) -> DataFrame:
    """``block, doc_id, inner, ids`` of every document in token files; ``inner`` counts the block's ids before it."""
    schema = BLOCK_SCHEMA.replace("part int, ", "") + ", part int"
    stored = spark.read.schema(schema).parquet(path)
    shared = spark.sparkContext.broadcast(table)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(shared.value)
        for batch in batches:
            for row in range(batch.num_rows):
                block, doc_ids, lengths, code = (batch.column(i)[row] for i in range(4))
                lengths = np.array(lengths.as_py(), np.int64)
                ends = np.cumsum(lengths)
                raw, cuts = coder.decode(code.as_py()).astype("<u4").tobytes(), (4 * np.concatenate(([0], ends))).tolist()
                ids = [raw[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block.as_py()] * len(ids), pa.int64()), doc_ids.values, pa.array(ends - lengths), pa.array(ids, pa.binary())],
                    ["block", "doc_id", "inner", "ids"],
                )

    return stored.select("block", "doc_ids", "lengths", "code").mapInArrow(run, "block bigint, doc_id bigint, inner bigint, ids binary")


def block_starts(spark: SparkSession, path: str) -> DataFrame:
    """``block, first``: the ids before each block, from the blocks' sizes alone."""
    sizes = spark.read.schema("block bigint, first_id bigint, n_ids bigint, part int").parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = sizes.groupBy("part").agg(F.sum("n_ids").alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_first"))
    within = Window.partitionBy("part").orderBy("first_id", "block").rowsBetween(Window.unboundedPreceding, -1)
    return sizes.withColumn("inner_first", F.coalesce(F.sum("n_ids").over(within), F.lit(0))).join(parts, "part").select("block", (F.col("part_first") + F.col("inner_first")).alias("first"))


def run_token_files(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write the ids of all documents as token files, read them back and digest them.

    Returns ``doc_id, start, n_tokens, ids_crc32``, the end id counted with its document.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = scratch_path(spark, "token-files")
    table = write_token_files(spark.read.parquet(table_path(data_dir, "documents")), tokenizer, path)
    digests = read_token_files(spark, path, table).select("block", "doc_id", "inner", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
    return digests.join(block_starts(spark, path), "block").select("doc_id", (F.col("first") + F.col("inner")).alias("start"), "n_tokens", "ids_crc32")
