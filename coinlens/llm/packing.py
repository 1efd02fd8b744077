"""Best-fit packing of documents into training sequences, planned on a length histogram.

Documents are tokenized and cut into pieces that fit a sequence.  Best-fit then runs
over the counts of each length, at most one for every length up to the sequence's,
instead of over documents: open sequences with the same room are handled together.
The plan gives slots to ranks ("the pieces of length 300 ranked 0 to 411 go to ...");
pieces take theirs by a join on length and rank.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from coinlens.llm.textblocks import blocks
from coinlens.llm.vocab import vocabulary
from coinlens.session import scratch_path
from coinlens.sources.tables import table_path

SLOT_SCHEMA = "length bigint, first_rank bigint, last_rank bigint, first_sequence bigint, each bigint, base bigint"


def plan_slots(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing over counts of lengths.

    Returns slots ``(length, first rank, last rank (exclusive), first sequence, pieces in
    each sequence, offset of the first one)``: pieces of a length take sequences by
    rank.  Their number depends on the number of lengths, not of pieces.
    """
    room: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free tokens -> runs of sequences (first, number)
    slots, sequences = [], 0
    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            free = min((r for r, runs in room.items() if r >= length and runs), default=capacity)
            each = min(free // length, left)
            if room[free]:
                first, number = room[free].pop()
            else:
                first, number = sequences, max(1, left // each)
                sequences += number
            used = min(number, left // each)
            slots.append((length, rank, rank + used * each, first, each, capacity - free))
            if used < number:
                room[free].append((first + used, number - used))
            if free - each * length:
                room[free - each * length].append((first, used))
            rank, left = rank + used * each, left - used * each
    return slots


def cut_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int, width: str = "<u4") -> DataFrame:
    """Tokenize whole texts and cut those beyond ``capacity`` tokens, the shorter piece first.

    Returns ``doc_id, piece, start, length, ids``, the ids as numbers of the numpy type
    ``width``; ``end_id`` closes each document.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                ids, starts = vocabulary(tokenizer).encode(block)
                ids = np.insert(ids, starts[1:], end_id)
                begins = starts + np.arange(len(starts))
                sizes = np.diff(begins)
                pieces = -(-sizes // capacity)
                doc = np.repeat(np.arange(len(sizes)), pieces)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                head = sizes - (pieces - 1) * capacity
                start = np.where(piece == 0, 0, head[doc] + (piece - 1) * capacity)
                length = np.where(piece == 0, head[doc], capacity)
                wide = np.dtype(width).itemsize
                raw, cuts = ids.astype(width).tobytes(), wide * (begins[doc] + start)
                own = [raw[a:b] for a, b in zip(cuts.tolist(), (cuts + wide * length).tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[block.first : block.last].take(pa.array(doc)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), pa.array(own, pa.binary())],
                    ["doc_id", "piece", "start", "length", "ids"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id bigint, piece int, start bigint, length bigint, ids binary")


def widen(pieces: DataFrame, width: str) -> DataFrame:
    """The column ``ids``, numbers of the numpy type ``width``, as little-endian 32-bit numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wide = [np.frombuffer(own.as_buffer(), width).astype("<u4").tobytes() for own in batch["ids"]]
            yield batch.set_column(batch.schema.get_field_index("ids"), "ids", pa.array(wide, pa.binary()))

    return pieces.mapInArrow(run, pieces.schema)


def pack(pieces: DataFrame, capacity: int, rank_rows: int = 8192) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` from 1 to ``capacity``.

    Sequences are filled from offset 0 without gaps.  A length that very many rows share
    is ranked in parts: the rows of a part are numbered, then the parts' sizes added up.
    """
    spark = pieces.sparkSession
    names = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    keyed = pieces.select(F.struct(*names).alias("row"), F.col("length").alias("len"))
    parts = max(1, pieces.count() // rank_rows)
    keyed = keyed.withColumn("part", F.pmod(F.xxhash64("row"), F.lit(parts)))
    before = Window.partitionBy("len").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = keyed.groupBy("len", "part").count()
    firsts = counts.select("len", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    histogram = {r["len"]: r["n"] for r in counts.groupBy("len").agg(F.sum("count").alias("n")).collect()}  # at most ``capacity`` rows
    slots = spark.createDataFrame(plan_slots(histogram, capacity), SLOT_SCHEMA)
    ranked = (
        keyed.withColumn("place", F.row_number().over(Window.partitionBy("len", "part").orderBy("row")))
        .join(firsts, ["len", "part"])
        .select("row", "len", (F.col("first") + F.col("place") - 1).alias("rank"))
    )
    taken = ranked.join(F.broadcast(slots), (F.col("len") == F.col("length")) & (F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("last_rank")))
    nth = F.col("rank") - F.col("first_rank")
    return taken.select("row.*", (F.col("first_sequence") + F.floor(nth / F.col("each"))).alias("sequence_id"), (F.col("base") + nth % F.col("each") * F.col("len")).alias("offset"))


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Pack all texts into sequences of at most ``capacity`` tokens.

    Returns one row for each piece: ``doc_id, piece, start, length, ids,
    sequence_id, offset``.  A sequence is its pieces' ``ids`` (little-endian 32-bit
    numbers) in the order of ``offset``.  A null text is empty and still has its end token.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    # Ids are stored and shuffled as 16-bit numbers where the vocabulary allows it.
    width = "<u2" if max(Tokenizer.from_file(tokenizer).get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4"
    path = scratch_path(docs.sparkSession, "pieces")
    cut_pieces(docs, tokenizer, capacity, end_id, width).write.parquet(path)
    return widen(pack(docs.sparkSession.read.parquet(path), capacity), width)


def run_pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens; ``ids_crc32`` is the checksum of a piece's ids."""
    packed = pack_documents(spark.read.parquet(table_path(data_dir, "documents")))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
