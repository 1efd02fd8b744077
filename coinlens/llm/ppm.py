"""Language-model scores of texts by prediction with partial matching over bytes (PPM).

The model knows every context of up to five bytes that the training texts hold: what
followed it, and how often.  A byte is predicted from the longest context met before.
If it never followed there, an escape leads to the context one byte shorter, where the
bytes already ruled out are excluded.  The chance of an escape is estimated from how many
different bytes a context has seen (method C).  Texts end with a byte that no UTF-8 text
holds.

The model grows with the corpus, so no task holds it whole.  Texts are gathered in chunks,
and each chunk asks once for every different run of bytes in it.  All contexts that end in
the same two bytes lie together, with the shorter ones they escape to, and are worked out
there; the answers go back to the chunks by a join.

``score_documents`` adds a unigram baseline over words.  Frequent words are counted from
a small shared table; all others by a join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinlens.llm.steps import stored
from coinlens.llm.textblocks import Block, blocks, range_hashes, words
from coinlens.session import scratch_path
from coinlens.sources.tables import table_path

#: Bytes in the longest context.
ORDER = 5

#: Frequent words are those with at least one in so many of all words.
SHARE = 1 << 17

#: Bytes of text that ask for their chances together: the larger, the fewer questions are asked twice.
CHUNK = 1 << 25

#: Parts of the model; contexts that end in the same two bytes share one.
PARTS = 512

#: Ends a text, and stands before it as its first context.
END = 0xFF


def _stream(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """A block's texts with ORDER ends before each and one behind it, and where the bytes to predict start."""
    sizes = np.diff(block.offsets)
    at = np.concatenate(([0], np.cumsum(sizes + ORDER + 1))) + ORDER
    out = np.full(int(at[-1]) - ORDER, END, np.uint8)
    out[np.arange(len(block.data)) + np.repeat(at[:-1] - block.offsets[:-1], sizes)] = block.data
    return out, at


def _predicted(stream: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Places of the bytes to predict: all but the ends that stand before texts."""
    wanted = np.ones(len(stream), bool)
    wanted[(at[:-1, None] - np.arange(1, ORDER + 1)).ravel()] = False
    return np.flatnonzero(wanted)


def _grams(block: Block) -> np.ndarray:
    """For each byte to predict, the ORDER bytes before it and itself, the last byte lowest."""
    stream, at = _stream(block)
    places = _predicted(stream, at)
    grams = np.zeros(len(places), np.int64)
    for back in range(ORDER, -1, -1):
        grams = grams << 8 | stream[places - back]
    return grams


def cut_chunks(docs: DataFrame, chunk_bytes: int = CHUNK) -> DataFrame:
    """Add ``chunk``, a number that texts of together about ``chunk_bytes`` share."""
    names = docs.columns
    at = names.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, filled = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            for block in blocks(batch.column(at), chunk_bytes):
                if filled and filled + len(block.data) > chunk_bytes:
                    chunk, filled = chunk + 1, 0
                filled += len(block.data)
                own = batch.slice(block.first, block.last - block.first)
                yield pa.RecordBatch.from_arrays([*own.columns, pa.array(np.full(len(own), chunk))], [*names, "chunk"])

    return docs.mapInArrow(run, docs.select("*", F.lit(0).cast("long").alias("chunk")).schema)


def count_grams(texts: DataFrame) -> DataFrame:
    """``chunk, gram, n``: every run of ORDER bytes and the byte behind them that a chunk holds,
    and how often its texts that are not held out have it.  A chunk read by two tasks has rows from both."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, found, counts = None, np.zeros(0, np.int64), np.zeros(0, np.int64)

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(np.full(len(found), own or 0)), pa.array(found), pa.array(counts)], ["chunk", "gram", "n"])

        for batch in batches:
            chunks = batch.column(0).to_numpy()
            for chunk in np.unique(chunks).tolist():
                if chunk != own:
                    yield rows()
                    own, found, counts = chunk, found[:0], counts[:0]
                part = batch.filter(pa.array(chunks == chunk))
                learnt = ~part.column(2).to_numpy(zero_copy_only=False)
                for block in blocks(part.column(1), 1 << 22):
                    keys = _grams(block) << 1 | np.repeat(learnt[block.first : block.last], np.diff(block.offsets) + 1)
                    keys.sort()
                    grams = keys >> 1
                    first = np.flatnonzero(np.concatenate(([True], grams[1:] != grams[:-1])))
                    both = np.concatenate((found, grams[first])), np.concatenate((counts, np.add.reduceat(keys & 1, first)))
                    found, same = np.unique(both[0], return_inverse=True)
                    counts = np.bincount(same, both[1], len(found)).astype(np.int64)
        yield rows()

    return texts.select("chunk", "text", "held_out").mapInArrow(run, "chunk bigint, gram bigint, n bigint")


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where sorted ``keys`` hold each wanted number, and whether they do."""
    at = np.minimum(np.searchsorted(keys, wanted), max(0, len(keys) - 1))
    return at, keys[at] == wanted if len(keys) else np.zeros(len(wanted), bool)


def gram_logs(grams: np.ndarray, n: np.ndarray, pairs: np.ndarray, pair_n: np.ndarray) -> np.ndarray:
    """log10 of the probability of each gram's last byte behind the others.

    ``n`` is how often a gram was learnt, or 0.  All learnt grams that share their last
    three bytes with a wanted one must be there; ``pairs`` are all learnt runs of two bytes.
    """
    chance = np.full(len(grams), 1 / 256)
    rest, seen = chance, np.zeros(len(grams))  # a byte's chance after an escape; how often it followed
    above = None
    for order in range(ORDER + 1):
        mask = (1 << 8 * (order + 1)) - 1
        source, source_n = (pairs, pair_n) if order < 2 else (grams, n)
        keys, same = np.unique(source[source_n > 0] & mask, return_inverse=True)
        if not len(keys):
            break
        counts = np.bincount(same, source_n[source_n > 0])
        contexts, row = np.unique(keys >> 8, return_inverse=True)
        total, kinds = np.bincount(row, counts), np.bincount(row)
        context, known = _find(contexts, (grams & mask) >> 8)
        at, met = _find(keys, grams & mask)
        now = np.where(met, counts[at], 0.0)
        if above is None:  # below all contexts, bytes never met are equally likely
            rest = np.full(len(grams), 1 / max(1, 256 - len(keys)))
        else:
            # Excluding what this context has seen, the shorter one shares its chances among the rest.
            lower_keys, lower_counts, lower_contexts, lower_total, lower_kinds = above
            parent = _find(lower_contexts, contexts & (mask >> 16))[0]
            left = lower_total[parent] - np.bincount(row, lower_counts[_find(lower_keys, keys & (mask >> 8))[0]])
            new = lower_kinds[parent] - kinds
            share = np.maximum(left + new, 1)
            rest = np.where(seen > 0, seen / share[context], np.where(left + new > 0, new / share, 1.0)[context] * rest)
        chance = np.where(known, np.where(met, now, kinds[context] * rest) / (total + kinds)[context], chance)
        seen, above = now, (keys, counts, contexts, total, kinds)
    return np.log10(chance)


def gram_chances(grams: DataFrame) -> DataFrame:
    """``gram, log``: the log10 probability of every gram of ``gram, n``, learnt from those with a count."""
    pairs = grams.where("n > 0").groupBy(F.col("gram").bitwiseAND(F.lit(0xFFFF)).alias("pair")).agg(F.sum("n").alias("n")).toPandas()  # at most 65,536 rows
    pair, pair_n = pairs["pair"].to_numpy(np.int64), pairs["n"].to_numpy(np.float64)

    def run(part: pa.Table) -> pa.Table:
        gram, n = part["gram"].to_numpy(), part["n"].to_numpy().astype(np.float64)
        return pa.table({"gram": gram, "log": gram_logs(gram, n, pair, pair_n)})

    ending = F.shiftright("gram", 8).bitwiseAND(F.lit(0xFFFF))
    return grams.select("gram", "n", F.pmod(F.xxhash64(ending), F.lit(PARTS)).alias("part")).groupBy("part").applyInArrow(run, "gram bigint, log double")


def score_block(block: Block, grams: np.ndarray, logs: np.ndarray) -> np.ndarray:
    """log10 of the probability of each text of a block, its end included; ``grams`` are sorted and hold all of the block's."""
    own = _grams(block)
    order = np.argsort(own)
    own = own[order]
    first = np.concatenate(([True], own[1:] != own[:-1]))
    each = np.empty(len(own))
    each[order] = logs[np.searchsorted(grams, own[first])][np.cumsum(first) - 1]
    return np.add.reduceat(each, block.offsets[:-1] + np.arange(len(block.offsets) - 1))


def count_words(texts: DataFrame) -> DataFrame:
    """``word, n``: counts of lower-cased words by 64-bit hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros(0, np.uint64)]
            for block in blocks(batch.column(0)):
                starts, ends, _ = words(block)
                found.append(range_hashes(block.data, starts, ends, fold_case=True))
            hashes, counts = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(counts)], ["word", "n"])

    return texts.select("text").mapInArrow(run, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def score_documents(docs: DataFrame, held_out: str, share: int = SHARE) -> DataFrame:
    """Learn from the documents for which ``held_out`` is false, and score all.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``: word
    counts with one end each, a unigram baseline with add-one smoothing, and the model's
    log10 probability of the whole text.  Null texts are empty; repeated rows count each.
    ``held_out`` is an SQL condition over ``doc_id``; where it is null, nothing is learnt.
    """
    spark = docs.sparkSession
    root = scratch_path(spark, "ppm")
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(F.expr(held_out), F.lit(True)).alias("held_out"))
    docs = stored(cut_chunks(docs), f"{root}/texts", "zstd")
    training = docs.where("not held_out")
    asked = stored(count_grams(docs), f"{root}/grams", "zstd")
    model = stored(asked.groupBy("gram").agg(F.sum("n").alias("n")), f"{root}/model", "zstd")
    # The answers are stored before the texts move, so that the shuffle files of both never lie side by side.
    answers = stored(asked.select("chunk", "gram").join(gram_chances(model), "gram"), f"{root}/answers", "zstd")
    counted = stored(count_words(training), f"{root}/words", "zstd")
    totals = counted.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count(F.lit(1)).alias("kinds")).first()
    ends = training.count()
    train_tokens, kinds = totals["n"] + ends, totals["kinds"] + (ends > 0)
    below = float(np.log10(train_tokens + kinds + 1))
    frequent = counted.where(F.col("n") * share >= train_tokens).toPandas().sort_values("word")  # at most ``share`` words
    table = spark.sparkContext.broadcast((frequent["word"].to_numpy(np.int64), frequent["n"].to_numpy(np.float64)))

    def run(texts: pa.Table, chances: pa.Table) -> pa.Table:
        known, counts = table.value
        log_counts = np.log10(np.append(counts, 0) + 1)
        grams, logs = chances["gram"].to_numpy(), chances["log"].to_numpy()
        order = np.argsort(grams)
        grams, logs, out = grams[order], logs[order], []
        for block in blocks(texts["text"].combine_chunks()):
            starts, finish, before = words(block)
            hashes = range_hashes(block.data, starts, finish, fold_case=True).view(np.int64)
            at = np.searchsorted(known, hashes)
            common = np.append(known, 0)[at] == hashes
            common &= at < len(known)
            base = np.concatenate(([0.0], np.cumsum(np.where(common, log_counts[at], 0.0))))[before]
            hits = np.concatenate(([0], np.cumsum(common)))[before]
            rare = pa.ListArray.from_arrays(pa.array((before - hits).astype(np.int32)), pa.array(hashes[~common]))
            own = texts.slice(block.first, block.last - block.first)
            columns = [own["doc_id"], own["held_out"], np.diff(before) + 1, np.diff(hits), np.diff(base), score_block(block, grams, logs), rare]
            out.append(pa.table(columns, ["doc_id", "held_out", "n_tokens", "hits", "base", "score", "rare"]))
        return pa.concat_tables(out)

    schema = "doc_id bigint, held_out boolean, n_tokens bigint, hits bigint, base double, score double, rare array<bigint>"
    scores = docs.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(run, schema)
    scored = stored(scores.withColumn("row", F.monotonically_increasing_id()), f"{root}/scored", "zstd")
    rare = scored.select("row", F.explode("rare").alias("word")).join(counted, "word").groupBy("row").agg(F.count(F.lit(1)).alias("more_hits"), F.sum(F.log10(F.col("n") + 1)).alias("more"))
    end = float(np.log10(ends + 1))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("hits") + F.coalesce("more_hits", F.lit(0)) + int(ends > 0)).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("more", F.lit(0.0)) + end - F.col("n_tokens") * below).alias("base_score"),
        "score",
    )


def run_score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents; one seventh, by a checksum of the id, is held out."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return score_documents(docs, "crc32(cast(cast(doc_id as string) as binary)) % 7 = 2")
