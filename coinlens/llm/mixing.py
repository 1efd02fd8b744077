"""Mixing sources to target weights by a low-discrepancy schedule.

Each source's documents, in random order and repeated as often as needed, form one
stream of words, which is cut into blocks of equal length.  The slots of the mix are the
van der Corput points: slot t has the place that t's binary digits, read backwards,
name between 0 and 1, and belongs to the source whose share of the cumulative weights
covers that place.  So every stretch of the mix, however short, is close to the target
weights.  A source's slots take its blocks in turn.

Texts don't travel: documents are placed by their sizes, and a span of the mix names the
words of a document.  :func:`mixed_texts` cuts them out.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coinlens.session import scratch_path
from coinlens.sources.tables import table_path

#: Words: everything between ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

#: Rows that one task ranks at a time.
PART_ROWS = 1 << 16


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, repeats: int = 2) -> DataFrame:
    """How many words the mix takes of each source.

    ``sizes`` has one row for each source: ``source, source_size``.  The sources, by code
    point and null last, have the ``weights`` in turn.  Together they give ``share`` times
    all words, but none gives more than ``repeats`` times its own; what it can't give, the
    others give by weight.  Returns ``source, source_size, number`` (from 0) and ``target``.
    """
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), F.col("number") % len(weights))
    rows = sizes.withColumn("number", place).withColumn("weight", weight).withColumn("most", F.col("source_size") * F.lit(float(repeats)))
    # Sources run dry in the order of most/weight.  The words per weight that the others
    # then have to give rise until the last one has run dry, and fall from there on.
    dry = Window.orderBy(F.col("most") / F.col("weight"), "number").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    missing = F.sum("source_size").over(every) * share - F.coalesce(F.sum("most").over(dry), F.lit(0.0))
    rows = rows.withColumn("level", missing / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(dry), F.lit(0.0))))
    target = F.least("most", F.max("level").over(every) * F.col("weight"))
    return rows.select("source", "source_size", "number", target.alias("target"))


def place_documents(docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, repeats: int = 2, seed: int = 23) -> DataFrame:
    """Every document's place in the stream of its source.

    ``docs`` has ``doc_id, text, source``; a null text has no words, a null source is a
    source of its own, and equal rows have places of their own.  Returns ``doc_id, source,
    size, source_size, number, target``, the document's ``digest`` and ``place``, the words
    before it in a random order of the source, which depends on the seed alone.
    """
    spark = docs.sparkSession
    root = scratch_path(spark, "mix-places")
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long")
    docs.select("doc_id", "source", size.alias("size"), digest(seed)).write.parquet(f"{root}/sizes")
    rows = spark.read.parquet(f"{root}/sizes")
    # Stored, so that Spark knows its size when it plans the join.
    source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, repeats).write.parquet(f"{root}/sources")
    sources = spark.read.parquet(f"{root}/sources").withColumnRenamed("source", "of")
    depth = _depth(rows.count())
    part = (F.shiftrightunsigned("digest", 64 - depth) if depth else F.lit(0)).cast("long")
    rows = rows.join(sources, F.col("source").eqNullSafe(F.col("of"))).drop("of").withColumn("part", part)
    starts = rows.groupBy("number", "part").agg(F.sum("size").alias("words"))
    starts = starts.select("number", "part", _before("words", "part").alias("start"))
    own = Window.partitionBy("number", "part").orderBy("digest", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = rows.withColumn("upto", F.sum("size").over(own)).join(starts, ["number", "part"])
    placed.withColumn("place", F.col("start") + F.col("upto") - F.col("size")).drop("part", "start", "upto").write.parquet(f"{root}/placed")
    return spark.read.parquet(f"{root}/placed")


def digest(seed: int = 23) -> Column:
    """A hash of a document's id and text, which also gives its random order."""
    return F.xxhash64(F.lit(seed), "doc_id", "text").alias("digest")


def _depth(rows: int) -> int:
    return max(0, math.ceil(math.log2(max(1, rows) / PART_ROWS)))


def _before(amount: str, order: str) -> Column:
    """Within each source, the sum of ``amount`` over the rows before this one."""
    before = Window.partitionBy("number").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(amount).over(before), F.lit(0).cast("long"))


def schedule(sources: DataFrame) -> DataFrame:
    """The slots of the mix: ``number, block, slot``, one row for each block.

    ``sources`` has ``number`` and ``blocks``, the blocks that the mix takes of the source.
    Slots ascend with gaps; a source's blocks follow each other in its slots.
    """
    slots = sources.agg(F.sum("blocks")).first()[0] or 0
    digits = max(1, math.ceil(math.log2(max(1, slots))))
    first = F.coalesce(F.sum("blocks").over(Window.orderBy("number").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # A source may hold most slots, so they are dealt out in runs before they become rows.
    runs = sources.where("blocks > 0").withColumn("first", first).select("number", "first", "blocks", F.explode(F.expr(f"sequence(0L, (blocks - 1) div {PART_ROWS})")).alias("run")).repartition("number", "run")
    points = runs.select("number", F.explode(F.expr(f"sequence(first + run * {PART_ROWS}, first + least(blocks, (run + 1) * {PART_ROWS}) - 1)")).alias("point"))
    backwards = F.conv(F.reverse(F.lpad(F.bin("point"), digits, "0")), 2, 10).cast("long")
    depth = min(digits, _depth(slots))
    points = points.select("number", backwards.alias("slot")).withColumn("part", F.shiftright("slot", digits - depth))
    starts = points.groupBy("number", "part").agg(F.count(F.lit(1)).alias("n")).select("number", "part", _before("n", "part").alias("start"))
    rank = F.row_number().over(Window.partitionBy("number", "part").orderBy("slot"))
    return points.withColumn("rank", rank).join(starts, ["number", "part"]).select("number", (F.col("start") + F.col("rank") - 1).alias("block"), "slot")


def mix(placed: DataFrame, repeats: int = 2, block_words: int = 1024) -> DataFrame:
    """The mix as spans of documents, from the result of :func:`place_documents`.

    Returns ``slot, at`` (the order of the mix: by slot, then by place in the slot),
    ``doc_id, digest, number, place, first`` (the span's first word in the document, from 0)
    and ``words``.  The spans of a source add up to its target, rounded; its last block may
    be shorter.  Without words there are no spans.
    """
    goal = F.round("target").cast("long")
    sources = placed.groupBy("number").agg(F.max(goal).alias("goal")).select("number", F.ceil(F.col("goal") / block_words).alias("blocks"))
    start = F.col("place") + F.col("turn") * F.col("source_size")
    turns = placed.where("size > 0").withColumn("goal", goal).withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1)))).withColumn("start", start)
    taken = turns.withColumn("end", F.least(F.col("start") + F.col("size"), "goal")).where("start < end")
    cut = taken.withColumn("block", F.explode(F.expr(f"sequence(start div {block_words}, (end - 1) div {block_words})")))
    low, high = F.greatest("start", F.col("block") * block_words), F.least("end", (F.col("block") + 1) * block_words)
    spans = cut.select("number", "block", "doc_id", "digest", "place", (low - F.col("block") * block_words).alias("at"), (low - F.col("start")).alias("first"), (high - low).alias("words"))
    return spans.join(schedule(sources), ["number", "block"]).select("slot", "at", "doc_id", "digest", "number", "place", "first", "words")


def mixed_texts(docs: DataFrame, spans: DataFrame, seed: int = 23) -> DataFrame:
    """The spans of a mix with their texts: ``slot, at, doc_id, text``.

    White space behind a word stays with it.  A document is cut once, however many of its
    spans the mix holds.
    """
    wanted = spans.groupBy("digest").agg(F.collect_list(F.struct("slot", "at", "first", "words")).alias("spans"))
    texts = docs.select("doc_id", "text", digest(seed)).dropDuplicates(["digest"])
    words = F.array(F.regexp_extract_all("text", F.lit(rf"{WORD}[\x20\x09-\x0D]*"), F.lit(0)))

    def cut(own: Column) -> Column:
        return F.transform("spans", lambda s: F.struct(s["slot"].alias("slot"), s["at"].alias("at"), F.array_join(F.slice(own, (s["first"] + 1).cast("int"), s["words"].cast("int")), "").alias("text")))

    return texts.join(wanted, "digest").select("doc_id", F.inline(F.flatten(F.transform(words, cut)))).select("slot", "at", "doc_id", "text")


def run_mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of each document: sources weigh 3, 1, 2 in turn and give 150 % of all words."""
    placed = place_documents(spark.read.parquet(table_path(data_dir, "documents")))
    taken = mix(placed).groupBy("number", "place").agg(F.sum("words").alias("taken"))
    # Documents without words stand at the place of the next one; they take nothing.
    rows = placed.withColumn("key", F.when(F.col("size") > 0, F.col("place")))
    taken = taken.select("number", F.col("place").alias("key"), "taken")
    return rows.join(taken, ["number", "key"], "left").select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "source")
