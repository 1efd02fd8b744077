"""All pairs of near-equal texts by T-occurrence search over inverted lists of word n-grams.

Two texts link when the Jaccard similarity of their n-gram sets reaches a threshold.
A set is dealt into parts by the grams' hashes, and each part is an entry of the
inverted index.  Sets that link differ in at most D grams, so of D + 1 + s parts at
least T = s + 1 are equal.  As in DivideSkip, a text's s longest lists, which passages
that many texts share fill, aren't merged: every linked pair still meets in a short
list.  Short lists are merged by sorting; what they bring together is then probed in
the other set's sorted grams by binary search, which gives the exact overlap.

A list isn't expanded into all its pairs.  Each text is compared with the leader of its
lists, the text that shares most of them, which also gives the grams in which the two
differ.  Two texts of a list that link but aren't both linked to its leader must share
some of these differences, among them one of their rarest, and those that do are
compared exactly by their differences.  A group of thousands of copies thus
costs one comparison each, and no link that joins components is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coinlens.llm.steps import stored
from coinlens.llm.textblocks import blocks, mix, range_hashes, words
from coinlens.operators.components import connected_components
from coinlens.session import scratch_path
from coinlens.sources.tables import table_path

#: Sizes of sets are divided into bands, each so many times the one before.
BAND_GROWTH = 1.5

#: Bits of a list's key that hold its band; 64 bands reach beyond the largest text.
BAND_MASK = 63

#: Buckets of the filter that keeps texts without partners out of a join; bounds what is broadcast.
#: There are far more than wanted values, or most others would share a bucket with one.  Each
#: takes one bit of a 64-bit number, so that all of them take little memory.
FILTER_BUCKETS = 1 << 23


def gram_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For each text its sorted distinct n-gram hashes; a text with fewer words is one gram."""
    factors = mix(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
    for block in blocks(column):
        starts, ends, before = words(block)
        hashes = range_hashes(block.data, starts, ends, fold_case=True)
        count = max(0, len(hashes) - width + 1)
        grams = np.zeros(count, np.uint64)
        for i in range(width):
            grams += hashes[i : i + count] * factors[i]
        grams = mix(grams)
        for a, b in zip(before[:-1].tolist(), before[1:].tolist(), strict=True):
            if b - a >= width:
                yield np.unique(grams[a : b - width + 1])
            elif b > a:
                yield mix((hashes[a:b] * factors[: b - a]).sum(keepdims=True) + np.uint64(b - a))
            else:
                yield np.zeros(0, np.uint64)


@cache
def _bands(percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Lowest sizes of the bands, and the most grams by which linked sets of each differ."""
    low = [1]
    while len(low) <= BAND_MASK + 1:
        low.append(max(low[-1] + 1, int(low[-1] * BAND_GROWTH)))
    low = np.array(low)
    return low[:-1], 2 * (low[1:] - 1) * (100 - percent) // (100 + percent)


def _skipped(differ: int) -> int:
    """How many of its longest lists a set leaves out, if linked ones differ in up to ``differ`` grams."""
    return 1 + differ // 4


def list_keys(grams: np.ndarray, percent: int) -> np.ndarray:
    """The inverted lists that a set stands in, its band in their lowest bits.

    A set joins the lists of its own band, and of the next if a linked set may lie there.
    """
    size = len(grams)
    if not size:
        return np.zeros(0, np.int64)
    lows, differences = _bands(percent)
    own = int(np.searchsorted(lows, size, "right")) - 1
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(grams ^ np.uint64(0x5BD1E995)))))
    keys = []
    for band in (own, own + 1) if 100 * size >= percent * lows[own + 1] else (own,):
        differ = int(differences[band])
        if not differ:
            continue  # sets so small link only if equal
        parts = differ + 1 + _skipped(differ)
        cuts = np.searchsorted(grams, np.arange(1, parts, dtype=np.uint64) * np.uint64(2**64 // parts))
        cuts = np.concatenate(([0], cuts, [size]))
        key = mix((sums[cuts[1:]] - sums[cuts[:-1]]) ^ mix(np.arange(parts, dtype=np.uint64) + np.uint64(band << 40)))
        keys.append(key & ~np.uint64(BAND_MASK) | np.uint64(band))
    return np.concatenate(keys).view(np.int64) if keys else np.zeros(0, np.int64)


def _short_lists(lists: DataFrame, percent: int) -> DataFrame:
    """``key, class_id, length`` of the lists to merge: all but the longest few of each text and band.

    Lengths and keys order all lists alike for every text, so the shortest of the lists
    that two linked texts share is among neither's longest.
    """
    skipped = F.lit([_skipped(int(differ)) for differ in _bands(percent)[1]])
    band = F.col("key").bitwiseAND(F.lit(BAND_MASK)).cast("int")
    longest_first = Window.partitionBy("class_id", band).orderBy(F.desc("length"), "key")
    lengths = lists.groupBy("key").agg(F.count(F.lit(1)).alias("length"))
    ranked = lists.join(lengths, "key").withColumn("rank", F.row_number().over(longest_first))
    return ranked.where(F.col("rank") > F.element_at(skipped, band + 1)).select("key", "class_id", "length")


def _index(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id, n_shingles`` and a 128-bit signature of the set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signs = [(len(s), *(mix(s ^ np.uint64(salt)).sum().astype(np.uint64) for salt in (1, 2))) for s in gram_sets(batch.column(1), width)]
            columns = np.array(signs, np.uint64).reshape(-1, 3).view(np.int64).T
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns)], ["doc_id", "n_shingles", "sign_a", "sign_b"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id bigint, n_shingles bigint, sign_a bigint, sign_b bigint")


def _entries(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """``key, class_id``: the lists in which each text stands."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [list_keys(grams, percent) for grams in gram_sets(batch.column(1), width)]
            ids = np.repeat(batch.column(0).to_numpy(), [len(k) for k in keys])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([np.zeros(0, np.int64), *keys])), pa.array(ids, pa.int64())], ["key", "class_id"])

    return texts.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "key bigint, class_id bigint")


def _compare(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Exact comparison of texts ``b`` with leaders ``a``: whether they link, and the grams in only one of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked, differ, sizes = [], [], []
            for one, other in zip(gram_sets(batch.column(2), width), gram_sets(batch.column(3), width), strict=True):
                at = np.minimum(np.searchsorted(one, other), len(one) - 1)  # sets in lists aren't empty
                found = one[at] == other
                both = int(found.sum())
                missing = np.ones(len(one), bool)
                missing[at[found]] = False
                linked.append(100 * both >= percent * (len(one) + len(other) - both))
                differ.append(np.concatenate((one[missing], other[~found])).view(np.int64))
                sizes.append(len(other))
            ends = np.cumsum([0] + [len(d) for d in differ])
            listed = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(differ) if differ else np.zeros(0, np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(linked, pa.bool_()), pa.array(sizes, pa.int64()), listed], ["a", "b", "linked", "n", "differ"])

    left = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    both = pairs.select("a", "b").join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b")
    return both.mapInArrow(run, "a bigint, b bigint, linked boolean, n bigint, differ array<bigint>")


def _components(links: DataFrame) -> DataFrame:
    """``class_id, component_id`` of all linked classes; a component is named after its smallest id."""
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    labels = connected_components(nodes.select(F.col("node").cast("string").alias("node")), links.select(F.col("a").alias("u"), F.col("b").alias("v")))
    labels = labels.select(F.col("node").cast("long").alias("class_id"), "component")
    smallest = labels.groupBy("component").agg(F.min("class_id").alias("component_id"))
    return labels.join(smallest, "component").select("class_id", "component_id")


def _near(apart: Column, total: Column, percent: int) -> Column:
    """Whether two sets of ``total`` grams together link if ``apart`` grams are in only one of them."""
    return (100 + percent) * apart <= (100 - percent) * total


def _bucket(column: str) -> Column:
    """A filter's bucket of a value."""
    return F.pmod(F.xxhash64(column), F.lit(FILTER_BUCKETS))


def _likely(rows: DataFrame, column: str, wanted: DataFrame) -> DataFrame:
    """The rows whose ``column`` may be among the ``wanted`` values of that name: all that are, and few others."""
    # A shift takes the last six bits of its number: the bucket's place in its word.
    word, bit = F.shiftright(_bucket(column), 6), F.call_function("shiftleft", F.lit(1).cast("long"), _bucket(column).cast("int"))
    words = wanted.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits"))
    marked = rows.withColumns({"_word": word, "_bit": bit})
    return marked.join(F.broadcast(words), (F.col("_word") == F.col("word")) & (F.col("bits").bitwiseAND(F.col("_bit")) != 0), "left_semi").drop("_word", "_bit")


def _shared_differences(texts: DataFrame, percent: int, path: str) -> DataFrame:
    """``a, b_1, b_2``: texts of different components that may link, as both differ from ``a`` in the same grams.

    Each text's differences are put in order, rare ones first.  Linked texts must share
    one of the first few, since they differ in few grams themselves; so what all copies
    differ in, such as an edit of the leader's own, brings no pairs together.  The place
    of the first shared difference bounds how many more can follow.

    Most differences are a text's own.  Counting them takes one number for each, and only
    shared ones are then sorted and joined.
    """
    listed = texts.select(F.explode("differ").alias("gram"), "a", "b", "component").withColumn("gram", F.xxhash64("a", "gram"))
    counts = listed.groupBy("gram").agg(F.count(F.lit(1)).alias("texts"), F.min("component").alias("low"), F.max("component").alias("high"))
    counts = stored(counts.where("low != high").select("gram", "texts"), f"{path}-counts")
    shared = stored(_likely(listed.select("gram", "a", "b"), "gram", counts).join(counts, "gram"), f"{path}-shared")
    # Grams of a single component can't bring anything together: they take the first places and are left out.
    text = Window.partitionBy("a", "b")
    sizes = texts.select("a", "b", "component", "n", F.size("differ").alias("apart"), F.floor(F.col("n") * (100 - percent) / percent).alias("most"))  # most grams by which a linked text can differ
    own = shared.withColumns({"shared": F.count(F.lit(1)).over(text), "row": F.row_number().over(text.orderBy("texts", "gram"))})
    ordered = own.join(sizes, ["a", "b"]).withColumn("place", F.expr("apart - shared + row")).where("place <= most + 1")
    ordered = stored(ordered.select("gram", "a", "b", "component", "n", "apart", "place", "most"), f"{path}-places")
    one, other = (
        ordered.where(F.col("place") <= limit + 1).select("a", "gram", *[F.col(c).alias(f"{c}_{i}") for c in ("b", "component", "n", "apart", "place", "most")])
        for i, limit in ((1, F.floor(F.col("most") / 2)), (2, F.col("most")))
    )
    same = 1 + F.least(F.expr("apart_1 - place_1"), F.expr("apart_2 - place_2"))
    possible = _near(F.expr("apart_1 + apart_2") - 2 * same, F.expr("n_1 + n_2"), percent)
    smaller_first = F.expr("component_1 != component_2 and (apart_1 < apart_2 or apart_1 = apart_2 and b_1 < b_2) and apart_2 - apart_1 <= most_1")
    return stored(one.join(other, ["a", "gram"]).where(smaller_first & possible).select("a", "b_1", "b_2").distinct(), path)


def near_copies(docs: DataFrame, width: int = 3, percent: int = 90) -> DataFrame:
    """Group near-equal texts: ``doc_id, n_shingles, component_id``.

    Words are runs without ASCII white space, A-Z in lower case; a text's set holds its
    distinct ``width``-word n-grams.  Texts link when 100 times their common grams reach
    ``percent`` times all grams of both, and ``component_id`` is the smallest ``doc_id``
    that links lead to.  Null, empty and blank texts link with nothing.  ``doc_id`` names
    a document: rows without one are left out, repeated rows come back each.
    """
    spark = docs.sparkSession
    root = scratch_path(spark, "ngram-join")
    docs = docs.where(F.col("doc_id").isNotNull()).select("doc_id", "text")
    index = stored(_index(docs, width), f"{root}/index")
    sign = ["n_shingles", "sign_a", "sign_b"]
    # Texts with equal sets are one class from here on, named after their smallest id.
    classes = index.where("n_shingles > 0").groupBy(*sign).agg(F.min("doc_id").alias("class_id"))
    single = index.join(classes.select(F.col("class_id").alias("doc_id"), *sign), ["doc_id", *sign], "left_semi").select("doc_id").distinct()
    texts = stored(docs.join(single, "doc_id", "left_semi"), f"{root}/singles")
    entries = _entries(texts, width, percent)
    merged = Window.partitionBy("key").orderBy("class_id")
    lists = entries.withColumns({"last": F.lag("class_id").over(merged), "next": F.lead("class_id").over(merged)})
    lists = stored(lists.where("last is not null or next is not null").select("key", "class_id"), f"{root}/lists")

    lists = stored(_short_lists(lists, percent), f"{root}/short-lists")

    # The leader of a list is its text with most partners: near copies agree most with their original.
    partners = lists.groupBy("class_id").agg(F.sum("length").alias("partners"))
    leaders = lists.join(partners, "class_id").groupBy("key").agg(F.max(F.struct("partners", "class_id")).alias("leader")).select("key", F.col("leader.class_id").alias("a"))
    led = stored(lists.join(leaders, "key").where("class_id != a").select("key", "a", F.col("class_id").alias("b")), f"{root}/led")
    pairs = led.select("a", "b").distinct()

    # Texts that meet another in a list, kept for the comparisons.
    listed = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = stored(_likely(texts, "doc_id", listed).join(listed, "doc_id", "left_semi"), f"{root}/texts")
    compared = stored(_compare(pairs, texts, width, percent), f"{root}/compared")
    direct = compared.where("linked").select("a", "b")

    # Texts of one list in different components: do they differ from its leader in the same grams?
    component = _components(direct)
    component = stored(component, f"{root}/components")
    placed = led.join(component.withColumnRenamed("class_id", "b"), "b", "left").select("key", "a", "b", F.coalesce("component_id", "b").alias("component"))
    split = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high").select("key")
    placed = placed.join(split, "key").select("a", "b", "component").distinct()
    open_texts = compared.join(placed, ["a", "b"]).dropDuplicates(["a", "b"])
    open_texts = stored(open_texts, f"{root}/open")
    met = _shared_differences(open_texts, percent, f"{root}/met")
    one, other = (compared.select("a", *[F.col(c).alias(f"{c}_{i}") for c in ("b", "n", "differ")]) for i in (1, 2))
    both = met.join(one, ["a", "b_1"]).join(other, ["a", "b_2"])
    apart = F.size("differ_1") + F.size("differ_2") - 2 * F.size(F.array_intersect("differ_1", "differ_2"))
    indirect = both.where(_near(apart, F.col("n_1") + F.col("n_2"), percent)).select(F.col("b_1").alias("a"), F.col("b_2").alias("b")).distinct()
    indirect = stored(indirect, f"{root}/indirect")

    components = _components(direct.unionByName(indirect))
    return (
        index.select("doc_id", *sign)
        .join(classes, sign, "left")
        .join(components, "class_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "class_id", "doc_id").alias("component_id"))
    )


def keep_one(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The documents without near copies: of each group the one with the smallest ``doc_id`` stays."""
    copies = near_copies(docs, width, percent).where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def run_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-equal documents: three-word n-grams, a similarity of 0.9."""
    return near_copies(spark.read.parquet(table_path(data_dir, "documents")))
