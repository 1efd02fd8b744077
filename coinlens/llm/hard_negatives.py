"""Hard-negative mining with an R-tree packed by sort-tile-recursive (STR).

Vectors are sorted into tiles of bounded size, by one coordinate into slabs and by another
within the slab.  A tile is packed the same way into leaves of a single label.  Leaves,
tiles and pages of tiles keep the tight bounding boxes of their vectors.  Coordinate by
coordinate a box bounds the inner product of its vectors with an anchor, from above and
from below, so a box is left out if no score in it falls into a window that is still
searched, or if all of them are below the worst match already kept there.

Anchors of one tile travel together.  They first search their own tile, whose vectors
resemble them; the scores found there are the bounds for all other tiles.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coinlens.session import scratch_path
from coinlens.sources.tables import table_path

#: Vectors in a leaf and boxes in a page, at most.
LEAF, PAGE = 256, 1024

#: Below all scores, and still negatable.
LOWEST = -(2**62)

TREE_SCHEMA = "width int, tile bigint, ids binary, labels binary, vectors binary, ends binary, low binary, high binary"
BLOCK_SCHEMA = "width int, home bigint, anchors binary, anchor_labels binary, anchor_vectors binary, windows int, floors binary, ceilings binary"
PAGE_SCHEMA = "width int, page bigint, tiles binary, lows binary, highs binary"
FOUND_SCHEMA = "anchor_id bigint, window int, vec_id bigint, score bigint"


def pack_leaves(labels: np.ndarray, vectors: np.ndarray, leaf: int = LEAF) -> tuple[np.ndarray, np.ndarray]:
    """An order of the vectors in which each leaf's stand together, and the leaves' ends."""
    order, ends, done = [], [], 0
    for label in np.unique(labels):
        own = np.flatnonzero(labels == label)
        widest = np.argsort(vectors[own].min(0) - vectors[own].max(0), kind="stable")
        slab = leaf * math.ceil(math.sqrt(math.ceil(len(own) / leaf)))
        own = own[np.argsort(vectors[own, widest[0]], kind="stable")]
        own = own[np.lexsort((vectors[own, widest[min(1, len(widest) - 1)]], np.arange(len(own)) // slab))]
        order.append(own)
        ends += [done + min(i + leaf, len(own)) for i in range(0, len(own), leaf)]
        done += len(own)
    return np.concatenate(order), np.array(ends)


def products(anchors: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact integer inner products; in floating point, which is faster, where that is exact."""
    largest = float(np.abs(anchors).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * anchors.shape[1]
    kind = np.float64 if largest < 2**53 else np.int64
    return (anchors.astype(kind) @ vectors.astype(kind).T).astype(np.int64)


def box_scores(anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and the greatest inner product of each anchor with any vector in each box."""
    up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
    return products(up, low) + products(down, high), products(up, high) + products(down, low)


def search_tile(anchors, anchor_labels, anchor_vectors, floors, ceilings, ids, labels, vectors, ends, k: int, same: bool) -> tuple[np.ndarray, ...]:
    """The best ``k`` vectors of one tile for each anchor and window, ties to the smaller id.

    Window w of anchor i holds the scores from ``floors[i, w]`` to ``ceilings[i, w]``.  Only
    vectors of the anchor's label count, or with ``same`` false only those of other labels.
    Returns anchor ids, windows, ids and scores.
    """
    starts = np.concatenate(([0], ends[:-1]))
    least, greatest = box_scores(anchor_vectors, np.minimum.reduceat(vectors, starts), np.maximum.reduceat(vectors, starts))
    fits = (anchor_labels[:, None] == labels[starts]) == same
    visits = np.argsort(np.where(fits, -greatest, -LOWEST), axis=1, kind="stable")
    floors, shape = floors.copy(), (*floors.shape, k)
    best, scores = np.full(shape, np.iinfo(np.int64).max), np.full(shape, LOWEST)
    for turn in range(len(ends)):  # each anchor visits its next best leaf; those at the same leaf share a product
        leaves = visits[:, turn]
        every = np.arange(len(anchors))
        reached = (greatest[every, leaves][:, None] >= floors) & (least[every, leaves][:, None] <= ceilings) & (floors <= ceilings)
        going = reached.any(1) & fits[every, leaves]
        for leaf in np.unique(leaves[going]):
            part, rows = slice(starts[leaf], ends[leaf]), np.flatnonzero(going & (leaves == leaf))
            found = products(anchor_vectors[rows], vectors[part])
            other = ids[part] != anchors[rows][:, None]
            for window in range(shape[1]):
                inside = other & (found >= floors[rows, window][:, None]) & (found <= ceilings[rows, window][:, None])
                some = np.flatnonzero(inside.any(1))
                own = rows[some]
                new = np.concatenate((scores[own, window], np.where(inside[some], found[some], LOWEST)), axis=1)
                names = np.concatenate((best[own, window], np.where(inside[some], ids[part], np.iinfo(np.int64).max)), axis=1)
                first = np.lexsort((names, -new))[:, :k]
                scores[own, window], best[own, window] = np.take_along_axis(new, first, 1), np.take_along_axis(names, first, 1)
                floors[own, window] = np.maximum(floors[own, window], scores[own, window, -1])
    rows, windows, places = np.nonzero(scores > LOWEST)
    return anchors[rows], windows, best[rows, windows, places], scores[rows, windows, places]


def _matrix(raw: bytes, columns: int) -> np.ndarray:
    return np.frombuffer(raw, np.int64).reshape(-1, columns)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    """One row after the other, so that only one tile is held as numbers."""
    for batch in batches:
        for row in range(batch.num_rows):
            yield [column[row].as_py() for column in batch.columns]


def _search(pairs: DataFrame, k: int, same: bool) -> DataFrame:
    """Search the tile of each row for the anchors of the row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for width, anchors, anchor_labels, anchor_vectors, windows, floors, ceilings, ids, labels, vectors, ends in _rows(batches):
            flat = [np.frombuffer(x, np.int64) for x in (anchors, anchor_labels, ids, labels, ends)]
            found = search_tile(flat[0], flat[1], _matrix(anchor_vectors, width), _matrix(floors, windows), _matrix(ceilings, windows), flat[2], flat[3], _matrix(vectors, width), flat[4], k, same)
            yield pa.RecordBatch.from_arrays([pa.array(found[0]), pa.array(found[1].astype(np.int32)), pa.array(found[2]), pa.array(found[3])], ["anchor_id", "window", "vec_id", "score"])

    columns = ["width", "anchors", "anchor_labels", "anchor_vectors", "windows", "floors", "ceilings", "ids", "labels", "vectors", "ends"]
    return pairs.select(*columns).mapInArrow(run, FOUND_SCHEMA)


def _reachable(pairs: DataFrame) -> DataFrame:
    """``width, home, tile`` for each block of anchors and each other tile whose box one of them can't leave out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for width, home, anchors, windows, floors, ceilings, tiles, lows, highs in _rows(batches):
            least, greatest = box_scores(_matrix(anchors, width), _matrix(lows, width), _matrix(highs, width))
            floors, ceilings, tiles = _matrix(floors, windows), _matrix(ceilings, windows), np.frombuffer(tiles, np.int64)
            reached = np.zeros(len(tiles), bool)
            for low, high in zip(floors.T[:, :, None], ceilings.T[:, :, None], strict=True):
                reached |= ((low <= high) & (greatest >= low) & (least <= high)).any(0)
            found = tiles[reached & (tiles != home)]
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), width, np.int32)), pa.array(np.full(len(found), home)), pa.array(found)], ["width", "home", "tile"])

    return pairs.select("width", "home", "anchor_vectors", "windows", "floors", "ceilings", "tiles", "lows", "highs").mapInArrow(run, "width int, home bigint, tile bigint")


def _bytes(values) -> bytes:
    return np.ascontiguousarray(values, np.int64).tobytes()


def _pack_tile(rows: pd.DataFrame) -> pd.DataFrame:
    vectors, labels = np.stack(rows["vector"].to_numpy()).astype(np.int64), rows["label"].to_numpy(np.int64)
    order, ends = pack_leaves(labels, vectors)
    row = [vectors.shape[1], rows["tile"].iloc[0], *map(_bytes, (rows["vec_id"].to_numpy()[order], labels[order], vectors[order], ends, vectors.min(0), vectors.max(0)))]
    return pd.DataFrame([row], columns=["width", "tile", "ids", "labels", "vectors", "ends", "low", "high"])


def _pack_page(rows: pd.DataFrame) -> pd.DataFrame:
    row = [rows["width"].iloc[0], rows["page"].iloc[0], _bytes(rows["tile"]), b"".join(rows["low"]), b"".join(rows["high"])]
    return pd.DataFrame([row], columns=["width", "page", "tiles", "lows", "highs"])


def _pack_anchors(rows: pd.DataFrame) -> pd.DataFrame:
    windows = max(1, rows["floors"].map(len).max())
    # Anchors with fewer windows get empty ones.
    floors, ceilings = (np.array([[*own, *[empty] * (windows - len(own))] for own in rows[name]], np.int64) for name, empty in (("floors", 1), ("ceilings", 0)))
    row = [rows["width"].iloc[0], rows["tile"].iloc[0], _bytes(rows["vec_id"]), _bytes(rows["label"]), _bytes(np.stack(rows["vector"].to_numpy())), windows, _bytes(floors), _bytes(ceilings)]
    return pd.DataFrame([row], columns=["width", "home", "anchors", "anchor_labels", "anchor_vectors", "windows", "floors", "ceilings"])


def assign_tiles(vectors: DataFrame, tile_rows: int) -> DataFrame:
    """Add ``tile``: slabs by the first coordinate, cut by the last, of about ``tile_rows`` vectors each.

    A fraction from the id's hash splits equal coordinates, so a crowd of equal vectors is cut as well.
    """
    slabs = math.ceil(math.sqrt(max(1, vectors.count() / tile_rows)))
    shares = F.array(*[F.lit(i / slabs) for i in range(1, slabs)]) if slabs > 1 else None
    if shares is None:
        return vectors.withColumn("tile", F.lit(0).cast("long"))

    def cut(rows: DataFrame, keys: list[str], value: Column, name: str) -> DataFrame:
        rows = rows.withColumn("value", value + F.pmod(F.xxhash64(F.lit(name), "vec_id"), F.lit(1 << 20)) / float(1 << 20))
        bounds = rows.groupBy(*keys).agg(F.percentile_approx("value", shares, 10_000).alias("bounds"))
        below = F.size(F.filter("bounds", lambda b: b < F.col("value"))).cast("long")
        return rows.join(bounds, keys).withColumn(name, below).drop("value", "bounds")

    rows = cut(vectors, ["width"], F.element_at("vector", 1), "slab")
    rows = cut(rows, ["width", "slab"], F.element_at("vector", -1), "strip")
    return rows.withColumn("tile", F.col("slab") * slabs + F.col("strip")).drop("slab", "strip")


def _best(anchors: DataFrame, trees: DataFrame, pages: DataFrame, k: int, same: bool, root: str) -> DataFrame:
    """The best ``k`` of all vectors for each anchor and window: ``anchor_id, window, vec_id, score, rank``."""
    spark = anchors.sparkSession

    def blocks(rows: DataFrame, name: str) -> DataFrame:
        packed = rows.select("width", "tile", "vec_id", "label", "vector", "floors", "ceilings").groupBy("width", "tile").applyInPandas(_pack_anchors, BLOCK_SCHEMA)
        packed.write.parquet(f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    at_home = blocks(anchors, "blocks").withColumn("tile", F.col("home"))
    _search(at_home.join(trees, ["width", "tile"]), k, same).write.parquet(f"{root}/home")
    home = spark.read.parquet(f"{root}/home")
    kth = home.groupBy("anchor_id", "window").agg(F.min("score").alias("kth"), F.count(F.lit(1)).alias("n")).where(F.col("n") >= k)
    kth = kth.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.map_from_entries(F.collect_list(F.struct("window", "kth"))).alias("kth"))
    raised = F.transform("floors", lambda floor, i: F.greatest(floor, F.get(F.array(F.col("kth")), F.lit(0))[i]))
    bounded = blocks(anchors.join(kth, "vec_id", "left").withColumn("floors", raised), "bounded")
    number = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(max(0, pages.agg(F.max("page")).first()[0] or 0)).cast("long")))
    away = _reachable(bounded.withColumn("page", number).join(pages, ["width", "page"]))
    found = _search(away.join(bounded, ["width", "home"]).join(trees, ["width", "tile"]), k, same)
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    home.unionByName(found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).write.parquet(f"{root}/best")
    return spark.read.parquet(f"{root}/best")


def _hundredths(score: str, share: int, up: bool) -> Column:
    """``share`` hundredths of an integer score, rounded up or down, in whole numbers."""
    if up:
        return F.expr(f"-((-{score} * {share} - pmod(-{score} * {share}, 100)) div 100)")
    return F.expr(f"({score} * {share} - pmod({score} * {share}, 100)) div 100")


def hard_negatives(vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 3, floor: int = 50, ceiling: int = 95, tile_rows: int = 8192) -> DataFrame:
    """Vectors of other labels that score nearly as high as an anchor's positives.

    ``vectors`` has ``vec_id``, an integral ``label`` and ``vector`` (array<bigint>); only
    vectors of equal length meet, rows with a null take no part, and ``vec_id`` is unique.
    Rows for which ``anchor`` holds are anchors.  An anchor's positives are the best
    ``positives`` others of its label by inner product.  For each, the best ``negatives`` of
    other labels follow whose score is ``floor`` to ``ceiling`` hundredths of the positive's;
    ties go to the smaller id.  Returns ``anchor_id, positive_id, rank`` (from 1),
    ``negative_id, positive_score, negative_score``.
    """
    spark = vectors.sparkSession
    root = scratch_path(spark, "hard-negatives")
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & (F.size("vector") > 0)
    rows = vectors.where(usable).select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "vector", F.size("vector").alias("width"), F.coalesce(anchor, F.lit(False)).alias("anchor"))
    assign_tiles(rows, tile_rows).write.parquet(f"{root}/rows")
    rows = spark.read.parquet(f"{root}/rows")
    rows.groupBy("width", "tile").applyInPandas(_pack_tile, TREE_SCHEMA).write.parquet(f"{root}/trees")
    trees = spark.read.parquet(f"{root}/trees")
    page = F.pmod(F.xxhash64("tile"), F.lit(-(-trees.count() // PAGE) or 1))
    trees.select("width", "tile", "low", "high", page.alias("page")).groupBy("width", "page").applyInPandas(_pack_page, PAGE_SCHEMA).write.parquet(f"{root}/pages")
    pages = spark.read.parquet(f"{root}/pages")
    anchors = rows.where("anchor")
    everything = anchors.withColumns({"floors": F.array(F.lit(LOWEST + 1)), "ceilings": F.array(F.lit(-LOWEST))})
    close = _best(everything, trees, pages, positives, True, f"{root}/positives").select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"), (F.col("rank") - 1).alias("window"))
    low, high = _hundredths("positive_score", floor, True), _hundredths("positive_score", ceiling, False)
    windows = close.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.sort_array(F.collect_list(F.struct("window", low.alias("low"), high.alias("high")))).alias("w"))
    narrowed = anchors.join(windows, "vec_id").withColumns({"floors": F.col("w.low"), "ceilings": F.col("w.high")})
    hard = _best(narrowed, trees, pages, negatives, False, f"{root}/negatives")
    hard = hard.select("anchor_id", "window", "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
    return close.join(hard, ["anchor_id", "window"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def run_hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three hard negatives for each of the five positives of every fiftieth embedding.

    Every seventh label is first moved on by one, as if mislabelled.  Components count in
    256ths, rounded down; vectors with null or non-finite ones take no part.
    """
    rows = spark.read.parquet(table_path(data_dir, "embeddings"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    return hard_negatives(rows.where(F.col("embedding").isNotNull() & finite).select("vec_id", label.alias("label"), whole.alias("vector")), F.col("vec_id") % 50 == 0)
