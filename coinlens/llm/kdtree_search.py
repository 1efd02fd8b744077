"""Exact search for the highest inner products with a KD-tree per shard.

Vectors are dealt into shards of bounded size.  Each shard splits at medians of its
widest dimension until its leaves are small, and keeps the tight bounding box of each
leaf.  A box bounds the inner product of everything in it with a query, so leaves are
visited from the best bound down, until no bound reaches the query's kth score.

Queries travel in blocks.  A block first searches one home shard; the kth score found
there goes with it to the other shards, whose search starts with that bound.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coinlens.session import scratch_path
from coinlens.sources.tables import table_path

#: Vectors in a leaf, at most.
LEAF = 256

TREE_SCHEMA = "width int, shard int, ids binary, vectors binary, leaves binary"
FOUND_SCHEMA = "query_id bigint, vec_id bigint, score bigint"


def build_tree(vectors: np.ndarray, leaf: int = LEAF) -> tuple[np.ndarray, np.ndarray]:
    """An order of the vectors in which each leaf's stand together, and the leaves' ends."""
    order, ends, open_nodes = np.arange(len(vectors)), [], [(0, len(vectors))]
    while open_nodes:
        start, end = open_nodes.pop()
        own = vectors[order[start:end]]
        spread = own.max(0) - own.min(0) if len(own) else np.zeros(1)
        if end - start <= leaf or not spread.any():  # equal vectors need no further split
            ends.append(end)
            continue
        half = (end - start) // 2
        order[start:end] = order[start:end][np.argpartition(own[:, spread.argmax()], half)]
        open_nodes += [(start + half, end), (start, start + half)]
    return order, np.array(ends)


def _products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact integer inner products; in floating point, which is faster, where that is exact."""
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * queries.shape[1]
    if largest < 2**53:
        return (queries.astype(np.float64) @ vectors.astype(np.float64).T).astype(np.int64)
    return queries.astype(np.int64) @ vectors.astype(np.int64).T


def search_tree(query_ids: np.ndarray, queries: np.ndarray, bound: np.ndarray, ids: np.ndarray, vectors: np.ndarray, ends: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each query the best ``k`` ids and scores of one tree that reach its ``bound``; ties go to smaller ids."""
    starts = np.concatenate(([0], ends[:-1]))
    low = np.stack([vectors[a:b].min(0) for a, b in zip(starts, ends, strict=True)])
    high = np.stack([vectors[a:b].max(0) for a, b in zip(starts, ends, strict=True)])
    boxes = _products(np.maximum(queries, 0), high) + _products(np.minimum(queries, 0), low)
    visits = np.argsort(-boxes, axis=1, kind="stable")
    best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in query_ids]
    bound, active = bound.copy(), np.arange(len(query_ids))
    for turn in range(len(ends)):  # each query visits its next best leaf; those at the same leaf share a product
        leaves = visits[active, turn]
        going = boxes[active, leaves] >= bound[active]
        active, leaves = active[going], leaves[going]
        if not len(active):
            break
        for leaf in np.unique(leaves):
            own, part = active[leaves == leaf], slice(starts[leaf], ends[leaf])
            for query, scores in zip(own, _products(queries[own], vectors[part]), strict=True):
                fits = (scores >= bound[query]) & (ids[part] != query_ids[query])
                found = np.concatenate((best[query][0], ids[part][fits])), np.concatenate((best[query][1], scores[fits]))
                first = np.lexsort((found[0], -found[1]))[:k]
                best[query] = found[0][first], found[1][first]
                if len(first) == k:
                    bound[query] = best[query][1][-1]
    return best


def _search(pairs: DataFrame, k: int) -> DataFrame:
    """Search each block of queries in the tree on its row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                width, query_ids, queries, bound, ids, vectors, leaves = (column[row].as_py() for column in batch.columns)
                query_ids, bound = np.frombuffer(query_ids, np.int64), np.frombuffer(bound, np.int64)
                found = search_tree(query_ids, np.frombuffer(queries, np.int64).reshape(-1, width), bound, np.frombuffer(ids, np.int64), np.frombuffer(vectors, np.int64).reshape(-1, width), np.frombuffer(leaves, np.int64), k)
                sizes = [len(x) for x, _ in found]
                yield pa.RecordBatch.from_arrays([pa.array(np.repeat(query_ids, sizes)), *[pa.array(np.concatenate([f[i] for f in found])) for i in (0, 1)]], ["query_id", "vec_id", "score"])

    return pairs.select("width", "query_ids", "queries", "bound", "ids", "vectors", "leaves").mapInArrow(run, FOUND_SCHEMA)


def _once(rows: pd.DataFrame) -> tuple[pd.DataFrame, np.ndarray]:
    """Rows without those that repeat another's id and vector, and their vectors."""
    vectors = np.stack(rows["vector"].to_numpy()).astype(np.int64)
    first = np.unique(np.column_stack((rows["vec_id"].to_numpy(np.int64), vectors)), axis=0, return_index=True)[1]
    return rows.iloc[first], vectors[first]


def _pack_queries(rows: pd.DataFrame) -> pd.DataFrame:
    rows, vectors = _once(rows)
    return pd.DataFrame({"width": [vectors.shape[1]], "home": [int(rows["home"].iloc[0])], "query_ids": [rows["vec_id"].to_numpy(np.int64).tobytes()], "queries": [vectors.tobytes()], "bound": [rows["bound"].to_numpy(np.int64).tobytes()]})


def _pack_tree(rows: pd.DataFrame) -> pd.DataFrame:
    rows, vectors = _once(rows)
    order, ends = build_tree(vectors)
    ids = rows["vec_id"].to_numpy(np.int64)[order]
    return pd.DataFrame({"width": [vectors.shape[1]], "shard": [int(rows["shard"].iloc[0])], "ids": [ids.tobytes()], "vectors": [vectors[order].tobytes()], "leaves": [ends.astype(np.int64).tobytes()]})


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 20, shard_rows: int = 8192, block_rows: int = 1024) -> DataFrame:
    """The ``k`` highest inner products of each query with all vectors but its own.

    Both have ``vec_id`` and ``vector`` (array<bigint>); only vectors of equal length
    meet.  Rows with a null id or vector take no part; those equal in both count once, and
    different vectors under one id count each.  Returns ``query_id, rank, vec_id,
    score``, ranks from 1, ties to the smaller id; fewer rows where there are fewer vectors.
    """
    spark = vectors.sparkSession
    root = scratch_path(spark, "kd-trees")
    usable = F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & (F.size("vector") > 0)
    vectors, queries = (df.where(usable).select(F.col("vec_id").cast("long"), "vector", F.size("vector").alias("width")) for df in (vectors, queries))
    shards = max(1, -(-vectors.count() // shard_rows))
    place = F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")
    vectors.withColumn("shard", place).groupBy("width", "shard").applyInPandas(_pack_tree, TREE_SCHEMA).write.parquet(f"{root}/trees")
    trees = spark.read.parquet(f"{root}/trees")
    blocks = max(1, -(-queries.count() // (block_rows * shards)))
    block = F.pmod(F.xxhash64(F.lit("block"), "vec_id"), F.lit(blocks))

    def pack(rows: DataFrame) -> DataFrame:
        return rows.withColumns({"home": place, "block": block}).groupBy("width", "home", "block").applyInPandas(_pack_queries, "width int, home int, query_ids binary, queries binary, bound binary")

    lowest = F.lit(-(2**63)).cast("long")
    at_home = pack(queries.withColumn("bound", lowest)).withColumn("shard", F.col("home"))
    _search(at_home.join(trees, ["width", "shard"]), k).write.parquet(f"{root}/home")
    home = spark.read.parquet(f"{root}/home")
    kth = home.groupBy("query_id").agg(F.when(F.count(F.lit(1)) >= k, F.min("score")).alias("kth"))
    bounded = queries.join(kth, F.col("vec_id") == F.col("query_id"), "left").select("vec_id", "vector", "width", F.coalesce("kth", lowest).alias("bound"))
    away = pack(bounded).withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).where("shard != home")
    found = home.unionByName(_search(away.join(trees, ["width", "shard"]), k))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def quantize(df: DataFrame, column: str = "embedding", scale: int = 64) -> DataFrame:
    """``vec_id, vector``: components times ``scale``, rounded down; vectors with null or non-finite ones go."""
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return df.where(F.col(column).isNotNull() & finite).select("vec_id", F.transform(column, lambda x: F.floor(x.cast("double") * scale)).alias("vector"))


def run_top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others."""
    vectors = quantize(spark.read.parquet(table_path(data_dir, "embeddings")))
    return top_k(vectors, vectors.where(F.col("vec_id") % 20 == 0))
