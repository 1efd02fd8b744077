"""Uniform random shards of exact sizes by a hypergeometric communication matrix.

Rows lie in source cells.  How many rows of each cell go to each shard is drawn
first: for a uniform shuffle these counts follow a multivariate hypergeometric
law.  Each cell is then permuted on its own, dealt out by its counts, and each
shard is permuted again.  No task sees more than a cell or a part of a shard.

The matrix is drawn by halving: a node of a binary tree over the cells splits its
shard counts between its two halves.  Every cell walks down from the root and
draws the same numbers as its neighbours for the nodes they share, because each
number depends only on the seed and the node.  So cells need no common state, and
a task that is run again deals as before.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coinlens.session import scratch_path
from coinlens.sources.tables import table_path

#: ln k! for k from 0 to 15; beyond them Stirling's series is exact to a double's last digits.
SMALL_LOG_FACTORIALS = [math.lgamma(k + 1) for k in range(16)]

#: Width of the ratio-of-uniforms hat for discrete unimodal laws: 2 sqrt(2/e) and 3 - 2 sqrt(3/e).
HAT_SLOPE, HAT_OFFSET = 2 * math.sqrt(2 / math.e), 3 - 2 * math.sqrt(3 / math.e)

#: A draw is accepted about two times in three; all of these fail once in 10**30 draws.
TRIES = 64


def _uniform(*parts: Column) -> Column:
    """A number strictly between 0 and 1 from the hash of ``parts``."""
    return (F.shiftrightunsigned(F.xxhash64(*parts), 12).cast("double") + 0.5) / float(2**52)


def _log_factorial(k: Column) -> Column:
    x = k.cast("double") + 1.0
    series = (x - 0.5) * F.log(x) - x + 0.5 * math.log(2 * math.pi) + 1 / (12 * x) - 1 / (360 * x * x * x) + 1 / (1260 * F.pow(x, F.lit(5)))
    small = F.array(*[F.lit(v) for v in SMALL_LOG_FACTORIALS])
    return F.when(k < 16, F.get(small, k.cast("int"))).otherwise(series)


def hypergeometric(good: Column, bad: Column, sample: Column, *seed: Column) -> Column:
    """How many of ``sample`` draws without replacement are good, as a long.

    Exact rejection sampling by ratio of uniforms: its cost doesn't depend on the counts.
    """
    total = (good + bad).cast("double")
    share = good / total
    spread = F.sqrt(sample * share * (1 - share) * (total - sample) / F.greatest(total - 1, F.lit(1.0)) + 0.5)
    width = HAT_SLOPE * spread + HAT_OFFSET
    low, high = F.greatest(F.lit(0).cast("long"), sample - bad), F.least(good, sample)
    mode = F.greatest(low, F.least(high, F.floor((sample + 1.0) * (good + 1.0) / (total + 2.0))))

    def log_weight(k: Column) -> Column:
        return -(_log_factorial(k) + _log_factorial(good - k) + _log_factorial(sample - k) + _log_factorial(bad - sample + k))

    def attempt(found: Column, i: Column) -> Column:
        u, v = _uniform(*seed, i, F.lit("u")), _uniform(*seed, i, F.lit("v"))
        k = F.floor(sample * share + 0.5 + width * (v - 0.5) / u)
        accepted = F.when((k >= low) & (k <= high), F.when(2 * F.log(u) <= log_weight(k) - log_weight(mode), k))
        return F.when(found.isNotNull(), found).otherwise(accepted)

    drawn = F.aggregate(F.sequence(F.lit(1), F.lit(TRIES)), F.lit(None).cast("long"), attempt)
    return F.when(low >= high, low).otherwise(F.coalesce(drawn, mode))


def _split(counts: Column, left_size: Column, seed: int, node: Column) -> Column:
    """The part of a node's shard counts that goes to its left half, which holds ``left_size`` rows."""
    start = F.struct(left_size.alias("left"), F.aggregate(counts, F.lit(0).cast("long"), lambda a, x: a + x).alias("rest"), F.array().cast("array<bigint>").alias("out"))

    def step(state: Column, count: Column) -> Column:
        k = hypergeometric(count, state["rest"] - count, state["left"], F.lit(seed), node, F.size(state["out"]))
        return F.transform(F.array(k), lambda x: F.struct((state["left"] - x).alias("left"), (state["rest"] - count).alias("rest"), F.concat(state["out"], F.array(x)).alias("out")))[0]

    return F.aggregate(counts, start, step, lambda state: state["out"])


def communication_matrix(cells: DataFrame, depth: int, sizes: list[int], seed: int) -> DataFrame:
    """Rows that each source cell sends to each shard.

    ``cells`` has ``cell`` (0 to 2**depth - 1, cells without rows may be missing) and
    ``n``, its rows; ``sizes`` are the shards' exact sizes and add up to all rows.
    Returns ``cell, sends`` (array<bigint>, one number for each shard).
    """
    levels = F.explode(F.sequence(F.lit(0), F.lit(depth))).alias("level")
    nodes = cells.select("cell", "n", levels).groupBy("level", F.expr(f"shiftright(cell, {depth} - level)").alias("node")).agg(F.sum("n").alias("n"))
    # Each cell's way from the root: at every level the left half's size, and whether the cell is on the right.
    steps = cells.select("cell", F.explode(F.sequence(F.lit(1), F.lit(depth))).alias("level")) if depth else None
    whole = F.array(*[F.lit(s).cast("long") for s in sizes])
    if steps is None:
        return cells.select("cell", whole.alias("sends"))
    steps = steps.withColumn("own", F.expr(f"shiftright(cell, {depth} - level)"))
    left = nodes.select("level", F.col("node").alias("left_node"), F.col("n").alias("left_size"))
    ways = (
        steps.withColumn("left_node", F.col("own") - F.col("own") % 2)
        .join(left, ["level", "left_node"], "left")
        .groupBy("cell")
        .agg(F.sort_array(F.collect_list(F.struct("level", "left_node", F.coalesce("left_size", F.lit(0)).alias("left_size"), (F.col("own") % 2 == 1).alias("right")))).alias("way"))
    )

    def down(counts: Column, at: Column) -> Column:
        taken = _split(counts, at["left_size"], seed, F.concat_ws("/", at["level"], at["left_node"]))
        return F.transform(F.array(taken), lambda t: F.when(at["right"], F.zip_with(counts, t, lambda c, x: c - x)).otherwise(t))[0]

    return ways.select("cell", F.aggregate("way", whole, down).alias("sends"))


def shard_rows(df: DataFrame, columns: list[str], shards: int = 16, seed: int = 17, cell_rows: int = 8192) -> DataFrame:
    """Deal rows into shards at random, shard sizes at most one apart.

    ``columns`` identify a row and are all that travels; choose narrow ones and join
    the rest later.  Returns them with ``copy`` (1, or the number among equal rows),
    ``shard`` (from 0) and ``slot``, the place within the shard: gapless from 0 and
    random too.  Every arrangement is equally likely, and the same seed gives the same
    one.  Nulls are ordinary values; an empty table gives an empty result.
    """
    spark = df.sparkSession
    root = scratch_path(spark, "shards")
    keyed = df.select(*[F.col(c).alias(f"k{i}") for i, c in enumerate(columns)])
    keys = keyed.columns
    # Equal rows are counted before they travel and numbered after, so a hot row spreads like any other.
    rows = keyed.groupBy(*keys).count().select(*keys, F.explode(F.sequence(F.lit(1).cast("long"), "count")).alias("copy"))
    rows.withColumn("h", F.xxhash64(F.lit(seed), *keys, "copy")).write.parquet(f"{root}/rows")
    rows = spark.read.parquet(f"{root}/rows")
    n = rows.count()
    depth = max(0, math.ceil(math.log2(max(1, n) / cell_rows)))
    in_cell = (F.shiftrightunsigned("h", 64 - depth) if depth else F.lit(0)).cast("long")
    rows = rows.withColumn("cell", in_cell)
    sizes = [n // shards + (s < n % shards) for s in range(shards)]
    sends = communication_matrix(rows.groupBy("cell").agg(F.count(F.lit(1)).alias("n")), depth, sizes, seed)
    # Shard s takes the ranks from the sum of the counts before it: as an array of upper ends.
    ends = F.transform(F.sequence(F.lit(1), F.lit(shards)), lambda s: F.aggregate(F.slice("sends", F.lit(1), s), F.lit(0).cast("long"), lambda a, x: a + x))
    local = Window.partitionBy("cell").orderBy(F.xxhash64(F.lit("first"), "h"), "h", *keys, "copy")
    dealt = (
        rows.withColumn("rank", F.row_number().over(local))
        .join(sends.select("cell", ends.alias("ends")), "cell")
        .withColumn("shard", F.size(F.filter("ends", lambda end: end < F.col("rank"))))
        .select(*keys, "copy", "shard", F.xxhash64(F.lit("second"), "h").alias("h"))
    )
    dealt.write.parquet(f"{root}/dealt")
    part = F.shiftrightunsigned("h", 64 - depth) if depth else F.lit(0).cast("long")
    dealt = spark.read.parquet(f"{root}/dealt").withColumn("part", part)
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("shard", "part").count().select("shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    place = Window.partitionBy("shard", "part").orderBy("h", *keys, "copy")
    return (
        dealt.withColumn("place", F.row_number().over(place))
        .join(starts, ["shard", "part"])
        .select(*[F.col(k).alias(c) for k, c in zip(keys, columns, strict=True)], "copy", "shard", (F.col("start") + F.col("place") - 1).alias("slot"))
    )


def write_shards(docs: DataFrame, path: str, shards: int = 16, seed: int = 17) -> DataFrame:
    """Write ``doc_id`` and ``text`` of all rows to ``path``, one folder for each shard, and read them back.

    Every row has its ``shard`` and ``slot``; a shard's order is that of its slots.
    """
    spark = docs.sparkSession
    # Rows are dealt by a digest, so that only it travels twice; equal rows share one.
    whole = F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit("/"), F.coalesce(F.concat(F.lit("="), "text"), F.lit("")))
    rows = docs.select(F.unhex(F.md5(whole)).alias("row"), "doc_id", "text")
    places = shard_rows(rows.select("row"), ["row"], shards, seed).select("row", "shard", "slot")
    placed = rows.dropDuplicates(["row"]).join(places, "row").drop("row")
    # Written by the tasks that joined them, so that texts are shuffled once; each file is in order.
    placed.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
    return spark.read.schema(docs.select("doc_id", "text", F.lit(0).cast("long").alias("slot"), F.lit(0).alias("shard")).schema).parquet(path)


def run_shard_documents(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """All documents in 16 shards of equal row counts, in random order, as read from the written shards.

    ``size`` is the text's UTF-8 bytes plus one and ``text_crc32`` its checksum; a null
    text has no bytes.  ``grown_shard`` is null: row counts decide, not keys.
    """
    written = write_shards(spark.read.parquet(table_path(data_dir, "documents")), scratch_path(spark, "document-shards"), shards)
    text = F.coalesce("text", F.lit(""))
    return written.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
