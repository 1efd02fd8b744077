"""Exact radius join on a grid, and the kernel quantities built on it.

Points closer than ``r`` differ by at most one grid cell of side ``r`` or more on every
axis.  Each left point is replicated into the neighbouring cells that can still
hold a point within ``r`` (cells whose box is farther away are pruned), the right
side keeps its home cell, and an equi-join on the cell followed by the exact
``distance < r`` test returns every pair once -- the same pairs as an all-pairs
comparison, without a Cartesian product.  With more than three features the grid
uses the first three and the distance test all of them, which stays exact.

Cells are a few radii wide, so that most points are sent to one or two of them; only
where points lie close together does a side of one radius save more comparisons than it
costs in copies.  Zero lies in the middle of a cell, since many profiles have a zero.

A cell with many points is cut into blocks, and so is a crowd of identical points whose
pairs are listed by id.  Blocks are joined one by one, so that no task holds a whole cell
or crowd.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinlens.functions.kernels import DEFAULT_BANDWIDTH, DEFAULT_RADIUS, gaussian_weight

#: Relative slack on the cell-pruning test so float rounding never drops a true neighbour.
_PRUNE_SLACK = 1e-9
#: Points of one grid cell, and ids of one position, that are joined at a time.
CELL_BLOCK, CROWD_BLOCK = 4096, 512
#: Side of a grid cell in radii, unless the caller knows that points lie close together.
CELL_SIDE = 4
#: Blocks into which each side of an all-pairs comparison is dealt.
PROBE_BLOCKS = 16
#: Prefix of the right side's columns in a radius join.
NEIGHBOR_PREFIX = "n_"


def _check_radius(radius: float) -> None:
    if not (radius > 0 and math.isfinite(radius)):
        raise ValueError("radius must be a positive finite number")


def _cell(c: str, side: float) -> Column:
    return F.floor(F.col(c) / F.lit(side) + F.lit(0.5)).cast("long")


def _offsets(n_axes: int) -> Column:
    """Literal array of all cell offsets in {-1, 0, 1}^n_axes."""
    combos = itertools.product((-1, 0, 1), repeat=n_axes)
    # As one SQL text: built from columns, its hundred literals take longer than many a pass.
    structs = ["named_struct(" + ", ".join(f"'o{i}', {o}" for i, o in enumerate(c)) + ")" for c in combos]
    return F.expr(f"array({', '.join(structs)})")


def grid_cell(features: list[str], side: float) -> list[Column]:
    """The grid cell of a point, as :func:`radius_join` deals them, ``_c0`` and so on."""
    return [_cell(a, side).alias(f"_c{i}") for i, a in enumerate(features[:3])]


def spread_cells(points: DataFrame, features: list[str], side: float, reach: float) -> DataFrame:
    """Each point once for every grid cell that lies within ``reach`` of it, its own included: adds ``_c0`` and so on."""
    grid = list(features[:3])
    homed = points.select("*", *[_cell(a, side).alias(f"_h{i}") for i, a in enumerate(grid)])
    spread = homed.select("*", F.explode(_offsets(len(grid))).alias("_o"))
    gaps = []
    for i, a in enumerate(grid):
        o, base = F.col("_o")[f"o{i}"], (F.col(f"_h{i}").cast("double") - 0.5) * F.lit(side)
        gaps.append(F.when(o == -1, F.col(a) - base).when(o == 1, base + F.lit(side) - F.col(a)).otherwise(F.lit(0.0)))
    apart = sum((g * g for g in gaps[1:]), gaps[0] * gaps[0])
    cells = [(F.col(f"_h{i}") + F.col("_o")[f"o{i}"]).alias(f"_c{i}") for i in range(len(grid))]
    return spread.where(apart < F.lit(reach * reach * (1.0 + _PRUNE_SLACK))).select(*points.columns, *cells)


def _cut_dense_cells(left: DataFrame, right: DataFrame, features: list[str], keys: list[str], cells: list[str]) -> tuple[DataFrame, DataFrame, list[str]]:
    """Add a block number to the cell of both sides: right rows are in one block, left rows in each."""
    at = [*keys, *cells]
    # Few cells are dense, often none; the others are a single block.
    dense = right.groupBy(*at).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > CELL_BLOCK)
    dense = dense.select(*at, F.ceil(F.col("_n") / CELL_BLOCK).cast("int").alias("_blocks"))
    blocks = F.coalesce("_blocks", F.lit(1))
    own = F.pmod(F.hash(*[NEIGHBOR_PREFIX + f for f in features]), blocks)
    left = left.join(dense, at, "left").withColumn("_block", F.explode(F.sequence(F.lit(0), blocks - 1)))
    right = right.join(dense, at, "left").withColumn("_block", own)
    return left.drop("_blocks"), right.drop("_blocks"), [*cells, "_block"]


def radius_join(
    left: DataFrame,
    right: DataFrame,
    features: list[str],
    radius: float = DEFAULT_RADIUS,
    keys: list[str] | tuple[str, ...] = (),
    densest: int | None = None,
    cell_side: float | None = None,
) -> DataFrame:
    """Every pair (left row, right row) with Euclidean distance strictly below ``radius``.

    Both sides carry the ``features`` columns (and the ``keys``, which must also
    match).  The result has all left columns, all right columns except the keys
    prefixed with ``n_``, and ``d2`` / ``distance``.  ``densest`` is the most right rows in
    a grid cell, if the caller knows it; dense cells need not be looked for if there are none.
    ``cell_side`` is the side of a cell in radii, at least 1.
    """
    _check_radius(radius)
    keys = list(keys)
    grid = list(features[:3])
    cell_cols = [f"_c{i}" for i in range(len(grid))]
    r, side = F.lit(radius), (cell_side or CELL_SIDE) * radius

    # Left side: one row per neighbouring cell that can still hold a point within the radius.
    exploded = spread_cells(left, features, side, radius)

    # Right side: each point in its home cell only, so no pair can appear twice.
    renamed = right.select(
        *[F.col(c) for c in keys],
        *[F.col(c).alias(NEIGHBOR_PREFIX + c) for c in right.columns if c not in keys],
    )
    right_homed = renamed.select("*", *[_cell(NEIGHBOR_PREFIX + a, side).alias(c) for a, c in zip(grid, cell_cols)])

    if densest is None or densest > CELL_BLOCK:
        exploded, right_homed, cell_cols = _cut_dense_cells(exploded, right_homed, features, keys, cell_cols)
    joined = exploded.join(right_homed, keys + cell_cols).drop(*cell_cols)
    diffs = [F.col(f) - F.col(NEIGHBOR_PREFIX + f) for f in features]
    d2 = sum((d * d for d in diffs[1:]), diffs[0] * diffs[0])
    return joined.withColumn("d2", d2).withColumn("distance", F.sqrt("d2")).where(F.col("distance") < r)


def point_pairs(
    points: DataFrame,
    id_col: str = "address",
    features: list[str] | None = None,
    radius: float = DEFAULT_RADIUS,
) -> DataFrame:
    """Ordered pairs ``(id, neighbor, distance)`` of points closer than ``radius``, self-pairs included.

    Coincident points are first collapsed into one weighted point, so a crowd of
    identical profiles costs one join row per distinct pair of positions.  The pairs are
    expanded back to ids at the end, block by block: each block of a crowd meets each
    block of its neighbours on its own.
    """
    from coinlens.operators.meanshift import collapse_points

    features = features or ["x", "y", "z"]
    members, distinct = collapse_points(points, id_col, features)

    def blocks(m: str) -> Column:
        return F.ceil(F.col(m) / CROWD_BLOCK).cast("int")

    number = F.pmod(F.xxhash64(id_col), blocks("m")).cast("int").alias("block")
    ids = members.join(distinct.select("pid", "m"), "pid").select("pid", number, id_col).groupBy("pid", "block").agg(F.collect_list(id_col).alias("ids"))
    pairs = radius_join(distinct, distinct, features, radius).withColumn("block", F.explode(F.sequence(F.lit(0), blocks("m") - 1)))
    pairs = pairs.select("pid", "block", "n_pid", F.explode(F.sequence(F.lit(0), blocks("n_m") - 1)).alias("n_block"), "distance", "d2")
    right = ids.select(F.col("pid").alias("n_pid"), F.col("block").alias("n_block"), F.col("ids").alias("n_ids"))
    met = pairs.join(ids, ["pid", "block"]).join(right, ["n_pid", "n_block"])
    return met.select(F.explode("ids").alias(id_col), "n_ids", "distance", "d2").select(id_col, F.explode("n_ids").alias("neighbor"), "distance", "d2")


def radius_neighbors(points: DataFrame, radius: float = DEFAULT_RADIUS, id_col: str = "address") -> DataFrame:
    """``address, neighbor, distance`` for every ordered pair closer than ``radius``."""
    return point_pairs(points, id_col, ["x", "y", "z"], radius).select(id_col, "neighbor", "distance")


def gaussian_weights(
    points: DataFrame, radius: float = DEFAULT_RADIUS, bandwidth: float = DEFAULT_BANDWIDTH, id_col: str = "address"
) -> DataFrame:
    """Radius pairs with their kernel weight ``exp(-d^2/(2h^2)) / sqrt(2 pi h)``."""
    pairs = point_pairs(points, id_col, ["x", "y", "z"], radius)
    return pairs.select(id_col, "neighbor", "distance", gaussian_weight(F.col("d2"), bandwidth).alias("weight"))


def _kernel_sums(points: DataFrame, radius: float, bandwidth: float, id_col: str) -> DataFrame:
    """Per id: kernel mass and weighted feature sums, computed on distinct positions."""
    from coinlens.operators.meanshift import collapse_points

    features = ["x", "y", "z"]
    members, distinct = collapse_points(points, id_col, features)
    pairs = radius_join(distinct, distinct, features, radius)
    w = gaussian_weight(F.col("d2"), bandwidth) * F.col("n_m")
    sums = pairs.groupBy("pid").agg(
        F.sum(w).alias("mass"),
        *[F.sum(w * F.col("n_" + f)).alias("s" + f) for f in features],
        F.sum("n_m").alias("neighbors"),
    )
    return members.join(sums, "pid").drop("pid")


def kernel_mass(points: DataFrame, radius: float = DEFAULT_RADIUS, bandwidth: float = DEFAULT_BANDWIDTH, id_col: str = "address") -> DataFrame:
    """Per id, the sum of kernel weights of its neighbours (itself included)."""
    return _kernel_sums(points, radius, bandwidth, id_col).select(id_col, "mass")


def weighted_sums(points: DataFrame, radius: float = DEFAULT_RADIUS, bandwidth: float = DEFAULT_BANDWIDTH, id_col: str = "address") -> DataFrame:
    """Per id, neighbour positions scaled by kernel weight and summed: ``sx, sy, sz``."""
    return _kernel_sums(points, radius, bandwidth, id_col).select(id_col, "sx", "sy", "sz")


def weighted_means(sums: DataFrame, mass: DataFrame, id_col: str = "address") -> DataFrame:
    """Shifted positions: weighted sums divided by kernel mass, joined on the id."""
    joined = sums.join(mass, id_col)
    return joined.select(
        id_col,
        (F.col("sx") / F.col("mass")).alias("x"),
        (F.col("sy") / F.col("mass")).alias("y"),
        (F.col("sz") / F.col("mass")).alias("z"),
    )


def neighbor_counts(points: DataFrame, radius: float = DEFAULT_RADIUS, id_col: str = "address") -> DataFrame:
    """Per id: ``neighbors`` within the radius (itself included) and ``coincident`` points."""
    from coinlens.operators.meanshift import collapse_points

    features = ["x", "y", "z"]
    members, distinct = collapse_points(points, id_col, features)
    pairs = radius_join(distinct, distinct, features, radius)
    counts = pairs.groupBy("pid", "m").agg(F.sum("n_m").alias("neighbors"))
    return members.join(counts, "pid").select(id_col, F.col("neighbors").cast("bigint"), F.col("m").alias("coincident"))


def pairwise_distances(probe: DataFrame, id_col: str = "address", features: list[str] | None = None) -> DataFrame:
    """All ordered pairs of a small probe set with their Euclidean distance.

    Quadratic by design: a check for the radius join on a small set of points, for
    example the known wallets.  Use :func:`radius_neighbors` for large sets.  Both sides
    are dealt into blocks and each block meets each other one in a join by block numbers:
    a plain cross join runs a task for every pair of partitions.
    """
    features = features or ["x", "y", "z"]
    blocks = F.sequence(F.lit(0), F.lit(PROBE_BLOCKS - 1))
    dealt = probe.select(id_col, *features, F.pmod(F.hash(id_col), F.lit(PROBE_BLOCKS)).alias("_own"), F.explode(blocks).alias("_other"))
    left = dealt.withColumnsRenamed({"_own": "_a", "_other": "_b"})
    right = dealt.select(F.col(id_col).alias("neighbor"), *[F.col(f).alias("n_" + f) for f in features], F.col("_other").alias("_a"), F.col("_own").alias("_b"))
    diffs = [F.col(f) - F.col("n_" + f) for f in features]
    d2 = sum((d * d for d in diffs[1:]), diffs[0] * diffs[0])
    return left.join(right, ["_a", "_b"]).select(id_col, "neighbor", F.sqrt(d2).alias("distance"))


# -- Reference SQL (DuckDB, over ``ledger_lines`` and ``wallet_lists``): all-pairs versions -------


def _kernel_sql(d2: str, bandwidth: float = DEFAULT_BANDWIDTH) -> str:
    return f"(exp(-({d2}) / {2 * bandwidth * bandwidth!r}) / sqrt(2 * pi() * {bandwidth!r}))"


def _pairs_sql(src: str, radius: float = DEFAULT_RADIUS, other: str | None = None) -> str:
    """All ordered pairs of ``src`` (or ``src`` against ``other``) closer than ``radius``."""
    other = other or src
    return f"""(SELECT * FROM (
  SELECT a.address, b.address AS neighbor, a.x AS ox, a.y AS oy, a.z AS oz, b.x AS nx, b.y AS ny, b.z AS nz,
         pow(a.x - b.x, 2) + pow(a.y - b.y, 2) + pow(a.z - b.z, 2) AS d2
  FROM {src} a, {other} b) WHERE sqrt(d2) < {radius!r})"""


def _neighbors_sql() -> dict[str, str]:
    from coinlens.operators.profiles import PROFILE_CTES

    base = f"""{PROFILE_CTES},
pts AS (SELECT address, CAST(input_total AS DOUBLE) AS x, CAST(output_total AS DOUBLE) AS y,
               CAST(num_legs AS DOUBLE) AS z FROM profiles),
pairs AS {_pairs_sql('pts')},
weighted AS (SELECT *, {_kernel_sql('d2')} AS weight FROM pairs)"""
    return {
        "POINT_CTES": base,
        "RADIUS_NEIGHBORS_SQL": f"WITH {base} SELECT address, neighbor, sqrt(d2) AS distance FROM pairs",
        "GAUSSIAN_WEIGHTS_SQL": f"WITH {base} SELECT address, neighbor, sqrt(d2) AS distance, weight FROM weighted",
        "KERNEL_MASS_SQL": f"WITH {base} SELECT address, sum(weight) AS mass FROM weighted GROUP BY address",
        "WEIGHTED_SUMS_SQL": f"""WITH {base}
SELECT address, sum(weight * nx) AS sx, sum(weight * ny) AS sy, sum(weight * nz) AS sz FROM weighted GROUP BY address""",
        "WEIGHTED_MEANS_SQL": f"""WITH {base}
SELECT address, sum(weight * nx) / sum(weight) AS x, sum(weight * ny) / sum(weight) AS y,
       sum(weight * nz) / sum(weight) AS z FROM weighted GROUP BY address""",
        "NEIGHBOR_COUNTS_SQL": f"""WITH {base},
co AS (SELECT a.address, count(*) AS coincident FROM pts a JOIN pts b ON a.x = b.x AND a.y = b.y AND a.z = b.z GROUP BY a.address)
SELECT p.address, count(*) AS neighbors, any_value(co.coincident) AS coincident
FROM pairs p JOIN co USING (address) GROUP BY p.address""",
    }


_SQL = _neighbors_sql()
#: Profile points, radius pairs and kernel weights as CTEs (``pts``, ``pairs``, ``weighted``).
POINT_CTES = _SQL["POINT_CTES"]
RADIUS_NEIGHBORS_SQL = _SQL["RADIUS_NEIGHBORS_SQL"]
GAUSSIAN_WEIGHTS_SQL = _SQL["GAUSSIAN_WEIGHTS_SQL"]
KERNEL_MASS_SQL = _SQL["KERNEL_MASS_SQL"]
WEIGHTED_SUMS_SQL = _SQL["WEIGHTED_SUMS_SQL"]
WEIGHTED_MEANS_SQL = _SQL["WEIGHTED_MEANS_SQL"]
NEIGHBOR_COUNTS_SQL = _SQL["NEIGHBOR_COUNTS_SQL"]
