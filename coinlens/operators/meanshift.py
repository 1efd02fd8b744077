"""Blurring mean shift over an exact grid radius join.

One pass moves every point to the kernel-weighted mean of the points within the
radius (itself and coincident points included), all from the same snapshot:

    x_i' = sum_j w(i,j) x_j / sum_j w(i,j),  over j with d(i,j) < r,
    w(i,j) = exp(-d(i,j)^2 / (2 h^2)) / sqrt(2 pi h).

In the blurring form the moved points are also the next pass's neighbours; the
"original points" form keeps the starting points as neighbours.

Scale notes:

* Coincident points are collapsed into one row carrying their multiplicity ``m``
  (and the smallest member id as ``pid``).  Identical points move identically, so
  the passes run on distinct positions only; a crowd of identical profiles -- one
  third of all addresses, say -- costs one row instead of a quadratic block of pairs.
  Ids are joined back once, at the end.
* Each pass is written to shared storage and read back.  That cuts the lineage
  (the plan does not grow with the passes), resets the size estimate Spark would
  otherwise square on every self-join, survives lost executors, and gives
  :func:`resume` complete passes to restart from.
* A converging run makes its passes in tiles of space, each with a margin of the points
  around it, so that no pass has to be exchanged or stored (:mod:`coinlens.operators.tiles`).
  Where points lie too close together for that, tiles make one pass at a time.  Points that
  meet at one place move as one from then on, so those passes soon have few points left, which
  tiles can then hold to the end.
* Only scalars (largest shift, points still moving) reach the Spark driver.
"""

from __future__ import annotations

import math
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from coinlens.functions.kernels import DEFAULT_BANDWIDTH, DEFAULT_RADIUS, gaussian_weight
from coinlens.operators.neighbors import CELL_BLOCK, CELL_SIDE, grid_cell, radius_join
from coinlens.operators.tiles import Tiling, deal, pass_in_tiles
from coinlens.session import path_exists, scratch_path

FEATURES = ("x", "y", "z")


#: Once fewer than one in so many points move, a pass recomputes only those that still can.
ACTIVE_SHARE = 20
#: A tile makes all passes of a converging run on its own up to so many points, and so many pairs of points in one grid cell.
TILE_POINTS, TILE_PAIRS = 1_000_000, 50_000_000
#: Points that share a grid cell with so many others, on average, are joined by cells of one radius.
CLOSE = 100
#: A tile four radii wide that would hold more points than this is halved along each side.
TILE_CROWD = 20_000
#: Once there are so many times as many points as places, those at the same place become one.
MERGE_SHARE = 2


@dataclass(frozen=True)
class MeanShiftSettings:
    """Radius and bandwidth of the kernel, tolerance and pass limit of a converging run."""

    radius: float = DEFAULT_RADIUS
    bandwidth: float = DEFAULT_BANDWIDTH
    tol: float = 1e-6
    max_passes: int = 50

    def __post_init__(self) -> None:
        if not (self.radius > 0 and math.isfinite(self.radius)):
            raise ValueError("radius must be a positive finite number")
        if not (self.bandwidth > 0 and math.isfinite(self.bandwidth)):
            raise ValueError("bandwidth must be a positive finite number")
        if self.tol < 0:
            raise ValueError("tol must not be negative")
        if self.max_passes < 1:
            raise ValueError("max_passes must be at least 1")


def _valid(c: str) -> Column:
    bad = F.col(c).isNull() | F.isnan(F.col(c)) | (F.abs(F.col(c)) == F.lit(float("inf")))
    return F.when(bad, F.raise_error(F.lit(f"mean shift needs finite, non-null values in column {c}"))).otherwise(
        F.col(c)
    ).cast("double")


def collapse_points(
    points: DataFrame,
    id_col: str = "address",
    features: list[str] | tuple[str, ...] = FEATURES,
    keys: list[str] | tuple[str, ...] = (),
) -> tuple[DataFrame, DataFrame]:
    """Split points into ``members`` (id, keys, pid) and distinct positions (pid, keys, features, m).

    ``pid`` is the smallest id at a position (within the keys); ``m`` counts the ids
    there.  Null, NaN or infinite features raise an error instead of silently
    dropping a point (a NaN point would fail its own radius test).
    """
    features, keys = list(features), list(keys)
    checked = checked_points(points, id_col, features, keys)
    distinct = checked.groupBy(*keys, *features).agg(F.min(id_col).alias("pid"), F.count(F.lit(1)).alias("m"))
    return members_of(checked, distinct, id_col, features, keys), distinct.select("pid", *keys, *features, "m")


def checked_points(points: DataFrame, id_col: str, features: list[str], keys: list[str]) -> DataFrame:
    """The point columns, raising an error on null, NaN or infinite features."""
    return points.select(id_col, *keys, *[_valid(f).alias(f) for f in features])


def members_of(checked: DataFrame, distinct: DataFrame, id_col: str, features: list[str], keys: list[str]) -> DataFrame:
    """``id, keys, pid``: each point's distinct position, found by an equi-join on the features."""
    return checked.join(distinct.select(*keys, *features, "pid"), keys + features).select(id_col, *keys, "pid")


def shift_once(
    movers: DataFrame,
    neighbours: DataFrame,
    settings: MeanShiftSettings,
    features: list[str] | tuple[str, ...] = FEATURES,
    keys: list[str] | tuple[str, ...] = (),
    densest: int | None = None,
    cell_side: float | None = None,
) -> DataFrame:
    """One synchronous pass: each mover goes to the weighted mean of its neighbours.

    ``movers`` and ``neighbours`` hold ``pid, keys, features, m``.  Returns the
    movers with new features, ``neighbours`` (ids within the radius, multiplicities
    counted) and ``shift`` (distance moved).  A single aggregation produces the
    mass and the weighted sums, so a pass costs one join and one shuffle.  The sums
    are over differences to the mover: those stay exact where positions are so large
    that their own sums would round to more than the tolerance.
    """
    features, keys = list(features), list(keys)
    base = ["pid", *keys, *features, "m"]
    pairs = radius_join(movers.select(*base), neighbours.select(*keys, *features, "m"), features, settings.radius, keys, densest, cell_side)
    w = gaussian_weight(F.col("d2"), settings.bandwidth) * F.col("n_m")
    sums = pairs.groupBy(*base).agg(
        F.sum(w).alias("_mass"),
        *[F.sum(w * (F.col("n_" + f) - F.col(f))).alias("_s_" + f) for f in features],
        F.sum("n_m").alias("neighbours"),
    )
    moved = [F.col(f) + F.col("_s_" + f) / F.col("_mass") for f in features]
    deltas = [mv - F.col(f) for mv, f in zip(moved, features)]
    shift = F.sqrt(sum((d * d for d in deltas[1:]), deltas[0] * deltas[0]))
    return sums.select(
        "pid",
        *keys,
        *[mv.alias(f) for mv, f in zip(moved, features)],
        "m",
        F.col("neighbours").cast("bigint"),
        shift.alias("shift"),
    )


def shift_in_tiles(movers: DataFrame, neighbours: DataFrame, settings: MeanShiftSettings, features: list[str], keys: list[str], rows: int, densest: int = 0) -> DataFrame:
    """:func:`shift_once` where points lie close together: small tiles compare their points without a row for each pair.

    ``densest`` is the most points in a grid cell; where it is high, smaller tiles share the work among more tasks.
    """
    tiling = Tiling.of(settings.radius, 1, margins=2 if densest > TILE_CROWD else 4)
    base = ["pid", *keys, *features, "m"]
    if movers is neighbours:
        # Only a tile's own points move; those of its margin rest.
        both = deal(movers.select(*base), tiling, features, keys).withColumns({"mass": F.col("m").cast("double"), "settled_pass": F.when(~F.col("core"), F.lit(0)), "passes": F.lit(1)})
        return pass_in_tiles(both, tiling, settings.bandwidth, settings.tol, features, keys, rows).select(*base, "neighbours", "shift")
    fixed = deal(neighbours.select(*base), tiling, features, keys).withColumns({"core": F.lit(False), "mass": F.col("m").cast("double"), "settled_pass": F.lit(0)})
    # Movers stand among the neighbours too; here they count for nothing.
    own = deal(movers.select(*base), tiling, features, keys).where("core").withColumns({"mass": F.lit(0.0), "settled_pass": F.lit(None).cast("int")})
    both = own.unionByName(fixed).withColumn("passes", F.lit(1))
    return pass_in_tiles(both, tiling, settings.bandwidth, settings.tol, features, keys, rows).select(*base, "neighbours", "shift")


class PassStore:
    """Positions after each pass, one Parquet folder per pass under ``root/<run>``.

    Every run has a folder of its own and ``root/current`` names the latest, so passes
    that an earlier run left in the store are never taken for those of a later one.
    A pass counts as complete only when its folder carries the ``_SUCCESS`` marker
    the committer writes last; a pass cut off part way is ignored and redone.
    """

    def __init__(self, spark: SparkSession, root: str, run: str | None = None):
        self.spark = spark
        self.base = root.rstrip("/")
        self.run = run

    @classmethod
    def begin(cls, spark: SparkSession, root: str) -> PassStore:
        """A new run without passes, which becomes the store's current one."""
        store = cls(spark, root, f"run-{uuid.uuid4().hex[:12]}")
        named = spark.range(1).select(F.lit(store.run).alias("run"))
        named.write.mode("overwrite").parquet(f"{store.base}/current")
        return store

    @classmethod
    def latest(cls, spark: SparkSession, root: str) -> PassStore | None:
        """The store's current run, or None if none was begun."""
        current = f"{root.rstrip('/')}/current"
        if not path_exists(spark, current + "/_SUCCESS"):
            return None
        return cls(spark, root, spark.read.parquet(current).first()["run"])

    @property
    def root(self) -> str:
        """Folder of this run."""
        return f"{self.base}/{self.run}"

    def path(self, k: int) -> str:
        """Folder of pass ``k``."""
        return f"{self.root}/pass={k:05d}"

    @property
    def members_path(self) -> str:
        """Folder of the id-to-position table."""
        return f"{self.root}/members"

    def complete(self, k: int) -> bool:
        """Whether pass ``k`` was written completely."""
        return path_exists(self.spark, self.path(k) + "/_SUCCESS")

    def write(self, df: DataFrame, k: int) -> DataFrame:
        """Write pass ``k`` and return it read back (which cuts the lineage)."""
        df.write.mode("overwrite").parquet(self.path(k))
        return self.read(k)

    def read(self, k: int) -> DataFrame:
        """Positions after pass ``k``."""
        return self.spark.read.parquet(self.path(k))

    def set_aside(self, marked: DataFrame, k: int) -> tuple[DataFrame, DataFrame]:
        """Write the points after pass ``k`` and return those that are marked ``near`` and the others."""
        path = f"{self.root}/aside={k:05d}"
        marked.write.mode("overwrite").partitionBy("near").parquet(path)
        parts = self.spark.read.schema(marked.schema).parquet(path)
        return parts.where("near").drop("near"), parts.where("not near").drop("near")

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """Write another table of this run and return it read back."""
        df.write.mode("overwrite").parquet(f"{self.root}/{name}")
        return self.spark.read.parquet(f"{self.root}/{name}")

    def last_complete(self, upto: int) -> int | None:
        """The highest completely written pass up to ``upto``, or None."""
        for k in range(upto, -1, -1):
            if self.complete(k):
                return k
        return None

    def write_members(self, members: DataFrame) -> DataFrame:
        """Write the id-to-position table and return it read back."""
        members.write.mode("overwrite").parquet(self.members_path)
        return self.spark.read.parquet(self.members_path)

    def members(self) -> DataFrame | None:
        """The stored id-to-position table, or None if it was not written completely."""
        if path_exists(self.spark, self.members_path + "/_SUCCESS"):
            return self.spark.read.parquet(self.members_path)
        return None


def _start_table(distinct: DataFrame, keys: list[str], features: list[str]) -> DataFrame:
    return distinct.select(
        "pid",
        *keys,
        *features,
        "m",
        F.lit(None).cast("bigint").alias("neighbours"),
        F.lit(None).cast("double").alias("shift"),
        F.lit(0).alias("pass"),
        F.lit(None).cast("int").alias("settled_pass"),
    )


def _stamp(df: DataFrame, k: int, settled: Column) -> DataFrame:
    return df.withColumn("pass", F.lit(k)).withColumn("settled_pass", settled)


@dataclass
class MeanShiftRun:
    """Result of a run: final distinct positions, the members, and how the run ended."""

    points: DataFrame
    members: DataFrame
    passes: int
    converged: bool
    store: PassStore
    id_col: str
    keys: tuple[str, ...]
    features: tuple[str, ...]
    #: What each pass of each tile changed, if tiles made passes on their own, and how many had been stored before.
    changes: DataFrame | None = None
    stored: int = 0

    def positions(self, extra: list[str] | None = None) -> DataFrame:
        """Per id: keys, final features and the requested extra columns."""
        cols = ["pid", *self.keys, *self.features, *(extra or [])]
        return self.members.join(self.points.select(*cols), ["pid", *self.keys]).drop("pid")

    def trace(self, tol: float) -> DataFrame:
        """Per pass: ordered neighbour pairs, largest shift and points still moving."""
        spark = self.store.spark
        told = []
        if self.changes is not None:
            passes = self.changes.groupBy("pass").agg(*[F.sum(c).cast("bigint").alias(c) for c in ("pairs", "moved")], F.max("largest").alias("max_shift"))
            # Neighbour pairs stay until a pass changes them.
            told.append(passes.select("pass", F.sum("pairs").over(Window.orderBy("pass")).alias("pairs"), "max_shift", "moved"))
        stored = self.passes if self.changes is None else self.stored
        tables = [spark.read.parquet(self.store.path(k)).withColumn("pass", F.lit(k)) for k in range(1, stored + 1)]
        if tables:
            told.append(reduce(DataFrame.unionByName, tables).groupBy(F.col("pass").cast("int").alias("pass")).agg(
                F.sum(F.col("m") * F.col("neighbours")).cast("bigint").alias("pairs"),
                F.max("shift").alias("max_shift"),
                F.coalesce(F.sum(F.when(F.col("shift") > F.lit(tol), F.col("m"))), F.lit(0)).cast("bigint").alias("moved"),
            ))
        if not told:
            raise ValueError("the run has no passes")
        return reduce(DataFrame.unionByName, told)


class MeanShift:
    """Mean-shift runs over a table of points ``id_col, *keys, *features``.

    ``keys`` split the points into independent groups (for example months): points
    only neighbour points of the same group, and in a converging run every group
    stops on its own.
    """

    def __init__(
        self,
        settings: MeanShiftSettings | None = None,
        id_col: str = "address",
        features: tuple[str, ...] | list[str] = FEATURES,
        keys: tuple[str, ...] | list[str] = (),
        store: str | PassStore | None = None,
    ):
        self.settings = settings or MeanShiftSettings()
        self.id_col = id_col
        self.features = tuple(features)
        self.keys = tuple(keys)
        self.store_root = store

    # -- set-up -------------------------------------------------------------------------
    def _store(self, spark: SparkSession) -> PassStore:
        if isinstance(self.store_root, PassStore):
            return self.store_root  # a run that the caller has begun
        return PassStore.begin(spark, self.store_root or scratch_path(spark, "mean-shift"))

    def _begin(self, points: DataFrame) -> tuple[PassStore, DataFrame, DataFrame]:
        store = self._store(points.sparkSession)
        # The points feed both the members table and pass 0; keep them for the two writes
        # instead of recomputing the profiles behind them.
        keys, features = list(self.keys), list(self.features)
        checked = checked_points(points, self.id_col, features, keys).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            _, distinct = collapse_points(checked, self.id_col, features, keys)
            start = store.write(_start_table(distinct, keys, features), 0)
            members = store.write_members(members_of(checked, start, self.id_col, features, keys))
        finally:
            checked.unpersist()
        return store, members, start

    def _active(self, current: DataFrame, eligible: DataFrame, k: int, reach: float | None, fixed_neighbours: bool) -> DataFrame:
        """Points whose position can change in pass ``k + 1``.

        A point keeps its position unless it moved in pass ``k`` or a point that moved
        in pass ``k`` lies within ``radius + largest shift`` of it (then, and only
        then, its neighbour set or a neighbour's position may have changed).  With
        fixed neighbours only the moved points themselves can move again.
        """
        keys, features = list(self.keys), list(self.features)
        moved = current.where((F.col("pass") == k) & (F.col("shift") > 0))
        if fixed_neighbours or reach is None:
            return eligible.join(moved.select("pid", *keys), ["pid", *keys], "left_semi")
        probes = moved.select("pid", *keys, *features)
        near = radius_join(probes, eligible.select("pid", *keys, *features), features, reach, keys)
        return eligible.join(near.select(F.col("n_pid").alias("pid"), *keys).distinct(), ["pid", *keys], "left_semi")

    def _density(self, points: DataFrame) -> tuple[int | None, float]:
        """The most points in a grid cell, unless cells may need cutting, and the side of cells in radii."""
        cells = points.groupBy(*self.keys, *grid_cell(list(self.features), CELL_SIDE * self.settings.radius)).agg(F.count(F.lit(1)).alias("n"))
        found = cells.agg(F.max("n").alias("densest"), (F.sum(F.col("n") * F.col("n")) / F.sum("n")).alias("together")).first()
        if (found["together"] or 0) > CLOSE:
            return found["densest"], 1
        # Points of the cells around it may still come together in one.
        return (found["densest"] if 27 * (found["densest"] or 0) <= CELL_BLOCK else None), CELL_SIDE

    @staticmethod
    def _moving(k: int) -> Column:
        """Whether a point moved in pass ``k`` and may go on; before the first pass, all that haven't settled may."""
        return F.col("settled_pass").isNull() & (F.col("pass") == k) & (F.coalesce("shift", F.lit(1.0)) > 0)

    def _stats(self, current: DataFrame, k: int) -> Row:
        """After pass ``k``: points, those that moved or haven't settled, and the largest shift."""
        return current.agg(
            F.count(F.lit(1)).alias("points"),
            F.max(F.when(F.col("pass") == k, F.col("shift"))).alias("largest"),
            F.count(F.when(F.col("settled_pass").isNull(), 1)).alias("unsettled"),
            F.count(F.when(self._moving(k), 1)).alias("moving"),
            F.approx_count_distinct(F.xxhash64(*self.keys, *self.features)).alias("places"),
        ).first()

    def _merge(self, store: PassStore, members: DataFrame, current: DataFrame, k: int) -> tuple[DataFrame, DataFrame]:
        """The members and points after pass ``k``, those at the same place made one: they move as one from then on."""
        features = list(self.features)
        rest = [F.max(c).alias(c) for c in ("neighbours", "shift", "pass", "settled_pass")]
        merged = current.groupBy(*features).agg(F.min("pid").alias("pid"), F.sum("m").alias("m"), *rest)
        merged = store.keep(merged.select(*current.columns), f"merged={k:05d}")
        places = current.select(F.col("pid").alias("_old"), *features).join(merged.select(*features, "pid"), features)
        members = members.withColumnRenamed("pid", "_old").join(places.select("_old", "pid"), "_old").select(self.id_col, "pid")
        return store.keep(members, f"members={k:05d}"), merged

    def _settle_groups(self, current: DataFrame, k: int) -> DataFrame:
        """Mark the groups without a shift above the tolerance in pass ``k`` as settled."""
        shifts = current.where(F.col("settled_pass").isNull()).groupBy(*self.keys).agg(F.max("shift").alias("_largest"))
        ended = shifts.where(F.col("_largest") <= F.lit(self.settings.tol)).select(*self.keys, F.lit(k).alias("_ended"))
        return current.join(ended, list(self.keys), "left").withColumn("settled_pass", F.coalesce("settled_pass", "_ended")).drop("_ended")

    def _fits_tiles(self, start: DataFrame, tiling: Tiling) -> int | None:
        """How many points there are, if no tile of a converging run has too much to do, else None."""
        features = list(self.features)
        tile = F.xxhash64(*self.keys, *grid_cell(features, tiling.side)).alias("_tile")
        cells = start.groupBy(tile, *grid_cell(features, CELL_SIDE * self.settings.radius)).agg(F.count(F.lit(1)).alias("n"))
        tiles = cells.groupBy("_tile").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n")).alias("pairs"))
        found = tiles.agg(F.sum("n").alias("points"), F.max("n").alias("most"), F.max("pairs").alias("pairs")).first()
        if (found["most"] or 0) > TILE_POINTS or (found["pairs"] or 0) > TILE_PAIRS:
            return None
        return found["points"] or 0

    def _converge(self, store: PassStore, members: DataFrame, start: DataFrame, freeze: str | None = None) -> MeanShiftRun:
        """A converging run: all passes within tiles if they can hold them, else pass by pass."""
        run = self._finish_in_tiles(store, members, start, 0, freeze)
        return run or self._run(store, members, start, 0, self.settings.max_passes, until_converged=True, freeze=freeze)

    def _finish_in_tiles(self, store: PassStore, members: DataFrame, start: DataFrame, done: int, freeze: str | None = None) -> MeanShiftRun | None:
        """All passes of a converging run that follow the first ``done``, if tiles can hold them, else None."""
        s, keys, features = self.settings, list(self.keys), list(self.features)
        left = s.max_passes - done
        tiling = Tiling.of(s.radius, left)
        points = self._fits_tiles(start, tiling) if tiling.numbered(len(features)) else None
        if points is None:
            return None

        def run(dealt: DataFrame, passes: Column, rows: int, **options) -> DataFrame:
            ready = dealt.withColumn("mass", F.col("m").cast("double")).withColumn("passes", passes.cast("int"))
            return pass_in_tiles(ready, tiling, s.bandwidth, s.tol, features, keys, rows, **options)

        dealt = deal(start.select("pid", *keys, *features, "m", "settled_pass"), tiling, features, keys)
        if freeze:
            ended = run(dealt, F.lit(s.max_passes), points, freeze=True).withColumn("pass", F.coalesce("settled_pass", F.lit(s.max_passes)))
            final = store.write(ended.select(*start.columns), s.max_passes)
            last = final.agg(F.max("pass").alias("pass"), F.count(F.when(F.col("settled_pass").isNull(), 1)).alias("open")).first()
            return MeanShiftRun(final, members, max(last["pass"] or 0, 1), last["open"] == 0, store, self.id_col, self.keys, self.features)

        # When the run ends is known once every tile has made its passes; those with something to move then make them again.
        near, aside = store.set_aside(run(dealt, F.lit(left), points, explore=True), 0)
        told = [df.select(*keys, F.explode("trace").alias("t")).select(*keys, "t.*") for df in (near, aside)]
        told = told[0].unionByName(told[1])
        shifts = told.groupBy(*keys, "pass").agg(F.max("largest").alias("largest"))
        # Each group ends on its own; without keys, all points are one.
        group = keys or [F.lit(0).alias("_all")]
        ends = shifts.groupBy(*group).agg(F.min(F.when(F.col("largest") <= F.lit(s.tol), F.col("pass"))).alias("_ended"))
        ends = ends.withColumn("_passes", F.coalesce("_ended", F.lit(left)))
        last = ends.agg(F.max("_passes").alias("passes"), F.count(F.when(F.col("_ended").isNull(), 1)).alias("open")).first()
        passes = last["passes"] or 1

        def until(df: DataFrame) -> DataFrame:
            return df.join(ends.select(*keys, "_passes"), keys) if keys else df.withColumn("_passes", F.lit(passes))

        def stamped(df: DataFrame) -> DataFrame:
            settled = F.col("_passes") if keys else F.lit(None)
            return df.withColumns({"settled_pass": settled.cast("int"), "pass": F.col("_passes") + done}).select(*start.columns)

        moved = run(until(near.drop("neighbours", "shift", "trace")), F.col("_passes"), near.count())
        final = store.write(stamped(moved), done + passes).unionByName(stamped(until(aside)))
        changes = until(told).where(F.col("pass") <= F.col("_passes")).drop("_passes").withColumn("pass", F.col("pass") + done)
        return MeanShiftRun(final, members, done + passes, last["open"] == 0, store, self.id_col, self.keys, self.features, changes, done)

    def _run(self, store, members, start, k0, passes, until_converged, freeze, neighbours_fixed=None) -> MeanShiftRun:
        s, keys, features = self.settings, list(self.keys), list(self.features)
        per_group = bool(keys) and until_converged and freeze is None
        current, k, converged = start, k0, False
        densest, cell_side = self._density(start if neighbours_fixed is None else neighbours_fixed)
        stats = self._stats(current, k0)
        total, largest = stats["points"], stats["largest"]
        while k < passes:
            eligible = current.where(F.col("settled_pass").isNull()) if (freeze == "point" or per_group) else current
            nbrs = neighbours_fixed if neighbours_fixed is not None else (eligible if per_group else current)
            # Working out which points can move costs more than it saves until few still do, and where many lie within a radius.
            close = cell_side != CELL_SIDE
            full = k == 0 or freeze == "point" or close and neighbours_fixed is None or ACTIVE_SHARE * stats["moving"] > total
            if full:
                movers = eligible
            else:
                reach = None if largest is None else s.radius + largest
                movers = self._active(current, eligible, k, reach, neighbours_fixed is not None)
            k += 1
            if close:
                moved = shift_in_tiles(movers, nbrs, s, features, keys, total, densest or 0)
            else:
                moved = shift_once(movers, nbrs, s, features, keys, densest, cell_side)
            settled = F.when(F.col("shift") <= F.lit(s.tol), F.lit(k)) if freeze == "point" else F.lit(None)
            moved = _stamp(moved, k, settled.cast("int"))
            # Points that could not move keep position and neighbour count; their shift is 0.
            if full:
                still = current.where(F.col("settled_pass").isNotNull())
            else:
                still = current.join(movers.select("pid", *keys), ["pid", *keys], "left_anti")
                still = still.withColumn("shift", F.when(F.col("settled_pass").isNull(), F.lit(0.0)).otherwise(F.col("shift")))
            current = store.write(moved.unionByName(still).select(*start.columns), k)
            if per_group:
                current = self._settle_groups(current, k)
            stats = self._stats(current, k)
            largest = stats["largest"] if stats["largest"] is not None else 0.0
            if not until_converged:
                continue
            if freeze == "point" or per_group:
                if stats["unsettled"] == 0:
                    converged = True
                    break
            elif largest <= s.tol:
                converged = True
                break
            elif not keys and k < passes and MERGE_SHARE * stats["places"] < stats["points"]:
                members, current = self._merge(store, members, current, k)
                finished = self._finish_in_tiles(store, members, current, k)
                if finished:
                    return finished
                stats = self._stats(current, k)
                total = stats["points"]
        return MeanShiftRun(current, members, k, converged, store, self.id_col, self.keys, self.features)

    # -- public runs --------------------------------------------------------------------
    def fixed_passes(self, points: DataFrame, passes: int) -> MeanShiftRun:
        """Exactly ``passes`` blurring passes."""
        if passes < 1:
            raise ValueError("passes must be at least 1")
        store, members, start = self._begin(points)
        return self._run(store, members, start, 0, passes, until_converged=False, freeze=None)

    def converged(self, points: DataFrame) -> MeanShiftRun:
        """Blurring passes until the largest shift of a pass is at most ``tol``, or ``max_passes``.

        With ``keys``, each group stops after its own first pass whose largest shift is
        within ``tol`` and keeps the positions of that pass.
        """
        store, members, start = self._begin(points)
        return self._converge(store, members, start)

    def frozen(self, points: DataFrame) -> MeanShiftRun:
        """Like :meth:`converged`, but a point whose shift is within ``tol`` stops for good.

        Settled points stay neighbours of the others at their positions; the run ends
        when every point has settled.  An approximation: a settled point can no longer
        react to others drifting into range.
        """
        store, members, start = self._begin(points)
        return self._converge(store, members, start, freeze="point")

    def resume_frozen(self, members: DataFrame, start: DataFrame) -> MeanShiftRun:
        """Continue a frozen run from given distinct positions (``settled_pass`` marks fixed points)."""
        store = self._store(start.sparkSession)
        members = store.write_members(members)
        start = store.write(start, 0)
        return self._converge(store, members, start, freeze="point")

    def original_points(self, points: DataFrame, passes: int) -> MeanShiftRun:
        """Non-blurring mean shift: the starting points stay fixed as the neighbours."""
        if passes < 1:
            raise ValueError("passes must be at least 1")
        store, members, start = self._begin(points)
        return self._run(store, members, start, 0, passes, until_converged=False, freeze=None, neighbours_fixed=start)

    def resume(self, points: DataFrame, passes: int) -> MeanShiftRun:
        """Finish the latest fixed-pass blurring run of a store, which may hold some completed passes.

        Continues from the last completely written pass ``k <= passes``; with no usable
        pass it starts over.  The result equals an uninterrupted run.
        """
        if self.store_root is None:
            raise ValueError("resume needs the store of the stopped run")
        store = self.store_root if isinstance(self.store_root, PassStore) else PassStore.latest(points.sparkSession, self.store_root)
        members = store and store.members()
        last = store.last_complete(passes) if members is not None else None
        if last is None:
            store, members, start = self._begin(points)
            last = 0
        else:
            start = store.read(last)
        return self._run(store, members, start, last, passes, until_converged=False, freeze=None)


# -- Reference SQL (DuckDB, over ``ledger_lines``): passes unrolled over all pairs ---------------


def mean_shift_sql(passes: int, blurring: bool = True, radius: float = DEFAULT_RADIUS, bandwidth: float = DEFAULT_BANDWIDTH) -> str:
    """DuckDB SQL for ``passes`` synchronous passes over all pairs (no grid).

    ``blurring`` uses the moved points as neighbours; otherwise the original
    profile points stay the neighbours.  A point whose neighbours all sit on it
    keeps its position exactly.  Returns ``address, x, y, z``.
    """
    from coinlens.operators.neighbors import _kernel_sql, _pairs_sql
    from coinlens.operators.profiles import PROFILE_CTES

    ctes = [
        PROFILE_CTES,
        """p0 AS MATERIALIZED (SELECT address, CAST(input_total AS DOUBLE) AS x, CAST(output_total AS DOUBLE) AS y,
               CAST(num_legs AS DOUBLE) AS z FROM profiles)""",
    ]
    for k in range(1, passes + 1):
        nbrs = f"p{k - 1}" if blurring else "p0"
        ctes.append(
            f"""p{k} AS MATERIALIZED (
  SELECT address,
         CASE WHEN max(d2) = 0 THEN any_value(ox) ELSE sum(w * nx) / sum(w) END AS x,
         CASE WHEN max(d2) = 0 THEN any_value(oy) ELSE sum(w * ny) / sum(w) END AS y,
         CASE WHEN max(d2) = 0 THEN any_value(oz) ELSE sum(w * nz) / sum(w) END AS z
  FROM (SELECT *, {_kernel_sql('d2', bandwidth)} AS w FROM {_pairs_sql(f'p{k - 1}', radius, nbrs)})
  GROUP BY address)"""
        )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT address, x, y, z FROM p{passes}"


def position_changes_sql(tol: float = 1e-6) -> str:
    """DuckDB SQL for the first pass's shift per address."""
    body = mean_shift_sql(1)
    head, _, _ = body.rpartition("\nSELECT")
    return head + f"""
SELECT p1.address, sqrt(pow(p1.x - p0.x, 2) + pow(p1.y - p0.y, 2) + pow(p1.z - p0.z, 2)) AS shift,
       sqrt(pow(p1.x - p0.x, 2) + pow(p1.y - p0.y, 2) + pow(p1.z - p0.z, 2)) <= {tol!r} AS settled
FROM p1 JOIN p0 USING (address)"""


MEAN_SHIFT_STEP_SQL = mean_shift_sql(1)
MEAN_SHIFT_THREE_PASSES_SQL = mean_shift_sql(3)
MEAN_SHIFT_ORIGINAL_THREE_PASSES_SQL = mean_shift_sql(3, blurring=False)
POSITION_CHANGES_SQL = position_changes_sql()
