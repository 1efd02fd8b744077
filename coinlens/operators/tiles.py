"""Mean-shift passes inside tiles of space.

Points farther apart than the radius don't influence each other, and in a pass no point
moves by as much as the radius.  So where a point ends after some passes is decided by what
lies around it at the start.  Each tile gets its own points and a margin of those around it,
and then makes many passes without another exchange between tasks.

The margin is as wide as influence can reach: three radii for each pass but the first.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinlens.operators.boxes import close_sums
from coinlens.operators.neighbors import grid_cell, spread_cells

#: Rows of whole tiles that a task works on at a time.
BLOCK_ROWS = 100_000
#: Rows dealt to one task, on average.
TASK_ROWS = 200_000
#: Distances worked out at a time, and those of a grid cell from which it is handled as a matrix.
CHUNK, MATRIX = 1 << 17, 1 << 13
#: Distances in a tile from which its points are put into boxes that needn't all be opened.
CLOSE_PAIRS = 1 << 24


@dataclass(frozen=True)
class Tiling:
    """Tiles of ``side`` with a ``margin``, wide enough for ``passes`` passes of a radius."""

    radius: float
    passes: int
    side: float
    margin: float

    @classmethod
    def of(cls, radius: float, passes: int, margins: int = 8) -> Tiling:
        """Tiles that are ``margins`` times as wide as their margin."""
        margin = radius * (3 * passes - 2) * (1 + 1e-9)
        return cls(radius, passes, margins * margin, margin)

    @property
    def cells(self) -> int:
        """Grid cells along an axis of a tile, its margin included."""
        return int((self.side + 2 * self.margin) / self.radius) + 6

    def numbered(self, axes: int) -> bool:
        """Whether the grid cells of a block's tiles can be told apart by 64-bit numbers."""
        return self.cells ** min(axes, 3) * 2**20 < 2**63


def deal(points: DataFrame, tiling: Tiling, features: list[str], keys: list[str]) -> DataFrame:
    """Each point in its own tile (``core``) and in those whose margin it lies in: adds ``_group`` and the tile, ``_c0`` and so on."""
    group = F.xxhash64(*keys) if keys else F.lit(0).cast("long")
    own = grid_cell(features, tiling.side)
    dealt = spread_cells(points.select("*", group.alias("_group")), features, tiling.side, tiling.margin)
    return dealt.withColumn("core", reduce(Column.__and__, [F.col(f"_c{i}") == c for i, c in enumerate(own)]))


def by_tile(dealt: DataFrame, run: Callable[[pa.Table, np.ndarray], pa.Table], schema: str, rows: int) -> DataFrame:
    """``run`` over blocks of whole tiles, given each row's tile, numbered from 0; ``rows`` is about how many there are."""
    at = ["_group", *[c for c in dealt.columns if c.startswith("_c")]]
    parts = max(4 * dealt.sparkSession.sparkContext.defaultParallelism, -(-rows // TASK_ROWS))

    def number(table: pa.Table) -> np.ndarray:
        new = np.zeros(table.num_rows, bool)
        for c in at:
            column = table[c].to_numpy()
            new[1:] |= column[1:] != column[:-1]
        return np.cumsum(new)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count, wanted = [], 0, BLOCK_ROWS
        for batch in batches:
            held.append(batch)
            count += batch.num_rows
            if count < wanted:
                continue
            table = pa.Table.from_batches(held)
            tile = number(table)
            whole = int(np.searchsorted(tile, tile[-1]))  # the last tile may go on
            if whole:
                yield from run(table.slice(0, whole), tile[:whole]).to_batches()
            held, count = table.slice(whole).to_batches(), count - whole
            wanted = max(BLOCK_ROWS, 2 * count)
        if count:
            table = pa.Table.from_batches(held)
            yield from run(table, number(table)).to_batches()

    return dealt.repartition(parts, *at).sortWithinPartitions(*at).mapInArrow(blocks, schema)


def kernel_sums(at: np.ndarray, mass: np.ndarray, cells: np.ndarray, steps: np.ndarray, moves: np.ndarray, radius: float, bandwidth: float, width: int) -> np.ndarray:
    """For each point that moves: kernel mass, neighbours, and weighted differences to them.

    Points are sorted by ``cells``; ``steps`` lead to the rows of three cells around one.
    Each tile has ``width`` cells.
    """
    sums = np.zeros((len(at), at.shape[1] + 2))
    starts = np.flatnonzero(np.concatenate(([True], cells[1:] != cells[:-1])))
    ends = np.append(starts[1:], len(cells))
    around = cells[starts][:, None] + steps
    lows, highs = np.searchsorted(cells, around - 1), np.searchsorted(cells, around + 1, "right")
    sizes, movers, moves = (highs - lows).sum(1), np.add.reduceat(moves, starts, dtype=np.int64), moves.copy()
    tiles = np.flatnonzero(np.diff(cells[starts] // width, prepend=-1))
    for t in np.flatnonzero(np.add.reduceat(movers * sizes, tiles) >= CLOSE_PAIRS):
        last = tiles[t + 1] if t + 1 < len(tiles) else len(starts)
        rows = slice(starts[tiles[t]], ends[last - 1])
        sums[rows] = close_sums(at[rows], mass[rows], moves[rows], radius, bandwidth)
        moves[rows], movers[tiles[t] : last] = False, 0
    large = movers * sizes >= MATRIX
    scale = -1 / (2 * bandwidth * bandwidth)

    for c in np.flatnonzero(large):
        near = np.concatenate([np.arange(a, b) for a, b in zip(lows[c], highs[c], strict=True)])
        others, counts = at[near].T.copy(), mass[near]
        mine = starts[c] + np.flatnonzero(moves[starts[c] : ends[c]])
        for rows in np.array_split(mine, -(-len(mine) * len(near) // CHUNK)):
            apart = [o[None, :] - a[:, None] for o, a in zip(others, at[rows].T, strict=True)]
            d2 = apart[0] * apart[0]
            for a in apart[1:]:
                d2 += a * a
            close = (np.sqrt(d2) < radius) * counts
            weight = np.exp(d2 * scale) * close
            sums[rows, 0], sums[rows, 1] = weight.sum(1), close.sum(1)
            for i, a in enumerate(apart):
                sums[rows, i + 2] = np.einsum("ij,ij->i", weight, a)

    cell = np.repeat(np.arange(len(starts)), ends - starts)
    mine = np.flatnonzero(moves & ~large[cell])
    upto = np.cumsum(sizes[cell[mine]])
    for rows in np.split(mine, np.searchsorted(upto, np.arange(CHUNK, upto[-1], CHUNK))) if len(mine) else ():
        low, count = lows[cell[rows]].ravel(), (highs - lows)[cell[rows]].ravel()
        one = np.repeat(np.repeat(np.arange(len(rows)), len(steps)), count)
        other = np.arange(len(one)) + np.repeat(low - np.cumsum(count) + count, count)
        apart = at[other] - at[rows][one]
        d2 = apart[:, 0] * apart[:, 0]
        for i in range(1, at.shape[1]):
            d2 += apart[:, i] * apart[:, i]
        close = np.flatnonzero(np.sqrt(d2) < radius)
        one, apart, counts = one[close], apart[close], mass[other[close]]
        weight = np.exp(d2[close] * scale) * counts
        for i, values in enumerate([weight, counts, *(weight * a for a in apart.T)]):
            sums[rows, i] = np.bincount(one, values, len(rows))
    return sums


@dataclass
class TilePasses:
    """Points of some tiles after their passes, and what happened in each pass."""

    at: np.ndarray
    neighbours: np.ndarray
    shift: np.ndarray
    settled: np.ndarray
    #: Whether a point had others within the radius in any pass.
    met: np.ndarray
    #: Per pass: number, tiles that made it, their largest shifts, points that moved and new neighbour pairs.
    trace: list[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]


def run_passes(
    tiling: Tiling, bandwidth: float, tol: float, freeze: bool, at: np.ndarray, corner: np.ndarray, tile: np.ndarray, mass: np.ndarray,
    core: np.ndarray, settled: np.ndarray, passes: np.ndarray,
) -> TilePasses:
    """Make up to ``passes`` passes, a number for each row's tile, or fewer if all its points rest before.

    ``corner`` is the lowest corner of each row's tile.  ``settled`` holds the pass in which a
    point settled, or -1; settled points stay.  With ``freeze`` points settle on their own.
    """
    n, axes, width = len(at), corner.shape[1], tiling.cells
    steps = np.array([sum(o * width ** (axes - 1 - i) for i, o in enumerate(s)) for s in itertools.product((-1, 0, 1), repeat=axes - 1)], np.int64)
    side = tiling.radius * (1 + 1e-9)
    at, settled = at.copy(), settled.copy()
    neighbours, shift, met = np.zeros(n), np.zeros(n), np.zeros(n, bool)
    trace, live, k = [], np.flatnonzero(passes > 0), 0
    while len(live):
        k += 1
        cell = tile[live].astype(np.int64)
        for i in range(axes):
            cell = cell * width + np.clip(np.floor((at[live, i] - corner[live, i]) / side) + 2, 1, width - 2).astype(np.int64)
        # Points that have come to the same place move as one.
        order = np.lexsort((settled[live] >= 0, *at[live].T, cell))
        live, cell = live[order], cell[order]
        here, rests = at[live], settled[live] >= 0
        new = np.concatenate(([True], (cell[1:] != cell[:-1]) | (here[1:] != here[:-1]).any(1) | (rests[1:] != rests[:-1])))
        first, which = np.flatnonzero(new), np.cumsum(new) - 1
        sums = kernel_sums(here[first], np.add.reduceat(mass[live], first), cell[first], steps, ~rests[first], tiling.radius, bandwidth, width**axes)
        sums[rests[first], 0] = 1
        moved = here[first] + sums[:, 2:] / sums[:, :1]
        delta = moved - here[first]
        far = np.sqrt((delta * delta).sum(1))[which]
        at[live], shift[live] = moved[which], far
        found = np.where(rests, neighbours[live], sums[which, 1])
        more, neighbours[live] = found - neighbours[live], found
        met[live] |= found > mass[live]
        if freeze:
            settled[live[~rests & (far <= tol)]] = k

        starts = np.flatnonzero(np.concatenate(([True], tile[live][1:] != tile[live][:-1])))
        own = core[live]
        weight = np.where(own, mass[live], 0)
        trace.append((k, tile[live][starts], np.maximum.reduceat(np.where(own, far, 0), starts), np.add.reduceat(weight * (far > tol), starts), np.add.reduceat(weight * more, starts)))
        goes_on = np.maximum.reduceat(np.where(settled[live] < 0, 1.0, 0.0) if freeze else far, starts) > 0
        live = live[np.repeat(goes_on, np.diff(np.append(starts, len(live)))) & (passes[live] > k)]
    return TilePasses(at, neighbours, shift, settled, met, trace)


def pass_in_tiles(points: DataFrame, tiling: Tiling, bandwidth: float, tol: float, features: list[str], keys: list[str], rows: int, freeze: bool = False, explore: bool = False) -> DataFrame:
    """The passes of each tile over ``points`` as :func:`deal` gives them.

    They hold ``pid, keys, features, m, settled_pass`` and ``passes``, how many their tile makes
    (at most ``tiling.passes``), and ``mass``, what each counts as a neighbour.  Returns
    each tile's own points with their new features, ``neighbours`` and ``shift``.

    With ``explore`` the points keep their features, and those that had others within the radius
    are marked ``near`` and returned in every tile.  One point of each tile tells its passes in ``trace``.
    """
    axes = [f"_c{i}" for i in range(len(features[:3]))]
    kept = [f.simpleString().replace(":", " ", 1) for f in points.schema if f.name not in ("passes", "mass")]
    columns = [f.name for f in points.schema if f.name not in ("passes", "mass")]
    schema = ", ".join([*kept, "neighbours bigint", "shift double"])
    if explore:
        schema += ", near boolean, trace array<struct<pass: int, largest: double, moved: bigint, pairs: bigint>>"

    def run(table: pa.Table, tile: np.ndarray) -> pa.Table:
        at = np.stack([table[f].to_numpy() for f in features], axis=1)
        corner = np.stack([(table[c].to_numpy() - 0.5) * tiling.side - tiling.margin for c in axes], axis=1)
        core = table["core"].to_numpy()
        owned = np.zeros(tile[-1] + 1, bool)
        owned[tile[core]] = True
        passes = np.where(owned[tile], table["passes"].to_numpy(), 0)
        settled = table["settled_pass"].fill_null(-1).to_numpy()
        done = run_passes(tiling, bandwidth, tol, freeze, at, corner, tile, table["mass"].to_numpy(), core, settled, passes)
        out = table.select(columns)
        if not explore:
            for i, f in enumerate(features):
                out = out.set_column(columns.index(f), f, pa.array(done.at[:, i]))
            out = out.set_column(columns.index("settled_pass"), "settled_pass", pa.array(done.settled, pa.int32(), mask=done.settled < 0))
        out = out.append_column("neighbours", pa.array(done.neighbours.astype(np.int64))).append_column("shift", pa.array(done.shift))
        if not explore:
            return out.filter(pa.array(core))
        # Each tile's passes go to the first of its own points.
        told = np.full(len(owned), -1)
        own = np.flatnonzero(core)
        told[tile[own][::-1]] = own[::-1]
        rows_, *values = (np.concatenate(v) for v in zip(*[(told[t], np.full(len(t), k), *rest) for k, t, *rest in done.trace], strict=True)) if done.trace else [np.zeros(0, int)] * 5
        order = np.argsort(rows_, kind="stable")
        entries = pa.StructArray.from_arrays([pa.array(v[order]).cast(t) for v, t in zip(values, (pa.int32(), pa.float64(), pa.int64(), pa.int64()), strict=True)], ["pass", "largest", "moved", "pairs"])
        ends = np.concatenate(([0], np.cumsum(np.bincount(rows_, minlength=len(core))))).astype(np.int32)
        out = out.append_column("near", pa.array(done.met)).append_column("trace", pa.ListArray.from_arrays(pa.array(ends), entries))
        return out.filter(pa.array(core | done.met))

    return by_tile(points, run, schema, rows)
