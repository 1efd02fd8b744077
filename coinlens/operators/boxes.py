"""Kernel sums over points that lie close together, by a tree of boxes.

Comparing each point with all others within the radius is quadratic where thousands lie
within it.  Here points are halved along their longest side again and again, into boxes of
few points.  A box that lies wholly within the radius of others needn't be compared point by point:
the kernel is smooth, so a few weighted places stand in for the box's points.  They
are the places of polynomial interpolation, so many that the kernel is met to ``PRECISION``.
Only boxes that the radius cuts are opened, down to their points, whose distances are compared exactly.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

#: Most points in a box that isn't halved any more.
LEAF = 64
#: Bound on the error of the kernel, whose highest value is 1; errors found are a hundredth of it.
PRECISION = 1e-9
#: Most places along a side of a box that stand in for its points.
MOST_PLACES = 10
#: Distances worked out at a time; so few stay in a core's cache.
CHUNK = 1 << 15


@dataclass(frozen=True)
class Boxes:
    """The boxes of all levels, from the one around all points on; box ``i`` is halved into ``2i + 1`` and ``2i + 2``."""

    #: The points' rows, box by box.
    order: np.ndarray
    low: np.ndarray
    high: np.ndarray
    #: Places and weights that stand in for points, and from where to where those of each box go.
    places: np.ndarray
    weights: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    #: The first of the boxes that aren't halved, and from where to where the points of each go.
    leaves: int
    cuts: np.ndarray


def ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All numbers from each start up to its end, one range after the other."""
    sizes = ends - starts
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def _needed(sides: np.ndarray, bandwidth: float) -> np.ndarray:
    """Places needed along sides of these lengths: by the bound of interpolation in Chebyshev's places."""
    needed = np.ones(sides.shape, np.int64)
    for q in range(1, MOST_PLACES + 1):
        needed += 2.2 * (sides / (4 * bandwidth)) ** q / math.sqrt(math.factorial(q)) > PRECISION
    return needed


def _stand_ins(at: np.ndarray, mass: np.ndarray, cuts: np.ndarray, low: np.ndarray, high: np.ndarray, bandwidth: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fewer places and weights for each box that can do with fewer, and where each box's begin."""
    sizes = np.diff(cuts)
    needed = _needed(high - low, bandwidth)
    count = np.where(needed.max(1) <= MOST_PLACES, needed.prod(1), 1 << 40)
    fewer = 2 * count <= sizes
    new = np.where(fewer, count, sizes)
    bounds = np.concatenate(([0], np.cumsum(new)))
    places, weights = np.empty((bounds[-1], at.shape[1])), np.empty(bounds[-1])
    kept = ranges(cuts[:-1][~fewer], cuts[1:][~fewer])
    to = ranges(bounds[:-1][~fewer], bounds[1:][~fewer])
    places[to], weights[to] = at[kept], mass[kept]
    kinds, kind = np.unique(needed[fewer], axis=0, return_inverse=True)
    for k, shape in enumerate(kinds):
        boxes = np.flatnonzero(fewer)[kind.ravel() == k]
        rows, size = ranges(cuts[boxes], cuts[boxes + 1]), sizes[boxes]
        middle, half = (low[boxes] + high[boxes]) / 2, (high[boxes] - low[boxes]) / 2
        share, spots = mass[rows][:, None], np.zeros((1, 0))
        for axis, q in enumerate(shape):
            angles = (2 * np.arange(q) + 1) * np.pi / (2 * q)
            inside = (at[rows, axis] - np.repeat(middle[:, axis], size)) / np.repeat(np.where(half[:, axis] > 0, half[:, axis], 1), size)
            waves = np.cos(np.arccos(np.clip(inside, -1, 1))[:, None] * np.arange(q))
            waves[:, 1:] *= 2
            basis = waves @ np.cos(np.outer(np.arange(q), angles)) / q
            share = (share[:, :, None] * basis[:, None, :]).reshape(len(rows), -1)
            spots = np.concatenate((np.repeat(spots, q, axis=0), np.tile(np.cos(angles) if q > 1 else [0.0], len(spots))[:, None]), axis=1)
        to = ranges(bounds[boxes], bounds[boxes + 1])
        places[to] = (middle[:, None, :] + half[:, None, :] * spots).reshape(-1, at.shape[1])
        weights[to] = np.add.reduceat(share, np.cumsum(size) - size, axis=0).ravel()
    return places, weights, bounds


def build(at: np.ndarray, mass: np.ndarray, bandwidth: float) -> Boxes:
    """The tree of boxes over points ``at``, which count ``mass`` each."""
    order, cuts = np.arange(len(at)), np.array([0, len(at)])
    levels = []
    while True:
        here = at[order]
        low, high = np.minimum.reduceat(here, cuts[:-1]), np.maximum.reduceat(here, cuts[:-1])
        levels.append((cuts, low, high))
        sizes = np.diff(cuts)
        if sizes.max() <= LEAF:
            break
        longest = np.repeat((high - low).argmax(1), sizes)
        order = order[np.lexsort((here[np.arange(len(at)), longest], np.repeat(np.arange(len(sizes)), sizes)))]
        cuts = np.sort(np.concatenate((cuts, (cuts[:-1] + cuts[1:]) // 2)))
    places, weights, bounds = at[order], mass[order], cuts
    found = []
    for _, low, high in reversed(levels):
        places, weights, bounds = _stand_ins(places, weights, bounds, low, high, bandwidth)
        found.append((places, weights, bounds))
        bounds = bounds[::2]
    found.reverse()
    before = np.cumsum([0] + [len(w) for _, w, _ in found])
    starts, ends = (np.concatenate([b[part] + n for (_, _, b), n in zip(found, before, strict=False)]) for part in (slice(None, -1), slice(1, None)))
    low, high = (np.concatenate([level[i] for level in levels]) for i in (1, 2))
    return Boxes(order, low, high, np.concatenate([p for p, _, _ in found]), np.concatenate([w for _, w, _ in found]), starts, ends, len(low) - len(cuts) + 1, cuts)


def near_boxes(boxes: Boxes, radius: float, leaves: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For the points of each leaf, the boxes to compare with: leaf, box, and whether the box lies wholly within the radius."""
    mine, other = leaves, np.zeros(len(leaves), np.int64)
    found = []
    while len(mine):
        own = boxes.leaves + mine
        gap = np.maximum(np.maximum(boxes.low[other] - boxes.high[own], boxes.low[own] - boxes.high[other]), 0)
        reach = np.maximum(boxes.high[other] - boxes.low[own], boxes.high[own] - boxes.low[other])
        near = np.sqrt((gap * gap).sum(1)) < radius * (1 + 1e-12)
        inside = np.sqrt((reach * reach).sum(1)) < radius * (1 - 1e-12)
        ends = near & (inside | (other >= boxes.leaves))
        found.append((mine[ends], other[ends], inside[ends]))
        opened = near & ~ends
        mine, other = np.repeat(mine[opened], 2), (2 * other[opened][:, None] + [1, 2]).ravel()
    mine, other, inside = (np.concatenate(v) for v in zip(*found, strict=True))
    order = np.argsort(mine, kind="stable")
    return mine[order], other[order], inside[order]


def close_sums(at: np.ndarray, mass: np.ndarray, moves: np.ndarray, radius: float, bandwidth: float) -> np.ndarray:
    """For each point that moves: kernel mass, neighbours, and weighted differences to them."""
    boxes = build(at, mass, bandwidth)
    points, counts, movers = at[boxes.order], mass[boxes.order], moves[boxes.order]
    moving = np.flatnonzero(np.add.reduceat(movers, boxes.cuts[:-1], dtype=np.int64))
    mine, other, inside = near_boxes(boxes, radius, moving)
    leaf = other - boxes.leaves
    bounds = np.searchsorted(mine, moving), np.searchsorted(mine, moving, "right")
    found = np.zeros((len(at), at.shape[1] + 2))
    scale, columns = -1 / (2 * bandwidth * bandwidth), [0, *range(2, at.shape[1] + 2)]
    # The lowest square whose root isn't below the radius.
    edge = max(x for x in (np.nextafter(radius * radius, 0), radius * radius, np.nextafter(radius * radius, np.inf)) if np.sqrt(np.nextafter(x, 0)) < radius)
    for own, first, last in zip(moving, *bounds, strict=True):
        rows = boxes.cuts[own] + np.flatnonzero(movers[boxes.cuts[own] : boxes.cuts[own + 1]])
        middle = (boxes.low[boxes.leaves + own] + boxes.high[boxes.leaves + own]) / 2
        here, whole = points[rows] - middle, inside[first:last]
        left = np.column_stack((here * -2, (here * here).sum(1), np.ones(len(here))))
        sums = np.zeros((len(here), at.shape[1] + 2))
        near, cut = other[first:last][whole], leaf[first:last][~whole]
        stand_ins, opened = ranges(boxes.starts[near], boxes.ends[near]), ranges(boxes.cuts[cut], boxes.cuts[cut + 1])
        for places, weights, exact in ((boxes.places[stand_ins], boxes.weights[stand_ins], False), (points[opened], counts[opened], True)):
            places = places - middle
            right = np.column_stack((places, np.ones(len(places)), (places * places).sum(1))).T
            values = np.column_stack((weights, weights[:, None] * places))
            step = max(1, CHUNK // len(here))
            for i in range(0, len(places), step):
                kernel = left @ right[:, i : i + step]
                np.maximum(kernel, 0, out=kernel)
                close = (kernel < edge).astype(float) if exact else None
                kernel *= scale
                np.exp(kernel, out=kernel)
                if exact:
                    kernel *= close
                    sums[:, 1] += close @ weights[i : i + step]
                else:
                    sums[:, 1] += weights[i : i + step].sum()
                sums[:, columns] += kernel @ values[i : i + step]
        sums[:, 2:] -= here * sums[:, :1]
        # What rounding leaves of no difference at all is no move.
        sums[:, 2:][np.abs(sums[:, 2:]) <= 1e-13 * radius * sums[:, :1]] = 0
        found[boxes.order[rows]] = sums
    found[:, 1] = np.rint(found[:, 1])
    return found
