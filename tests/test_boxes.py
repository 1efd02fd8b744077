"""Kernel sums over boxes of points equal those over all pairs, with far fewer comparisons."""

import numpy as np

from coinlens.operators.boxes import build, close_sums, near_boxes, ranges


def all_pairs(at, mass, radius, bandwidth):
    apart = at[None] - at[:, None]
    d2 = (apart * apart).sum(2)
    close = (np.sqrt(d2) < radius) * mass
    weight = np.exp(-d2 / (2 * bandwidth * bandwidth)) * close
    return np.column_stack((weight.sum(1), close.sum(1), np.einsum("ij,ijk->ik", weight, apart)))


def test_sums_over_boxes_equal_those_over_all_pairs():
    some = np.random.default_rng(3)
    line = np.column_stack((np.zeros(2000), some.normal(14, 0.4, 2000), np.full(2000, 0.7)))
    cloud = some.normal([14, 14, 1], [0.5, 0.5, 0.1], (1000, 3))
    crowd = [0.0, 14.0, 1.1] + some.normal(0, 1e-7, (500, 3))
    alone = np.array([[90.0, 90.0, 1.0]])
    at = np.concatenate((line, cloud, crowd, alone))
    mass = some.integers(1, 4, len(at)).astype(float)
    moves = some.random(len(at)) < 0.9
    moves[-1] = True
    found, wanted = close_sums(at, mass, moves, 0.5, 0.25), all_pairs(at, mass, 0.5, 0.25)
    assert (found[moves, 1] == wanted[moves, 1]).all()
    assert np.abs(found[moves, 2:] / found[moves, :1] - wanted[moves, 2:] / wanted[moves, :1]).max() < 1e-9
    assert (found[~moves] == 0).all() and (found[-1, 2:] == 0).all()


def test_points_at_the_radius_are_no_neighbours():
    at = np.column_stack([a.ravel() for a in np.meshgrid(np.arange(25.0), np.arange(25.0), [1.0])])
    mass = np.ones(len(at))
    assert (close_sums(at, mass, mass > 0, 10.0, 5.0)[:, 1] == all_pairs(at, mass, 10.0, 5.0)[:, 1]).all()


def test_comparisons_of_a_point_hardly_grow_with_the_points():
    def comparisons(n):
        at = np.column_stack((np.zeros(n), np.linspace(0, 4, n), np.ones(n)))
        boxes = build(at, np.ones(n), 0.25)
        mine, other, inside = near_boxes(boxes, 0.5, np.arange(len(boxes.cuts) - 1))
        sizes = np.where(inside, boxes.ends[other] - boxes.starts[other], np.diff(boxes.cuts)[np.maximum(other - boxes.leaves, 0)])
        return (sizes * np.diff(boxes.cuts)[mine]).sum() / n

    assert comparisons(64_000) < 1.5 * comparisons(8_000)
    assert ranges(np.array([3, 7, 7]), np.array([5, 7, 9])).tolist() == [3, 4, 7, 8]
