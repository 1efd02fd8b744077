"""Mean-shift rules on small point sets built here, including awkward ones."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from coinlens.operators import meanshift, neighbors, tiles
from coinlens.operators.clusters import cluster_points
from coinlens.operators.meanshift import MeanShift, MeanShiftSettings
from coinlens.operators.neighbors import gaussian_weights, kernel_mass, pairwise_distances, radius_neighbors
from coinlens.operators.tiles import Tiling

SCHEMA = "address string, x double, y double, z double"


def pts(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def by_id(df, cols=("x", "y", "z")):
    return {r["address"]: tuple(r[c] for c in cols) for r in df.collect()}


def approx(a, b, tol=1e-6):
    return all(math.isclose(x, y, abs_tol=tol) for x, y in zip(a, b))


def test_gaussian_weights_keep_the_project_constant(spark):
    w = by_id(gaussian_weights(pts(spark, [("a", 1.0, 2.0, 2.0), ("b", 3.0, 0.0, 1.0)])).withColumnRenamed("neighbor", "n")
              .where("address = 'a'").select("address", "n", "weight").withColumn("address", F.concat("address", "n")), ("weight",))
    assert math.isclose(w["aa"][0], 0.178412412, abs_tol=1e-9)
    assert math.isclose(w["ab"][0], 0.149022573, abs_tol=1e-9)


def test_one_pass_sample(spark):
    run = MeanShift().fixed_passes(pts(spark, [("a", 1.0, 2.0, 2.0), ("b", 3.0, 0.0, 1.0)]), 1)
    got = by_id(run.positions())
    assert approx(got["a"], (1.910242, 1.089758, 1.544879))
    assert approx(got["b"], (2.089758, 0.910242, 1.455121))


def test_sample_settles_on_pass_four(spark):
    run = MeanShift().converged(pts(spark, [("a", 1.0, 2.0, 2.0), ("b", 3.0, 0.0, 1.0)]))
    got = by_id(run.positions())
    assert run.converged and run.passes == 4
    assert approx(got["a"], (2.0, 1.0, 1.5)) and approx(got["b"], (2.0, 1.0, 1.5))


def test_points_at_exactly_the_radius_do_not_move(spark):
    p = pts(spark, [("p", 0.0, 0.0, 1.0), ("q", 6.0, 8.0, 1.0)])
    assert radius_neighbors(p).count() == 2
    got = by_id(MeanShift().fixed_passes(p, 1).positions())
    assert got["p"] == (0.0, 0.0, 1.0) and got["q"] == (6.0, 8.0, 1.0)


CHAIN = [("p", 0.0, 0.0, 1.0), ("q", 6.0, 0.0, 1.0), ("r", 12.0, 0.0, 1.0), ("s", 100.0, 0.0, 1.0)]


def test_chain_is_blurring(spark):
    p = pts(spark, CHAIN)
    one = by_id(MeanShift().fixed_passes(p, 1).positions())
    two = by_id(MeanShift().fixed_passes(p, 2).positions())
    assert math.isclose(one["p"][0], 1.964358, abs_tol=1e-6)
    assert math.isclose(two["p"][0], 4.525886, abs_tol=1e-6)
    assert two["s"] == (100.0, 0.0, 1.0)


def test_chain_original_points_variant(spark):
    two = by_id(MeanShift().original_points(pts(spark, CHAIN), 2).positions())
    assert math.isclose(two["p"][0], 2.629076, abs_tol=1e-6)


def test_chain_clusters(spark):
    run = MeanShift().converged(pts(spark, CHAIN))
    assert run.converged
    clustered = cluster_points(run.points)
    ids = {r["address"]: r["cluster_id"] for r in run.members.join(clustered.select("pid", "cluster_id"), "pid").collect()}
    assert ids == {"p": "p", "q": "p", "r": "p", "s": "s"}
    got = by_id(run.positions())
    assert all(math.isclose(got[a][0], 6.0, abs_tol=1e-5) for a in "pqr")


def test_coincident_points_each_count(spark):
    p = pts(spark, [("p", 0.0, 0.0, 1.0), ("q", 0.0, 0.0, 1.0), ("r", 5.0, 0.0, 1.0)])
    one = by_id(MeanShift().fixed_passes(p, 1).positions())
    assert math.isclose(one["p"][0], 1.163483, abs_tol=1e-6) and one["p"] == one["q"]
    assert math.isclose(one["r"][0], 2.259314, abs_tol=1e-6)
    final = by_id(MeanShift().converged(p).positions())
    assert all(math.isclose(final[a][0], 1.526834, abs_tol=1e-5) for a in "pqr")


def test_diagonal_cells_are_neighbours(spark):
    one = by_id(MeanShift().fixed_passes(pts(spark, [("p", 9.0, 9.0, 9.0), ("q", 11.0, 11.0, 11.0)]), 1).positions())
    assert approx(one["p"], (9.880573,) * 3) and approx(one["q"], (10.119427,) * 3)


WAKE = [("p", -4.0, 0.0, 1.0), ("q", 4.0, 0.0, 1.0), ("r", 0.0, 9.5, 1.0)]


def test_wake_moves_r_on_pass_two(spark):
    p = pts(spark, WAKE)
    one = by_id(MeanShift().fixed_passes(p, 1).positions())
    two = by_id(MeanShift().fixed_passes(p, 2).positions())
    assert one["r"] == (0.0, 9.5, 1.0)
    assert two["r"] != (0.0, 9.5, 1.0)


def test_wake_frozen_keeps_r_still(spark):
    run = MeanShift().frozen(pts(spark, WAKE))
    got = {r["address"]: r for r in run.positions(["settled_pass"]).collect()}
    assert (got["r"]["x"], got["r"]["y"], got["r"]["z"]) == (0.0, 9.5, 1.0)
    assert got["r"]["settled_pass"] == 1


def test_radius_join_equals_all_pairs(spark):
    import random

    rnd = random.Random(3)
    rows = [(f"a{i:03d}", float(rnd.randint(-30, 30)), float(rnd.randint(-30, 30)), float(rnd.choice([0, 1, 2]))) for i in range(150)]
    rows += [("dup1", 5.0, 5.0, 1.0), ("dup2", 5.0, 5.0, 1.0), ("edge", 15.0, 5.0, 1.0)]
    p = pts(spark, rows)
    grid = {(r[0], r[1]) for r in radius_neighbors(p).collect()}
    brute = {(r[0], r[1]) for r in pairwise_distances(p).where("distance < 10.0").collect()}
    assert grid == brute
    assert all((b, a) in grid for a, b in grid)


def test_kernel_mass_of_isolated_point(spark):
    m = by_id(kernel_mass(pts(spark, [("a", 0.0, 0.0, 0.0), ("b", 100.0, 0.0, 0.0)])), ("mass",))
    assert math.isclose(m["a"][0], 0.178412412, abs_tol=1e-9)


def test_invalid_points_are_rejected(spark):
    p = pts(spark, [("a", float("nan"), 0.0, 0.0), ("b", 1.0, 0.0, 0.0)])
    with pytest.raises(Exception):
        MeanShift().fixed_passes(p, 1).positions().collect()


def test_settings_are_checked():
    with pytest.raises(ValueError):
        MeanShiftSettings(radius=0)
    with pytest.raises(ValueError):
        MeanShiftSettings(bandwidth=-1)


def test_resume_equals_uninterrupted_run(spark, tmp_path):
    p = pts(spark, CHAIN + [("t", 3.0, 1.0, 1.0)])
    full = by_id(MeanShift().fixed_passes(p, 4).positions())
    store = str(tmp_path / "store")
    MeanShift(store=store).fixed_passes(p, 2)
    resumed = by_id(MeanShift(store=store).resume(p, 4).positions())
    again = by_id(MeanShift(store=store).resume(p, 4).positions())
    assert resumed.keys() == full.keys()
    assert all(approx(resumed[a], full[a], 1e-9) for a in full)
    assert all(approx(again[a], full[a], 1e-9) for a in full)


def test_resume_ignores_passes_of_an_earlier_run(spark, tmp_path):
    store = str(tmp_path / "store")
    MeanShift(store=store).fixed_passes(pts(spark, [("a", 5.0, 1.0, 1.0), ("b", 7.0, 1.0, 1.0)]), 4)
    new = pts(spark, [("a", 500.0, 1.0, 1.0), ("b", 503.0, 1.0, 1.0)])
    MeanShift(store=store).fixed_passes(new, 1)
    resumed = by_id(MeanShift(store=store).resume(new, 4).positions())
    clean = by_id(MeanShift().fixed_passes(new, 4).positions())
    assert all(approx(resumed[a], clean[a], 1e-9) for a in clean)


def test_groups_stop_on_their_own(spark):
    rows = [("a", 1.0, 2.0, 2.0, "2017_01"), ("b", 3.0, 0.0, 1.0, "2017_01"), ("c", 0.0, 0.0, 1.0, "2017_02"),
            ("a", 50.0, 0.0, 1.0, "2017_02")]
    p = spark.createDataFrame(rows, "address string, x double, y double, z double, period string")
    run = MeanShift(keys=("period",)).converged(p)
    got = {(r["period"], r["address"]): (r["x"], r["y"], r["z"]) for r in run.positions().collect()}
    assert approx(got[("2017_01", "a")], (2.0, 1.0, 1.5))
    assert got[("2017_02", "c")] == (0.0, 0.0, 1.0)
    assert got[("2017_02", "a")] == (50.0, 0.0, 1.0)


def plain_run(rows, passes, tol=-1.0, freeze=False, fixed=False):
    """Mean shift over all pairs: positions by id and the number of passes."""
    now = np.array([r[1:4] for r in rows])
    start, still = now.copy(), np.zeros(len(now), bool)
    for k in range(1, passes + 1):
        near = start if fixed else now
        d2 = ((now[:, None] - near[None]) ** 2).sum(-1)
        w = np.where(np.sqrt(d2) < 10.0, np.exp(-d2 / 50.0), 0.0)
        moved = np.where(still[:, None], now, w @ near / w.sum(1)[:, None])
        shift = np.sqrt(((moved - now) ** 2).sum(1))
        now = moved
        if freeze:
            still |= shift <= tol
        if still.all() or (not freeze and shift.max() <= tol):
            break
    return dict(zip([r[0] for r in rows], now.tolist(), strict=True)), k


@pytest.mark.parametrize("mode,cell_block", [("fixed", 7), ("converged", 4096), ("frozen", 4096), ("original", 7)])
def test_runs_match_all_pairs(spark, monkeypatch, mode, cell_block):
    monkeypatch.setattr(neighbors, "CELL_BLOCK", cell_block)  # 7: most grid cells are cut into blocks
    rnd = random.Random(9)
    rows = [(f"a{i:03d}", rnd.uniform(0, 40), rnd.uniform(0, 40), float(rnd.choice([1, 2]))) for i in range(120)]
    rows += WAKE + [(f"far{i:03d}", 500.0 + 50 * i, 0.0, 1.0) for i in range(150)]  # most points soon rest
    p = pts(spark, rows)
    if mode == "fixed":
        run, want = MeanShift().fixed_passes(p, 4), plain_run(rows, 4)
    elif mode == "converged":
        run, want = MeanShift().converged(p), plain_run(rows, 50, 1e-6)
    elif mode == "frozen":
        run, want = MeanShift().frozen(p), plain_run(rows, 50, 1e-6, freeze=True)
    else:
        run, want = MeanShift().original_points(p, 4), plain_run(rows, 4, fixed=True)
    found = by_id(run.positions())
    assert run.passes == want[1] and found.keys() == want[0].keys()
    assert all(approx(found[k], want[0][k]) for k in found)


def test_neighbours_of_dense_cells_and_crowds(spark, monkeypatch):
    monkeypatch.setattr(neighbors, "CELL_BLOCK", 5)
    monkeypatch.setattr(neighbors, "CROWD_BLOCK", 4)
    rnd = random.Random(8)
    rows = [(f"a{i:03d}", rnd.uniform(-25, 25), rnd.uniform(-25, 25), float(rnd.choice([0, 1]))) for i in range(200)]
    rows += [(f"d{i}", 5.0, 5.0, 1.0) for i in range(30)]
    rows += [("e1", 0.0, 0.0, 0.0), ("e2", 10.0, 0.0, 0.0), ("g", -10.0, -10.0, 0.0)]
    found = sorted((r["address"], r["neighbor"], round(r["distance"], 9)) for r in radius_neighbors(pts(spark, rows)).collect())
    assert found == sorted((a[0], b[0], round(math.dist(a[1:], b[1:]), 9)) for a in rows for b in rows if math.dist(a[1:], b[1:]) < 10.0)


def test_each_group_runs_on_its_own(spark):
    rnd = random.Random(12)
    rows = [(f"a{i:03d}", rnd.uniform(0, 30), rnd.uniform(0, 30), 1.0, rnd.choice(["2017_01", "2017_02"])) for i in range(120)]
    p = spark.createDataFrame(rows, "address string, x double, y double, z double, period string")
    run = MeanShift(keys=("period",)).converged(p)
    plain = {period: plain_run([r for r in rows if r[4] == period], 50, 1e-6) for period in ("2017_01", "2017_02")}
    assert run.passes == max(k for _, k in plain.values())
    found = {(r["period"], r["address"]): (r["x"], r["y"], r["z"]) for r in run.positions().collect()}
    assert found.keys() == {(r[4], r[0]) for r in rows}
    assert all(approx(xyz, plain[period][0][address]) for (period, address), xyz in found.items())


def test_points_out_of_reach_are_set_aside(spark):
    """Later passes store only what lies around the moving points, and every point still counts."""
    rows = [("a", 0.0, 0.0, 1.0), ("b", 9.0, 0.0, 1.0), ("c", 17.5, 0.0, 1.0), ("d", 26.5, 0.0, 1.0), ("e", 13.0, 13.0, 1.0)]
    rows += [(f"far{i:02d}", 500.0 + 50 * i, 0.0, 1.0) for i in range(60)]
    run = MeanShift().converged(pts(spark, rows))
    want, passes = plain_run(rows, 50, 1e-6)
    found = by_id(run.positions())
    assert run.passes == passes and found.keys() == want.keys()
    assert all(approx(found[k], want[k]) for k in found)
    assert run.store.read(run.passes).count() < 10
    assert all(r["pairs"] >= len(rows) for r in run.trace(1e-6).collect())


def test_large_sums_settle(spark):
    """Positions whose weighted sums round by more than the tolerance come to rest all the same."""
    rows = [(f"w{i}", 3e11 + 3 * i, 7e11 + i, 2.0) for i in range(3)]
    run = MeanShift().converged(pts(spark, rows))
    assert run.converged and run.passes < 10


def test_all_pairs_take_no_task_per_pair_of_partitions(spark):
    rows = [(f"a{i:02d}", float(i), float(i % 7), 1.0) for i in range(40)]
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = pairwise_distances(pts(spark, rows).repartition(12)).withColumn("part", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert sorted((r["address"], r["neighbor"]) for r in found) == sorted((a[0], b[0]) for a in rows for b in rows)
    assert len({r["part"] for r in found}) <= int(spark.conf.get("spark.sql.shuffle.partitions"))


@pytest.mark.parametrize("freeze", [False, True])
def test_passes_cross_the_borders_of_tiles(spark, monkeypatch, freeze):
    """Points on both sides of a tile's border move together, and no pass is stored on its own."""
    rnd = random.Random(4)
    border = Tiling.of(10.0, 50).side / 2
    rows = [(f"a{i:03d}", border + rnd.uniform(-60, 60), rnd.uniform(-9, 9), 1.0) for i in range(90)]
    rows += [(f"b{i:03d}", rnd.uniform(-9, 9), rnd.uniform(-60, 60) - border, 1.0) for i in range(90)]
    monkeypatch.setattr(tiles, "MATRIX", 300)
    p = pts(spark, rows)
    run = MeanShift().frozen(p) if freeze else MeanShift().converged(p)
    want, passes = plain_run(rows, 50, 1e-6, freeze=freeze)
    found = by_id(run.positions())
    assert run.passes == passes and found.keys() == want.keys()
    assert all(approx(found[k], want[k]) for k in found)
    assert not any(run.store.complete(k) for k in range(1, passes))


def test_close_points_are_compared_in_tiles(spark, monkeypatch):
    """Where a tile would have too much to do, tiles make one pass at a time."""
    monkeypatch.setattr(meanshift, "TILE_PAIRS", 0)
    monkeypatch.setattr(meanshift, "CLOSE", 0)
    rnd = random.Random(6)
    rows = [(f"a{i:03d}", rnd.uniform(0, 60), rnd.uniform(0, 60), float(rnd.choice([1, 2]))) for i in range(200)]
    run = MeanShift().converged(pts(spark, rows))
    want, passes = plain_run(rows, 50, 1e-6)
    found = by_id(run.positions())
    assert run.passes == passes and all(approx(found[k], want[k]) for k in want)


def test_points_that_meet_go_on_as_one(spark, monkeypatch):
    """Passes made one at a time have fewer points once many share a place, and tiles finish them."""
    rnd = random.Random(6)
    p = pts(spark, [(f"a{i:03d}", rnd.uniform(0, 60), rnd.uniform(0, 60), float(rnd.choice([1, 2]))) for i in range(200)])
    settings = MeanShiftSettings(tol=1e-15)  # points meet before the run ends
    want = MeanShift(settings).converged(p)
    monkeypatch.setattr(meanshift, "TILE_PAIRS", 3000)
    monkeypatch.setattr(meanshift, "CLOSE", 0)
    run = MeanShift(settings).converged(p)
    assert run.store.complete(1) and run.points.count() <= 100
    assert run.points.agg(F.sum("m")).first()[0] == 200
    found, expected = by_id(run.positions()), by_id(want.positions())
    assert found.keys() == expected.keys() and all(approx(found[k], expected[k]) for k in found)
    traces = [[(r["pass"], r["pairs"]) for r in sorted(r.trace(1e-6).collect())] for r in (run, want)]
    shared = min(map(len, traces))
    assert [k for k, _ in traces[0]] == list(range(1, run.passes + 1)) and traces[0][:shared] == traces[1][:shared]
