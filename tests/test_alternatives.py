"""Alternative clusterings checked against brute force or against the plain runs."""

import math
import random

from pyspark.sql import functions as F
from coinlens.operators.meanshift import MeanShift
from coinlens.operators.profiles import profile_points, wallet_profiles
from coinlens.plans import clustering as K
from coinlens.sources.ledger_text import parse_ledger

PROFILE = "address string, input_total bigint, output_total bigint, num_legs bigint"


def blobs(spark):
    rnd = random.Random(5)
    rows = [(f"s{i:02d}", rnd.randint(90, 110), rnd.randint(0, 5), rnd.randint(1, 2)) for i in range(30)]
    rows += [(f"b{i:02d}", rnd.randint(10**8, 2 * 10**8), rnd.randint(10**8, 2 * 10**8), rnd.randint(40, 60)) for i in range(30)]
    return spark.createDataFrame(rows, PROFILE)


def test_sampled_run_with_every_point_equals_converged_clusters(spark):
    profiles = blobs(spark)
    sampled = {r["address"]: r["cluster_id"] for r in K.sampled_mean_shift(profiles, fraction=1.0).collect()}
    from coinlens.operators.clusters import cluster_points

    run = MeanShift().converged(profile_points(profiles))
    plain = {r["address"]: r["cluster_id"] for r in run.members.join(cluster_points(run.points).select("pid", "cluster_id"), "pid").collect()}
    assert sampled == plain


def test_sampled_run_assigns_everyone(spark):
    profiles = blobs(spark)
    out = K.sampled_mean_shift(profiles, fraction=0.5, seed=3).collect()
    assert sorted(r["address"] for r in out) == sorted(r["address"] for r in profiles.collect())
    modes = {r["cluster_id"]: (r["x"], r["y"], r["z"]) for r in out if r["sampled"]}
    own = {r["address"]: (r["x"], r["y"], r["z"]) for r in profile_points(profiles).collect()}
    for r in out:
        if not r["sampled"]:
            nearest = min(math.dist(own[r["address"]], m) for m in modes.values())
            assert r["cluster_id"] in modes and math.isclose(r["distance"], nearest, rel_tol=1e-9)


LINES = [
    "input, 2017-01-03 12:00:00+00:00, ['a'], 100",
    "input, 2017-01-04 12:00:00+00:00, ['b'], 104",
    "input, 2017-01-05 12:00:00+00:00, ['c'], 5000",
    "output, 2017-02-03 12:00:00+00:00, ['c'], 3",
    "input, 2017-02-04 12:00:00+00:00, ['d'], 5001",
    "input, 2017-02-05 12:00:00+00:00, ['a'], 1",
]


def lines(spark):
    return spark.createDataFrame([("f", t) for t in LINES], "source_file string, line string")


def test_by_period_equals_separate_runs(spark):
    parsed = parse_ledger(lines(spark))
    got = {(r["period"], r["address"]): (r["x"], r["y"], r["z"], r["cluster_id"]) for r in K.mean_shift_by_period(parsed).collect()}
    from coinlens.operators.clusters import cluster_points
    from coinlens.operators.profiles import period_profiles

    monthly = period_profiles(parsed)
    for period in ("2017_01", "2017_02"):
        pts = profile_points(monthly.where(F.col("period") == period))
        run = MeanShift().converged(pts)
        ids = run.members.join(cluster_points(run.points).select("pid", "x", "y", "z", "cluster_id"), "pid").collect()
        for r in ids:
            g = got[(period, r["address"])]
            assert all(math.isclose(a, b, abs_tol=1e-9) for a, b in zip(g[:3], (r["x"], r["y"], r["z"])))
            assert g[3] == r["cluster_id"]


def test_incremental_keeps_stored_positions(spark):
    parsed = parse_ledger(lines(spark))
    # b is stored where no run over this ledger would put it, so a rerun would show.
    stored = spark.createDataFrame([("a", 1.0, 1.0, 1.0), ("b", 777.0, 7.0, 1.0), ("c", 5000.0, 0.0, 1.0)], "address string, x double, y double, z double")
    out = {r["address"]: r for r in K.incremental_mean_shift(parsed, stored, "2017_02").collect()}
    assert set(out) == {"a", "b", "c", "d"}
    assert {a for a, r in out.items() if r["updated"]} == {"a", "c", "d"}
    assert (out["b"]["x"], out["b"]["y"], out["b"]["z"]) == (777.0, 7.0, 1.0)
    # c (5000, 3, 2) and d (5001, 0, 1) are close after the merge and end up together.
    assert out["c"]["cluster_id"] == out["d"]["cluster_id"] == "c"


def test_chain_to_clusters(spark, tmp_path):
    from rows import FOUR, frame

    wallet_lines = spark.createDataFrame([("exchanges.txt", "d,a,1,,1,x"), ("gambling.txt", "d,a,1,,1,x"), ("pool.txt", "d,m1+m2,1,,1,x")], "list_file string, line string")
    out = {r["address"]: r for r in K.chain_to_clusters(spark, frame(spark, FOUR), wallet_lines, str(tmp_path / "c")).collect()}
    assert set(out) == {"a", "b", "c", "m1+m2"}
    assert out["a"]["categories"] == ["exchange", "gambling"] and out["b"]["categories"] == []
    assert out["m1+m2"]["categories"] == ["pool"]
    sizes = {}
    for r in out.values():
        sizes[r["cluster_id"]] = sizes.get(r["cluster_id"], 0) + 1
    assert all(r["cluster_size"] == sizes[r["cluster_id"]] for r in out.values())
    assert all(r["cluster_id"] == min(a for a, q in out.items() if q["cluster_id"] == r["cluster_id"]) for r in out.values())
