"""Sketches stay within their stated error bounds on skewed data built here."""

import random

from pyspark.sql import functions as F

from coinlens.operators.sketches import approx_distinct_by, approx_quantiles, heavy_hitters


def test_heavy_hitters_bounds(spark):
    rnd = random.Random(1)
    items = ["hot"] * 3000 + ["warm"] * 150 + ["edge"] * 95 + [f"c{rnd.randint(0, 3000)}" for _ in range(6755)]
    df = spark.createDataFrame([(i,) for i in items], "address string").repartition(7)
    n = len(items)
    got = {r["item"]: r["estimate"] for r in heavy_hitters(df, "address", 0.01).collect()}
    exact = {}
    for i in items:
        exact[i] = exact.get(i, 0) + 1
    assert {k for k, v in exact.items() if v >= 0.01 * n} <= set(got)
    assert all(exact[k] >= 0.009 * n for k in got)
    assert all(abs(got[k] - exact[k]) <= 0.001 * n for k in got)
    assert got == {k: v for k, v in exact.items() if v >= 0.01 * n}


def test_quantile_rank_bound(spark):
    rnd = random.Random(2)
    vals = [rnd.choice([546, 1000, 1000, 5000]) if rnd.random() < 0.5 else rnd.randint(1, 10**8) for _ in range(20000)]
    df = spark.createDataFrame([("output", v) for v in vals], "direction string, value bigint")
    srt = sorted(vals)
    n = len(vals)
    for r in approx_quantiles(df, "direction", "value").collect():
        positions = [i + 1 for i, v in enumerate(srt) if v == r["value"]]
        assert any(abs(p - r["q"] * n) <= 0.01 * n for p in positions)


def test_distinct_estimate(spark):
    df = spark.range(50000).select((F.col("id") % 7).cast("string").alias("g"), (F.col("id") % 20011).alias("a"))
    for r in approx_distinct_by(df, "g", "a").collect():
        exact = len({i % 20011 for i in range(50000) if str(i % 7) == r["g"]})
        assert abs(r["approx_count"] - exact) <= 0.05 * exact
