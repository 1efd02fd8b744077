"""Jobs over the sample tables: laws and bounds that hold without a fixed answer."""

import pytest
from pyspark.sql import functions as F
from coinlens.plans import jobs
from coinlens.sources import tables
from coinlens.sources.transactions import scan_transactions


def test_declared_schema_is_enforced(spark, tmp_path):
    bad = str(tmp_path / "bad")
    spark.createDataFrame([("h", "not a number")], "hash string, block_number string").write.parquet(bad)
    with pytest.raises(TypeError):
        scan_transactions(spark, bad)


def test_profile_laws(spark, sf001):
    parsed = jobs._parsed(spark, sf001)
    profiles = jobs._profiles(spark, sf001)
    per_month = jobs.run_period_profiles(spark, sf001)
    summed = per_month.groupBy("address").agg(F.sum("input_total").alias("i"), F.sum("output_total").alias("o"), F.sum("num_legs").alias("n"))
    diff = summed.join(profiles, "address", "full").where(
        (F.col("i") != F.col("input_total")) | (F.col("o") != F.col("output_total")) | (F.col("n") != F.col("num_legs")) | F.col("i").isNull() | F.col("input_total").isNull()
    )
    assert diff.count() == 0
    legs = parsed.where(F.col("address").isNotNull()).count()
    assert profiles.agg(F.sum("num_legs")).first()[0] == legs


def test_mean_shift_keeps_every_address_inside_the_box(spark, sf0001):
    points = jobs._points(spark, sf0001)
    moved = jobs.run_mean_shift_step(spark, sf0001)
    assert moved.count() == points.count()
    box = points.agg(*[F.min(c).alias("lo_" + c) for c in "xyz"], *[F.max(c).alias("hi_" + c) for c in "xyz"]).first()
    out = moved.where(" OR ".join(f"{c} < {box['lo_' + c] - 1e-6} OR {c} > {box['hi_' + c] + 1e-6}" for c in "xyz"))
    assert out.count() == 0


def test_cluster_laws(spark, sf0001):
    sizes = jobs.run_cluster_size_distribution(spark, sf0001)
    total = sizes.agg(F.sum(F.col("size") * F.col("clusters"))).first()[0]
    assert total == jobs._profiles(spark, sf0001).count()
    compare = jobs.run_compare_clusters(spark, sf0001)
    shares = compare.groupBy("cluster_id").agg(F.sum("share").alias("s"), F.sum(F.col("is_majority").cast("int")).alias("m"))
    assert shares.where((F.abs(F.col("s") - 1) > 1e-9) | (F.col("m") != 1)).count() == 0


def test_neighbours_of_a_pass_share_a_cluster(spark, sf0001):
    from coinlens.operators.clusters import cluster_points
    from coinlens.operators.meanshift import MeanShift
    from coinlens.operators.neighbors import radius_join

    run = MeanShift().converged(jobs._points(spark, sf0001))
    clustered = cluster_points(run.points)
    pairs = radius_join(clustered, clustered, ["x", "y", "z"])
    assert pairs.where(F.col("cluster_id") != F.col("n_cluster_id")).count() == 0


def test_cluster_job_writes_rejects_and_profiles(spark, sf0001, tmp_path):
    from coinlens.plans.clustering import cluster_wallets
    from coinlens.sources.ledger_text import ledger_rejects

    root = str(tmp_path / "job")
    lines = tables.ledger_lines(spark, sf0001)
    positions = cluster_wallets(spark, lines, root, 1)
    rejects = sorted(tuple(r) for r in spark.read.parquet(root + "/rejects").collect())
    assert rejects == sorted(tuple(r) for r in ledger_rejects(lines).collect())
    stored = sorted(tuple(r) for r in spark.read.parquet(root + "/profiles").collect())
    assert stored == sorted(tuple(r) for r in jobs._profiles(spark, sf0001).collect())
    assert positions.count() == len(stored)


def test_a_stopped_run_resumes_from_its_own_profiles(spark, tmp_path):
    from coinlens.operators.meanshift import PassStore
    from coinlens.plans.clustering import cluster_wallets, resume_mean_shift

    def lines(value):
        return spark.createDataFrame([("walletsf.txt", f"input, 2017-03-05 10:11:12+00:00, ['a'], {value}")], "source_file string, line string")

    root = str(tmp_path / "job")
    cluster_wallets(spark, lines(6), root, 1)
    PassStore.begin(spark, f"{root}/passes")  # a second run, stopped at once
    for _ in range(2):
        assert [tuple(r) for r in resume_mean_shift(spark, lines(501), root, 2).collect()] == [("a", 501.0, 0.0, 1.0)]
