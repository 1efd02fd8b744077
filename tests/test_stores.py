"""Partitioned extract, month rewrites and the profile store."""

import datetime as dt

from pyspark.sql import functions as F

from coinlens.plans import extract as X
from coinlens.plans.profile_store import ProfileStore
from coinlens.operators.profiles import wallet_profiles
from coinlens.sources.ledger_text import parse_ledger
from coinlens.sources.storage import read_partitioned, write_partitioned

from rows import FOUR, UTC, frame, leg, tx


def test_extract_rewrites_only_given_months(spark, tmp_path):
    root = str(tmp_path / "store")
    df = frame(spark, FOUR)
    X.write_extract(X.kept_transactions(df, X.months_between("2017_01", "2017_12")), root)
    first = {r["period"]: tuple(r) for r in X.manifest(spark, root).collect()}
    assert sorted(first) == ["2017_01", "2017_02", "2017_12"]
    assert first["2017_01"][1:] == (1, 2, 2, 15, 14, 1)
    changed = [tx("t1", 2, dt.datetime(2017, 1, 15, 12, tzinfo=UTC), False, [leg(["a"], 20)], [leg(["c"], 19)], 1)]
    X.write_extract(X.kept_transactions(frame(spark, changed), ["2017_01"]), root)
    second = {r["period"]: tuple(r) for r in X.manifest(spark, root).collect()}
    assert second["2017_01"][1:] == (1, 1, 1, 20, 19, 1)
    assert second["2017_02"] == first["2017_02"] and second["2017_12"] == first["2017_12"]
    one = read_partitioned(spark, X.ledger_path(root)).where(F.col("period") == "2017_02")
    assert "PartitionFilters: [isnotnull(period" in one._jdf.queryExecution().executedPlan().toString()


def test_stage_monthly_counts_each_hash_once(spark, tmp_path):
    got = {r["period"]: r["tx_count"] for r in X.stage_monthly(spark, frame(spark, FOUR + FOUR), str(tmp_path / "s")).collect()}
    assert got == {"2017_01": 2, "2017_02": 1, "2017_12": 1}


def test_profile_store_merges_in_any_order(spark, tmp_path):
    lines = spark.createDataFrame(
        [("f", "input, 2017-01-03 12:00:00+00:00, ['a'], 4"), ("f", "output, 2017-02-03 12:00:00+00:00, ['a'], 6"),
         ("f", "output, 2017-02-03 12:00:00+00:00, ['b'], 1"), ("f", "input, 12:00:00, ['a'], 100")],
        "source_file string, line string",
    )
    parsed = parse_ledger(lines)
    store = ProfileStore(spark, str(tmp_path / "p"))
    store.merge(parsed, "2017_02")
    store.merge(parsed, "2017_01")
    final = store.merge(parsed, "2017_02")
    got = sorted(tuple(r) for r in final.collect())
    want = sorted(tuple(r) for r in wallet_profiles(parsed.where(F.col("ts").isNotNull())).collect())
    assert got == want == [("a", 4, 6, 2), ("b", 0, 1, 1)]
    assert store.current_version() == 2


def test_text_stores_round_trip(spark, tmp_path):
    from coinlens.operators.ledger import build_ledger
    from coinlens.operators.transactions import tx_summary
    from coinlens.sources.ledger_text import parse_ledger
    from coinlens.sources.storage import read_text_lines

    df = frame(spark, FOUR)
    ledger_dir, summary_dir = str(tmp_path / "ledger"), str(tmp_path / "summary")
    X.write_ledger(build_ledger(df), ledger_dir, as_text=True)
    back = parse_ledger(read_text_lines(spark, ledger_dir).withColumn("source_file", F.col("period")))
    cols = ["direction", "ts", "addresses", "value"]
    assert sorted(tuple(r[c] for c in cols) for r in back.collect()) == sorted(
        tuple(r[c] for c in cols) for r in build_ledger(df).collect()
    )
    X.write_tx_summary(tx_summary(df), summary_dir, as_text=True)
    got = sorted(tuple(r) for r in X.read_summary_lines(spark, summary_dir).collect())
    want = sorted(tuple(r) for r in tx_summary(df).select(*X.read_summary_lines(spark, summary_dir).columns).collect())
    assert got == want


def test_restage_repairs_partial_and_doubled_months(spark, tmp_path):
    tx_path, root = str(tmp_path / "tx"), str(tmp_path / "store")
    frame(spark, FOUR).write.parquet(tx_path)
    clean_root = str(tmp_path / "clean")
    clean = sorted(tuple(r) for r in X.extract_monthly_ledger(spark, tx_path, clean_root, "2017_01", "2017_12").collect())
    # A stopped run: only January extracted, then January's ledger appended again.
    X.extract_monthly_ledger(spark, tx_path, root, "2017_01", "2017_01")
    read_partitioned(spark, X.ledger_path(root)).write.parquet(str(tmp_path / "copy"))
    spark.read.parquet(str(tmp_path / "copy")).write.mode("append").partitionBy("period").parquet(X.ledger_path(root))
    months = X.months_between("2017_01", "2017_12")
    first = sorted(tuple(r) for r in X.restage_months(spark, tx_path, root, months).collect())
    again = sorted(tuple(r) for r in X.restage_months(spark, tx_path, root, months).collect())
    assert first == again == clean


def test_rewritten_months_without_rows_are_emptied(spark, tmp_path):
    before, after, root = str(tmp_path / "before"), str(tmp_path / "after"), str(tmp_path / "store")
    frame(spark, FOUR).write.parquet(before)
    frame(spark, FOUR).where(F.month("block_timestamp") != 2).write.parquet(after)
    X.extract_monthly_ledger(spark, before, root, "2017_01", "2017_12")
    assert sorted(r["period"] for r in X.restage_months(spark, after, root, ["2017_02"]).collect()) == ["2017_01", "2017_12"]
    assert read_partitioned(spark, X.ledger_path(root)).where("period = '2017_02'").count() == 0
    staged = str(tmp_path / "staged")
    X.stage_monthly(spark, spark.read.parquet(before), staged)
    assert sorted(r["period"] for r in X.stage_monthly(spark, spark.read.parquet(after), staged, ["2017_02"]).collect()) == ["2017_01", "2017_12"]
    assert X.extract_monthly_ledger(spark, before, str(tmp_path / "none"), "2015_01", "2015_02").count() == 0


def test_rows_are_worked_out_once_to_replace_partitions(spark, tmp_path):
    made = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            made.add(batch.num_rows)
            yield batch

    def written(rows):
        schema = "id int, period string"
        write_partitioned(spark.createDataFrame(rows, schema).mapInArrow(count, schema), str(tmp_path), spread_by=["id"], replaced=["2017_01", "2017_02"])
        return sorted(tuple(r) for r in read_partitioned(spark, str(tmp_path)).collect())

    assert written([(1, "2017_01"), (2, "2017_02"), (3, "2017_03")]) == [(1, "2017_01"), (2, "2017_02"), (3, "2017_03")]
    assert written([(4, "2017_02")]) == [(3, "2017_03"), (4, "2017_02")]
    assert made.value == 4
    assert written([]) == [(3, "2017_03")]


def test_all_pairs_of_a_probe_set(spark):
    from coinlens.operators.neighbors import pairwise_distances

    probe = spark.range(50).select(F.col("id").cast("string").alias("address"), F.col("id").cast("double").alias("x"), F.lit(0.0).alias("y"), F.lit(0.0).alias("z"))
    assert pairwise_distances(probe).count() == 2500
