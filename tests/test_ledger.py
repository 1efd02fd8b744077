"""Ledger, summary and profile rules on the four-transaction fixture and crafted rows."""

import datetime as dt

from pyspark.sql import functions as F

from coinlens.operators import ledger as L
from coinlens.operators import profiles as P
from coinlens.operators import transactions as T

from rows import FOUR, UTC, frame, leg, tx


def test_summary_has_one_row_per_month(spark):
    s = T.tx_summary(frame(spark, FOUR + FOUR[1:2]))
    assert sorted(r["period"] for r in s.collect()) == ["2017_01", "2017_02", "2017_12"]


def test_ledger_counts_legs_and_reads_output_legs(spark):
    led = L.build_ledger(frame(spark, FOUR))
    rows = led.collect()
    ins = [r for r in rows if r["direction"] == "input"]
    outs = [r for r in rows if r["direction"] == "output"]
    assert (len(ins), sum(r["value"] for r in ins)) == (4, 38)
    assert (len(outs), sum(r["value"] for r in outs)) == (5, 34)
    assert {r["address"] for r in outs} == {"c", "a", "m1+m2", None, "b"}
    assert {r["period"] for r in rows} == {"2017_01", "2017_02", "2017_12"}


def test_chain_profiles(spark):
    prof = {r["address"]: (r["input_total"], r["output_total"], r["num_legs"]) for r in P.chain_profiles(L.build_ledger(frame(spark, FOUR))).collect()}
    assert prof == {"a": (10, 2, 2), "b": (5, 9, 2), "c": (12, 12, 2), "m1+m2": (11, 11, 2)}


def test_copies_count_once_and_are_reported(spark):
    df = frame(spark, FOUR + FOUR[1:3])
    d = {r["hash"]: r["copies"] for r in T.dedupe_transactions(df).collect()}
    assert d == {"t0": 1, "t1": 2, "t2": 2, "t3": 1}
    assert L.build_ledger(df).count() == 9


def test_coinbase_flag(spark):
    df = frame(spark, FOUR)
    assert {r["hash"] for r in T.drop_coinbase(df).collect()} == {"t1", "t2", "t3"}


def test_time_range_and_months(spark):
    df = frame(spark, FOUR)
    kept = {r["hash"] for r in T.filter_time_range(df, "2017-01-15 12:00:00", "2017-12-31 23:59:59").collect()}
    assert kept == {"t1", "t2", "t3"}
    m = {r["hash"]: r for r in T.assign_month(df).collect()}
    assert m["t3"]["period"] == "2017_12"
    assert m["t3"]["next_month_start"] == dt.datetime(2018, 1, 1)
    assert m["t2"]["month_start"] == dt.datetime(2017, 2, 1)


def test_validation_reasons(spark):
    # made-up transactions with broken stored fields
    bad = [
        tx("x1", 9, dt.datetime(2017, 5, 1, tzinfo=UTC), False, [leg(["a"], 10)], [leg(["b"], None)], 1, values=(10, 9)),
        tx("x2", 9, dt.datetime(2017, 5, 1, tzinfo=UTC), True, [leg(["a"], 1)], [leg(["b"], 50)], 0, counts=(1, 2)),
        tx("x3", 9, dt.datetime(2017, 5, 1, tzinfo=UTC), None, [leg(["a"], -5)], [leg(["b"], -6)], 1),
    ]
    got = {(r["hash"], r["reason"]) for r in T.validation_failures(frame(spark, FOUR + bad)).collect()}
    assert got == {
        ("x1", "output_value"),
        ("x2", "output_count"),
        ("x2", "coinbase_inputs"),
        ("x3", "negative"),
        ("x3", "coinbase_flag"),
        ("t3", "coinbase_flag"),
    }
    clean, _ = T.split_valid(frame(spark, FOUR + bad))
    assert {r["hash"] for r in clean.collect()} == {"t0", "t1", "t2"}


def test_fee_law(spark):
    df = frame(spark, FOUR)
    led = L.build_ledger(df)
    per = led.groupBy("hash").agg(F.sum(F.when(F.col("direction") == "input", F.col("value")).otherwise(-F.col("value"))).alias("net"))
    fees = {r["hash"]: r["fee"] for r in df.collect()}
    assert all(r["net"] == fees[r["hash"]] for r in per.collect())


def test_top_receivers_breaks_ties_by_address(spark):
    rows = [tx(f"h{i}", i, dt.datetime(2017, 3, 1, tzinfo=UTC), False, [leg(["s"], 10)], [leg([f"r{i % 12:02d}"], 10)], 0) for i in range(24)]
    top = L.top_receivers(L.build_ledger(frame(spark, rows))).orderBy("rank").collect()
    assert [r["address"] for r in top] == [f"r{i:02d}" for i in range(10)]
    assert all(r["received"] == 20 for r in top)


def test_composite_keys(spark):
    keys = {tuple(r["addresses"]): r["address"] for r in L.key_by_address(frame(spark, FOUR)).collect()}
    assert keys[("m2", "m1")] == keys[("m1", "m2")] == "m1+m2"
    assert keys[()] is None
