"""Ledger, summary and position text layouts, including awkward lines."""

import datetime as dt

from pyspark.sql import functions as F

from coinlens.functions.text import ledger_line, position_line, summary_line
from coinlens.sources.ledger_text import ledger_rejects, parse_ledger
from coinlens.operators.profiles import wallet_profiles

UTC = dt.timezone.utc


def lines(spark, texts):
    return spark.createDataFrame([("walletsX.txt", t) for t in texts], "source_file string, line string")


def test_awkward_lines(spark):
    df = lines(spark, [
        "input, 2017-01-03 12:00:00+00:00, ['m2', 'm1'], 7",
        "output, 2017-01-03 12:00:00+00:00, [], 0",
        "input, 2017-01-03 12:00:00+00:00, [u'a'], None",
        "INPUT, 2017-01-03 12:00:00+00:00, ['a'], 4",
        "input, 12:00:00, ['a'], 1",
        "input, 12:00:00, 1",
        "output, 2017-01-03 12:00:00.250000+00:00, ['a'], 5E+3",
        "output, 2017-01-03 12:00:00+00:00, ['a'], 12.5",
        "",
        "direction, timestamp, addresses, value",
    ])
    parsed = parse_ledger(df).collect()
    assert len(parsed) == 6
    by = {(r["direction"], r["value"]): r for r in parsed}
    assert by[("input", 7)]["address"] == "m1+m2" and by[("input", 7)]["addresses"] == ["m2", "m1"]
    assert by[("output", 0)]["address"] is None
    assert by[("input", None)]["address"] == "a"
    assert by[("input", 1)]["ts"] is None
    assert by[("output", 5000)]["ts"] == dt.datetime(2017, 1, 3, 12, 0, 0, 250000)
    rejects = {(r["line"], r["reason"]) for r in ledger_rejects(df).collect()}
    assert ("input, 12:00:00, 1", "layout") in rejects
    assert ("output, 2017-01-03 12:00:00+00:00, ['a'], 12.5", "value") in rejects
    assert ("", "layout") in rejects and len(rejects) == 4
    prof = {r["address"]: (r["input_total"], r["output_total"], r["num_legs"]) for r in wallet_profiles(parse_ledger(df)).collect()}
    # 'INPUT' is not exactly 'input', so it counts as received.
    assert prof["a"] == (1, 4 + 5000, 4)
    assert prof["m1+m2"] == (7, 0, 1)


def test_ledger_line_round_trip(spark):
    rows = [
        ("input", dt.datetime(2017, 1, 15, 12, 0, 0, tzinfo=UTC), ["a"], 10),
        ("output", dt.datetime(2017, 1, 15, 12, 0, 0, 123, tzinfo=UTC), ["m2", "m1"], None),
        ("output", dt.datetime(2018, 12, 31, 23, 59, 59, tzinfo=UTC), [], 0),
    ]
    df = spark.createDataFrame(rows, "direction string, ts timestamp, addresses array<string>, value bigint")
    text = df.select(ledger_line("direction", "ts", "addresses", "value").alias("line"))
    got = [r["line"] for r in text.collect()]
    assert got[0] == "input, 2017-01-15 12:00:00+00:00, ['a'], 10"
    assert got[1] == "output, 2017-01-15 12:00:00.000123+00:00, ['m2', 'm1'], None"
    back = parse_ledger(text.withColumn("source_file", F.lit("f"))).collect()
    assert [(r["direction"], r["ts"], r["addresses"], r["value"]) for r in back] == [
        (d, t.replace(tzinfo=None), a, v) for d, t, a, v in rows
    ]


def test_summary_and_position_lines(spark):
    s = spark.createDataFrame([("t1", 2, 2, 2, 15, 14, 1), ("t9", None, 1, 1, 3, 3, 0)], "h string, b bigint, ic bigint, oc bigint, iv bigint, ov bigint, fee bigint")
    got = [r[0] for r in s.select(summary_line("h", "b", "ic", "oc", "iv", "ov", "fee")).collect()]
    assert got == ["t1, 2, 2, 2, 15, 14, 1", "t9, None, 1, 1, 3, 3, 0"]
    p = spark.createDataFrame([("a", 2.0, 1.0, 1.5), ("b", 1e7, 1.25e-4, 0.0)], "address string, x double, y double, z double")
    got = [r[0] for r in p.select(position_line("address", "x", "y", "z")).collect()]
    assert got == ["(a,2.0, 1.0, 1.5)", "(b,1.0E7, 1.25E-4, 0.0)"]
