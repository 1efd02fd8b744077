"""Streaming jobs: batches split any way, copies across batches, restarts."""

import datetime as dt

from coinlens.operators.ledger import build_ledger
from coinlens.operators.profiles import wallet_profiles
from coinlens.sources.ledger_text import parse_ledger
from coinlens.sources.partial_sums import PartialSums
from coinlens.streaming import jobs as streams

from rows import FOUR, UTC, frame, leg, tx

LATE = [
    tx("t4", 9, dt.datetime(2017, 1, 20, tzinfo=UTC), False, [leg(["a"], 3)], [leg(["d"], 3)], 0),
    FOUR[1],  # a copy of t1 arriving in a later batch
]


def rows_of(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_stream_ledger_restart_and_copies(spark, tmp_path):
    src, root = str(tmp_path / "src"), str(tmp_path / "out")
    frame(spark, FOUR).write.parquet(src)
    streams.stream_ledger(spark, src, root)
    frame(spark, LATE).coalesce(1).write.mode("append").parquet(src)
    got = streams.stream_ledger(spark, src, root)
    again = streams.stream_ledger(spark, src, root)
    want = build_ledger(frame(spark, FOUR + LATE))
    cols = ["hash", "direction", "leg_index", "address", "value", "period"]
    assert rows_of(got, cols) == rows_of(want, cols) == rows_of(again, cols)


def test_stream_period_summary(spark, tmp_path):
    src, root = str(tmp_path / "src"), str(tmp_path / "out")
    frame(spark, FOUR).write.parquet(src)
    streams.stream_period_summary(spark, src, root)
    frame(spark, LATE).coalesce(1).write.mode("append").parquet(src)
    got = {r["period"]: (r["tx_count"], r["input_value"], r["output_value"], r["fee"]) for r in streams.stream_period_summary(spark, src, root).collect()}
    assert got == {"2017_01": (2, 18, 17, 1), "2017_02": (1, 12, 11, 1), "2017_12": (1, 11, 9, 2)}


def test_batches_follow_bytes_and_not_files(spark, tmp_path):
    src = str(tmp_path / "src")
    frame(spark, FOUR).repartition(4).write.parquet(src)

    def batches(name, batch_bytes):
        rows = streams.transaction_stream(spark, src, batch_bytes).select("hash")
        query = rows.writeStream.trigger(availableNow=True).option("checkpointLocation", str(tmp_path / f"{name}-log")).format("parquet").start(str(tmp_path / name))
        query.awaitTermination()
        assert spark.read.parquet(str(tmp_path / name)).count() == len(FOUR)
        return sum(p["numInputRows"] > 0 for p in query.recentProgress)

    assert batches("one", 1 << 30) == 1
    assert batches("many", 1) > 1


def test_partial_sums_merge_and_count_once(spark, tmp_path):
    sums = PartialSums(spark, str(tmp_path / "sums"), "key string, n bigint", ["key"], fan=2)
    assert sums.total().count() == 0
    for part in [0, 1, 2, 3, 3, 4, 5, 6]:  # part 3 is written twice, as after a restart
        sums.write(spark.createDataFrame([("a", 10**part), ("b", 1), ("b", 1)], "key string, n bigint"), part)
    assert rows_of(sums.total(), ["key", "n"]) == [("a", 1111111), ("b", 14)]
    assert [f.split("level=")[1] for f in sums.folders()] == ["2/part=0", "1/part=2", "0/part=6"]
    assert rows_of(sums.total(3), ["key", "n"]) == [("a", 111), ("b", 6)]


def test_stream_wallet_profiles(spark, tmp_path):
    src, root = str(tmp_path / "src"), str(tmp_path / "out")
    first = [("w1.txt", "input, 2017-01-03 12:00:00+00:00, ['a'], 4"), ("w1.txt", "broken line")]
    second = [("w2.txt", "input, 2017-01-03 12:00:00+00:00, ['a'], 4"), ("w2.txt", "output, 2017-01-04 12:00:00+00:00, ['b', 'a'], 6")]
    schema = "source_file string, line string"
    spark.createDataFrame(first, schema).coalesce(1).write.parquet(src)
    streams.stream_wallet_profiles(spark, src, root)
    spark.createDataFrame(second, schema).coalesce(1).write.mode("append").parquet(src)
    got = streams.stream_wallet_profiles(spark, src, root)
    want = wallet_profiles(parse_ledger(spark.createDataFrame(first + second, schema)))
    cols = ["address", "input_total", "output_total", "num_legs"]
    assert rows_of(got, cols) == rows_of(want, cols) == [("a", 8, 0, 2), ("a+b", 0, 6, 1)]
    assert spark.read.parquet(root + "/rejects").count() == 1


def test_stream_known_wallet_legs(spark, tmp_path):
    src, root = str(tmp_path / "src"), str(tmp_path / "out")
    frame(spark, FOUR).write.parquet(src)
    known = spark.createDataFrame([("a", "exchange"), ("a", "gambling"), ("m1+m2", "pool")], "address string, category string")
    streams.stream_known_wallet_legs(spark, src, known, root)
    frame(spark, LATE).coalesce(1).write.mode("append").parquet(src)
    got = rows_of(streams.stream_known_wallet_legs(spark, src, known, root), ["hash", "direction", "leg_index", "category"])
    assert got == sorted([
        ("t1", "input", 0, "exchange"), ("t1", "input", 0, "gambling"), ("t1", "output", 1, "exchange"), ("t1", "output", 1, "gambling"),
        ("t2", "output", 0, "pool"), ("t3", "input", 0, "pool"), ("t4", "input", 0, "exchange"), ("t4", "input", 0, "gambling"),
    ])
