"""Number forms, time zones, list changes and listed addresses."""

from datetime import datetime, timezone

from pyspark.sql import functions as F

from coinlens.functions.parsing import ledger_line_fields, parse_ledger_columns
from coinlens.functions.periods import utc_wall_clock


def test_fractions_are_no_integers(spark):
    values = {"12": 12, "12.0": 12, "5E+3": 5000, "12.00000000001": None, "1E-10": None, "1E-30": None}
    lines = spark.createDataFrame([(f"input, 2017-03-05 10:11:12+00:00, ['1Ab'], {v}", v) for v in values], "line string, text string")
    value = parse_ledger_columns(ledger_line_fields(F.col("line")))["value"]
    assert {r["text"]: r["value"] for r in lines.select("text", value.alias("value")).collect()} == values


def test_utc_time_in_the_hour_that_clocks_repeat(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    instants = [int(datetime(2017, 10, 29, hour, 30, tzinfo=timezone.utc).timestamp()) for hour in range(3)]
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
        rows = spark.createDataFrame([(i,) for i in instants], "s bigint").select(F.date_format(utc_wall_clock(F.timestamp_seconds("s")), "HH:mm").alias("t")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [r["t"] for r in rows] == ["00:30", "01:30", "02:30"]
