"""Agreement and stability of clusters, and payments between categories, on rows built by hand."""

import datetime as dt
import itertools
import math
import random
from coinlens.operators.clusters import category_payments
from coinlens.operators.ledger import build_ledger
from coinlens.plans.clustering import tune_mean_shift

from rows import UTC, frame, leg, tx


def counted(clusters, category):
    """Pair counts and adjusted agreement by going through all pairs."""
    pairs = list(itertools.combinations(sorted(a for a in clusters if a in category), 2))
    same_cluster = sum(clusters[a] == clusters[b] for a, b in pairs)
    same_category = sum(category[a] == category[b] for a, b in pairs)
    both = sum(clusters[a] == clusters[b] and category[a] == category[b] for a, b in pairs)
    chance = same_cluster * same_category / len(pairs) if pairs else 0
    span = (same_cluster + same_category) / 2 - chance
    return same_cluster, same_category, both, (both - chance) / span if pairs and span else None


def test_tuning_reports_every_radius(spark, tmp_path):
    # Two groups of profiles: apart at a small radius, one cluster at a large one.
    rows = [(f"a{i}", 100 + i % 2, 0, 1) for i in range(6)] + [(f"b{i}", 220 + i % 2, 0, 1) for i in range(4)]
    profiles = spark.createDataFrame(rows, "address string, input_total bigint, output_total bigint, num_legs bigint")
    known = spark.createDataFrame([(r[0], r[0][0]) for r in rows], "address string, category string")
    found = {r["radius"]: r for r in tune_mean_shift(spark, profiles, known, str(tmp_path), (0.5, 1.0, 0.25)).collect()}
    assert {r: (x["clusters"], x["largest"], x["same_category"], x["is_best"]) for r, x in found.items()} == {0.25: (2, 6, 21, True), 0.5: (2, 6, 21, False), 1.0: (1, 10, 21, False)}
    assert found[0.25]["agreement"] == 1.0 and found[1.0]["agreement"] == 0.0


def test_payments_between_categories(spark):
    t = dt.datetime(2017, 3, 1, tzinfo=UTC)
    rows = [
        tx("h1", 1, t, False, [leg(["ex"], 9), leg(["new"], 1)], [leg(["ex"], 4), leg(["both"], 5), leg(["who"], None)], 1),
        tx("h2", 2, t, False, [leg(["who"], 3)], [leg(["ex"], 2), leg([], 0)], 1),
        tx("h3", 3, t, None, [leg([], 3)], [leg(["both"], 3)], 0),
        tx("h4", 4, t, True, [], [leg(["ex"], 50)], 0),
    ]
    known = spark.createDataFrame([("ex", "exchange"), ("both", "pool"), ("both", "service")], "address string, category string")
    found = {tuple(r)[1:3]: tuple(r)[3:] for r in category_payments(build_ledger(frame(spark, rows)), known).collect()}
    assert found == {
        ("exchange", "pool"): (1, 5),
        ("exchange", "service"): (1, 5),
        ("exchange", "unknown"): (1, 0),
        ("unknown", "exchange"): (1, 2),
        ("unknown", "pool"): (1, 3),
        ("unknown", "service"): (1, 3),
    }


def test_payments_of_rows_without_hash_or_direction(spark):
    rows = [
        (None, "input", "ex", 5), (None, "output", "ex", 2), (None, "output", "who", 1),
        ("h", "input", "ex", None), ("h", "input", "ex", 4), ("h", None, "both", 3), ("h", None, "ex", 7),
        ("h", "output", "both", 6), ("h", "output", "both", 6), ("h", "output", "ex", 1), ("h", "output", None, 8),
    ]
    ledger = spark.createDataFrame([(*r, "2017_03") for r in rows], "hash string, direction string, address string, value bigint, period string")
    known = spark.createDataFrame([("ex", "exchange"), ("both", "pool"), ("both", "pool"), (None, "service")], "address string, category string")
    found = {tuple(r)[1:3]: tuple(r)[3:] for r in category_payments(ledger, known).collect()}
    assert found == {("unknown", "exchange"): (1, 2), ("unknown", "unknown"): (1, 1), ("exchange", "pool"): (2, 12)}


def test_payments_read_the_ledger_once(spark, tmp_path):
    t = dt.datetime(2017, 3, 1, tzinfo=UTC)
    frame(spark, [tx("h1", 1, t, False, [leg(["a"], 9)], [leg(["b"], 9)], 0)]).write.parquet(str(tmp_path / "tx"))
    known = spark.createDataFrame([("a", "exchange")], "address string, category string")
    payments = category_payments(build_ledger(spark.read.parquet(str(tmp_path / "tx"))), known)
    assert payments._jdf.queryExecution().executedPlan().toString().count("FileScan parquet") == 1
