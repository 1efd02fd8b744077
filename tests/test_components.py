"""Connected components against a brute-force union-find, and the groupings built on them."""

import datetime as dt
import random

from coinlens.operators.components import connected_components
from coinlens.operators.groups import cospend_wallet_groups, radius_components
from coinlens.operators.ledger import build_ledger

from rows import UTC, frame, leg, tx


def union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(a):
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    for u, v in edges:
        ru, rv = find(u), find(v)
        if ru != rv:
            parent[max(ru, rv)] = min(ru, rv)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_components_match_union_find(spark, tmp_path):
    rnd = random.Random(4)
    nodes = [f"n{i:03d}" for i in range(200)]
    edges = [(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(150)]
    edges += [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(150, 190)]  # a long chain
    ndf = spark.createDataFrame([(n,) for n in nodes], "node string")
    edf = spark.createDataFrame(edges, "u string, v string")
    got = {r["node"]: r["component"] for r in connected_components(ndf, edf, str(tmp_path / "cc")).collect()}
    assert got == union_find(nodes, edges)


def test_cospend_groups(spark):
    t = dt.datetime(2017, 3, 1, tzinfo=UTC)
    rows = [
        tx("h1", 1, t, False, [leg(["a"], 1), leg(["b"], 1)], [leg(["x"], 2)], 0),
        tx("h2", 2, t, False, [leg(["b"], 1), leg(["c"], 1)], [leg(["y"], 2)], 0),
        tx("h3", 3, t, False, [leg(["d"], 1)], [leg(["a"], 1)], 0),
        tx("h4", 4, t, True, [], [leg(["m"], 50)], 0),
    ]
    got = {r["address"]: (r["group_id"], r["group_size"]) for r in cospend_wallet_groups(build_ledger(frame(spark, rows))).collect()}
    assert got == {"a": ("a", 3), "b": ("a", 3), "c": ("a", 3), "d": ("d", 1)}


def test_radius_components(spark):
    pts = spark.createDataFrame(
        [("p", 0.0, 0.0, 1.0), ("q", 6.0, 0.0, 1.0), ("r", 12.0, 0.0, 1.0), ("s", 100.0, 0.0, 1.0), ("t", 100.0, 0.0, 1.0), ("u", 23.0, 0.0, 1.0)],
        "address string, x double, y double, z double",
    )
    got = {r["address"]: (r["component_id"], r["component_size"]) for r in radius_components(pts).collect()}
    assert got == {"p": ("p", 3), "q": ("p", 3), "r": ("p", 3), "s": ("s", 2), "t": ("s", 2), "u": ("u", 1)}


def test_cospend_group_categories(spark):
    from coinlens.operators.groups import cospend_group_categories

    groups = spark.createDataFrame([("a", "a", 3), ("b", "a", 3), ("c", "a", 3), ("d", "d", 1)], "address string, group_id string, group_size bigint")
    known = spark.createDataFrame([("b", "exchange"), ("c", "exchange"), ("c", "service"), ("z", "pool")], "address string, category string")
    got = {(r["group_id"], r["category"]): (r["labelled"], r["group_size"], round(r["share"], 6)) for r in cospend_group_categories(groups, known).collect()}
    assert got == {("a", "exchange"): (2, 3, 0.666667), ("a", "service"): (1, 3, 0.333333)}


def test_cospend_group_profiles(spark):
    from coinlens.operators.groups import cospend_group_profiles

    groups = spark.createDataFrame([("a", "a", 2), ("b", "a", 2)], "address string, group_id string, group_size bigint")
    profiles = spark.createDataFrame([("a", 10, 2, 2), ("b", 5, 9, 2), ("c", 0, 12, 1)], "address string, input_total bigint, output_total bigint, num_legs bigint")
    got = sorted(tuple(r) for r in cospend_group_profiles(groups, profiles).collect())
    assert got == [("a", 2, 15, 11, 4), ("c", 1, 0, 12, 1)]
