"""Known-wallet list files with the dirt real downloads carry (all addresses made up)."""

from coinlens.operators.clusters import compare_clusters, label_wallets, multi_category_wallets
from coinlens.sources.known_wallets import combine_known_wallets, read_known_wallets

LINES = [
    ("exchanges.txt", "#Wallet list export"),
    ("exchanges.txt", "date,address,received,sent,balance,txid"),
    ("exchanges.txt", "2017-05-01 07:57:35,1Aaa,,0.3,17.1,ff"),
    ("exchanges.txt", "2017-05-02 07:57:35,  1Bbb  ,0.1,,8.5,ee\r"),
    ("exchanges.txt", ""),
    ("exchanges.txt", "2017-05-03"),
    ("exchanges.txt", "#Wallet list export"),
    ("exchanges.txt", "date,address,received,sent,balance,txid"),
    ("exchanges.txt", "2017-05-01 07:57:35,1Aaa,,0.3,17.1,ff"),
    ("exchanges.txt", "2017-05-01 07:57:35,1aaa,,0.3,17.1,ff"),
    ("gambling.txt", "2017-06-01 00:00:00,1Bbb,1,,1,aa"),
    ("pool.txt", "   "),
    ("pool.txt", "2017-06-01 00:00:00,3Ppp,1,,1,aa"),
    ("other.txt", "2017-06-01 00:00:00,3Zzz,1,,1,aa"),
]


def test_reading_one_list_keeps_repeats(spark):
    df = spark.createDataFrame(LINES, "list_file string, line string")
    got = sorted(r["address"] for r in read_known_wallets(df, "exchanges.txt", "exchange").collect())
    assert got == ["1Aaa", "1Aaa", "1Bbb", "1aaa"]


def test_combined_lists(spark):
    df = spark.createDataFrame(LINES, "list_file string, line string")
    known = combine_known_wallets(df)
    got = sorted((r["address"], r["category"]) for r in known.collect())
    assert got == [("1Aaa", "exchange"), ("1Bbb", "exchange"), ("1Bbb", "gambling"), ("1aaa", "exchange"), ("3Ppp", "pool")]
    again = combine_known_wallets(df.unionByName(df))
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in known.collect())
    multi = {r["address"]: r["categories"] for r in multi_category_wallets(known).collect()}
    assert multi == {"1Bbb": ["exchange", "gambling"]}


def test_compare_clusters_example(spark):
    assignments = spark.createDataFrame([("p", "p"), ("q", "p"), ("r", "p"), ("s", "s")], "address string, cluster_id string")
    known = spark.createDataFrame([("p", "exchange"), ("q", "exchange"), ("r", "gambling"), ("zz", "pool")], "address string, category string")
    labelled = label_wallets(assignments, known)
    assert labelled.count() == 4
    got = {(r["cluster_id"], r["category"]): (r["n"], round(r["share"], 6), r["is_majority"]) for r in compare_clusters(labelled).collect()}
    assert got == {("p", "exchange"): (2, 0.666667, True), ("p", "gambling"): (1, 0.333333, False)}


def test_majority_tie_goes_to_first_category(spark):
    assignments = spark.createDataFrame([("p", "p"), ("q", "p")], "address string, cluster_id string")
    known = spark.createDataFrame([("p", "pool"), ("q", "exchange")], "address string, category string")
    got = {r["category"]: r["is_majority"] for r in compare_clusters(label_wallets(assignments, known)).collect()}
    assert got == {"exchange": True, "pool": False}
