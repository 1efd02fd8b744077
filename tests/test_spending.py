"""Balances, change, traces, chains and ages of coins against plain-Python versions.

Each is compared on the smallest sample table and on made-up transactions that hold the
cases the sample may lack: shared block times, a loop, a shortcut, outputs spent twice.
"""

import datetime as dt
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from coinlens.operators import payments, spending, tracing
from coinlens.plans.extract import extract_node_export
from coinlens.schemas import LINKED_TRANSACTIONS
from test_components import union_find

UTC = dt.timezone.utc


def _tx(name, day, inputs, outputs, coinbase=False):
    legs = [{"addresses": list(a), "value": v} for a, v in outputs]
    return {"hash": name, "block_timestamp": dt.datetime(2018, 1, 1, tzinfo=UTC) + dt.timedelta(days=day), "is_coinbase": coinbase, "inputs": [{"spent_hash": h, "spent_index": i} for h, i in inputs], "outputs": legs}


MADE_UP = [
    _tx("mint", 0, [], [("m", 50), ("", 0)], True),
    _tx("t1", 1, [("mint", 0)], [("a", 30), ("b", 20)], None),
    _tx("t1", 1, [("mint", 0)], [("a", 30), ("b", 20)], None),
    _tx("t2", 1, [("t1", 0)], [("b", 5), ("c", 25)]),  # b is new in neither t1 nor t2: same time
    _tx("t3", 40, [("t1", 1), ("t2", 0)], [("d", 7), ("d", 8), ("k", 9)]),  # two outputs to one new address
    _tx("t4", 41, [("t2", 1)], [("k", 1), ("e", 23)]),
    _tx("t5", 42, [("t4", 1)], [("k", 2), ("f", None)]),
    _tx("t6", 42, [("t4", 1)], [("k", 3), ("g", 19)]),  # spends the same output as t5
    _tx("t7", 130, [("t6", 1)], [("k", 4), ("h", 12), ("", 3)]),
    _tx("t8", 131, [("t3", 2), ("gone", 4)], [("zz", 1), ("k", 2)]),  # pays an address it spends from
    _tx("t9", 132, [("gone", 0)], [("k", 2), ("yx", 9)]),
    _tx("u1", 133, [("u2", 1)], [("k", 1), ("l1", 1)]),  # u1 and u2 spend each other's change
    _tx("u2", 133, [("u1", 1)], [("k", 1), ("l2", 1)]),
    _tx("v1", 134, [("t7", 1), ("t9", 1), ("t4", 9)], [("a", 21)]),
]
KNOWN = [("m", "pool"), ("k", "exchange"), ("k", "service"), ("e", "service")]


class Plain:
    """The reports by loops over transactions."""

    def __init__(self, rows):
        self.tx = {r["hash"]: r for r in rows}
        self.out = {(h, i): ("+".join(sorted(o["addresses"])) or None, o["value"]) for h, r in self.tx.items() for i, o in enumerate(r["outputs"])}
        self.spends = [(h, (i["spent_hash"], i["spent_index"])) for h, r in self.tx.items() for i in r["inputs"] if (i["spent_hash"], i["spent_index"]) in self.out]
        self.spenders = defaultdict(set)
        for h, coin in self.spends:
            self.spenders[coin].add(h)
        payers = defaultdict(set)
        for h, coin in self.spends:
            payers[h] |= {self.out[coin][0]} - {None}
        self.payers = payers
        edges = [(min(p), a) for p in payers.values() if p for a in p]
        self.wallet = union_find({a for a, _ in self.out.values() if a}, edges)

    def time(self, h):
        return self.tx[h]["block_timestamp"]

    def month(self, h):
        return f"{self.time(h):%Y_%m}"

    def balances(self):
        moves = defaultdict(lambda: [0, 0])
        for coin, (address, value) in self.out.items():
            if address:
                moves[self.wallet[address], self.month(coin[0])][0] += value or 0
                if self.spenders[coin]:
                    first = min(self.spenders[coin], key=self.time)
                    moves[self.wallet[address], self.month(first)][1] += value or 0
        rows, total = set(), Counter()
        for (wallet, period), (received, spent) in sorted(moves.items()):
            total[wallet] += received - spent
            rows.add((wallet, period, received, spent, total[wallet]))
        return rows

    def change(self):
        paid = defaultdict(set)
        for (h, _), (address, _) in self.out.items():
            paid[address].add(h)
        found = {}
        for h, r in self.tx.items():
            own = [(i, *self.out[h, i]) for i in range(len(r["outputs"]))]
            new = [o for o in own if o[1] and all(self.time(x) > self.time(h) for x in paid[o[1]] - {h})]
            if r["is_coinbase"] is not True and r["inputs"] and sum(o[1] is not None for o in own) > 1 and len(new) == 1 and not {o[1] for o in own} & self.payers[h]:
                found[h] = new[0]
        return found

    def trace(self, known):
        marks = defaultdict(set)
        for address, category in known:
            marks[address].add(category)
        rows = set()
        for category in {c for _, c in known}:
            hops, turn = {}, {h for coin, hs in self.spenders.items() if category in marks[self.out[coin][0]] for h in hs}
            while turn:
                hops |= dict.fromkeys(turn, max(hops.values(), default=0) + 1)
                turn = {s for h in turn for i in range(len(self.tx[h]["outputs"])) if not marks[self.out[h, i][0]] for s in self.spenders[h, i]} - hops.keys()
            rows |= {(category, h, i, *self.out[h, i], n, bool(marks[self.out[h, i][0]]) or not self.spenders[h, i]) for h, n in hops.items() for i in range(len(self.tx[h]["outputs"]))}
        return rows

    def chains(self):
        change = self.change()
        links = {h for h in change if len(self.tx[h]["inputs"]) == 1}
        after = {h: min((s for s in self.spenders[h, change[h][0]] if s in links), key=lambda s: (self.time(s), s), default=None) for h in links}
        rows = set()
        for first in links - set(after.values()):
            run = [first]
            while after[run[-1]]:
                run.append(after[run[-1]])
            if len(run) > 1:
                start = self.tx[first]["inputs"][0]
                paid = sum(self.out[h, i][1] or 0 for h in run for i in range(len(self.tx[h]["outputs"])) if i != change[h][0])
                rows.add((first, run[-1], len(run), self.out.get((start["spent_hash"], start["spent_index"]), (None, None))[1], paid, change[run[-1]][2]))
        return rows

    def ranks(self, known):
        names = sorted(set(self.wallet.values()))
        at = {w: i for i, w in enumerate(names)}
        paid = np.zeros((len(names), len(names)))
        for (h, _), (address, value) in self.out.items():
            if self.payers[h] and address and (value or 0) > 0:
                paid[at[self.wallet[min(self.payers[h])]], at[self.wallet[address]]] += value
        np.fill_diagonal(paid, 0)
        sums = paid.sum(1, keepdims=True)
        onward = np.where(sums > 0, paid / np.maximum(sums, 1), 1 / len(names))
        ranks = np.linalg.solve(np.eye(len(names)) - 0.85 * onward.T, np.full(len(names), 0.15 / len(names)))
        marks = defaultdict(set)
        for address, category in known:
            marks[self.wallet.get(address)].add(category)
        return {w: (paid[:, i].sum(), sums[i, 0], pytest.approx(ranks[i], rel=1e-8), sorted(marks[w])) for w, i in at.items()}

    def ages(self):
        def number(period):
            return int(period[:4]) * 12 + int(period[5:]) - 1

        months = [number(self.month(h)) for h in self.tx]
        cells = defaultdict(lambda: [0, 0])
        for coin, (_, value) in self.out.items():
            gone = min((number(self.month(h)) for h in self.spenders[coin]), default=max(months) + 1)
            for month in range(number(self.month(coin[0])), min(gone, max(months) + 1)):
                cells[month, number(self.month(coin[0]))][0] += 1
                cells[month, number(self.month(coin[0]))][1] += value or 0
        return {(f"{m // 12}_{m % 12 + 1:02}", f"{c // 12}_{c % 12 + 1:02}", m - c, *v) for (m, c), v in cells.items()}


@pytest.fixture(scope="module", params=["made up", "sample"])
def case(request, spark, sf0001):
    rows = MADE_UP if request.param == "made up" else pq.read_table(f"{sf0001}/linked_tx.parquet").to_pylist()
    df = spark.createDataFrame([tuple(r[c] for c in LINKED_TRANSACTIONS.names) for r in rows], LINKED_TRANSACTIONS)
    coins = spending.link_spends(df)
    known = KNOWN if rows is MADE_UP else [(a, c) for i, (a, _) in enumerate(sorted(Counter(o["addresses"][0] for r in rows for o in r["outputs"] if o["addresses"]).items())) for c in "xyz"[i % 40 :][:2]]
    return Plain(rows), df, coins, spark.createDataFrame(known, "address string, category string"), known


def rows_of(df):
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_wallets_and_balances(case):
    plain, _, coins, *_ = case
    wallets = spending.coin_wallets(coins)
    assert dict(map(tuple, wallets.collect())) == plain.wallet
    found = rows_of(spending.wallet_balances_by_month(coins, wallets))
    assert found == plain.balances()
    last = {wallet: balance for wallet, _, _, _, balance in sorted(found)}
    assert sum(last.values()) == sum(v or 0 for coin, (a, v) in plain.out.items() if a and not plain.spenders[coin])


def test_change_and_its_payers(case):
    plain, _, coins, *_ = case
    found = rows_of(spending.change_with_payers(coins, spending.coin_wallets(coins)))
    assert found == {(h, *o, plain.wallet[min(plain.payers[h])] if plain.payers[h] else None) for h, o in plain.change().items()}


def test_payment_ranks_solve_their_equations(case):
    plain, _, coins, frame, known = case
    found = payments.wallet_payment_rank(coins, spending.coin_wallets(coins), frame).collect()
    assert {w: rest for w, *rest in found} == {w: list(rest) for w, rest in plain.ranks(known).items()}
    assert sum(r["rank"] for r in found) == pytest.approx(1) and len(found) == len({r["wallet_id"] for r in found})


def test_traces_match_a_search_by_hand(case):
    plain, _, coins, frame, known = case
    assert rows_of(tracing.trace_known_funds(coins, frame)) == plain.trace(known)


def test_peeling_chains(case):
    plain, _, coins, *_ = case
    found = rows_of(tracing.peeling_chains(coins))
    assert found == plain.chains()
    if "t4" in plain.tx:
        assert found == {("t1", "t5", 4, 50, 28, None), ("t6", "t7", 2, 23, 10, 12)}


def test_ages_of_unspent_value(case):
    plain, _, coins, *_ = case
    assert rows_of(spending.unspent_value_by_age(coins)) == plain.ages()


def test_node_export_has_addresses_behind_its_inputs(case, spark, tmp_path):
    plain, df, *_ = case
    found = {r["hash"]: r for r in extract_node_export(spark, df, str(tmp_path)).collect()}
    assert found.keys() == {h for h, r in plain.tx.items() if r["is_coinbase"] is not True}
    legs = 0
    for h, r in found.items():
        named = [plain.tx.get(i["spent_hash"], {"outputs": []})["outputs"][i["spent_index"] :][:1] for i in plain.tx[h]["inputs"]]
        want = [(o[0]["addresses"], o[0]["value"]) if o else ([], None) for o in named]
        assert [tuple(leg) for leg in r["inputs"]] == want
        values = [[v for _, v in want], [o["value"] for o in plain.tx[h]["outputs"]]]
        totals = [None if None in v else sum(v) for v in values]
        assert (r["input_count"], r["output_count"], r["input_value"], r["output_value"], r["period"]) == (*map(len, values), *totals, plain.month(h))
        assert r["fee"] == (0 if not want else None if None in totals else totals[0] - totals[1])
        legs += len(want) + len(values[1])
    assert spark.read.parquet(f"{tmp_path}/ledger").count() == legs
    assert spark.read.parquet(f"{tmp_path}/summary").count() == len(found)
