"""Small nested transactions built for the tests (made-up addresses and hashes)."""

import datetime as dt

from coinlens.schemas import TRANSACTIONS

UTC = dt.timezone.utc


def leg(addresses, value):
    return {"addresses": addresses, "value": value}


def tx(h, block, ts, coinbase, inputs, outputs, fee, counts=None, values=None):
    ic, oc = counts or (len(inputs), len(outputs))
    iv, ov = values or (sum(l["value"] or 0 for l in inputs), sum(l["value"] or 0 for l in outputs))
    return (h, block, ts, ic, oc, iv, ov, fee, coinbase, inputs, outputs)


# The four transactions of the fixture: a coinbase, a plain payment, a month-boundary
# transaction with a multisig output and an empty output, and a null-flag December one.
FOUR = [
    tx("t0", 1, dt.datetime(2017, 1, 1, 0, 0, 0, tzinfo=UTC), True, [], [leg(["miner"], 50)], 0),
    tx("t1", 2, dt.datetime(2017, 1, 15, 12, 0, 0, tzinfo=UTC), False, [leg(["a"], 10), leg(["b"], 5)], [leg(["c"], 12), leg(["a"], 2)], 1),
    tx("t2", 3, dt.datetime(2017, 2, 1, 0, 0, 0, tzinfo=UTC), False, [leg(["c"], 12)], [leg(["m2", "m1"], 11), leg([], 0)], 1),
    tx("t3", 4, dt.datetime(2017, 12, 31, 23, 59, 59, tzinfo=UTC), None, [leg(["m1", "m2"], 11)], [leg(["b"], 9)], 2),
]


def frame(spark, rows):
    return spark.createDataFrame(rows, TRANSACTIONS)
