"""Order-insensitive comparison of Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb


def duckdb_rows(sql: str, data_dir: str, tables=("chain_tx", "ledger_lines", "wallet_lists")) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, Decimal):
        return _norm(float(v), digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return v.astimezone(dt.timezone.utc).isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple((k, _norm(x, digits)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return _norm(v.asDict(), digits)
    return v


def normalised(rows, digits: int = 6) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=repr)


def spark_rows(df, cols: list[str]) -> list[tuple]:
    return [tuple(r[c] for c in cols) for r in df.select(*cols).collect()]


def assert_same(spark_df, sql: str, data_dir: str, digits: int = 6, rel: float = 1e-9) -> None:
    cols, expected = duckdb_rows(sql, data_dir)
    assert sorted(spark_df.columns) == sorted(cols), (spark_df.columns, cols)
    got = spark_rows(spark_df, cols)
    assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"
    a, b = normalised(got, digits), normalised(expected, digits)
    if a == b:
        return
    # Fall back to a tolerant comparison for floats rounded on different sides of a digit.
    mismatches = [(x, y) for x, y in zip(a, b) if not _close(x, y, rel)]
    assert not mismatches, f"{len(mismatches)} rows differ, first: {mismatches[:3]}"


def _close(x, y, rel) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=rel, abs_tol=1e-6)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(p, q, rel) for p, q in zip(x, y))
    return x == y
