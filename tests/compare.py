"""Comparing a Spark result with rows from another engine, order-insensitively."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, float) else round(x, 6)) for x in row)


def rows_of_spark(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def rows_of_duckdb(sql, tables_dir, names):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for n in names:
        con.execute(f"CREATE VIEW {n} AS SELECT * FROM read_parquet('{tables_dir}/{n}.parquet')")
    return sorted((tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()), key=_key)


def assert_same_rows(got, want, rel=1e-9):
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert len(g) == len(w)
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, (float, int)) and not isinstance(b, bool):
                assert math.isclose(a, float(b), rel_tol=rel, abs_tol=1e-9), (g, w)
            else:
                assert a == b, (g, w)
