"""Compare a Spark result with a DuckDB statement over the same raw tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

RAW = ("shop_orders", "order_items", "customers", "products", "geolocation", "category_names")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in RAW:
        path = os.path.join(root, f"{name}.parquet")
        if not os.path.exists(path):
            continue
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(df) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in df.collect())


def sql_rows(root: str, sql: str, columns) -> Counter:
    con = duck(root)
    rel = con.sql(sql)
    names = rel.columns
    assert list(names) == list(columns), f"column mismatch {names} vs {columns}"
    return Counter(tuple(_norm(v) for v in row) for row in rel.fetchall())


def _sort_key(row):
    return tuple((0, "") if v is None else
                 (1, round(v, 3)) if isinstance(v, float) else (2, str(v)) for v in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-5)
    return a == b


def assert_same(df, root: str, sql: str) -> None:
    got = rows_of(df)
    want = sql_rows(root, sql, df.columns)
    if got == want:
        return
    # Float sums may differ in the last digits: pair rows in order and compare with tolerance.
    g = sorted(got.elements(), key=_sort_key)
    w = sorted(want.elements(), key=_sort_key)
    bad = [(a, b) for a, b in zip(g, w) if len(a) != len(b) or not all(map(_close, a, b))]
    missing, extra = want - got, got - want
    assert len(g) == len(w) and not bad, (
        f"{len(g)} vs {len(w)} rows; {sum(missing.values())} missing e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra e.g. {list(extra)[:3]}")
