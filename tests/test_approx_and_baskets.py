"""Approximate reports against exact answers; graph and pair reports against brute force."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict

import pytest

from orderlake.plans import approx
from tests.compare import duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_quantiles_within_rank_error(spark, root):
    got = approx.order_value_quantiles_approx(spark, root).collect()
    con = duck(root)
    rows = con.sql("""
        WITH v AS (SELECT order_id, coalesce(sum(price), 0) AS value
                   FROM (SELECT DISTINCT * FROM order_items) GROUP BY order_id),
        o AS (SELECT DISTINCT order_id,
                 CAST(date_trunc('month', strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S')) AS DATE) AS m
              FROM shop_orders WHERE order_purchase_timestamp IS NOT NULL)
        SELECT m, value FROM o JOIN v USING (order_id)""").fetchall()
    by_month = defaultdict(list)
    for m, v in rows:
        by_month[m].append(v)
    assert len(got) == 3 * len(by_month)
    for r in got:
        values = sorted(by_month[r["month"]])
        n = len(values)
        assert r["n_orders"] == n
        below = sum(1 for v in values if v < r["value"])
        at_most = sum(1 for v in values if v <= r["value"])
        # Some rank of the returned value lies within q*n +- 0.01*n.
        assert below <= r["q"] * n + 0.01 * n + 1 and at_most >= r["q"] * n - 0.01 * n - 1


def test_distinct_buyers_within_five_percent(spark, root):
    got = {r["month"]: r for r in approx.distinct_buyers_approx(spark, root).collect()}
    exact = duck(root).sql("""
        WITH p AS (SELECT customer_id, min(customer_unique_id) AS person FROM customers GROUP BY 1)
        SELECT CAST(date_trunc('month', strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S')) AS DATE),
               count(DISTINCT order_id), count(DISTINCT person)
        FROM shop_orders JOIN p USING (customer_id) WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1
        """).fetchall()
    assert len(got) == len(exact)
    for month, n_orders, n_persons in exact:
        assert got[month]["n_orders"] == n_orders
        assert abs(got[month]["approx_buyers"] - n_persons) <= 0.05 * n_persons


def test_top_products_bounds(spark, root):
    got = {r["product_id"]: r["est_lines"] for r in approx.top_products_approx(spark, root).collect()}
    counts = dict(duck(root).sql("SELECT product_id, count(*) FROM order_items GROUP BY 1").fetchall())
    n = sum(counts.values())
    for pid, c in counts.items():
        if c > 0.01 * n:
            assert pid in got
        if c <= 0.009 * n:
            assert pid not in got
    for pid, est in got.items():
        assert counts[pid] - 0.001 * n <= est <= counts[pid]


def test_frequent_items_small_capacity(spark):
    # Made-up ids: one hot value among many singletons, so the summary must evict.
    rows = [("hot",)] * 300 + [(f"x{i}",) for i in range(700)]
    df = spark.createDataFrame(rows, "v string").repartition(4)
    from orderlake.operators.sketches import frequent_items
    got = {r["item"]: (r["est"], r["total"]) for r in frequent_items(df, "v", 9).collect()}
    est, total = got["hot"]
    assert total == 1000
    assert 300 - 1000 / 10 <= est <= 300


def test_sample_reproducible_and_proportional(spark, root):
    a = approx.stratified_order_sample(spark, root, rate=0.1, seed=3)
    b = approx.stratified_order_sample(spark, root, rate=0.1, seed=3)
    ids_a = sorted(r["order_id"] for r in a.collect())
    assert ids_a == sorted(r["order_id"] for r in b.repartition(5).collect())
    assert len(ids_a) == len(set(ids_a))
    kept = Counter(r["order_status"] for r in a.collect())
    total = dict(duck(root).sql(
        "SELECT order_status, count(DISTINCT order_id) FROM shop_orders GROUP BY 1").fetchall())
    for status, n in total.items():
        mean = 0.1 * n
        assert abs(kept.get(status, 0) - mean) <= 3 * math.sqrt(mean * 0.9) + 1
