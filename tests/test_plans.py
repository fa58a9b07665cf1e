"""Physical plans: pruned scans, pushed filters, no Python on the hot path."""

from __future__ import annotations

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderlake.operators.dedup import distinct_rows
from orderlake.plans import feed, star


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_fact_scans_only_needed_columns(spark, root):
    plan = _plan(star.ft_orders(spark, root))
    assert "ReadSchema: struct<order_id:string,customer_id:string,order_status:string," \
           "order_purchase_timestamp:string>" in plan
    assert "ReadSchema: struct<order_id:string,product_id:string,price:double>" in plan
    assert "PushedFilters: [IsNotNull(order_id)]" in plan


@pytest.mark.parametrize("query", [star.ft_orders, feed.feed_sequence,
                                   ])
def test_no_python_evaluation(spark, root, query):
    plan = _plan(query(spark, root))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_numbering_broadcasts_only_the_offsets(spark, root):
    plan = _plan(feed.feed_sequence(spark, root))
    assert plan.count("BroadcastExchange") >= 1
    # The numbered rows come from the checkpoint; no window runs over them.
    assert "Window [row_number()" not in plan


@settings(max_examples=15, deadline=None)
@given(rows=st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 3)),
                               st.one_of(st.none(), st.sampled_from(["a", "b"]))), max_size=30))
def test_distinct_rows_is_idempotent_and_exact(spark, rows):
    df = spark.createDataFrame(rows, "x int, y string")
    once = distinct_rows(df)
    twice = distinct_rows(once)
    got = [tuple(r) for r in once.collect()]
    assert len(got) == len(set(got)) and set(got) == set(rows)
    assert sorted(map(repr, (tuple(r) for r in twice.collect()))) == sorted(map(repr, got))
