"""Operators against brute-force Python on small made-up tables."""

from __future__ import annotations

import statistics

from hypothesis import given, settings
from hypothesis import strategies as st

from orderlake.operators.order_stats import medians

groups = st.sampled_from(["a", "b", "c", None])
small_ints = st.integers(0, 6)


@settings(max_examples=12, deadline=None)
@given(rows=st.lists(st.tuples(st.sampled_from(["a", "b"]), st.one_of(st.none(), small_ints)),
                     min_size=1, max_size=40))
def test_medians(spark, rows):
    df = spark.createDataFrame([(g, None if v is None else float(v)) for g, v in rows], "g string, v double")
    mean = {r["g"]: r["m"] for r in medians(df, ["g"], "v", "m").collect()}
    lower = {r["g"]: r["m"] for r in medians(df, ["g"], "v", "m", how="lower").collect()}
    for g in {g for g, _ in rows}:
        vals = sorted(v for gg, v in rows if gg == g and v is not None)
        if not vals:
            assert g not in mean
            continue
        assert mean[g] == statistics.median(vals)
        assert lower[g] == vals[(len(vals) - 1) // 2]


def test_components_of_a_long_chain(spark):
    # Made-up orders linking p00-p01, p01-p02, ... p39-p40, plus a separate pair.
    edges = [(f"o{i}", f"p{i:02d}") for i in range(40)] + [(f"o{i}", f"p{i + 1:02d}") for i in range(40)]
    edges += [("x", "q1"), ("x", "q2")]
    from orderlake.operators.graph import bipartite_components
    got = {r["product_id"]: r["component"] for r in bipartite_components(
        spark.createDataFrame(edges, "order_id string, product_id string"), "order_id", "product_id").collect()}
    assert got == {**{f"p{i:02d}": "p00" for i in range(41)}, "q1": "q1", "q2": "q1"}


def test_numbering_splits_a_hot_timestamp(spark):
    # Made-up rows: a third share one purchase time, ids all distinct.
    import datetime as dt

    from pyspark.sql import functions as F

    from orderlake.operators.sequence import number_rows
    hot = dt.datetime(2021, 11, 26, 10, 0, 0)
    rows = [(hot if i % 3 == 0 else dt.datetime(2021, 1, 1) + dt.timedelta(minutes=i), f"o{i:05d}")
            for i in range(3000)]
    df = spark.createDataFrame(rows, "ts timestamp_ntz, order_id string")
    old = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        numbered = number_rows(df, ["ts", "order_id"])
        sizes = [r["n"] for r in numbered.groupBy(F.spark_partition_id().alias("p"))
                 .agg(F.count(F.lit(1)).alias("n")).collect()]
        seqs = sorted(r["seq"] for r in numbered.select("seq").collect())
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", old)
    assert seqs == list(range(3000))
    assert len(sizes) > 1 and max(sizes) < 1000
