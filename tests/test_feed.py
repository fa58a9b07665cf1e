"""The chronological feed: numbering, pages, batches, manifest and JSON records."""

from __future__ import annotations

import json
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderlake.operators.sequence import number_rows
from orderlake.plans import feed
from tests.compare import assert_same, duck

SQL_CASES = {
    "feed_order_lines": (feed.feed_order_lines, feed.FEED_ORDER_LINES_SQL),
    "feed_first_rows": (feed.feed_first_rows, feed.FEED_FIRST_ROWS_SQL),
    "feed_sequence": (feed.feed_sequence, feed.FEED_SEQUENCE_SQL),
    "feed_page": (feed.feed_page, feed.FEED_PAGE_SQL),
    "feed_batches": (feed.feed_batches, feed.FEED_BATCHES_SQL),
    "feed_manifest": (feed.feed_manifest, feed.FEED_MANIFEST_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL_CASES))
def test_feed_matches_sql(spark, data_dir, folder, name):
    query, sql = SQL_CASES[name]
    root = os.path.join(data_dir, folder)
    assert_same(query(spark, root), root, sql)


def test_json_records_parse_back(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    got = {r["seq"]: json.loads(r["record"]) for r in feed.feed_json_records(spark, root).collect()}
    con = duck(root)
    rel = con.sql(feed.FEED_NUMBERED_SQL)
    cols = rel.columns
    rows = rel.fetchall()
    assert len(got) == len(rows)
    nulls = 0
    for row in rows:
        want = dict(zip(cols, row))
        rec = got[want.pop("seq")]
        assert list(rec) == list(want)
        for k, v in want.items():
            if v is None:
                nulls += 1
                assert rec[k] is None
            elif k == "order_purchase_timestamp":
                assert rec[k] == v.strftime("%Y-%m-%d %H:%M:%S")
            elif isinstance(v, float):
                assert abs(rec[k] - v) < 1e-9
            else:
                assert rec[k] == v
    assert nulls > 0


def test_pages_concatenate(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    whole = feed.feed_sequence(spark, root).cache()
    n = whole.count()
    seen = []
    for offset in range(0, n + 250, 250):
        seen += [r["seq"] for r in feed.page(whole, offset, 250).collect()]
    assert sorted(seen) == list(range(n))
    assert feed.page(whole, n, 250).count() == 0


@pytest.mark.parametrize("from_count", [False, True])
@pytest.mark.parametrize("n, batches", [(0, 0), (1, 1), (100, 1), (101, 2), (250, 3)])
def test_batch_counts(spark, n, batches, from_count):
    df = spark.range(n).withColumnRenamed("id", "seq")
    manifest = (feed.manifest_for_rows(spark, n, 100) if from_count
                else feed.batch_manifest(feed.assign_batches(df, 100), 100))
    manifest = manifest.orderBy("batch_id").collect()
    assert len(manifest) == batches
    if n:
        assert manifest[-1]["n_rows"] == n - 100 * (batches - 1)
        assert all(r["total_rows"] == n for r in manifest)
        assert [r["next_offset"] for r in manifest] == [100 * (i + 1) for i in range(batches)]


def test_page_bounds(spark):
    df = spark.range(250).withColumnRenamed("id", "seq")
    assert feed.page(df, 200, 100).count() == 50
    assert feed.page(df, 300, 100).count() == 0
    with pytest.raises(ValueError):
        feed.page(df, 0, 0)
    with pytest.raises(ValueError):
        feed.page(df, -1, 10)
    with pytest.raises(ValueError):
        feed.assign_batches(df, 0)


@settings(max_examples=15, deadline=None)
@given(values=st.lists(st.one_of(st.none(), st.integers(-5, 5)), max_size=60),
       parts=st.integers(1, 7))
def test_numbering_is_gap_free_under_any_partitioning(spark, values, parts):
    df = spark.createDataFrame([(v, i) for i, v in enumerate(values)], "v int, i int").repartition(parts)
    got = [(r["seq"], r["v"], r["i"]) for r in number_rows(df, ["v", "i"]).collect()]
    assert sorted(s for s, _, _ in got) == list(range(len(values)))
    ordered = sorted(((v is None, v if v is not None else 0, i) for i, v in enumerate(values)))
    assert [(v, i) for _, v, i in sorted(got)] == [(None if nn else v, i) for nn, v, i in ordered]


def test_stored_feed_page_pushes_the_range_filter(spark, data_dir, workdir):
    root = os.path.join(data_dir, "sf0.001")
    path = os.path.join(workdir, "feed")
    stored = feed.order_feed_build(spark, root, path)
    n = stored.count()
    got = feed.read_page(spark, path, 200, 100)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "GreaterThanOrEqual(seq,200)" in plan and "LessThan(seq,300)" in plan
    assert sorted(r["seq"] for r in got.collect()) == list(range(200, min(300, n)))
    assert list(stored.columns[-2:]) == ["seq", "batch_id"]


def test_export_lines_hold_batches_in_feed_order(spark, data_dir, workdir):
    root = os.path.join(data_dir, "odd")
    path = os.path.join(workdir, "json")
    summary = {r["batch_id"]: r for r in feed.order_feed_export(spark, root, path).collect()}
    numbered = duck(root).sql(feed.FEED_NUMBERED_SQL)
    cols, rows = numbered.columns, numbered.fetchall()
    by_seq = {row[cols.index("seq")]: dict(zip(cols, row)) for row in rows}
    lines = []
    for name in sorted(os.listdir(path)):
        if name.endswith(".json"):
            with open(os.path.join(path, name)) as f:
                lines += [json.loads(x) for x in f if x.strip()]
    assert len(lines) == len(summary) == (len(rows) + 99) // 100
    for line in lines:
        b = line["batch_id"]
        assert summary[b]["n_records"] == len(line["orders"])
        for i, rec in enumerate(line["orders"]):
            want = by_seq[100 * b + i]
            assert len(rec) == 14 and rec["order_id"] == want["order_id"]
            assert rec["order_item_id"] == want["order_item_id"]
            assert (rec["price"] is None) == (want["price"] is None)


def test_pages_are_slices_of_the_feed(spark, sf_small):
    whole = sorted(feed.feed_sequence(spark, sf_small).collect(), key=lambda r: r["seq"])
    for offset in (0, len(whole) // 2, len(whole) - 30, len(whole)):
        got = sorted(feed.feed_page(spark, sf_small, offset, 70).collect(), key=lambda r: r["seq"])
        assert got == whole[offset:offset + 70]
