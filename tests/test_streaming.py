"""Streaming jobs: restart on the same checkpoint neither loses nor repeats rows."""

from __future__ import annotations

import datetime as dt
import os
import random

from orderlake.streaming import jobs

LINE_SCHEMA = ("order_id string, order_item_id int, product_id string, seller_id string, "
               "shipping_limit_date string, price double, freight_value double")


def _publish(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def test_feed_delivery_resumes(spark, workdir):
    src, sink, ckpt = (os.path.join(workdir, x) for x in ("src", "sink", "ckpt"))
    schema = "seq long, batch_id long, v string"
    _publish(spark, [(i, i // 2, f"r{i}") for i in range(5)], schema, src)
    jobs.consume_feed(spark, src, sink, ckpt)
    assert spark.read.parquet(sink).count() == 5
    jobs.consume_feed(spark, src, sink, ckpt)
    assert spark.read.parquet(sink).count() == 5
    _publish(spark, [(i, i // 2, f"r{i}") for i in range(5, 8)], schema, src)
    jobs.consume_feed(spark, src, sink, ckpt)
    got = sorted(r["seq"] for r in spark.read.parquet(sink).collect())
    assert got == list(range(8))
    # A new checkpoint and sink deliver everything again.
    jobs.consume_feed(spark, src, sink + "2", ckpt + "2")
    assert spark.read.parquet(sink + "2").count() == 8


def test_line_dedup_across_restarts(spark, workdir):
    src, sink, ckpt = (os.path.join(workdir, x) for x in ("src", "sink", "ckpt"))
    a = ("o1", 1, "p1", "s1", None, 10.0, 1.0)
    b = ("o1", 2, "p1", "s1", None, 10.0, 1.0)
    c = ("o2", 1, "p2", "s2", "2020-01-01 00:00:00", None, 0.0)
    _publish(spark, [a, a, b], LINE_SCHEMA, src)
    jobs.dedup_lines_stream(spark, src, sink, ckpt)
    _publish(spark, [a, c, c], LINE_SCHEMA, src)
    jobs.dedup_lines_stream(spark, src, sink, ckpt)
    jobs.dedup_lines_stream(spark, src, sink, ckpt)
    got = [tuple(r) for r in spark.read.parquet(sink).collect()]
    assert len(got) == 3 and set(got) == {a, b, c}


def test_daily_revenue_counts_late_rows_once(spark, workdir):
    src, sink, ckpt = (os.path.join(workdir, x) for x in ("src", "sink", "ckpt"))
    schema = "order_purchase_timestamp timestamp_ntz, price double"
    import datetime as dt
    d1, d2 = dt.datetime(2021, 3, 1, 10), dt.datetime(2021, 3, 2, 9)
    _publish(spark, [(d1, 10.0), (d2, 5.0), (None, 1.0)], schema, src)
    jobs.daily_revenue_stream(spark, src, sink, ckpt)
    _publish(spark, [(d1, 2.5), (d1, None)], schema, src)  # late rows for an earlier day
    jobs.daily_revenue_stream(spark, src, sink, ckpt)
    jobs.daily_revenue_stream(spark, src, sink, ckpt)
    got = {str(r["day"]): (r["n_lines"], r["revenue"]) for r in spark.read.parquet(sink).collect()}
    assert got == {"2021-03-01": (3, 12.5), "2021-03-02": (1, 5.0)}


def test_status_counts_count_copies_once(spark, workdir):
    src, sink, ckpt = (os.path.join(workdir, x) for x in ("src", "sink", "ckpt"))
    schema = "order_id string, order_status string"
    _publish(spark, [("o1", "delivered"), ("o2", "shipped")], schema, src)
    jobs.status_counts_stream(spark, src, sink, ckpt)
    _publish(spark, [("o1", "delivered"), ("o3", "delivered")], schema, src)
    jobs.status_counts_stream(spark, src, sink, ckpt)
    got = {r["order_status"]: r["n_orders"] for r in spark.read.parquet(sink).collect()}
    assert got == {"delivered": 2, "shipped": 1}


def test_product_runs_do_not_depend_on_arrival(spark, workdir):
    # Made-up purchases around the clock: minutes since 1970, some sent twice, some without a time.
    rng = random.Random(9)
    minutes = {("p" + str(rng.randrange(4)), f"o{i}"): rng.choice([None, *[rng.randrange(6000)] * 9]) for i in range(300)}
    start = dt.datetime(1969, 12, 31)
    rows = [(p, o, None if m is None else start + dt.timedelta(minutes=m)) for (p, o), m in minutes.items()]
    rows += rows[:40]
    want = set()
    for product in {p for p, _ in minutes}:
        times, run = sorted(start + dt.timedelta(minutes=m) for (p, _), m in minutes.items() if p == product and m is not None), []
        for time in [*times, dt.datetime.max]:
            if run and time - run[-1] >= dt.timedelta(hours=1):
                want |= {(product, run[0], run[-1], len(run))} if len(run) > 1 else set()
                run = []
            run.append(time)
    schema = "product_id string, order_id string, order_purchase_timestamp timestamp_ntz"
    for attempt in range(2):
        rng.shuffle(rows)
        source, sink, checkpoint = (f"{workdir}/{attempt}/{name}" for name in ("source", "sink", "checkpoint"))
        for part in range(3):  # the stream stops and starts again between the parts
            spark.createDataFrame(rows[part::3], schema).repartition(2).write.mode("append").parquet(source)
            jobs.product_purchases_stream(spark, source, sink, checkpoint)
        got = [tuple(r) for r in jobs.product_runs(spark, sink).collect()]
        assert len(got) == len(want) and set(got) == want
