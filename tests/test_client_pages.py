"""Answers received by a polling client are stored once, whatever their order."""

from __future__ import annotations

import json
import os
import random

import pytest
from pyspark.errors import StreamingQueryException

from orderlake.streaming import client_pages


def record(order, line, price):
    # Made-up feed record.
    return {"order_id": order, "order_item_id": line, "product_id": "p", "seller_id": "s", "shipping_limit_date": None,
            "price": price, "freight_value": 1.5, "customer_id": "c" + order, "order_status": "created",
            "order_purchase_timestamp": None if order == "o3" else "2021-01-02 03:04:05", "order_approved_at": None,
            "order_delivered_carrier_date": None, "order_delivered_customer_date": None,
            "order_estimated_delivery_date": "2021-02-01 00:00:00"}


def test_rewinds_order_and_restarts_change_nothing(spark, workdir):
    records = [record(f"o{i // 3}", i % 3, None if i == 4 else i / 4) for i in range(12)]
    answers = [json.dumps({"orders": records[i:i + 5]}) for i in range(0, 12, 5)]
    answers += [json.dumps({"message": "made-up end of the feed", "orders": []})]
    want = sorted(json.dumps(r) for r in records)
    os.makedirs(f"{workdir}/answers")
    for rewind in range(2):  # the load stops and starts again between them
        random.Random(rewind).shuffle(answers)
        for i, answer in enumerate(answers):
            with open(f"{workdir}/answers/{rewind}-{i}.json", "w", encoding="utf-8") as file:
                file.write(answer)
        client_pages.ingest_answers(spark, f"{workdir}/answers", f"{workdir}/lake", f"{workdir}/checkpoint", 3)
    got = [r.asDict() for r in client_pages.received_lines(spark, f"{workdir}/lake").collect()]
    for row in got:
        time = row["order_purchase_timestamp"]
        row["order_purchase_timestamp"] = time and time.isoformat(sep=" ")
    assert sorted(json.dumps(r) for r in got) == want
    assert spark.read.parquet(f"{workdir}/lake/shop_orders").count() == 4


def test_broken_answer_stops_the_load(spark, workdir):
    os.makedirs(f"{workdir}/answers")
    path = f"{workdir}/answers/0.json"
    whole = json.dumps({"orders": [record("o1", 1, 2.0)]})
    for text in (whole[:40], whole):
        with open(path, "w", encoding="utf-8") as file:
            file.write(text)
        if text != whole:
            with pytest.raises(StreamingQueryException):
                client_pages.ingest_answers(spark, f"{workdir}/answers", f"{workdir}/lake", f"{workdir}/checkpoint")
    client_pages.ingest_answers(spark, f"{workdir}/answers", f"{workdir}/lake", f"{workdir}/checkpoint")
    assert client_pages.received_lines(spark, f"{workdir}/lake").count() == 1
