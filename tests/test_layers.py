"""CSV reading and the bronze / silver / gold jobs on a hand-written fixture."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import types as T

from orderlake.plans import layers
from orderlake.sources.csv import read_csv
from orderlake.sources.parquet import read_table
from orderlake.tables import ORDERS_TEXT_SCHEMA

# Made-up exports: a year-end tie, a leap day, an order without lines, a null
# time and a null key; a repeated product, a null price, an orphan line.
ORDERS_CSV = """order_id,customer_id,order_status,order_purchase_timestamp,order_approved_at,order_delivered_carrier_date,order_delivered_customer_date,order_estimated_delivery_date
o1,c1,delivered,2018-12-31 23:59:59,,,,
o2,c2,canceled,2016-02-29 00:00:00,,,,
o3,c1,shipped,2018-12-31 23:59:59,,,,
o4,c3,created,2017-05-05 08:00:00,,,,
o5,c9,delivered,,,,,
,c2,delivered,2017-01-01 00:00:00,,,,
"""
ITEMS_CSV = """order_id,order_item_id,product_id,seller_id,shipping_limit_date,price,freight_value
o1,1,p1,s1,,10.5,1.0
o1,2,p1,s1,,10.5,1.0
o2,1,p2,s2,,99.9,2.0
o3,1,p3,s1,,,0.0
o5,1,p9,s3,,7.25,1.5
o8,1,p1,s1,,1.0,0.5
,1,p2,s2,,2.0,0.5
"""
CUSTOMERS_CSV = """customer_id,customer_unique_id,customer_zip_code_prefix,customer_city,customer_state
c1,u1,01037,são paulo,SP
c1,u1,01037,são paulo,SP
c2,u2,20010,rio de janeiro,RJ
c2,u2,24020,niterói,RJ
c3,u1,70040,"brasília, asa sul",DF
"""
PRODUCTS_CSV = """product_id,product_category_name,product_name_lenght,product_description_lenght,product_photos_qty,product_weight_g,product_length_cm,product_height_cm,product_width_cm
p1,audio,40,280,1,225,16,10,14
p2,flores,25,120,3,900,30,18,20
p3,,,,,,,,
p3,,,,,,,,
"""
GEOLOCATION_CSV = """geolocation_zip_code_prefix,geolocation_lat,geolocation_lng,geolocation_city,geolocation_state
01037,-23.5,-46.6,são paulo,SP
01037,-23.5,-46.6,são paulo,SP
01037,-23.51,-46.6,são paulo,SP
01037,-23.5,-46.6,sao paulo,SP
"""
FIXTURE = {"shop_orders": ORDERS_CSV, "order_items": ITEMS_CSV, "customers": CUSTOMERS_CSV,
           "products": PRODUCTS_CSV, "geolocation": GEOLOCATION_CSV}
AT = dt.datetime(2024, 5, 1, 12, 0, 0)


def _write(folder, name, text, bom=False, final_newline=True):
    path = os.path.join(folder, name)
    body = text if final_newline else text.rstrip("\n")
    with open(path, "w", encoding="utf-8-sig" if bom else "utf-8") as f:
        f.write(body)
    return path


@pytest.fixture()
def sources(workdir):
    return {n: _write(workdir, f"{n}.csv", text) for n, text in FIXTURE.items()}


def test_declared_schema_reads_bom_and_last_line(spark, workdir):
    path = _write(workdir, "orders.csv", ORDERS_CSV, bom=True, final_newline=False)
    df = read_csv(spark, path, ORDERS_TEXT_SCHEMA)
    assert df.columns[0] == "order_id"
    rows = df.collect()
    assert len(rows) == 6
    assert rows[0]["order_id"] == "o1"
    assert {r["order_id"] for r in rows} == {"o1", "o2", "o3", "o4", "o5", None}


def test_declared_schema_rejects_reordered_header(spark, workdir):
    swapped = ORDERS_CSV.replace("order_id,customer_id", "customer_id,order_id", 1)
    path = _write(workdir, "orders.csv", swapped)
    with pytest.raises(Exception, match="(?i)header|schema"):
        read_csv(spark, path, ORDERS_TEXT_SCHEMA).collect()


def test_inferred_read_keeps_time_text_and_quoted_comma(spark, workdir):
    df = read_csv(spark, _write(workdir, "c.csv", CUSTOMERS_CSV))
    assert isinstance(df.schema["customer_zip_code_prefix"].dataType, T.IntegerType)
    assert "brasília, asa sul" in {r["customer_city"] for r in df.collect()}
    o = read_csv(spark, _write(workdir, "o.csv", ORDERS_CSV))
    assert isinstance(o.schema["order_purchase_timestamp"].dataType, T.StringType)


def test_layers_end_to_end(spark, workdir, sources):
    root = os.path.join(workdir, "lake")
    bronze = {r["table_name"]: r for r in layers.run_bronze(spark, sources, root, AT).collect()}
    assert bronze["shop_orders"]["n_rows"] == 6 and bronze["shop_orders"]["n_columns"] == 9
    assert bronze["customers"]["n_rows"] == 5
    assert all(r["stamp"] == AT for r in bronze.values())
    silver = layers.run_silver(spark, root)
    assert isinstance(silver.schema["order_purchase_timestamp"].dataType, T.TimestampNTZType)
    assert silver.count() == 6
    gold = {r["table_name"]: r["n_rows"] for r in layers.run_gold(spark, root).collect()}
    assert gold == {"dm_customers": 4, "dm_products": 3, "dm_geolocation": 3, "ft_orders": 5}
    fact = read_table(spark, root, "gold", "ft_orders")
    rows = sorted((r["order_id"], r["price"] or 0, r["order_purchase_year"] or 0) for r in fact.collect())
    assert rows == [("o1", 10.5, 2018), ("o1", 10.5, 2018), ("o2", 99.9, 2016), ("o3", 0, 2018),
                    ("o5", 7.25, 0)]
    # A rerun replaces every table and gives the same rows.
    again = layers.run_all(spark, sources, root, AT)
    counts = {(r["layer"], r["table_name"]): r["n_rows"] for r in again.collect()}
    assert len(counts) == 14 and counts[("gold", "ft_orders")] == 5 and counts[("bronze", "shop_orders")] == 6


def test_silver_fails_on_malformed_time(spark, workdir, sources):
    root = os.path.join(workdir, "lake")
    bad = dict(sources)
    bad["shop_orders"] = _write(workdir, "bad.csv", ORDERS_CSV.replace("2017-05-05 08:00:00", "oops"))
    layers.run_bronze(spark, bad, root, AT)
    with pytest.raises(Exception, match="(?i)malformed|parse"):
        layers.run_silver(spark, root)


def test_gold_fails_before_writing_when_input_missing(spark, workdir, sources):
    root = os.path.join(workdir, "lake")
    partial = {k: v for k, v in sources.items()}
    layers.run_bronze(spark, partial, root, AT)
    layers.run_silver(spark, root)
    import shutil
    shutil.rmtree(os.path.join(root, "silver", "geolocation"))  # removes a folder this test made
    with pytest.raises(Exception):
        layers.run_gold(spark, root)
    assert not os.path.exists(os.path.join(root, "gold"))


def test_stamp_defaults_to_one_value_per_query(spark):
    df = layers.stamp(spark.range(5))
    assert df.select(layers.STAMP).distinct().count() == 1
