"""Erasure leaves no copy of an inactive person's data below the root."""

from __future__ import annotations

import datetime as dt
import shutil

from pyspark.sql import functions as F

from orderlake.plans import erasure, layers, star
from orderlake.sources import parquet

# Made-up persons: u1 is inactive, u2 bought again under another id, u3 has no known purchase time.
CUSTOMERS = [("c1", "u1", 1, "a", "SP"), ("c1", "u1", 2, "b", "SP"), ("c2", "u2", 1, "a", "SP"), ("c3", "u2", 3, "c", "RJ"),
             ("c4", "u3", 4, None, None), ("c5", None, None, None, None)]
ORDERS = [("o1", "c1", "2020-01-01 00:00:00"), ("o2", "c2", "2020-01-01 23:59:59"), ("o3", "c3", "2022-06-01 00:00:00"),
          ("o4", "c4", None), ("o5", "c5", "2019-01-01 00:00:00")]


def refresh(spark, root):
    customers = spark.createDataFrame(CUSTOMERS, "customer_id string, customer_unique_id string, "
                                      "customer_zip_code_prefix int, customer_city string, customer_state string")
    orders = spark.createDataFrame(ORDERS, "order_id string, customer_id string, order_purchase_timestamp string")
    orders = orders.withColumn("order_purchase_timestamp", F.to_timestamp_ntz("order_purchase_timestamp"))
    for layer in ("bronze", "silver"):
        layers.write_tables(spark, {"customers": customers, "shop_orders": orders}, root, layer)
    layers.write_tables(spark, {"dm_customers": star.build_dm_customers(customers)}, root, "gold")


def persons(spark, root, layer, name):
    files = spark.read.schema("customer_unique_id string").option("recursiveFileLookup", "true")
    return {r[0] for r in files.parquet(parquet.table_path(root, layer, name)).collect()}


def test_no_copy_is_left(spark, workdir):
    refresh(spark, workdir)
    refresh(spark, workdir)
    parquet.write_part(parquet.read_table(spark, workdir, "bronze", "customers"), workdir, "bronze", "customers")  # a failed write
    outdated = erasure.erase_inactive_persons(spark, workdir, as_of=dt.date(2022, 6, 2))
    assert len(outdated) == len(set(outdated)) == 7
    got = {tuple(r) for r in parquet.read_table(spark, workdir, "gold", "dm_customers").collect()}
    assert got == {("c1", None, None, None, None), *CUSTOMERS[2:]}
    assert parquet.read_table(spark, workdir, "silver", "customers").count() == len(CUSTOMERS)
    assert parquet.read_table(spark, workdir, "bronze", "shop_orders").count() == len(ORDERS)
    last = parquet.current_version(spark, workdir)
    assert erasure.erase_inactive_persons(spark, workdir, as_of=dt.date(2022, 6, 2)) == outdated
    for folder in outdated:
        shutil.rmtree(folder)  # written by this test
    for layer, name in erasure.TABLES:
        assert persons(spark, workdir, layer, name) == {"u2", "u3", None}
    assert erasure.erase_inactive_persons(spark, workdir, as_of=dt.date(2022, 6, 2)) == []
    assert parquet.current_version(spark, workdir) == last


def test_days_and_default_date(spark, workdir):
    refresh(spark, workdir)
    assert not erasure.erase_inactive_persons(spark, workdir, days=883)  # 2020-01-01 to 2022-06-02
    assert len(erasure.erase_inactive_persons(spark, workdir, days=882)) == 3


def test_paths_of_files_are_not_taken_apart_for_every_row(spark, workdir):
    refresh(spark, workdir)
    found = erasure.naming_files(spark, workdir, spark.createDataFrame([("u1",)], "customer_unique_id string"))
    current = parquet.current_version(spark, workdir)
    assert {(r.table, r.file.split("/")[-2]) for r in found.collect()} == {
        (f"{layer}/{name}", current.tables[f"{layer}/{name}"][0]) for layer, name in erasure.TABLES}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "file_path AS file" in plan and "regexp" not in plan and "split" not in plan
