"""Deliveries, versions and safe overwrites of the lake."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from orderlake.plans import incremental, layers, star
from orderlake.sources import parquet
from orderlake.sources.csv import write_csv
from orderlake.tables import EXPORT_SCHEMAS, LAKE_TABLES

# Made-up exports with orphans, repeated rows, null keys, a second address and nulls in a dimension.
ROWS = {
    "shop_orders": [("o1", "c1", "delivered", "2020-02-29 10:00:00", None, None, None, None)] * 2
    + [("o2", "c2", "shipped", None, None, None, None, None), (None, "c2", "shipped", None, None, None, None, None)],
    "order_items": [("o1", 1, "p1", "s1", None, 5.0, 1.0)] * 2 + [("o2", 1, "p1", "s1", None, None, 1.0),
                                                                 ("o9", 1, "p2", "s1", None, 7.25, 1.0)],
    "customers": [("c1", "u1", 1, "São", "SP"), ("c1", "u1", 1, "São", "SP"), ("c1", "u1", 2, None, "SP"),
                  ("c1", "u1", 2, None, "SP")],
    "products": [("p1", None, None, None, None, 5, 1, 1, 1)] * 3,
    "geolocation": [(1, -23.5, -46.5, "x", "SP"), (1, -23.5, -46.5, "x", "SP"), (1, -23.5, -46.5, "y", "SP")],
}
QUERIES = {"dm_customers": star.build_dm_customers, "dm_products": star.build_dm_products,
           "dm_geolocation": star.build_dm_geolocation}


def write_exports(spark, folder, rows):
    sources = {}
    for name, own in rows.items():
        sources[name] = os.path.join(folder, name)
        write_csv(spark.createDataFrame(own, EXPORT_SCHEMAS[name]), sources[name])
    return sources


def gold(spark, root):
    return {name: Counter(map(tuple, parquet.read_table(spark, root, "gold", name).collect())) for name in layers.GOLD_TABLES}


def expected(spark, rows):
    tables = {name: spark.createDataFrame(own, EXPORT_SCHEMAS[name]) for name, own in rows.items()}
    return {name: Counter(map(tuple, plan.collect())) for name, plan in layers.star_plans(tables).items()}


@pytest.mark.parametrize("seed", [1, 2])
def test_any_cut_into_deliveries_gives_the_full_result(spark, workdir, seed):
    rng = random.Random(seed)
    deliveries = [{name: [] for name in LAKE_TABLES} for _ in range(3)]
    for name, rows in ROWS.items():
        for row in rows:
            rng.choice(deliveries)[name].append(row)
    so_far = {name: [] for name in LAKE_TABLES}
    for i, delivery in enumerate(deliveries):
        sources = write_exports(spark, os.path.join(workdir, str(i)), {n: r for n, r in delivery.items() if r})
        assert incremental.take_delivery(spark, workdir + "/lake", f"day {i}", sources)
        assert not incremental.take_delivery(spark, workdir + "/lake", f"day {i}", sources)
        so_far = {name: so_far[name] + delivery[name] for name in LAKE_TABLES}
        assert gold(spark, workdir + "/lake") == expected(spark, so_far)
    incremental.merge_parts(spark, workdir + "/lake", most=1)
    assert gold(spark, workdir + "/lake") == expected(spark, ROWS)
    assert all(len(parts) == 1 for parts in parquet.current_version(spark, workdir + "/lake").tables.values())


def test_failed_delivery_changes_nothing_and_can_be_repeated(spark, workdir):
    root = workdir + "/lake"
    first = {name: rows[:2] for name, rows in ROWS.items()}
    incremental.take_delivery(spark, root, "a", write_exports(spark, workdir + "/a", first))
    rest = {name: rows[2:] for name, rows in ROWS.items()}
    bad = rest | {"shop_orders": [("o3", "c1", "created", "not a time", None, None, None, None)]}
    with pytest.raises(Exception, match="(?i)malformed|parse"):
        incremental.take_delivery(spark, root, "b", write_exports(spark, workdir + "/bad", bad))
    assert gold(spark, root) == expected(spark, first)
    assert incremental.take_delivery(spark, root, "b", write_exports(spark, workdir + "/b", rest))
    assert gold(spark, root) == expected(spark, ROWS)


def test_failed_overwrite_leaves_the_old_table(spark, workdir):
    parquet.write_table(spark.range(5), workdir, "bronze", "numbers")
    failing = spark.range(1000).repartition(8).select(F.when(F.col("id") == 999, F.raise_error(F.lit("made up"))).otherwise(F.col("id")))
    with pytest.raises(Exception, match="made up"):
        parquet.write_table(failing, workdir, "bronze", "numbers")
    assert parquet.read_table(spark, workdir, "bronze", "numbers").count() == 5
    # A plan may replace the table that it reads.
    parquet.write_table(parquet.read_table(spark, workdir, "bronze", "numbers").where("id > 1"), workdir, "bronze", "numbers")
    assert parquet.read_table(spark, workdir, "bronze", "numbers").count() == 3
    first = parquet.versions(spark, workdir)[0]
    assert parquet.read_version(spark, workdir, first, "bronze", "numbers").count() == 5
