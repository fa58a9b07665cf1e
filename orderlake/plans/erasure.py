"""Erase the personal data of persons who haven't bought for a long time.

The erased tables are published as one version.  Folders of earlier versions and of failed
writes still name those persons.  The job deletes nothing that other runs wrote; it returns
these folders, and the erasure is complete once their owner has deleted them.  Until then
every further run returns them again.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators.dedup import distinct_rows
from orderlake.plans.layers import BRONZE, GOLD, SILVER, write_parts
from orderlake.session import checkpoint_root
from orderlake.sources.parquet import current_version, publish, read_version, table_path
from orderlake.tables import CUSTOMERS, ORDERS, PURCHASE_TS

PERSON = "customer_unique_id"
PERSONAL = (PERSON, "customer_zip_code_prefix", "customer_city", "customer_state")
#: Every table with personal data.
TABLES = ((GOLD, "dm_customers"), (BRONZE, CUSTOMERS), (SILVER, CUSTOMERS))


def _all_copies(spark: SparkSession, root: str, layer: str, name: str, schema: str) -> DataFrame:
    """Columns of all files of a table, those of earlier versions and failed writes included."""
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(table_path(root, layer, name))


def inactive_persons(customers: DataFrame, orders: DataFrame, days: int, as_of: dt.date | None) -> DataFrame:
    """Persons whose latest purchase is more than ``days`` days before ``as_of``.

    By default that is the day after the latest purchase of all.  A person's orders are those
    of every customer_id on their rows.  Persons without a known purchase time aren't inactive.
    """
    bought = orders.where(F.col(PURCHASE_TS).isNotNull()).select("customer_id", F.to_date(PURCHASE_TS).alias("day"))
    today = F.lit(as_of) if as_of else F.date_add(F.lit(bought.agg(F.max("day")).first()[0]).cast("date"), 1)
    latest = bought.groupBy("customer_id").agg(F.max("day").alias("day"))
    persons = customers.where(F.col(PERSON).isNotNull()).select("customer_id", PERSON).distinct()
    return persons.join(latest, "customer_id").groupBy(PERSON).agg(F.max("day").alias("day")) \
        .where(F.date_diff(today, "day") > days).select(PERSON)


def naming_files(spark: SparkSession, root: str, persons: DataFrame) -> DataFrame:
    """The files, as (table, file), that name any of the given persons, from all tables with personal data."""
    copies = [_all_copies(spark, root, layer, name, f"{PERSON} string").select(
        PERSON, F.lit(f"{layer}/{name}").alias("table"), F.col("_metadata.file_path").alias("file"))
        for layer, name in TABLES]
    return reduce(DataFrame.union, copies).join(persons, PERSON, "left_semi").select("table", "file").distinct()


def erase(customers: DataFrame, persons: DataFrame) -> DataFrame:
    """Null the personal columns on all rows of the given persons."""
    marked = customers.join(persons.select(PERSON, F.lit(True).alias("_erased")), PERSON, "left")
    return marked.select(*[F.when(F.col("_erased").isNull(), F.col(c)).alias(c) if c in PERSONAL else F.col(c)
                           for c in customers.columns])


def erase_inactive_persons(spark: SparkSession, root: str, days: int = 730, as_of: dt.date | None = None) -> list[str]:
    """Erase inactive persons from the current tables of all layers under ``root``.

    Their customer ids stay, and so do all orders.  A second run with the same ``as_of``
    changes nothing.  Returns the folders below ``root`` that still name erased persons and
    have to be deleted; versions that consist of them can't be read afterwards.
    """
    checkpoint_root(spark)
    before = current_version(spark, root)
    # Whoever is named in any copy counts, also if the current tables don't name them any more.
    known = reduce(DataFrame.union, [_all_copies(spark, root, *table, f"customer_id string, {PERSON} string")
                                     for table in TABLES])
    persons = inactive_persons(known, read_version(spark, root, before, SILVER, ORDERS), days, as_of).checkpoint()
    # One row per file.  Folders are cut from these few paths, as doing that for every row takes long.
    found = {(row.table, row.file.split("/")[-2]) for row in naming_files(spark, root, persons).collect()}
    outdated, new = [], {}
    for layer, name in TABLES:
        folders = {folder for table, folder in found if table == f"{layer}/{name}"}
        outdated += [f"{table_path(root, layer, name)}/{folder}" for folder in sorted(folders)]
        if folders & set(before.tables[f"{layer}/{name}"]):
            rows = erase(read_version(spark, root, before, layer, name), persons)
            new |= write_parts({name: distinct_rows(rows) if layer == GOLD else rows}, root, layer)
    if new:
        publish(spark, root, {table: [part] for table, part in new.items()})
    return outdated


DM_CUSTOMERS_ERASED_SQL = """
WITH o AS (SELECT customer_id, CAST(order_purchase_timestamp[:10] AS DATE) AS day FROM shop_orders
           WHERE order_purchase_timestamp IS NOT NULL),
gone AS (SELECT c.customer_unique_id FROM customers c JOIN o USING (customer_id) GROUP BY 1
         HAVING (SELECT max(day) + 1 FROM o) - max(day) > 730)
SELECT DISTINCT customer_id, CASE WHEN kept THEN customer_unique_id END AS customer_unique_id,
       CASE WHEN kept THEN customer_zip_code_prefix END AS customer_zip_code_prefix,
       CASE WHEN kept THEN customer_city END AS customer_city, CASE WHEN kept THEN customer_state END AS customer_state
FROM (SELECT *, customer_unique_id NOT IN (SELECT customer_unique_id FROM gone) AS kept FROM customers)
"""
