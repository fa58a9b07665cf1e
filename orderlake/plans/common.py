"""Shared building blocks of the reports: cleaned views of the raw tables.

Reports count exact copies once, so orders and lines are deduplicated with
``distinct`` (a partial aggregate before the shuffle).  Per-customer
attributes are reduced to one row per ``customer_id`` before any join, so a
customer with two address rows never multiplies order rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.timestamps import parse_ntz
from orderlake.session import stored
from orderlake.tables import PURCHASE_TS


def distinct_orders(orders: DataFrame, columns=None) -> DataFrame:
    """Distinct orders, projected to ``order_id`` plus ``columns`` first.

    Rows equal in ``order_id`` are copies of one order (a promise of the
    export), so the result has one row per order: reports count its rows
    as orders.  Projecting before the distinct means the scan reads, and
    the shuffle moves, only the columns a report needs.  Without
    ``columns`` every column is kept.
    """
    if columns is None:
        return orders.distinct()
    return orders.select("order_id", *[c for c in columns if c != "order_id"]).distinct()


def distinct_lines(items: DataFrame) -> DataFrame:
    return items.distinct()


def with_purchase_ts(orders: DataFrame, name: str = "purchase_ts") -> DataFrame:
    """Add the purchase time read as a zone-free time."""
    return orders.withColumn(name, parse_ntz(PURCHASE_TS))


def customer_attributes(customers: DataFrame) -> DataFrame:
    """One row per customer_id: its person, its state and its zip.

    * person: the smallest ``customer_unique_id`` among its rows;
    * state: the single distinct non-null state, null when none or several;
    * zip: the smallest zip prefix.
    """
    return customers.groupBy("customer_id").agg(
        F.min("customer_unique_id").alias("customer_unique_id"),
        F.when(F.count_distinct("customer_state") == 1, F.min("customer_state")).alias("state"),
        F.min("customer_zip_code_prefix").alias("zip_code_prefix"),
    )


def product_category(products: DataFrame) -> DataFrame:
    """One row per product_id: its category trimmed and lower-cased.

    When a product's rows give several non-null values the smallest wins.
    The lookup is stored, so joins with it can split a bestseller's lines.
    """
    return stored(products.groupBy("product_id").agg(
        F.min(F.lower(F.trim("product_category_name"))).alias("category"),
        F.max("product_weight_g").alias("product_weight_g"),
    ), "products")


def orders_with_person(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct orders with a non-null purchase time and a person.

    Orders whose customer_id has no customers row are left out.
    """
    attrs = customer_attributes(customers).select("customer_id", "customer_unique_id")
    base = with_purchase_ts(distinct_orders(orders, ["customer_id", PURCHASE_TS])) \
        .where(F.col("purchase_ts").isNotNull())
    return base.join(attrs, "customer_id", "inner")
