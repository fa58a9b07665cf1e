"""Star schema: three dimensions and the order-line fact.

Dimensions are distinct tuples of their columns -- values kept exactly, so a
customer with two addresses keeps both rows and spelling variants of a city
are separate rows.  The fact has one row per (order, line) pair with equal
non-null ``order_id``; nothing is deduplicated, so repeated rows multiply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.timestamps import date_parts, normalize_timestamp
from orderlake.operators.dedup import distinct_rows
from orderlake.operators.joins import join_order_items
from orderlake.plans.common import customer_attributes, product_category
from orderlake.tables import (
    CUSTOMER_COLUMNS, FACT_COLUMNS, GEOLOCATION_COLUMNS, PRODUCT_COLUMNS, PURCHASE_TS, RawTables,
)


def build_dm_customers(customers: DataFrame) -> DataFrame:
    return distinct_rows(customers, CUSTOMER_COLUMNS)


def build_dm_products(products: DataFrame) -> DataFrame:
    return distinct_rows(products, PRODUCT_COLUMNS)


def build_dm_products_english(products: DataFrame, category_names: DataFrame) -> DataFrame:
    """Product dimension with the English category name, null where the lookup has none.

    The category is trimmed and lower-cased for the lookup only.
    """
    products = build_dm_products(products)
    names = category_names.groupBy(F.col("product_category_name").alias("_name")).agg(
        F.min("product_category_name_english").alias("product_category_name_english"))
    return products.join(names, F.lower(F.trim("product_category_name")) == names["_name"], "left").drop("_name")


def build_dm_geolocation(geolocation: DataFrame) -> DataFrame:
    return distinct_rows(geolocation, GEOLOCATION_COLUMNS)


def build_ft_orders(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Order-line fact: order and line columns, zone-free purchase time and calendar parts."""
    # Only the needed columns enter the join, so both scans are pruned.
    left = orders.select("order_id", "customer_id", "order_status", PURCHASE_TS)
    right = items.select("order_id", "product_id", "price")
    joined = join_order_items(left, right).select(*FACT_COLUMNS)
    return date_parts(normalize_timestamp(joined, PURCHASE_TS), PURCHASE_TS, "order_purchase")


def dm_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customer dimension: distinct customer records."""
    return build_dm_customers(RawTables(spark, root).customers)


def dm_products(spark: SparkSession, root: str) -> DataFrame:
    """Product dimension: distinct product records, category untranslated."""
    return build_dm_products(RawTables(spark, root).products)


def dm_geolocation(spark: SparkSession, root: str) -> DataFrame:
    """Location dimension: distinct geolocation points."""
    return build_dm_geolocation(RawTables(spark, root).geolocation)


def ft_orders(spark: SparkSession, root: str) -> DataFrame:
    """Order-line fact of the star schema."""
    t = RawTables(spark, root)
    return build_ft_orders(t.orders, t.items)


def order_items_join(spark: SparkSession, root: str) -> DataFrame:
    """Orders inner-joined to their lines: key once, order columns, line columns."""
    t = RawTables(spark, root)
    return join_order_items(t.orders, t.items)


def fact_wide_enriched(spark: SparkSession, root: str) -> DataFrame:
    """The fact widened with person, state, English category and weight.

    Every lookup is first reduced to one row per key, so the fact keeps
    exactly its rows.  No broadcast is forced: the planner broadcasts a
    lookup only when its measured size is under the threshold.
    """
    t = RawTables(spark, root)
    fact = build_ft_orders(t.orders, t.items)
    attrs = customer_attributes(t.customers).select("customer_id", "customer_unique_id", "state")
    cats = product_category(t.products)
    names = t.category_names.select(
        F.col("product_category_name").alias("category"), "product_category_name_english")
    english = names.groupBy("category").agg(
        F.min("product_category_name_english").alias("category_english"))
    cats = cats.join(english, "category", "left")
    return (fact.join(attrs, "customer_id", "left")
            .join(cats, "product_id", "left")
            .select(*fact.columns, "customer_unique_id", "state", "category",
                    "category_english", "product_weight_g"))


FT_ORDERS_SQL = """
SELECT o.order_id, o.customer_id, i.product_id, o.order_status, i.price,
       strptime(o.order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') AS order_purchase_timestamp,
       CAST(year(strptime(o.order_purchase_timestamp, '%Y-%m-%d %H:%M:%S')) AS INTEGER) AS order_purchase_year,
       CAST(month(strptime(o.order_purchase_timestamp, '%Y-%m-%d %H:%M:%S')) AS INTEGER) AS order_purchase_month,
       CAST(day(strptime(o.order_purchase_timestamp, '%Y-%m-%d %H:%M:%S')) AS INTEGER) AS order_purchase_day
FROM shop_orders o JOIN order_items i ON o.order_id = i.order_id
"""

DM_CUSTOMERS_SQL = """
SELECT DISTINCT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state
FROM customers
"""

DM_PRODUCTS_SQL = """
SELECT DISTINCT product_id, product_category_name, product_name_lenght, product_description_lenght,
       product_photos_qty, product_weight_g, product_length_cm, product_height_cm, product_width_cm
FROM products
"""

DM_PRODUCTS_ENGLISH_SQL = f"""
SELECT p.*, n.product_category_name_english
FROM ({DM_PRODUCTS_SQL}) p LEFT JOIN category_names n
ON n.product_category_name = lower(trim(p.product_category_name, ' '))
"""

DM_GEOLOCATION_SQL = """
SELECT DISTINCT geolocation_zip_code_prefix, geolocation_lat, geolocation_lng, geolocation_city,
       geolocation_state
FROM geolocation
"""

ORDER_ITEMS_JOIN_SQL = """
SELECT o.order_id, o.customer_id, o.order_status, o.order_purchase_timestamp, o.order_approved_at,
       o.order_delivered_carrier_date, o.order_delivered_customer_date, o.order_estimated_delivery_date,
       i.order_item_id, i.product_id, i.seller_id, i.shipping_limit_date, i.price, i.freight_value
FROM shop_orders o JOIN order_items i ON o.order_id = i.order_id
"""

FACT_WIDE_ENRICHED_SQL = """
WITH f AS (""" + FT_ORDERS_SQL + """),
c AS (SELECT customer_id, min(customer_unique_id) AS customer_unique_id,
             CASE WHEN count(DISTINCT customer_state) = 1 THEN min(customer_state) END AS state
      FROM customers GROUP BY customer_id),
p AS (SELECT product_id, min(lower(trim(product_category_name))) AS category,
             max(product_weight_g) AS product_weight_g
      FROM products GROUP BY product_id)
SELECT f.*, c.customer_unique_id, c.state, p.category,
       n.product_category_name_english AS category_english, p.product_weight_g
FROM f LEFT JOIN c USING (customer_id) LEFT JOIN p USING (product_id)
LEFT JOIN category_names n ON n.product_category_name = p.category
"""


def purchase_time_parts(spark: SparkSession, root: str) -> DataFrame:
    """Every order's purchase time read zone-free, with year, month and day of month."""
    orders = RawTables(spark, root).orders.select("order_id", F.col(PURCHASE_TS).alias("purchase_ts"))
    return date_parts(normalize_timestamp(orders, "purchase_ts"), "purchase_ts", "purchase")


PURCHASE_TIME_PARTS_SQL = """
SELECT order_id, strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') AS purchase_ts,
       CAST(year(strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S')) AS INTEGER) AS purchase_year,
       CAST(month(strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S')) AS INTEGER) AS purchase_month,
       CAST(day(strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S')) AS INTEGER) AS purchase_day
FROM shop_orders
"""


def customer_columns(spark: SparkSession, root: str) -> DataFrame:
    """The customers table projected to the dimension's five columns, every row kept."""
    from orderlake.operators.dedup import project

    return project(RawTables(spark, root).customers, CUSTOMER_COLUMNS)


CUSTOMER_COLUMNS_SQL = """
SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state FROM customers
"""


def purchase_time_with_pattern(spark: SparkSession, root: str, fmt: str = "yyyy-MM-dd HH:mm:ss") -> DataFrame:
    """Every order's purchase time parsed with an explicit pattern (text in, zone-free time out)."""
    orders = RawTables(spark, root).orders.select("order_id", PURCHASE_TS)
    return normalize_timestamp(orders, PURCHASE_TS, fmt)


PURCHASE_TIME_WITH_PATTERN_SQL = """
SELECT order_id, strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') AS order_purchase_timestamp
FROM shop_orders
"""
