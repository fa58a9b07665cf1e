"""Registry of the raw marketplace tables and helpers to open them.

The raw tables are addressed as ``<root>/<name>.parquet``; the layered lake
as ``<root>/<layer>/<name>``.  Column lists here fix the output schemas of
the dimensions and the fact; their spellings (``lenght``) are part of the
published schema and are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ORDERS = "shop_orders"
ITEMS = "order_items"
CUSTOMERS = "customers"
PRODUCTS = "products"
GEOLOCATION = "geolocation"
CATEGORY_NAMES = "category_names"

# The five raw exports the layered lake lands, in landing order.
LAKE_TABLES = (ORDERS, ITEMS, CUSTOMERS, PRODUCTS, GEOLOCATION)
# Every raw table, including the category lookup.
RAW_TABLES = LAKE_TABLES + (CATEGORY_NAMES,)

ORDER_COLUMNS = (
    "order_id", "customer_id", "order_status", "order_purchase_timestamp",
    "order_approved_at", "order_delivered_carrier_date",
    "order_delivered_customer_date", "order_estimated_delivery_date",
)
ITEM_COLUMNS = (
    "order_id", "order_item_id", "product_id", "seller_id",
    "shipping_limit_date", "price", "freight_value",
)
CUSTOMER_COLUMNS = (
    "customer_id", "customer_unique_id", "customer_zip_code_prefix",
    "customer_city", "customer_state",
)
PRODUCT_COLUMNS = (
    "product_id", "product_category_name", "product_name_lenght",
    "product_description_lenght", "product_photos_qty", "product_weight_g",
    "product_length_cm", "product_height_cm", "product_width_cm",
)
GEOLOCATION_COLUMNS = (
    "geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng",
    "geolocation_city", "geolocation_state",
)
FACT_COLUMNS = (
    "order_id", "customer_id", "product_id", "order_status", "price",
    "order_purchase_timestamp",
)

PURCHASE_TS = "order_purchase_timestamp"


def _export_schema(columns, whole=(), decimal=()) -> T.StructType:
    return T.StructType([T.StructField(c, T.IntegerType() if c in whole else T.DoubleType() if c in decimal
                                       else T.StringType()) for c in columns])


# Declared schema of the orders export: every field is text, as exported.
ORDERS_TEXT_SCHEMA = _export_schema(ORDER_COLUMNS)
# Declared schemas of all exports.  Part exports need them: types inferred from a few rows may differ.
EXPORT_SCHEMAS = {
    ORDERS: ORDERS_TEXT_SCHEMA,
    ITEMS: _export_schema(ITEM_COLUMNS, ("order_item_id",), ("price", "freight_value")),
    CUSTOMERS: _export_schema(CUSTOMER_COLUMNS, ("customer_zip_code_prefix",)),
    PRODUCTS: _export_schema(PRODUCT_COLUMNS, PRODUCT_COLUMNS[2:]),
    GEOLOCATION: _export_schema(GEOLOCATION_COLUMNS, GEOLOCATION_COLUMNS[:1], GEOLOCATION_COLUMNS[1:3]),
}


def raw_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Open one raw table stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(raw_path(root, name))


class RawTables:
    """Lazy accessor for the raw tables below one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getitem__(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.root, name)

    @property
    def orders(self) -> DataFrame:
        return self[ORDERS]

    @property
    def items(self) -> DataFrame:
        return self[ITEMS]

    @property
    def customers(self) -> DataFrame:
        return self[CUSTOMERS]

    @property
    def products(self) -> DataFrame:
        return self[PRODUCTS]

    @property
    def geolocation(self) -> DataFrame:
        return self[GEOLOCATION]

    @property
    def category_names(self) -> DataFrame:
        return self[CATEGORY_NAMES]
