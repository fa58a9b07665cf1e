"""Geography: zip centroids, customer points, canonical city names, order grid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.functions.text import fold_column
from orderlake.operators.order_stats import medians
from orderlake.plans.common import customer_attributes, distinct_lines, distinct_orders
from orderlake.plans.star import build_dm_customers
from orderlake.session import stored
from orderlake.tables import RawTables

# Bounding box of the country; points outside it are outliers.
LAT_RANGE = (-34.0, 6.0)
LNG_RANGE = (-75.0, -33.0)


def build_zip_centroids(geolocation: DataFrame) -> DataFrame:
    """Per zip prefix: distinct in-box points and their median latitude and longitude."""
    pts = (geolocation
           .where(F.col("geolocation_lat").between(*LAT_RANGE)
                  & F.col("geolocation_lng").between(*LNG_RANGE))
           .select(F.col("geolocation_zip_code_prefix").alias("zip_code_prefix"),
                   F.col("geolocation_lat").alias("lat"), F.col("geolocation_lng").alias("lng"))
           .distinct())
    lat = medians(pts, ["zip_code_prefix"], "lat", "lat").select(
        "zip_code_prefix", F.col("lat_n").alias("n_points"), "lat")
    lng = medians(pts, ["zip_code_prefix"], "lng", "lng").select("zip_code_prefix", "lng")
    return lat.join(lng, "zip_code_prefix", "inner").select("zip_code_prefix", "n_points", "lat", "lng")


def zip_centroids(spark: SparkSession, root: str) -> DataFrame:
    """One representative point per zip prefix."""
    return build_zip_centroids(RawTables(spark, root).geolocation)


ZIP_CENTROIDS_SQL = """
WITH p AS (SELECT DISTINCT geolocation_zip_code_prefix AS z, geolocation_lat AS lat, geolocation_lng AS lng
           FROM geolocation WHERE geolocation_lat BETWEEN -34 AND 6 AND geolocation_lng BETWEEN -75 AND -33)
SELECT z AS zip_code_prefix, count(*) AS n_points, median(lat) AS lat, median(lng) AS lng
FROM p GROUP BY z
"""


def customer_geo_enriched(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct customer record with its zip prefix's point (null when none)."""
    t = RawTables(spark, root)
    points = stored(build_zip_centroids(t.geolocation), "zips").select(
        F.col("zip_code_prefix").alias("customer_zip_code_prefix"), "lat", "lng")
    return build_dm_customers(t.customers).join(points, "customer_zip_code_prefix", "left").select(
        "customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city",
        "customer_state", "lat", "lng")


CUSTOMER_GEO_ENRICHED_SQL = """
WITH c AS (SELECT DISTINCT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city,
                  customer_state FROM customers),
z AS (""" + ZIP_CENTROIDS_SQL + """)
SELECT c.*, z.lat, z.lng FROM c LEFT JOIN z ON z.zip_code_prefix = c.customer_zip_code_prefix
"""


def city_name_canonical(spark: SparkSession, root: str) -> DataFrame:
    """Canonical city per zip prefix, folding accent, case, Unicode-form and blank variants.

    Rows are first counted per (zip, raw text); only those pairs reach the
    folding UDF, and the per-zip choice is a min over (-rows, name).
    """
    t = RawTables(spark, root)
    pairs = (t.customers.select(F.col("customer_zip_code_prefix").alias("z"),
                                F.col("customer_city").alias("raw"))
             .unionByName(t.geolocation.select(F.col("geolocation_zip_code_prefix").alias("z"),
                                               F.col("geolocation_city").alias("raw")))
             .where(F.col("z").isNotNull() & F.col("raw").isNotNull())
             .groupBy("z", "raw").agg(F.count(F.lit(1)).alias("n")))
    folded = pairs.withColumn("city", fold_column("raw"))
    per_city = folded.groupBy("z", "city").agg(F.sum("n").alias("n"))
    best = per_city.groupBy("z").agg(
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("city").alias("city"))).alias("_b"),
        F.sum("n").alias("n_rows"))
    variants = pairs.groupBy("z").agg(F.count(F.lit(1)).alias("n_variants"))
    return best.join(variants, "z", "inner").select(
        F.col("z").alias("zip_code_prefix"), F.col("_b.city").alias("city"),
        "n_variants", F.col("n_rows").cast(T.LongType()).alias("n_rows"))


def order_geo_grid(spark: SparkSession, root: str) -> DataFrame:
    """Orders and sales value on a one-degree grid, placed by the buyer's zip point."""
    t = RawTables(spark, root)
    zips = customer_attributes(t.customers).select("customer_id", "zip_code_prefix")
    points = stored(build_zip_centroids(t.geolocation), "zips").select("zip_code_prefix", "lat", "lng")
    revenue = distinct_lines(t.items).groupBy("order_id").agg(F.sum("price").alias("_rev"))
    orders = (distinct_orders(t.orders, ["customer_id"])
              .join(zips, "customer_id", "inner")
              .join(points, "zip_code_prefix", "inner")
              .join(revenue, "order_id", "left"))
    return orders.groupBy(F.floor("lat").cast(T.IntegerType()).alias("lat_cell"),
                          F.floor("lng").cast(T.IntegerType()).alias("lng_cell")).agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.coalesce(F.sum("_rev"), F.lit(0)).cast(T.DoubleType()).alias("revenue"))


ORDER_GEO_GRID_SQL = """
WITH z AS (""" + ZIP_CENTROIDS_SQL + """),
c AS (SELECT customer_id, min(customer_zip_code_prefix) AS zip FROM customers GROUP BY customer_id),
r AS (SELECT order_id, sum(price) AS rev FROM (SELECT DISTINCT * FROM order_items) GROUP BY order_id),
o AS (SELECT DISTINCT order_id, customer_id FROM (SELECT DISTINCT * FROM shop_orders))
SELECT CAST(floor(z.lat) AS INTEGER) AS lat_cell, CAST(floor(z.lng) AS INTEGER) AS lng_cell,
       count(DISTINCT o.order_id) AS n_orders, coalesce(sum(r.rev), 0) AS revenue
FROM o JOIN c USING (customer_id) JOIN z ON z.zip_code_prefix = c.zip LEFT JOIN r USING (order_id)
GROUP BY 1, 2
"""
