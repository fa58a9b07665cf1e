"""Choose places for pickup points that reach as many past orders as possible.

Orders are counted per zip prefix first.  A grid then finds the zip prefixes in reach of each
other: a cell is as wide as the reach, so only neighbouring cells can hold such a pair.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.plans.common import customer_attributes, distinct_orders
from orderlake.plans.geo import LAT_RANGE, build_zip_centroids
from orderlake.session import stored
from orderlake.tables import RawTables

EARTH_KM = 6371.0


def distance_km(lat: Column, lng: Column, other_lat: Column, other_lng: Column) -> Column:
    """Great-circle distance of two points in degrees."""
    half_lat, half_lng = F.radians(other_lat - lat) / 2, F.radians(other_lng - lng) / 2
    chord = F.pow(F.sin(half_lat), 2) + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * F.pow(F.sin(half_lng), 2)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def pairs_in_reach(sites: DataFrame, places: DataFrame, radius_km: float) -> DataFrame:
    """Each row of ``places`` next to every site at most ``radius_km`` away.

    Both have lat and lng in degrees, inside the country's box.  Site columns get the prefix ``site_``.
    """
    angle = radius_km / EARTH_KM
    farthest = math.cos(math.radians(max(map(abs, LAT_RANGE))))  # meridians are closest there
    widest = math.degrees(math.asin(math.sin(angle) / farthest)) if angle < 1 and math.sin(angle) < farthest else 360.0
    # Slightly wider cells make up for rounding.
    height, width = math.degrees(angle) * 1.001 + 1e-9, widest * 1.001 + 1e-9
    cells = places.withColumns({"_row": F.floor(F.col("lat") / height), "_column": F.floor(F.col("lng") / width)})
    around = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    near = sites.toDF(*[f"site_{c}" for c in sites.columns]) \
        .withColumn("_row", F.explode(F.transform(around, lambda i: F.floor(F.col("site_lat") / height) + i))) \
        .withColumn("_column", F.explode(F.transform(around, lambda i: F.floor(F.col("site_lng") / width) + i)))
    return near.join(cells, ["_row", "_column"]).drop("_row", "_column").where(
        distance_km(F.col("site_lat"), F.col("site_lng"), F.col("lat"), F.col("lng")) <= radius_km)


def orders_per_zip(t: RawTables, points: DataFrame) -> DataFrame:
    """Zip prefixes with orders and a point: ``points`` with ``n_orders``."""
    zips = customer_attributes(t.customers).select("customer_id", "zip_code_prefix")
    return distinct_orders(t.orders, ["customer_id"]).join(zips, "customer_id").groupBy("zip_code_prefix") \
        .agg(F.count(F.lit(1)).alias("n_orders")).join(points, "zip_code_prefix")


def pickup_site_plan(spark: SparkSession, root: str, sites: int = 20, radius_km: float = 25.0) -> DataFrame:
    """Up to ``sites`` zip prefixes, each covering the most orders that those before it don't reach.

    Returns rank, zip_code_prefix, lat, lng, n_new_orders and covered_share.  Only the chosen
    sites come to the driver.
    """
    t = RawTables(spark, root)
    points = stored(build_zip_centroids(t.geolocation).select("zip_code_prefix", "lat", "lng"), "zips")
    places = stored(orders_per_zip(t, points), "places")
    total = places.agg(F.sum("n_orders")).first()[0]
    reach = stored(pairs_in_reach(points, places, radius_km), "reach")
    chosen, covered, left = [], 0, reach
    while len(chosen) < sites:
        best = left.groupBy("site_zip_code_prefix", "site_lat", "site_lng").agg(F.sum("n_orders").alias("n")) \
            .orderBy(F.desc("n"), "site_zip_code_prefix").first()
        if best is None:
            break
        zip_code, lat, lng, n = best
        covered += n
        chosen.append((len(chosen) + 1, zip_code, lat, lng, n, covered / total))
        left = left.where(distance_km(F.lit(lat), F.lit(lng), F.col("lat"), F.col("lng")) > radius_km)
    return spark.createDataFrame(
        chosen, "rank int, zip_code_prefix int, lat double, lng double, n_new_orders bigint, covered_share double")
