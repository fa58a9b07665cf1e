"""The delivery time that a shop can promise per zip prefix, judged by past orders nearby.

A zip prefix is judged by its nearest neighbours with orders, as many as it takes to get
enough of them.  They are searched in circles that get three times as wide each round.  Most zip
prefixes are done after the first circles, so wide ones are only drawn in thinly settled areas.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.plans.common import customer_attributes
from orderlake.plans.coverage import EARTH_KM, distance_km, pairs_in_reach
from orderlake.plans.delivery import DELIVERED_SQL, delivered_orders
from orderlake.plans.geo import ZIP_CENTROIDS_SQL, build_zip_centroids
from orderlake.session import stored
from orderlake.tables import RawTables

FIRST_RADIUS_KM = 10.0


def neighbourhoods(points: DataFrame, places: DataFrame, min_orders: int,
                   radius_km: float = FIRST_RADIUS_KM) -> DataFrame:
    """For each zip prefix of ``points``, the nearest of ``places`` that together hold ``min_orders``.

    Both have zip_code_prefix, lat and lng, ``places`` also n_orders, at least 1.  Returns
    (site, zip_code_prefix); equally near places are taken by zip prefix.  If all places
    hold fewer orders, each neighbourhood is all of them.
    """
    left, found = points, None
    nearest = Window.partitionBy("site_zip_code_prefix").orderBy("_km", "zip_code_prefix")
    while True:
        near = pairs_in_reach(left, places, radius_km).withColumn(
            "_km", distance_km(F.col("site_lat"), F.col("site_lng"), F.col("lat"), F.col("lng")))
        upto = F.sum("n_orders").over(nearest.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        # A place holds at least one order, so no more than min_orders places of a site are kept.
        taken = stored(near.withColumn("_upto", upto).where(F.col("_upto") - F.col("n_orders") < min_orders).select(
            F.col("site_zip_code_prefix").alias("site"), "zip_code_prefix", "_upto"), "near")
        everywhere = radius_km >= math.pi * EARTH_KM
        done = taken.groupBy("site").agg(F.max("_upto").alias("_n")).where(F.lit(everywhere) | (F.col("_n") >= min_orders))
        kept = taken.join(done, "site", "left_semi").select("site", "zip_code_prefix")
        found = kept if found is None else found.union(kept)
        if everywhere:
            return found
        left = stored(left.join(done, left["zip_code_prefix"] == done["site"], "left_anti"), "left")
        if left.isEmpty():
            return found
        radius_km *= 3


def delivery_promise_by_zip(spark: SparkSession, root: str, percent: float = 95, min_orders: int = 100) -> DataFrame:
    """Per zip prefix, the fewest days within which ``percent`` of the orders nearby were delivered.

    Returns zip_code_prefix, n_zips and n_orders, the zip prefixes and delivered orders it is
    judged by, and promise_days.  Orders are counted per zip prefix and days first.
    """
    if not 0 < percent <= 100 or min_orders < 1:
        raise ValueError("percent must be above 0 and up to 100, min_orders at least 1")
    t = RawTables(spark, root)
    points = stored(build_zip_centroids(t.geolocation).select("zip_code_prefix", "lat", "lng"), "zips")
    zips = customer_attributes(t.customers).select("customer_id", "zip_code_prefix")
    days = stored(delivered_orders(t.orders).join(zips, "customer_id").groupBy(
        "zip_code_prefix", F.datediff(F.to_date("delivered_ts"), F.to_date("purchase_ts")).alias("days"))
        .agg(F.count(F.lit(1)).alias("n")).join(points.select("zip_code_prefix"), "zip_code_prefix", "left_semi"), "days")
    per_zip = days.groupBy("zip_code_prefix").agg(F.sum("n").alias("n_orders"))
    places = stored(per_zip.join(points, "zip_code_prefix"), "places")
    near = neighbourhoods(points, places, min_orders)
    judged = near.join(days, "zip_code_prefix").groupBy("site", "days").agg(F.sum("n").alias("n"))
    # One row per site and number of days, so a window is no longer than the calendar.
    site = Window.partitionBy("site")
    upto = F.sum("n").over(site.orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    promise = judged.withColumns({"_upto": upto, "_all": F.sum("n").over(site)}).groupBy("site").agg(
        F.max("_all").alias("n_orders"),
        F.min(F.when(F.col("_upto") * 100 >= F.col("_all") * percent, F.col("days"))).alias("promise_days"))
    return near.groupBy("site").agg(F.count(F.lit(1)).alias("n_zips")).join(promise, "site").select(
        F.col("site").alias("zip_code_prefix"), "n_zips", "n_orders", "promise_days")


#: Compares every zip prefix with every other, so it only suits small tables.
DELIVERY_PROMISE_BY_ZIP_SQL = f"""
WITH points AS MATERIALIZED ({ZIP_CENTROIDS_SQL}),
homes AS (SELECT customer_id, min(customer_zip_code_prefix) AS zip FROM customers GROUP BY 1),
delivered AS MATERIALIZED (
    SELECT h.zip, date_diff('day', CAST(o.p AS DATE), CAST(o.d AS DATE)) AS days
    FROM ({DELIVERED_SQL}) o JOIN homes h USING (customer_id) JOIN points z ON z.zip_code_prefix = h.zip),
places AS (SELECT zip, count(*) AS n FROM delivered GROUP BY 1),
pairs AS (
    SELECT a.zip_code_prefix AS site, p.zip, p.n,
           asin(sqrt(least(1, pow(sin(radians(b.lat - a.lat) / 2), 2)
                + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lng - a.lng) / 2), 2)))) AS far
    FROM points a CROSS JOIN places p JOIN points b ON b.zip_code_prefix = p.zip),
near AS MATERIALIZED (
    SELECT site, zip FROM (SELECT *, sum(n) OVER (PARTITION BY site ORDER BY far, zip ROWS UNBOUNDED PRECEDING) - n AS before
                           FROM pairs) WHERE before < 100)
SELECT site AS zip_code_prefix, count(DISTINCT zip) AS n_zips, count(*) AS n_orders,
       CAST(quantile_disc(days, 0.95) AS INTEGER) AS promise_days
FROM near JOIN delivered USING (zip) GROUP BY 1
"""
