"""Approximate answers with stated error bounds, and reproducible samples.

All of these are single-pass, mergeable aggregates: HyperLogLog++ for
distinct counts, Greenwald-Khanna summaries for quantiles, Misra-Gries for
frequent items.  Their state per group is bounded, so a hot month or
product costs no more memory than a cold one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.timestamps import month_start
from orderlake.operators.sketches import frequent_items
from orderlake.plans.common import distinct_lines, distinct_orders, orders_with_person, with_purchase_ts
from orderlake.tables import PURCHASE_TS, RawTables

QUANTILES = (0.5, 0.9, 0.99)


def order_value_quantiles_approx(spark: SparkSession, root: str, rank_error: float = 0.01) -> DataFrame:
    """Per purchase month: order-value quantiles 0.5, 0.9 and 0.99 within a rank error.

    ``percentile_approx`` guarantees a rank error of ``1 / accuracy``; the
    accuracy is set ten times tighter than the stated error.
    """
    t = RawTables(spark, root)
    values = distinct_lines(t.items).groupBy("order_id").agg(
        F.coalesce(F.sum("price"), F.lit(0.0)).alias("value"))
    orders = with_purchase_ts(distinct_orders(t.orders, [PURCHASE_TS])).where(F.col("purchase_ts").isNotNull()) \
        .select("order_id", month_start("purchase_ts").alias("month")).distinct()
    accuracy = int(10 / rank_error)
    per_month = orders.join(values, "order_id", "inner").groupBy("month").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.percentile_approx("value", list(QUANTILES), accuracy).alias("_v"))
    return per_month.select(
        "month", F.posexplode(F.array(*[F.lit(q) for q in QUANTILES])).alias("_i", "q"),
        "n_orders", "_v").select("month", "q", "n_orders", F.col("_v")[F.col("_i")].alias("value"))


def distinct_buyers_approx(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Per purchase month: exact distinct orders and estimated distinct persons (HLL++)."""
    t = RawTables(spark, root)
    orders = orders_with_person(t.orders, t.customers).select(
        month_start("purchase_ts").alias("month"), "order_id", "customer_unique_id")
    # Two separate aggregates: combined with an exact distinct count, the
    # sketch would be kept once per (month, order) instead of once per month.
    n_orders = orders.groupBy("month").agg(F.count(F.lit(1)).alias("n_orders"))
    buyers = orders.groupBy("month").agg(
        F.approx_count_distinct("customer_unique_id", rsd).alias("approx_buyers"))
    return n_orders.join(buyers, "month").select("month", "n_orders", "approx_buyers")


def top_products_approx(spark: SparkSession, root: str, share: float = 0.01,
                        tolerance: float = 0.001) -> DataFrame:
    """Products above a line-share threshold, found with a bounded-memory summary.

    With ``capacity = ceil(1 / tolerance)`` counters the estimate is never
    above the true count and at most ``tolerance * N`` below it, so
    reporting ``est > (share - tolerance) * N`` includes every product over
    ``share * N`` and none at or below ``(share - tolerance) * N``.
    """
    import math

    items = RawTables(spark, root).items
    capacity = math.ceil(1 / tolerance)
    found = frequent_items(items, "product_id", capacity)
    return (found.where(F.col("est") > (share - tolerance) * F.col("total"))
            .select(F.col("item").alias("product_id"), F.col("est").alias("est_lines")))


def stratified_order_sample(spark: SparkSession, root: str, rate: float = 0.01, seed: int = 7) -> DataFrame:
    """Orders kept independently with probability ``rate``, decided by (order_id, seed).

    The decision is a hash of the id and the seed mapped to [0, 1), so a
    rerun or a different partitioning keeps the same orders.  The filter
    runs before the deduplication, shrinking the shuffle to the sample.
    Each status is sampled at the same rate, so every stratum is kept in
    proportion.
    """
    if not 0 <= rate <= 1:
        raise ValueError("rate must lie in [0, 1]")
    orders = RawTables(spark, root).orders
    h = F.xxhash64(F.lit(seed).cast("long"), F.col("order_id"))
    u = F.shiftrightunsigned(h, 11).cast("double") / float(1 << 53)
    return orders.where(u < rate).distinct()
