"""Delivery reports: speed per state, promise accuracy, seller handover delay.

Times are read as zone-free text ``yyyy-MM-dd HH:mm:ss``; durations are
exact second differences, so daylight-saving shifts never distort them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.functions.timestamps import month_start, parse_ntz, seconds_between
from orderlake.operators.order_stats import medians
from orderlake.plans.common import customer_attributes, distinct_lines, distinct_orders
from orderlake.tables import PURCHASE_TS, RawTables


def delivered_orders(orders: DataFrame) -> DataFrame:
    """Distinct delivered orders with purchase, delivery and estimated times."""
    d = distinct_orders(orders, ["customer_id", "order_status", PURCHASE_TS,
                                 "order_delivered_customer_date", "order_estimated_delivery_date"]).where(F.col("order_status") == "delivered").select(
        "order_id", "customer_id",
        parse_ntz(PURCHASE_TS).alias("purchase_ts"),
        parse_ntz("order_delivered_customer_date").alias("delivered_ts"),
        parse_ntz("order_estimated_delivery_date").alias("estimated_ts"))
    return d.where(F.col("purchase_ts").isNotNull() & F.col("delivered_ts").isNotNull()
                   & F.col("estimated_ts").isNotNull())


def delivery_performance_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Per buyer state: delivered orders, mean and median days, late count and share.

    The median is exact (lower middle value) and is computed from
    per-(state, duration) counts, so a hot state never gathers its values
    in one task.
    """
    t = RawTables(spark, root)
    states = customer_attributes(t.customers).select("customer_id", "state")
    d = delivered_orders(t.orders).join(states, "customer_id", "left").select(
        "order_id", "state",
        (seconds_between("purchase_ts", "delivered_ts") / 86400.0).alias("days"),
        (F.to_date("delivered_ts") > F.to_date("estimated_ts")).alias("late"))
    stats = d.groupBy("state").agg(
        F.count(F.lit(1)).alias("n_delivered"),
        F.avg("days").alias("avg_days"),
        F.count(F.when(F.col("late"), 1)).alias("n_late"))
    med = medians(d, ["state"], "days", "median_days", how="lower").select("state", "median_days")
    return (stats.join(med, stats["state"].eqNullSafe(med["state"]), "left")
            .select(stats["state"], "n_delivered", "avg_days", "median_days", "n_late",
                    (F.col("n_late") / F.col("n_delivered")).alias("late_share")))


DELIVERED_SQL = """
SELECT DISTINCT order_id, customer_id,
       strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') AS p,
       strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') AS d,
       strptime(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S') AS e
FROM (SELECT DISTINCT * FROM shop_orders)
WHERE order_status = 'delivered' AND order_purchase_timestamp IS NOT NULL
  AND order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL
"""

DELIVERY_PERFORMANCE_BY_STATE_SQL = """
WITH d AS (""" + DELIVERED_SQL + """),
c AS (SELECT customer_id, CASE WHEN count(DISTINCT customer_state) = 1 THEN min(customer_state) END AS state
      FROM customers GROUP BY customer_id),
x AS (SELECT c.state, date_diff('second', d.p, d.d) / 86400.0 AS days,
             CAST(d.d AS DATE) > CAST(d.e AS DATE) AS late
      FROM d LEFT JOIN c USING (customer_id))
SELECT state, count(*) AS n_delivered, avg(days) AS avg_days, quantile_disc(days, 0.5) AS median_days,
       count(*) FILTER (WHERE late) AS n_late, count(*) FILTER (WHERE late) / count(*) AS late_share
FROM x GROUP BY state
"""


def delivery_estimate_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Per purchase month: calendar days between promised and actual delivery."""
    d = delivered_orders(RawTables(spark, root).orders).select(
        month_start("purchase_ts").alias("month"),
        F.datediff(F.to_date("delivered_ts"), F.to_date("estimated_ts")).alias("diff"))
    return d.groupBy("month").agg(
        F.count(F.lit(1)).alias("n_delivered"),
        F.avg("diff").alias("avg_diff_days"),
        F.count(F.when(F.col("diff") < 0, 1)).alias("n_early"),
        F.count(F.when(F.col("diff") == 0, 1)).alias("n_on_time"),
        F.count(F.when(F.col("diff") > 0, 1)).alias("n_late"))


DELIVERY_ESTIMATE_ACCURACY_SQL = """
WITH d AS (""" + DELIVERED_SQL + """),
x AS (SELECT CAST(date_trunc('month', p) AS DATE) AS month,
             date_diff('day', CAST(e AS DATE), CAST(d AS DATE)) AS diff FROM d)
SELECT month, count(*) AS n_delivered, avg(diff) AS avg_diff_days,
       count(*) FILTER (WHERE diff < 0) AS n_early, count(*) FILTER (WHERE diff = 0) AS n_on_time,
       count(*) FILTER (WHERE diff > 0) AS n_late
FROM x GROUP BY month
"""


def seller_delivery_delay(spark: SparkSession, root: str) -> DataFrame:
    """Per seller: lines handed to the carrier after the shipping limit, and mean delay."""
    t = RawTables(spark, root)
    carrier = (distinct_orders(t.orders, ["order_delivered_carrier_date"])
               .select("order_id", parse_ntz("order_delivered_carrier_date").alias("carrier_ts"))
               .where(F.col("carrier_ts").isNotNull()))
    lines = (distinct_lines(t.items).where(F.col("shipping_limit_date").isNotNull())
             .select("order_id", "seller_id", "order_item_id", "product_id", "price",
                     "freight_value", parse_ntz("shipping_limit_date").alias("limit_ts")))
    j = lines.join(carrier, "order_id", "inner").select(
        "seller_id", seconds_between("limit_ts", "carrier_ts").alias("delay_s"))
    return j.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.col("delay_s") > 0, 1)).alias("n_late"),
        F.avg(F.col("delay_s") / 3600.0).alias("avg_delay_hours"),
    ).select("seller_id", "n_lines", "n_late", (F.col("n_late") / F.col("n_lines")).alias("late_share"),
             "avg_delay_hours")


SELLER_DELIVERY_DELAY_SQL = """
WITH o AS (SELECT DISTINCT order_id, strptime(order_delivered_carrier_date, '%Y-%m-%d %H:%M:%S') AS c
           FROM (SELECT DISTINCT * FROM shop_orders) WHERE order_delivered_carrier_date IS NOT NULL),
l AS (SELECT *, strptime(shipping_limit_date, '%Y-%m-%d %H:%M:%S') AS lim
      FROM (SELECT DISTINCT * FROM order_items) WHERE shipping_limit_date IS NOT NULL),
x AS (SELECT l.seller_id, date_diff('second', l.lim, o.c) AS s FROM l JOIN o USING (order_id))
SELECT seller_id, count(*) AS n_lines, count(*) FILTER (WHERE s > 0) AS n_late,
       count(*) FILTER (WHERE s > 0) / count(*) AS late_share, avg(s / 3600.0) AS avg_delay_hours
FROM x GROUP BY seller_id
"""


def seller_late_handover_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per seller and purchase month: lines handed over, how many late, and the late share.

    Shows whether a seller's handover to the carrier improves over time.
    Lines and orders are taken as in ``seller_delivery_delay``, restricted
    to orders with a purchase time.
    """
    t = RawTables(spark, root)
    orders = (distinct_orders(t.orders, [PURCHASE_TS, "order_delivered_carrier_date"])
              .select("order_id", parse_ntz(PURCHASE_TS).alias("purchase_ts"),
                      parse_ntz("order_delivered_carrier_date").alias("carrier_ts"))
              .where(F.col("purchase_ts").isNotNull() & F.col("carrier_ts").isNotNull()))
    lines = (distinct_lines(t.items).where(F.col("shipping_limit_date").isNotNull())
             .select("order_id", "seller_id", parse_ntz("shipping_limit_date").alias("limit_ts")))
    j = lines.join(orders, "order_id", "inner").select(
        "seller_id", month_start("purchase_ts").alias("month"),
        (seconds_between("limit_ts", "carrier_ts") > 0).alias("late"))
    return j.groupBy("seller_id", "month").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count(F.when(F.col("late"), 1)).alias("n_late"),
    ).withColumn("late_share", F.col("n_late") / F.col("n_lines"))


SELLER_LATE_HANDOVER_TREND_SQL = """
WITH o AS (SELECT DISTINCT order_id, strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') AS p,
                  strptime(order_delivered_carrier_date, '%Y-%m-%d %H:%M:%S') AS c
           FROM (SELECT DISTINCT * FROM shop_orders)
           WHERE order_purchase_timestamp IS NOT NULL AND order_delivered_carrier_date IS NOT NULL),
l AS (SELECT *, strptime(shipping_limit_date, '%Y-%m-%d %H:%M:%S') AS lim
      FROM (SELECT DISTINCT * FROM order_items) WHERE shipping_limit_date IS NOT NULL)
SELECT l.seller_id, CAST(date_trunc('month', o.p) AS DATE) AS month, count(*) AS n_lines,
       count(*) FILTER (WHERE o.c > l.lim) AS n_late, count(*) FILTER (WHERE o.c > l.lim) / count(*) AS late_share
FROM l JOIN o USING (order_id) GROUP BY 1, 2
"""


def order_backlog_daily(spark: SparkSession, root: str) -> DataFrame:
    """Open orders per calendar day, by the step they were waiting for.

    Each order adds one where it enters a step and takes one away where it leaves it; running
    totals over the calendar then give the open orders.  So an order costs a few rows, however
    long it stays open.  Canceled orders, unavailable ones and deliveries without a time are
    left out, as nobody knows when they ended.
    """
    status, delivered = F.col("order_status"), F.col("order_delivered_customer_date")
    times = {"bought": PURCHASE_TS, "approved": "order_approved_at", "shipped": "order_delivered_carrier_date",
             "arrived": "order_delivered_customer_date"}
    orders = distinct_orders(RawTables(spark, root).orders, ["order_status", *times.values()]).where(
        F.col(PURCHASE_TS).isNotNull() & ~status.isin("canceled", "unavailable")
        & ((status != "delivered") | delivered.isNotNull()))
    days = orders.select(*[F.to_date(parse_ntz(column)).alias(name) for name, column in times.items()])
    # The steps as (first day, day after the last one); an end is null while the step lasts.
    steps = {
        "awaiting_approval": (F.col("bought"), F.least("approved", "shipped", "arrived")),
        "awaiting_carrier": (F.when(F.col("approved").isNotNull(), F.greatest("bought", "approved")),
                             F.least("shipped", "arrived")),
        "in_transit": (F.when(F.col("shipped").isNotNull(), F.greatest("bought", "shipped")), F.col("arrived")),
    }
    moves = F.array(*[F.struct(F.lit(name).alias("step"), start.alias("start"), end.alias("end"))
                      for name, (start, end) in steps.items()])
    moves = days.select(F.explode(moves).alias("m")).select("m.*").where(
        F.col("start").isNotNull() & (F.col("end").isNull() | (F.col("start") < F.col("end"))))
    changes = moves.select("step", F.explode(F.array(
        F.struct(F.col("start").alias("day"), F.lit(1).alias("change")),
        F.struct(F.col("end").alias("day"), F.lit(-1).alias("change")))).alias("c")).select("step", "c.*")
    changes = changes.groupBy("day").agg(*[
        F.sum(F.when(F.col("step") == name, F.col("change")).otherwise(0)).alias(name) for name in steps])
    calendar = days.agg(F.min("bought").alias("first"), F.max("bought").alias("last")).where("first is not null") \
        .select(F.explode(F.sequence("first", "last")).alias("day"))
    so_far = Window.orderBy("day")  # one row per calendar day
    totals = calendar.join(changes, "day", "left").select("day", *[
        F.sum(F.coalesce(name, F.lit(0))).over(so_far).alias(name) for name in steps])
    return totals.withColumn("n_open", sum((F.col(name) for name in steps), F.lit(0).cast("bigint")))


ORDER_BACKLOG_DAILY_SQL = """
WITH o AS (
    SELECT DISTINCT order_id, order_status, CAST(order_purchase_timestamp[:10] AS DATE) AS p,
           CAST(order_approved_at[:10] AS DATE) AS a, CAST(order_delivered_carrier_date[:10] AS DATE) AS c,
           CAST(order_delivered_customer_date[:10] AS DATE) AS d
    FROM shop_orders WHERE order_purchase_timestamp IS NOT NULL AND order_status NOT IN ('canceled', 'unavailable')
      AND (order_status <> 'delivered' OR order_delivered_customer_date IS NOT NULL)),
days AS (SELECT CAST(unnest(generate_series((SELECT min(p) FROM o), (SELECT max(p) FROM o), INTERVAL 1 DAY)) AS DATE) AS day),
open AS (SELECT day, CASE WHEN c <= day THEN 't' WHEN a <= day THEN 'c' WHEN p <= day THEN 'a' END AS step
         FROM days LEFT JOIN o ON p <= day AND (d IS NULL OR d > day))
SELECT day, count(*) FILTER (step = 'a') AS awaiting_approval, count(*) FILTER (step = 'c') AS awaiting_carrier,
       count(*) FILTER (step = 't') AS in_transit, count(step) AS n_open
FROM open GROUP BY day
"""
