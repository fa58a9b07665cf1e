"""The streaming jobs: feed delivery, daily revenue, line dedup, status counts, runs on products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from orderlake.functions.timestamps import seconds_between


def _source(spark: SparkSession, source: str, schema: T.StructType | None,
            files_per_trigger: int) -> DataFrame:
    schema = schema or spark.read.parquet(source).schema
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", files_per_trigger).parquet(source))


def _run(writer) -> StreamingQuery:
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception():
        raise query.exception()
    return query


def _overwrite(path: str):
    """Sink for a complete-mode result: each micro-batch replaces the table.

    Replaying a micro-batch writes the same complete result again, so a
    restart never double-counts.
    """
    def write(batch: DataFrame, _epoch: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


def consume_feed(spark: SparkSession, source: str, sink: str, checkpoint: str,
                 schema: T.StructType | None = None, files_per_trigger: int = 1) -> StreamingQuery:
    """Append the undelivered feed files of ``source`` to the Parquet ``sink``.

    The file sink's commit log makes every row land exactly once, across
    restarts.
    """
    stream = _source(spark, source, schema, files_per_trigger)
    return _run(stream.writeStream.format("parquet").option("path", sink)
                .option("checkpointLocation", checkpoint).outputMode("append"))


def daily_revenue_stream(spark: SparkSession, source: str, sink: str, checkpoint: str,
                         schema: T.StructType | None = None, files_per_trigger: int = 1,
                         ts: str = "order_purchase_timestamp") -> StreamingQuery:
    """Keep per-day line count and revenue up to date as lines arrive.

    Lines count however late they arrive, so the state is kept without a
    watermark; it holds one row per calendar day, bounded by the calendar.
    """
    stream = _source(spark, source, schema, files_per_trigger)
    daily = (stream.where(F.col(ts).isNotNull())
             .groupBy(F.to_date(ts).alias("day"))
             .agg(F.count(F.lit(1)).alias("n_lines"), F.sum("price").alias("revenue")))
    return _run(daily.writeStream.outputMode("complete").foreachBatch(_overwrite(sink))
                .option("checkpointLocation", checkpoint))


def dedup_lines_stream(spark: SparkSession, source: str, sink: str, checkpoint: str,
                       schema: T.StructType | None = None, files_per_trigger: int = 1) -> StreamingQuery:
    """Append each distinct line once; exact re-sent copies are dropped.

    Every delivered line must be remembered, so the state grows with the
    distinct lines; the RocksDB state store keeps it on local disk.
    """
    stream = _source(spark, source, schema, files_per_trigger)
    return _run(stream.dropDuplicates().writeStream.format("parquet").option("path", sink)
                .option("checkpointLocation", checkpoint).outputMode("append"))


def status_counts_stream(spark: SparkSession, source: str, sink: str, checkpoint: str,
                         schema: T.StructType | None = None, files_per_trigger: int = 1) -> StreamingQuery:
    """Running count of distinct orders per status; re-sent copies count once."""
    stream = _source(spark, source, schema, files_per_trigger)
    counts = (stream.select("order_status", "order_id").dropDuplicates()
              .groupBy("order_status").agg(F.count(F.lit(1)).alias("n_orders")))
    return _run(counts.writeStream.outputMode("complete").foreachBatch(_overwrite(sink))
                .option("checkpointLocation", checkpoint))


def product_purchases_stream(spark: SparkSession, source: str, sink: str, checkpoint: str,
                             schema: T.StructType | None = None, files_per_trigger: int = 1,
                             gap_seconds: int = 3600, ts: str = "order_purchase_timestamp") -> StreamingQuery:
    """Keep first and last purchase and the number of orders per product and slot of time.

    A slot is as long as the gap that ends a run, so its orders always belong to one run,
    and ``product_runs`` only has to join slots.  Late lines just update their slot.  An
    order counts once for a product, however often its lines come; the state remembers
    each pair of the two.  Every micro-batch writes its changed slots to a folder of its
    own, which a replay replaces.
    """
    start = F.lit("1970-01-01").cast("timestamp_ntz")
    slots = (_source(spark, source, schema, files_per_trigger)
             .where(F.col(ts).isNotNull()).select("product_id", "order_id", F.col(ts).alias("purchase"))
             .dropDuplicates(["product_id", "order_id"])
             .withColumn("slot", F.floor(seconds_between(start, "purchase") / gap_seconds))
             .groupBy("product_id", "slot")
             .agg(F.min("purchase").alias("first_purchase"), F.max("purchase").alias("last_purchase"),
                  F.count(F.lit(1)).alias("n_orders")))

    def write(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/batch={epoch}")

    return _run(slots.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint))


def product_runs(spark: SparkSession, sink: str, gap_seconds: int = 3600, min_orders: int = 2) -> DataFrame:
    """Runs on products: orders of one product, each less than ``gap_seconds`` after the one before.

    ``sink`` holds the slots of ``product_purchases_stream`` with the same gap.  Returns
    product_id, first_purchase, last_purchase and n_orders of runs with at least ``min_orders``.
    """
    # A slot's figures only widen, so its latest state needs no batch numbers.
    slots = spark.read.parquet(sink).groupBy("product_id", "slot").agg(
        F.min("first_purchase").alias("first_purchase"), F.max("last_purchase").alias("last_purchase"),
        F.max("n_orders").alias("n_orders"))
    in_time = Window.partitionBy("product_id").orderBy("slot")
    apart = seconds_between(F.lag("last_purchase").over(in_time), "first_purchase") >= gap_seconds
    runs = slots.withColumn("starts", F.coalesce(apart, F.lit(True)).cast("int")) \
        .withColumn("run", F.sum("starts").over(in_time))
    return runs.groupBy("product_id", "run").agg(
        F.min("first_purchase").alias("first_purchase"), F.max("last_purchase").alias("last_purchase"),
        F.sum("n_orders").alias("n_orders")).where(F.col("n_orders") >= min_orders).drop("run")


PRODUCT_RUNS_SQL = """
WITH bought AS (
    SELECT DISTINCT i.product_id, o.order_id, strptime(o.order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') AS ts
    FROM shop_orders o JOIN order_items i ON o.order_id = i.order_id WHERE o.order_purchase_timestamp IS NOT NULL),
marked AS (
    SELECT *, CASE WHEN ts < lag(ts) OVER w + INTERVAL 1 HOUR THEN 0 ELSE 1 END AS starts
    FROM bought WINDOW w AS (PARTITION BY product_id ORDER BY ts, order_id)),
runs AS (SELECT *, sum(starts) OVER (PARTITION BY product_id ORDER BY ts, order_id) AS run FROM marked)
SELECT product_id, min(ts) AS first_purchase, max(ts) AS last_purchase, count(*) AS n_orders
FROM runs GROUP BY product_id, run HAVING count(*) >= 2
"""
