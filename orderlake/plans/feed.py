"""The chronological order-line feed.

Lines are joined to their orders (line columns first), sorted oldest first
with nulls last on every key part, numbered ``0..n-1`` without gaps and cut
into batches of ``size`` lines.  Numbering never uses a single-partition
window (see ``operators.sequence``), and the stored feed stays sorted by
``seq`` so a page read is a range filter that Parquet statistics prune.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.functions.records import json_records
from orderlake.functions.timestamps import normalize_timestamp
from orderlake.operators.joins import order_lines
from orderlake.operators.sequence import number_rows, sort_key
from orderlake.sources.parquet import write_path
from orderlake.tables import PURCHASE_TS, RawTables

DEFAULT_BATCH = 100

# Total order of the feed; rows equal on all of it are identical copies.
FEED_ORDER = (
    PURCHASE_TS, "order_id", "order_item_id", "product_id", "seller_id",
    "shipping_limit_date", "price", "freight_value",
)
SEQUENCE_COLUMNS = ("order_id", "order_item_id", "product_id", "seller_id", "price",
                    PURCHASE_TS, "seq")


def _check_size(size: int) -> None:
    if size < 1:
        raise ValueError(f"batch size must be at least 1, got {size}")


def build_feed_lines(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Every line joined to its order, line columns first, purchase time as a time."""
    return normalize_timestamp(order_lines(items, orders), PURCHASE_TS)


def chronological(df: DataFrame, order_by=FEED_ORDER) -> DataFrame:
    """Sort oldest first, nulls last on every part."""
    return df.orderBy(*sort_key(order_by))


def sequence(df: DataFrame, order_by=FEED_ORDER) -> DataFrame:
    """Number rows 0..n-1 in feed order (column ``seq``)."""
    return number_rows(df, order_by, "seq")


def assign_batches(feed: DataFrame, size: int = DEFAULT_BATCH) -> DataFrame:
    """``batch_id = seq div size``."""
    _check_size(size)
    return feed.withColumn("batch_id", F.floor(F.col("seq") / F.lit(size)).cast(T.LongType()))


def page(feed: DataFrame, offset: int = 0, size: int = DEFAULT_BATCH) -> DataFrame:
    """Rows at positions ``offset <= seq < offset + size``."""
    _check_size(size)
    if offset < 0:
        raise ValueError(f"offset must not be negative, got {offset}")
    return feed.where((F.col("seq") >= offset) & (F.col("seq") < offset + size))


def batch_manifest(batched: DataFrame, size: int = DEFAULT_BATCH) -> DataFrame:
    """One row per batch: rows in it, the next offset to ask for, and the total."""
    _check_size(size)
    per_batch = batched.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n_rows"))
    # The feed total is the sum of the batch counts, as a scalar subquery.
    total = per_batch.agg(F.sum("n_rows").cast(T.LongType())).scalar()
    return per_batch.select(
        "batch_id", "n_rows",
        ((F.col("batch_id") + 1) * F.lit(size)).cast(T.LongType()).alias("next_offset"),
        total.alias("total_rows"))


def manifest_for_rows(spark: SparkSession, n_rows: int, size: int = DEFAULT_BATCH) -> DataFrame:
    """The batch manifest of a feed of ``n_rows`` rows, without numbering it.

    Every batch holds ``size`` rows except the last, so the manifest follows
    from the row count.  Batch ids are generated by ``spark.range`` across
    the cluster's default parallelism.
    """
    _check_size(size)
    n_batches = -(-n_rows // size)
    ids = spark.range(0, n_batches).withColumnRenamed("id", "batch_id")
    start = F.col("batch_id") * F.lit(size)
    return ids.select(
        "batch_id",
        F.least(F.lit(size).cast(T.LongType()), F.lit(n_rows) - start).alias("n_rows"),
        (start + F.lit(size)).alias("next_offset"),
        F.lit(n_rows).cast(T.LongType()).alias("total_rows"))


def build_feed(orders: DataFrame, items: DataFrame, size: int = DEFAULT_BATCH) -> DataFrame:
    """Feed lines with ``seq`` and ``batch_id``."""
    return assign_batches(sequence(build_feed_lines(orders, items)), size)


def write_feed(feed: DataFrame, path: str) -> None:
    """Store the feed; its partitions are already in ``seq`` order."""
    write_path(feed, path)


def read_page(spark: SparkSession, feed_path: str, offset: int = 0, size: int = DEFAULT_BATCH) -> DataFrame:
    """One page read from a stored feed.

    The stored files hold contiguous ``seq`` ranges, so the range filter is
    pushed to the Parquet scan and row groups outside the page are skipped
    by their statistics: a client poll reads one page, not the feed.
    """
    return page(spark.read.parquet(feed_path), offset, size)


# ---- queries over the raw tables ---------------------------------------------

def _numbered(spark: SparkSession, root: str) -> DataFrame:
    t = RawTables(spark, root)
    return sequence(build_feed_lines(t.orders, t.items))


def feed_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Feed input: lines joined to orders with all columns of both sides."""
    t = RawTables(spark, root)
    return build_feed_lines(t.orders, t.items)


def feed_first_rows(spark: SparkSession, root: str, k: int = 1000) -> DataFrame:
    """The oldest ``k`` lines with their 0-based rank (a top-k report).

    ``orderBy(...).limit(k)`` plans as a per-partition top-k followed by a
    merge of ``k`` rows per partition, never a full sort.
    """
    if k < 0:
        raise ValueError(f"k must not be negative, got {k}")
    first = chronological(feed_order_lines(spark, root)).limit(k)
    # At most k rows remain, so one ordered window over them is bounded by k.
    rank = F.row_number().over(Window.orderBy(*sort_key(FEED_ORDER))) - 1
    return first.select("order_id", "order_item_id", "product_id", "price", PURCHASE_TS,
                        rank.cast(T.LongType()).alias("rank"))


def feed_sequence(spark: SparkSession, root: str) -> DataFrame:
    """Every feed line numbered 0..n-1 in chronological order.

    Only the sort key is sorted and stored; it holds every column of the result.
    """
    return sequence(feed_order_lines(spark, root).select(*FEED_ORDER)).select(*SEQUENCE_COLUMNS)


def feed_page(spark: SparkSession, root: str, offset: int = 0, size: int = DEFAULT_BATCH) -> DataFrame:
    """One page of the feed, as a polling client receives it.

    Lines are counted per purchase day first.  Only the days that hold the page are
    sorted and numbered.
    """
    _check_size(size)
    if offset < 0:
        raise ValueError(f"offset must not be negative, got {offset}")
    lines = feed_order_lines(spark, root).select(*FEED_ORDER)
    # Lines without a purchase time come last.
    day = F.coalesce(F.unix_date(F.to_date(PURCHASE_TS)), F.lit(2**31 - 1))
    days = lines.groupBy(day.alias("_day")).agg(F.count(F.lit(1)).alias("_n"))
    # One row per calendar day, so this window is small.
    earlier = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    first, last, before = days.where((F.col("_before") < offset + size) & (F.col("_before") + F.col("_n") > offset)) \
        .agg(F.min("_day"), F.max("_day"), F.min("_before")).first()
    held = lines.where(day.between(first, last)) if first is not None else lines.where(F.lit(False))
    numbered = sequence(held).withColumn("seq", F.col("seq") + F.lit(before or 0).cast("bigint"))
    return page(numbered.select(*SEQUENCE_COLUMNS), offset, size)


def feed_batches(spark: SparkSession, root: str, size: int = DEFAULT_BATCH) -> DataFrame:
    """The numbered feed cut into consecutive batches."""
    _check_size(size)
    return assign_batches(feed_sequence(spark, root), size)


def feed_manifest(spark: SparkSession, root: str, size: int = DEFAULT_BATCH) -> DataFrame:
    """Rows per batch, next offset and total rows of the feed.

    Only the feed's row count is needed (a join and a count, no sort): the
    numbering fixes which rows fall in a batch, not how many.
    """
    _check_size(size)
    t = RawTables(spark, root)
    return manifest_for_rows(spark, build_feed_lines(t.orders, t.items).count(), size)


def feed_json_records(spark: SparkSession, root: str) -> DataFrame:
    """Each feed line as a JSON object text with explicit nulls."""
    numbered = _numbered(spark, root)
    columns = [c for c in numbered.columns if c != "seq"]
    return json_records(numbered, columns).select("seq", "record")


FEED_ORDER_LINES_SQL = """
SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id, i.shipping_limit_date, i.price,
       i.freight_value, o.customer_id, o.order_status,
       strptime(o.order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') AS order_purchase_timestamp,
       o.order_approved_at, o.order_delivered_carrier_date, o.order_delivered_customer_date,
       o.order_estimated_delivery_date
FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id
"""

_FEED_ORDER_SQL = ", ".join(f"{c} NULLS LAST" for c in FEED_ORDER)

FEED_NUMBERED_SQL = f"""
SELECT *, row_number() OVER (ORDER BY {_FEED_ORDER_SQL}) - 1 AS seq FROM ({FEED_ORDER_LINES_SQL})
"""

FEED_SEQUENCE_SQL = f"""
SELECT order_id, order_item_id, product_id, seller_id, price, order_purchase_timestamp, seq
FROM ({FEED_NUMBERED_SQL})
"""

FEED_FIRST_ROWS_SQL = f"""
SELECT order_id, order_item_id, product_id, price, order_purchase_timestamp, seq AS rank
FROM ({FEED_NUMBERED_SQL}) WHERE seq < 1000
"""

FEED_PAGE_SQL = f"SELECT * FROM ({FEED_SEQUENCE_SQL}) WHERE seq >= 0 AND seq < 100"

FEED_BATCHES_SQL = f"SELECT *, seq // 100 AS batch_id FROM ({FEED_SEQUENCE_SQL})"

FEED_MANIFEST_SQL = f"""
SELECT seq // 100 AS batch_id, count(*) AS n_rows, (seq // 100 + 1) * 100 AS next_offset,
       (SELECT count(*) FROM ({FEED_ORDER_LINES_SQL})) AS total_rows
FROM ({FEED_SEQUENCE_SQL}) GROUP BY 1
"""


def order_feed_build(spark: SparkSession, root: str, out: str | None = None,
                     size: int = DEFAULT_BATCH) -> DataFrame:
    """Build the chronological feed with ``seq`` and ``batch_id`` and write it as a table.

    ``out`` defaults to a new folder below the shared checkpoint folder.
    Returns the written table read back.
    """
    from orderlake.session import scratch_path

    t = RawTables(spark, root)
    path = out or scratch_path(spark, "feed")
    write_feed(build_feed(t.orders, t.items, size), path)
    return spark.read.parquet(path)


def order_feed_export(spark: SparkSession, root: str, out: str | None = None,
                      size: int = DEFAULT_BATCH) -> DataFrame:
    """Export the feed as JSON Lines, one line per batch; return per-batch counts read back."""
    from orderlake.session import scratch_path
    from orderlake.sources.json_lines import BATCH_LINE_SCHEMA, export_batches

    t = RawTables(spark, root)
    path = out or scratch_path(spark, "feed-json")
    export_batches(build_feed(t.orders, t.items, size), path)
    lines = spark.read.schema(BATCH_LINE_SCHEMA).json(path)
    n = F.size("orders").cast(T.LongType())
    first = (F.col("batch_id") * F.lit(size)).cast(T.LongType())
    return lines.select(F.col("batch_id").cast(T.LongType()).alias("batch_id"),
                        n.alias("n_records"), first.alias("first_seq"),
                        (first + n - 1).alias("last_seq"))

ORDER_FEED_BUILD_SQL = f"SELECT *, seq // 100 AS batch_id FROM ({FEED_NUMBERED_SQL})"

ORDER_FEED_EXPORT_SQL = f"""
SELECT seq // 100 AS batch_id, count(*) AS n_records, min(seq) AS first_seq, max(seq) AS last_seq
FROM ({FEED_NUMBERED_SQL}) GROUP BY 1
"""
