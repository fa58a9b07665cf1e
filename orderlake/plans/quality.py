"""Data-quality reports over the raw exports.

Every report pre-aggregates before it joins: values are counted per
distinct value (or per distinct row) first, so a hot key or a large group
of copies is one row by the time it meets another table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.session import checkpoint_root
from orderlake.tables import (
    CATEGORY_NAMES, CUSTOMERS, GEOLOCATION, ITEMS, ORDERS, PRODUCTS, RAW_TABLES, RawTables,
)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def duplicate_row_report(spark: SparkSession, root: str) -> DataFrame:
    """Per raw table: rows, distinct rows, extra copies, distinct first-column values."""
    t = RawTables(spark, root)
    frames = []
    for name in RAW_TABLES:
        df = t[name]
        first = df.columns[0]
        counts = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_k"))
        frames.append(counts.agg(
            F.lit(name).alias("table_name"),
            F.coalesce(F.sum("_k"), F.lit(0)).cast(T.LongType()).alias("n_rows"),
            F.count(F.lit(1)).alias("n_distinct_rows"),
            F.count_distinct(first).alias("n_distinct_first"),
        ).select("table_name", "n_rows", "n_distinct_rows",
                 (F.col("n_rows") - F.col("n_distinct_rows")).alias("n_extra_copies"),
                 "n_distinct_first"))
    return _union(frames)


def column_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per (table, column): rows, nulls, distinct values, blank-padded texts, text lengths.

    One aggregate per table.  Its several distinct counts are planned as an
    expand followed by a partial aggregate before the shuffle, so only
    distinct (column, value) pairs of each partition are exchanged.
    """
    t = RawTables(spark, root)
    frames = []
    for name in RAW_TABLES:
        df = t[name]
        aggs, cols = [F.count(F.lit(1)).alias("n_rows")], []
        for i, field in enumerate(df.schema.fields):
            c = F.col(field.name)
            text = isinstance(field.dataType, T.StringType)
            aggs += [
                F.count(F.when(c.isNull(), 1)).alias(f"null_{i}"),
                F.count_distinct(c).alias(f"dist_{i}"),
                (F.count(F.when(c != F.trim(c), 1)) if text else F.lit(0).cast(T.LongType()))
                .alias(f"pad_{i}"),
                (F.min(F.length(c)) if text else F.lit(None).cast(T.IntegerType())).alias(f"minl_{i}"),
                (F.max(F.length(c)) if text else F.lit(None).cast(T.IntegerType())).alias(f"maxl_{i}"),
            ]
            cols.append(F.struct(
                F.lit(field.name).alias("column_name"),
                F.col(f"null_{i}").alias("n_null"), F.col(f"dist_{i}").alias("n_distinct"),
                F.col(f"pad_{i}").alias("n_padded"),
                F.col(f"minl_{i}").cast(T.IntegerType()).alias("min_len"),
                F.col(f"maxl_{i}").cast(T.IntegerType()).alias("max_len")))
        one = df.agg(*aggs)
        frames.append(one.select(F.lit(name).alias("table_name"), "n_rows",
                                 F.explode(F.array(*cols)).alias("_c"))
                      .select("table_name", "_c.column_name", "n_rows", "_c.n_null",
                              "_c.n_distinct", "_c.n_padded", "_c.min_len", "_c.max_len"))
    return _union(frames)


# (from table, column, to table, column) of each reference between raw tables.
REFERENCES = (
    (ITEMS, "order_id", ORDERS, "order_id"),
    (ORDERS, "customer_id", CUSTOMERS, "customer_id"),
    (ITEMS, "product_id", PRODUCTS, "product_id"),
    (CUSTOMERS, "customer_zip_code_prefix", GEOLOCATION, "geolocation_zip_code_prefix"),
    (PRODUCTS, "product_category_name", CATEGORY_NAMES, "product_category_name"),
)


def referential_integrity_report(spark: SparkSession, root: str) -> DataFrame:
    """Per reference: referring rows, those without a target, distinct missing values."""
    t = RawTables(spark, root)
    frames = []
    for src, col, dst, dst_col in REFERENCES:
        values = (t[src].where(F.col(col).isNotNull())
                  .groupBy(F.col(col).alias("_v")).agg(F.count(F.lit(1)).alias("_k")))
        targets = t[dst].select(F.col(dst_col).alias("_v")).where(F.col("_v").isNotNull()).distinct()
        flagged = values.join(targets.withColumn("_hit", F.lit(True)), "_v", "left")
        frames.append(flagged.agg(
            F.lit(f"{src}.{col}->{dst}.{dst_col}").alias("reference"),
            F.coalesce(F.sum("_k"), F.lit(0)).cast(T.LongType()).alias("n_rows"),
            F.coalesce(F.sum(F.when(F.col("_hit").isNull(), F.col("_k"))), F.lit(0))
            .cast(T.LongType()).alias("n_missing"),
            F.count(F.when(F.col("_hit").isNull(), 1)).alias("n_missing_values")))
    return _union(frames)


REFERENTIAL_INTEGRITY_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{s}.{c}->{d}.{dc}' AS reference, count(*) AS n_rows,
       count(*) FILTER (WHERE {c} NOT IN (SELECT {dc} FROM {d} WHERE {dc} IS NOT NULL)) AS n_missing,
       count(DISTINCT {c}) FILTER (WHERE {c} NOT IN (SELECT {dc} FROM {d} WHERE {dc} IS NOT NULL))
         AS n_missing_values
FROM {s} WHERE {c} IS NOT NULL""" for s, c, d, dc in REFERENCES)


def key_conflict_report(spark: SparkSession, root: str) -> DataFrame:
    """Ids whose rows form two or more distinct tuples (exact copies alone are fine)."""
    t = RawTables(spark, root)
    frames = []
    for name, key in ((ORDERS, "order_id"), (CUSTOMERS, "customer_id"), (PRODUCTS, "product_id")):
        df = t[name]
        versions = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_k"))
        per_id = versions.groupBy(F.col(key).alias("id")).agg(
            F.sum("_k").cast(T.LongType()).alias("n_rows"),
            F.count(F.lit(1)).alias("n_versions"))
        frames.append(per_id.where(F.col("n_versions") >= 2).select(
            F.lit(name).alias("table_name"), "id", "n_rows", "n_versions"))
    return _union(frames)


KEY_CONFLICT_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{n}' AS table_name, {k} AS id, sum(c) AS n_rows, count(*) AS n_versions
FROM (SELECT *, count(*) AS c FROM {n} GROUP BY ALL) GROUP BY {k} HAVING count(*) >= 2"""
    for n, k in ((ORDERS, "order_id"), (CUSTOMERS, "customer_id"), (PRODUCTS, "product_id")))


def orders_without_items(spark: SparkSession, root: str) -> DataFrame:
    """Orders that no line refers to (the fact drops them)."""
    t = RawTables(spark, root)
    line_orders = t.items.select("order_id").where(F.col("order_id").isNotNull()).distinct()
    orders = t.orders.select("order_id", "order_status", "order_purchase_timestamp").distinct()
    return orders.join(line_orders, "order_id", "left_anti")


ORDERS_WITHOUT_ITEMS_SQL = """
SELECT DISTINCT order_id, order_status, order_purchase_timestamp FROM shop_orders
WHERE order_id NOT IN (SELECT order_id FROM order_items WHERE order_id IS NOT NULL)
"""


def orphan_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Distinct lines whose order id is null or matches no order, with their copy count."""
    t = RawTables(spark, root)
    counted = t.items.groupBy(*t.items.columns).agg(F.count(F.lit(1)).alias("copies"))
    order_ids = t.orders.select("order_id").where(F.col("order_id").isNotNull()).distinct()
    # A null key never matches, so the anti join keeps it.
    return counted.join(order_ids, "order_id", "left_anti").select(*t.items.columns, "copies")


ORPHAN_ORDER_LINES_SQL = """
SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value,
       count(*) AS copies
FROM order_items
WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)
GROUP BY ALL
"""


def untranslated_categories(spark: SparkSession, root: str) -> DataFrame:
    """Category values the lookup does not translate, raw and after folding."""
    t = RawTables(spark, root)
    names = t.category_names.select(F.col("product_category_name").alias("_n")).distinct()
    raw = (t.products.where(F.col("product_category_name").isNotNull())
           .groupBy(F.col("product_category_name").alias("raw"))
           .agg(F.count_distinct("product_id").alias("n_products")))
    missing = raw.join(names, raw["raw"] == names["_n"], "left_anti")
    folded = missing.withColumn("folded", F.lower(F.trim("raw")))
    matched = folded.join(names.withColumn("folded_match", F.lit(True)),
                          folded["folded"] == names["_n"], "left")
    return matched.select("raw", "folded",
                          F.coalesce("folded_match", F.lit(False)).alias("folded_match"),
                          "n_products")


UNTRANSLATED_CATEGORIES_SQL = """
WITH r AS (SELECT product_category_name AS raw, count(DISTINCT product_id) AS n_products
           FROM products WHERE product_category_name IS NOT NULL GROUP BY 1)
SELECT raw, lower(trim(raw)) AS folded,
       lower(trim(raw)) IN (SELECT product_category_name FROM category_names) AS folded_match, n_products
FROM r WHERE raw NOT IN (SELECT product_category_name FROM category_names)
"""


#: Copies of one line that are restored at once.
_RUN = 10_000

QUARANTINE_REASONS = ("null_key", "orphan", "null_price", "negative_amount", "repeat", "valid")


def classify_lines(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Every line with ``status``: the first rule it fails, or ``valid``.

    Rules in order: null order id, orphan, null price, negative price or
    freight, and repeat (of k identical rows, k-1 are repeats).  Rows are
    counted per distinct tuple first, so a large group of copies is one
    row through the join; ``explode`` then restores one row per input row, in
    runs of at most ``_RUN`` copies.
    """
    counted = items.groupBy(*items.columns).agg(F.count(F.lit(1)).alias("_k"))
    order_ids = orders.select(F.col("order_id").alias("_oid")).where(
        F.col("_oid").isNotNull()).distinct().withColumn("_known", F.lit(True))
    flagged = counted.join(order_ids, counted["order_id"] == order_ids["_oid"], "left")
    first_rule = (F.when(F.col("order_id").isNull(), "null_key")
                  .when(F.col("_known").isNull(), "orphan")
                  .when(F.col("price").isNull(), "null_price")
                  .when((F.col("price") < 0) | (F.col("freight_value") < 0), "negative_amount"))
    # A clean tuple yields one valid row and k-1 repeats; a failing tuple k failing rows.
    runs = flagged.withColumn("_rule", F.coalesce(first_rule, F.lit("repeat"))).withColumn(
        "_from", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_k") - 1, F.lit(_RUN).cast("bigint"))))
    copies = F.array_repeat("_rule", F.least(F.col("_k") - F.col("_from"), F.lit(_RUN)).cast("int"))
    statuses = F.transform(copies, lambda rule, i: F.when(
        (rule == "repeat") & (F.col("_from") + i == 0), "valid").otherwise(rule))
    return runs.select(*items.columns, F.explode(statuses).alias("status"))


def quarantine_lines(orders: DataFrame, items: DataFrame, valid_path: str,
                     quarantine_path: str) -> DataFrame:
    """Write valid lines and rejected lines (with ``reason``) as two tables.

    Returns the classified lines read back from both tables.
    """
    spark = items.sparkSession
    classified = classify_lines(orders, items)
    checkpoint_root(spark)
    tmp = classified.checkpoint(eager=True)
    tmp.where(F.col("status") == "valid").drop("status").write.mode("overwrite").parquet(valid_path)
    (tmp.where(F.col("status") != "valid").withColumnRenamed("status", "reason")
     .write.mode("overwrite").parquet(quarantine_path))
    valid = spark.read.parquet(valid_path).withColumn("status", F.lit("valid"))
    rejected = spark.read.parquet(quarantine_path).withColumnRenamed("reason", "status")
    return valid.unionByName(rejected)


def quarantine_summary(classified: DataFrame) -> DataFrame:
    return classified.groupBy("status").agg(F.count(F.lit(1)).alias("n_rows"))


def quarantine_bad_rows(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Validate raw order lines: write good and rejected lines, return counts per status.

    ``out_root`` receives ``valid_lines`` and ``quarantined_lines``; by
    default a new folder below the shared checkpoint folder.
    """
    from orderlake.session import scratch_path

    t = RawTables(spark, root)
    base = out_root or scratch_path(spark, "quarantine")
    classified = quarantine_lines(t.orders, t.items, f"{base}/valid_lines", f"{base}/quarantined_lines")
    return quarantine_summary(classified)


QUARANTINE_BAD_ROWS_SQL = """
WITH c AS (SELECT *, count(*) AS k FROM order_items GROUP BY ALL),
f AS (SELECT k, CASE WHEN order_id IS NULL THEN 'null_key'
                     WHEN order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL) THEN 'orphan'
                     WHEN price IS NULL THEN 'null_price'
                     WHEN price < 0 OR freight_value < 0 THEN 'negative_amount' END AS r FROM c)
SELECT status, sum(n) AS n_rows FROM (
  SELECT coalesce(r, 'valid') AS status, CASE WHEN r IS NULL THEN 1 ELSE k END AS n FROM f
  UNION ALL SELECT 'repeat', k - 1 FROM f WHERE r IS NULL AND k > 1)
GROUP BY status
"""

# Columns of the raw tables that are not text.
NON_TEXT_COLUMNS = {
    ITEMS: ("order_item_id", "price", "freight_value"),
    CUSTOMERS: ("customer_zip_code_prefix",),
    PRODUCTS: ("product_name_lenght", "product_description_lenght", "product_photos_qty",
               "product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm"),
    GEOLOCATION: ("geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng"),
}


def _profile_sql() -> str:
    from orderlake.tables import (
        CUSTOMER_COLUMNS, GEOLOCATION_COLUMNS, ITEM_COLUMNS, ORDER_COLUMNS, PRODUCT_COLUMNS,
    )
    columns = {ORDERS: ORDER_COLUMNS, ITEMS: ITEM_COLUMNS, CUSTOMERS: CUSTOMER_COLUMNS,
               PRODUCTS: PRODUCT_COLUMNS, GEOLOCATION: GEOLOCATION_COLUMNS,
               CATEGORY_NAMES: ("product_category_name", "product_category_name_english")}
    parts = []
    for table, cols in columns.items():
        for c in cols:
            if c in NON_TEXT_COLUMNS.get(table, ()):
                pad, low, high = "0", "NULL", "NULL"
            else:
                pad = f"count(*) FILTER (WHERE {c} <> trim({c}))"
                low, high = f"min(length({c}))", f"max(length({c}))"
            parts.append(
                f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS n_rows, "
                f"count(*) FILTER (WHERE {c} IS NULL) AS n_null, count(DISTINCT {c}) AS n_distinct, "
                f"CAST({pad} AS BIGINT) AS n_padded, CAST({low} AS INTEGER) AS min_len, "
                f"CAST({high} AS INTEGER) AS max_len FROM {table}")
    return "\nUNION ALL ".join(parts)


COLUMN_NULL_PROFILE_SQL = _profile_sql()

DUPLICATE_ROW_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{n}' AS table_name, (SELECT count(*) FROM {n}) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM {n})) AS n_distinct_rows,
       (SELECT count(*) FROM {n}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {n})) AS n_extra_copies,
       (SELECT count(DISTINCT {f}) FROM {n}) AS n_distinct_first"""
    for n, f in ((ORDERS, "order_id"), (ITEMS, "order_id"), (CUSTOMERS, "customer_id"),
                 (PRODUCTS, "product_id"), (GEOLOCATION, "geolocation_zip_code_prefix"),
                 (CATEGORY_NAMES, "product_category_name")))
