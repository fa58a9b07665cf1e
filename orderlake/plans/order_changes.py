"""Keep orders and the order-line fact current from change exports.

A change export holds the orders that are new or have moved on since the export before
it, each as it was at the export's cut-off.  Exports are merged into one table with a row
per order, in which the version with the latest cut-off wins.  They may come late, in any
order, several at once, or again: the ledger knows the cut-offs that are in.

Orders and fact are stored in one folder per purchase month.  A merge reads and rewrites
only the months that its exports touch, and publishes both tables as one version.  An
order's purchase time therefore mustn't change from one export to the next.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.timestamps import parse_ntz
from orderlake.plans.layers import GOLD, SILVER
from orderlake.plans.star import build_ft_orders
from orderlake.sources.csv import read_csv
from orderlake.sources.parquet import current_version, publish, read_table, read_version, table_path, write_part
from orderlake.tables import ITEMS, ORDER_COLUMNS, ORDERS_TEXT_SCHEMA, PURCHASE_TS

CURRENT_ORDERS = "current_orders"
FACT = "ft_orders"
_MONTH = "month"


def _with_month(rows: DataFrame) -> DataFrame:
    time = F.col(PURCHASE_TS)
    if rows.schema[PURCHASE_TS].dataType.simpleString() == "string":
        time = parse_ntz(PURCHASE_TS)
    return rows.withColumn(_MONTH, F.coalesce(F.date_format(time, "yyyy-MM"), F.lit("none")))


def _write_months(rows: DataFrame, root: str, layer: str, name: str) -> list[str]:
    """Write rows into a folder per month, without publishing them; returns the new folders."""
    part = uuid.uuid4().hex
    path = f"{table_path(root, layer, name)}/{part}"
    # Rebalancing gives a month few files, and a large month several tasks.
    rows = _with_month(rows).hint("rebalance", _MONTH)
    rows.write.partitionBy(_MONTH).parquet(path)
    written = rows.sparkSession.read.schema(rows.schema).parquet(path).select(_MONTH).distinct().collect()
    return [f"{part}/{_MONTH}={r[_MONTH]}" for r in written]


def _month_of(part: str) -> str:
    return part.partition("=")[2]


def merge_order_changes(spark: SparkSession, root: str, exports: Mapping[dt.datetime, str]) -> int:
    """Merge change exports (cut-off -> path of a CSV export) into the lake under ``root``.

    ``silver/current_orders`` gets the orders, with ``n_versions``, the number of exports
    that held the order, and ``last_change``, the cut-off of the latest one.
    ``gold/ft_orders`` is their join to ``silver/order_items``, which has to exist.
    Repeated rows of an export count once.  Returns the number of exports that were new;
    the others aren't read.
    """
    before = current_version(spark, root)
    names = {f"order changes to {at.isoformat(sep=' ')}": (at, path) for at, path in exports.items()}
    new = {name: export for name, export in names.items() if name not in before.deliveries}
    if not new:
        return 0
    changes = reduce(DataFrame.union, [
        read_csv(spark, path, ORDERS_TEXT_SCHEMA).withColumn("last_change", F.lit(at.isoformat(sep=" ")).cast("timestamp_ntz"))
        for at, path in new.values()])
    months = {r[_MONTH] for r in _with_month(changes).select(_MONTH).distinct().collect()}

    # One aggregate merges new and stored versions.  An order's set of cut-offs is no larger than this delivery.
    rows = changes.withColumns({"_before": F.lit(0).cast("bigint"), "_cut_off": F.col("last_change")})
    old = before.tables.get(f"{SILVER}/{CURRENT_ORDERS}", [])
    touched = [part for part in old if _month_of(part) in months]
    if touched:
        stored = spark.read.parquet(*[f"{table_path(root, SILVER, CURRENT_ORDERS)}/{part}" for part in touched])
        rows = rows.union(stored.select(*ORDER_COLUMNS, "last_change", "n_versions", F.lit(None).cast("timestamp_ntz")))
    merged = rows.groupBy("order_id").agg(
        F.max_by(F.struct(*ORDER_COLUMNS[1:]), "last_change").alias("_latest"),
        (F.sum("_before") + F.size(F.collect_set("_cut_off"))).alias("n_versions"),
        F.max("last_change").alias("last_change"),
    ).select("order_id", "_latest.*", "n_versions", "last_change")
    orders = _write_months(merged, root, SILVER, CURRENT_ORDERS)

    current = spark.read.parquet(*[f"{table_path(root, SILVER, CURRENT_ORDERS)}/{part}" for part in orders])
    lines = read_version(spark, root, before, SILVER, ITEMS)
    fact = _write_months(build_ft_orders(current, lines), root, GOLD, FACT)
    orders += [part for part in old if _month_of(part) not in months]
    fact += [part for part in before.tables.get(f"{GOLD}/{FACT}", []) if _month_of(part) not in months | {""}]
    if not fact:  # no order has a line yet
        fact = [write_part(build_ft_orders(current, lines).limit(0), root, GOLD, FACT)]
    publish(spark, root, {f"{SILVER}/{CURRENT_ORDERS}": orders, f"{GOLD}/{FACT}": fact}, new)
    return len(new)


def current_orders(spark: SparkSession, root: str) -> DataFrame:
    """The merged orders, with the date of their last change."""
    return read_table(spark, root, SILVER, CURRENT_ORDERS).withColumn("last_change", F.to_date("last_change"))
