"""The layered lake: bronze (landed), silver (refined) and gold (star schema).

* bronze: each raw CSV export landed as Parquet with every row and column,
  plus ``Ingestion_timestamp`` -- one stamp per run.
* silver: bronze copied unchanged except the orders' purchase time, parsed
  to a zone-free timestamp; a malformed time fails the run.
* gold: the three dimensions and the order-line fact.

Every table is addressed ``<root>/<layer>/<table>`` and replaced on each run,
so a rerun over the same input gives the same tables.  The tables of a layer change
together once all are written: a failed run leaves the layer as it was, and readers
never see half of a refresh.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.functions.timestamps import normalize_timestamp
from orderlake.plans.star import (
    build_dm_customers, build_dm_geolocation, build_dm_products, build_dm_products_english, build_ft_orders,
)
from orderlake.sources.csv import read_csv
from orderlake.sources.parquet import current_version, publish, read_table, read_version, write_part, write_table
from orderlake.tables import CATEGORY_NAMES, CUSTOMERS, GEOLOCATION, ITEMS, LAKE_TABLES, ORDERS, PRODUCTS, PURCHASE_TS

STAMP = "Ingestion_timestamp"
BRONZE, SILVER, GOLD = "bronze", "silver", "gold"
GOLD_TABLES = ("dm_customers", "dm_products", "dm_geolocation", "ft_orders")


def run_concurrently(tasks: Mapping[str, Callable[[], object]]) -> None:
    """Run independent Spark actions from a thread pool.

    Small tables leave most of a cluster idle when written one after
    another; submitting them together lets the scheduler run the jobs side
    by side.  The first failure is raised once all tasks have ended.
    """
    if not tasks:
        return
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        futures = [pool.submit(task) for task in tasks.values()]
        errors = [f.exception() for f in futures if f.exception() is not None]
    if errors:
        raise errors[0]


def write_parts(plans: Mapping[str, DataFrame], root: str, layer: str) -> dict[str, str]:
    """Write rows for several tables of a layer as concurrent Spark jobs, without publishing them.

    Returns the new folder of each table, named ``<layer>/<table>``.
    """
    parts = {}

    def write(name: str) -> None:
        parts[f"{layer}/{name}"] = write_part(plans[name], root, layer, name)

    run_concurrently({name: partial(write, name) for name in plans})
    return parts


def write_tables(spark: SparkSession, plans: Mapping[str, DataFrame], root: str, layer: str) -> None:
    """Replace tables of one layer, all at once."""
    publish(spark, root, {table: [part] for table, part in write_parts(plans, root, layer).items()})


def stamp(df: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    """Append ``Ingestion_timestamp``: ``at`` if given, else the query's start time."""
    value = F.current_timestamp() if at is None else F.lit(at).cast(T.TimestampType())
    return df.withColumn(STAMP, value)


def run_bronze(spark: SparkSession, sources: Mapping[str, str], root: str,
               at: dt.datetime | None = None, names: Sequence[str] = LAKE_TABLES) -> DataFrame:
    """Land the CSV exports of ``names`` under ``root/bronze``; ``sources`` has their paths.

    Every table of one run carries the same stamp.  Returns one row per
    landed table read back: table_name, n_rows, n_columns, stamp.
    """
    at = at or dt.datetime.now(dt.timezone.utc)
    missing = [name for name in names if name not in sources]
    if missing:
        raise ValueError(f"no source for {', '.join(missing)}")

    landed = {}

    def open_export(name: str) -> None:
        landed[name] = stamp(read_csv(spark, sources[name]), at)

    run_concurrently({name: partial(open_export, name) for name in names})  # each reads its file for the types
    write_tables(spark, landed, root, BRONZE)
    return layer_summary(spark, root, BRONZE, names, with_stamp=True)


def layer_summary(spark: SparkSession, root: str, layer: str, names, with_stamp: bool = False) -> DataFrame:
    """Row counts of written tables, read back; one aggregate job per table, unioned."""
    frames, version = [], current_version(spark, root)
    for name in names:
        df = read_version(spark, root, version, layer, name)
        aggs = [F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("n_rows"),
                F.lit(len(df.columns)).cast(T.IntegerType()).alias("n_columns")]
        if with_stamp:
            aggs.append(F.max(STAMP).alias("stamp"))
        frames.append(df.agg(*aggs))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def refine(name: str, landed: DataFrame) -> DataFrame:
    """A bronze table as it goes to silver: orders get a zone-free purchase time, others stay."""
    return normalize_timestamp(landed, PURCHASE_TS) if name == ORDERS else landed


def refine_tables(spark: SparkSession, root: str, names: Sequence[str] = LAKE_TABLES) -> None:
    """Copy bronze tables to silver.

    A malformed time stops the run and leaves the old silver tables as they were.
    """
    version = current_version(spark, root)
    write_tables(spark, {name: refine(name, read_version(spark, root, version, BRONZE, name)) for name in names},
                 root, SILVER)


def run_silver(spark: SparkSession, root: str) -> DataFrame:
    """Refine all bronze tables.  Returns the silver orders read back."""
    refine_tables(spark, root)
    return read_table(spark, root, SILVER, ORDERS).select(
        "order_id", "customer_id", "order_status", PURCHASE_TS)


def star_plans(t: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The four gold tables over the given raw or silver tables."""
    return {
        "dm_customers": build_dm_customers(t[CUSTOMERS]),
        "dm_products": build_dm_products(t[PRODUCTS]),
        "dm_geolocation": build_dm_geolocation(t[GEOLOCATION]),
        "ft_orders": build_ft_orders(t[ORDERS], t[ITEMS]),
    }


def gold_plans(spark: SparkSession, root: str, source_layer: str = SILVER) -> dict[str, DataFrame]:
    """Resolve all four gold plans; a missing input or column raises here, before any write."""
    version = current_version(spark, root)
    return star_plans({name: read_version(spark, root, version, source_layer, name) for name in LAKE_TABLES})


def run_gold(spark: SparkSession, root: str, source_layer: str = SILVER) -> DataFrame:
    """Build and write the star schema.  Returns table_name and n_rows read back."""
    plans = gold_plans(spark, root, source_layer)
    write_tables(spark, plans, root, GOLD)
    return layer_summary(spark, root, GOLD, GOLD_TABLES).select("table_name", "n_rows")


def run_products_english(spark: SparkSession, root: str) -> DataFrame:
    """Build gold ``dm_products_english`` from the silver products and category names.  Returns it read back."""
    version = current_version(spark, root)
    products, names = (read_version(spark, root, version, SILVER, name) for name in (PRODUCTS, CATEGORY_NAMES))
    write_table(build_dm_products_english(products, names), root, GOLD, "dm_products_english")
    return read_table(spark, root, GOLD, "dm_products_english")


def run_all(spark: SparkSession, sources: Mapping[str, str], root: str,
            at: dt.datetime | None = None) -> DataFrame:
    """Landing, refining and modelling in order; a failing step stops the run.

    Returns (layer, table_name, n_rows) for every table written.
    """
    bronze = run_bronze(spark, sources, root, at)
    run_silver(spark, root)
    gold = run_gold(spark, root)
    return (bronze.select(F.lit(BRONZE).alias("layer"), "table_name", "n_rows")
            .unionByName(layer_summary(spark, root, SILVER, LAKE_TABLES)
                         .select(F.lit(SILVER).alias("layer"), "table_name", "n_rows"))
            .unionByName(gold.select(F.lit(GOLD).alias("layer"), "table_name", "n_rows")))


# Fixed stamp of ``stamped_orders``, so the result repeats.
EXAMPLE_STAMP = dt.datetime(2023, 1, 1, 6, 0, 0)


def stamped_orders(spark: SparkSession, root: str, at: dt.datetime = EXAMPLE_STAMP) -> DataFrame:
    """The raw orders with ``Ingestion_timestamp`` appended, as landing does."""
    from orderlake.tables import RawTables

    return stamp(RawTables(spark, root).orders, at)
