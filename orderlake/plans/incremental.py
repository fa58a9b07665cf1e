"""Keep the lake up to date from newly arrived exports only.

A delivery is a set of export files with a name.  Its rows are landed, refined and added
to the gold tables as new folders; rows of earlier deliveries are neither read from their
exports nor written again.  One new version publishes all of it together with the
delivery's name.  A failed delivery therefore leaves nothing behind and can be given
again, and one that is already in changes nothing.

What a delivery adds:

* to a dimension, its distinct records that the dimension doesn't hold yet;
* to the fact, its orders joined to all lines, and all earlier orders joined to its lines.
  An order and its lines may come in any deliveries, and repeated rows multiply just as in
  a full join.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from orderlake.plans.layers import BRONZE, GOLD, SILVER, refine, stamp, star_plans, write_parts
from orderlake.plans.star import build_ft_orders
from orderlake.sources.csv import read_csv
from orderlake.sources.parquet import (
    Version, current_version, publish, read_version, write_part,
)
from orderlake.tables import EXPORT_SCHEMAS, ITEMS, LAKE_TABLES, ORDERS

FACT = "ft_orders"


def _not_in(new: DataFrame, held: DataFrame) -> DataFrame:
    """Rows of ``new`` that ``held`` lacks, nulls being equal.

    ``held`` is first reduced to the ids in ``new``, so a small delivery is broadcast and
    the whole dimension isn't shuffled.
    """
    key = new.columns[0]
    ids = new.select(new[key].alias("_id")).distinct()
    near = held.join(ids, held[key].eqNullSafe(ids["_id"]), "left_semi").toDF(*[f"_{c}" for c in held.columns])
    return new.join(near, reduce(lambda a, b: a & b, [new[c].eqNullSafe(near[f"_{c}"]) for c in new.columns]), "left_anti")


def take_delivery(spark: SparkSession, root: str, delivery: str, sources: Mapping[str, str],
                  at: dt.datetime | None = None) -> bool:
    """Bring the exports of ``sources`` (table name -> path) into all layers under ``root``.

    Tables may be missing from a delivery.  The exports need the declared columns and types.
    Returns whether the delivery was new.
    """
    before = current_version(spark, root)
    if delivery in before.deliveries:
        return False
    at = at or dt.datetime.now(dt.timezone.utc)
    added = write_parts({name: stamp(read_csv(spark, path, EXPORT_SCHEMAS[name]), at)
                         for name, path in sources.items()}, root, BRONZE)

    def new_rows(layer: str, name: str) -> DataFrame:
        return read_version(spark, root, Version(tables={t: [part] for t, part in added.items()}), layer, name)

    added |= write_parts({name: refine(name, new_rows(BRONZE, name)) for name in sources}, root, SILVER)

    def held_rows(layer: str, name: str, like: DataFrame) -> DataFrame:
        return read_version(spark, root, before, layer, name) if f"{layer}/{name}" in before.tables else like.limit(0)

    empty = {name: spark.createDataFrame([], EXPORT_SCHEMAS[name]) for name in LAKE_TABLES}
    new = {name: new_rows(SILVER, name) if name in sources else refine(name, empty[name]) for name in LAKE_TABLES}
    gold = star_plans(new)
    gold = {name: _not_in(rows, held_rows(GOLD, name, rows)) for name, rows in gold.items() if name != FACT}
    old = {name: held_rows(SILVER, name, new[name]) for name in (ORDERS, ITEMS)}
    lines = old[ITEMS].unionByName(new[ITEMS], allowMissingColumns=True)
    gold[FACT] = build_ft_orders(new[ORDERS], lines).union(build_ft_orders(old[ORDERS], new[ITEMS]))
    added |= write_parts(gold, root, GOLD)
    publish(spark, root, {table: [*before.tables.get(table, []), part] for table, part in added.items()}, [delivery])
    return True


def merge_parts(spark: SparkSession, root: str, most: int = 50) -> None:
    """Rewrite tables that have more than ``most`` folders as one, so that reads stay fast."""
    before = current_version(spark, root)
    merged = {}
    for table, parts in before.tables.items():
        if len(parts) > most:
            layer, name = table.split("/")
            merged[table] = [write_part(read_version(spark, root, before, layer, name), root, layer, name)]
    if merged:
        publish(spark, root, merged)
