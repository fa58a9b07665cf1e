"""Land a CSV export that has broken lines.

Sound lines go to the bronze layer.  Broken ones are set aside with their full text and a
reason, so that they can be mended and landed later.  Nothing is guessed or dropped.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.plans.layers import BRONZE, stamp, write_parts
from orderlake.sources.csv import CSV_OPTIONS, read_csv
from orderlake.sources.parquet import publish
from orderlake.tables import ORDERS, ORDERS_TEXT_SCHEMA, PURCHASE_TS

QUARANTINE = "quarantine"
_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def check_lines(spark: SparkSession, path: str, schema: T.StructType, times: Sequence[str]) -> DataFrame:
    """Return (line, reason, record) for every data line of an export with the text columns of ``schema``.

    ``reason`` is ``field_count`` for a line with more or fewer fields than the schema,
    else ``bad_time`` if a column of ``times`` is neither empty nor an existing time like
    ``2020-01-31 23:59:59``, else null.  ``record`` holds the fields.  Blank lines and
    header lines aren't data.  Fields can't hold line breaks.
    """
    read_csv(spark, path, schema)  # fails if the header isn't the declared one
    fields = T.StructType([*schema.fields, T.StructField("_broken", T.StringType())])
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
    options = {**CSV_OPTIONS, "columnNameOfCorruptRecord": "_broken"}
    lines = spark.read.text(path).select(F.regexp_replace("value", "^\ufeff", "").alias("line"))
    lines = lines.where((F.trim("line") != "") & (F.translate("line", '"', "") != ",".join(schema.names)))
    records = lines.withColumn("record", F.from_csv("line", ddl, options))

    def bad(column: str):
        text = F.col("record")[column]
        return F.coalesce(text != "", F.lit(False)) & ~(text.rlike(_TIME) & text.try_cast("timestamp_ntz").isNotNull())

    reason = F.when(F.col("record._broken").isNotNull(), "field_count")
    for column in times:
        reason = reason.when(bad(column), "bad_time")
    return records.select("line", reason.alias("reason"), "record")


def land_checked(spark: SparkSession, path: str, root: str, name: str = ORDERS,
                 schema: T.StructType = ORDERS_TEXT_SCHEMA, times: Sequence[str] = (PURCHASE_TS,),
                 at: dt.datetime | None = None) -> None:
    """Land the sound lines of an export as ``bronze/<name>`` and the broken ones as ``quarantine/<name>``.

    The quarantine table has the first column of the export, the full ``line`` and the
    ``reason``.  Both tables carry the run's stamp and are replaced together.
    """
    at = at or dt.datetime.now(dt.timezone.utc)
    checked = check_lines(spark, path, schema, times)
    sound = checked.where(F.col("reason").isNull()).select(*[F.col("record")[c].alias(c) for c in schema.names])
    key = schema.names[0]
    broken = checked.where(F.col("reason").isNotNull()).select(F.col("record")[key].alias(key), "line", "reason")
    parts = write_parts({name: stamp(sound, at)}, root, BRONZE) | write_parts({name: stamp(broken, at)}, root, QUARANTINE)
    publish(spark, root, {table: [part] for table, part in parts.items()})
