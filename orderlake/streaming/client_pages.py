"""Load what a polling feed client receives back into tables of orders and order lines.

Each answer is a JSON object with up to a page of records under ``orders``.  The feed starts
again at its end, and clients ask again after errors, so the same records come many times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.plans.feed import build_feed_lines
from orderlake.tables import EXPORT_SCHEMAS, ITEMS, ORDERS

_RECORD = T.StructType([*EXPORT_SCHEMAS[ITEMS], *[f for f in EXPORT_SCHEMAS[ORDERS] if f.name != "order_id"]])
ANSWER_SCHEMA = T.StructType([T.StructField("orders", T.ArrayType(_RECORD))])


def ingest_answers(spark: SparkSession, source: str, lake: str, checkpoint: str, files_per_trigger: int = 100) -> None:
    """Store each order and each line in the answer files of ``source`` once, below ``lake``.

    The tables ``shop_orders`` and ``order_items`` get the columns of the exports of these
    names.  Answers without records add nothing; a broken one stops the load, which goes on
    from there once it is mended.  The streams' state remembers a digest of every stored row.
    """
    for table in (ORDERS, ITEMS):
        answers = spark.readStream.schema(ANSWER_SCHEMA).option("mode", "FAILFAST") \
            .option("maxFilesPerTrigger", files_per_trigger).json(source)
        columns = EXPORT_SCHEMAS[table].names
        rows = answers.select(F.explode("orders").alias("record")).select(*[f"record.{c}" for c in columns])
        # Nulls are left out of the JSON object, but its names tell which.
        digest = F.unhex(F.md5(F.to_json(F.struct(*columns))))
        rows.withColumn("_digest", digest).dropDuplicates(["_digest"]).drop("_digest").writeStream.format("parquet").option("path", f"{lake}/{table}") \
            .option("checkpointLocation", f"{checkpoint}/{table}").trigger(availableNow=True).start().awaitTermination()


def received_lines(spark: SparkSession, lake: str) -> DataFrame:
    """The stored lines joined to their orders, as in the feed."""
    orders, items = [spark.read.schema(EXPORT_SCHEMAS[t]).parquet(f"{lake}/{t}") for t in (ORDERS, ITEMS)]
    return build_feed_lines(orders, items)
