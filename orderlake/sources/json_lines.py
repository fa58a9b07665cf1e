"""Feed batches as JSON Lines: one line ``{"batch_id": b, "orders": [record, ...]}`` per batch.

Records keep every key; missing values (null, NaN) are written as ``null``.
Grouping is by ``batch_id``, whose groups hold at most the batch size, so
no group can grow with the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.records import record_struct


def batch_payloads(batched: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per batch: ``batch_id`` and ``orders``, the records in ``seq`` order."""
    keyed = batched.select("batch_id", F.struct(F.col("seq"), record_struct(batched, columns).alias("r"))
                           .alias("_e"))
    grouped = keyed.groupBy("batch_id").agg(F.sort_array(F.collect_list("_e")).alias("_es"))
    return grouped.select("batch_id", F.transform("_es", lambda e: e["r"]).alias("orders"))


def export_batches(batched: DataFrame, path: str, columns: Sequence[str] | None = None) -> None:
    """Write one JSON line per batch to ``path``, replacing it.

    Lines are sorted by batch within each file; a global order across
    files would cost a second shuffle of the whole payload.
    """
    cols = columns or [c for c in batched.columns if c not in ("seq", "batch_id")]
    (batch_payloads(batched, cols).sortWithinPartitions("batch_id")
     .write.mode("overwrite").option("ignoreNullFields", "false").json(path))


# Enough of the exported shape to count records without inferring the records' schema.
BATCH_LINE_SCHEMA = "batch_id BIGINT, orders ARRAY<STRING>"
