"""Gap-free global numbering without a single-partition window.

``row_number()`` over an unpartitioned window moves every row to one task.
Instead the rows are range-partitioned and sorted on the full key (Spark's
``orderBy``: sampled bounds split even a hot timestamp across partitions),
tagged with ``monotonically_increasing_id`` (partition index in the upper
bits, position in the partition in the lower 33 bits) and checkpointed so
partition membership is fixed.  A table of rows per partition -- one row
per partition, so its size is bounded by the partition count, not by the
data -- gives each partition its starting offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.session import checkpoint_root

_LOW_BITS = (1 << 33) - 1


def sort_key(columns: Sequence[str | Column]) -> list[Column]:
    """Column names sort ascending with nulls last; given sort orders are kept."""
    return [F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in columns]


def number_rows(df: DataFrame, order_by: Sequence[str | Column], seq_col: str = "seq") -> DataFrame:
    """Append ``seq`` = 0-based position of each row under ``order_by``.

    The result is range-partitioned in ``seq`` order and each partition is
    sorted, so writing it keeps the feed order in the files.
    """
    checkpoint_root(df.sparkSession)
    tagged = df.orderBy(*sort_key(order_by)).withColumn("_rid", F.monotonically_increasing_id())
    tagged = tagged.checkpoint(eager=True)
    part = F.shiftright("_rid", 33)
    counts = tagged.groupBy(part.alias("_pid")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
    # One row per partition of ``tagged``: a proven bound for the broadcast.
    numbered = tagged.join(F.broadcast(offsets), part == F.col("_pid"), "inner")
    seq = (F.col("_base") + F.col("_rid").bitwiseAND(F.lit(_LOW_BITS))).cast("bigint")
    # A broadcast hash join streams ``tagged`` in place, so every partition
    # stays in ``seq`` order.
    return numbered.withColumn(seq_col, seq).drop("_rid", "_pid", "_base")
