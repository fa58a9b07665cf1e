"""Exact order statistics per group, robust to hot groups.

A median needs the sorted values of its group.  Collecting them would put a
hot group into one task's memory, so the values are first reduced to
``(group, value, count)`` with a partial aggregate.  The window that then
accumulates the counts runs over distinct values only, whose number is
bounded by the value domain (prices in cents, times in seconds), not by
the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _positions(df: DataFrame, groups: Sequence[str], value: str, weight: str | None) -> DataFrame:
    count = F.count(F.lit(1)) if weight is None else F.sum(weight)
    counts = (df.where(F.col(value).isNotNull())
              .groupBy(*groups, value).agg(count.alias("_c")))
    running = Window.partitionBy(*groups).orderBy(value).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*groups)
    return counts.withColumns({
        "_cum": F.sum("_c").over(running),
        "_n": F.sum("_c").over(whole),
    })


def medians(df: DataFrame, groups: Sequence[str], value: str, alias: str,
            how: str = "mean", weight: str | None = None) -> DataFrame:
    """Exact median of ``value`` per group, nulls ignored.

    ``how="mean"`` averages the two middle values of an even count;
    ``how="lower"`` takes the lower middle value.  ``weight`` names a
    column of row multiplicities when the input is already counted.
    Returns ``groups + [alias, <alias>_n]``; the smallest value whose
    running count passes a 0-based position is the value at it.
    """
    pos = _positions(df, groups, value, weight).withColumnRenamed(value, "_v")
    low_at = F.floor((F.col("_n") - 1) / 2)
    high_at = F.floor(F.col("_n") / 2)
    agg = pos.groupBy(*groups).agg(
        F.min(F.when(F.col("_cum") > low_at, F.col("_v"))).alias("_lo"),
        F.min(F.when(F.col("_cum") > high_at, F.col("_v"))).alias("_hi"),
        F.max("_n").alias(f"{alias}_n"),
    )
    median = F.col("_lo") if how == "lower" else (F.col("_lo") + F.col("_hi")) / 2
    return agg.select(*groups, median.cast("double").alias(alias), f"{alias}_n")
