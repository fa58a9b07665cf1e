"""Bounded-memory summaries.

``frequent_items`` is a mergeable Misra-Gries summary.  Each partition is
read batch by batch (``mapInPandas``): a batch's exact counts are merged
into at most ``capacity`` counters by subtracting the ``(capacity+1)``-th
largest count and dropping what falls to zero.  Each partition therefore
under-counts an item by at most ``n_p / (capacity + 1)``; summing the
partition summaries (at most ``capacity`` rows each, so the merge input is
bounded by the partition count) under-counts by at most
``N / (capacity + 1)`` in total, and never over-counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _reduce(counts: pd.Series, capacity: int) -> pd.Series:
    if len(counts) <= capacity:
        return counts
    cut = np.partition(counts.to_numpy(), len(counts) - capacity - 1)[len(counts) - capacity - 1]
    reduced = counts - cut
    return reduced[reduced > 0]


def _summaries(capacity: int, column: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        seen = 0
        for batch in batches:
            values = batch[column]
            seen += len(values)
            counts = values.value_counts(dropna=True)
            summary = summary.add(counts, fill_value=0).astype("int64")
            summary = _reduce(summary, capacity)
        out = pd.DataFrame({"item": summary.index.astype(str), "count": summary.to_numpy(dtype="int64"),
                            "rows": 0})
        yield pd.concat([out, pd.DataFrame({"item": [None], "count": [0], "rows": [seen]})],
                        ignore_index=True)
    return run


def frequent_items(df: DataFrame, column: str, capacity: int) -> DataFrame:
    """Per-item lower-bound counts plus the total row count.

    Returns ``(item, est, total)``: every item whose true count exceeds
    ``total / (capacity + 1)`` is present, and
    ``true - total / (capacity + 1) <= est <= true``.
    """
    schema = T.StructType([T.StructField("item", T.StringType()),
                           T.StructField("count", T.LongType()),
                           T.StructField("rows", T.LongType())])
    parts = df.select(F.col(column).cast("string").alias(column)).mapInPandas(
        _summaries(capacity, column), schema)
    merged = parts.groupBy("item").agg(F.sum("count").alias("est"), F.sum("rows").alias("_rows"))
    total = merged.where(F.col("item").isNull()).agg(F.sum("_rows").cast(T.LongType())).scalar()
    return (merged.where(F.col("item").isNotNull())
            .select("item", F.col("est").cast(T.LongType()).alias("est"), total.alias("total")))
