"""Rows as JSON name-to-value records.

Missing values are written as explicit ``null`` keys, never dropped, and
floating-point NaN is treated as missing.  Times are written as text
``yyyy-MM-dd HH:mm:ss``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_TIME_TYPES = (T.TimestampType, T.TimestampNTZType)


def record_field(df: DataFrame, name: str) -> Column:
    """One record value: NaN becomes null, times become wall-clock text."""
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        c = F.when(~F.isnan(c), c)
    elif isinstance(dtype, _TIME_TYPES):
        c = c.cast(T.TimestampNTZType()).cast(T.StringType())
    return c.alias(name)


def record_struct(df: DataFrame, columns: Sequence[str]) -> Column:
    return F.struct(*[record_field(df, c) for c in columns])


def json_records(df: DataFrame, columns: Sequence[str], name: str = "record") -> DataFrame:
    """Append ``name``: a JSON object text with one key per column."""
    return df.withColumn(name, F.to_json(record_struct(df, columns), {"ignoreNullFields": "false"}))
