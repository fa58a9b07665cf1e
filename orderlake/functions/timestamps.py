"""Time parsing and calendar parts.

The raw exports carry times as zone-free text ``yyyy-MM-dd HH:mm:ss``.  They
are read as ``TIMESTAMP_NTZ`` so the wall-clock value never shifts with the
session time zone (a zoned parse would move times inside a daylight-saving
gap).  A malformed non-null value is an error, whatever the ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _as_column(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_ntz(col: str | Column, fmt: str = DEFAULT_FORMAT, label: str | None = None) -> Column:
    """Text -> TIMESTAMP_NTZ with ``fmt``; null stays null, malformed raises.

    With ANSI mode on, ``to_timestamp_ntz`` raises by itself; with it off it
    yields null, which the guard turns into an error.
    """
    c = _as_column(col)
    parsed = F.to_timestamp_ntz(c, F.lit(fmt))
    name = label or (col if isinstance(col, str) else "time")
    return (F.when(c.isNull(), F.lit(None).cast(T.TimestampNTZType()))
            .when(parsed.isNotNull(), parsed)
            .otherwise(F.raise_error(F.concat(F.lit(f"malformed {name}: "), c))))


def normalize_timestamp(df: DataFrame, column: str, fmt: str | None = None) -> DataFrame:
    """Convert ``column`` in place to TIMESTAMP_NTZ.

    Text is parsed with ``fmt`` (default ``yyyy-MM-dd HH:mm:ss``).  A column
    that is already a time is only cast, so a date-only pattern never
    truncates a typed value.
    """
    dtype = df.schema[column].dataType
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        converted = F.col(column).cast(T.TimestampNTZType())
    else:
        converted = parse_ntz(column, fmt or DEFAULT_FORMAT, column)
    return df.withColumn(column, converted)


def date_parts(df: DataFrame, ts: str, prefix: str) -> DataFrame:
    """Append ``<prefix>_year``, ``_month`` (1-12) and ``_day`` of ``ts``; null in, null out."""
    return df.withColumns({
        f"{prefix}_year": F.year(ts),
        f"{prefix}_month": F.month(ts),
        f"{prefix}_day": F.dayofmonth(ts),
    })


def month_start(ts: str | Column) -> Column:
    """First day of the month of a time, as a DATE."""
    return F.trunc(F.to_date(_as_column(ts)), "month")


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Seconds from ``start`` to ``end`` (negative when end is earlier), whatever the session zone.

    Both are zone-free times of whole seconds.
    """
    def of_day(time: Column) -> Column:
        return F.hour(time) * 3600 + F.minute(time) * 60 + F.second(time)

    s, e = _as_column(start), _as_column(end)
    return F.datediff(F.to_date(e), F.to_date(s)).cast("bigint") * 86400 + of_day(e) - of_day(s)
