"""Duplicate removal.

``distinct_rows`` keeps one row per tuple of the projected columns with
nulls equal to each other.  Spark plans it as a partial aggregate before the
shuffle, so a group of a billion copies collapses on the map side instead
of landing in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def project(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep ``columns`` in order; a missing column is an analysis error."""
    return df.select(*columns)


def distinct_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Distinct tuples over ``columns`` (all columns by default)."""
    projected = df if columns is None else df.select(*columns)
    return projected.distinct()
