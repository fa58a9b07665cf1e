"""Order-to-line joins.

Both sides grow with the data, so no broadcast is forced: the planner picks
a sort-merge join and adaptive execution switches to a broadcast only when
the runtime size of a side proves small.  It splits a hot order id only if both
sides come straight from a shuffle.  Null keys never match.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def join_order_items(orders: DataFrame, items: DataFrame, key: str = "order_id") -> DataFrame:
    """Inner equi-join keeping one key column: key, order columns, line columns."""
    return orders.join(items, on=key, how="inner")


def order_lines(items: DataFrame, orders: DataFrame, key: str = "order_id",
                suffixes: Sequence[str] = ("_x", "_y")) -> DataFrame:
    """Lines joined to their orders with every column of both sides, line columns first.

    Other shared column names get ``suffixes`` (line side first).
    """
    shared = [c for c in items.columns if c in orders.columns and c != key]
    left = items.withColumnsRenamed({c: c + suffixes[0] for c in shared})
    right = orders.withColumnsRenamed({c: c + suffixes[1] for c in shared})
    joined = left.join(right, on=key, how="inner")
    left_cols = [key] + [c for c in left.columns if c != key]
    right_cols = [c for c in right.columns if c != key]
    return joined.select(*left_cols, *right_cols)
