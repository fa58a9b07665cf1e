"""Jobs and reports.

Each report function takes ``(spark, root, ...)``, where ``root`` is the
folder holding the raw tables, and returns a DataFrame.  The building
blocks they share (``build_*``, ``line_totals``, ``person_summary`` and the
like) take and return DataFrames, so they compose with tables from any
source.
"""
