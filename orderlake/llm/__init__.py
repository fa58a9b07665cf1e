"""Operators for preparing language-model training data at scale.

Each module holds one operator.  Every operator takes and returns
DataFrames; the functions that take ``(spark, root)`` read the tables below
``root`` and return the operator's result over the whole table.
"""
