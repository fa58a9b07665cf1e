"""CSV exports.

``read_csv`` reads comma-separated text with a header.  Without a schema
the types are inferred, except that inferred date and time columns are read
back as text: landing keeps the exact wall-clock text and refining parses
it zone-free, so no session time zone can shift a value.  With a declared
schema the header is checked against it (names and order) instead of
binding columns by position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_TIME_TYPES = (T.TimestampType, T.TimestampNTZType, T.DateType)

# RFC 4180 quoting (a quote inside a quoted field is doubled); blanks around
# values are data and are kept both ways.
CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def _reader(spark: SparkSession, multiline: bool):
    r = spark.read.options(**CSV_OPTIONS)
    return r.option("multiLine", "true") if multiline else r


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             multiline: bool = False) -> DataFrame:
    """Read a CSV export with a header; empty fields read as null.

    With a declared ``schema``, the header must have exactly its names in its order.
    """
    if schema is not None:
        header = _reader(spark, multiline).csv(path).columns
        if header != schema.names:
            raise ValueError(f"the header of {path} is {header}, not {schema.names}")
        return (_reader(spark, multiline).schema(schema)
                .option("enforceSchema", "false").csv(path))
    inferred = _reader(spark, multiline).option("inferSchema", "true").csv(path).schema
    fields = [T.StructField(f.name, T.StringType() if isinstance(f.dataType, _TIME_TYPES) else f.dataType)
              for f in inferred.fields]
    return (_reader(spark, multiline).schema(T.StructType(fields))
            .option("enforceSchema", "false").csv(path))


def write_csv(df: DataFrame, path: str, single_file: bool = False, compression: str = "none") -> None:
    """Write a CSV export with a header (RFC 4180 quoting), replacing ``path``."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(**CSV_OPTIONS).csv(path, compression=compression)
