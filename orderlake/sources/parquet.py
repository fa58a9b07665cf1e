"""Versioned Parquet tables, addressed as ``<root>/<layer>/<name>``.

Files of a published table are never touched.  A write goes to a new folder below the
table's, and one record in the ledger ``<root>/_versions`` then makes a new version
current.  A version names the folders of every table, so

* several tables change at once, or not at all if the job fails before the record;
* readers see complete tables, also while others are being written;
* earlier versions stay readable;
* rows are added by adding a folder.

The ledger also holds the names of the deliveries that a version has taken in.  One job
at a time may publish below a root.  Folders that no version names come from failed
writes; nothing reads them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

_LEDGER = "version int, tables map<string, array<string>>, deliveries array<string>"


@dataclass(frozen=True)
class Version:
    """Folders per table (``<layer>/<name>``), and the deliveries taken in so far."""

    version: int = 0
    tables: Mapping[str, list[str]] = field(default_factory=dict)
    deliveries: tuple[str, ...] = ()


def versions(spark: SparkSession, root: str) -> list[Version]:
    """All published versions, oldest first."""
    try:
        rows = spark.read.schema(_LEDGER).json(f"{root.rstrip('/')}/_versions").collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return sorted((Version(r.version, r.tables, tuple(r.deliveries)) for r in rows), key=lambda v: v.version)


def current_version(spark: SparkSession, root: str) -> Version:
    """The latest version; before the first one, an empty one numbered 0."""
    return max(versions(spark, root), key=lambda v: v.version, default=Version())


def table_path(root: str, layer: str, name: str) -> str:
    return f"{root.rstrip('/')}/{layer}/{name}"


def write_part(df: DataFrame, root: str, layer: str, name: str) -> str:
    """Write rows for a table without publishing them; returns the new folder's name.

    Ids are long random texts, of which zstd saves nearly half.
    """
    part = uuid.uuid4().hex
    df.write.option("compression", "zstd").parquet(f"{table_path(root, layer, name)}/{part}")
    return part


def publish(spark: SparkSession, root: str, tables: Mapping[str, Iterable[str]],
            deliveries: Iterable[str] = ()) -> Version:
    """Publish a version in which ``tables`` consist of the given folders; the others stay."""
    last = current_version(spark, root)
    new = Version(last.version + 1, {**last.tables, **{t: list(parts) for t, parts in tables.items()}},
                  (*last.deliveries, *deliveries))
    row = (new.version, dict(new.tables), list(new.deliveries))
    spark.createDataFrame([row], _LEDGER).coalesce(1).write.mode("append").json(f"{root.rstrip('/')}/_versions")
    return new


def read_version(spark: SparkSession, root: str, version: Version, layer: str, name: str) -> DataFrame:
    """A table as it is in ``version``."""
    parts = version.tables.get(f"{layer}/{name}")
    if not parts:
        raise ValueError(f"no table {layer}/{name} in version {version.version} of {root}")
    return spark.read.parquet(*[f"{table_path(root, layer, name)}/{part}" for part in parts])


def read_table(spark: SparkSession, root: str, layer: str, name: str) -> DataFrame:
    """A table as it is in the latest version."""
    return read_version(spark, root, current_version(spark, root), layer, name)


def write_path(df: DataFrame, path: str) -> None:
    """Replace a plain Parquet folder outside the layers; a failed write leaves it incomplete."""
    df.write.mode("overwrite").parquet(path)


def write_table(df: DataFrame, root: str, layer: str, name: str) -> str:
    """Replace one table; the old one stays current until the new one is complete."""
    part = write_part(df, root, layer, name)
    publish(df.sparkSession, root, {f"{layer}/{name}": [part]})
    return table_path(root, layer, name)
