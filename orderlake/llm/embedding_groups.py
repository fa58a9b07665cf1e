"""Group near-equal embedding vectors.

Equal vectors collapse to one first.  Spherical k-means, fitted on a bounded sample,
assigns every vector to the cell of its nearest centre.  Two vectors whose
cosine reaches the threshold are at most a known distance apart, so only a vector
within that distance of the border to another cell can have a partner there; it visits
that cell too.  Every link is found in some cell.  Cells are compared in blocks of
bounded size by matrix products.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.grouped import map_groups
from orderlake.operators.graph import bipartite_components
from orderlake.session import checkpoint_root

#: Vectors on either side of a block comparison; bounds a task's memory.
BLOCK = 2_048


def _centres(vectors: DataFrame, cells: int, sample: int, seed: int) -> np.ndarray:
    """Unit centres of spherical k-means on the ``sample`` vectors with the smallest hashed ids."""
    some = vectors.orderBy(F.xxhash64(F.lit(seed), "id"), "id").limit(sample) \
        .select(array_to_vector("vector").alias("features")).checkpoint()
    model = KMeans(k=cells, distanceMeasure="cosine", maxIter=10, seed=seed).fit(some)
    centres = np.array(model.clusterCenters())
    return centres / np.linalg.norm(centres, axis=1, keepdims=True)


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = values.reshape(len(column), -1)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _place(centres: np.ndarray | None, reach: float):
    """Each vector's own cell first, then the cells that it visits."""
    def run(batches):
        between = None if centres is None else np.sqrt(np.maximum(0, 2 - 2 * centres @ centres.T))
        for batch in batches:
            if centres is None:
                cells = [[0]] * len(batch)
            else:
                near = _matrix(batch.column(1)) @ centres.T
                own = near.argmax(axis=1)
                gaps = between[own]
                close = near.max(axis=1, keepdims=True) - near <= reach * gaps
                close[np.arange(len(own)), own] = False
                cells = [[o, *np.flatnonzero(c)] for o, c in zip(own, close)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(cells, pa.list_(pa.int32()))], ["id", "cells"])
    return run


def _compare(threshold: float):
    """Count each query's partners in a tile, and link the tile's vectors as all its links do."""
    def run(table: pa.Table):
        query = table.column("query").to_numpy(zero_copy_only=False)
        ids, copies = table.column("id").to_numpy(), table.column("copies").to_numpy()
        vectors = _matrix(table.column("vector").combine_chunks())
        names, where = np.unique(ids, return_inverse=True)
        group = np.arange(len(names))
        members = np.flatnonzero(~query)
        found_ids, found_n, found_with = [], [], []
        rows = np.flatnonzero(query)
        for start in range(0, len(rows), 256):
            part = rows[start:start + 256]
            alike = vectors[part] @ vectors[members].T >= threshold
            alike &= ids[part][:, None] != ids[members]
            counts = alike @ copies[members]
            for i in np.flatnonzero(counts):
                partners = where[members[alike[i]]]
                own = where[part[i]]
                other = partners[np.unique(group[partners], return_index=True)[1]]
                other = other[group[other] != group[own]]
                found_ids.append(names[own])
                found_n.append(counts[i])
                found_with.append(names[other].tolist())
                if len(other):
                    group[np.isin(group, group[other])] = group[own]
        if found_ids:
            yield pa.RecordBatch.from_arrays(
                [pa.array(found_ids, pa.int64()), pa.array(found_n, pa.int64()),
                 pa.array(found_with, pa.list_(pa.int64()))], ["id", "n", "linked"])
    return run


def vector_groups(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                  threshold: float = 0.98, vectors_per_cell: int = 8_192, most_cells: int = 1_024,
                  sample: int = 20_000, seed: int = 1) -> DataFrame:
    """Return (id, n_links, component_id, kept) for every row.

    Two vectors link if their labels are equal and their cosine, in double precision,
    is at least ``threshold``.  ``n_links`` counts the other rows that a row links with,
    ``component_id`` is the smallest id reachable through links, and ``kept`` marks the
    row with that id.  Rows with a null label and vectors that are null, empty, zero, or
    hold a null, NaN or infinite component link with nothing.  Vectors of different lengths don't
    link either.  Ids must be unique non-null whole numbers; other columns are ignored,
    and an empty table gives an empty result.
    """
    spark = rows.sparkSession
    checkpoint_root(spark)
    rows = rows.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"),
                       F.col(label_col).alias("label"))
    usable = F.col("label").isNotNull() & F.forall("vector", lambda v: v.isNotNull() & (F.abs(v) < float("inf"))) \
        & F.exists("vector", lambda v: v != 0)
    keyed = rows.withColumn("key", F.when(usable, F.struct(
        F.xxhash64("label", "vector").alias("a"), F.xxhash64(F.lit(seed), "vector", "label").alias("b"))))
    unique = keyed.where("key is not null").groupBy("key").agg(
        F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"),
        F.any_value(F.struct("vector", "label")).alias("v")).select("key", "id", "copies", "v.*").checkpoint()

    cells = min(most_cells, unique.count() // vectors_per_cell)
    # Cells need one length; zeros at the end don't change a cosine.
    longest = unique.agg(F.max(F.size("vector"))).first()[0]
    padded = unique.select("id", F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(longest) - F.size("vector"))).alias(
        "vector"))
    centres = _centres(padded, cells, sample, seed) if cells > 1 else None
    reach = math.sqrt(2 - 2 * threshold) + 1e-9
    placed = padded.mapInArrow(_place(centres, reach), "id bigint, cells array<int>")
    members = unique.join(placed, "id").select(
        "id", "copies", "vector", F.xxhash64("label", F.size("vector")).alias("label"), F.posexplode("cells").alias("rank", "cell"))
    members = members.withColumn("own", F.col("rank") == 0).checkpoint()
    sizes = members.groupBy("label", "cell").agg(
        F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"), F.ceil(F.count_if("own") / BLOCK).alias("own_blocks"))

    def numbers(n):
        return F.filter(F.sequence(F.lit(0).cast("bigint"), n), lambda i: i < n)

    # A vector is compared in its own cell with every block of that cell's members.
    sized = members.join(sizes, ["label", "cell"])
    block, own_block = F.pmod(F.xxhash64("id"), "blocks"), F.pmod(F.xxhash64("id"), F.greatest("own_blocks", F.lit(1)))
    as_query = F.when(F.col("own"), F.transform(numbers(F.col("blocks")), lambda b: F.struct(
        F.xxhash64("label", "cell", own_block, b).alias("tile"), F.lit(True).alias("query")))) \
        .otherwise(F.array().cast("array<struct<tile:bigint,query:boolean>>"))
    as_member = F.transform(numbers(F.col("own_blocks")), lambda b: F.struct(
        F.xxhash64("label", "cell", b, block).alias("tile"), F.lit(False).alias("query")))
    tiles = sized.select("id", "copies", "vector", F.explode(F.concat(as_query, as_member)).alias("t")) \
        .select("id", "copies", "vector", "t.*")
    found = map_groups(tiles, "tile", _compare(threshold), "id bigint, n bigint, linked array<bigint>").checkpoint()

    links = found.select(F.col("id").alias("from"), F.explode("linked").alias("to"))
    ends = links.select("from", F.explode(F.array("from", "to")).alias("id"))
    groups = bipartite_components(ends, "from", "id")
    partners = found.groupBy("id").agg(F.sum("n").alias("partners"))
    classes = unique.select("key", "id", "copies").join(partners, "id", "left").join(groups, "id", "left").select(
        "key", (F.coalesce("partners", F.lit(0)) + F.col("copies") - 1).alias("links"),
        F.coalesce("component", "id").alias("component")).checkpoint()
    component = F.coalesce("component", "id")
    return keyed.select("id", "key").join(classes, "key", "left").select(
        F.col("id").alias(id_col), F.coalesce("links", F.lit(0)).cast("bigint").alias("n_links"),
        component.alias("component_id"), (component == F.col("id")).alias("kept"))


def embedding_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return vector_groups(spark.read.parquet(f"{root}/embeddings.parquet"))
