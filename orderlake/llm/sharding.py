"""Shuffle a table uniformly into shards of exactly equal row counts.

A uniform shuffle of all rows would need one global sort.  Instead, a
communication matrix is drawn first: how many rows of each hashed partition go
to each shard.  Every partition then permutes its own rows and cuts them
by the matrix, the rows move to their shards, and each shard permutes what it
got.  The result has the law of a uniform shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.llm.splitting import bucket_count, random_order_totals, split_counts
from orderlake.session import checkpoint_root


def assign_shards(docs: DataFrame, id_col: str = "doc_id", shards: int = 8, seed: int = 1) -> DataFrame:
    """Add ``shard`` (0 to ``shards - 1``) and ``slot`` (the place in the shard, from 0 without gaps).

    Shards differ by at most one row.  The same ids and seed give the same result,
    however the rows are stored.  Ids must be unique and non-null.  Existing columns
    ``shard`` and ``slot`` are replaced; an empty table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.drop("shard", "slot")
    partitions = bucket_count(docs.count())
    parted = docs.withColumn("_part", F.pmod(F.xxhash64(F.lit(seed), id_col), F.lit(partitions)))
    matrix = split_counts(parted.groupBy("_part").count(), "_part", "count", shards, seed) \
        .withColumnRenamed("ends", "_ends")
    permuted = Window.partitionBy("_part").orderBy(F.xxhash64(F.lit(seed + 1), id_col), id_col)
    place = F.row_number().over(permuted)
    dealt = parted.withColumn("_place", place).join(matrix, "_part").withColumn(
        "shard", F.size(F.filter("_ends", lambda end: end < F.col("_place")))).drop("_part", "_place", "_ends")
    dealt = dealt.withColumn("_one", F.lit(1)).checkpoint()
    return random_order_totals(dealt, "shard", id_col, "_one", "slot", partitions, seed + 2).drop("_one")


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """Deal all documents to eight shards of equal row counts.

    Returns (doc_id, size, text_crc32, law, shard, slot, grown_shard): the text's
    bytes plus one, its checksum, the law ``rows`` that the shards keep, and a null, as
    rows have no fixed place if a shard is added.
    """
    docs = spark.read.parquet(f"{root}/documents.parquet")
    text = F.coalesce("text", F.lit(""))
    slim = docs.select("doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"),
                       F.crc32(text).alias("text_crc32"))
    return assign_shards(slim).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                                      F.lit(None).cast("int").alias("grown_shard"))
