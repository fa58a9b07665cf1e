"""Mix sources to target weights.

Each source gets a share of the mix by weight.  A source too small for its
share is repeated, up to a limit, and what it can't give goes to the others.  Its
texts are permuted and cut into blocks of equal length; the mix takes whole
passes over the blocks and then as many further blocks as the target needs.
A tree of random splits decides, from the block counts alone, how many of each
source's blocks every output shard gets.  The shards draw disjoint blocks and shuffle
their texts locally.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.llm.splitting import MAX_GROUPS, bucket_count, random_order_totals, split_counts
from orderlake.llm.words import SPACE_CLASS
from orderlake.session import checkpoint_root


def source_targets(sources: DataFrame, weights: Sequence[float], share: float, repeat: int) -> DataFrame:
    """Add ``weight``, ``target`` and ``rank`` to one row per source (source, source_size).

    Sources in code point order, null last, take the ``weights`` in turn.  The mix
    is ``share`` times the total size.  No target exceeds ``repeat`` times its source;
    what a source can't take is shared out again by weight.
    """
    ranked = sources.withColumn("rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), (F.col("rank") % len(weights)).cast("int"))
    ranked = ranked.withColumn("weight", weight).withColumn("cap", F.col("source_size") * float(repeat))
    # The level is the target per unit of weight of all sources below their cap.  In order
    # of cap per weight, it is found at the first source that stays below its own.
    order = Window.orderBy(F.col("cap") / F.col("weight"), "rank")
    capped = F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    total = F.sum("source_size").over(Window.partitionBy())
    levels = ranked.withColumn("level", (total * share - capped) / open_weight)
    level = F.min(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.struct(
        F.col("cap") / F.col("weight"), "level"))).over(Window.partitionBy())["level"]
    return levels.withColumn("target", F.least("cap", F.coalesce(level, F.lit(float("inf"))) * F.col("weight"))) \
        .drop("cap", "level")


def mix_sources(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", size_col: str = "size",
                weights: Sequence[float] = (3, 1, 2), share: float = 1.5, repeat: int = 2, shards: int = 8,
                block_size: int = 20_000, seed: int = 1) -> DataFrame:
    """Decide how often each row is taken and where its copies go.

    Returns (id, size, source_size, target, copies, shards): ``copies`` is at most
    ``repeat``, and ``shards`` has the output shard of each copy.  A source's taken sizes
    miss its target by less than its largest row.  Rows of a null source form a source.
    Sizes must be non-null; rows of size 0 are taken as often as their neighbours.
    Reruns give the same result.  Ids must be unique; an empty table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    slim = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                       F.col(size_col).cast("bigint").alias("size")).checkpoint()
    sources = slim.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sources, weights, share, repeat).select(
        "source", "source_size", "target", "rank", F.ceil(F.col("target") / block_size).alias("blocks"), F.greatest(F.floor(F.col("target") / F.greatest(
            "source_size", F.lit(1))), F.lit(0)).cast("int").alias("passes")).checkpoint()
    # Sources share at most so many rows of the matrix; those of one row are dealt as one.
    quotas = targets.groupBy((F.col("rank") % MAX_GROUPS).alias("deal")).agg(
        F.sum("blocks").alias("blocks"))
    dealt = split_counts(quotas, "deal", "blocks", shards, seed)
    blocks_before = F.coalesce(F.sum("blocks").over(
        Window.partitionBy(F.col("rank") % MAX_GROUPS).orderBy("rank")
        .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    plan = targets.withColumn("first_block", blocks_before).join(
        dealt, F.col("deal") == F.col("rank") % MAX_GROUPS)

    placed = random_order_totals(slim, "source", "id", "size", "before", bucket_count(slim.count()), seed + 1)
    plan = plan.withColumnRenamed("source", "_source").drop("rank", "deal")
    chosen = placed.join(plan, F.col("source").eqNullSafe(F.col("_source")))
    rest = F.col("target") - F.col("passes") * F.col("source_size")
    copies = F.col("passes") + F.when(F.col("before") + F.col("size") / 2 < rest, 1).otherwise(0)

    def shard(copy):
        # Each source starts at a block of its own, so that its last, shorter block lands anywhere.
        block = F.floor((F.col("before") + copy * F.col("source_size")) / block_size) + F.xxhash64(F.lit(seed), "source")
        block = F.pmod(block, F.greatest("blocks", F.lit(1))) + F.col("first_block")
        return F.least(F.size(F.filter("ends", lambda end: end <= block)), F.lit(shards - 1))

    numbers = F.filter(F.sequence(F.lit(0), F.lit(repeat)), lambda i: i < copies)
    return chosen.select(F.col("id").alias(id_col), "size", "source_size", "target",
                         F.least(copies, F.lit(repeat)).alias("copies"), F.transform(numbers, shard).alias("shards"))


def text_words(text: str):
    """Number of words in a text column; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(SPACE_CLASS.replace("[", "[^") + "+")), F.lit(0)).cast("bigint")


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words the mix takes from each document, repeats counted.

    Returns (doc_id, size, source_size, target, taken, shards).
    """
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "source", text_words("text").alias("size"))
    return mix_sources(docs).select("doc_id", "size", "source_size", "target",
                                    (F.col("copies") * F.col("size")).alias("taken"), "shards")


def mixed_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                seed: int = 1, **settings) -> DataFrame:
    """The mix itself: each row as often as it is taken, in shards of random order.

    Null texts and texts without words are taken as often as their neighbours.  A null source
    counts as a source.  Ids have to be unique.  An empty table gives an empty result.
    """
    sized = docs.select(id_col, source_col, text_words(text_col).alias("size"))
    mix = mix_sources(sized, id_col, source_col, seed=seed, **settings)
    copies = mix.select(id_col, F.posexplode("shards").alias("_copy", "_shard"))
    order = F.xxhash64(F.lit(seed + 7), id_col, "_copy")
    return docs.join(copies, id_col).orderBy("_shard", order).select(*docs.columns)
