"""Recommend products that a person hasn't bought yet.

The model estimates how likely a buyer of one product also buys another: their shared
buyers out of the first product's buyers, mixed with the other product's general
popularity.  How much popularity weighs is learned: each person's latest product is held
out, and the weight that ranks most of them among the recommendations wins.  Where
purchases tell nothing about each other, this leaves the most popular products.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.functions.timestamps import parse_ntz
from orderlake.operators.sequence import number_rows
from orderlake.plans.baskets import similar_products
from orderlake.plans.common import customer_attributes
from orderlake.session import stored
from orderlake.tables import PURCHASE_TS, RawTables

#: Weights of popularity to choose from, as a number of buyers that behave like all persons.
WEIGHTS = (1.0, 10.0, 100.0, 1_000.0, 1_000_000.0)
#: Most similar products considered per bought product.
SIMILAR = 10


def first_purchases(t: RawTables) -> DataFrame:
    """When each person first bought each product: (customer_unique_id, product_id, bought)."""
    persons = customer_attributes(t.customers).select("customer_id", "customer_unique_id")
    # Dealt by order first, so that removing copies and the join share a shuffle.
    orders = t.orders.select("order_id", "customer_id", parse_ntz(PURCHASE_TS).alias("bought")) \
        .repartition("order_id").distinct()
    lines = t.items.select("order_id", "product_id").where(F.col("product_id").isNotNull()) \
        .repartition("order_id").distinct()
    # Dealt by person, as all that follows.
    return lines.join(orders, "order_id").join(persons, "customer_id").repartition("customer_unique_id") \
        .groupBy("customer_unique_id", "product_id").agg(F.min("bought").alias("bought"))


def _numbered(bought: DataFrame) -> DataFrame:
    """Purchases with their number per person, ``n_bought``, and their place from the latest on, ``nth``."""
    person = Window.partitionBy("customer_unique_id")
    return bought.select(
        "customer_unique_id", "product_id", F.count(F.lit(1)).over(person).alias("n_bought"),
        F.row_number().over(person.orderBy(F.desc_nulls_last("bought"), F.desc("product_id"))).alias("nth"))


def _score(bought: DataFrame, n_best: int, weights: Sequence[float], served: Column) -> DataFrame:
    """The best products per person and weight: (customer_unique_id, weight, rank, product_id, score).

    ``bought`` is numbered.  All purchases are learned from, but only the ``served`` persons get products.
    """
    persons = bought.where("nth = 1").count()
    sizes = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("n_buyers"))
    share = F.col("similar_buyers") / persons
    similar = similar_products(bought.select("product_id", "customer_unique_id", "n_bought"), SIMILAR) \
        .where("similar_product is not null").groupBy("product_id").agg(F.sort_array(F.collect_list(F.struct(
            (-share * weights[0] - F.col("shared_buyers")).alias("order"), F.col("similar_product").alias("product_id"),
            "shared_buyers", share.alias("share")))).alias("similar"))
    similar = similar.withColumn("similar", F.transform("similar", lambda p: p.dropFields("order")))
    # Stored, so that the join can split a bestseller's buyers.
    products = stored(sizes.join(similar, "product_id", "left"), "products")
    related = F.coalesce("similar", F.array().cast(products.schema["similar"].dataType))
    if len(weights) == 1:  # of a person's only product, the first similar ones are the best
        related = F.when(F.col("n_bought") == 1, F.slice(related, 1, n_best)).otherwise(related)
    # What speaks for a product: a bought one that is similar to it (``shared_buyers`` out of
    # ``n_buyers``), or its popularity.  Own products have no share and are left out in the end.
    own = F.struct("product_id", F.lit(None).cast("bigint").alias("shared_buyers"), F.lit(None).cast("double").alias("share"))
    most = F.when(F.col("nth") == 1, F.col("n_bought") + n_best).otherwise(0)
    evidence = bought.where(served & F.col("customer_unique_id").isNotNull()).join(products, "product_id") \
        .select("customer_unique_id", "n_buyers", most.alias("most"), F.explode(F.concat(F.array(own), related)).alias("e"))
    # Dealt by person once; all below stays in place.
    evidence = evidence.select("customer_unique_id", "n_buyers", "e.*", F.when(F.col("e.share").isNull(), F.col("most"))
                               .otherwise(0).alias("most")).repartition("customer_unique_id")
    # Of products unrelated to a person's, only the most popular can be among the best; the
    # person may have bought some of them.  No more are looked up than one person can need.
    needed = (bought.agg(F.max("n_bought")).first()[0] or 0) + n_best
    popular = number_rows(products.select("product_id", "n_buyers"), [F.desc("n_buyers"), "product_id"], "place") \
        .where(F.col("place") < needed) \
        .select("place", F.struct("product_id", (F.col("n_buyers") / persons).alias("share")).alias("popular"))
    evidence = evidence.withColumn("place", F.explode(F.sequence(F.lit(-1).cast("bigint"), F.col("most") - 1))) \
        .join(F.broadcast(popular), "place", "left")
    given = F.col("place") < 0
    evidence = evidence.select(
        "customer_unique_id", F.when(given, F.col("product_id")).otherwise(F.col("popular.product_id")).alias("product_id"),
        F.when(given, F.col("share")).otherwise(F.col("popular.share")).alias("share"),
        F.when(given, F.col("n_buyers")).alias("n_buyers"), F.when(given, F.col("shared_buyers")).alias("shared_buyers"),
        (given & F.col("share").isNull()).alias("is_own")).where("product_id is not null")
    n_buyers = F.col("n_buyers")
    scored = evidence.groupBy("customer_unique_id", "product_id").agg(
        F.max("share").alias("share"), F.count(F.when(F.col("is_own"), 1)).alias("own"),
        *[F.sum(F.when(F.col("is_own"), w / (n_buyers + w))).alias(f"general{i}") for i, w in enumerate(weights)],
        *[F.sum(F.col("shared_buyers") / (n_buyers + w)).alias(f"related{i}") for i, w in enumerate(weights)])
    person = Window.partitionBy("customer_unique_id")
    scored = scored.select("customer_unique_id", "product_id", "share", "own", F.sum("own").over(person).alias("n_bought"), *[
        c for i in range(len(weights)) for c in (F.sum(f"general{i}").over(person).alias(f"general{i}"), f"related{i}")])
    scored = scored.where("own = 0").select("customer_unique_id", "product_id", F.explode(F.array(*[F.struct(
        F.lit(w).alias("weight"), ((F.col("share") * F.col(f"general{i}") + F.coalesce(f"related{i}", F.lit(0.0)))
                                   / F.col("n_bought")).alias("score"))
        for i, w in enumerate(weights)])).alias("s")).select("customer_unique_id", "product_id", "s.*")
    best = Window.partitionBy("customer_unique_id", "weight").orderBy(F.desc("score"), "product_id")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n_best) \
        .select("customer_unique_id", "weight", "rank", "product_id", "score")


def popularity_weight(purchases: DataFrame, n_best: int = 5, weights: Sequence[float] = WEIGHTS) -> float:
    """The weight that best predicts the latest product of persons who bought several.

    ``purchases`` are numbered.  Ties go to the larger weight, and so does a table without such persons.
    """
    several = F.col("n_bought") > 1
    held_out = purchases.where(several & (F.col("nth") == 1)).select("customer_unique_id", "product_id")
    known = purchases.where(~several | (F.col("nth") > 1)).select(
        "customer_unique_id", "product_id", several.alias("tested"),
        *[F.when(several, F.col(c) - 1).otherwise(F.col(c)).alias(c) for c in ("n_bought", "nth")])
    hits = _score(known, n_best, weights, F.col("tested")) \
        .join(held_out, ["customer_unique_id", "product_id"]).groupBy("weight").count()
    return max(((r["count"], r["weight"]) for r in hits.collect()), default=(0, max(weights)))[1]


def recommend(bought: DataFrame, n_best: int = 5, weight: float | None = None) -> DataFrame:
    """The ``n_best`` products per person that they haven't bought: (customer_unique_id, rank, product_id, score).

    ``bought`` has one row per person and product with the time it was first bought.
    """
    purchases = stored(_numbered(bought), "purchases")
    weight = popularity_weight(purchases, n_best) if weight is None else weight
    return _score(purchases, n_best, [weight], F.lit(True)).drop("weight")


def buyer_recommendations(spark: SparkSession, root: str, n_best: int = 5) -> DataFrame:
    """Products for each person, learned from what all persons bought."""
    return recommend(first_purchases(RawTables(spark, root)), n_best)
