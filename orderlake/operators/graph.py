"""Connected components of a bipartite graph by min-label propagation.

Two products are linked when one order holds both.  Rather than emit the
product pairs of every order, labels travel over the (order, product)
edges: an order takes the smallest label of its products, a product the
smallest label of its orders.  Both steps are min-aggregates, so a hot
product or a huge order collapses on the map side.  Each round then jumps
every label to its label's label (pointer jumping), which shortens long
chains in a logarithmic number of rounds; that join runs over the label
table, one row per vertex.  Each round is checkpointed to keep the lineage
short; the loop ends when no label moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.session import checkpoint_root


def bipartite_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Label every ``right`` vertex with the smallest ``right`` vertex of its component.

    ``edges`` holds (left, right) pairs; returns (right, component).
    """
    checkpoint_root(edges.sparkSession)
    edges = edges.select(left, right).where(F.col(left).isNotNull() & F.col(right).isNotNull()) \
        .distinct().checkpoint(eager=True)
    labels = edges.select(right).distinct().withColumn("label", F.col(right)).checkpoint(eager=True)
    while True:  # labels only fall, so this ends
        side = edges.join(labels, right).groupBy(left).agg(F.min("label").alias("label"))
        pulled = edges.join(side, left).groupBy(right).agg(F.min("label").alias("new"))
        hooked = labels.join(pulled, right, "left").select(
            right, "label", F.least("label", F.coalesce("new", "label")).alias("_hook"))
        parents = hooked.select(F.col(right).alias("_parent"), F.col("_hook").alias("_grand"))
        jumped = hooked.join(parents, hooked["_hook"] == parents["_parent"], "left").select(
            right, "label", F.least("_hook", F.coalesce("_grand", "_hook")).alias("_new"))
        nxt = jumped.select(right, F.col("_new").alias("label"),
                            (F.col("_new") < F.col("label")).alias("_moved")).checkpoint(eager=True)
        moved = nxt.where(F.col("_moved")).limit(1).count()
        labels = nxt.drop("_moved")
        if moved == 0:
            return labels.withColumnRenamed("label", "component")
