"""Connected components of links between rows, for groups of copies of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.sources.storage import materialize


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component`` (the smallest node it is linked to, directly or not).

    ``links`` holds pairs in any order, possibly repeated; pairs with a null are left out. Every
    round a node takes the smallest label among its neighbours and then the label of that label,
    so the number of rounds grows with the logarithm of the longest chain. Neighbours are reduced
    before the shuffle, so a node with very many links is no burden to one task.
    """
    pairs = links.select(F.col(a).alias("node"), F.col(b).alias("other")).dropna()
    turned = pairs.select(F.col("other").alias("node"), F.col("node").alias("other"))
    ends = pairs.unionByName(turned)
    itself = ends.select("node", F.col("node").alias("other"))
    graph = materialize(ends.unionByName(itself).distinct())
    labels = materialize(graph.groupBy("node").agg(F.min("other").alias("component")))
    while True:
        seen = graph.join(labels.withColumnRenamed("node", "other"), "other")
        least = seen.groupBy("node").agg(
            F.min("component").alias("near"), F.max(F.when(F.col("other") == F.col("node"), F.col("component"))).alias("old")
        )
        jump = labels.select(F.col("node").alias("near"), "component")
        labels = materialize(least.join(jump, "near").select("node", "component", "old"))
        if labels.where(F.col("component") != F.col("old")).isEmpty():
            return labels.drop("old")
        labels = labels.drop("old")
