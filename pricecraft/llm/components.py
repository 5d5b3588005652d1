"""Connected components of a table of links, kept in tables throughout."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every linked node.

    ``links`` has columns ``a`` and ``b`` (long, no nulls); direction, repeats
    and self links do not matter. Returns ``node`` and ``component``. Each
    pass takes the smallest label among a node and its neighbours, then
    follows that label to its own label, so long chains close in few passes.
    Every pass cuts its lineage with a reliable checkpoint, and ends in sums
    and joins only, so a node with very many links is no single task's load.
    """
    edges = links.select("a", "b").union(links.select("b", "a")).distinct().checkpoint()
    labels = edges.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("label")).checkpoint()
    while True:
        near = (
            edges.join(labels, edges.b == labels.node)
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("label").alias("near"))
        )
        lower = labels.join(near, "node").select("node", "label", F.least("label", "near").alias("low"))
        roots = labels.select(F.col("node").alias("low"), F.col("label").alias("root"))
        passed = lower.join(roots, "low").select("node", "label", F.least("low", "root").alias("next")).checkpoint()
        changed = not passed.where("next <> label").isEmpty()
        labels = passed.select("node", F.col("next").alias("label"))
        if not changed:
            return labels.withColumnRenamed("label", "component")
