"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlake.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (columns ``a, b``); the component is
    its smallest node. Every pass takes the neighbours' smallest label, then that label's own
    label, so a chain of n links takes about log n passes. Each pass is stored."""
    both = links.where("a <> b").select("a", "b").union(links.where("a <> b").select(F.col("b"), F.col("a")))
    edges = stored(both.distinct(), "links")
    labels = stored(edges.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("label"))
                    .withColumnRenamed("a", "node"), "labels")
    while True:
        near = (edges.join(labels, edges["b"] == labels["node"]).groupBy("a").agg(F.min("label").alias("near")))
        best = (labels.join(near, labels["node"] == near["a"])
                .select("node", F.col("label").alias("old"), F.least("label", "near").alias("label")))
        target = labels.select(F.col("node").alias("_at"), F.col("label").alias("_next"))
        step = stored(best.join(target, best["label"] == target["_at"], "left")
                      .select("node", "old", F.least("label", F.coalesce("_next", "label")).alias("label")), "labels")
        labels = step.select("node", "label")
        if step.where("old <> label").isEmpty():
            return labels.withColumnRenamed("label", "component")
