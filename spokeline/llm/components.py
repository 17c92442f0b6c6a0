"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeline.session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it reaches, for every node of the edges (``a``, ``b``).

    Each step gives a node the smallest label among its neighbours and then
    that label's own label, so paths shorten by half; it ends when no label
    changes. Labels only go down. A hub's edges are pre-aggregated per task.
    """
    both = cut_lineage(edges.select("a", "b").unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = cut_lineage(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b"))
                         .select("node", F.least("node", "b").alias("component")))
    while True:
        near = (both.join(labels.withColumnRenamed("node", "b"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near")))
        lower = labels.join(near, "node").select("node", F.col("component").alias("old"), F.least("component", "near").alias("low"))
        jump = labels.select(F.col("node").alias("low"), F.col("component").alias("far"))
        stepped = cut_lineage(lower.join(jump, "low", "left")
                              .select("node", "old", F.least("low", "far").alias("component")))
        labels = stepped.select("node", "component")
        if stepped.where("component < old").isEmpty():
            return labels
