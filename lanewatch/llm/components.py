"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewatch.llm.scratch import Scratch


def connected_components(scratch: Scratch, links: DataFrame) -> DataFrame:
    """(node, component): the smallest node that each node of ``links`` (a, b) is connected to.

    Every pass takes the smallest label among neighbours and then the label of that label, so
    long chains shrink quickly. Labels stay in written tables; only one number per pass, how many
    labels changed, reaches the driver.
    """
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = scratch.write(both.distinct())
    labels = scratch.write(
        both.groupBy("a").agg(F.min("b").alias("least")).select(
            F.col("a").alias("node"), F.least("a", "least").alias("component")
        )
    )
    while True:
        around = (
            both.join(labels.select(F.col("node").alias("b"), "component"), "b")
            .groupBy("a")
            .agg(F.min("component").alias("near"))
        )
        nearer = labels.join(around, F.col("node") == F.col("a")).select(
            "node", "component", F.least("component", "near").alias("least")
        )
        jump = labels.select(F.col("node").alias("least"), F.col("component").alias("further"))
        moved = scratch.write(
            nearer.join(jump, "least").select(
                "node",
                F.least("least", "further").alias("component"),
                (F.least("least", "further") != F.col("component")).alias("changed"),
            )
        )
        labels = moved.select("node", "component")
        if not moved.where("changed").count():
            return labels
