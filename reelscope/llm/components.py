"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.llm.stored import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (a, b); a component is named by its smallest node.

    Each round joins every node to its smallest neighbour and contracts the graph,
    so the edges that are left shrink until none remain.
    """
    edges = stored(edges.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                        .distinct())
    labels = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct() \
        .withColumn("component", F.col("node"))
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = stored(both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("to"))
                             .where("to != a").select(F.col("a").alias("from"), "to"))
        labels = stored(labels.join(lowest, F.col("component") == F.col("from"), "left")
                             .select("node", F.coalesce("to", "component").alias("component")))
        one, two = lowest.toDF("from_a", "to_a"), lowest.toDF("from_b", "to_b")
        edges = stored(
            edges.join(one, F.col("a") == F.col("from_a"), "left").join(two, F.col("b") == F.col("from_b"), "left")
            .select(F.coalesce("to_a", "a").alias("x"), F.coalesce("to_b", "b").alias("y")).where("x != y")
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct())
    return labels
