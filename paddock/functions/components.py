"""Connected components of an undirected graph by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.functions.scratch import Scratch


def connected_components(edges: DataFrame, scratch: Scratch, name: str = "components") -> DataFrame:
    """``(vertex, component)`` for every vertex of ``edges(a, b)``; a component is named by its smallest vertex.

    In each round every vertex moves to its smallest neighbour and edges inside a
    vertex disappear, so the graph at least halves.  Links stay distributed: the
    driver only learns whether edges are left.
    """
    edges = scratch.table(edges.select("a", "b").where("a <> b").distinct(), f"{name}-edges-0")
    labels = edges.select(F.explode(F.array("a", "b")).alias("vertex")).distinct()
    labels = labels.withColumn("component", F.col("vertex"))
    step = 0
    while not edges.isEmpty():
        step += 1
        both = edges.union(edges.select("b", "a"))
        moved = scratch.table(both.groupBy("a").agg(F.least("a", F.min("b")).alias("to")), f"{name}-moves-{step}")
        at = moved.select(F.col("a").alias("component"), "to")
        labels = scratch.table(
            labels.join(at, "component", "left").select("vertex", F.coalesce("to", "component").alias("component")),
            f"{name}-labels-{step}")
        ends = edges.join(moved, "a").select(F.col("to").alias("x"), F.col("b"))
        ends = ends.join(moved.withColumnRenamed("a", "b"), "b").select(F.col("x").alias("a"), F.col("to").alias("b"))
        edges = scratch.table(ends.where("a <> b").distinct(), f"{name}-edges-{step}")
    return labels
