"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslake.session import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component): every node of ``edges`` (a, b) with the smallest node of its component.

    The graph is contracted until no edge is left: every node is merged into its neighbour with the
    lowest hash, and that neighbour's own choice is followed twice. Chains of ever lower hashes are
    short in any graph, so each round leaves a fraction of the nodes. Edges with a null end are
    ignored; a node whose only edge is a loop is its own component. No step gathers a component in
    one task.
    """
    keys = [F.struct(F.xxhash64(end).alias("hash"), F.col(end).alias("node")).alias(end) for end in ("a", "b")]
    edges = edges.select("a", "b").dropna().select(*keys)
    ends = edges.select("a").union(edges.select("b")).distinct()
    labels = ends.select(F.col("a.node").alias("node"), F.col("a").alias("component"))
    live = stored(edges.where("a <> b").distinct())
    while not live.isEmpty():
        both = live.union(live.select("b", "a"))
        step = stored(both.groupBy("a").agg(F.min("b").alias("to")).where("to < a"))
        for _ in range(2):
            onward = step.select(F.col("a").alias("to"), F.col("to").alias("further"))
            step = step.join(onward, "to", "left").select("a", F.coalesce("further", "to").alias("to"))
        step = stored(step)
        labels = stored(
            labels.join(step.withColumnRenamed("a", "component"), "component", "left").select(
                "node", F.coalesce("to", "component").alias("component")
            )
        )
        left = live.join(step, "a", "left").select(F.coalesce("to", "a").alias("a"), "b")
        moved = left.join(step.select(F.col("a").alias("b"), "to"), "b", "left").select(
            "a", F.coalesce("to", "b").alias("b")
        )
        live = stored(moved.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    smallest = labels.groupBy("component").agg(F.min("node").alias("smallest"))
    return labels.join(smallest, "component").select("node", F.col("smallest").alias("component"))
