"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factgrid.sinks.partitioned import stage_table


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Label every node that has an edge: columns `id` and `component` (its smallest id).

    Each step points every node at the neighbour (or itself) that comes first in
    a random order, merges nodes with what they point at and keeps the edges
    that still join different nodes. A star collapses in one step and a chain
    loses a constant share of its nodes, so the steps grow with the logarithm
    of the longest chain. Edges and labels are written to the shared
    folder after each step.
    Null ends and loops are ignored.
    """
    links = stage_table(
        edges.select(F.col(a).cast("long").alias("a"), F.col(b).cast("long").alias("b")).where("a <> b").distinct()
    )
    labels, step = None, 0
    while not links.isEmpty():
        ends = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        ranked = lambda c: F.struct(F.xxhash64(c, F.lit(step)).alias("order"), F.col(c).alias("id"))
        merged = stage_table(
            ends.groupBy("a").agg(F.min(ranked("b")).alias("near"))
            .select(F.col("a").alias("id"), F.least("near", ranked("a"))["id"].alias("to"))
        )
        if labels is None:
            labels = merged
        else:
            onward = merged.select(F.col("id").alias("to"), F.col("to").alias("next"))
            labels = stage_table(labels.join(onward, "to", "left").select("id", F.coalesce("next", "to").alias("to")))
        links = stage_table(
            links.join(merged.select(F.col("id").alias("a"), F.col("to").alias("x")), "a")
            .join(merged.select(F.col("id").alias("b"), F.col("to").alias("y")), "b")
            .where("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
            .distinct()
        )
        step += 1
    if labels is None:
        return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    smallest = labels.groupBy("to").agg(F.min("id").alias("component"))
    return labels.join(smallest, "to").select("id", "component")
