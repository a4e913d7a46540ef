"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.llm.storage import checkpointed

EDGES_IN_TASK = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """``(id, component)`` for every node of ``edges(a, b)`` that has a neighbour.

    ``component`` is the smallest id that can be reached.  Every pass points each
    node's neighbours at the smallest one among them (first the larger neighbours, then
    the smaller), which turns any graph into stars within a logarithmic number of passes.
    Self-loops and repeated edges change nothing; an empty table gives an empty one.
    Edges lie in as many partitions as their number asks for, as every partition costs files in each pass.
    """
    current = checkpointed(
        edges.where("a <> b").select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("component")).distinct())
    current = current.coalesce(current.count() // EDGES_IN_TASK + 1)
    seen = None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("id", "component").cast("decimal(38,0)"))).first()
        if state == seen or state[0] == 0:
            return current
        seen = state
        ways = current.union(current.select("component", "id"))
        low = ways.groupBy("id").agg(F.least(F.min("component"), F.first("id")).alias("low"))
        larger = ways.join(low, "id").where("component > id").select(F.col("component").alias("id"), "low").distinct()
        least = larger.groupBy("id").agg(F.min("low").alias("least"))
        smaller = larger.join(least, "id")
        current = checkpointed(
            smaller.select("id", F.col("least").alias("component"))
            .union(smaller.where("low <> least").select(F.col("low").alias("id"), F.col("least").alias("component")))
            .distinct().coalesce(state[0] // EDGES_IN_TASK + 1))
