"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweave.llm.text import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges`` (columns ``a, b``); the root is the component's least node.

    Each round points every node at its least neighbour, follows that pointer
    once more, and carries the edges over to the nodes pointed at, so paths
    shrink to less than half.  All tables stay distributed.
    """
    edges = stored(edges.where("a != b"), "edges")
    roots = stored(edges.select(F.explode(F.array("a", "b")).alias("node")).distinct().select("node", F.col("node").alias("root")), "roots")
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min(F.least("a", "b")).alias("to"))
        onward = least.select(F.col("a").alias("to"), F.col("to").alias("then"))
        moves = stored(least.join(onward, "to").select("a", F.col("then").alias("to")), "moves")
        carried = edges.unionByName(moves.select("a", F.col("to").alias("b")))
        for end in ("a", "b"):
            move = moves.select(F.col("a").alias(end), F.col("to").alias("moved"))
            carried = carried.join(move, end).drop(end).withColumnRenamed("moved", end)
        edges = stored(carried.where("a != b").select("a", "b").distinct(), "edges")
        move = moves.select(F.col("a").alias("root"), F.col("to").alias("moved"))
        roots = stored(roots.join(move, "root", "left").select("node", F.coalesce("moved", "root").alias("root")), "roots")
    return roots
