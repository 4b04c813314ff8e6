"""Connected components of a graph held in a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (src, dst); the component is its smallest node.

    Each round replaces edges by links to the smallest known neighbour, first among
    larger neighbours, then among smaller ones, until all edges form stars. Rounds
    grow with the logarithm of a component's diameter. Minima are computed by
    aggregation and joined back, so a node with very many neighbours is never
    gathered in one task. Each round's edges are checkpointed to the shared folder.

    Self-loops make a node its own component; edges with a NULL end are ignored.
    """
    edges = edges.select("src", "dst").where("src IS NOT NULL AND dst IS NOT NULL")
    current = edges.select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v")).distinct().checkpoint()
    loops = current.where("u = v").select("u")
    current = current.where("u > v")
    state = None
    while True:
        both = current.union(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.where("u > v").distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        current = small.union(lowest.select("u", F.col("m").alias("v"))).distinct().checkpoint()
        found = current.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if found == state or found[0] == 0:
            break
        state = found
    roots = current.select(F.col("v").alias("node")).union(loops.select(F.col("u").alias("node"))).distinct()
    members = current.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return members.union(roots.join(members, "node", "left_anti").select("node", F.col("node").alias("component")))
