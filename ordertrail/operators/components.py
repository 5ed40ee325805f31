"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertrail.session import written


def are_stars(edges: DataFrame) -> bool:
    """Whether each ``u`` of the distinct edges has one smaller neighbour ``v``, which itself has none."""
    ends = edges.select(F.col("u").alias("node"), F.lit(1).alias("up")).unionAll(edges.select("v", F.lit(0)))
    counts = ends.groupBy("node").agg(F.sum("up").alias("ups"), F.count("*").alias("n"))
    return counts.where("ups > 0 AND n > 1").isEmpty()


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Columns ``node`` and ``component`` (its smallest node) for every node that has an edge.

    Large-star and small-star rounds: each node's greater, then its smaller
    neighbours are tied to its smallest neighbour, until every component is a star
    around its smallest node; the number of rounds grows with the logarithm of the
    longest path.  A hub's edges never come together in one task: smallest
    neighbours are aggregates, and every join reads two written tables, so that
    adaptive execution can split its large partitions.  Rows with a null end are
    left out; self-edges only name a node.  Nodes may be of any type that can be
    ordered, structs included.
    """
    edges = edges.where(F.col(a).isNotNull() & F.col(b).isNotNull())
    edges = written(edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "edges")
    loops = edges.where("u = v").select("u")
    edges = edges.where("u > v")
    while not are_stars(edges):
        both = edges.unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = written(both.groupBy("u").agg(F.min("v").alias("m")), "least")
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.least("u", "m").alias("v"))
        large = written(large.distinct(), "large-star")
        least = written(large.groupBy("u").agg(F.min("v").alias("m")), "least")
        joined = large.join(least, "u")
        small = joined.select("u", F.col("m").alias("v")).unionAll(
            joined.where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        )
        edges = written(small.distinct(), "small-star")
    nodes = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    roots = edges.select("v").unionAll(loops.join(edges, "u", "left_anti")).distinct()
    return nodes.unionAll(roots.select(F.col("v").alias("node"), F.col("v").alias("component")))
