"""Connected components of a graph given as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.session import ensure_checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """node and component (its least node) of every node in edges, which has columns a and b.

    Every round links all neighbours of a node to the least of them, first the
    greater ones, then the smaller ones, until only stars are left. Rounds grow
    with the logarithm of a component's width. A hub's edges are never brought
    together: minima are aggregated before the shuffle and joined back.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct().checkpoint()
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        edges = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        small = edges.join(least, "a")
        edges = small.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", "least")).where("a != b").distinct().checkpoint()
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b")).distinct()
