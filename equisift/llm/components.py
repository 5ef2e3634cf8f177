"""Connected components of a graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equisift.llm.store import materialize


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every neighbour above a node to the smallest node around it."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("least").alias("a"), "b").where("a < b")


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its neighbours below it to the smallest of them."""
    least = edges.groupBy("b").agg(F.min("a").alias("least"))
    moved = edges.join(least, "b").select(F.col("least").alias("a"), F.col("a").alias("b")).where("a < b")
    return moved.union(least.select(F.col("least").alias("a"), "b"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Root (smallest member) of every node that has an edge: columns ``node``, ``root``.

    ``edges`` has two columns of one orderable type.  Large-star and small-star steps
    alternate until the edges no longer change; each is an aggregate and a join, so a node
    with very many neighbours is never gathered in one place.  The number of steps grows
    with the logarithm of the longest chain.  Null ends are ignored.
    """
    a, b = edges.columns
    now = edges.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).where("a < b")
    seen = None
    while True:
        now = materialize(_small_star(_large_star(now).distinct()).distinct(), "components")
        mark = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == seen:
            break
        seen = mark
    roots = now.select(F.col("b").alias("node"), F.col("a").alias("root"))
    return roots.union(now.select("a", "a").distinct())
