"""Connected components of a graph whose edges are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbitlake.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """One row ``(node, component)`` for each node that has an edge.

    ``edges`` has the integer columns ``a`` and ``b``; direction, repeats,
    self-loops and nulls don't matter.  ``component`` is the smallest node
    that can be reached.  Alternates the large-star and small-star steps:
    neighbours are hung below the smallest one known until every component
    is a star, in about log(size) rounds.  Each round is written to the
    checkpoint folder, so that lineage stays short and a lost executor costs
    one round at most.
    """
    pairs = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    pairs = materialize(pairs, "components")
    seen = _digest(pairs)
    while True:
        pairs = materialize(_small_star(_large_star(pairs)), "components")
        now = _digest(pairs)
        if now == seen:
            break
        seen = now
    roots = pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _large_star(pairs: DataFrame) -> DataFrame:
    """Hang each node's larger neighbours below the smallest of its neighbourhood."""
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _small_star(pairs: DataFrame) -> DataFrame:
    """Hang each node and its smaller neighbours below the smallest of them."""
    least = pairs.groupBy("a").agg(F.min("b").alias("low"))
    below = pairs.join(least, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return below.unionByName(least.select("a", F.col("low").alias("b"))).distinct()


def _digest(pairs: DataFrame) -> tuple:
    return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
