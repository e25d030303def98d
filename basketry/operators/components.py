"""Connected components of a large graph of links, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.sinks import stored


def _least(links: DataFrame, job: str) -> DataFrame:
    """The smallest ``b`` of every ``a``.

    It is stored, since a join with an aggregate by its own key keeps that aggregate's
    partitioning, and Spark couldn't split the links of a node that has very many.
    """
    return stored(links.groupBy("a").agg(F.min("b").alias("least")), job)


def _large_star(links: DataFrame, job: str) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node of its neighbourhood."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = _least(both, job).select("a", F.least("a", "least").alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _small_star(links: DataFrame, job: str) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = _least(links, job)
    moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(least.withColumnRenamed("least", "b")).where("a > b").distinct()


def components(links: DataFrame, job: str) -> DataFrame:
    """The smallest reachable node ``b`` of every linked node ``a`` that isn't itself the smallest.

    ``links`` has two numeric columns ``a`` and ``b`` without nulls.  Each round is
    written to shared storage; the number of rounds grows with the logarithm of the
    longest chain.
    """
    state = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), job)
    digest = None
    while True:
        found = state.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if found == digest or found[0] == 0:
            return state
        digest, state = found, stored(_small_star(stored(_large_star(state, job), job), job), job)
