"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.tables import saved


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of the links ``a, b``.

    ``component`` is the smallest node reachable. Alternates the large-star and
    small-star steps: each points nodes at the smallest neighbour seen, until
    every node hangs directly from the smallest node of its component. The
    number of rounds grows with the logarithm of the longest path. Minima are
    aggregated map-side and joined back, so a node with very many links is
    never gathered in one task. Links with a null end or equal ends are ignored.
    """
    high, low = F.greatest("a", "b"), F.least("a", "b")
    now = saved(links.where("a <> b").select(high.alias("a"), low.alias("b")).distinct(), "links")
    state = _digest(now)
    while state[0]:
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m"))
        large = both.join(least, "a").where("b > a").select(
            F.col("b").alias("a"), F.least("a", "m").alias("b")
        )
        large = large.where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(
            F.explode(F.array(F.struct("a", "m"), F.struct(F.col("b").alias("a"), "m"))).alias("e")
        )
        small = small.select(F.col("e.a").alias("a"), F.col("e.m").alias("b")).where("a <> b")
        now = saved(small.distinct(), "links")
        before, state = state, _digest(now)
        if state == before:
            break
    roots = now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def _digest(links: DataFrame) -> tuple:
    """Row count and an order-free checksum, to tell when a round changed nothing."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
