"""Connected components of a link table that may be larger than any one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.common import stage


def _with_lowest(edges: DataFrame) -> DataFrame:
    """Add ``low``, the smallest neighbour of ``a``. Staged, so that a node with very many
    links is split by the join instead of landing in one task."""
    lows = stage(edges.groupBy("a").agg(F.min("b").alias("low")), "component_lows")
    return edges.join(lows, "a")


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node that has a link.

    ``links`` has two columns ``a`` and ``b`` of one orderable type. Each round hangs every
    node's larger neighbours, then its smaller ones, under the smallest node it knows, until
    nothing moves: each component is then a star. The number of rounds grows with the
    logarithm of the longest chain. Links with a null end are ignored.
    """
    edges = stage(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                  "component_links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or state[0] == 0:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = state
        both = stage(edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))), "component_both")
        larger = stage(_with_lowest(both).where("b > a")
                       .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct(), "component_larger")
        smaller = _with_lowest(larger)
        edges = stage(smaller.where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                      .unionByName(smaller.select("a", F.col("low").alias("b"))).distinct(), "component_links")
