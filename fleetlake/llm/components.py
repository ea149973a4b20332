"""Connected components of a large graph with joins and aggregates only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.texts import stored


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b: long): the smallest node that it reaches.

    Alternates two contractions until the links are stars around each component's smallest node: every node
    ties its larger neighbours to its smallest one, then its smaller neighbours. Neighbours are never gathered
    in a list, only their minimum is, so a hub costs one partial aggregate a task. The rounds grow with the
    logarithm of a component's size. Each round's links are written to the shared folder.
    """
    links = stored(_oriented(links.select("a", "b")), "links")
    state = _fingerprint(links)
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("m")).select("node", F.least("node", "m").alias("m"))
        large = both.join(least, both.a == least.node).filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = _oriented(large)
        least = large.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("m"))
        small = large.join(least, large.a == least.node).select(F.col("b").alias("a"), F.col("m").alias("b")).union(
            least.select("node", "m"))
        links = stored(_oriented(small), "links")
        now = _fingerprint(links)
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        state = now


def _oriented(links: DataFrame) -> DataFrame:
    """Distinct links that point from the larger to the smaller node, without loops."""
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct()


def _fingerprint(links: DataFrame) -> tuple:
    """A count and an order-free checksum: equal for two rounds only when the links stopped changing."""
    mixed = F.xxhash64("a", "b")
    return tuple(links.agg(F.count("*"), F.bit_xor(mixed), F.sum(mixed.cast("decimal(38,0)"))).first())
