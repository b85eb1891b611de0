"""Connected components of a table of links, by alternating star operations.

Each round links every node to the least node that it has met, until nothing
moves. The number of rounds grows with the logarithm of the links, and there are
never more links than at first. A node with very many neighbours is split over
tasks, and no component is gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysignal.sources.sinks import stored


def _pointing_to_least(pairs: DataFrame) -> DataFrame:
    """Each node's neighbours and itself, linked to the least of them.

    The second join column makes Spark shuffle both sides for the join, so that
    it can split a node with very many neighbours.
    """
    pairs = pairs.withColumn("_u", F.xxhash64("u"))
    least = pairs.groupBy("u").agg(F.min("_u").alias("_u"), F.least("u", F.min("v")).alias("least"))
    return pairs.join(least, ["u", "_u"]).drop("_u")


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its least node) for every node of ``links``, columns ``a`` and ``b``.

    A node that is linked with itself only has no row, nor has one with a null.
    """
    links = stored(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct(), "links")
    before = None
    while True:
        both = links.union(links.select("v", "u"))
        larger = _pointing_to_least(both).where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))
        larger = larger.where("u != v").distinct()
        smaller = _pointing_to_least(larger)
        smaller = smaller.select(F.col("v").alias("u"), F.col("least").alias("v")).union(smaller.select("u", "least"))
        links = stored(smaller.where("u != v").distinct(), "links")
        # Links only ever move to lesser nodes: equal sums mean that none moved.
        now = links.agg(F.count("*"), *[F.sum(F.xxhash64(c).cast("decimal(38,0)")) for c in "uv"]).first()
        if now == before:
            break
        before = now
    members = links.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return members.union(members.select("component", "component")).distinct()
