"""Connected components of a graph given as a table of links, without collecting it anywhere.

Alternating large-star and small-star rounds (Kiveris et al., 2014): every round links the neighbours
of a node to the smallest among them, until each component is a star around its smallest node.  The
number of rounds grows with the logarithm of the component size.  Minimums are partial aggregates,
so a node with very many links is combined before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.session import stage


def _star(links: DataFrame, both_ways: bool) -> DataFrame:
    """One star round on links a > b.  Large-star looks at all neighbours of a node and moves the larger
    ones; small-star looks at the smaller ones and moves them and the node itself."""
    near = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if both_ways else links
    least = near.groupBy("a").agg(F.min("b").alias("_least")).withColumn("_least", F.least("_least", "a"))
    joined = near.join(least, "a")
    moved = joined.where(F.col("b") > F.col("a")) if both_ways else joined
    out = moved.select(F.col("b").alias("a"), F.col("_least").alias("b"))
    if not both_ways:
        out = out.union(least.select("a", F.col("_least").alias("b")))
    return out.where("a > b").distinct()


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """For every node that is linked to another: node, root (smallest node of its component)."""
    at = stage(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct(), "links")
    before = None
    while True:
        # equal count and checksum: the round changed nothing
        now = at.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
        at = stage(_star(_star(at, True), False), "links")
    roots = at.select(F.col("b").alias("node")).distinct()
    return at.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots.select("node", F.col("node").alias("root")))
