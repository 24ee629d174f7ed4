"""Connected components of a link table by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import stored


def _lowest(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("low"))


def components(links: DataFrame) -> DataFrame:
    """(node, root) for each linked node that is not the smallest of its component.

    ``links``: a, b (long), in any order and with repeats. Each pass ties
    every node's larger neighbours to its smallest one, then every node's
    smaller neighbours to the smallest of them, until all nodes of a component
    hang on one root. Minima are combined before they are shuffled, and the
    links are stored between passes, so joins can split a node with very many
    links.
    """
    larger, smaller = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    now = stored(links.where("a != b").select(larger, smaller).distinct(), "links")
    state = None
    while True:
        both = now.union(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lows = _lowest(both).withColumn("low", F.least("a", "low"))
        large = both.join(lows, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        large = stored(large, "links")
        lows = _lowest(large)
        small = large.join(lows, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        now = stored(small.union(lows.select("a", F.col("low").alias("b"))).distinct(), "links")
        before, state = state, tuple(now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before or not state[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
