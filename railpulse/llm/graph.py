"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railpulse.session import checkpoint_root


def _lowest(links: DataFrame) -> DataFrame:
    """Each node with the smallest of itself and its neighbours."""
    return links.groupBy("node").agg(F.min("other").alias("low")).select("node", F.least("node", "low").alias("low"))


def components(links: DataFrame) -> DataFrame:
    """The smallest node (``root``) that every linked ``node`` can reach.

    ``links`` has columns ``node`` and ``other``. Two steps alternate: every node hands its
    larger neighbours, then its smaller ones, to the smallest node it knows. The number of
    rounds grows with the logarithm of the graph, the number of links never grows, and each
    round is stored so that a lost executor repeats one round at most.
    """
    checkpoint_root(links.sparkSession)
    links, state = links.where("node != other").distinct().checkpoint(), None
    while True:
        both = links.union(links.select("other", "node"))
        large = both.join(_lowest(both), "node").where("other > node").select(F.col("other").alias("node"), F.col("low").alias("other")).distinct()
        down = large.select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")).where("node != other")
        low = _lowest(down)
        small = down.join(low, "node").where("other != low").select(F.col("other").alias("node"), F.col("low").alias("other"))
        links = small.union(low.select("node", F.col("low").alias("other"))).where("node != other").distinct().checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select("node", F.col("other").alias("root")).union(links.select("other", "other").distinct())
        state = now
