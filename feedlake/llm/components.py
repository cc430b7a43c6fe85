"""Connected components of a link table, as iterated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.config import cut_lineage


def smallest_reachable(links: DataFrame) -> DataFrame:
    """(id, label) for every id in ``links`` (a, b): the smallest id reachable from it.

    Each round points every id's neighbours, and the id itself, at its smallest
    neighbour.  Links so turn into stars whose centre is the component's smallest id, in
    a number of rounds that grows with the logarithm of the longest path.
    Ends when a round changes nothing.
    """
    edges = cut_lineage(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                        .where("u <> v").distinct())
    state = None
    while True:
        # Large star: larger neighbours move to the smallest neighbour (or the id itself).
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
        large = (both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
                 .where("u <> v").distinct())
        # Small star: smaller neighbours and the id itself move to the smallest one.
        low = large.groupBy("u").agg(F.min("v").alias("low"))
        small = (large.join(low, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
                 .unionByName(low.select("u", F.col("low").alias("v"))).where("u <> v").distinct())
        edges = cut_lineage(small)
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    ids = edges.select(F.col("u").alias("id"), F.col("v").alias("label"))
    return ids.unionByName(edges.select(F.col("v").alias("id"), F.col("v").alias("label")).distinct())
