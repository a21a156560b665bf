"""Connected components of a graph of links, as joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audiencelab.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)``: for each linked node the smallest node that it can reach.

    ``links`` has columns ``a`` and ``b``. Each round first hangs every node's
    larger neighbours on its smallest neighbour, then does the same with its
    smaller neighbours; the links turn into one star per component within few
    rounds. Minima are aggregated before the shuffle and joined back, so no
    task gathers a node's neighbours. Self links and nulls are left out.
    """
    links = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    known = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low")).select("node", F.least("node", "low").alias("low"))
        stars = both.join(least, both["a"] == least["node"]).where("b > a and b != low").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        stars = stored(stars, "links")
        least = stars.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
        hung = stars.join(least, stars["a"] == least["node"])
        links = stored(hung.select(F.inline(F.array(F.struct(F.col("a"), F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b"))))).where("a != b").distinct(), "links")
        state = tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == known:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(links.select("b", "b").distinct())
        known = state
