"""Connected components of a large undirected graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and the smallest ``root`` of its component, for every node of the edges (``a``, ``b``).

    Each round links the larger neighbours of every node, then its smaller
    ones, to the smallest node known nearby, until only stars are left. That
    takes rounds in proportion to the logarithm of the longest chain, and no
    task ever holds a whole component. Nodes without edges, loops and edges
    with a null end give no rows.
    """

    def linked(high: str, low: str, frame: DataFrame) -> DataFrame:
        return frame.select(F.greatest(high, low).alias("a"), F.least(high, low).alias("b")).filter("a > b").distinct()

    links, before = linked("a", "b", edges.dropna(subset=["a", "b"])).checkpoint(), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("near")).select("a", F.least("a", "near").alias("root"))
        larger = linked("b", "root", both.filter("b > a").join(least, "a"))
        near = larger.groupBy("a").agg(F.min("b").alias("root"))
        smaller = larger.join(near, "a")
        links = linked("b", "root", smaller.select("b", "root").union(smaller.select("a", "root"))).checkpoint()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(links.select("b", "b").distinct())
