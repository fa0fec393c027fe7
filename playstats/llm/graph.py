"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playstats.llm.tables import stored


def _to_smallest_neighbour(links: DataFrame, keep: str) -> DataFrame:
    """Replace each node's links by links to the smallest node among it and its neighbours."""
    smallest = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    moved = links.join(smallest, "a")
    if keep == "larger":
        return moved.where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    own = smallest.select("a", F.col("root").alias("b"))
    return moved.select(F.col("b").alias("a"), F.col("root").alias("b")).union(own)


def components(links: DataFrame) -> DataFrame:
    """Map each linked node to the smallest node it can reach.

    ``links`` has the long columns ``a`` and ``b``. The result has ``node`` and
    ``root`` for every node with a link to another. Alternates the large-star
    and small-star steps of Kiveris et al. (2014) until the links stand still;
    a node with very many links is only ever reduced to a minimum or joined, so
    no task has to hold all of its links.
    """
    def settled(df: DataFrame) -> tuple[DataFrame, tuple]:
        df = stored(df.where("a != b").distinct(), "links")
        return df, tuple(df.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    links, mark = settled(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    while mark[0]:
        both = links.union(links.select("b", "a"))
        large = _to_smallest_neighbour(both, keep="larger").where("a != b")
        downward = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        links, new = settled(_to_smallest_neighbour(downward, keep="smaller"))
        if new == mark:
            break
        mark = new
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
