"""Connected components of a link table, by rounds of joins on the whole cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from temblor.llm.staging import staged


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of a link table ``a, b``; the component is its smallest
    node.

    Each round hangs every node's larger neighbours, then its smaller ones, on its smallest
    neighbour. Links only ever move towards smaller nodes, and after a number of rounds that grows
    with the logarithm of the longest chain each component is a star. Smallest neighbours come
    from aggregates that combine before the shuffle, so a node with very many links is no burden.
    Nulls and links of a node with itself are left out.
    """
    def larger_first(df: DataFrame) -> DataFrame:
        return (df.where("a != b").select(F.greatest("a", "b").alias("a"),
                                          F.least("a", "b").alias("b")).distinct())

    links, before = staged(larger_first(links), "links"), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy(F.col("a").alias("hub")).agg(F.min("b").alias("low"))
        # links.b is the hub here: its larger neighbours move to the smallest one.
        large = links.join(least, F.col("b") == F.col("hub")).select(
            "a", F.least("hub", "low").alias("b"))
        large = staged(larger_first(large), "links")
        least = large.groupBy(F.col("a").alias("hub")).agg(F.min("b").alias("low"))
        small = large.join(least, F.col("a") == F.col("hub"))
        small = small.select(F.col("b").alias("a"), F.col("low").alias("b")).union(
            least.select("hub", "low"))
        links = staged(larger_first(small), "links")
    roots = links.select(F.col("b").alias("node")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        roots.select("node", F.col("node").alias("component")))
