"""Connected components of a link table that may be larger than any one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from riskloom.llm.storage import stored


def connected_components(links: DataFrame, max_steps: int = 50) -> DataFrame:
    """(node, component) for every node in ``links`` (a, b: bigint); component is the smallest node.

    Alternates the large-star and small-star steps: each node hands its larger neighbours, then
    itself and its smaller neighbours, to the smallest node it knows. Every component ends as a
    star around its smallest node after a few steps, with never more links than at the start.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "component-links")
    before = None
    for _ in range(max_steps):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(least, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .unionByName(least.select("a", F.col("low").alias("b"))))
        edges = stored(small.distinct(), "component-links")
        now = edges.agg(F.count("*"), F.sum(F.expr("cast(xxhash64(a, b) as decimal(38, 0))"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = now
    raise RuntimeError(f"components did not settle in {max_steps} steps")
