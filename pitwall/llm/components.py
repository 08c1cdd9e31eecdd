"""Connected components by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.common import cut_lineage

MAX_ROUNDS = 60


def _stars(links: DataFrame) -> DataFrame:
    """Points every node's larger neighbours at the smallest node it knows, then the smaller ones too."""
    both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = both.groupBy("high").agg(F.min("low").alias("least"))
    large = (both.join(least, "high").where(F.col("low") > F.col("high"))
                 .select(F.col("low").alias("high"), F.least("high", "least").alias("low")).distinct())
    least = large.groupBy("high").agg(F.min("low").alias("least"))
    small = large.join(least, "high")
    return (small.select("high", F.col("least").alias("low"))
                 .unionByName(small.select(F.col("low").alias("high"), F.col("least").alias("low")))
                 .where("high > low").distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (columns ``a, b``) but the roots themselves.

    A root is the smallest node of its component.  Each round works on link
    rows only, never on whole neighbourhoods, and is written to the checkpoint
    folder.  The number of rounds grows with the logarithm of the longest
    chain; should they not settle, the function raises instead of returning
    unfinished groups.
    """
    links = cut_lineage(links.where("a <> b").select(F.greatest("a", "b").alias("high"),
                                                     F.least("a", "b").alias("low")).distinct())
    before = None
    for _ in range(MAX_ROUNDS):
        now = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("high").alias("node"), F.col("low").alias("root"))
        before, links = now, cut_lineage(_stars(links))
    raise RuntimeError(f"components did not settle in {MAX_ROUNDS} rounds")
