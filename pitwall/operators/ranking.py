"""Competition ranking (ties share a rank, a gap follows).

A rank is ``1 + the number of rows in the partition with a strictly better
score``.  Only the distribution of scores is ranked: rows are counted per
partition and score, the counts are summed in score order with the skew-safe
running total, and the rank is joined back, so no task holds all rows of a
partition (or, for a global rank, all rows).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.scan import materialize, running_total


def _rank(df: DataFrame, score: str, partition_by: list[str] | None, name: str, descending: bool,
          bounded: bool = False) -> DataFrame:
    part = list(partition_by or [])
    order = F.col(score).desc_nulls_last() if descending else F.col(score).asc_nulls_last()
    if bounded:
        return df.withColumn(name, F.rank().over(Window.partitionBy(*part).orderBy(order)).cast("int"))
    # Written once: scores that are sums must not differ between their distribution and the rows.
    df = materialize(df, "rank-input")
    dist = df.groupBy(*part, score).agg(F.count(F.lit(1)).alias("__n"))
    cum = running_total(dist, part, [order], "__n", "__upto")
    ranks = cum.select(*[F.col(c).alias("__r_" + c) for c in part + [score]],
                       (F.col("__upto") - F.col("__n") + 1).cast("int").alias(name))
    cond = reduce(lambda a, b: a & b, [df[c].eqNullSafe(ranks["__r_" + c]) for c in part + [score]])
    return df.join(ranks, cond).drop(*["__r_" + c for c in part + [score]])


def rank_desc(df: DataFrame, score: str, partition_by: list[str] | None = None,
              name: str = "rank", bounded: bool = False) -> DataFrame:
    """Rank by ``score`` descending within each partition; NULL scores rank last.

    ``bounded`` declares that every partition is small by construction (for
    example one row per team of a fixed set), which allows a plain window.
    """
    return _rank(df, score, partition_by, name, True, bounded)


def rank_asc(df: DataFrame, score: str, partition_by: list[str] | None = None,
             name: str = "rank", bounded: bool = False) -> DataFrame:
    """Rank by ``score`` ascending within each partition; NULL scores rank last."""
    return _rank(df, score, partition_by, name, False, bounded)


def exact_median(col: str) -> Column:
    """Middle value of the group's non-NULL values; the mean of the two middle ones for an even count.

    Holds a group's values in one buffer: use it for bounded groups (a
    driver's laps in one race); see ``stats.exact_median_by`` otherwise.
    """
    return F.percentile(F.col(col), F.lit(0.5))
