"""Exact order statistics that stay distributed when a group is very large."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_median_by(df: DataFrame, group: list[str], value: str, name: str = "median") -> DataFrame:
    """Exact median of ``value`` per group (mean of the two middle values for an even count).

    Works on the distribution of values (one row per group and distinct
    value) instead of collecting a group's values into one buffer, so a group
    holding a large share of the rows costs only as much as its number of
    distinct values.  NULL values are ignored; groups with none are absent.
    """
    dist = (df.where(F.col(value).isNotNull())
              .groupBy(*group, value).agg(F.count(F.lit(1)).alias("__n")))
    w = (Window.partitionBy(*group).orderBy(value)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    wg = Window.partitionBy(*group)
    cum = (dist.withColumn("__hi", F.sum("__n").over(w))
               .withColumn("__lo", F.col("__hi") - F.col("__n") + 1)
               .withColumn("__total", F.sum("__n").over(wg)))
    lo_rank = F.floor((F.col("__total") + 1) / 2)
    hi_rank = F.ceil((F.col("__total") + 1) / 2)
    lo_val = F.when((F.col("__lo") <= lo_rank) & (lo_rank <= F.col("__hi")), F.col(value))
    hi_val = F.when((F.col("__lo") <= hi_rank) & (hi_rank <= F.col("__hi")), F.col(value))
    return cum.groupBy(*group).agg(
        ((F.max(lo_val).cast("double") + F.max(hi_val).cast("double")) / 2).alias(name),
        F.max("__total").alias("__count")).drop("__count")
