"""De-duplication and key validation of drops.

Rules shared by every incremental source:

* exactly repeated rows of one drop count once;
* for results, of rows sharing (race, driver) in a drop only the lowest
  result id survives;
* a results drop that still holds two different rows for one key is rejected
  whole; other sources keep the row with the fewest NULLs;
* across drops, the row of the latest accepted drop wins per key.

All of it is expressed with aggregates and windows partitioned by the key, so
the work is spread by key and no group larger than one key's versions is ever
formed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_distinct(df: DataFrame) -> DataFrame:
    """Drop exact repeats (all columns, ``file_date`` included, so per drop)."""
    return df.dropDuplicates()


def lowest_id_per_group(df: DataFrame, group: list[str], id_col: str) -> DataFrame:
    """Keep, per group and drop, the rows carrying the group's lowest id (ties all kept)."""
    w = Window.partitionBy(*group, "file_date")
    return (df.withColumn("__min_id", F.min(id_col).over(w))
              .where(F.col(id_col).eqNullSafe(F.col("__min_id")))
              .drop("__min_id"))


def conflicting_drops(df: DataFrame, key: list[str]) -> DataFrame:
    """Drops (``file_date``) holding more than one distinct row for some key.

    ``df`` must already be exact-distinct.  NULL key values are equal to each
    other here, as in the upsert.  The result has one row per bad drop.
    """
    return (df.groupBy("file_date", *key).count()
              .where(F.col("count") > 1)
              .select("file_date").distinct())


def accepted_rows(df: DataFrame, key: list[str]) -> DataFrame:
    """Rows of the drops that hold no key conflict.

    There are as many drops as deliveries, so the bad ones go to every task; joined by
    a shuffle, all rows of a drop would meet in one task.
    """
    return df.join(F.broadcast(conflicting_drops(df, key)), "file_date", "left_anti")


def fullest_first(columns: list[str]) -> list:
    """Sort order of different rows of one key: fewest NULLs, then least by ``columns``, NULLs last."""
    nulls = reduce(lambda a, b: a + b, [F.col(c).isNull().cast("int") for c in columns])
    return [nulls, *[F.col(c).asc_nulls_last() for c in columns]]


def fullest_per_key(df: DataFrame, key: list[str], columns: list[str]) -> DataFrame:
    """One row per key and drop, the first in the order of ``fullest_first``."""
    w = Window.partitionBy(*key, "file_date").orderBy(*fullest_first(columns))
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def latest_fullest_per_key(df: DataFrame, key: list[str], columns: list[str]) -> DataFrame:
    """``latest_per_key`` of ``fullest_per_key``: one row per key, of the latest drop that has it."""
    w = Window.partitionBy(*key).orderBy(F.col("file_date").desc(), *fullest_first(columns))
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def latest_per_key(df: DataFrame, key: list[str], order_col: str = "file_date") -> DataFrame:
    """Per key, the row with the greatest ``order_col`` (the last applied version)."""
    w = Window.partitionBy(*key).orderBy(F.col(order_col).desc())
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def validated_drop(raw: DataFrame, key: list[str], result_rule: tuple | None = None) -> DataFrame:
    """Exact-distinct rows of one or more drops, with the per-drop results rule applied.

    ``result_rule`` is ``(group_columns, id_column)``: keep the lowest id per
    group within a drop.
    """
    if result_rule is None:
        return exact_distinct(raw)
    group, id_col = result_rule
    # Brought together by group once, rows need no further shuffle for either step.
    return lowest_id_per_group(exact_distinct(raw.repartition(*group)), list(group), id_col)
