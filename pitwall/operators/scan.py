"""Running totals that stay parallel when one group holds a large share of the rows.

A window ``partitionBy(group).orderBy(order)`` puts a whole group in one
task.  ``running_total`` instead range-partitions the rows by
``(group, order)``, so a hot group is split over many tasks, computes the
running value inside each partition, and adds the total of the same group
from all earlier partitions (a table with one row per partition and group).
"""

from __future__ import annotations

from functools import reduce

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.session import work_root


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet below the shared checkpoint folder and read it back.

    Cuts the lineage (later steps and retries read the written files, not the
    upstream plan) and fixes the rows for steps that must see them twice.
    """
    path = f"{work_root(df.sparkSession)}/{label}-{uuid.uuid4().hex[:12]}"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def running_total(df: DataFrame, group: list[str], order: list, value: str, name: str,
                  how: str = "sum", partitions: int | None = None) -> DataFrame:
    """``df`` plus ``name``: inclusive running sum (or max) of ``value`` per group in ``order``.

    ``order`` must be unique within a group for the result to be
    deterministic (add a tie-breaking id).  NULL values add nothing; the
    running value is NULL until the first non-NULL one.

    The range-partitioned rows are written once below the session's checkpoint
    folder.
    """
    return running_totals(df, group, order, [(value, name)], how, partitions)


def running_totals(df: DataFrame, group: list[str], order: list, values: list[tuple[str, str]],
                   how: str = "sum", partitions: int | None = None) -> DataFrame:
    """Several running values (``(value, name)`` pairs) in one pass; see ``running_total``."""
    spark = df.sparkSession
    agg = F.sum if how == "sum" else F.max
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Partition ids must be identical for the running values and the
    # subtotals, so the range-partitioned rows are materialized once.
    ranged = materialize(df.repartitionByRange(n_parts, *[F.col(g) for g in group], *order_cols)
                           .withColumn("__pid", F.spark_partition_id()), "scan-ranged")
    w_local = (Window.partitionBy("__pid", *group).orderBy(*order_cols)
                     .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = ranged.select("*", *[agg(v).over(w_local).alias(f"__local_{i}") for i, (v, _) in enumerate(values)])
    sub = ranged.groupBy("__pid", *group).agg(*[agg(v).alias(f"__sub_{i}") for i, (v, _) in enumerate(values)])
    w_prev = Window.partitionBy(*group).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sub.select(F.col("__pid").alias("__opid"), *[F.col(g).alias("__o_" + g) for g in group],
                         *[agg(f"__sub_{i}").over(w_prev).alias(f"__off_{i}") for i in range(len(values))])
    cond = reduce(lambda a, b: a & b,
                  [local["__pid"] == offsets["__opid"]] +
                  [local[g].eqNullSafe(offsets["__o_" + g]) for g in group])
    j = local.join(offsets, cond, "left")
    outs = []
    for i, (_, name) in enumerate(values):
        lo, off = F.col(f"__local_{i}"), F.col(f"__off_{i}")
        if how == "sum":
            total = F.when(lo.isNull() & off.isNull(), F.lit(None)).otherwise(
                F.coalesce(off, F.lit(0)) + F.coalesce(lo, F.lit(0)))
        else:
            total = F.greatest(off, lo)
        outs.append(total.alias(name))
    return j.select(*df.columns, *outs)
