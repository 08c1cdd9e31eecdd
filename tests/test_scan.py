"""The skew-safe running total equals a plain window, also when one group dominates."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from pitwall.operators.scan import running_total


def test_running_sum_and_max_match_a_window(spark):
    rnd = random.Random(3)
    # Made-up rows: group 7 holds most of them, one group key is NULL.
    rows = [(7 if rnd.random() < 0.7 else rnd.choice([1, 2, None]), i, rnd.choice([None, 1.0, 2.5, 4.0]))
            for i in range(3000)]
    df = spark.createDataFrame(rows, "g BIGINT, o BIGINT, v DOUBLE")
    w = Window.partitionBy("g").orderBy("o").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    for how, fn in (("sum", F.sum), ("max", F.max)):
        want = {(r.g, r.o): r.x for r in df.withColumn("x", fn("v").over(w)).collect()}
        got = {(r.g, r.o): r.x for r in running_total(df, ["g"], ["o"], "v", "x", how, partitions=16).collect()}
        assert got == want, how
        small = {(r.g, r.o): r.x for r in running_total(df, ["g"], ["o"], "v", "x", how).collect()}
        assert small == want, how
