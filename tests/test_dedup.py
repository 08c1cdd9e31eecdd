"""Validation of drops: rejected ones go whole, accepted ones stay spread over the tasks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pitwall.operators.dedup import accepted_rows
from pitwall.plans.laps import lap_time_consistency


@pytest.fixture
def plain_plans(spark):
    """Plans as written: no rewriting at run time, and no join small enough to be broadcast unasked."""
    changed = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in changed}
    for k, v in changed.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def test_rows_of_one_large_drop_do_not_meet_in_one_task(spark, plain_plans):
    rows = spark.range(400).select("id", F.when(F.col("id") < 390, "2021-03-21").otherwise("2021-03-28").alias("file_date"))
    clash = spark.createDataFrame([(395, "2021-03-28")], "id BIGINT, file_date STRING")
    kept = accepted_rows(rows.unionByName(clash), ["id"]).withColumn("task", F.spark_partition_id()).collect()
    assert sorted(r.id for r in kept) == list(range(390))
    assert len({r.task for r in kept}) > 1


def test_a_lap_text_is_parsed_once_to_compare_it(spark, plain_plans):
    # Made-up laps: right, wrong, no text, no milliseconds, neither.
    laps = spark.createDataFrame([(1, 1, 1, "1:00.000", 60000), (1, 1, 2, "1:00.000", 61000), (1, 1, 3, None, 60000),
                                  (1, 1, 4, "1:00.000", None), (1, 1, 5, None, None)],
                                 "race_id BIGINT, driver_id BIGINT, lap INT, time STRING, milliseconds INT")
    found = lap_time_consistency(laps)
    assert sorted(r.lap for r in found.collect()) == [2, 3, 4]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    condition = next(line for line in plan.splitlines() if "Filter" in line)
    assert condition.count("RLIKE") == 1
