"""The weekly schedule, broken raw records and the weekly bulletin, on small made-up feeds."""

from __future__ import annotations

from pyspark.sql import functions as F

from golden import DROPS, write_feed
from pitwall.plans.layers import Layers
from pitwall.plans.pipeline import run_drops
from pitwall.plans.schedule import run_schedule, window_ends
from pitwall.schemas import PRESENTATION_TABLES, SOURCES
from pitwall.sources.drops import TableDrops
from pitwall.streaming.weekly import streaming_weekly_results
from rawzone import result_line, write, write_results


def test_windows_run_in_order_and_a_refused_load_skips_what_needs_it(spark, scratch):
    assert window_ends(6) == ["2021-03-21", "2021-03-28", "2021-04-04", "2021-04-11", "2021-04-18", "2021-04-25"]
    feed = write_feed(spark, scratch + "/feed")
    for name in SOURCES:
        rows = spark.read.parquet(f"{feed}/{name}.parquet")
        if name == "results":  # Made-up fault: the second drop holds two different rows for result 6.
            rows = rows.unionByName(rows.where("resultId = 6").withColumn("points", F.lit(99.0)))
        rows.write.parquet(f"{scratch}/faulty/{name}.parquet")
    layers = Layers.open(spark, scratch + "/layers")
    log = {(r.window_end, r.job): r for r in run_schedule(spark, TableDrops(spark, scratch + "/faulty"), layers, window_ends(6)).collect()}
    assert len(log) == 72
    assert {r.outcome for (end, _), r in log.items() if end not in DROPS} == {"no drop"}
    second = {job: r for (end, job), r in log.items() if end == DROPS[1]}
    assert second["results"].outcome == "failed" and "result_id" in second["results"].cause
    assert {second[t].outcome for t in PRESENTATION_TABLES} == {"skipped"}
    assert second["races"].outcome == second["lap_times"].outcome == "succeeded" and second["lap_times"].row_count == 0
    last = {job: r.row_count for (end, job), r in log.items() if end == DROPS[2]}
    assert last["race_results"] == layers.read_presentation("race_results").count() > 0
    assert last["driver_standings"] == layers.read_presentation("driver_standings").count() > 0


def test_each_week_is_published_once_and_late_rows_are_kept_apart(spark, scratch):
    races = spark.createDataFrame([(10, "2021-03-20 12:00:00"), (11, "2021-03-27 12:00:00"), (12, "2021-05-01 12:00:00"), (13, None)],
                                  "race_id BIGINT, t STRING").select("race_id", F.col("t").cast("timestamp").alias("race_timestamp"))
    bulletin = lambda: sorted(tuple(r) for r in streaming_weekly_results(spark, scratch + "/raw", races, scratch + "/stream").collect())
    write_results(scratch + "/raw", "2021-03-21", [result_line(1, 10, 7, 1, 25.0), result_line(2, 11, 7, 1, 20.0), result_line(3, 13, 7, 1, 9.0)])
    first = [("2021-03-21", False, 1, 1, 25.0)]
    assert bulletin() == first == bulletin()
    # Result 1 is restated too late, result 2 in time; race 12's week stays open.
    write_results(scratch + "/raw", "2021-04-18", [result_line(1, 10, 7, 2, 18.0), result_line(2, 11, 7, 2, 15.0),
                                                   result_line(4, 11, 8, 1, 25.0), result_line(5, 12, 8, 1, 25.0)])
    want = [*first, ("2021-03-21", True, 1, 1, 18.0), ("2021-03-28", False, 1, 2, 40.0)]
    assert bulletin() == want == bulletin()
