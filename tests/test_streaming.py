"""Streaming pickup of result files: equals the batch load, and a restart adds nothing."""

from __future__ import annotations

from pitwall.plans.ingest import processed_state
from pitwall.sources.drops import FolderDrops
from pitwall.streaming.drops_stream import ingest_new_drops, streaming_season_points
from rawzone import result_line, write_results

COLS = ["result_id", "race_id", "driver_id", "position", "points", "file_date"]


def _feed(root):
    write_results(root, "2021-03-21", [result_line(1, 10, 7, 1, 25.0), result_line(2, 10, 8, 2, 18.0),
                                       result_line(2, 10, 8, 2, 18.0),          # exact repeat
                                       result_line(3, 10, 8, 5, 10.0)])         # second id, dropped
    write_results(root, "2021-03-28", [result_line(4, 11, 7, 2, 18.0), result_line(5, 11, 8, 1, 25.0)])
    write_results(root, "2021-04-18", [result_line(2, 10, 8, 3, 15.0)])         # restatement


def _rows(df):
    return sorted(tuple(r) for r in df.select(*COLS).collect())


def test_stream_equals_batch_and_restart_adds_nothing(spark, scratch):
    _feed(scratch + "/raw")
    batch = processed_state(FolderDrops(spark, scratch + "/raw"), "results")
    first = _rows(ingest_new_drops(spark, scratch + "/raw", scratch + "/stream"))
    assert first == _rows(batch)
    assert (10, 8) in {(r[1], r[2]) for r in first} and len(first) == 4
    again = _rows(ingest_new_drops(spark, scratch + "/raw", scratch + "/stream"))
    assert again == first


def test_stream_with_drops_in_one_batch_keeps_the_latest(spark, scratch):
    _feed(scratch + "/raw")
    got = _rows(ingest_new_drops(spark, scratch + "/raw", scratch + "/stream", max_files_per_trigger=None))
    assert [r for r in got if r[0] == 2] == [(2, 10, 8, 3, 15.0, "2021-04-18")]


def test_live_season_points(spark, scratch):
    _feed(scratch + "/raw")
    races = spark.createDataFrame([(10, 2020), (11, 2021)], "race_id BIGINT, race_year INT")
    got = sorted(tuple(r) for r in streaming_season_points(spark, scratch + "/raw", races,
                                                           scratch + "/stream").collect())
    assert got == [(2020, 7, 25.0, 1), (2020, 8, 15.0, 1), (2021, 7, 18.0, 1), (2021, 8, 25.0, 1)]
