"""Scalar expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from pitwall.functions.columns import (full_name, lap_time_ms, normalized_points, race_timestamp,
                                       truncated_points, whole_number, win_flag)
from pitwall.streaming.windows import window_end_date


def test_race_timestamp_parses_in_utc_and_tolerates_bad_times(spark):
    df = spark.createDataFrame([("2021-03-28", "15:10:00"), ("2021-03-28", "\\N"),
                                ("2021-03-28", "TBA"), (None, "10:00:00")], "date string, time string")
    got = [r[0] for r in df.select(race_timestamp("date", "time")).collect()]
    assert got[1:] == [None, None, None]
    assert got[0] is not None
    epoch = df.select(F.unix_seconds(race_timestamp("date", "time"))).collect()[0][0]
    assert epoch == int(dt.datetime(2021, 3, 28, 15, 10, tzinfo=dt.timezone.utc).timestamp())


def test_full_name_is_null_when_a_part_is_null(spark):
    df = spark.createDataFrame([(("Ada", "Lovel"),), (("Bo", None),)],
                               "name struct<forename: string, surname: string>")
    assert [r[0] for r in df.select(full_name("name")).collect()] == ["Ada Lovel", None]


def test_whole_number(spark):
    df = spark.createDataFrame([("12",), ("\\N",), ("1.5",), ("",), ("007",)], "t string")
    assert [r[0] for r in df.select(whole_number("t")).collect()] == [12, None, None, None, 7]


def test_lap_time_ms(spark):
    df = spark.createDataFrame([("1:28.495",), ("12:01.001",), ("\\N",), ("",), ("1:60.000",),
                                ("88.495",)], "t string")
    assert [r[0] for r in df.select(lap_time_ms("t")).collect()] == [88495, 721001, None, None, None, None]


def test_points_and_wins(spark):
    df = spark.createDataFrame([(1, 25.0), (10, 7.5), (None, 0.0)], "position int, points double")
    rows = df.select(normalized_points("position"), truncated_points("points"), win_flag("position")).collect()
    assert [tuple(r) for r in rows] == [(10, 25, True), (1, 7, None), (None, 0, None)]


def test_weekly_window_end_is_exclusive(spark):
    ts = ["2021-03-21 21:59:59", "2021-03-21 22:00:00", "2021-03-14 22:00:00", "2021-03-14 21:59:59"]
    df = spark.createDataFrame([(t,) for t in ts], "t string").select(
        F.to_timestamp(F.concat("t", F.lit("Z")), "yyyy-MM-dd HH:mm:ssX").alias("ts"))
    got = [r[0] for r in df.select(window_end_date("ts")).collect()]
    assert got == ["2021-03-21", "2021-03-28", "2021-03-21", "2021-03-14"]
