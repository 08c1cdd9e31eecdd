"""Rows whose driver, team or season is NULL keep their place in derived results."""

from __future__ import annotations

import datetime as dt

from pitwall.plans import laps, models, results_stats

RESULTS = ("result_id BIGINT, race_id BIGINT, driver_id BIGINT, constructor_id BIGINT, position INT, points DOUBLE, "
           "status_id BIGINT")
RACES = "race_id BIGINT, race_year INT, date STRING, race_timestamp TIMESTAMP, circuit_id BIGINT"


def _tables(spark):
    # Made up: two races, one driver and one team unknown, one season unknown.
    results = spark.createDataFrame([(1, 1, None, 5, 1, 25.0, 1), (2, 1, 8, None, 2, 18.0, 1), (3, 2, None, 5, 1, 25.0, 1),
                                     (4, 2, 8, 5, 2, 18.0, 3), (5, 3, 8, 5, 1, 25.0, 1)], RESULTS)
    start = dt.datetime(2020, 3, 1)
    races = spark.createDataFrame([(1, 2020, "2020-03-01", start, 1), (2, 2020, "2020-03-08", start, 1),
                                   (3, None, "2020-03-15", start, 1)], RACES)
    return results, races


def test_running_points_keep_unknown_drivers(spark):
    rows = results_stats.championship_progression(*_tables(spark)).collect()
    assert sorted((r.race_id, r.driver_id or 0, r.cumulative_points) for r in rows) == [
        (1, 0, 25.0), (1, 8, 18.0), (2, 0, 50.0), (2, 8, 36.0), (3, 8, 25.0)]


def test_standings_count_points_of_unknown_drivers(spark):
    rows = results_stats.standings_by_date(*_tables(spark)).collect()
    assert max(r.cumulative_points for r in rows if r.driver_id is None) == 50.0


def test_status_shares_of_an_unknown_season(spark):
    rows = results_stats.status_breakdown(*_tables(spark)).collect()
    assert [(r.status_id, r.share) for r in rows if r.race_year is None] == [(1, 1.0)]


def test_outliers_of_unknown_drivers(spark):
    timed = spark.createDataFrame([(1, None, lap, 90_000 if lap < 9 else 200_000) for lap in range(1, 10)],
                                  "race_id BIGINT, driver_id BIGINT, lap INT, milliseconds INT")
    assert [r.lap for r in laps.lap_time_outliers(timed).collect()] == [9]


def test_history_leaves_out_the_same_race(spark):
    results, races = _tables(spark)
    seen = results_stats.with_season(results, races, ["date"])
    found = {r.result_id: r.team_n for r in models._history(seen, "constructor_id", "points", "team", 0.0).collect()}
    assert found[1] == 0 and found[3] == found[4] == 1


def test_pit_crews_of_unknown_teams_and_seasons(spark):
    results, races = _tables(spark)
    stops = spark.createDataFrame([(1, 8, 1, 20_000), (3, 8, 1, 30_000)], "race_id BIGINT, driver_id BIGINT, stop INT, milliseconds INT")
    rows = laps.pit_crew_ranking(stops, results, races).collect()
    assert sorted((r.race_year or 0, r.constructor_id or 0, r.median_ms, r.rank) for r in rows) == [(0, 5, 30_000.0, 1), (2020, 0, 20_000.0, 1)]


def test_comebacks_and_streaks_keep_unknown_seasons_and_drivers(spark):
    results, races = _tables(spark)
    gains = results_stats.comeback_drives(results.selectExpr("*", "position + 3 AS grid", "1 AS rank"), races).collect()
    assert {r.result_id for r in gains} == {1, 2, 3, 4, 5}
    streaks = {r.driver_id: (r.longest_streak, r.wins) for r in results_stats.win_streaks(results, races).collect()}
    assert streaks == {None: (2, 2), 8: (1, 1)}


def test_teammates_meet_in_unknown_seasons(spark):
    _, races = _tables(spark)
    rows = spark.createDataFrame([(3, 5, 8, 1), (3, 5, 9, 2), (3, None, 6, 3), (3, None, 7, 4)],
                                 "race_id BIGINT, constructor_id BIGINT, driver_id BIGINT, position INT")
    for found in (laps.qualifying_head_to_head(rows, races), results_stats.teammate_head_to_head(rows.withColumnRenamed("position", "position_order"), races)):
        assert [(r.race_year, r.driver_a, r.driver_b, r.a_ahead, r.b_ahead) for r in found.collect()] == [(None, 8, 9, 1, 0)]
