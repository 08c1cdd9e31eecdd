"""Physical plans: filters reach the scan, no Python evaluation, one shuffle for lap state."""

from __future__ import annotations

from pitwall import jobs
from pitwall.plans.laps import laps_around_stops
from pitwall.plans.quality import source_quality
from pitwall.sources.drops import TableDrops


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_drop_filter_is_pushed_into_the_scan(spark, tables_dir):
    plan = _plan(TableDrops(spark, tables_dir).read("results", "2021-03-28"))
    assert "PushedFilters" in plan and "EqualTo(file_date,2021-03-28)" in plan


def test_analyses_stay_in_the_jvm(spark, tables_dir):
    for name in ("dominant_drivers", "standings_by_date", "win_streaks", "gap_to_leader",
                 "pit_crew_ranking", "driver_pair_encounters", "sampled_circuit_pace"):
        plan = _plan(getattr(jobs, name)(spark, tables_dir))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, name


def test_lap_state_and_per_driver_pace_share_one_shuffle(spark, tables_dir):
    plan = jobs.lap_pace_per_driver_race(spark, tables_dir)._jdf.queryExecution().executedPlan()
    text = plan.toString()
    # The main path shuffles lap rows once (by race); the only other full
    # shuffle is the per-drop key check, whose result is broadcast.
    assert text.count("Exchange hashpartitioning(raceId") <= 2


def test_quality_figures_of_a_source_take_one_shuffle_of_its_rows(spark):
    # Made up for the test: key 1 comes three times on the first day, twice as a copy; key NULL twice, with different texts.
    raw = spark.createDataFrame([(1, "a", "d1"), (1, "a", "d1"), (1, None, "d1"), (None, "x", "d1"), (None, "y", "d1"), (1, "a", "d2")],
                                "k BIGINT, v STRING, file_date STRING")
    report = source_quality(raw, "t", ["k"], ["k", "v"])
    assert _plan(report).count("Exchange hashpartitioning") == 2  # the rows, then one line per drop
    assert sorted(tuple(r) for r in report.collect()) == [("t", "d1", 5, 1, 3, 3, 0), ("t", "d2", 1, 0, 0, 0, 0)]


def test_undercuts_leave_out_laps_far_from_any_stop(spark):
    # Made up for the test: nobody stops in race 2.
    laps = spark.createDataFrame([(race, driver, lap) for race in (1, 2) for driver in (7, 8) for lap in range(1, 11)],
                                 "race_id BIGINT, driver_id BIGINT, lap INT")
    stops = spark.createDataFrame([(1, 7, 1, 5), (1, 8, 1, 8), (1, 8, 2, None)],
                                  "race_id BIGINT, driver_id BIGINT, stop INT, driver_lap INT")
    near = {tuple(r) for r in laps_around_stops(laps, stops).collect()}
    assert near == {(1, driver, lap) for driver in (7, 8) for lap in (4, 6, 7, 9)}
