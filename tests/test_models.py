"""Model requirements on held-out seasons."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from pitwall import jobs
from pitwall.plans import models
from pitwall.plans.ingest import ProcessedTables
from pitwall.sources.drops import TableDrops


def test_finishing_position_beats_the_grid(spark):
    from conftest import data_root
    sf = os.path.join(data_root(), "sf0.01")
    scored = {r.result_id: (r.actual, r.predicted) for r in jobs.finishing_position_model(spark, sf).collect()}
    grid = {r.result_id: r.grid for r in ProcessedTables(TableDrops(spark, sf)).results.collect()}
    assert scored
    mae = sum(abs(a - p) for a, p in scored.values()) / len(scored)
    mae_grid = sum(abs(a - grid[k]) for k, (a, _) in scored.items()) / len(scored)
    assert mae < mae_grid


def test_lap_model_scores_every_driver_race(spark, tables_dir):
    out = jobs.lap_time_model(spark, tables_dir).collect()
    assert all(r.pace_rank >= 1 for r in out)


@pytest.mark.parametrize("model, features", [("retirement_risk_model", "retirement-features"),
                                             ("finishing_position_model", "position-features")])
def test_results_are_not_derived_anew_for_each_feature(spark, tables_dir, monkeypatch, model, features):
    written = {}

    def recorded(df, label, write=models.materialize):
        written[label] = df.inputFiles()
        return write(df, label)

    monkeypatch.setattr(models, "materialize", recorded)
    getattr(jobs, model)(spark, tables_dir)
    assert not [f for f in written[features] if "results.parquet" in f]


def test_retirements_are_scored_in_a_session_that_has_observed_rows(spark):
    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("rows")).collect()
    assert seen.get == {"rows": 3}
    # Made up for the test: one race a year, in which driver 1 always finishes and driver 2 mostly does not.
    races = spark.createDataFrame([(y, y, 1, f"{y}-07-01") for y in range(2014, 2021)],
                                  "race_id BIGINT, race_year INT, circuit_id BIGINT, date STRING")
    results = spark.createDataFrame([(10 * y + d, y, d, d, d, 1 if d == 1 or y == 2016 else None, 25.0 if d == 1 else 0.0)
                                     for y in range(2014, 2021) for d in (1, 2)],
                                    "result_id BIGINT, race_id BIGINT, driver_id BIGINT, constructor_id BIGINT, grid INT, "
                                    "position INT, points DOUBLE")
    scored = {r.result_id: (r.label, r.probability) for r in models.retirement_risk_model(results, races).collect()}
    assert {k: label for k, (label, _) in scored.items()} == {20201: 0, 20202: 1}
    assert 0 <= scored[20201][1] < scored[20202][1] <= 1


def test_lap_features_read_the_laps_once(spark, tables_dir, monkeypatch):
    plans = {}

    def recorded(df, label, write=models.materialize):
        plans[label] = df._jdf.queryExecution().optimizedPlan().toString()
        return write(df, label)

    monkeypatch.setattr(models, "materialize", recorded)
    jobs.lap_time_model(spark, tables_dir)
    # Of the tables read here, only laps have a position.
    assert len([line for line in plans["lap-features"].splitlines() if "Relation [" in line and "position#" in line]) == 1


def test_stint_age_and_gap_ahead(spark):
    # Made up for the test: driver 1 stops on laps 2 and 3, driver 2 never; lap 4 of driver 1 is its first after both.
    laps = spark.createDataFrame([(1, 1, 1, 100), (1, 1, 2, 100), (1, 1, 3, 130), (1, 1, 4, 100), (1, 1, 5, 100),
                                  (1, 2, 1, 110), (1, 2, 2, 110), (1, 2, 3, 105)],
                                 "race_id BIGINT, driver_id BIGINT, lap INT, milliseconds INT")
    stops = spark.createDataFrame([(1, 1, 2), (1, 1, 3), (1, 1, 3), (1, 1, None)], "race_id BIGINT, driver_id BIGINT, lap INT")
    got = {(r.driver_id, r.lap): (r.stint_age, r.gap_ahead_ms)
           for r in models.with_gap_ahead(models.with_stint_age(laps, stops)).collect()}
    assert got == {(1, 1): (0, None), (1, 2): (1, None), (1, 3): (0, None), (1, 4): (0, 5), (1, 5): (1, None),
                   (2, 1): (0, None), (2, 2): (1, 10), (2, 3): (2, 20)}
