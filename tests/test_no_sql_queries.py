"""Queries without reference SQL, checked against brute force or exact values."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from pitwall import jobs
from pitwall.plans.effects import driver_car_effects
from pitwall.plans.ingest import ProcessedTables
from pitwall.plans.results_stats import title_clinch_race
from pitwall.sources.drops import TableDrops


def test_title_clinch_matches_brute_force(spark):
    # Made-up seasons: race id, season, date, driver, points.
    rows = [(1, 2020, "2020-01-01", 1, 25.0), (1, 2020, "2020-01-01", 2, 18.0),
            (2, 2020, "2020-02-01", 1, 25.0), (2, 2020, "2020-02-01", 2, 18.0),
            (3, 2020, "2020-03-01", 1, 0.0), (3, 2020, "2020-03-01", 2, 10.0),
            (4, 2021, "2021-01-01", 3, 10.0), (4, 2021, "2021-01-01", 4, 10.0)]
    results = spark.createDataFrame([(i, r, d, p, 1) for i, (r, _, _, d, p) in enumerate(rows)],
                                    "result_id BIGINT, race_id BIGINT, driver_id BIGINT, points DOUBLE, position INT")
    races = spark.createDataFrame(sorted({(r, y, dt) for r, y, dt, _, _ in rows}),
                                  "race_id BIGINT, race_year INT, date STRING")
    got = {(r.race_year, r.driver_id): (r.clinch_race_id, r.races_after)
           for r in title_clinch_race(results, races).collect()}
    assert got == _clinch_brute_force(rows)
    assert got[(2020, 1)] == (2, 1)          # 50-36 after race 2, only 10 left to win


def _clinch_brute_force(rows):
    want = {}
    for year in {y for _, y, _, _, _ in rows}:
        season = [r for r in rows if r[1] == year]
        order = sorted({(dt, race) for race, _, dt, _, _ in season})
        drivers = {d for *_, d, _ in season}
        pts = {(race, d): p for race, _, _, d, p in season}
        best = {race: max(p for (r2, _), p in pts.items() if r2 == race) for _, race in order}
        total = {d: sum(p for (_, dd), p in pts.items() if dd == d) for d in drivers}
        top = max(total.values())
        for champ in [d for d in drivers if total[d] == top]:
            want[(year, champ)] = (None, None)
            for k, (_, race) in enumerate(order):
                done = [r for _, r in order[:k + 1]]
                cum = {d: sum(pts.get((r, d), 0.0) for r in done) for d in drivers}
                left = sum(best[r] for _, r in order[k + 1:])
                if all(cum[champ] > cum[d] + left for d in drivers if d != champ):
                    want[(year, champ)] = (race, len(order) - k - 1)
                    break
    return want


def test_approximate_distinct_drivers_within_five_percent(spark, tables_dir):
    got = {r.circuit_id: r.drivers for r in jobs.approx_distinct_drivers_per_circuit(spark, tables_dir).collect()}
    p = ProcessedTables(TableDrops(spark, tables_dir))
    exact = {r.circuit_id: r.n for r in p.results.join(p.races.select("race_id", "circuit_id"), "race_id")
             .groupBy("circuit_id").agg(F.countDistinct("driver_id").alias("n")).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[c] - exact[c]) <= 0.05 * exact[c] for c in exact)


def test_approximate_quantiles_are_laps_near_the_target_rank(spark, tables_dir):
    p = ProcessedTables(TableDrops(spark, tables_dir))
    laps = (p.lap_times.where(F.col("milliseconds").isNotNull())
            .join(p.races.select("race_id", "circuit_id", "race_year"), "race_id"))
    values = {}
    for r in laps.select("circuit_id", "race_year", "milliseconds").collect():
        values.setdefault((r.circuit_id, r.race_year), []).append(r.milliseconds)
    for r in jobs.approx_lap_quantiles(spark, tables_dir).collect():
        v = sorted(values[(r.circuit_id, r.race_year)])
        n = len(v)
        for q, est in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            target = v[max(1, math.ceil(q * n)) - 1]
            assert est in v and abs(est - target) <= 0.01 * target + 1e-9


def test_sample_is_repeatable_and_about_one_percent(spark, tables_dir):
    a = sorted(tuple(r) for r in jobs.sampled_circuit_pace(spark, tables_dir).collect())
    b = sorted(tuple(r) for r in jobs.sampled_circuit_pace(spark, tables_dir).collect())
    assert a == b
    total = ProcessedTables(TableDrops(spark, tables_dir)).lap_times.where("milliseconds IS NOT NULL").count()
    sampled = sum(r[1] for r in a)
    assert 0.005 * total <= sampled <= 0.015 * total


def test_driver_and_car_effects_solve_the_normal_equations(spark):
    rng = np.random.default_rng(5)
    # Made-up results: race, driver, team, position (some unclassified); races 1-6 in two seasons.
    rows = [(race, int(d), int(rng.integers(1, 4)), int(p) if p < 13 else None)
            for race in range(1, 7) for p, d in enumerate(rng.permutation(15)[:14], start=1)]
    odd = [(1, None, 1, 1), (99, 1, 1, 1), (2, 3, None, 1)]
    results = spark.createDataFrame(rows + odd, "race_id BIGINT, driver_id BIGINT, constructor_id BIGINT, position INT")
    races = spark.createDataFrame([(r, 2019 + r % 2) for r in range(1, 7)], "race_id BIGINT, race_year INT")
    got = {(r.kind, r.id, r.race_year): (r.effect, r.results)
           for r in driver_car_effects(spark, results, races).collect()}
    keys = sorted({("driver", d, 0) for _, d, _, _ in rows} | {("car", c, 2019 + r % 2) for r, _, c, _ in rows})
    x = np.zeros((len(rows), len(keys)))
    for i, (race, d, c, _) in enumerate(rows):
        x[i, keys.index(("driver", d, 0))] = x[i, keys.index(("car", c, 2019 + race % 2))] = 1
    y = np.array([11 - p if p and p <= 10 else 0 for *_, p in rows], float)
    want = np.linalg.solve(x.T @ x + np.eye(len(keys)), x.T @ (y - y.mean()))
    assert len(got) == len(keys)
    for key, effect, n in zip(keys, want, x.sum(axis=0)):
        found = got[(key[0], key[1], key[2] or None)]
        assert abs(found[0] - effect) < 1e-9 and found[1] == n


def test_effects_of_many_cars(spark):
    """Far more cars than any season has, linked in one long chain: every effect balances its own results."""
    # Made-up results: driver i drives for the teams i and i + 1.
    ids = spark.range(12_000)
    results = ids.selectExpr("id * 2 AS race_id", "id AS driver_id", "id AS constructor_id", "CAST(1 + id % 13 AS INT) AS position").union(
        ids.selectExpr("id * 2 + 1", "id", "id + 1", "CAST(1 + id % 7 AS INT)"))
    races = results.selectExpr("race_id", "2020 AS race_year")
    found = driver_car_effects(spark, results, races).toPandas().set_index("id")
    assert len(found) == 24_001
    rows = results.toPandas()
    left = np.where(rows["position"] <= 10, 11.0 - rows["position"], 0.0)
    left -= left.mean()
    for kind, column in (("driver", "driver_id"), ("car", "constructor_id")):
        left -= found.loc[found["kind"] == kind, "effect"].loc[rows[column]].to_numpy()
    for kind, column in (("driver", "driver_id"), ("car", "constructor_id")):
        balance = rows.assign(left=left).groupby(column)["left"].sum() - found.loc[found["kind"] == kind, "effect"]
        assert balance.abs().max() < 1e-5
