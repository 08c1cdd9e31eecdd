"""The stored drop-by-drop pipeline and the declarative rebuild give the same tables."""

from __future__ import annotations

import shutil

from pyspark.sql import functions as F

from golden import write_feed
from pitwall.plans.ingest import ingest_source, processed_state, validate
from pitwall.plans.layers import Layers
from pitwall.plans.pipeline import run_drops
from pitwall.schemas import SOURCES
from pitwall.sources.drops import TableDrops

FACTS = ("results", "pit_stops", "lap_times", "qualifying")


def _rows(df, drop=("ingested_date",)):
    return sorted((tuple(r) for r in df.drop(*drop).collect()), key=lambda t: tuple(str(x) for x in t))


def test_incremental_equals_rebuild(spark, tables_dir, scratch):
    drops = TableDrops(spark, tables_dir)
    layers = Layers.open(spark, scratch + "/layers")
    run_drops(spark, drops, layers, drops.drop_dates(), presentation=())
    for name in FACTS + ("circuits", "races", "constructors", "drivers"):
        assert _rows(layers.read_processed(name)) == _rows(processed_state(drops, name)), name


def test_replaying_the_latest_drop_changes_only_the_ingestion_date(spark, tables_dir, scratch):
    drops = TableDrops(spark, tables_dir)
    layers = Layers.open(spark, scratch + "/layers")
    dates = drops.drop_dates()
    run_drops(spark, drops, layers, dates, sources=("results", "lap_times"), presentation=())
    before = {n: _rows(layers.read_processed(n)) for n in ("results", "lap_times")}
    for n in ("results", "lap_times"):
        assert ingest_source(spark, drops, layers, n, dates[-1]).status == "loaded"
        assert _rows(layers.read_processed(n)) == before[n]


def test_conflicting_results_are_rejected_and_leave_the_table(spark, scratch):
    feed = write_feed(spark, scratch + "/feed")
    # Made-up fault: the last drop holds two different rows for result 9.
    results = spark.read.parquet(feed + "/results.parquet")
    twice = results.where("resultId = 9").withColumn("points", F.lit(99.0))
    results.unionByName(twice).write.parquet(scratch + "/faulty/results.parquet")
    for name in SOURCES:
        if name != "results":
            shutil.copytree(f"{feed}/{name}.parquet", f"{scratch}/faulty/{name}.parquet")
    drops, layers = TableDrops(spark, scratch + "/faulty"), Layers.open(spark, scratch + "/layers")
    out = run_drops(spark, drops, layers, drops.drop_dates(), sources=("results",), presentation=())
    assert [o.status for o in out] == ["loaded", "loaded", "rejected"]
    assert {(r.file_date, r.status) for r in layers.load_log().collect()} == {(o.file_date, o.status) for o in out}
    assert {r.file_date for r in layers.read_processed("results").collect()} == {"2021-03-21", "2021-03-28"}
    assert _rows(layers.read_processed("results")) == _rows(processed_state(drops, "results"))
    # The rejection is on record: the drop is not tried again.
    assert run_drops(spark, drops, layers, drops.drop_dates(), sources=("results",), presentation=()) == []


def test_of_different_laps_with_one_key_one_loads(spark):
    # Made-up lap rows: one drop holds two different rows for lap 2.
    rows = [(1, 7, 1, 1, "1:30.000", 90000, "2021-03-21"),
            (1, 7, 2, 1, "1:31.000", None, "2021-04-18"),
            (1, 7, 2, 2, "1:31.000", 91000, "2021-04-18")]
    ddl = "raceId BIGINT, driverId BIGINT, lap INT, position INT, time STRING, milliseconds INT, file_date STRING"
    kept = validate(SOURCES["lap_times"], spark.createDataFrame(rows, ddl)).collect()
    assert sorted((r.lap, r.position) for r in kept) == [(1, 1), (2, 2)]
