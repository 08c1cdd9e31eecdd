"""The three-drop feed through the stored pipeline and through the declarative rebuild."""

from __future__ import annotations

import shutil

import pytest

from golden import (EXPECTED_CALCULATED, EXPECTED_CONSTRUCTOR_STANDINGS, EXPECTED_DRIVER_STANDINGS,
                    write_feed)
from pitwall import jobs
from pitwall.plans import presentation as P
from pitwall.plans.layers import Layers, StoredTables
from pitwall.plans.pipeline import backfill_drops, run_drops, withdraw_drop
from pitwall.plans.results_stats import race_winners
from pitwall.schemas import SOURCES
from pitwall.sources.drops import TableDrops


def _standings(df):
    return {(r.race_year, r.driver_name, r.team, r.total_points, r.wins, r.rank) for r in df.collect()}


def test_stored_pipeline_matches_hand_checked_tables(spark, scratch):
    feed = write_feed(spark, scratch + "/feed")
    drops = TableDrops(spark, feed)
    layers = Layers.open(spark, scratch + "/layers")
    outcomes = run_drops(spark, drops, layers, drops.drop_dates())
    assert all(o.status == "loaded" for o in outcomes)
    assert _standings(layers.read_presentation("driver_standings")) == EXPECTED_DRIVER_STANDINGS
    cs = {(r.race_year, r.team, r.total_points, r.wins, r.rank)
          for r in layers.read_presentation("constructor_standings").collect()}
    assert cs == EXPECTED_CONSTRUCTOR_STANDINGS
    calc = {(r.race_id, r.driver_name, r.position, r.points, r.calculated_points, r.updated_date is not None)
            for r in layers.read_presentation("calculated_race_results").collect()}
    assert calc == EXPECTED_CALCULATED
    # Race 4 names an unknown circuit: scored in calculated results, absent from race results.
    assert {r.race_id for r in layers.read_presentation("race_results").collect()} == {1, 2, 3}


def test_declarative_rebuild_matches_hand_checked_tables(spark, scratch):
    feed = write_feed(spark, scratch + "/feed")
    rr = jobs.race_results_state(spark, feed)
    assert _standings(P.driver_standings_rows(rr)) == EXPECTED_DRIVER_STANDINGS
    calc = {(r.race_id, r.driver_name, r.position, r.points, r.calculated_points, r.updated_date is not None)
            for r in jobs.calculated_state(spark, feed).collect()}
    assert calc == EXPECTED_CALCULATED


def test_a_drop_older_than_a_loaded_one_is_refused(spark, scratch):
    drops = TableDrops(spark, write_feed(spark, scratch + "/feed"))
    layers = Layers.open(spark, scratch + "/layers")
    run_drops(spark, drops, layers, ["2021-03-28"], presentation=())
    # Whatever job asks: the record belongs to the layer.
    with pytest.raises(ValueError):
        run_drops(spark, drops, layers, ["2021-03-21", "2021-03-28"])
    with pytest.raises(ValueError):
        backfill_drops(spark, drops, scratch + "/layers", "2021-03-21", "2021-04-18")
    # Loaded drops and dates without a drop are skipped.
    assert run_drops(spark, drops, layers, ["2021-03-22", "2021-03-28"], presentation=()) == []


def test_presentation_asked_for_later_takes_in_the_loaded_drops(spark, scratch):
    drops = TableDrops(spark, write_feed(spark, scratch + "/feed"))
    layers = Layers.open(spark, scratch + "/layers")
    run_drops(spark, drops, layers, drops.drop_dates(), presentation=())
    assert run_drops(spark, drops, layers, drops.drop_dates()) == []
    assert _standings(layers.read_presentation("driver_standings")) == EXPECTED_DRIVER_STANDINGS


def test_a_drop_without_a_snapshot_keeps_the_table(spark, scratch):
    feed = write_feed(spark, scratch + "/feed")
    circuits = spark.read.parquet(feed + "/circuits.parquet").where("file_date < '2021-04-18'")
    circuits.write.parquet(scratch + "/part/circuits.parquet")
    for name in SOURCES:
        if name != "circuits":
            shutil.copytree(f"{feed}/{name}.parquet", f"{scratch}/part/{name}.parquet")
    drops, layers = TableDrops(spark, scratch + "/part"), Layers.open(spark, scratch + "/layers")
    run_drops(spark, drops, layers, drops.drop_dates(), presentation=())
    assert {r.file_date for r in layers.read_processed("circuits").collect()} == {"2021-03-28"}


def test_preview_of_a_drop_merges_nothing(spark, scratch):
    got = {(r.race_id, r.driver_name, r.action, r.position, r.old_position)
           for r in jobs.staged_drop_preview(spark, write_feed(spark, scratch + "/feed")).collect()}
    assert got == {(2, "Bo Lind", "update", 3, 2), (3, "Bo Lind", "insert", 2, None),
                   (3, "Ada Rossi", "insert", 6, None), (3, "Cy Marsh", "insert", 3, None)}


def test_analyses_read_stored_layers_too(spark, scratch):
    feed = write_feed(spark, scratch + "/feed")
    drops, layers = TableDrops(spark, feed), Layers.open(spark, scratch + "/layers")
    run_drops(spark, drops, layers, drops.drop_dates(), presentation=())
    stored, rebuilt = StoredTables(layers), jobs.processed(spark, feed)
    rows = [sorted(map(tuple, race_winners(p.results, p.races).collect())) for p in (stored, rebuilt)]
    assert rows[0] and rows[0] == rows[1]


def test_a_withdrawn_drop_leaves_the_rows_of_the_others(spark, scratch):
    drops, root = TableDrops(spark, write_feed(spark, scratch + "/feed")), scratch + "/layers"
    run_drops(spark, drops, Layers.open(spark, root), drops.drop_dates(), sources=("results",), presentation=())
    sizes = {r.table_name: (r.rows_before, r.rows_after) for r in withdraw_drop(spark, drops, root, "2021-03-28").collect()}
    # Result 6 came with that drop alone; 7 and 8 were restated later.
    assert len(sizes) == 12 and sizes["results"] == (10, 9)
    left = Layers.open(spark, root)
    assert {r.result_id for r in left.read_processed("results").collect()} == {1, 2, 4, 5, 7, 8, 9, 10, 11}
    withdraw_drop(spark, drops, root, "2021-03-28")
    assert Layers.open(spark, root).base == left.base
