"""Reports from one scan, race tables without shuffles, and a reset of filled layers."""

from __future__ import annotations

import random

from golden import DROPS, write_feed
from pitwall.plans import laps
from pitwall.plans.layers import Layers
from pitwall.plans.pipeline import backfill_drops, run_drops
from pitwall.plans.race_tables import write_race_tables
from pitwall.sources.drops import TableDrops


def rows(df):
    return sorted((tuple(r) for r in df.select(*sorted(df.columns)).collect()), key=str)


def test_race_tables_are_summed_up_without_a_shuffle(spark, tables_dir, scratch):
    drops, layers = TableDrops(spark, tables_dir), Layers.open(spark, scratch)
    run_drops(spark, drops, layers, drops.drop_dates(), sources=("lap_times", "pit_stops"), presentation=())
    tables = write_race_tables(spark, layers, 4, f"by_race_{random.randrange(10**9)}", ("lap_times", "pit_stops"))
    for summary in (laps.pit_stop_summary(tables.pit_stops), laps.lap_pace_per_driver_race(tables.lap_times)):
        assert "Exchange" not in summary._jdf.queryExecution().executedPlan().toString()
    plain = laps.stint_lengths(layers.read_processed("lap_times"), layers.read_processed("pit_stops"))
    assert rows(laps.stint_lengths(tables.lap_times, tables.pit_stops)) == rows(plain) != []


def test_a_reset_starts_filled_layers_anew(spark, scratch):
    drops = TableDrops(spark, write_feed(spark, scratch + "/feed"))
    backfill_drops(spark, drops, scratch + "/layers", DROPS[0], DROPS[-1])
    old = Layers.open(spark, scratch + "/layers")
    sizes = {r.table_name: r.row_count for r in backfill_drops(spark, drops, scratch + "/layers", DROPS[0], DROPS[0], reset=True).collect()}
    assert sizes["results"] == 4 and sizes["calculated_race_results"] == 3
    assert old.read_processed("results").count() == 10  # the tables before stay readable
