"""Rows that move to another season or change hands leave nothing behind, also when a step runs twice."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from golden import DROPS, write_feed
from pitwall.operators.key_directory import KeyDirectory
from pitwall.operators.upsert import merge_upsert, read_table
from pitwall.plans import pipeline, presentation
from pitwall.plans.layers import Layers
from pitwall.schemas import SOURCES, struct_of
from pitwall.sources.drops import TableDrops
from pitwall.streaming import drops_stream
from rawzone import result_line, write, write_results


@pytest.fixture(scope="module")
def moved_feed(spark, tmp_path_factory):
    """The small feed, but the last races snapshot moves race 2 from 2021 to 2019, and race 1 with it."""
    plain, moved = (str(tmp_path_factory.mktemp(n)) for n in ("plain", "moved"))
    write_feed(spark, plain)
    for name in SOURCES:
        rows = spark.read.parquet(f"{plain}/{name}.parquet")
        if name == "races":
            last = F.col("file_date") == DROPS[-1]
            rows = rows.withColumn("year", F.when(last & (F.col("raceId") <= 2), 2019).otherwise(F.col("year")))
        if name == "results":  # Made up: the last drop restates all of race 1, so 2020 loses its only counted race.
            again = rows.where(f"raceId = 1 AND file_date = '{DROPS[0]}'").withColumn("file_date", F.lit(DROPS[-1]))
            rows = rows.unionByName(again)
        rows.write.parquet(f"{moved}/{name}.parquet")
    return moved


def recomputed(layers):
    results = layers.read_presentation("race_results")
    return {"driver_standings": presentation.driver_standings_rows(results),
            "constructor_standings": presentation.constructor_standings_rows(results)}


def rows_of(df):
    return sorted((tuple(r) for r in df.select(*sorted(df.columns)).collect()), key=str)


def test_standings_equal_a_recompute_after_races_change_season(spark, moved_feed, scratch):
    drops, layers = TableDrops(spark, moved_feed), Layers.open(spark, scratch)
    pipeline.run_drops(spark, drops, layers, list(DROPS))
    seasons = {r.race_year for r in layers.read_presentation("driver_standings").collect()}
    assert seasons == {2019, 2021}
    for table, want in recomputed(layers).items():
        assert rows_of(layers.read_presentation(table)) == rows_of(want), table


def test_standings_are_right_when_the_run_stops_between_merge_and_standings(spark, moved_feed, scratch, monkeypatch):
    drops, layers = TableDrops(spark, moved_feed), Layers.open(spark, scratch)
    pipeline.run_drops(spark, drops, layers, list(DROPS[:2]))
    merge = presentation.merge_upsert

    def stopped(*args, **kwargs):
        merge(*args, **kwargs)
        raise RuntimeError("stopped after the merge")

    monkeypatch.setattr(presentation, "merge_upsert", stopped)
    with pytest.raises(RuntimeError, match="stopped"):
        pipeline.run_drops(spark, drops, layers, [DROPS[2]])
    monkeypatch.setattr(presentation, "merge_upsert", merge)
    pipeline.run_drops(spark, drops, layers, [DROPS[2]])
    for table, want in recomputed(layers).items():
        assert rows_of(layers.read_presentation(table)) == rows_of(want), table


def test_one_failing_load_stops_no_other(spark, moved_feed, scratch, monkeypatch):
    drops, layers = TableDrops(spark, moved_feed), Layers.open(spark, scratch)
    read = drops.read

    def broken(source, *args, **kwargs):
        if source == "drivers":
            raise OSError("unreadable")
        return read(source, *args, **kwargs)

    monkeypatch.setattr(drops, "read", broken)
    with pytest.raises(OSError, match="unreadable") as caught:
        pipeline.run_drops(spark, drops, layers, [DROPS[0]])
    assert any("drivers" in note for note in caught.value.__notes__)
    assert layers.done_dates("results") == [DROPS[0]] and layers.done_dates("drivers") == []
    monkeypatch.setattr(drops, "read", read)
    assert [o.source for o in pipeline.run_drops(spark, drops, layers, [DROPS[0]])] == ["drivers"]
    assert layers.read_presentation("driver_standings").count() > 0


def test_changes_applied_in_order_give_the_standings(spark, moved_feed, scratch):
    drops, layers = TableDrops(spark, moved_feed), Layers.open(spark, scratch)
    pipeline.run_drops(spark, drops, layers, list(DROPS), record_changes=True)
    changes = layers.standings_changes().collect()
    state = {}
    for r in sorted(changes, key=lambda r: r.file_date):
        group = (r.standings, r.race_year, r.driver_name, r.driver_nationality, r.team)
        assert state.pop(group, (None, None, None)) == (r.old_points, r.old_wins, r.old_rank)
        assert (r.change == "added") == (r.old_rank is None) and (r.change == "removed") == (r.new_rank is None)
        if r.change != "removed":
            state[group] = (r.new_points, r.new_wins, r.new_rank)
    want = {("driver", r.race_year, r.driver_name, r.driver_nationality, r.team): (r.total_points, r.wins, r.rank)
            for r in layers.read_presentation("driver_standings").collect()}
    want |= {("constructor", r.race_year, None, None, r.team): (r.total_points, r.wins, r.rank)
             for r in layers.read_presentation("constructor_standings").collect()}
    assert state == want and "removed" in {r.change for r in changes}
    presentation.refresh_standings(spark, layers, DROPS[-1], record_changes=True)
    assert len(layers.standings_changes().collect()) == len(changes)


def test_live_points_leave_the_season_that_a_result_left(spark, scratch):
    write_results(scratch + "/raw", "2021-03-21", [result_line(1, 10, 7, 1, 25.0)])
    write_results(scratch + "/raw", "2021-03-28", [result_line(1, 1500, 7, 1, 25.0)])  # restated for another race
    races = spark.createDataFrame([(10, 2020), (1500, 2021)], "race_id BIGINT, race_year INT")
    live = drops_stream.streaming_season_points(spark, scratch + "/raw", races, scratch + "/stream")
    assert [tuple(r) for r in live.collect()] == [(2021, 7, 25.0, 1)]


def test_a_batch_that_runs_again_after_its_merge_gives_the_same_points(spark, scratch, monkeypatch):
    write_results(scratch + "/raw", "2021-03-21", [result_line(1, 10, 7, 1, 25.0), result_line(2, 10, 8, 2, 18.0)])
    races = spark.createDataFrame([(10, 2020), (1500, 2021)], "race_id BIGINT, race_year INT")
    run = lambda: drops_stream.streaming_season_points(spark, scratch + "/raw", races, scratch + "/stream")
    run()
    write_results(scratch + "/raw", "2021-03-28", [result_line(1, 1500, 7, 1, 25.0), result_line(2, 1500, 8, 2, 18.0)])
    replace = drops_stream.replace_partitions

    def stopped(*args):
        raise RuntimeError("stopped after the merge")

    monkeypatch.setattr(drops_stream, "replace_partitions", stopped)
    with pytest.raises(Exception, match="stopped after the merge"):
        run()
    monkeypatch.setattr(drops_stream, "replace_partitions", replace)
    assert sorted(tuple(r) for r in run().collect()) == [(2021, 7, 25.0, 1), (2021, 8, 18.0, 1)]


def test_a_leader_restated_to_second_leaves_the_board(spark, scratch):
    header = "raceId,driverId,lap,position,time,milliseconds\n"
    write(scratch + "/raw/2021-03-21/lap_times/a.csv", header + "10,7,1,1,1:30.000,90000\n10,8,1,2,1:31.000,91000\n")
    board = lambda: drops_stream.streaming_race_leader(spark, scratch + "/raw", scratch + "/stream").collect()
    assert [tuple(r) for r in board()] == [(10, 1, 7, 1)]
    write(scratch + "/raw/2021-03-28/lap_times/a.csv", header + "10,7,1,2,1:30.000,90000\n")
    assert board() == []


def test_a_merge_reads_only_its_own_ranges_of_the_key_directory(spark, scratch):
    schema = struct_of("k BIGINT, v STRING, p BIGINT")
    path = scratch + "/t"
    wide = 1 << 20
    first = spark.createDataFrame([(1, "a", 0), (wide + 1, "b", 1), (None, "c", 2)], schema)
    merge_upsert(spark, first, path, schema, ["k"], "p", key_may_move=True)
    told = []
    merge_upsert(spark, spark.createDataFrame([(1, "A", 7), (None, "C", 7)], schema), path, schema, ["k"], "p",
                 key_may_move=True, announce=told.extend)
    assert sorted(told) == [0, 2, 7]
    assert sorted((tuple(r) for r in read_table(spark, path, schema).collect()), key=str) == sorted(
        [(1, "A", 7), (wide + 1, "b", 1), (None, "C", 7)], key=str)
    # A table without a directory gets one from its rows.
    plain = scratch + "/plain"
    first.write.partitionBy("p").parquet(plain)
    entered, left = KeyDirectory(plain, ["k"], "p").enter(spark.createDataFrame([(1, "A", 7)], schema), schema, True)
    assert (entered, left) == ([7], [0])
