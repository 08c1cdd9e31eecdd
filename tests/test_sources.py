"""Raw-file readers and the drop folder layout."""

from __future__ import annotations

import pytest

from pitwall.plans.ingest import shape
from pitwall.schemas import SOURCES
from pitwall.sources.drops import FolderDrops
from rawzone import write_full_drop


@pytest.fixture
def raw(spark, scratch):
    write_full_drop(scratch, "2021-04-18")
    return FolderDrops(spark, scratch)


def test_drop_dates_and_missing_files(raw):
    assert raw.drop_dates() == ["2021-04-18"]
    assert raw.has_source("results", "2021-04-18")
    assert not raw.has_source("results", "2021-04-25")


def test_csv_binds_by_position_and_keeps_bad_times_as_text(raw):
    races = {r.raceId: r for r in raw.read("races", "2021-04-18").collect()}
    assert races[11].time == "\\N"
    shaped = {r.race_id: r for r in shape(SOURCES["races"], raw.read("races", "2021-04-18")).collect()}
    assert shaped[11].race_timestamp is None and shaped[10].race_timestamp is not None
    circuits = {r.circuitId: r for r in raw.read("circuits", "2021-04-18").collect()}
    assert circuits[2].alt is None and "url" not in raw.read("circuits", "2021-04-18").columns


def test_json_text_in_a_number_field_becomes_null(raw):
    rows = {r.resultId: r for r in raw.read("results", "2021-04-18").collect()}
    assert rows[101].position is None and rows[101].points == 15.0


def test_nested_names_and_non_numeric_ids(raw):
    shaped = shape(SOURCES["drivers"], raw.read("drivers", "2021-04-18")).collect()
    by_ref = {r.driver_ref: r for r in shaped}
    assert by_ref["ada"].driver_id == 7 and by_ref["ada"].name == "Ada Rossi"
    assert by_ref["bo"].driver_id is None and by_ref["bo"].name is None


def test_multiline_documents_and_split_files(raw):
    assert raw.read("pit_stops", "2021-04-18").count() == 2
    laps = raw.read("lap_times", "2021-04-18").collect()
    assert sorted(r.lap for r in laps) == [1, 2, 3, 4]          # no row lost to headers
    assert {r.time for r in laps if r.milliseconds is None} == {"\\N"}
    q = raw.read("qualifying", "2021-04-18").collect()
    assert sorted(r.qualifyId for r in q) == [500, 501] and {r.q2 for r in q} == {""}


def test_all_drops_read_takes_the_date_from_the_folder(spark, scratch):
    write_full_drop(scratch, "2021-03-21")
    write_full_drop(scratch, "2021-04-18")
    drops = FolderDrops(spark, scratch)
    got = sorted({r.file_date for r in drops.read("results").collect()})
    assert got == ["2021-03-21", "2021-04-18"]


def test_raw_external_tables_register_every_source(spark, scratch):
    from pitwall.sources.catalog import raw_external_tables
    write_full_drop(scratch, "2021-04-18")
    sizes = {(r.table_name, r.file_date): r.row_count
             for r in raw_external_tables(spark, FolderDrops(spark, scratch), database="raw_test").collect()}
    assert sizes == {("circuits", "2021-04-18"): 2, ("races", "2021-04-18"): 2,
                     ("constructors", "2021-04-18"): 1, ("drivers", "2021-04-18"): 2,
                     ("results", "2021-04-18"): 2, ("pit_stops", "2021-04-18"): 2,
                     ("lap_times", "2021-04-18"): 4, ("qualifying", "2021-04-18"): 2}
    assert spark.table("raw_test.results_20210418").where("raceId = 10").count() == 1
