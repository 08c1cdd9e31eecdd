"""Ready-to-run jobs over a folder of drop tables.

Every function here takes ``(spark, tables_dir)``, where ``tables_dir`` holds
one Parquet table per raw source (``circuits.parquet`` ... ``lap_times.parquet``)
whose rows carry the ``file_date`` of their drop, and returns a DataFrame.

* Pipeline jobs (``ingest_*``, presentation tables, backfill) run the stored
  incremental pipeline drop by drop into a fresh folder below the session's
  ``spark.checkpoint.dir`` and return the stored table read back.
* Analysis jobs read the processed tables as they stand after all drops,
  computed declaratively from the drops (latest accepted version per key),
  so that one Spark plan does the whole job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitwall.plans import analysis as A
from pitwall.plans import effects as E
from pitwall.plans import history as H
from pitwall.plans import ingest as I
from pitwall.plans import pipeline as PL
from pitwall.plans import graphs as G
from pitwall.plans import laps as L
from pitwall.plans import models as M
from pitwall.plans import presentation as P
from pitwall.plans import quality as Q
from pitwall.plans import reports as RP
from pitwall.plans import results_stats as RS
from pitwall.plans import schedule as SC
from pitwall.plans.layers import Layers
from pitwall.schemas import PROCESSED_DDL, PRESENTATION_DDL, struct_of
from pitwall.session import new_run_dir
from pitwall.streaming import windows as W
from pitwall.sources.drops import TableDrops


def _drops(spark: SparkSession, tables_dir: str) -> TableDrops:
    return TableDrops(spark, tables_dir)


def processed(spark: SparkSession, tables_dir: str) -> I.ProcessedTables:
    return I.ProcessedTables(_drops(spark, tables_dir))


# ---------------------------------------------------------------------------
# Stored pipeline jobs
# ---------------------------------------------------------------------------

def _run_pipeline(spark, tables_dir, label, sources, presentation=()):
    drops = _drops(spark, tables_dir)
    layers = Layers.open(spark, new_run_dir(spark, label))
    PL.run_drops(spark, drops, layers, drops.drop_dates(), sources=sources,
                 presentation=presentation)
    return layers


def _ingest_one(spark, tables_dir, source):
    layers = _run_pipeline(spark, tables_dir, f"ingest-{source}", (source,))
    if not layers.has_processed(source):
        return spark.createDataFrame([], struct_of(PROCESSED_DDL[source]))
    return layers.read_processed(source)


def ingest_circuits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ingest_one(spark, tables_dir, "circuits")


def ingest_races(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ingest_one(spark, tables_dir, "races")


def ingest_constructors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ingest_one(spark, tables_dir, "constructors")


def ingest_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ingest_one(spark, tables_dir, "drivers")


def ingest_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ingest_one(spark, tables_dir, "results")


def ingest_pit_stops(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ingest_one(spark, tables_dir, "pit_stops")


def ingest_lap_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ingest_one(spark, tables_dir, "lap_times")


def ingest_qualifying(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ingest_one(spark, tables_dir, "qualifying")


def ingest_all_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PL.ingest_all_sources(spark, _drops(spark, tables_dir), new_run_dir(spark, "ingest-all"))


def _presentation(spark, tables_dir, table, presentation):
    layers = _run_pipeline(spark, tables_dir, f"presentation-{table}", PL.PRESENTATION_INPUTS,
                           presentation)
    if not layers.has_presentation(table):
        return spark.createDataFrame([], struct_of(PRESENTATION_DDL[table]))
    return layers.read_presentation(table)


def race_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _presentation(spark, tables_dir, "race_results", ("race_results",))


def driver_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _presentation(spark, tables_dir, "driver_standings", ("race_results", "standings"))


def constructor_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _presentation(spark, tables_dir, "constructor_standings", ("race_results", "standings"))


def calculated_race_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _presentation(spark, tables_dir, "calculated_race_results", ("calculated_race_results",))


def backfill_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    drops = _drops(spark, tables_dir)
    dates = drops.drop_dates()
    if not dates:
        return spark.createDataFrame([], "table_name STRING, row_count BIGINT")
    return PL.backfill_drops(spark, drops, new_run_dir(spark, "backfill"), dates[0], dates[-1],
                             reset=True)


def publish_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standings and dominance reports, published from the stored layers after all drops."""
    layers = _run_pipeline(spark, tables_dir, "reports", PL.PRESENTATION_INPUTS, PL.ALL_PRESENTATION)
    return RP.publish_reports(spark, layers)


def staged_drop_preview(spark: SparkSession, tables_dir: str, file_date: str = "2021-04-18") -> DataFrame:
    """What the drop of ``file_date`` would add to or change in the scored results."""
    drops = _drops(spark, tables_dir)
    layers = Layers.open(spark, new_run_dir(spark, "preview"))
    PL.run_drops(spark, drops, layers, [d for d in drops.drop_dates() if d < file_date],
                 sources=PL.PRESENTATION_INPUTS, presentation=("calculated_race_results",))
    PL.run_drops(spark, drops, layers, [file_date], sources=PL.PRESENTATION_INPUTS, presentation=())
    return RP.staged_drop_preview(spark, layers, file_date)


def withdraw_drop(spark: SparkSession, tables_dir: str, file_date: str = "2021-03-28") -> DataFrame:
    """Load every drop, then take the one of ``file_date`` back out; table sizes before and after."""
    drops, root = _drops(spark, tables_dir), new_run_dir(spark, "withdrawal")
    PL.run_drops(spark, drops, Layers.open(spark, root), drops.drop_dates())
    return PL.withdraw_drop(spark, drops, root, file_date)


def standings_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each drop added to, changed in or removed from both standings."""
    drops = _drops(spark, tables_dir)
    layers = Layers.open(spark, new_run_dir(spark, "standings-changes"))
    PL.run_drops(spark, drops, layers, drops.drop_dates(), sources=PL.PRESENTATION_INPUTS,
                 presentation=("race_results", "standings"), record_changes=True)
    return layers.standings_changes()


def scheduled_drop_runs(spark: SparkSession, tables_dir: str, windows: int = 6) -> DataFrame:
    """Outcome of every job of the first ``windows`` weekly windows, run on empty layers."""
    layers = Layers.open(spark, new_run_dir(spark, "schedule"))
    return SC.run_schedule(spark, _drops(spark, tables_dir), layers, SC.window_ends(windows)).select(
        "window_end", "job", "outcome", "row_count")


def dimension_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each circuit, team, driver and race, stored as a table."""
    return H.dimension_history(spark, _drops(spark, tables_dir), new_run_dir(spark, "history"))


def drop_load_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome of every load of every drop, stored as a table."""
    return Q.write_report(spark, Q.drop_load_log(_drops(spark, tables_dir)), new_run_dir(spark, "load-log") + "/log")


def late_correction_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PL.late_correction_refresh(spark, _drops(spark, tables_dir),
                                      new_run_dir(spark, "late-corrections"))


def results_partition_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = PL.results_partition_overwrite(spark, _drops(spark, tables_dir),
                                         new_run_dir(spark, "results-by-race"))
    return out.select("result_id", "race_id", "driver_id", "position", "points", "file_date")


# ---------------------------------------------------------------------------
# Declarative state of the presentation tables after all drops
# ---------------------------------------------------------------------------

def _all_drops(spark, tables_dir):
    drops = _drops(spark, tables_dir)
    spec = I.SOURCES["results"]
    results_all = I.shape(spec, I.accepted_facts(spec, drops.read("results")))
    dims = {name: I.shape(I.SOURCES[name], drops.read(name))
            for name in ("races", "circuits", "drivers", "constructors")}
    return results_all, dims


def calculated_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    results_all, d = _all_drops(spark, tables_dir)
    return P.calculated_state(results_all, d["drivers"], d["constructors"], d["races"])


def race_results_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    results_all, d = _all_drops(spark, tables_dir)
    return P.race_results_state(results_all, d["races"], d["circuits"], d["drivers"],
                                d["constructors"])


def presentation_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Presentation rows that no longer match the processed tables."""
    p, folder = processed(spark, tables_dir), new_run_dir(spark, "drift")
    # Each table is stored once, since both sides of the comparison derive from them.
    stored = [Q.write_report(spark, df, f"{folder}/{i}") for i, df in enumerate(
        (race_results_state(spark, tables_dir), calculated_state(spark, tables_dir), p.results))]
    return P.presentation_drift(*stored, p.races, p.circuits, p.drivers, p.constructors)


def race_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load check: presentation race_results rows per race."""
    rr = race_results_state(spark, tables_dir)
    return rr.groupBy("race_id").count().withColumnRenamed("count", "rows")


# ---------------------------------------------------------------------------
# Who dominated
# ---------------------------------------------------------------------------

def dominant_teams(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.dominant_teams(calculated_state(spark, tables_dir))


def dominant_teams_2012_2022(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.dominant_teams(calculated_state(spark, tables_dir), (2012, 2022))


def dominant_teams_2002_2012(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.dominant_teams(calculated_state(spark, tables_dir), (2002, 2012))


def team_points_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.team_points_by_year(calculated_state(spark, tables_dir))


def dominant_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.dominant_drivers(calculated_state(spark, tables_dir))


def dominant_drivers_2012_2022(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.dominant_drivers(calculated_state(spark, tables_dir), (2012, 2022), ranked=False)


def dominant_drivers_2002_2012(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.dominant_drivers(calculated_state(spark, tables_dir), (2002, 2012), ranked=False)


def driver_points_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.driver_points_by_year(calculated_state(spark, tables_dir))


# ---------------------------------------------------------------------------
# Results, laps, pit stops and qualifying after all drops
# ---------------------------------------------------------------------------

def race_winners(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = processed(spark, tables_dir)
    return RS.race_winners(p.results, p.races)


def driver_career_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = processed(spark, tables_dir)
    return RS.driver_career_summary(p.results, p.races, p.qualifying)


def constructor_season_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = processed(spark, tables_dir)
    return RS.constructor_season_summary(p.results, p.races, p.constructors)


def championship_progression(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = processed(spark, tables_dir)
    return RS.championship_progression(p.results, p.races)


def standings_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = processed(spark, tables_dir)
    return RS.standings_by_date(p.results, p.races)


def season_champions(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = processed(spark, tables_dir)
    return RS.season_champions(p.results, p.races)


def teammate_head_to_head(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = processed(spark, tables_dir)
    return RS.teammate_head_to_head(p.results, p.races)


def grid_to_finish_gain(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = processed(spark, tables_dir)
    return RS.grid_to_finish_gain(p.results, p.races)


def pole_to_win_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = processed(spark, tables_dir)
    return RS.pole_to_win_conversion(p.qualifying, p.results)


def win_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = processed(spark, tables_dir)
    return RS.win_streaks(p.results, p.races)


def driver_age_at_first_win(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = processed(spark, tables_dir)
    return RS.driver_age_at_first_win(p.results, p.races, p.drivers)


def hat_tricks(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = processed(spark, tables_dir)
    return RS.hat_tricks(p.qualifying, p.results)


def comeback_drives(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = processed(spark, tables_dir)
    return RS.comeback_drives(p.results, p.races)


def driver_nationality_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = processed(spark, tables_dir)
    return RS.driver_nationality_points(p.results, p.races, p.drivers)


def status_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = processed(spark, tables_dir)
    return RS.status_breakdown(p.results, p.races)


def driver_pair_encounters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RS.driver_pair_encounters(processed(spark, tables_dir).results)


def orphan_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = processed(spark, tables_dir)
    return RS.orphan_results(p.results, p.races, p.circuits, p.drivers, p.constructors)


def result_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.result_corrections(_drops(spark, tables_dir).read("results"))


def drop_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    report = Q.drop_quality_report(_drops(spark, tables_dir))
    return Q.write_report(spark, report, new_run_dir(spark, "drop-quality") + "/report")


def lap_time_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.lap_time_consistency(processed(spark, tables_dir).lap_times)


def fastest_lap_per_race(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.fastest_lap_per_race(processed(spark, tables_dir).lap_times)


def lap_pace_per_driver_race(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.lap_pace_per_driver_race(processed(spark, tables_dir).lap_times)


def laps_led(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.laps_led(processed(spark, tables_dir).lap_times)


def lead_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.lead_changes(processed(spark, tables_dir).lap_times)


def position_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.position_changes(processed(spark, tables_dir).lap_times)


def gap_to_leader(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.gap_to_leader(processed(spark, tables_dir).lap_times)


def pit_stop_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.pit_stop_summary(processed(spark, tables_dir).pit_stops)


def pit_crew_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = processed(spark, tables_dir)
    return L.pit_crew_ranking(p.pit_stops, p.results, p.races)


def stint_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = processed(spark, tables_dir)
    return L.stint_lengths(p.lap_times, p.pit_stops)


def circuit_lap_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = processed(spark, tables_dir)
    return L.circuit_lap_records(p.lap_times, p.races)


def lap_time_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.lap_time_outliers(processed(spark, tables_dir).lap_times)


def grand_slams(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = processed(spark, tables_dir)
    return L.grand_slams(p.qualifying, p.results, p.lap_times)


def qualifying_gap_to_pole(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.qualifying_gap_to_pole(processed(spark, tables_dir).qualifying)


def qualifying_head_to_head(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = processed(spark, tables_dir)
    return L.qualifying_head_to_head(p.qualifying, p.races)


def approx_distinct_drivers_per_circuit(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = processed(spark, tables_dir)
    return L.approx_distinct_drivers_per_circuit(p.results, p.races)


def approx_lap_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = processed(spark, tables_dir)
    return L.approx_lap_quantiles(p.lap_times, p.races)


def sampled_circuit_pace(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = processed(spark, tables_dir)
    return L.sampled_circuit_pace(p.lap_times, p.races)


def weekly_race_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.weekly_race_windows(processed(spark, tables_dir).races)


def teammate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.teammate_components(spark, processed(spark, tables_dir).results)


def driver_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.driver_pagerank(spark, processed(spark, tables_dir).results)


def title_clinch_race(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = processed(spark, tables_dir)
    return RS.title_clinch_race(p.results, p.races)


def finishing_position_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = processed(spark, tables_dir)
    return M.finishing_position_model(p.results, p.races, p.qualifying)


def retirement_risk_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = processed(spark, tables_dir)
    return M.retirement_risk_model(p.results, p.races)


def lap_time_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = processed(spark, tables_dir)
    return M.lap_time_model(p.lap_times, p.pit_stops, p.races, p.results)


def driver_car_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = processed(spark, tables_dir)
    return E.driver_car_effects(spark, p.results, p.races)


def undercut_attempts(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = processed(spark, tables_dir)
    return L.undercut_attempts(p.lap_times, p.pit_stops)
