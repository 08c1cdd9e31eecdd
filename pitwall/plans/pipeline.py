"""Multi-drop runs of the stored pipeline.

``run_drops`` loads drops oldest first: the eight ingestion loads side by side,
then the presentation refreshes of that drop.  The layer records every finished step, so
a stopped run resumes with the first unfinished one, and a drop older than one
already loaded is refused (the last load wins, so order matters), whichever job
loaded it.
"""

from __future__ import annotations

import datetime as _dt
import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators.dedup import accepted_rows, exact_distinct, lowest_id_per_group
from pitwall.operators.parallel import side_by_side, try_side_by_side
from pitwall.operators.upsert import merge_upsert
from pitwall.plans import presentation as P
from pitwall.plans.ingest import (RESULTS_RULE, LoadOutcome, assert_drop_order, drop_results,
                                  ingest_source, shape, with_partition)
from pitwall.plans.layers import Layers, sizes_frame
from pitwall.schemas import (PRESENTATION_TABLES, PROCESSED_DDL, PROCESSED_TABLES, SOURCE_ORDER,
                             SOURCES, struct_of)
from pitwall.sources.drops import DropSource

log = logging.getLogger(__name__)

ALL_PRESENTATION = ("race_results", "standings", "calculated_race_results")
# The sources that presentation tables are built from.
PRESENTATION_INPUTS = ("circuits", "races", "constructors", "drivers", "results")


def run_drops(spark: SparkSession, drops: DropSource, layers: Layers, dates: list[str],
              sources=SOURCE_ORDER, presentation=ALL_PRESENTATION, data_source: str = "",
              now: _dt.datetime | None = None, record_changes: bool = False) -> list[LoadOutcome]:
    """Load ``dates`` in order into ``layers``; returns what happened to every source load.

    Does what the layer has not recorded yet: a source that a drop brings and
    that is not loaded, and a presentation table that has not taken in the
    drop's results.  A source that a drop does not bring keeps its table.
    ``record_changes`` also stores what each drop changes in the standings.
    """
    dates = sorted(set(dates))
    loaded = {s: set(layers.done_dates(s)) for s in {*sources, "results"}}
    refused = {s: set(layers.done_dates(f"{s}-rejected")) for s in sources}
    shown = {t: set(layers.done_dates(t)) for t in ALL_PRESENTATION if t in presentation}
    loads = {s: [d for d in dates if d not in loaded[s] | refused[s] and drops.has_source(s, d)] for s in sources}
    for source in sources:
        assert_drop_order(sorted(loaded[source]), loads[source])
    for table, done in shown.items():
        assert_drop_order(sorted(done), [d for d in dates if d not in done
                                         and (d in loaded["results"] or d in loads.get("results", ()))])
    outcomes: list[LoadOutcome] = []
    for d in dates:
        due = [s for s in sources if d in loads[s]]

        def load(chosen: list[str], d: str = d) -> None:
            for o in load_sources(spark, drops, layers, chosen, d, data_source):
                outcomes.append(o)
                if o.status == "loaded":
                    loaded[o.source].add(d)
                else:
                    log.warning("load of %s for drop %s was %s: %s", o.source, d, o.status, o.detail)

        def present(d: str = d) -> None:
            load([s for s in due if s in PRESENTATION_INPUTS])
            if d in loaded["results"]:
                refresh_presentation(spark, layers, [t for t in shown if d not in shown[t]], d, now, record_changes)

        # Presentation tables need no laps, stops or qualifying, whose loads take longest.
        side_by_side(spark, {"presentation": present, "other_loads": lambda: load([s for s in due if s not in PRESENTATION_INPUTS])})
    return sorted(outcomes, key=lambda o: (o.file_date, SOURCE_ORDER.index(o.source)))


def load_sources(spark: SparkSession, drops: DropSource, layers: Layers, sources: list[str], file_date: str,
                 data_source: str = "") -> list[LoadOutcome]:
    """Load sources of one drop side by side: no load depends on another.

    If loads fail, the others still end and are recorded before the first error is raised.
    """
    got = try_side_by_side(spark, {s: partial(ingest_source, spark, drops, layers, s, file_date, data_source) for s in sources})
    done = [o for o in got.values() if isinstance(o, LoadOutcome)]
    layers.write_load_log(done)
    for o in done:
        layers.mark_done(o.source if o.status == "loaded" else f"{o.source}-rejected", file_date)
    for source, o in got.items():
        if isinstance(o, Exception):
            o.add_note(f"while loading {source} of drop {file_date}")
            raise o
    return done


def refresh_presentation(spark: SparkSession, layers: Layers, tables: list[str], file_date: str,
                         now: _dt.datetime | None = None, record_changes: bool = False) -> None:
    """Take the results of one loaded drop into presentation ``tables`` ("standings": both of them).

    Standings follow the race results; the scored finishes depend on neither.
    """
    def race_results_and_standings() -> None:
        if "race_results" in tables:
            P.refresh_race_results(spark, layers, drop_results(spark, layers, file_date), file_date, now)
            layers.mark_done("race_results", file_date)
        if "standings" in tables:
            P.refresh_standings(spark, layers, file_date, record_changes)
            layers.mark_done("standings", file_date)

    def calculated() -> None:
        if "calculated_race_results" in tables:
            P.refresh_calculated(spark, layers, drop_results(spark, layers, file_date), now)
            layers.mark_done("calculated_race_results", file_date)

    side_by_side(spark, {"race_results": race_results_and_standings, "calculated_race_results": calculated})


def layer_sizes(layers: Layers, processed=PROCESSED_TABLES, presentation=PRESENTATION_TABLES) -> DataFrame:
    """``table_name``/``row_count`` of every stored table (0 for one never written)."""
    spark = layers.spark
    frames = {}
    empty_counts = []
    for t in processed:
        if layers.has_processed(t):
            frames[t] = layers.read_processed(t)
        else:
            empty_counts.append(t)
    for t in presentation:
        if layers.has_presentation(t):
            frames[t] = layers.read_presentation(t)
        else:
            empty_counts.append(t)
    out = sizes_frame(spark, frames) if frames else None
    if empty_counts:
        zeros = spark.createDataFrame([(t, 0) for t in empty_counts], "table_name STRING, row_count BIGINT")
        out = zeros if out is None else out.unionByName(zeros)
    return out


def ingest_all_sources(spark: SparkSession, drops: DropSource, root: str, dates: list[str] | None = None,
                       data_source: str = "") -> DataFrame:
    """Ingest every source of every drop in date order; sizes of the processed tables."""
    layers = Layers.open(spark, root)
    present = drops.drop_dates()
    dates = present if dates is None else [d for d in sorted(dates) if d in set(present)]
    run_drops(spark, drops, layers, dates, presentation=(), data_source=data_source)
    return layer_sizes(layers, PROCESSED_TABLES, ())


def backfill_drops(spark: SparkSession, drops: DropSource, root: str, first: str, last: str,
                   data_source: str = "", reset: bool = False,
                   now: _dt.datetime | None = None) -> DataFrame:
    """Replay the drops dated ``first``..``last`` (both included), skipping dates with no drop."""
    layers = Layers.open(spark, root, reset=reset)
    dates = drops.drop_dates(first, last)
    run_drops(spark, drops, layers, dates, data_source=data_source, now=now)
    return layer_sizes(layers)


def withdraw_drop(spark: SparkSession, drops: DropSource, root: str, file_date: str,
                  data_source: str = "") -> DataFrame:
    """Take a faulty drop back out of the stored layers; table sizes before and after.

    The other drops are loaded in order into a new generation, which becomes
    current once it is complete: readers see the old tables or the new ones,
    and a stopped withdrawal leaves everything as it was.  A drop that the
    layers do not hold changes nothing.  Raw drops are only read.
    """
    before = after = Layers.open(spark, root)
    taken = {s: set(before.done_dates(s)) | set(before.done_dates(f"{s}-rejected")) for s in SOURCE_ORDER}
    loaded = set().union(*taken.values())
    if file_date in loaded:
        after = Layers.new_generation(spark, before.root)
        shown = tuple(t for t in ALL_PRESENTATION if before.done_dates(t))
        run_drops(spark, drops, after, sorted(loaded - {file_date}), presentation=shown, data_source=data_source,
                  sources=tuple(s for s in SOURCE_ORDER if taken[s]))
        after.make_current()
    return layer_sizes(before).withColumnRenamed("row_count", "rows_before").join(
        layer_sizes(after).withColumnRenamed("row_count", "rows_after"), "table_name")


def late_correction_refresh(spark: SparkSession, drops: DropSource, root: str,
                            now: _dt.datetime | None = None) -> DataFrame:
    """Load every drop; return the re-ranked standings of the seasons the last drop touched."""
    layers = Layers.open(spark, root)
    dates = drops.drop_dates()
    run_drops(spark, drops, layers, dates, sources=PRESENTATION_INPUTS,
              presentation=("race_results", "standings"), now=now)
    if not dates or not layers.has_presentation("driver_standings"):
        return spark.createDataFrame([], struct_of(
            "race_year INT, driver_name STRING, driver_nationality STRING, team STRING, "
            "total_points DOUBLE, wins BIGINT, rank INT"))
    seasons = P.touched_seasons(layers.read_presentation("race_results"), dates[-1])
    return layers.read_presentation("driver_standings").join(seasons, "race_year", "left_semi")


def results_partition_overwrite(spark: SparkSession, drops: DropSource, root: str,
                                dates: list[str] | None = None, data_source: str = "") -> DataFrame:
    """Load results by replacing whole races: every race in a drop is rewritten from it.

    Races are stored in folders of consecutive race ids; a drop rewrites the
    folders of the races it holds, keeping other races of those folders.
    """
    layers = Layers.open(spark, root)
    spec = SOURCES["results"]
    path = layers.processed("results")
    ddl = PROCESSED_DDL["results"] + ", race_range BIGINT"
    for d in sorted(dates or drops.drop_dates()):
        raw = drops.read("results", d)
        # As on any load, a drop with two different rows for one result is rejected.
        rows = accepted_rows(lowest_id_per_group(exact_distinct(raw), list(RESULTS_RULE[0]), RESULTS_RULE[1]),
                             [RESULTS_RULE[1]])
        shaped = with_partition(spec, shape(spec, rows, data_source))
        merge_upsert(spark, shaped, path, struct_of(ddl), ["race_id"], "race_range")
    return layers.read_processed("results")
