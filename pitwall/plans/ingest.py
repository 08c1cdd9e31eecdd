"""Ingestion: raw drops into the processed layer.

Per source, ``shape`` renames to snake case, applies the declared types and
adds lineage (``data_source``, ``file_date``, ``ingested_date``).  Dimensions
(circuits, races, constructors, drivers) are full snapshots and replace their
table.  Facts (results, pit stops, lap times, qualifying) are validated per
drop and upserted by key:

* exact repeats count once; for results the lowest result id per race and
  driver survives;
* a drop that still holds two different rows for one key is rejected and
  leaves the table as it was;
* a stored row with the same key is replaced whole, new keys are inserted,
  nothing is deleted.

``processed_state`` computes the same final tables declaratively from all
drops at once (latest accepted version per key), which is what the analysis
jobs read when no stored layer is at hand.
"""

from __future__ import annotations

import datetime as _dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall import fs
from pitwall.functions.columns import (audit_date, full_name, race_range, race_timestamp,
                                       whole_number)
from pitwall.operators.dedup import (accepted_rows, fullest_per_key, latest_fullest_per_key, latest_per_key,
                                      validated_drop)
from pitwall.operators.partitions import partition_values
from pitwall.operators.scan import materialize
from pitwall.operators.upsert import (merge_upsert, read_table, write_full_load,
                                      write_partition_overwrite)
from pitwall.plans.layers import Layers
from pitwall.schemas import PROCESSED_DDL, RACE_RANGE_WIDTH, SOURCES, SourceSpec, struct_of
from pitwall.sources.drops import DropSource

log = logging.getLogger(__name__)

# Per-drop rule of results: of rows sharing (race, driver), the lowest result id.
RESULTS_RULE = (("raceId", "driverId"), "resultId")


# Columns the declarative state of a fact table is shuffled by.
CLUSTER_BY = {"lap_times": ("raceId",), "pit_stops": ("raceId",)}


class DropRejected(ValueError):
    """A drop holds two different rows for one key; its load was not applied."""


class MissingSource(FileNotFoundError):
    """A drop lacks one of its sources."""


@dataclass
class LoadOutcome:
    source: str
    file_date: str
    status: str          # "loaded" or "rejected"
    detail: str = ""


def shape(spec: SourceSpec, raw: DataFrame, data_source: str = "",
          today: _dt.date | None = None) -> DataFrame:
    """Rename, type and tag one source's raw rows (raw names plus ``file_date``); their folder, if given, stays."""
    target = struct_of(PROCESSED_DDL[spec.name])
    exprs = {}
    for old, new in spec.renames:
        exprs[new] = F.col(old)
    if spec.name == "races":
        exprs["race_timestamp"] = race_timestamp("date", "time")
    if spec.name == "drivers":
        exprs["driver_id"] = whole_number("driverId")
        exprs["name"] = full_name("name")
    exprs["data_source"] = F.lit(data_source)
    exprs["file_date"] = F.col("file_date")
    exprs["ingested_date"] = audit_date(today)
    folder = [c for c in (spec.partition_column,) if c in raw.columns and c not in exprs]
    return raw.select(*[exprs[f.name].cast(f.dataType).alias(f.name) for f in target.fields], *folder)


def by_race_range(raw: DataFrame) -> DataFrame:
    """Raw rows with ``race_range``, the rows of a folder of races together.

    De-duplication, merge and write then need no other shuffle, and a folder gets one file.
    """
    return raw.withColumn("race_range", race_range("raceId", RACE_RANGE_WIDTH)).repartition("race_range")


def validate(spec: SourceSpec, raw: DataFrame) -> DataFrame:
    """The rows of each drop that count: one per key, for results the rows of the lowest ids."""
    if spec.prefer:
        folder = [c for c in (spec.partition_column,) if c in raw.columns]
        return fullest_per_key(raw, [*folder, *spec.raw_key], list(spec.prefer))
    return validated_drop(raw, list(spec.raw_key),
                          RESULTS_RULE if spec.name == "results" else None)


def conflict_key(spec: SourceSpec) -> list[str]:
    """Raw columns that must be unique within an accepted drop."""
    return ["resultId"] if spec.name == "results" else list(spec.raw_key)


def with_partition(spec: SourceSpec, df: DataFrame) -> DataFrame:
    if spec.partition_column == "race_range":
        return df.withColumn("race_range", race_range("race_id", RACE_RANGE_WIDTH))
    return df


# ---------------------------------------------------------------------------
# Stored, per-drop jobs
# ---------------------------------------------------------------------------

def ingest_source(spark: SparkSession, drops: DropSource, layers: Layers, source: str,
                  file_date: str, data_source: str = "",
                  today: _dt.date | None = None) -> LoadOutcome:
    """Load one source of one drop into the processed layer."""
    spec = SOURCES[source]
    if not drops.has_source(source, file_date):
        raise MissingSource(f"drop {file_date} has no {spec.raw_file}")
    raw = drops.read(source, file_date)
    path = layers.processed(source)
    if spec.load == "full":
        shaped = shape(spec, raw, data_source, today)
        write_full_load(shaped, path, spec.partition_column)
        return LoadOutcome(source, file_date, "loaded")

    key_may_move = source in ("results", "qualifying")
    if spec.prefer and not key_may_move:
        # Validation leaves one row per key, so no drop is rejected and the rows are needed once only.
        # Only a merge has to know the races and their folders; a first load reads the drop, which may be slow to parse, once.
        races, folders = None, []
        if fs.is_table(spark, path):
            races = materialize(raw.select(F.col("raceId").alias("race_id")).distinct(), f"{source}-races")
            folders = partition_values(races.select(race_range("race_id", RACE_RANGE_WIDTH).alias("race_range")), "race_range")
        merge_upsert(spark, shape(spec, validate(spec, by_race_range(raw)), data_source, today), path,
                     struct_of(PROCESSED_DDL[source] + ", race_range BIGINT"), list(spec.key), "race_range",
                     gathered=folders, entering=races)
        return LoadOutcome(source, file_date, "loaded")

    # The validated drop is written once to a staging table: the key check,
    # the upsert and the presentation jobs of this drop all read it from
    # there instead of recomputing it from the raw rows.
    staged_path = layers.staging(source)
    shaped = shape(spec, validate(spec, raw), data_source, today)
    write_partition_overwrite(shaped, staged_path, "file_date")
    ddl = PROCESSED_DDL[source]
    staged = (read_table(spark, staged_path, struct_of(ddl))
              .where(F.col("file_date") == F.lit(file_date)))
    check_key = list(spec.key)
    bad = [] if spec.prefer else staged.groupBy(*check_key).count().where(F.col("count") > 1).limit(1).collect()
    if bad:
        detail = f"key {dict(zip(check_key, bad[0][:-1]))} has conflicting rows"
        log.warning("drop %s of %s rejected: %s", file_date, source, detail)
        return LoadOutcome(source, file_date, "rejected", detail)
    merge_upsert(spark, with_partition(spec, staged), path,
                 struct_of(ddl + f", {spec.partition_column} BIGINT"), list(spec.key),
                 spec.partition_column, key_may_move=key_may_move)
    return LoadOutcome(source, file_date, "loaded")


def drop_results(spark: SparkSession, layers: Layers, file_date: str) -> DataFrame:
    """Processed results whose ``file_date`` is the drop (its accepted rows)."""
    ddl = PROCESSED_DDL["results"]
    return (read_table(spark, layers.staging("results"), struct_of(ddl))
            .where(F.col("file_date") == F.lit(file_date)))


# ---------------------------------------------------------------------------
# Declarative state after a series of drops
# ---------------------------------------------------------------------------

def _dates_filter(df: DataFrame, dates) -> DataFrame:
    if dates is None:
        return df
    return df.where(F.col("file_date").isin(list(dates)))


def latest_snapshot(raw: DataFrame) -> DataFrame:
    """Rows of the latest drop present (a dimension's current snapshot)."""
    last = raw.agg(F.max("file_date").alias("__last"))
    return raw.join(last, raw["file_date"] == last["__last"]).drop("__last")


def accepted_facts(spec: SourceSpec, raw: DataFrame) -> DataFrame:
    """Validated rows of every drop that passes the key check (raw names)."""
    valid = validate(spec, raw)
    if spec.prefer:
        return valid  # one row per key by now, so no drop can conflict
    return accepted_rows(valid, conflict_key(spec))


def processed_state(drops: DropSource, source: str, dates=None, data_source: str = "",
                    today: _dt.date | None = None) -> DataFrame:
    """The processed table as it stands after loading ``dates`` (all drops by default) in order."""
    spec = SOURCES[source]
    raw = _dates_filter(drops.read(source), dates)
    if spec.load == "full":
        return shape(spec, latest_snapshot(raw), data_source, today)
    if spec.name != "results":
        # One shuffle serves de-duplication, the key check and the
        # latest-version pick: each later step groups by a superset of the
        # clustering columns, so Spark keeps this partitioning.  Lap times and
        # pit stops cluster by race (a bounded group), which also serves the
        # per-race and per-driver-in-race analyses downstream.
        raw = raw.repartition(*CLUSTER_BY.get(spec.name, spec.raw_key))
    if spec.prefer:
        # No drop of these is rejected, so one sort finds the latest drop's best row of each key.
        return shape(spec, latest_fullest_per_key(raw, list(spec.raw_key), list(spec.prefer)), data_source, today)
    shaped = shape(spec, accepted_facts(spec, raw), data_source, today)
    return latest_per_key(shaped, list(spec.key))


class ProcessedTables:
    """Lazy access to the processed tables after all drops, computed from the drops.

    Each table is built on first use and cached on this object only as a plan
    (no data is pinned), so several queries can share one definition.
    """

    def __init__(self, drops: DropSource, dates=None, data_source: str = ""):
        self.drops = drops
        self.dates = dates
        self.data_source = data_source
        self._plans: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name in SOURCES:
            if name not in self._plans:
                self._plans[name] = processed_state(self.drops, name, self.dates, self.data_source)
            return self._plans[name]
        raise AttributeError(name)


def assert_drop_order(done: list[str], todo: list[str]) -> None:
    """Refuse to load a drop older than one already loaded (the last load wins)."""
    if done and todo and min(todo) < max(done):
        raise ValueError(f"drop {min(todo)} is older than the loaded drop {max(done)}; "
                         "replay from a reset layer instead")
