"""Declared schemas of the eight raw sources and of the processed tables.

Raw schemas are fixed and declared, never inferred; fields a reader does not
declare (such as ``url``) are not read.  Ids are 64-bit because the feed's ids
are large and sparse.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

LINEAGE_DDL = "data_source STRING, file_date STRING, ingested_date DATE"


@dataclass(frozen=True)
class SourceSpec:
    """How one raw source is read, validated, renamed and stored."""

    name: str
    raw_ddl: str                      # declared reader schema, raw (camelCase) names
    renames: tuple                    # (raw name, processed name) in output order
    key: tuple                        # processed key of the stored table; () for none
    raw_key: tuple                    # key as raw names, for validation reports
    required: tuple                   # raw fields declared non-null
    load: str                         # "full" or "incremental"
    raw_file: str                     # path of the source inside a drop folder
    raw_format: str                   # "csv", "json" or "json_multiline"
    partition_column: str | None = None
    extra_raw: tuple = field(default=())   # declared by raw tables but not ingested
    prefer: tuple = field(default=())      # raw columns that choose between a drop's rows of one key

    @property
    def raw_schema(self) -> T.StructType:
        return T.StructType.fromDDL(self.raw_ddl)

    @property
    def raw_columns(self) -> list[str]:
        return [f.name for f in self.raw_schema.fields]

    @property
    def processed_columns(self) -> list[str]:
        return [new for _, new in self.renames] + ["data_source", "file_date", "ingested_date"]


CIRCUITS = SourceSpec(
    name="circuits",
    raw_ddl=("circuitId BIGINT, circuitRef STRING, name STRING, location STRING, "
             "country STRING, lat DOUBLE, lng DOUBLE, alt INT"),
    renames=(("circuitId", "circuit_id"), ("circuitRef", "circuit_ref"), ("name", "name"),
             ("location", "location"), ("country", "country"), ("lat", "latitude"),
             ("lng", "longitude"), ("alt", "altitude")),
    key=("circuit_id",), raw_key=("circuitId",),
    required=("circuitId", "circuitRef", "name", "location", "country", "lat", "lng", "alt", "url"),
    load="full", raw_file="circuits.csv", raw_format="csv", extra_raw=("url STRING",),
)

RACES = SourceSpec(
    name="races",
    raw_ddl=("raceId BIGINT, year INT, round INT, circuitId BIGINT, name STRING, "
             "date STRING, time STRING"),
    renames=(("raceId", "race_id"), ("year", "race_year"), ("round", "round"),
             ("circuitId", "circuit_id"), ("name", "name"), ("date", "date"), ("time", "time")),
    key=("race_id",), raw_key=("raceId",),
    required=("raceId", "year", "round", "circuitId", "name", "date", "time"),
    load="full", raw_file="races.csv", raw_format="csv", partition_column="race_year",
    extra_raw=("url STRING",),
)

CONSTRUCTORS = SourceSpec(
    name="constructors",
    raw_ddl="constructorId BIGINT, constructorRef STRING, name STRING, nationality STRING",
    renames=(("constructorId", "constructor_id"), ("constructorRef", "constructor_ref"),
             ("name", "name"), ("nationality", "nationality")),
    key=("constructor_id",), raw_key=("constructorId",), required=(),
    load="full", raw_file="constructors.json", raw_format="json", extra_raw=("url STRING",),
)

DRIVERS = SourceSpec(
    name="drivers",
    raw_ddl=("driverId STRING, driverRef STRING, number INT, code STRING, "
             "name STRUCT<forename: STRING, surname: STRING>, dob DATE, nationality STRING"),
    renames=(("driverId", "driver_id"), ("driverRef", "driver_ref"), ("number", "number"),
             ("code", "code"), ("name", "name"), ("dob", "dob"), ("nationality", "nationality")),
    key=(), raw_key=("driverId",), required=("driverId",),
    load="full", raw_file="drivers.json", raw_format="json", extra_raw=("url STRING",),
)

RESULTS = SourceSpec(
    name="results",
    raw_ddl=("resultId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, "
             "number INT, grid INT, position INT, positionText STRING, positionOrder INT, "
             "points DOUBLE, laps INT, time STRING, milliseconds INT, fastestLap INT, "
             "rank INT, fastestLapTime STRING, fastestLapSpeed STRING, statusId BIGINT"),
    renames=(("resultId", "result_id"), ("raceId", "race_id"), ("driverId", "driver_id"),
             ("constructorId", "constructor_id"), ("number", "number"), ("grid", "grid"),
             ("position", "position"), ("positionText", "position_text"),
             ("positionOrder", "position_order"), ("points", "points"), ("laps", "laps"),
             ("time", "time"), ("milliseconds", "milliseconds"), ("fastestLap", "fastest_lap"),
             ("rank", "rank"), ("fastestLapTime", "fastest_lap_time"),
             ("fastestLapSpeed", "fastest_lap_speed"), ("statusId", "status_id")),
    key=("result_id",), raw_key=("raceId", "driverId"),
    required=("resultId", "raceId", "driverId", "constructorId", "grid", "positionText",
              "positionOrder", "points", "laps", "statusId"),
    load="incremental", raw_file="results.json", raw_format="json",
    partition_column="race_range",
)

PIT_STOPS = SourceSpec(
    name="pit_stops",
    raw_ddl=("raceId BIGINT, driverId BIGINT, stop INT, lap INT, time STRING, "
             "duration STRING, milliseconds INT"),
    renames=(("raceId", "race_id"), ("driverId", "driver_id"), ("stop", "stop"), ("lap", "lap"),
             ("time", "time"), ("duration", "duration"), ("milliseconds", "milliseconds")),
    key=("race_id", "driver_id", "stop"), raw_key=("raceId", "driverId", "stop"),
    required=("raceId", "driverId", "stop", "lap", "time"),
    load="incremental", raw_file="pit_stops.json", raw_format="json_multiline",
    partition_column="race_range", prefer=("milliseconds", "lap", "time", "duration"),
)

LAP_TIMES = SourceSpec(
    name="lap_times",
    raw_ddl=("raceId BIGINT, driverId BIGINT, lap INT, position INT, time STRING, "
             "milliseconds INT"),
    renames=(("raceId", "race_id"), ("driverId", "driver_id"), ("lap", "lap"),
             ("position", "position"), ("time", "time"), ("milliseconds", "milliseconds")),
    key=("race_id", "driver_id", "lap"), raw_key=("raceId", "driverId", "lap"),
    required=("raceId", "driverId", "lap"),
    load="incremental", raw_file="lap_times", raw_format="csv",
    partition_column="race_range", prefer=("milliseconds", "position", "time"),
)

QUALIFYING = SourceSpec(
    name="qualifying",
    raw_ddl=("qualifyId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, "
             "number INT, position INT, q1 STRING, q2 STRING, q3 STRING"),
    renames=(("qualifyId", "qualify_id"), ("raceId", "race_id"), ("driverId", "driver_id"),
             ("constructorId", "constructor_id"), ("number", "number"), ("position", "position"),
             ("q1", "q1"), ("q2", "q2"), ("q3", "q3")),
    key=("qualify_id",), raw_key=("qualifyId",),
    required=("qualifyId", "raceId", "driverId", "constructorId"),
    load="incremental", raw_file="qualifying", raw_format="json_multiline",
    partition_column="race_range",
    prefer=("raceId", "driverId", "constructorId", "number", "position", "q1", "q2", "q3"),
)

SOURCES: dict[str, SourceSpec] = {
    s.name: s for s in (CIRCUITS, RACES, CONSTRUCTORS, DRIVERS, RESULTS, PIT_STOPS,
                        LAP_TIMES, QUALIFYING)
}

# Ingestion order of one drop: dimensions first, then facts.
SOURCE_ORDER = ("circuits", "races", "constructors", "drivers", "results", "pit_stops",
                "lap_times", "qualifying")

# Processed table schemas (after renaming, typing and lineage).
PROCESSED_DDL = {
    "circuits": ("circuit_id BIGINT, circuit_ref STRING, name STRING, location STRING, "
                 "country STRING, latitude DOUBLE, longitude DOUBLE, altitude INT, " + LINEAGE_DDL),
    "races": ("race_id BIGINT, race_year INT, round INT, circuit_id BIGINT, name STRING, "
              "date STRING, time STRING, race_timestamp TIMESTAMP, " + LINEAGE_DDL),
    "constructors": ("constructor_id BIGINT, constructor_ref STRING, name STRING, "
                     "nationality STRING, " + LINEAGE_DDL),
    "drivers": ("driver_id BIGINT, driver_ref STRING, number INT, code STRING, name STRING, "
                "dob DATE, nationality STRING, " + LINEAGE_DDL),
    "results": ("result_id BIGINT, race_id BIGINT, driver_id BIGINT, constructor_id BIGINT, "
                "number INT, grid INT, position INT, position_text STRING, position_order INT, "
                "points DOUBLE, laps INT, time STRING, milliseconds INT, fastest_lap INT, "
                "rank INT, fastest_lap_time STRING, fastest_lap_speed STRING, status_id BIGINT, "
                + LINEAGE_DDL),
    "pit_stops": ("race_id BIGINT, driver_id BIGINT, stop INT, lap INT, time STRING, "
                  "duration STRING, milliseconds INT, " + LINEAGE_DDL),
    "lap_times": ("race_id BIGINT, driver_id BIGINT, lap INT, position INT, time STRING, "
                  "milliseconds INT, " + LINEAGE_DDL),
    "qualifying": ("qualify_id BIGINT, race_id BIGINT, driver_id BIGINT, constructor_id BIGINT, "
                   "number INT, position INT, q1 STRING, q2 STRING, q3 STRING, " + LINEAGE_DDL),
}

PRESENTATION_DDL = {
    "race_results": ("race_id BIGINT, race_year INT, race_name STRING, race_date TIMESTAMP, "
                     "circuit_location STRING, driver_id BIGINT, driver_name STRING, "
                     "driver_number INT, driver_nationality STRING, team STRING, grid INT, "
                     "fastest_lap INT, race_time STRING, points DOUBLE, position INT, "
                     "file_date STRING, created_date TIMESTAMP"),
    "driver_standings": ("race_year INT, driver_name STRING, driver_nationality STRING, "
                         "team STRING, total_points DOUBLE, wins BIGINT, rank INT"),
    "constructor_standings": "race_year INT, team STRING, total_points DOUBLE, wins BIGINT, rank INT",
    "calculated_race_results": ("race_year INT, team_name STRING, driver_id BIGINT, "
                                "driver_name STRING, race_id BIGINT, position INT, points INT, "
                                "calculated_points INT, created_date TIMESTAMP, "
                                "updated_date TIMESTAMP"),
}

STANDINGS_CHANGES_DDL = ("file_date STRING, standings STRING, race_year INT, driver_name STRING, driver_nationality STRING, "
                         "team STRING, change STRING, old_points DOUBLE, new_points DOUBLE, old_wins BIGINT, new_wins BIGINT, "
                         "old_rank INT, new_rank INT")

PROCESSED_TABLES = SOURCE_ORDER
PRESENTATION_TABLES = ("race_results", "driver_standings", "constructor_standings",
                       "calculated_race_results")

# Facts are stored in folders of consecutive race ids; the width keeps a
# partition at a useful size (thousands of races per folder) as the feed grows.
RACE_RANGE_WIDTH = 1000


def struct_of(ddl: str) -> T.StructType:
    return T.StructType.fromDDL(ddl)
