"""Presentation tables: race results, season standings and scored finishes.

Pure functions build each table from DataFrames; ``refresh_*`` jobs store
them per drop exactly as the pipeline runs:

* ``race_results``: one wide row per result of the drop that joins its race,
  the race's circuit, its driver and its constructor (inner joins: anything
  unmatched drops out, see ``orphan_results``), upserted on (race, driver)
  into a table partitioned by season.
* ``driver_standings`` / ``constructor_standings``: the seasons that rows of the
  drop entered or left are recomputed whole from the stored race results and
  their partitions replaced.  The drop's merge writes these seasons down before
  it changes any, so they are known even if it had to run twice.
* ``calculated_race_results``: each top-ten finish scored ``11 - position``,
  merged with audit times and never deleted.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall import fs
from pitwall.functions.columns import audit_clock, normalized_points, truncated_points, win_flag
from pitwall.operators.dedup import latest_per_key
from pitwall.operators.parallel import side_by_side
from pitwall.operators.ranking import rank_desc
from pitwall.operators.partitions import ChangeJournal, in_partitions
from pitwall.operators.upsert import (assert_unique_key, merge_selective_audit, merge_upsert, read_table,
                                      replace_partitions, write_partition_overwrite)
from pitwall.plans.layers import Layers
from pitwall.plans.reference_sql import (ACCEPTED_RESULTS_SQL, PROCESSED_VIEWS, SHAPED_CIRCUITS_SQL,
                                         SHAPED_CONSTRUCTORS_SQL, SHAPED_DRIVERS_SQL,
                                         SHAPED_RACES_SQL, with_views)
from pitwall.schemas import PRESENTATION_DDL, struct_of

RACE_RESULTS_KEY = ["race_id", "driver_id"]
CALCULATED_KEY = ["race_id", "driver_id"]
CALCULATED_UPDATES = ["position", "points", "calculated_points"]


def one_row_per_driver(drivers: DataFrame, by_drop: bool = False) -> DataFrame:
    """Drivers with a numeric id, one row per id (and drop with ``by_drop``).

    A snapshot may repeat a driver's row or hold two different rows for one
    id; the presentation needs one row per result, so the first row by name,
    number and nationality (NULLs last) represents the id.  Groups are the
    rows of one id, so the window is small.
    """
    keys = ["driver_id"] + (["file_date"] if by_drop else [])
    w = Window.partitionBy(*keys).orderBy(F.col("name").asc_nulls_last(),
                                          F.col("number").asc_nulls_last(),
                                          F.col("nationality").asc_nulls_last())
    return (drivers.where(F.col("driver_id").isNotNull())
                   .withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn"))


def _dims(races: DataFrame, circuits: DataFrame, drivers: DataFrame, constructors: DataFrame,
          by_drop: bool):
    extra = ["file_date"] if by_drop else []
    ra = races.select("race_id", "race_year", F.col("name").alias("race_name"),
                      F.col("race_timestamp").alias("race_date"),
                      F.col("time").alias("race_time"), "circuit_id", *extra)
    ci = circuits.select("circuit_id", F.col("location").alias("circuit_location"), *extra)
    dr = (one_row_per_driver(drivers, by_drop)
                 .select("driver_id", F.col("name").alias("driver_name"),
                         F.col("number").alias("driver_number"),
                         F.col("nationality").alias("driver_nationality"), *extra))
    co = constructors.select("constructor_id", F.col("name").alias("team"), *extra)
    return ra, ci, dr, co


def race_results_rows(results: DataFrame, races: DataFrame, circuits: DataFrame,
                      drivers: DataFrame, constructors: DataFrame,
                      now: _dt.datetime | None = None, by_drop: bool = False) -> DataFrame:
    """Wide rows for ``results`` (one drop's, or every drop's with ``by_drop``).

    With ``by_drop`` each result joins the dimension snapshot of its own drop
    (``file_date`` is part of every join key).
    """
    ra, ci, dr, co = _dims(races, circuits, drivers, constructors, by_drop)
    fd = ["file_date"] if by_drop else []
    r = results.select("race_id", "driver_id", "constructor_id", "grid", "fastest_lap",
                       "points", "position", "file_date")
    j = (r.join(ra, ["race_id", *fd])
          .join(ci, ["circuit_id", *fd])
          .join(dr, ["driver_id", *fd])
          .join(co, ["constructor_id", *fd]))
    cols = struct_of(PRESENTATION_DDL["race_results"]).fieldNames()
    return j.withColumn("created_date", audit_clock(now)).select(*cols)


def race_results_state(results_all: DataFrame, races_all: DataFrame, circuits_all: DataFrame,
                       drivers_all: DataFrame, constructors_all: DataFrame,
                       now: _dt.datetime | None = None) -> DataFrame:
    """race_results after every drop: per (race, driver), the row of the latest drop."""
    rows = race_results_rows(results_all, races_all, circuits_all, drivers_all,
                             constructors_all, now, by_drop=True)
    return latest_per_key(rows, RACE_RESULTS_KEY)


def driver_standings_rows(race_results: DataFrame) -> DataFrame:
    """Points, wins and rank per season, driver, nationality and team (NULLs group together)."""
    agg = (race_results.groupBy("race_year", "driver_name", "driver_nationality", "team")
                       .agg(F.sum("points").alias("total_points"),
                            F.count(win_flag("position")).alias("wins")))
    return rank_desc(agg, "total_points", ["race_year"])


def constructor_standings_rows(race_results: DataFrame) -> DataFrame:
    agg = (race_results.groupBy("race_year", "team")
                       .agg(F.sum("points").alias("total_points"),
                            F.count(win_flag("position")).alias("wins")))
    return rank_desc(agg, "total_points", ["race_year"])


def sort_standings(standings: DataFrame) -> DataFrame:
    """Presentation order: latest season first, then rank.  Stored tables keep no order."""
    return standings.orderBy(F.col("race_year").desc(), F.col("rank").asc())


def touched_seasons(race_results: DataFrame, file_date: str) -> DataFrame:
    """Seasons holding a race_results row of the drop (one row per season)."""
    return race_results.where(F.col("file_date") == F.lit(file_date)).select("race_year").distinct()


def standings_changes(old: DataFrame, new: DataFrame, standings: str) -> DataFrame:
    """Groups that only one of two states of ``standings`` has, or whose points, wins or rank differ."""
    group = ["race_year", "driver_name", "driver_nationality", "team"]
    value = F.struct(F.col("total_points").alias("points"), "wins", "rank")
    absent = F.lit(None).cast("string")

    def side(rows: DataFrame, is_new: bool) -> DataFrame:
        return rows.select(*[F.col(c) if c in rows.columns else absent.alias(c) for c in group],
                           F.when(F.lit(is_new), value).alias("new"), F.when(F.lit(not is_new), value).alias("old"))

    both = (side(old, False).unionByName(side(new, True)).groupBy(*group)
            .agg(F.first("old", True).alias("old"), F.first("new", True).alias("new")))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return both.where(~F.col("old").eqNullSafe(F.col("new"))).select(
        F.lit(standings).alias("standings"), *group, change.alias("change"),
        *[F.col(f"{side}.{c}").alias(f"{side}_{c}") for c in ("points", "wins", "rank") for side in ("old", "new")])


def staged_updates_view(df: DataFrame, view_name: str) -> DataFrame:
    """Name a drop's staged rows so they can be read from SQL (session-scoped view)."""
    df.createOrReplaceTempView(view_name)
    return df


def calculated_staged(results: DataFrame, drivers: DataFrame, constructors: DataFrame,
                      races: DataFrame, cutoff: int = 10, by_drop: bool = False) -> DataFrame:
    """Top-ten finishes of the given results, scored ``cutoff + 1 - position``."""
    fd = ["file_date"] if by_drop else []
    r = (results.where(F.col("position") <= cutoff)
                .select("race_id", "driver_id", "constructor_id", "position", "points", "file_date"))
    dr = one_row_per_driver(drivers, by_drop).select(
        "driver_id", F.col("name").alias("driver_name"), *fd)
    co = constructors.select("constructor_id", F.col("name").alias("team_name"), *fd)
    ra = races.select("race_id", "race_year", *fd)
    j = r.join(dr, ["driver_id", *fd]).join(co, ["constructor_id", *fd]).join(ra, ["race_id", *fd])
    return j.select(F.col("race_year").cast("int"), "team_name", "driver_id", "driver_name",
                    "race_id", F.col("position").cast("int"),
                    truncated_points("points").alias("points"),
                    normalized_points("position", cutoff).alias("calculated_points"),
                    "file_date")


def calculated_state(results_all: DataFrame, drivers_all: DataFrame, constructors_all: DataFrame,
                     races_all: DataFrame, now: _dt.datetime | None = None) -> DataFrame:
    """calculated_race_results after every drop, merged drop by drop.

    Per key the first staging supplies season, team and driver name; the
    latest supplies position and points; ``updated_date`` is set when a key
    was staged more than once.
    """
    staged = calculated_staged(results_all, drivers_all, constructors_all, races_all, by_drop=True)
    clock = audit_clock(now)
    agg = staged.groupBy(*CALCULATED_KEY).agg(
        F.min_by(F.struct("race_year", "team_name", "driver_name"), "file_date").alias("first"),
        F.max_by(F.struct("position", "points", "calculated_points"), "file_date").alias("last"),
        F.count(F.lit(1)).alias("stagings"))
    return agg.select(
        F.col("first.race_year").alias("race_year"), F.col("first.team_name").alias("team_name"),
        "driver_id", F.col("first.driver_name").alias("driver_name"), "race_id",
        F.col("last.position").alias("position"), F.col("last.points").alias("points"),
        F.col("last.calculated_points").alias("calculated_points"),
        clock.alias("created_date"),
        F.when(F.col("stagings") > 1, clock).otherwise(F.lit(None).cast("timestamp")).alias("updated_date"))


def changed_rows(table: str, stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Rows by (race, driver) that only one side has or whose columns differ, clocks and drop dates apart."""
    columns = sorted(set(stored.columns) - {"race_id", "driver_id", "file_date", "created_date", "updated_date"})
    both = stored.select("race_id", "driver_id", F.struct(*columns).alias("old")).join(
        rebuilt.select("race_id", "driver_id", F.struct(*columns).alias("new")), ["race_id", "driver_id"], "full")
    differing = F.array_compact(F.array(*[
        F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in columns]))
    finding = (F.when(F.col("new").isNull(), "stale").when(F.col("old").isNull(), "missing")
                .when(F.size(differing) > 0, "changed"))
    return both.withColumn("finding", finding).where(F.col("finding").isNotNull()).select(
        F.lit(table).alias("table_name"), "race_id", "driver_id", "finding",
        F.when(F.col("finding") == "changed", differing).otherwise(F.array().cast("array<string>")).alias("changed_columns"))


def presentation_drift(race_results: DataFrame, calculated: DataFrame, results: DataFrame, races: DataFrame,
                       circuits: DataFrame, drivers: DataFrame, constructors: DataFrame) -> DataFrame:
    """Where stored presentation rows differ from a rebuild over the current processed tables.

    Merges never delete and keep the names they first stored, so rows go stale.
    Of several results of a driver in a race the rebuild takes that of the latest drop.
    """
    current = latest_per_key(results.where("race_id IS NOT NULL AND driver_id IS NOT NULL"), RACE_RESULTS_KEY)
    return changed_rows("race_results", race_results,
                        race_results_rows(current, races, circuits, drivers, constructors)).unionByName(
        changed_rows("calculated_race_results", calculated, calculated_staged(current, drivers, constructors, races)))


# ---------------------------------------------------------------------------
# Stored jobs, one drop at a time
# ---------------------------------------------------------------------------

def _snapshots(layers: Layers):
    return (layers.read_processed("races"), layers.read_processed("circuits"),
            layers.read_processed("drivers"), layers.read_processed("constructors"))


def touched_by(layers: Layers, file_date: str) -> ChangeJournal:
    """The seasons that the drop's race results entered or left."""
    return ChangeJournal(layers.spark, f"{layers.base}/_touched_seasons/{file_date}")


def refresh_race_results(spark: SparkSession, layers: Layers, drop_rows: DataFrame, file_date: str,
                         now: _dt.datetime | None = None) -> None:
    """Upsert the drop's wide rows into presentation race_results (partitioned by season).

    The joined rows are staged once, so the key check and the upsert read
    them instead of repeating the joins.
    """
    races, circuits, drivers, constructors = _snapshots(layers)
    rows = race_results_rows(drop_rows, races, circuits, drivers, constructors, now)
    schema = struct_of(PRESENTATION_DDL["race_results"])
    staged_path = layers.staging("race_results")
    write_partition_overwrite(rows, staged_path, "file_date")
    if not fs.is_table(spark, staged_path):
        return
    staged = (read_table(spark, staged_path, schema).select(*schema.fieldNames())
              .where(F.col("file_date") == F.lit(file_date)))
    assert_unique_key(staged, RACE_RESULTS_KEY, "race_results rows of the drop")
    merge_upsert(spark, staged, layers.presentation("race_results"), schema, RACE_RESULTS_KEY,
                 "race_year", key_may_move=True, announce=touched_by(layers, file_date).add)


STANDINGS = {"driver_standings": driver_standings_rows, "constructor_standings": constructor_standings_rows}


def refresh_standings(spark: SparkSession, layers: Layers, file_date: str, record_changes: bool = False,
                      tables: Sequence[str] = tuple(STANDINGS)) -> None:
    """Recompute the seasons the drop touched and replace their standings partitions.

    With ``record_changes`` the differences to the standings before are stored as
    the drop's part of the change feed, once: a repeated run keeps what the first
    one recorded, as the standings may have changed since.
    """
    seasons = touched_by(layers, file_date).read()
    if not seasons:
        return
    results = in_partitions(layers.read_presentation("race_results"), seasons, "race_year")

    def refresh(table: str) -> None:
        fresh, path = STANDINGS[table](results), layers.presentation(table)
        if record_changes:
            kind, feed = table.removesuffix("_standings"), layers.standings_feed(table, file_date)
            fresh = stored_once(fresh, f"{layers.staging(table)}/{file_date}-{uuid.uuid4().hex[:8]}")
            if not fs.exists(spark, f"{feed}/_SUCCESS"):
                before = in_partitions(layers.read_presentation(table), seasons, "race_year")
                standings_changes(before, fresh, kind).write.mode("overwrite").parquet(feed)
        replace_partitions(fresh, path, "race_year", seasons)

    side_by_side(spark, {table: partial(refresh, table) for table in tables})


def stored_once(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to ``path`` and read back, for steps that use it twice."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def refresh_calculated(spark: SparkSession, layers: Layers, drop_rows: DataFrame,
                       now: _dt.datetime | None = None) -> None:
    races, _, drivers, constructors = _snapshots(layers)
    staged = calculated_staged(drop_rows, drivers, constructors, races).drop("file_date")
    merge_selective_audit(spark, staged, layers.presentation("calculated_race_results"),
                          struct_of(PRESENTATION_DDL["calculated_race_results"]),
                          CALCULATED_KEY, CALCULATED_UPDATES, "race_year", now)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) of the tables after every drop, for tests
# ---------------------------------------------------------------------------

DROP_VIEWS = dict(acc_results=ACCEPTED_RESULTS_SQL, s_races=SHAPED_RACES_SQL,
                  s_circuits=SHAPED_CIRCUITS_SQL,
                  s_drivers=f"""SELECT * FROM ({SHAPED_DRIVERS_SQL}) d WHERE driver_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY file_date, driver_id
                           ORDER BY name NULLS LAST, number NULLS LAST, nationality NULLS LAST) = 1""",
                  s_constructors=SHAPED_CONSTRUCTORS_SQL)

RACE_RESULTS_OF_DROPS_SQL = """
SELECT r.race_id, ra.race_year, ra.name AS race_name, ra.race_timestamp AS race_date,
       c.location AS circuit_location, r.driver_id, d.name AS driver_name,
       d.number AS driver_number, d.nationality AS driver_nationality, k.name AS team, r.grid,
       r.fastest_lap, ra.time AS race_time, r.points, r.position, r.file_date,
       CAST(current_timestamp AS TIMESTAMP) AS created_date
FROM acc_results r
JOIN s_races ra ON ra.race_id = r.race_id AND ra.file_date = r.file_date
JOIN s_circuits c ON c.circuit_id = ra.circuit_id AND c.file_date = r.file_date
JOIN s_drivers d ON d.driver_id = r.driver_id AND d.file_date = r.file_date
JOIN s_constructors k ON k.constructor_id = r.constructor_id AND k.file_date = r.file_date"""

RACE_RESULTS_BODY_SQL = RACE_RESULTS_OF_DROPS_SQL + """
QUALIFY row_number() OVER (PARTITION BY r.race_id, r.driver_id ORDER BY r.file_date DESC) = 1"""

RACE_RESULTS_SQL = with_views("SELECT * FROM rr", **DROP_VIEWS, rr=RACE_RESULTS_BODY_SQL)

DRIVER_STANDINGS_SQL = with_views("""
SELECT race_year, driver_name, driver_nationality, team, sum(points) AS total_points,
       count(*) FILTER (WHERE position = 1) AS wins,
       CAST(rank() OVER (PARTITION BY race_year ORDER BY sum(points) DESC NULLS LAST) AS INTEGER) AS rank
FROM rr GROUP BY race_year, driver_name, driver_nationality, team""",
                                  **DROP_VIEWS, rr=RACE_RESULTS_BODY_SQL)

CONSTRUCTOR_STANDINGS_SQL = with_views("""
SELECT race_year, team, sum(points) AS total_points,
       count(*) FILTER (WHERE position = 1) AS wins,
       CAST(rank() OVER (PARTITION BY race_year ORDER BY sum(points) DESC NULLS LAST) AS INTEGER) AS rank
FROM rr GROUP BY race_year, team""", **DROP_VIEWS, rr=RACE_RESULTS_BODY_SQL)

# Both standings as of each drop, compared with those of the drop before.
STANDINGS_CHANGES_SQL = with_views("""
WITH drops AS (SELECT file_date, lag(file_date) OVER (ORDER BY file_date) AS before FROM (SELECT DISTINCT file_date FROM acc_results)),
then_rows AS (SELECT d.file_date AS as_of, v.* EXCLUDE (file_date) FROM drops d JOIN versions v ON v.file_date <= d.file_date
  QUALIFY row_number() OVER (PARTITION BY d.file_date, v.race_id, v.driver_id ORDER BY v.file_date DESC) = 1),
totals AS (
  SELECT as_of, 'driver' AS standings, race_year, driver_name, driver_nationality, team, sum(points) AS points,
         count(*) FILTER (WHERE position = 1) AS wins FROM then_rows GROUP BY ALL
  UNION ALL
  SELECT as_of, 'constructor', race_year, NULL, NULL, team, sum(points), count(*) FILTER (WHERE position = 1)
  FROM then_rows GROUP BY as_of, race_year, team),
states AS (SELECT *, CAST(rank() OVER (PARTITION BY as_of, standings, race_year ORDER BY points DESC NULLS LAST) AS INTEGER) AS rank
           FROM totals),
pairs AS (
  SELECT as_of AS file_date, standings, race_year, driver_name, driver_nationality, team, points, wins, rank, TRUE AS fresh FROM states
  UNION ALL
  SELECT d.file_date, standings, race_year, driver_name, driver_nationality, team, points, wins, rank, FALSE
  FROM states s JOIN drops d ON d.before = s.as_of)
SELECT file_date, standings, race_year, driver_name, driver_nationality, team,
       CASE WHEN count(*) = 2 THEN 'changed' WHEN bool_or(fresh) THEN 'added' ELSE 'removed' END AS change,
       max(points) FILTER (WHERE NOT fresh) AS old_points, max(points) FILTER (WHERE fresh) AS new_points,
       max(wins) FILTER (WHERE NOT fresh) AS old_wins, max(wins) FILTER (WHERE fresh) AS new_wins,
       max(rank) FILTER (WHERE NOT fresh) AS old_rank, max(rank) FILTER (WHERE fresh) AS new_rank
FROM pairs GROUP BY file_date, standings, race_year, driver_name, driver_nationality, team
HAVING count(*) = 1 OR old_points IS DISTINCT FROM new_points OR old_wins <> new_wins OR old_rank <> new_rank""",
                                   **DROP_VIEWS, versions=RACE_RESULTS_OF_DROPS_SQL)

LATE_CORRECTION_REFRESH_SQL = with_views("""
SELECT race_year, driver_name, driver_nationality, team, sum(points) AS total_points,
       count(*) FILTER (WHERE position = 1) AS wins,
       CAST(rank() OVER (PARTITION BY race_year ORDER BY sum(points) DESC NULLS LAST) AS INTEGER) AS rank
FROM rr
WHERE race_year IN (SELECT race_year FROM rr WHERE file_date = (SELECT max(file_date) FROM results))
GROUP BY race_year, driver_name, driver_nationality, team""", **DROP_VIEWS, rr=RACE_RESULTS_BODY_SQL)

RACE_ROW_COUNTS_SQL = with_views("SELECT race_id, count(*) AS rows FROM rr GROUP BY race_id",
                                 **DROP_VIEWS, rr=RACE_RESULTS_BODY_SQL)

# Every staging of every drop, then per key the first staging's names and
# the latest staging's position and points.
CALCULATED_BODY_SQL = """
WITH staged AS (
  SELECT ra.race_year, k.name AS team_name, r.driver_id, d.name AS driver_name, r.race_id,
         r.position, CAST(trunc(r.points) AS INTEGER) AS points,
         CAST(11 - r.position AS INTEGER) AS calculated_points, r.file_date
  FROM acc_results r
  JOIN s_drivers d ON d.driver_id = r.driver_id AND d.file_date = r.file_date
  JOIN s_constructors k ON k.constructor_id = r.constructor_id AND k.file_date = r.file_date
  JOIN s_races ra ON ra.race_id = r.race_id AND ra.file_date = r.file_date
  WHERE r.position <= 10),
first_s AS (SELECT * FROM staged QUALIFY row_number() OVER (PARTITION BY race_id, driver_id ORDER BY file_date) = 1),
last_s AS (SELECT * FROM staged QUALIFY row_number() OVER (PARTITION BY race_id, driver_id ORDER BY file_date DESC) = 1),
n AS (SELECT race_id, driver_id, count(*) AS stagings FROM staged GROUP BY race_id, driver_id)
SELECT f.race_year, f.team_name, f.driver_id, f.driver_name, f.race_id, l.position, l.points,
       l.calculated_points, CAST(current_timestamp AS TIMESTAMP) AS created_date,
       CASE WHEN n.stagings > 1 THEN CAST(current_timestamp AS TIMESTAMP) END AS updated_date
FROM first_s f JOIN last_s l USING (race_id, driver_id) JOIN n USING (race_id, driver_id)"""

CALCULATED_RACE_RESULTS_SQL = with_views("SELECT * FROM calc", **DROP_VIEWS, calc=CALCULATED_BODY_SQL)

ALL_TABLE_SIZES_SQL = with_views("""
SELECT 'circuits' AS table_name, count(*) AS row_count FROM p_circuits
UNION ALL SELECT 'races', count(*) FROM p_races
UNION ALL SELECT 'constructors', count(*) FROM p_constructors
UNION ALL SELECT 'drivers', count(*) FROM p_drivers
UNION ALL SELECT 'results', count(*) FROM p_results
UNION ALL SELECT 'pit_stops', count(*) FROM p_pit_stops
UNION ALL SELECT 'lap_times', count(*) FROM p_lap_times
UNION ALL SELECT 'qualifying', count(*) FROM p_qualifying
UNION ALL SELECT 'race_results', count(*) FROM rr
UNION ALL SELECT 'driver_standings', count(*) FROM
    (SELECT DISTINCT race_year, driver_name, driver_nationality, team FROM rr)
UNION ALL SELECT 'constructor_standings', count(*) FROM (SELECT DISTINCT race_year, team FROM rr)
UNION ALL SELECT 'calculated_race_results', count(*) FROM calc""",
                                 **PROCESSED_VIEWS, **DROP_VIEWS, rr=RACE_RESULTS_BODY_SQL,
                                 calc=CALCULATED_BODY_SQL)


def _changed_rows_sql(table: str, stored: str, rebuilt: str, columns: list[str]) -> str:
    differing = ", ".join(f"CASE WHEN s.{c} IS DISTINCT FROM n.{c} THEN '{c}' END" for c in sorted(columns))
    return f"""
SELECT * FROM (
SELECT '{table}' AS table_name, coalesce(s.race_id, n.race_id) AS race_id, coalesce(s.driver_id, n.driver_id) AS driver_id,
       CASE WHEN n.race_id IS NULL THEN 'stale' WHEN s.race_id IS NULL THEN 'missing' ELSE 'changed' END AS finding,
       CASE WHEN n.race_id IS NULL OR s.race_id IS NULL THEN []::VARCHAR[]
            ELSE list_filter([{differing}], lambda c: c IS NOT NULL) END AS changed_columns
FROM {stored} s FULL JOIN {rebuilt} n ON n.race_id = s.race_id AND n.driver_id = s.driver_id)
WHERE finding <> 'changed' OR len(changed_columns) > 0"""


_REBUILT_SQL = """
SELECT r.race_id, ra.race_year, ra.name AS race_name, ra.race_timestamp AS race_date, c.location AS circuit_location,
       r.driver_id, d.name AS driver_name, d.number AS driver_number, d.nationality AS driver_nationality,
       k.name AS team, r.grid, r.fastest_lap, ra.time AS race_time, r.points, r.position
FROM current_results r JOIN p_races ra USING (race_id) JOIN p_circuits c ON c.circuit_id = ra.circuit_id
JOIN one_driver d ON d.driver_id = r.driver_id JOIN p_constructors k ON k.constructor_id = r.constructor_id"""

_RESCORED_SQL = """
SELECT ra.race_year, k.name AS team_name, r.driver_id, d.name AS driver_name, r.race_id, r.position,
       CAST(trunc(r.points) AS INTEGER) AS points, CAST(11 - r.position AS INTEGER) AS calculated_points
FROM current_results r JOIN p_races ra USING (race_id) JOIN one_driver d ON d.driver_id = r.driver_id
JOIN p_constructors k ON k.constructor_id = r.constructor_id WHERE r.position <= 10"""

PRESENTATION_DRIFT_SQL = with_views(
    _changed_rows_sql("race_results", "rr", "rebuilt", [
        "race_year", "race_name", "race_date", "circuit_location", "driver_name", "driver_number",
        "driver_nationality", "team", "grid", "fastest_lap", "race_time", "points", "position"])
    + "\nUNION ALL\n" + _changed_rows_sql("calculated_race_results", "calc", "rescored", [
        "race_year", "team_name", "driver_name", "position", "points", "calculated_points"]),
    **PROCESSED_VIEWS, **DROP_VIEWS, rr=RACE_RESULTS_BODY_SQL, calc=CALCULATED_BODY_SQL,
    current_results="""SELECT * FROM p_results
QUALIFY row_number() OVER (PARTITION BY race_id, driver_id ORDER BY file_date DESC) = 1""",
    one_driver="""SELECT * FROM p_drivers WHERE driver_id IS NOT NULL QUALIFY row_number() OVER (
PARTITION BY driver_id ORDER BY name NULLS LAST, number NULLS LAST, nationality NULLS LAST) = 1""",
    rebuilt=_REBUILT_SQL, rescored=_RESCORED_SQL)
