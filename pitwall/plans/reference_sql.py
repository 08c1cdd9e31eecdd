"""Building blocks of the reference SQL (DuckDB dialect) used to test the jobs.

The test suite registers the raw drop tables as views under their source
names and runs these statements next to the Spark jobs.  Each fragment is a
SELECT; ``with_views`` stitches fragments into one statement as CTEs.
"""

from __future__ import annotations


def with_views(body: str, **views: str) -> str:
    """``WITH name AS (fragment), ... body``."""
    ctes = ",\n".join(f"{name} AS (\n{sql}\n)" for name, sql in views.items())
    body = body.strip()
    if body[:5].upper() == "WITH ":
        return f"WITH {ctes},\n{body[5:]}"
    return f"WITH {ctes}\n{body}"


# Drivers' id text read as a whole number; name struct flattened.
SHAPED_DRIVERS_SQL = """
SELECT CASE WHEN regexp_full_match(driverId, '[+-]?[0-9]+') THEN TRY_CAST(driverId AS BIGINT) END AS driver_id,
       driverRef AS driver_ref, number, code, name.forename || ' ' || name.surname AS name,
       dob, nationality, '' AS data_source, file_date, current_date AS ingested_date
FROM drivers"""

SHAPED_CIRCUITS_SQL = """
SELECT circuitId AS circuit_id, circuitRef AS circuit_ref, name, location, country,
       lat AS latitude, lng AS longitude, alt AS altitude,
       '' AS data_source, file_date, current_date AS ingested_date
FROM circuits"""

SHAPED_RACES_SQL = """
SELECT raceId AS race_id, year AS race_year, round, circuitId AS circuit_id, name, date, time,
       try_strptime(date || ' ' || time, '%Y-%m-%d %H:%M:%S') AS race_timestamp,
       '' AS data_source, file_date, current_date AS ingested_date
FROM races"""

SHAPED_CONSTRUCTORS_SQL = """
SELECT constructorId AS constructor_id, constructorRef AS constructor_ref, name, nationality,
       '' AS data_source, file_date, current_date AS ingested_date
FROM constructors"""


def latest_snapshot_sql(shaped: str) -> str:
    return f"SELECT * FROM ({shaped}) s WHERE file_date = (SELECT max(file_date) FROM ({shaped}) m)"


# Results of every accepted drop: exact repeats once, lowest result id per
# race and driver within a drop, drops with a repeated result id rejected.
ACCEPTED_RAW_RESULTS_SQL = """
WITH d AS (SELECT DISTINCT resultId, raceId, driverId, constructorId, number, grid, position,
                  positionText, positionOrder, points, laps, time, milliseconds, fastestLap, rank,
                  fastestLapTime, fastestLapSpeed, statusId, file_date FROM results),
low AS (SELECT * FROM d QUALIFY resultId IS NOT DISTINCT FROM
            min(resultId) OVER (PARTITION BY raceId, driverId, file_date)),
bad AS (SELECT file_date FROM low GROUP BY file_date, resultId HAVING count(*) > 1)
SELECT * FROM low WHERE file_date NOT IN (SELECT file_date FROM bad)"""

ACCEPTED_RESULTS_SQL = f"""
SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id,
       constructorId AS constructor_id, number, grid, position, positionText AS position_text,
       positionOrder AS position_order, points, laps, time, milliseconds, fastestLap AS fastest_lap,
       rank, fastestLapTime AS fastest_lap_time, fastestLapSpeed AS fastest_lap_speed,
       statusId AS status_id, '' AS data_source, file_date, current_date AS ingested_date
FROM ({ACCEPTED_RAW_RESULTS_SQL}) a"""

PROCESSED_RESULTS_SQL = f"""
SELECT * FROM ({ACCEPTED_RESULTS_SQL}) a
QUALIFY row_number() OVER (PARTITION BY result_id ORDER BY file_date DESC) = 1"""


def accepted_fact_sql(table: str, preferred: str, key: str, shaped_columns: str) -> str:
    """Per drop and key the row with the fewest NULLs, then the least by ``preferred``, shaped."""
    columns = preferred.split(", ")
    nulls = " + ".join(f"({c} IS NULL)::INT" for c in columns)
    order = ", ".join(f"{c} NULLS LAST" for c in columns)
    return f"""
SELECT {shaped_columns}, '' AS data_source, file_date, current_date AS ingested_date
FROM {table}
QUALIFY row_number() OVER (PARTITION BY {key}, file_date ORDER BY {nulls}, {order}) = 1"""


def latest_fact_sql(accepted: str, key: str) -> str:
    return f"""
SELECT * FROM ({accepted}) a
QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY file_date DESC) = 1"""


PROCESSED_PIT_STOPS_SQL = latest_fact_sql(accepted_fact_sql(
    "pit_stops", "milliseconds, lap, time, duration", "raceId, driverId, stop",
    "raceId AS race_id, driverId AS driver_id, stop, lap, time, duration, milliseconds"),
    "race_id, driver_id, stop")

PROCESSED_LAP_TIMES_SQL = latest_fact_sql(accepted_fact_sql(
    "lap_times", "milliseconds, position, time", "raceId, driverId, lap",
    "raceId AS race_id, driverId AS driver_id, lap, position, time, milliseconds"),
    "race_id, driver_id, lap")

PROCESSED_QUALIFYING_SQL = latest_fact_sql(accepted_fact_sql(
    "qualifying", "raceId, driverId, constructorId, number, position, q1, q2, q3",
    "qualifyId",
    "qualifyId AS qualify_id, raceId AS race_id, driverId AS driver_id, "
    "constructorId AS constructor_id, number, position, q1, q2, q3"),
    "qualify_id")

PROCESSED_CIRCUITS_SQL = latest_snapshot_sql(SHAPED_CIRCUITS_SQL)
PROCESSED_RACES_SQL = latest_snapshot_sql(SHAPED_RACES_SQL)
PROCESSED_CONSTRUCTORS_SQL = latest_snapshot_sql(SHAPED_CONSTRUCTORS_SQL)
PROCESSED_DRIVERS_SQL = latest_snapshot_sql(SHAPED_DRIVERS_SQL)

# Every processed table after all drops, as CTEs named after the table.
PROCESSED_VIEWS = {
    "p_circuits": PROCESSED_CIRCUITS_SQL,
    "p_races": PROCESSED_RACES_SQL,
    "p_constructors": PROCESSED_CONSTRUCTORS_SQL,
    "p_drivers": PROCESSED_DRIVERS_SQL,
    "p_results": PROCESSED_RESULTS_SQL,
    "p_pit_stops": PROCESSED_PIT_STOPS_SQL,
    "p_lap_times": PROCESSED_LAP_TIMES_SQL,
    "p_qualifying": PROCESSED_QUALIFYING_SQL,
}


def over_processed(body: str, *tables: str) -> str:
    """``body`` with the named processed tables (``p_results`` ...) defined as CTEs."""
    return with_views(body, **{t: PROCESSED_VIEWS[t] for t in tables})

PROCESSED_TABLE_SIZES_SQL = with_views("""
SELECT 'circuits' AS table_name, count(*) AS row_count FROM p_circuits
UNION ALL SELECT 'races', count(*) FROM p_races
UNION ALL SELECT 'constructors', count(*) FROM p_constructors
UNION ALL SELECT 'drivers', count(*) FROM p_drivers
UNION ALL SELECT 'results', count(*) FROM p_results
UNION ALL SELECT 'pit_stops', count(*) FROM p_pit_stops
UNION ALL SELECT 'lap_times', count(*) FROM p_lap_times
UNION ALL SELECT 'qualifying', count(*) FROM p_qualifying""", **PROCESSED_VIEWS)

# Loading by whole races: de-duplicated drops; per race, the rows of the
# latest drop that holds the race.
RESULTS_BY_RACE_SQL = f"""
WITH low AS (SELECT * FROM ({ACCEPTED_RAW_RESULTS_SQL}) a),
last_drop AS (SELECT raceId, max(file_date) AS file_date FROM low GROUP BY raceId)
SELECT l.resultId AS result_id, l.raceId AS race_id, l.driverId AS driver_id, l.position, l.points,
       l.file_date
FROM low l JOIN last_drop t ON l.raceId IS NOT DISTINCT FROM t.raceId AND l.file_date = t.file_date"""
