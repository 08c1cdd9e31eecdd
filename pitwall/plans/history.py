"""History of the dimensions: every version of each circuit, team, driver and race.

A full load replaces a dimension with its latest snapshot.  The history table
keeps what the snapshots before it said.  Per dimension it is a folder
``<table>/as_of=<drop>`` that holds the versions which that drop ended and
those still valid after it, so a new drop writes about one snapshot and never
touches versions that ended earlier.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall import fs
from pitwall.plans.ingest import shape
from pitwall.plans.reference_sql import (SHAPED_CIRCUITS_SQL, SHAPED_CONSTRUCTORS_SQL, SHAPED_DRIVERS_SQL,
                                         SHAPED_RACES_SQL)
from pitwall.schemas import SOURCES
from pitwall.sources.drops import DropSource

DIMENSION_IDS = {"circuits": "circuit_id", "constructors": "constructor_id", "drivers": "driver_id",
                 "races": "race_id"}
# A change in any of these starts a new version.
COMPARED = {
    "circuits": ["circuit_ref", "name", "location", "country", "latitude", "longitude", "altitude"],
    "constructors": ["constructor_ref", "name", "nationality"],
    "drivers": ["driver_ref", "number", "code", "name", "dob", "nationality"],
    "races": ["race_year", "round", "circuit_id", "name", "date", "time"],
}
# Of several rows for one driver in a drop, the first in this order counts.
DRIVER_ORDER = ("name", "number", "nationality", "driver_ref", "code", "dob")


def snapshot_values(drops: DropSource, table: str, file_date: str) -> DataFrame:
    """One row per id of a drop's snapshot: ``id`` and the compared columns."""
    key = DIMENSION_IDS[table]
    rows = shape(SOURCES[table], drops.read(table, file_date)).where(F.col(key).isNotNull())
    if table == "drivers":
        w = Window.partitionBy(key).orderBy(*[F.col(c).asc_nulls_last() for c in DRIVER_ORDER])
        rows = rows.withColumn("__rn", F.row_number().over(w)).where("__rn = 1")
    return rows.select(F.col(key).alias("id"), *COMPARED[table])


def next_versions(valid: DataFrame, snapshot: DataFrame, columns: list[str], file_date: str) -> DataFrame:
    """The ``valid`` versions after a snapshot (ended where it differs) and those it starts."""
    both = valid.select("id", F.struct(*valid.columns).alias("old")).join(
        snapshot.select("id", F.struct(*columns).alias("new")), "id", "full")
    changed = F.array_compact(F.array(*[
        F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in sorted(columns)]))
    known, found = F.col("old").isNotNull(), F.col("new").isNotNull()
    both = both.withColumn("changed", F.when(known & found, changed).otherwise(F.array().cast("array<string>")))
    differs = F.size("changed") > 0
    none = F.lit(None).cast("string")
    before = F.struct("id", *[F.col(f"old.{c}").alias(c) for c in columns], F.col("old.valid_from").alias("valid_from"),
                      F.when(~found | differs, F.lit(file_date)).otherwise(none).alias("valid_to"),
                      F.col("old.changed_columns").alias("changed_columns"))
    started = F.struct("id", *[F.col(f"new.{c}").alias(c) for c in columns], F.lit(file_date).alias("valid_from"),
                       none.alias("valid_to"), F.col("changed").alias("changed_columns"))
    return both.select(F.inline(F.array_compact(F.array(
        F.when(known, before), F.when(found & (~known | differs), started)))))


def read_history(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """All versions of one dimension; ``valid_to`` is NULL while a version is valid."""
    last = max(fs.list_dirs(spark, f"{folder}/{table}"))
    stored = spark.read.option("basePath", f"{folder}/{table}").parquet(f"{folder}/{table}")
    return stored.where(F.col("valid_to").isNotNull() | (F.col("as_of").cast("string") == last.split("=")[1])).drop("as_of")


def extend_history(spark: SparkSession, drops: DropSource, folder: str, table: str, file_date: str) -> None:
    """Take the snapshot of one drop into the history; a drop already taken in changes nothing."""
    taken = sorted(d.split("=")[1] for d in fs.list_dirs(spark, f"{folder}/{table}")
                   if fs.exists(spark, f"{folder}/{table}/{d}/_SUCCESS"))
    if file_date in taken:
        return
    if taken and file_date < taken[-1]:
        raise ValueError(f"drop {file_date} of {table} is older than {taken[-1]}, which the history holds")
    snapshot, columns = snapshot_values(drops, table, file_date), COMPARED[table]
    if taken:
        valid = spark.read.parquet(f"{folder}/{table}/as_of={taken[-1]}").where("valid_to IS NULL")
        versions = next_versions(valid, snapshot, columns, file_date)
    else:
        versions = snapshot.select("*", F.lit(file_date).alias("valid_from"), F.lit(None).cast("string").alias("valid_to"),
                                   F.array().cast("array<string>").alias("changed_columns"))
    versions.write.mode("overwrite").parquet(f"{folder}/{table}/as_of={file_date}")


def dimension_history(spark: SparkSession, drops: DropSource, folder: str) -> DataFrame:
    """Extend the history in ``folder`` by every drop it lacks; returns the versions of all dimensions."""
    parts = []
    for table in DIMENSION_IDS:
        dates = [d for d in drops.drop_dates() if drops.has_source(table, d)]
        for d in dates:
            extend_history(spark, drops, folder, table, d)
        if dates:
            parts.append(read_history(spark, folder, table).select(
                F.lit(table).alias("table_name"), "id", "valid_from", "valid_to", "name", "changed_columns"))
    if not parts:
        return spark.createDataFrame([], "table_name STRING, id BIGINT, valid_from STRING, valid_to STRING, "
                                         "name STRING, changed_columns ARRAY<STRING>")
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw drop tables, for tests
# ---------------------------------------------------------------------------

def _history_sql(table: str, shaped: str) -> str:
    key, columns = DIMENSION_IDS[table], COMPARED[table]
    one = ("QUALIFY row_number() OVER (PARTITION BY driver_id, file_date ORDER BY "
           + ", ".join(f"{c} NULLS LAST" for c in DRIVER_ORDER) + ") = 1") if table == "drivers" else ""
    differs = ", ".join(f"CASE WHEN r.{c} IS DISTINCT FROM p.{c} THEN '{c}' END" for c in sorted(columns))
    return f"""
SELECT * FROM (
WITH drops AS (SELECT file_date, row_number() OVER (ORDER BY file_date) AS n FROM (SELECT DISTINCT file_date FROM {table})),
snap AS (SELECT s.*, n FROM (SELECT * FROM ({shaped}) WHERE {key} IS NOT NULL {one}) s JOIN drops USING (file_date)),
marked AS (SELECT r.{key} AS id, r.name, r.n, r.file_date, p.{key} IS NULL AS fresh,
                  CASE WHEN p.{key} IS NULL THEN []::VARCHAR[]
                       ELSE list_filter([{differs}], lambda c: c IS NOT NULL) END AS changed
           FROM snap r LEFT JOIN snap p ON p.{key} = r.{key} AND p.n = r.n - 1),
numbered AS (SELECT *, sum((fresh OR len(changed) > 0)::INT) OVER (PARTITION BY id ORDER BY n) AS version FROM marked),
versions AS (SELECT id, min(file_date) AS valid_from, max(n) AS last, min(name) AS name, arg_min(changed, n) AS changed
             FROM numbered GROUP BY id, version)
SELECT '{table}' AS table_name, v.id, v.valid_from, d.file_date AS valid_to, v.name, v.changed AS changed_columns
FROM versions v LEFT JOIN drops d ON d.n = v.last + 1)"""


DIMENSION_HISTORY_SQL = "\nUNION ALL\n".join(_history_sql(t, s) for t, s in {
    "circuits": SHAPED_CIRCUITS_SQL, "constructors": SHAPED_CONSTRUCTORS_SQL, "drivers": SHAPED_DRIVERS_SQL,
    "races": SHAPED_RACES_SQL}.items())
