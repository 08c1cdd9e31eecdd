"""Data-quality checks over raw drops and processed tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.functions.columns import whole_number
from pitwall.operators.dedup import exact_distinct, lowest_id_per_group
from pitwall.plans.ingest import RESULTS_RULE, accepted_facts, conflict_key
from pitwall.plans.reference_sql import ACCEPTED_RAW_RESULTS_SQL, with_views
from pitwall.schemas import SOURCE_ORDER, SOURCES
from pitwall.sources.drops import DropSource


def source_quality(raw: DataFrame, table_name: str, key: list[str], required: list[str],
                   id_text: str | None = None) -> DataFrame:
    """Per drop: rows, exact repeats, repeated keys, rows missing a required field, bad ids.

    ``raw`` holds every field of the source as delivered plus ``file_date``.
    The rows of a key are brought together and sorted once, equal ones side by side, so that the
    first row of each key and the first of each set of copies can be counted in the same pass.
    """
    missing = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in required]) if required else F.lit(False)
    bad_id = (F.col(id_text).isNotNull() & whole_number(id_text).isNull()) if id_text else F.lit(False)
    same_key = Window.partitionBy("file_date", *key).orderBy(*[c for c in raw.columns if c not in ("file_date", *key)])
    rows = raw.where("file_date IS NOT NULL").select(
        "file_date", missing.alias("__missing"), bad_id.alias("__bad"),
        F.row_number().over(same_key).alias("__nth"), F.rank().over(same_key).alias("__first_copy"))
    return rows.groupBy("file_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("__nth") > F.col("__first_copy")).alias("repeated_rows"),
        F.count_if(F.col("__nth") > 1).alias("repeated_keys"),
        F.count_if("__missing").alias("null_required"),
        F.count_if("__bad").alias("bad_ids")).select(F.lit(table_name).alias("table_name"), "*")


def drop_quality_report(drops: DropSource) -> DataFrame:
    """One row per raw source and drop; see ``source_quality``."""
    parts = []
    for name in SOURCE_ORDER:
        spec = SOURCES[name]
        raw = drops.read(name, all_fields=True)
        parts.append(source_quality(raw, name, list(spec.raw_key), list(spec.required),
                                    "driverId" if name == "drivers" else None))
    return reduce(DataFrame.unionByName, parts)


def write_report(spark: SparkSession, report: DataFrame, path: str) -> DataFrame:
    """Store the report as a table of its own and return it as stored."""
    report.write.mode("overwrite").parquet(path)
    return spark.read.schema(report.schema).parquet(path)


def drop_load_log(drops: DropSource) -> DataFrame:
    """One row per source and drop: whether it loads, its raw rows and the keys that different rows share.

    ``conflicting_key`` is the least such key (NULL lowest).  Only results are
    rejected for a conflict; of other facts the fullest row loads, and
    snapshots load whole.
    """
    parts = []
    for name in SOURCE_ORDER:
        spec, raw = SOURCES[name], drops.read(name)
        sizes = raw.groupBy("file_date").agg(F.count(F.lit(1)).alias("row_count"))
        if spec.load == "full":
            found = sizes.withColumn("conflicts", F.lit(0)).withColumn("least", F.lit(None).cast("array<bigint>"))
        else:
            key, rows = conflict_key(spec), exact_distinct(raw)
            if name == "results":
                rows = lowest_id_per_group(rows, list(RESULTS_RULE[0]), RESULTS_RULE[1])
            shared = rows.groupBy("file_date", *key).count().where("count > 1").groupBy("file_date").agg(
                F.count(F.lit(1)).alias("conflicts"),
                F.min(F.array(*[F.col(c).cast("bigint") for c in key])).alias("least"))
            found = sizes.join(shared, "file_date", "left")
        conflicts = F.coalesce("conflicts", F.lit(0)).cast("bigint")
        rejected = (conflicts > 0) & F.lit(name == "results")
        parts.append(found.where("file_date IS NOT NULL").select(
            F.lit(name).alias("source"), "file_date", F.when(rejected, "rejected").otherwise("loaded").alias("outcome"),
            "row_count", conflicts.alias("conflicts"), F.col("least").alias("conflicting_key")))
    return reduce(DataFrame.unionByName, parts)


# Result fields compared between versions, as the source spells them.
RESULT_FIELDS = ("constructorId", "driverId", "fastestLap", "fastestLapSpeed", "fastestLapTime",
                 "grid", "laps", "milliseconds", "number", "points", "position", "positionOrder",
                 "positionText", "raceId", "rank", "resultId", "statusId", "time")


def result_corrections(raw_results: DataFrame) -> DataFrame:
    """Every restatement of a result by a later drop, with the fields that changed.

    Each drop's rows are de-duplicated and validated as on load; versions of
    one result id are paired drop to consecutive drop.
    """
    spec = SOURCES["results"]
    rows = accepted_facts(spec, raw_results)
    w = Window.partitionBy("resultId").orderBy("file_date")
    prev = rows.select("resultId", "file_date", *[F.lag(c).over(w).alias("old_" + c) for c in
                                                 RESULT_FIELDS + ("file_date",)],
                       *[F.col(c).alias("new_" + c) for c in RESULT_FIELDS])
    pairs = prev.where(F.col("old_file_date").isNotNull())
    changed = F.concat_ws(",", F.array_compact(F.array(*[
        F.when(~F.col("old_" + c).eqNullSafe(F.col("new_" + c)), F.lit(c)) for c in sorted(RESULT_FIELDS)])))
    return pairs.select(F.col("resultId").alias("result_id"),
                        F.col("old_file_date"), F.col("file_date").alias("new_file_date"),
                        changed.alias("changed"),
                        F.col("old_position"), F.col("new_position"),
                        F.col("old_points"), F.col("new_points"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw drop tables, for tests
# ---------------------------------------------------------------------------

def _source_quality_sql(name: str) -> str:
    spec = SOURCES[name]
    missing = " OR ".join(f"{c} IS NULL" for c in spec.required) or "false"
    key = ", ".join(spec.raw_key)
    bad = ("count(*) FILTER (WHERE driverId IS NOT NULL AND NOT regexp_full_match(driverId, '[+-]?[0-9]+'))"
           if name == "drivers" else "0")
    return f"""
SELECT '{name}' AS table_name, a.file_date, a.rows, a.rows - d.n AS repeated_rows,
       a.rows - k.n AS repeated_keys, a.null_required, a.bad_ids
FROM (SELECT file_date, count(*) AS rows, count(*) FILTER (WHERE {missing}) AS null_required,
             {bad} AS bad_ids FROM {name} GROUP BY file_date) a
JOIN (SELECT file_date, count(*) AS n FROM (SELECT DISTINCT * FROM {name}) GROUP BY file_date) d USING (file_date)
JOIN (SELECT file_date, count(*) AS n FROM (SELECT DISTINCT file_date, {key} FROM {name}) GROUP BY file_date) k
  USING (file_date)"""


def _load_log_sql(name: str) -> str:
    spec = SOURCES[name]
    if spec.load == "full":
        return f"""
SELECT '{name}' AS source, file_date, 'loaded' AS outcome, count(*) AS row_count, 0::BIGINT AS conflicts,
       NULL::BIGINT[] AS conflicting_key
FROM {name} GROUP BY file_date"""
    key = conflict_key(spec)
    lowest = "QUALIFY resultId = min(resultId) OVER (PARTITION BY raceId, driverId, file_date)" if name == "results" else ""
    outcome = "CASE WHEN c.n > 0 THEN 'rejected' ELSE 'loaded' END" if name == "results" else "'loaded'"
    return f"""
SELECT '{name}' AS source, s.file_date, {outcome} AS outcome, s.rows AS row_count, coalesce(c.n, 0) AS conflicts,
       c.least AS conflicting_key
FROM (SELECT file_date, count(*) AS rows FROM {name} GROUP BY file_date) s
LEFT JOIN (SELECT file_date, count(*) AS n,
                  arg_min([{", ".join(f"{c}::BIGINT" for c in key)}],
                          [{", ".join(f"coalesce({c}::BIGINT, -9223372036854775807)" for c in key)}]) AS least
           FROM (SELECT file_date, {", ".join(key)}
                 FROM (SELECT * FROM (SELECT DISTINCT * FROM {name}) {lowest})
                 GROUP BY ALL HAVING count(*) > 1)
           GROUP BY file_date) c USING (file_date)"""


DROP_LOAD_LOG_SQL = "\nUNION ALL\n".join(_load_log_sql(n) for n in SOURCE_ORDER)

DROP_QUALITY_REPORT_SQL = "\nUNION ALL\n".join(_source_quality_sql(n) for n in SOURCE_ORDER)

RESULT_CORRECTIONS_SQL = with_views(f"""
SELECT resultId AS result_id, old_file_date, file_date AS new_file_date,
       concat_ws(',', {", ".join(f"CASE WHEN old_{c} IS DISTINCT FROM {c} THEN '{c}' END" for c in sorted(RESULT_FIELDS))}) AS changed,
       old_position, position AS new_position, old_points, points AS new_points
FROM (SELECT *, {", ".join(f"lag({c}) OVER w AS old_{c}" for c in RESULT_FIELDS + ("file_date",))}
      FROM acc WINDOW w AS (PARTITION BY resultId ORDER BY file_date))
WHERE old_file_date IS NOT NULL""", acc=ACCEPTED_RAW_RESULTS_SQL)
