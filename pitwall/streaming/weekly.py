"""Weekly bulletin over the results stream: each week is published once, late rows are kept apart.

A week closes with the first accepted drop dated on or after its end.  The stream
stores what arrives; once its files are consumed, the new drops are taken in date
order, and each publishes the weeks that it closes and sets aside its rows for
weeks closed before.  Both are written as one folder per drop, so a restart goes
on with the first drop that has none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall import fs
from pitwall.operators.dedup import accepted_rows, latest_per_key
from pitwall.plans.ingest import conflict_key, validate
from pitwall.schemas import SOURCES, struct_of
from pitwall.streaming.drops_stream import StreamFolders, raw_file_stream, run_available
from pitwall.streaming.windows import weekly_batch_window

WEEKS_DDL = "window_end STRING, late BOOLEAN, races BIGINT, results BIGINT, points DOUBLE"
LATE_DDL = "window_end STRING, result_id BIGINT, race_id BIGINT, driver_id BIGINT, points DOUBLE, file_date STRING"


def _totals(rows: DataFrame, late: bool) -> DataFrame:
    return rows.groupBy("window_end").agg(
        F.lit(late).alias("late"), F.countDistinct("race_id").alias("races"), F.count(F.lit(1)).alias("results"),
        F.coalesce(F.sum("points"), F.lit(0.0)).alias("points")).select(*struct_of(WEEKS_DDL).fieldNames())


def publish_weeks(spark: SparkSession, rows: DataFrame, weeks: str, late: str) -> None:
    """Publish the weeks that each new drop of ``rows`` closes, and store its late rows."""
    dates = sorted(r[0] for r in rows.select("file_date").distinct().collect())
    for before, date in zip(["", *dates], dates):
        closing = f"window_end > '{before}' AND window_end <= '{date}'"
        if not fs.exists(spark, f"{late}/file_date={date}/_SUCCESS"):
            (rows.where((F.col("file_date") == date) & (F.col("window_end") <= before)).drop("file_date")
                 .write.mode("overwrite").parquet(f"{late}/file_date={date}"))
        if not fs.exists(spark, f"{weeks}/closed_by={date}/_SUCCESS"):
            # In time: weeks still open when the row's own drop came.
            open_then = rows.where(F.col("file_date") <= date).join(
                spark.createDataFrame(list(zip(dates, ["", *dates])), "file_date STRING, previous STRING"), "file_date"
            ).where("window_end > previous")
            _totals(latest_per_key(open_then, ["result_id"]).where(closing), False).write.mode("overwrite").parquet(
                f"{weeks}/closed_by={date}")


def streaming_weekly_results(spark: SparkSession, raw_root: str, races: DataFrame, folder: str,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """``window_end, late, races, results, points``: published weeks, and what came too late for them."""
    folders, spec = StreamFolders(folder), SOURCES["results"]
    arrived, weeks, late = folders.state("arrived"), f"{folders.output}/weeks", f"{folders.output}/late_rows"
    schema = struct_of(f"{spec.raw_ddl}, file_date STRING")

    def keep(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{arrived}/batch={batch_id}")

    run_available(raw_file_stream(spark, raw_root, "results", max_files_per_trigger), folders, keep)
    if not fs.exists(spark, arrived):
        return spark.createDataFrame([], struct_of(WEEKS_DDL))
    valid = accepted_rows(validate(spec, spark.read.schema(schema).parquet(arrived)), conflict_key(spec))
    windows = weekly_batch_window(races.where("race_timestamp IS NOT NULL"), "race_timestamp").select("race_id", "window_end")
    rows = valid.select(F.col("resultId").alias("result_id"), F.col("raceId").alias("race_id"),
                        F.col("driverId").alias("driver_id"), "points", "file_date").join(windows, "race_id", "left")
    publish_weeks(spark, rows.select(*struct_of(LATE_DDL).fieldNames()), weeks, late)
    published = spark.read.schema(struct_of(WEEKS_DDL)).parquet(weeks)
    return published.select(*struct_of(WEEKS_DDL).fieldNames()).unionByName(
        _totals(spark.read.schema(struct_of(LATE_DDL)).parquet(late), True))
