"""Streaming pickup of drop files and live aggregates kept current per micro-batch.

Sources are the raw zone ``<raw_root>/<yyyy-MM-dd>/...`` read as file
streams; each row is tagged with the drop date taken from its file's path.
Every micro-batch goes through ``foreachBatch``:

1. the partitions that its rows enter or leave are noted in the batch's journal;
2. the batch is validated per drop as on ingest and merged into a stored
   *state table* that keeps the current version of every key (the greatest
   drop date wins, so drops may arrive in any order or together);
3. what the noted partitions feed is recomputed from the state table and
   replaced in the output table, also where no row is left.

A micro-batch replayed after a failure at any step merges the same rows and reads
the notes of all its runs, so it ends with the same output, and the file-source
checkpoint makes a restart skip consumed files.
State tables live next to the checkpoint in the stream's folder.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall import fs
from pitwall.functions.columns import race_range
from pitwall.operators.dedup import accepted_rows, latest_per_key
from pitwall.operators.partitions import ChangeJournal, in_partitions, partition_values
from pitwall.operators.upsert import Announce, merge_upsert, read_table, replace_partitions
from pitwall.plans.ingest import by_race_range, conflict_key, shape, validate, with_partition
from pitwall.schemas import PROCESSED_DDL, RACE_RANGE_WIDTH, SOURCES, struct_of


@dataclass
class StreamFolders:
    """Folders of one streaming job: checkpoint, state tables and output."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    def state(self, name: str) -> str:
        return f"{self.root}/state/{name}"

    def journal(self, spark: SparkSession, batch_id: int) -> ChangeJournal:
        return ChangeJournal(spark, f"{self.root}/journal/{batch_id}")

    @property
    def output(self) -> str:
        return f"{self.root}/output"


def raw_file_stream(spark: SparkSession, raw_root: str, source: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over one source's files in every drop folder."""
    spec = SOURCES[source]
    reader = spark.readStream.schema(spec.raw_schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    root = raw_root.rstrip("/")
    if spec.raw_format == "csv":
        split = "." not in spec.raw_file
        path = f"{root}/*/{spec.raw_file}/*.csv" if split else f"{root}/*/{spec.raw_file}"
        df = reader.option("header", True).csv(path)
    else:
        split = "." not in spec.raw_file
        path = f"{root}/*/{spec.raw_file}/*" if split else f"{root}/*/{spec.raw_file}"
        if spec.raw_format == "json_multiline":
            reader = reader.option("multiLine", True)
        df = reader.json(path)
    date = F.regexp_extract(F.col("_metadata.file_path"), r"/(\d{4}-\d{2}-\d{2})/", 1)
    return df.select(*spec.raw_schema.fieldNames(), date.alias("file_date"))


def run_available(stream: DataFrame, folders: StreamFolders, handler) -> None:
    """Process every available file, then stop (one query run)."""
    query = (stream.writeStream.foreachBatch(handler)
             .option("checkpointLocation", folders.checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---------------------------------------------------------------------------
# Results: current versions
# ---------------------------------------------------------------------------

RESULTS_STATE_DDL = PROCESSED_DDL["results"] + ", race_range BIGINT"


def merge_results_batch(spark: SparkSession, batch: DataFrame, state_path: str,
                        data_source: str = "", announce: Announce | None = None) -> None:
    """Merge one micro-batch of raw results into the current-version table."""
    spec = SOURCES["results"]
    valid = accepted_rows(validate(spec, batch), conflict_key(spec))
    rows = latest_per_key(with_partition(spec, shape(spec, valid, data_source)), ["result_id"])
    merge_upsert(spark, rows, state_path, struct_of(RESULTS_STATE_DDL), ["result_id"],
                 "race_range", key_may_move=True, order_column="file_date", announce=announce)


def ingest_new_drops(spark: SparkSession, raw_root: str, folder: str,
                     data_source: str = "", max_files_per_trigger: int | None = 1) -> DataFrame:
    """Pick up result files not seen before and upsert them into processed results."""
    folders = StreamFolders(folder)
    state = folders.state("results")

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_results_batch(batch.sparkSession, batch, state, data_source)

    run_available(raw_file_stream(spark, raw_root, "results", max_files_per_trigger), folders, handle)
    if not fs.is_table(spark, state):
        return spark.createDataFrame([], struct_of(PROCESSED_DDL["results"]))
    return read_table(spark, state, struct_of(RESULTS_STATE_DDL)).drop("race_range")


def streaming_season_points(spark: SparkSession, raw_root: str, races: DataFrame, folder: str,
                            max_files_per_trigger: int | None = 1) -> DataFrame:
    """Season points and result count per driver over the current result versions.

    Each micro-batch recomputes, whole, the seasons of the race ranges that its
    rows entered or left, and replaces their partitions.
    """
    folders = StreamFolders(folder)
    state = folders.state("results")
    seasons_of = races.select("race_id", "race_year", race_range("race_id", RACE_RANGE_WIDTH).alias("race_range"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        s, journal = batch.sparkSession, folders.journal(batch.sparkSession, batch_id)
        merge_results_batch(s, batch, state, announce=journal.add)
        seasons = partition_values(in_partitions(seasons_of, journal.read(), "race_range"), "race_year")
        of_seasons = in_partitions(seasons_of, seasons, "race_year")
        current = in_partitions(read_table(s, state, struct_of(RESULTS_STATE_DDL)),
                                partition_values(of_seasons, "race_range"), "race_range").drop("race_range")
        out = (current.join(of_seasons, "race_id").groupBy("race_year", "driver_id")
               .agg(F.sum("points").alias("points"), F.count(F.lit(1)).alias("results")))
        replace_partitions(out, folders.output, "race_year", seasons)

    run_available(raw_file_stream(spark, raw_root, "results", max_files_per_trigger), folders, handle)
    schema = struct_of("race_year INT, driver_id BIGINT, points DOUBLE, results BIGINT")
    if not fs.is_table(spark, folders.output):
        return spark.createDataFrame([], schema)
    return read_table(spark, folders.output, schema).select(*schema.fieldNames())


# ---------------------------------------------------------------------------
# Lap times: live leader board
# ---------------------------------------------------------------------------

def _race_ranges(batch: DataFrame) -> list:
    """Folders of the races in a batch of raw rows."""
    return partition_values(batch.select(race_range("raceId", RACE_RANGE_WIDTH).alias("race_range")), "race_range")


LAPS_STATE_DDL = PROCESSED_DDL["lap_times"] + ", race_range BIGINT"


def race_leaders(current_laps: DataFrame) -> DataFrame:
    """Per race: the last lap with a leader, its leader (least id if several) and laps seen."""
    seen = current_laps.groupBy("race_id", "race_range").agg(F.max("lap").alias("laps_seen"))
    p1 = current_laps.where(F.col("position") == 1)
    last = p1.groupBy("race_id").agg(F.max("lap").alias("last_lap"))
    leader = (p1.join(last, "race_id").where(F.col("lap") == F.col("last_lap"))
                .groupBy("race_id", "last_lap").agg(F.min("driver_id").alias("leader_driver_id")))
    return (leader.join(seen, "race_id")
                  .select("race_id", F.col("last_lap").cast("int"), "leader_driver_id",
                          F.col("laps_seen").cast("int"), "race_range"))


def streaming_race_leader(spark: SparkSession, raw_root: str, folder: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    folders = StreamFolders(folder)
    state = folders.state("lap_times")
    spec = SOURCES["lap_times"]
    key = list(spec.key)

    def handle(batch: DataFrame, batch_id: int) -> None:
        s, journal = batch.sparkSession, folders.journal(batch.sparkSession, batch_id)
        shaped = shape(spec, by_race_range(batch))
        # Latest drop wins; two different rows of one key in one drop are
        # resolved deterministically (greatest row).
        w = Window.partitionBy("race_range", *key).orderBy(F.col("file_date").desc(),
                                                           F.struct(*shaped.columns).desc())
        rows = shaped.withColumn("__rn", F.row_number().over(w)).where("__rn = 1").drop("__rn")
        merge_upsert(s, rows, state, struct_of(LAPS_STATE_DDL), key, "race_range",
                     order_column="file_date", announce=journal.add, gathered=_race_ranges(batch))
        touched = journal.read()
        current = in_partitions(read_table(s, state, struct_of(LAPS_STATE_DDL)), touched, "race_range")
        replace_partitions(race_leaders(current), folders.output, "race_range", touched)

    run_available(raw_file_stream(spark, raw_root, "lap_times", max_files_per_trigger), folders, handle)
    schema = struct_of("race_id BIGINT, last_lap INT, leader_driver_id BIGINT, laps_seen INT, race_range BIGINT")
    if not fs.is_table(spark, folders.output):
        return spark.createDataFrame([], schema).drop("race_range")
    return read_table(spark, folders.output, schema).drop("race_range")


# ---------------------------------------------------------------------------
# Pit stops: distinct stops per race
# ---------------------------------------------------------------------------

STOP_KEYS_DDL = "race_id BIGINT, driver_id BIGINT, stop INT, race_range BIGINT"


def streaming_pit_stop_counts(spark: SparkSession, raw_root: str, folder: str,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Distinct stops and drivers per race; repeats, restatements and late rows add nothing twice."""
    folders = StreamFolders(folder)
    state = folders.state("stop_keys")

    def handle(batch: DataFrame, batch_id: int) -> None:
        s, journal = batch.sparkSession, folders.journal(batch.sparkSession, batch_id)
        keys = by_race_range(batch).select(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"),
                                           "stop", "race_range").distinct()
        merge_upsert(s, keys, state, struct_of(STOP_KEYS_DDL), ["race_id", "driver_id", "stop"],
                     "race_range", announce=journal.add, gathered=_race_ranges(batch))
        touched = journal.read()
        current = in_partitions(read_table(s, state, struct_of(STOP_KEYS_DDL)), touched, "race_range")
        out = current.groupBy("race_id", "race_range").agg(
            F.count(F.lit(1)).alias("stops"), F.countDistinct("driver_id").alias("drivers"))
        replace_partitions(out, folders.output, "race_range", touched)

    run_available(raw_file_stream(spark, raw_root, "pit_stops", max_files_per_trigger), folders, handle)
    schema = struct_of("race_id BIGINT, stops BIGINT, drivers BIGINT, race_range BIGINT")
    if not fs.is_table(spark, folders.output):
        return spark.createDataFrame([], schema).drop("race_range")
    return read_table(spark, folders.output, schema).drop("race_range")
