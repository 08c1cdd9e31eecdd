"""Stored laps, stops and other race facts in buckets by race.

Analyses group and join these tables by race.  As plain folders they have to be
shuffled by race each time, the lap table above all.  Written once in as many
buckets each, all rows of a race lie in the same bucket of every table, and such
analyses read them as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitwall.plans.layers import Layers
from pitwall.sources.catalog import layer_create

RACE_FACTS = ("lap_times", "pit_stops", "results", "qualifying")


class RaceTables:
    """The race facts of ``database``, each an attribute named after its source."""

    def __init__(self, spark: SparkSession, database: str):
        self.spark, self.database = spark, database

    def __getattr__(self, name: str) -> DataFrame:
        if name in RACE_FACTS:
            return self.spark.table(f"{self.database}.{name}")
        raise AttributeError(name)


def write_race_tables(spark: SparkSession, layers: Layers, buckets: int, database: str = "by_race",
                      sources: tuple[str, ...] = RACE_FACTS) -> RaceTables:
    """Write the current race facts as tables of ``database``, bucketed and sorted by race.

    Choose ``buckets`` so that one bucket of the lap table is a few hundred
    megabytes.  The tables are copies: write them again after loading drops.
    """
    layer_create(spark, database, f"{layers.base}/{database}")
    for source in sources:
        (layers.read_processed(source).repartition(buckets, "race_id")
               .write.mode("overwrite").bucketBy(buckets, "race_id").sortBy("race_id").saveAsTable(f"{database}.{source}"))
    return RaceTables(spark, database)
