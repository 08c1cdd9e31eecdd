"""Partition values of stored tables, and a record of those that a step is about to change."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall import fs


def partition_values(df: DataFrame, *columns: str) -> list:
    """Distinct values of one partition column, NULL included (a list per column if several), in one pass.

    There is one value per folder, of which every reader of the table holds a list anyway.
    """
    row = df.agg(*[F.collect_set(F.struct(F.col(c).alias("v"))).alias(str(i)) for i, c in enumerate(columns)]).first()
    found = [[value.v for value in values] for values in row]
    return found if len(columns) > 1 else found[0]


def in_partitions(target: DataFrame, touched: DataFrame | list, partition_column: str) -> DataFrame:
    """Rows of ``target`` in the ``touched`` partitions; a NULL partition value matches NULL.

    The values become a literal filter, so the scan lists only those folders.
    They are one per touched folder, of which the reader holds a list anyway.
    """
    values = touched if isinstance(touched, list) else partition_values(touched, partition_column)
    cond = F.col(partition_column).isin([v for v in values if v is not None])
    return target.where(cond | F.col(partition_column).isNull() if None in values else cond)


def partition_folder(path: str, column: str, value) -> str:
    return f"{path}/{column}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}"


class ChangeJournal:
    """Which partitions of a table a step may have changed, written down before it changes them.

    A step that stops halfway and runs again finds the table partly changed and
    can no longer tell from it where rows came from.  Each run therefore adds a
    note of its own, and readers take all notes together.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def add(self, values: list) -> None:
        fs.write_text(self.spark, f"{self.folder}/{uuid.uuid4().hex}.json", json.dumps(values))

    def read(self) -> list:
        notes = [json.loads(fs.read_text(self.spark, f"{self.folder}/{name}") or "[]")
                 for name in fs.list_files(self.spark, self.folder)]
        return list({value for note in notes for value in note})
