"""Storage layout of one pipeline: the processed and presentation layers.

``<root>/<generation>/processed/<table>``, ``.../presentation/<table>`` and
``.../staging/<table>``.  A reset does not delete anything: it starts a new
generation and points ``<root>/_current`` at it, so the previous tables stay
readable until an operator removes them.  ``_progress/<step>/<date>`` marks
which source or presentation table has taken in which drop, whatever job did
it, so that a stopped run resumes where it was and drops stay in date order.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall import fs
from pitwall.operators.upsert import read_table
from pitwall.schemas import PRESENTATION_DDL, PROCESSED_DDL, STANDINGS_CHANGES_DDL, struct_of

LOAD_LOG_DDL = "source STRING, file_date STRING, status STRING, detail STRING, logged_at TIMESTAMP"


@dataclass
class Layers:
    spark: SparkSession
    base: str

    @classmethod
    def open(cls, spark: SparkSession, root: str, reset: bool = False) -> "Layers":
        """Open the current generation under ``root``; ``reset`` starts an empty one."""
        root = root.rstrip("/")
        current = None if reset else fs.read_text(spark, f"{root}/_current")
        if current:
            return cls(spark, f"{root}/{current.strip()}")
        layers = cls.new_generation(spark, root)
        layers.make_current()
        return layers

    @classmethod
    def new_generation(cls, spark: SparkSession, root: str) -> "Layers":
        """Empty layers under ``root`` that nobody reads before ``make_current``."""
        layers = cls(spark, f"{root}/gen-{uuid.uuid4().hex[:12]}")
        fs.mkdirs(spark, f"{layers.base}/processed")
        fs.mkdirs(spark, f"{layers.base}/presentation")
        return layers

    @property
    def root(self) -> str:
        return self.base.rsplit("/", 1)[0]

    def make_current(self) -> None:
        fs.write_text(self.spark, f"{self.root}/_current", self.base.rsplit("/", 1)[1])

    def processed(self, table: str) -> str:
        return f"{self.base}/processed/{table}"

    def presentation(self, table: str) -> str:
        return f"{self.base}/presentation/{table}"

    def staging(self, table: str) -> str:
        return f"{self.base}/staging/{table}"

    def standings_feed(self, table: str, file_date: str | None = None) -> str:
        """Folder of what a drop, or each drop, changed in one of the standings."""
        return f"{self.base}/standings_changes/{table}" + (f"/file_date={file_date}" if file_date else "")

    def standings_changes(self) -> DataFrame:
        """The change feed of both standings, as far as drops were loaded with it."""
        empty = self.spark.createDataFrame([], struct_of(STANDINGS_CHANGES_DDL))
        found = [self.spark.read.schema(empty.schema).option("basePath", self.standings_feed(table)).parquet(self.standings_feed(table))
                 for table in ("driver_standings", "constructor_standings") if fs.exists(self.spark, self.standings_feed(table))]
        return reduce(DataFrame.unionByName, found, empty)

    def read_processed(self, table: str) -> DataFrame:
        ddl = PROCESSED_DDL[table]
        from pitwall.schemas import SOURCES
        part = SOURCES[table].partition_column
        if part and part not in ddl:
            ddl = f"{ddl}, {part} BIGINT"
        if not self.has_processed(table):
            return self.spark.createDataFrame([], struct_of(PROCESSED_DDL[table]))
        return read_table(self.spark, self.processed(table), struct_of(ddl)).select(
            *struct_of(PROCESSED_DDL[table]).fieldNames())

    def read_presentation(self, table: str) -> DataFrame:
        schema = struct_of(PRESENTATION_DDL[table])
        if not self.has_presentation(table):
            return self.spark.createDataFrame([], schema)
        return read_table(self.spark, self.presentation(table), schema).select(*schema.fieldNames())

    def has_processed(self, table: str) -> bool:
        return fs.is_table(self.spark, self.processed(table))

    def has_presentation(self, table: str) -> bool:
        return fs.is_table(self.spark, self.presentation(table))

    def done_dates(self, step: str) -> list[str]:
        """Drops that ``step`` (a source or a presentation table) has taken in."""
        return fs.list_dirs(self.spark, f"{self.base}/_progress/{step}")

    def mark_done(self, step: str, file_date: str) -> None:
        fs.mkdirs(self.spark, f"{self.base}/_progress/{step}/{file_date}")

    def write_load_log(self, outcomes) -> None:
        """Append what happened to each source load (loaded / rejected and why)."""
        if not outcomes:
            return
        now = datetime.now(timezone.utc).isoformat()
        lines = [json.dumps({"source": o.source, "file_date": o.file_date, "status": o.status, "detail": o.detail, "logged_at": now})
                 for o in outcomes]
        fs.write_text(self.spark, f"{self.base}/_load_log/{uuid.uuid4().hex}.json", "\n".join(lines))

    def load_log(self) -> DataFrame:
        return self.spark.read.schema(LOAD_LOG_DDL).json(f"{self.base}/_load_log")


class StoredTables:
    """The processed tables of a stored layer, each an attribute named after its source.

    Takes the place of ``ProcessedTables`` in any analysis, which then reads the
    stored tables and does not go through the drops again.
    """

    def __init__(self, layers: Layers):
        self.layers = layers

    def __getattr__(self, name: str) -> DataFrame:
        if name in PROCESSED_DDL:
            return self.layers.read_processed(name)
        raise AttributeError(name)


def sizes_frame(spark: SparkSession, frames: dict[str, DataFrame]) -> DataFrame:
    """``table_name``/``row_count`` rows computed by Spark from the given tables."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(
                 F.lit(name).alias("table_name"), "row_count") for name, df in frames.items()]
    return reduce(DataFrame.unionByName, parts)
