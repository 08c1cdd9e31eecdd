"""Where drops come from.

A *drop* is one delivery of the eight sources, labelled by its date.  Two
layouts are supported behind one interface:

* ``TableDrops``: one table (Parquet by default) per source holding the rows
  of every drop, each row tagged with ``file_date``.  Reading one drop is a
  filter that Spark pushes into the scan.
* ``FolderDrops``: the raw zone ``<raw_root>/<yyyy-MM-dd>/<file>`` with CSV and
  JSON files as delivered.

Both return the declared raw schema (raw camelCase names) plus ``file_date``.
"""

from __future__ import annotations

import re
from abc import ABC, abstractmethod
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall import fs
from pitwall.schemas import SOURCE_ORDER, SOURCES, SourceSpec
from pitwall.sources.raw_files import read_raw_file

DATE_FOLDER = re.compile(r"^\d{4}-\d{2}-\d{2}$")


def _typed(df: DataFrame, spec: SourceSpec, extra: bool = False) -> DataFrame:
    """Project to the declared schema, converting what does not fit into NULL."""
    cols = []
    fields = list(spec.raw_schema.fields)
    if extra:
        from pyspark.sql.types import StructType
        for ddl in spec.extra_raw:
            fields += list(StructType.fromDDL(ddl).fields)
    for f in fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).try_cast(f.dataType).alias(f.name)
                        if df.schema[f.name].dataType != f.dataType else F.col(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    cols.append(F.col("file_date").cast("string").alias("file_date"))
    return df.select(*cols)


class DropSource(ABC):
    """Interface of a drop store."""

    spark: SparkSession

    @abstractmethod
    def read(self, source: str, file_date: str | None = None, all_fields: bool = False) -> DataFrame:
        """Rows of ``source`` in the declared schema plus ``file_date``; all drops when no date."""

    @abstractmethod
    def drop_dates(self, first: str | None = None, last: str | None = None) -> list[str]:
        """Sorted dates of the drops present, optionally within [first, last]."""

    @abstractmethod
    def has_source(self, source: str, file_date: str) -> bool:
        """Whether the drop of that date brings ``source``."""


def _in_range(dates, first, last):
    return sorted(d for d in set(dates)
                  if (first is None or d >= first) and (last is None or d <= last))


class TableDrops(DropSource):
    """Drops stored as one table per source with a ``file_date`` column."""

    def __init__(self, spark: SparkSession, tables_dir: str, fmt: str = "parquet"):
        self.spark = spark
        self.tables_dir = tables_dir.rstrip("/")
        self.fmt = fmt
        self._present: set[tuple[str, str]] | None = None

    def path(self, source: str) -> str:
        suffix = f".{self.fmt}" if self.fmt in ("parquet", "orc") else ""
        return f"{self.tables_dir}/{source}{suffix}"

    def _table(self, source: str) -> DataFrame:
        return self.spark.read.format(self.fmt).load(self.path(source))

    def read(self, source: str, file_date: str | None = None, all_fields: bool = False) -> DataFrame:
        df = self._table(source)
        if file_date is not None:
            df = df.where(F.col("file_date") == F.lit(file_date))
        return _typed(df, SOURCES[source], extra=all_fields)

    def drop_dates(self, first: str | None = None, last: str | None = None) -> list[str]:
        return _in_range((d for _, d in self._loads()), first, last)

    def has_source(self, source: str, file_date: str) -> bool:
        return (source, file_date) in self._loads()

    def _loads(self) -> set[tuple[str, str]]:
        # One small aggregate over the file_date column of every source (a
        # handful of distinct values; the scan reads only that column).  The
        # tables are read-only inputs, so the answer is kept per instance.
        if self._present is None:
            parts = [self._table(s).select(F.lit(s).alias("source"), F.col("file_date").cast("string"))
                     for s in SOURCE_ORDER]
            union = reduce(DataFrame.unionByName, parts).where("file_date IS NOT NULL").distinct()
            self._present = {(r[0], r[1]) for r in union.collect()}
        return self._present


class FolderDrops(DropSource):
    """Drops delivered as dated folders of CSV and JSON files."""

    def __init__(self, spark: SparkSession, raw_root: str, lap_header: bool = True):
        self.spark = spark
        self.raw_root = raw_root.rstrip("/")
        self.lap_header = lap_header

    def folder(self, file_date: str) -> str:
        return f"{self.raw_root}/{file_date}"

    def has_source(self, source: str, file_date: str) -> bool:
        return fs.exists(self.spark, f"{self.folder(file_date)}/{SOURCES[source].raw_file}")

    def read(self, source: str, file_date: str | None = None, all_fields: bool = False) -> DataFrame:
        spec = SOURCES[source]
        schema = spec.raw_schema
        if all_fields:
            from pyspark.sql.types import StructType
            for ddl in spec.extra_raw:
                schema = schema.add(StructType.fromDDL(ddl).fields[0])
        header = self.lap_header if source == "lap_times" else True
        if file_date is not None:
            df = read_raw_file(self.spark, self.folder(file_date), spec.raw_file, spec.raw_format,
                               schema, header).withColumn("file_date", F.lit(file_date))
        else:
            df = read_raw_file(self.spark, f"{self.raw_root}/*", spec.raw_file, spec.raw_format,
                               schema, header)
            # The drop date is the name of the folder the file sits in.
            df = df.withColumn("file_date", F.regexp_extract(
                F.col("_metadata.file_path"), r"/(\d{4}-\d{2}-\d{2})/", 1))
        return _typed(df, spec, extra=all_fields)

    def drop_dates(self, first: str | None = None, last: str | None = None) -> list[str]:
        names = [n for n in fs.list_dirs(self.spark, self.raw_root) if DATE_FOLDER.match(n)]
        return _in_range(names, first, last)
