"""Catalog registration: raw drops as SQL tables, and stored tables by name.

``raw_external_tables`` drops and recreates one external table per source and
drop over the raw files (CSV or JSON, declared schema, no data copied), so
analysts can query a delivery in SQL before it is ingested.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.schemas import SOURCE_ORDER, SOURCES
from pitwall.sources.drops import FolderDrops


def raw_table_name(database: str, source: str, file_date: str) -> str:
    return f"{database}.{source}_{file_date.replace('-', '')}"


def _options(raw_format: str, lap_header: bool, source: str) -> dict:
    if raw_format == "csv":
        return {"header": str(lap_header if source == "lap_times" else True).lower()}
    if raw_format == "json_multiline":
        return {"multiLine": "true"}
    return {}


def raw_external_tables(spark: SparkSession, drops: FolderDrops, database: str = "raw",
                        location: str | None = None, dates: list[str] | None = None) -> DataFrame:
    """Register every drop's raw files as tables and report their sizes.

    Returns ``table_name`` (source), ``file_date`` and ``row_count`` per source
    and drop, counted by Spark from the registered tables.
    """
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}{loc}")
    counts = []
    for d in dates or drops.drop_dates():
        for source in SOURCE_ORDER:
            spec = SOURCES[source]
            if not drops.has_source(source, d):
                continue
            name = raw_table_name(database, source, d)
            path = f"{drops.folder(d)}/{spec.raw_file}"
            spark.sql(f"DROP TABLE IF EXISTS {name}")
            schema = spec.raw_schema
            for ddl in spec.extra_raw:
                from pyspark.sql.types import StructType
                schema = schema.add(StructType.fromDDL(ddl).fields[0])
            fmt = "csv" if spec.raw_format == "csv" else "json"
            spark.catalog.createTable(name, path=path, source=fmt, schema=schema,
                                      **_options(spec.raw_format, drops.lap_header, source))
            counts.append(spark.table(name).agg(F.count(F.lit(1)).alias("row_count"))
                          .select(F.lit(source).alias("table_name"), F.lit(d).alias("file_date"),
                                  "row_count"))
    if not counts:
        return spark.createDataFrame([], "table_name STRING, file_date STRING, row_count BIGINT")
    return reduce(DataFrame.unionByName, counts)


def layer_create(spark: SparkSession, database: str, location: str) -> None:
    """Create a layer's database at a location unless it exists."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")


def register_stored_table(spark: SparkSession, database: str, name: str, path: str) -> None:
    """(Re)register a stored Parquet table by name so it can be queried in SQL."""
    spark.sql(f"DROP TABLE IF EXISTS {database}.{name}")
    spark.catalog.createTable(f"{database}.{name}", path=path, source="parquet")
    if any(c.isPartition for c in spark.catalog.listColumns(f"{database}.{name}")):
        spark.sql(f"ALTER TABLE {database}.{name} RECOVER PARTITIONS")
