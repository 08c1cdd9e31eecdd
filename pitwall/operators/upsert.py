"""Writing stored tables: full loads, partition overwrite and keyed upserts.

Tables are Parquet folders.  An upsert never rewrites the whole table: it
reads only the partitions the new rows touch, replaces matching keys there, and
writes those partitions back with dynamic partition overwrite.  Untouched
partitions keep their files.  Where a key can move to another partition, a key
directory next to the table says which partitions to look in.

Limits: one writer per table at a time; a commit is atomic per partition, not
across partitions.  After a failed commit, replay the drops.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitwall import fs
from pitwall.functions.columns import audit_clock
from pitwall.operators.key_directory import KeyDirectory
from pitwall.operators.partitions import in_partitions, partition_folder, partition_values

# Told which partitions a merge is about to change, before it changes them.
Announce = Callable[[list], None]

# Once a table has more files per folder than this, a merge gathers the rows of each folder anew.
FILES_PER_FOLDER = 8


class DuplicateKeyError(ValueError):
    """The rows to load hold one key more than once."""


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a stored table with its declared schema (no inference)."""
    return spark.read.schema(schema).parquet(path)


def by_folder(df: DataFrame, partition_column: str) -> DataFrame:
    """The rows of a folder together, so that writing makes few files per folder, however many tasks there are.

    Where a folder is large, Spark divides it.
    """
    return df.hint("rebalance", F.col(partition_column))


def write_full_load(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Replace a table with a new snapshot; partitions absent from it disappear."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def write_partition_overwrite(df: DataFrame, path: str, partition_column: str) -> None:
    """Create the table, or replace only the partitions present in ``df``."""
    (df.write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(partition_column)
       .parquet(path))


def replace_partitions(df: DataFrame, path: str, partition_column: str, touched: list) -> None:
    """Write ``df`` over the partitions it has rows for, and empty those of ``touched`` that it has none for.

    A dynamic overwrite leaves partitions without new rows as they are.  They are
    told by their files, which are still there after the write.
    """
    spark = df.sparkSession
    before = {value: fs.list_files(spark, partition_folder(path, partition_column, value)) for value in touched}
    write_partition_overwrite(df, path, partition_column)
    columns = StructType([f for f in df.schema.fields if f.name != partition_column])
    for value, files in before.items():
        folder = partition_folder(path, partition_column, value)
        if files and set(files) & set(fs.list_files(spark, folder)):
            spark.createDataFrame([], columns).write.mode("overwrite").parquet(folder)


def _renamed_keys(df: DataFrame, key: list[str], prefix: str) -> DataFrame:
    return df.select(*[F.col(k).alias(prefix + k) for k in key])


def _key_match(left: DataFrame, right: DataFrame, key: list[str], prefix: str):
    return reduce(lambda a, b: a & b,
                  [left[k].eqNullSafe(right[prefix + k]) for k in key])


def _in_many_files(stored: DataFrame) -> bool:
    files = stored.inputFiles()
    return len(files) > FILES_PER_FOLDER * len({file.rpartition("/")[0] for file in files})


def assert_unique_key(df: DataFrame, key: list[str], what: str = "rows") -> None:
    """Reject input that holds one key twice (NULLs equal)."""
    dup = df.groupBy(*key).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise DuplicateKeyError(f"{what} hold key {dict(zip(key, dup[0][:len(key)]))} more than once")


def merge_upsert(spark: SparkSession, src: DataFrame, path: str, schema: StructType,
                 key: list[str], partition_column: str, key_may_move: bool = False,
                 order_column: str | None = None, announce: Announce | None = None,
                 gathered: list | None = None, entering: DataFrame | None = None) -> None:
    """Replace rows whose key exists, insert the others, delete nothing.

    ``src`` must carry ``partition_column`` and be unique on ``key``.  When a
    key can change partition (``key_may_move``), partitions holding a matching
    stored row are rewritten too, so the old version does not survive there;
    the table's key directory tells which.  With ``order_column`` a stored row is
    replaced only by a source row whose value there is not smaller (the greatest
    version wins, whatever the arrival order).  ``announce`` is told the touched
    partitions before any of them changes.  ``gathered`` names the partitions of a
    ``src`` whose rows already lie together by partition; it is then computed once only.
    ``entering`` has the values of the first key column in ``src``: stored rows with other
    values, which no source row can replace, are then written again without a shuffle.
    """
    names = schema.fieldNames()
    src = src.select(*names)
    exists = fs.is_table(spark, path)
    if key_may_move:
        entered, left = KeyDirectory(path, key, partition_column).enter(src, schema, exists)
    else:
        entered, left = partition_values(src, partition_column) if gathered is None else gathered, []
    if announce is not None:
        announce(entered + left)
    if not exists:
        write_full_load(by_folder(src, partition_column) if gathered is None else src, path, partition_column)
        return
    stored = in_partitions(read_table(spark, path, schema), entered + left, partition_column).select(*names)
    if order_column is None and key_may_move:
        src_keys = _renamed_keys(src, key, "__src_")
        out = stored.join(src_keys, _key_match(stored, src_keys, key, "__src_"), "left_anti").unionByName(src)
    else:
        apart = None
        if entering is not None and not key_may_move and not _in_many_files(stored):
            same = stored[key[0]].eqNullSafe(entering[key[0]])
            apart = stored.join(F.broadcast(entering), same, "left_anti")
            stored = stored.join(F.broadcast(entering), same, "left_semi")
        both = stored.withColumn("__src", F.lit(0)).unionByName(src.withColumn("__src", F.lit(1)))
        groups = key
        if not key_may_move:
            # Brought together by folder once, rows need no further shuffle to be compared and written.
            both, groups = both.repartition(partition_column), [partition_column, *key]
        if order_column is None:
            # Source rows may share a key, as those of a race do: all of them replace the stored ones.
            kept = F.rank().over(Window.partitionBy(*groups).orderBy(F.col("__src").desc()))
        else:
            kept = F.row_number().over(Window.partitionBy(*groups).orderBy(F.col(order_column).desc(), F.col("__src").desc()))
        out = both.withColumn("__rn", kept).where("__rn = 1").drop("__rn", "__src")
        if apart is not None:
            out = out.unionByName(apart)
    if key_may_move:
        out = by_folder(out, partition_column)
    # Only partitions that rows leave can end up without any; with an order, a newer stored version may keep rows out.
    replace_partitions(out, path, partition_column, left if order_column is None else entered + left)


def create_table_if_absent(spark: SparkSession, path: str, schema: StructType,
                           partition_column: str | None = None) -> None:
    """Create an empty typed table at ``path`` unless one is there."""
    if fs.is_table(spark, path):
        return
    empty = spark.createDataFrame([], schema)
    writer = empty.write.mode("overwrite")
    if partition_column:
        writer = writer.partitionBy(partition_column)
    writer.parquet(path)


def merge_selective_audit(spark: SparkSession, staged: DataFrame, path: str, schema: StructType,
                          key: list[str], update_columns: list[str], partition_column: str,
                          now: _dt.datetime | None = None) -> None:
    """Merge with audit columns and a fixed list of updatable columns.

    On a key match the stored row takes only ``update_columns`` from the staged
    row, keeps everything else (including ``created_date``) and gets
    ``updated_date`` = run time, changed or not.  New keys are inserted with
    ``created_date`` = run time and ``updated_date`` NULL.  Nothing is deleted.
    A NULL in the staged row overwrites a stored value: presence is decided by
    the join, not by ``coalesce``.  Only partitions that hold or get a staged key
    are read and written.
    """
    exists = fs.is_table(spark, path)
    entered, held = KeyDirectory(path, key, partition_column).enter(staged, schema, exists)
    create_table_if_absent(spark, path, schema, partition_column)
    clock = audit_clock(now)
    tgt = in_partitions(read_table(spark, path, schema), entered + held, partition_column)
    t = tgt.select(*[F.col(c).alias("t_" + c) for c in schema.fieldNames()]).withColumn("t_hit", F.lit(True))
    s = staged.select(*[F.col(c).alias("s_" + c) for c in staged.columns]).withColumn("s_hit", F.lit(True))
    cond = reduce(lambda a, b: a & b, [t["t_" + k].eqNullSafe(s["s_" + k]) for k in key])
    j = t.join(s, cond, "full_outer")
    both = F.col("t_hit").isNotNull() & F.col("s_hit").isNotNull()
    only_t = F.col("t_hit").isNotNull() & F.col("s_hit").isNull()
    cols = []
    for c in schema.fieldNames():
        if c == "created_date":
            expr = F.when(F.col("t_hit").isNotNull(), F.col("t_created_date")).otherwise(clock)
        elif c == "updated_date":
            expr = (F.when(both, clock).when(only_t, F.col("t_updated_date"))
                     .otherwise(F.lit(None).cast("timestamp")))
        elif c in update_columns or c in key:
            expr = F.when(F.col("s_hit").isNotNull(), F.col("s_" + c)).otherwise(F.col("t_" + c))
        else:
            expr = F.when(F.col("t_hit").isNotNull(), F.col("t_" + c)).otherwise(F.col("s_" + c))
        cols.append(expr.cast(schema[c].dataType).alias(c))
    write_partition_overwrite(j.select(*cols), path, partition_column)
