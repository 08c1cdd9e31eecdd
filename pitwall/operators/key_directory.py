"""Where a stored table keeps each key.

A key can move to another partition, as when a race changes season.  To replace
its old row a merge has to know the partition that holds it.  The directory is a
narrow table of ``key, partition`` beside the stored one, split by ranges of the
first key column, so that a merge reads the ranges of its own keys only and
never all stored keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitwall import fs
from pitwall.operators.parallel import side_by_side
from pitwall.operators.partitions import in_partitions, partition_values

RANGE_WIDTH = 1 << 20   # consecutive values of the first key column in one folder
RANGE = "__key_range"


class KeyDirectory:
    """Every partition in which a key has been stored.

    Entries are only ever added, one per loaded row, and before the table itself
    changes: a stopped merge leaves entries without a row, which cost a look into
    that partition but hide nothing.
    """

    def __init__(self, path: str, key: list[str], partition_column: str):
        self.path, self.table, self.key, self.partition = f"{path}_keys", path, key, partition_column

    def _entries(self, rows: DataFrame) -> DataFrame:
        return rows.select(*self.key, self.partition, F.floor(F.col(self.key[0]) / RANGE_WIDTH).cast("long").alias(RANGE))

    def _write(self, entries: DataFrame, mode: str) -> None:
        # A range goes to one file per merge, whatever the number of tasks.
        entries.repartition(RANGE).write.mode(mode).partitionBy(RANGE).parquet(self.path)

    def enter(self, rows: DataFrame, schema: StructType, table_exists: bool) -> tuple[list, list]:
        """Add the keys of ``rows``; the partitions they go to, and the further ones that may hold their old rows."""
        spark, entries = rows.sparkSession, self._entries(rows)
        if not fs.exists(spark, f"{self.path}/_SUCCESS"):  # never written whole
            if not table_exists:
                self._write(entries, "overwrite")
                return partition_values(rows, self.partition), []
            self._write(self._entries(spark.read.schema(schema).parquet(self.table)), "overwrite")
        entered, ranges = partition_values(entries, self.partition, RANGE)
        known = in_partitions(spark.read.schema(entries.schema).parquet(self.path), ranges, RANGE)
        keys = rows.select(*[F.col(k).alias(f"__{k}") for k in self.key])
        same = reduce(lambda a, b: a & b, [known[k].eqNullSafe(keys[f"__{k}"]) for k in self.key])
        # The new entries only name partitions that are looked into anyway, so both steps can run at once.
        found = side_by_side(spark, {
            "held": lambda: partition_values(known.join(keys, same, "left_semi"), self.partition),
            "added": lambda: self._write(entries, "append")})
        return entered, [value for value in found["held"] if value not in entered]
