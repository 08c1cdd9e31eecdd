"""Keyed upserts, partition overwrite and the audited merge on plain Parquet."""

from __future__ import annotations

import datetime as dt
import os

from pitwall.operators import upsert
from pitwall.operators.upsert import merge_selective_audit, merge_upsert, read_table
from pitwall.schemas import struct_of

from pyspark.sql import types as T

SCHEMA = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.StringType()),
                       T.StructField("d", T.StringType()), T.StructField("p", T.LongType())])


def _files(path):
    out = set()
    for root, _, names in os.walk(path):
        out |= {os.path.join(root, n) for n in names if n.endswith(".parquet")}
    return out


def _rows(spark, path):
    rows = read_table(spark, path, SCHEMA).select("k", "v", "d", "p").collect()
    return sorted((tuple(r) for r in rows), key=lambda t: tuple(str(x) for x in t))


def test_upsert_replaces_inserts_and_keeps_untouched_partitions(spark, scratch):
    path = scratch + "/t"
    first = spark.createDataFrame([(1, "a", "d1", 0), (2, "b", "d1", 1), (None, "n", "d1", 2)], SCHEMA)
    merge_upsert(spark, first, path, SCHEMA, ["k"], "p")
    untouched = _files(path + "/p=1")
    second = spark.createDataFrame([(1, "A", "d2", 0), (3, "c", "d2", 0), (None, "N", "d2", 2)], SCHEMA)
    merge_upsert(spark, second, path, SCHEMA, ["k"], "p")
    assert _rows(spark, path) == sorted([(1, "A", "d2", 0), (2, "b", "d1", 1), (3, "c", "d2", 0),
                                        (None, "N", "d2", 2)], key=lambda t: tuple(str(x) for x in t))
    assert _files(path + "/p=1") == untouched
    # Replaying the same input changes nothing.
    before = _rows(spark, path)
    merge_upsert(spark, second, path, SCHEMA, ["k"], "p")
    assert _rows(spark, path) == before


def test_every_folder_gets_one_file_however_many_tasks_hold_its_rows(spark, scratch):
    rows = spark.range(300).selectExpr("id AS k", "'a' AS v", "'d1' AS d", "id % 3 AS p").repartition(8)
    for name, may_move in (("stays", False), ("moves", True)):
        path = f"{scratch}/{name}"
        for _ in range(2):  # the first load, then a merge
            merge_upsert(spark, rows, path, SCHEMA, ["k"], "p", key_may_move=may_move)
            assert len(_files(path)) == 3
        assert read_table(spark, path, SCHEMA).count() == 300


def test_merge_shuffles_only_rows_that_may_be_replaced(spark, scratch, monkeypatch):
    path, written = scratch + "/t", []

    def recorded(df, *rest, write=upsert.replace_partitions):
        written.append(df._jdf.queryExecution().optimizedPlan().toString())
        write(df, *rest)

    monkeypatch.setattr(upsert, "replace_partitions", recorded)
    merge_upsert(spark, spark.createDataFrame([(1, "a", "d1", 0), (2, "b", "d1", 0), (None, "n", "d1", 0), (4, "e", "d1", 1)],
                                              SCHEMA), path, SCHEMA, ["k"], "p")
    for day in range(2, 15):
        source = spark.createDataFrame([(1, "A", f"d{day}", 0), (None, "N", f"d{day}", 0), (day + 10, "x", f"d{day}", 0)], SCHEMA)
        merge_upsert(spark, source, path, SCHEMA, ["k"], "p", gathered=[0], entering=source.select("k"))
    # The rows apart from the merged ones come last in the plan, and nothing deals them out.
    apart = written[0][written[0].rindex("LeftAnti"):]
    assert written[0].startswith("Union") and "RepartitionByExpression" not in apart
    assert _rows(spark, path) == sorted([(1, "A", "d14", 0), (2, "b", "d1", 0), (None, "N", "d14", 0), (4, "e", "d1", 1),
                                        *[(day + 10, "x", f"d{day}", 0) for day in range(2, 15)]],
                                       key=lambda t: tuple(str(x) for x in t))
    # However many merges, a folder does not fill up with small files.
    assert len(_files(path + "/p=0")) <= 2 * upsert.FILES_PER_FOLDER + 2


def test_moved_key_leaves_no_copy_behind(spark, scratch):
    path = scratch + "/t"
    merge_upsert(spark, spark.createDataFrame([(1, "a", "d1", 0), (2, "b", "d1", 0)], SCHEMA),
                 path, SCHEMA, ["k"], "p")
    merge_upsert(spark, spark.createDataFrame([(1, "a", "d2", 5)], SCHEMA), path, SCHEMA, ["k"], "p",
                 key_may_move=True)
    assert sorted(tuple(r) for r in read_table(spark, path, SCHEMA).select("k", "p").collect()) == [(1, 5), (2, 0)]


def test_latest_version_wins_whatever_the_arrival_order(spark, scratch):
    path = scratch + "/t"
    merge_upsert(spark, spark.createDataFrame([(1, "new", "d3", 0)], SCHEMA), path, SCHEMA, ["k"], "p",
                 order_column="d")
    merge_upsert(spark, spark.createDataFrame([(1, "old", "d1", 0), (2, "x", "d1", 0)], SCHEMA), path,
                 SCHEMA, ["k"], "p", order_column="d")
    assert {r.k: r.v for r in read_table(spark, path, SCHEMA).collect()} == {1: "new", 2: "x"}


def test_audited_merge_updates_listed_columns_only(spark, scratch):
    path = scratch + "/calc"
    schema = struct_of("k BIGINT, name STRING, score INT, created_date TIMESTAMP, "
                       "updated_date TIMESTAMP, p INT")
    staged = spark.createDataFrame([(1, "first", 5, 2020), (2, "two", 3, 2020)],
                                   "k BIGINT, name STRING, score INT, p INT")
    t1, t2 = dt.datetime(2021, 3, 21, 12), dt.datetime(2021, 4, 18, 12)
    merge_selective_audit(spark, staged, path, schema, ["k"], ["score"], "p", t1)
    again = spark.createDataFrame([(1, "renamed", None, 2020)], "k BIGINT, name STRING, score INT, p INT")
    merge_selective_audit(spark, again, path, schema, ["k"], ["score"], "p", t2)
    rows = {r.k: r for r in read_table(spark, path, schema).collect()}
    assert rows[1].name == "first" and rows[1].score is None          # NULL overwrites
    assert rows[1].created_date == t1 and rows[1].updated_date == t2
    assert rows[2].updated_date is None and rows[2].score == 3


def test_rows_in_the_null_partition_survive_an_upsert(spark, scratch):
    path = scratch + "/t"
    merge_upsert(spark, spark.createDataFrame([(1, "a", "d1", None), (2, "b", "d1", None)], SCHEMA),
                 path, SCHEMA, ["k"], "p")
    merge_upsert(spark, spark.createDataFrame([(3, "c", "d2", None)], SCHEMA), path, SCHEMA, ["k"], "p")
    assert sorted(r.k for r in read_table(spark, path, SCHEMA).collect()) == [1, 2, 3]


def test_touched_partitions_are_pruned_in_the_scan(spark, scratch):
    from pitwall.operators.partitions import in_partitions
    path = scratch + "/t"
    rows = spark.range(1000).selectExpr("id as k", "'x' as v", "'d' as d", "id % 20 as p")
    rows.write.partitionBy("p").parquet(path)
    touched = spark.createDataFrame([(3,), (7,)], "p BIGINT")
    pruned = in_partitions(read_table(spark, path, SCHEMA), touched, "p")
    plan = pruned._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "p#" in plan and " IN (3,7)" in plan.replace(", ", ",")
    assert sorted({r.p for r in pruned.collect()}) == [3, 7]


def test_a_partition_whose_keys_all_move_is_left_empty(spark, scratch):
    for order in (None, "d"):
        path = f"{scratch}/{order}"
        merge_upsert(spark, spark.createDataFrame([(1, "a", "d1", 0), (2, "b", "d1", 1)], SCHEMA), path, SCHEMA, ["k"], "p")
        merge_upsert(spark, spark.createDataFrame([(1, "a", "d2", 1)], SCHEMA), path, SCHEMA, ["k"], "p",
                     key_may_move=True, order_column=order)
        assert _rows(spark, path) == [(1, "a", "d2", 1), (2, "b", "d1", 1)]
