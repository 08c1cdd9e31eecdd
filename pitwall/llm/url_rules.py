"""Allow and block rules for URLs, matched by a sorted sweep.

Written with its labels reversed (``com.example.blog.``), a host starts with
the key of every domain it belongs to, and a path starts with the paths of its
rules.  A prefix is an interval of sorted keys, and intervals of prefixes are
nested or apart.  So rules and URLs are sorted together once, and a sweep
carries the stack of the rules that are open at each point: no URL is compared
with rules that don't fit, and a host with many URLs is spread over many tasks.
One sweep finds the rule paths that a URL's path starts with, a second one the
hosts that have such a rule.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.llm.common import cut_lineage


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty for NULL and without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, pattern, 1), string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, pattern, 2), F.lit(""))


def host_key(host: Column) -> Column:
    """Labels in reverse order, each followed by a dot."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.", -1)), "."), F.lit("."))


def open_prefixes(rows: DataFrame, prefixes: DataFrame) -> DataFrame:
    """``rows`` (with ``key``) plus ``open``: the values of all ``prefixes`` that the key starts with, shortest first.

    ``prefixes`` has a distinct string ``prefix`` and a ``value``.
    """
    # The stack at a prefix: the prefixes it starts with itself.
    lengths = F.sequence(F.lit(0), F.length("prefix"))
    parts = prefixes.select("prefix", F.explode(lengths).alias("n")).select(
        "prefix", F.expr("left(prefix, n)").alias("part"))
    known = prefixes.select(F.col("prefix").alias("part"), "value")
    stacks = (parts.join(known, "part").groupBy("prefix")
                   .agg(F.sort_array(F.collect_list(F.struct(F.length("part").alias("n"), "value"))).alias("open")))
    # An interval opens at the prefix and closes behind everything that starts with it; no text holds the byte FF.
    low = F.col("prefix").cast("binary")
    opens = stacks.select(low.alias("at"), "open")
    closes = stacks.select(F.concat(low, F.lit(b"\xff")).alias("at"),
                           F.slice("open", F.lit(1), F.size("open") - 1).alias("open"))
    events = (opens.unionByName(closes).withColumn("row", F.lit(None).cast(rows.select(F.struct("*")).schema[0].dataType))
              .unionByName(rows.select(F.col("key").cast("binary").alias("at"), F.lit(None).cast(stacks.schema["open"].dataType).alias("open"),
                                       F.struct("*").alias("row"))))
    # Rule boundaries sort before equal keys (NULL first); the hash spreads equal keys over tasks.
    events = events.withColumn("tie", F.when(F.col("row").isNotNull(), F.xxhash64("row")))
    events = cut_lineage(events.repartitionByRange("at", F.col("tie").asc_nulls_first())
                               .withColumn("task", F.spark_partition_id()))
    # What is still open when a task begins: the last boundary of the tasks before it.
    last = events.where("row is null").groupBy("task").agg(F.max_by("open", "at").alias("left_open"))
    tasks = events.select("task").distinct().join(last, "task", "left")
    before = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    carried = tasks.select("task", F.last("left_open", ignorenulls=True).over(before).alias("carried"))
    sweep = (Window.partitionBy("task").orderBy("at", F.col("tie").asc_nulls_first())
                   .rowsBetween(Window.unboundedPreceding, 0))
    swept = events.select("task", "row", F.last("open", ignorenulls=True).over(sweep).alias("open")).where("row is not null")
    found = F.coalesce("open", "carried")
    return (swept.join(F.broadcast(carried), "task")  # a row per task
                 .select("row.*", F.coalesce(F.transform(found, lambda s: s["value"]), F.array()).alias("open")))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow",
               id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """One row per page: ``page_id, host, path, rule, verdict``.

    ``rules`` has ``host, path, action``.  A rule fits its host and all
    subdomains if the URL's path starts with the rule's.  Of several the
    longest (host and path together) decides, then the one with the longer
    host; of rules that are equal but for the action, the one that blocks.
    Pages without a rule, among them those without a URL, get ``default``.
    """
    host, path = url_parts(F.col(url_col))
    rows = pages.select(F.monotonically_increasing_id().alias("row_id"), F.col(id_col).alias("page_id"),
                        host.alias("host"), path.alias("path"), path.alias("key"))
    rules = rules.groupBy("host", "path").agg(F.max("action").alias("action"))
    paths = rules.select(F.col("path").alias("prefix"), F.col("path").alias("value")).distinct()
    # One row per fitting rule path; a page without any keeps one row.
    rows = open_prefixes(rows, paths).select("row_id", "page_id", "host", "path", F.explode_outer("open").alias("under"))
    group = F.concat(F.hex("under"), F.lit("/"))
    rows = rows.withColumn("key", F.coalesce(F.concat(group, host_key(F.col("host"))), F.lit("")))
    hosts = rules.select(F.concat(F.hex("path"), F.lit("/"), host_key(F.col("host"))).alias("prefix"),
                         F.struct(F.length(F.concat("host", "path")).alias("size"), F.length("host").alias("host_size"),
                                  F.concat("host", "path").alias("rule"), "action").alias("value"))
    best = (open_prefixes(rows, hosts).withColumn("best", F.try_element_at("open", F.lit(-1)))
            .groupBy("row_id", "page_id", "host", "path").agg(F.max("best").alias("best")))
    return best.select("page_id", "host", "path", "best.rule",
                       F.coalesce("best.action", F.lit(default)).alias("verdict"))


def rule_table(spark: SparkSession, rules: list[tuple[str, str, str]]) -> DataFrame:
    """Rules given as (action, host, path)."""
    return spark.createDataFrame(rules, "action string, host string, path string")
