"""Graph analyses over drivers: teammate components and who-beat-whom PageRank.

Both are iterative.  Every round is one distributed DataFrame step (a join of
the edge list with the current values and an aggregate), and its result is
written to the run's folder below the session's checkpoint directory and
read back, so lineage never grows and a lost executor only repeats one round.
The edge lists come from pairs within a race (or within a team in a race),
groups whose size the sport bounds.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.plans.results_stats import pairs_within
from pitwall.session import new_run_dir


class _Rounds:
    """Writes each round's table to a fresh folder and reads it back (cuts lineage)."""

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.base = new_run_dir(spark, label)

    def keep(self, df: DataFrame) -> DataFrame:
        path = f"{self.base}/{uuid.uuid4().hex[:8]}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


def teammate_edges(results: DataFrame) -> DataFrame:
    """Undirected links between drivers with results for one team in one race (both directions)."""
    members = (results.where(F.col("driver_id").isNotNull())
                      .select("race_id", "constructor_id", "driver_id").distinct()
                      .withColumn("__x", F.lit(0)))
    pairs = pairs_within(members, ["race_id", "constructor_id"], "__x")
    one = pairs.select(F.col("driver_a").alias("src"), F.col("driver_b").alias("dst"))
    return one.unionByName(one.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def connected_components(spark: SparkSession, nodes: DataFrame, edges: DataFrame,
                         max_rounds: int = 100) -> DataFrame:
    """Least node id reachable from every node (min-label propagation with pointer jumping).

    ``nodes`` has ``node``; ``edges`` has ``src``/``dst`` in both directions.
    Each round every node takes the least label among itself and its
    neighbours, then the label of its label; rounds stop when no label moves.
    """
    rounds = _Rounds(spark, "components")
    edges = rounds.keep(edges)
    labels = rounds.keep(nodes.select("node", F.col("node").alias("label")))
    for _ in range(max_rounds):
        via = (edges.join(labels.withColumnRenamed("node", "src"), "src")
                    .groupBy(F.col("dst").alias("node")).agg(F.min("label").alias("__cand")))
        step = (labels.join(via, "node", "left")
                      .select("node", F.least("label", F.coalesce("__cand", "label")).alias("label")))
        jump = step.alias("a").join(step.alias("b"), F.col("a.label") == F.col("b.node"), "left").select(
            F.col("a.node").alias("node"),
            F.least(F.col("a.label"), F.coalesce(F.col("b.label"), F.col("a.label"))).alias("label"))
        new = rounds.keep(jump)
        moved = (new.alias("n").join(labels.alias("o"), "node")
                    .where(F.col("n.label") != F.col("o.label")).limit(1).count())
        labels = new
        if moved == 0:
            return labels
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")


def teammate_components(spark: SparkSession, results: DataFrame) -> DataFrame:
    nodes = results.where(F.col("driver_id").isNotNull()).select(F.col("driver_id").alias("node")).distinct()
    labels = connected_components(spark, nodes, teammate_edges(results))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(F.col("node").alias("driver_id"),
                                               F.col("label").alias("component"), "size")


def beat_edges(results: DataFrame) -> DataFrame:
    """Edge u -> v weighted by the races where both were classified and v finished ahead."""
    best = (results.where(F.col("position").isNotNull() & F.col("driver_id").isNotNull())
                   .groupBy("race_id", "driver_id").agg(F.min("position").alias("pos")))
    pairs = pairs_within(best, ["race_id"], "pos")
    a_behind = pairs.where(F.col("__b") < F.col("__a")).select(
        F.col("driver_a").alias("src"), F.col("driver_b").alias("dst"))
    b_behind = pairs.where(F.col("__a") < F.col("__b")).select(
        F.col("driver_b").alias("src"), F.col("driver_a").alias("dst"))
    return a_behind.unionByName(b_behind).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("weight"))


def pagerank(spark: SparkSession, nodes: DataFrame, edges: DataFrame, damping: float = 0.85,
             tol: float = 1e-11, max_rounds: int = 300, checkpoint_every: int = 1) -> DataFrame:
    """Weighted PageRank fixed point by power iteration.

    Each node passes ``damping`` of its score along its out-edges in
    proportion to their weights; nodes without out-edges spread it over all
    nodes; every node also receives ``(1 - damping) / N``.  Stops when the
    total change of a round is below ``tol``.  Scores are written out every
    ``checkpoint_every`` rounds (every round by default: an unwritten round
    would be recomputed by every later action).
    """
    rounds = _Rounds(spark, "pagerank")
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "node BIGINT, score DOUBLE")
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("__w"))
    share = rounds.keep(edges.join(out_w, "src")
                        .select("src", "dst", (F.col("weight") / F.col("__w")).alias("p")))
    has_out = rounds.keep(out_w.select(F.col("src").alias("node"), F.lit(True).alias("has_out")))
    nodes = rounds.keep(nodes.join(has_out, "node", "left")
                        .select("node", F.coalesce("has_out", F.lit(False)).alias("has_out")))
    scores = rounds.keep(nodes.select("node", "has_out", F.lit(1.0 / n).alias("score")))
    dangling = scores.where(~F.col("has_out")).agg(F.sum("score")).collect()[0][0] or 0.0
    for i in range(1, max_rounds + 1):
        flow = (share.join(scores.select(F.col("node").alias("src"), "score"), "src")
                     .groupBy(F.col("dst").alias("node"))
                     .agg(F.sum(F.col("p") * F.col("score")).alias("__in")))
        base = (1.0 - damping) / n + damping * dangling / n
        new = nodes.join(flow, "node", "left").select(
            "node", "has_out", (F.lit(base) + F.lit(damping) * F.coalesce("__in", F.lit(0.0))).alias("score"))
        if i % checkpoint_every == 0:
            new = rounds.keep(new)
        # One action per round: the change and the next round's dangling mass.
        stats = (new.alias("a").join(scores.alias("b"), "node")
                    .agg(F.sum(F.abs(F.col("a.score") - F.col("b.score"))).alias("change"),
                         F.sum(F.when(~F.col("a.has_out"), F.col("a.score"))).alias("dangling"))
                    .collect()[0])
        scores = new
        dangling = stats["dangling"] or 0.0
        if (stats["change"] or 0.0) < tol:
            return scores.select("node", "score")
    raise RuntimeError(f"PageRank did not settle in {max_rounds} rounds")


def driver_pagerank(spark: SparkSession, results: DataFrame) -> DataFrame:
    nodes = (results.where(F.col("position").isNotNull() & F.col("driver_id").isNotNull())
                    .select(F.col("driver_id").alias("node")).distinct())
    scores = pagerank(spark, nodes, beat_edges(results))
    return scores.select(F.col("node").alias("driver_id"), "score")
