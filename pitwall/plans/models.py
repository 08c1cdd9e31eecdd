"""Learned models: finishing position, retirement risk and lap pace.

All three are Spark ML pipelines trained on seasons up to 2019; the first two
are applied to 2020 and 2021, the last to every season.  Features about form use only earlier races: a driver's
(or team's) figures from earlier seasons plus the season so far before
the race, computed with windows per driver and season (bounded groups) and
running totals over per-season summaries, so no task holds a driver's whole
career.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.joins import join_on_keys
from pitwall.operators.scan import materialize
from pitwall.plans.laps import qualifying_gap_to_pole
from pitwall.plans.results_stats import with_season
from pitwall.session import new_run_dir

TRAIN_LAST_SEASON = 2019
SCORED_SEASONS = (2020, 2021)


def _history(r: DataFrame, who: str, value: str, prefix: str, prior: float,
             weight: float = 5.0) -> DataFrame:
    """Career-to-date mean of ``value`` for ``who`` before each result, shrunk toward ``prior``.

    ``r`` has one row per result with ``race_year``, ``date``, ``race_id`` and
    ``result_id``.  Earlier seasons come from per-season totals accumulated
    over seasons (one row per season); the current season from
    the totals of its earlier dates.  Returns ``result_id``, ``{prefix}_n`` (earlier
    results) and ``{prefix}_mean``.
    """
    v = F.col(value).cast("double")
    season = r.groupBy(who, "race_year").agg(F.sum(v).alias("__s"), F.count(v).alias("__c"))
    ws = (Window.partitionBy(who).orderBy(F.col("race_year").asc_nulls_last())
                .rowsBetween(Window.unboundedPreceding, -1))
    season = season.select(who, "race_year", F.coalesce(F.sum("__s").over(ws), F.lit(0.0)).alias("__ps"),
                           F.coalesce(F.sum("__c").over(ws), F.lit(0)).alias("__pc"))
    sofar = _before_each(r, who, v)
    j = join_on_keys(sofar, season, [who, "race_year"])
    n = F.col("__pc") + F.col("__sc")
    mean = (F.col("__ps") + F.col("__ss") + F.lit(weight * prior)) / (n + F.lit(weight))
    return j.select("result_id", n.cast("double").alias(f"{prefix}_n"), mean.alias(f"{prefix}_mean"))


def _season_so_far(r: DataFrame, who: str, value: str, prefix: str, prior: float,
                   weight: float = 5.0) -> DataFrame:
    """Mean of ``value`` for ``who`` in the same season before each result, shrunk toward ``prior``.

    Reliability and form change from season to season, so the current
    season's record carries its own signal.
    """
    v = F.col(value).cast("double")
    sofar = _before_each(r, who, v)
    s, n = F.col("__ss"), F.col("__sc")
    return sofar.select("result_id", ((s + F.lit(weight * prior)) / (n + F.lit(weight))).alias(f"{prefix}_season"))


def _before_each(r: DataFrame, who: str, v) -> DataFrame:
    """Sum (``__ss``) and count (``__sc``) of ``v`` over ``who``'s results on earlier dates of the same season.

    Other results of the same race day are not known before the race.  Values
    are summed per date first, so a window holds at most a season's dates.
    """
    keys = [who, "race_year", "date"]
    days = r.groupBy(*keys).agg(F.sum(v).alias("__s"), F.count(v).alias("__c"))
    before = (Window.partitionBy(who, "race_year").orderBy(F.col("date").asc_nulls_last())
                    .rowsBetween(Window.unboundedPreceding, -1))
    days = days.select(*keys, F.coalesce(F.sum("__s").over(before), F.lit(0.0)).alias("__ss"),
                       F.coalesce(F.sum("__c").over(before), F.lit(0)).alias("__sc"))
    return join_on_keys(r.select("result_id", *keys), days, keys)


def _fill(df: DataFrame, cols: list[str], default: float) -> DataFrame:
    for c in cols:
        df = df.withColumn(c, F.coalesce(F.col(c).cast("double"), F.lit(default)))
    return df


def finishing_position_model(results: DataFrame, races: DataFrame, qualifying: DataFrame,
                             seed: int = 7) -> DataFrame:
    """Predict a classified finishing position; score 2020-2021.

    Features: grid, best qualifying gap to pole (%), circuit, and the
    driver's and team's mean finishing position over their earlier races.  Gradient-boosted trees; returns result_id, actual, predicted.
    """
    # Written once: every feature is joined from these rows, which would else be derived anew for each.
    ex = materialize(with_season(results, races, ["date", "circuit_id"])
                     .where(F.col("position").isNotNull() & (F.col("grid") > 0)), "classified")
    gap = (qualifying_gap_to_pole(qualifying).groupBy("race_id", "driver_id")
           .agg(F.min("gap_pct").alias("quali_gap")))
    prior = ex.where(F.col("race_year") <= TRAIN_LAST_SEASON).agg(F.avg("position")).collect()[0][0] or 10.0
    feats = (ex.join(gap, ["race_id", "driver_id"], "left")
               .join(_history(ex, "driver_id", "position", "drv", float(prior)), "result_id", "left")
               .join(_history(ex, "constructor_id", "position", "team", float(prior)), "result_id", "left"))
    feats = _fill(feats, ["quali_gap"], 5.0)
    feats = feats.withColumn("circuit", F.coalesce(F.col("circuit_id").cast("string"), F.lit("?")))
    stages = [
        StringIndexer(inputCol="circuit", outputCol="circuit_ix", handleInvalid="keep"),
        VectorAssembler(inputCols=["grid", "quali_gap", "circuit_ix", "drv_mean", "drv_n",
                                   "team_mean", "team_n"], outputCol="features"),
        GBTRegressor(featuresCol="features", labelCol="label", maxIter=40, maxDepth=4,
                     maxBins=128, seed=seed),
    ]
    # Written once: fitting reads the features many times.
    data = materialize(feats.withColumn("label", F.col("position").cast("double")), "position-features")
    train = data.where(F.col("race_year") <= TRAIN_LAST_SEASON)
    if not train.limit(1).collect():
        return data.limit(0).select("result_id", F.col("position").cast("int").alias("actual"),
                                    F.lit(None).cast("double").alias("predicted"))
    model = Pipeline(stages=stages).fit(train)
    scored = model.transform(data.where(F.col("race_year").isin(list(SCORED_SEASONS))))
    return scored.select("result_id", F.col("position").cast("int").alias("actual"),
                         F.col("prediction").alias("predicted"))


def retirement_risk_model(results: DataFrame, races: DataFrame) -> DataFrame:
    """Probability that a start ends unclassified; score 2020-2021.

    Features known before the race: season, grid (and pit-lane start), the
    circuit's, driver's and team's unclassified rate over their earlier races
    (shrunk toward the training base rate, as log-odds), the driver's and
    team's rate earlier in the same season (reliability moves from season to
    season), and the driver's and team's mean points over earlier races.  Logistic regression; returns result_id, label, probability.
    """
    # Written once: every feature is joined from these rows, which would else be derived anew for each.
    ex = materialize(with_season(results, races, ["date", "circuit_id"])
                     .withColumn("label", F.col("position").isNull().cast("int")), "starts")
    train = ex.where(F.col("race_year") <= TRAIN_LAST_SEASON)
    stats = train.agg(F.avg("label"), F.avg("points")).collect()[0]
    base_rate, base_pts = float(stats[0] or 0.0), float(stats[1] or 0.0)
    feats = (ex.join(_history(ex, "driver_id", "label", "drv", base_rate), "result_id", "left")
               .join(_history(ex, "constructor_id", "label", "team", base_rate), "result_id", "left")
               .join(_history(ex, "circuit_id", "label", "circ", base_rate, 20.0), "result_id", "left")
               .join(_history(ex, "driver_id", "points", "drvpts", base_pts), "result_id", "left")
               .join(_history(ex, "constructor_id", "points", "teampts", base_pts), "result_id", "left")
               .join(_season_so_far(ex, "constructor_id", "label", "teamret", base_rate), "result_id", "left")
               .join(_season_so_far(ex, "driver_id", "label", "drvret", base_rate), "result_id", "left"))

    def logit(c):
        return F.log(F.col(c) / (1 - F.col(c)))

    feats = (feats.withColumn("drv_logit", logit("drv_mean"))
                  .withColumn("team_logit", logit("team_mean"))
                  .withColumn("circ_logit", logit("circ_mean"))
                  .withColumn("team_season_logit", logit("teamret_season"))
                  .withColumn("drv_season_logit", logit("drvret_season"))
                  .withColumn("grid_d", F.coalesce(F.col("grid").cast("double"), F.lit(0.0)))
                  .withColumn("pit_start", (F.col("grid_d") <= 0).cast("double"))
                  .withColumn("season", F.col("race_year").cast("double") - 2000.0))
    stages = [
        VectorAssembler(inputCols=["season", "grid_d", "pit_start", "circ_logit", "drv_logit",
                                   "team_logit", "drvpts_mean", "teampts_mean",
                                   "team_season_logit", "drv_season_logit"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.001, maxIter=100),
    ]
    data = materialize(feats.withColumn("label", F.col("label").cast("double")), "retirement-features")
    train = data.where(F.col("race_year") <= TRAIN_LAST_SEASON)
    if train.select("label").distinct().count() < 2:
        return data.limit(0).select("result_id", F.col("label").cast("int").alias("label"),
                                    F.lit(None).cast("double").alias("probability"))
    # A model just fitted carries its training summary, and with it the session, which cannot go to the
    # tasks once it has observed metrics of any query.  A stored model has no summary.
    stored = new_run_dir(data.sparkSession, "retirement-model")
    Pipeline(stages=stages).fit(train).save(stored)
    scored = PipelineModel.load(stored).transform(data.where(F.col("race_year").isin(list(SCORED_SEASONS))))
    return scored.select("result_id", F.col("label").cast("int").alias("label"),
                         vector_to_array("probability")[1].alias("probability"))


def with_gap_ahead(lap_times: DataFrame) -> DataFrame:
    """``lap_times`` plus ``gap_ahead_ms``: time to the car ahead when the lap began.

    NULL for the leader and on a driver's first lap.  Windows hold one
    driver's laps of a race or one lap of its field.
    """
    own = Window.partitionBy("race_id", "driver_id").orderBy("lap")
    field = Window.partitionBy("race_id", "lap").orderBy("__elapsed", "driver_id")
    so_far = own.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (lap_times.withColumn("__elapsed", F.sum("milliseconds").over(so_far))
                     .withColumn("__gap", F.col("__elapsed") - F.lag("__elapsed").over(field))
                     .withColumn("gap_ahead_ms", F.lag("__gap").over(own)).drop("__elapsed", "__gap"))


def with_stint_age(lap_times: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """``lap_times`` plus ``stint_age``: laps since the first one after the driver's last stop.

    The stops of a race come as one map per race, so laps that lie together by
    race are not moved again.
    """
    stops = (pit_stops.where("driver_id IS NOT NULL AND lap IS NOT NULL")
             .groupBy("race_id", "driver_id").agg(F.collect_set("lap").alias("laps"))
             .groupBy("race_id").agg(F.map_from_entries(F.collect_list(F.struct("driver_id", "laps"))).alias("__stops")))
    before = F.filter(F.col("__stops")[F.col("driver_id")], lambda stop: stop < F.col("lap"))
    own = Window.partitionBy("race_id", "driver_id").orderBy("lap")
    so_far = own.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Laps without a number come first and belong to no stint.
    stint = F.when(F.col("lap").isNull(), -1).otherwise(F.coalesce(F.array_size(before), F.lit(0)))
    opens = F.when(F.col("__stint") > F.coalesce(F.lag("__stint").over(own), F.lit(-1)), F.col("lap"))
    return (lap_times.join(stops, "race_id", "left").withColumn("__stint", stint).drop("__stops")
                     .withColumn("__opens", opens)
                     .withColumn("stint_age", F.col("lap") - F.max("__opens").over(so_far)).drop("__stint", "__opens"))


def lap_time_model(lap_times: DataFrame, pit_stops: DataFrame, races: DataFrame,
                   results: DataFrame) -> DataFrame:
    """Each driver's pure pace per race: lap time the model cannot explain by conditions.

    Lap times are taken relative to the race's median lap (which absorbs
    circuit and season level).  A linear model learns the relative time from
    circuit, season, lap number, stint age (laps since the last stop) and
    traffic (how close the car ahead was when the lap began) on pre-2020 laps;
    laps at least half again slower than the driver's median (pit laps,
    incidents) are not learnt from.  Pure pace is the median residual of all
    the driver's laps in the race, in milliseconds at the race median: negative
    is quicker than the conditions predict.  Every season is scored.

    Columns: race_id, race_year, driver_id, constructor_id, laps,
    pace_delta_ms, pace_rank (1 = quickest in the race).
    """
    # Laps come together by race, and every step up to the features keeps them there.
    laps = with_stint_age(lap_times.select("race_id", "driver_id", "lap", "milliseconds"), pit_stops)
    timed = with_gap_ahead(laps.where(F.col("milliseconds").isNotNull()))
    known = (timed.withColumn("drv_med", F.percentile("milliseconds", 0.5).over(Window.partitionBy("race_id", "driver_id")))
                  .withColumn("race_med", F.percentile_approx("milliseconds", 0.5, 10_000).over(Window.partitionBy("race_id")))
                  .where("driver_id IS NOT NULL AND lap IS NOT NULL")
                  .join(races.select("race_id", "race_year", "circuit_id"), "race_id"))
    # Written once, as fitting reads the features many times, and as whole numbers, which take little room.
    data = materialize(known.select("race_id", "race_year", "circuit_id", "driver_id", "lap", "stint_age", "gap_ahead_ms",
                                    "milliseconds", "race_med",
                                    (F.col("milliseconds") < 1.5 * F.col("drv_med")).alias("steady")), "lap-features")
    data = data.select("race_id", "race_year", "driver_id", "race_med", "steady", F.col("stint_age").cast("double"),
                       (F.col("milliseconds") / F.col("race_med")).alias("label"),
                       F.col("lap").cast("double").alias("lap_d"),
                       F.coalesce(1 / (1 + F.greatest(F.col("gap_ahead_ms") / 1000.0, F.lit(0.0))), F.lit(0.0)).alias("traffic"),
                       (F.coalesce("race_year", F.lit(2000)).cast("double") - 2000.0).alias("season"),
                       F.coalesce(F.col("circuit_id").cast("string"), F.lit("?")).alias("circuit"))
    stages = [
        StringIndexer(inputCol="circuit", outputCol="circuit_ix", handleInvalid="keep"),
        OneHotEncoder(inputCols=["circuit_ix"], outputCols=["circuit_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=["circuit_vec", "season", "lap_d", "stint_age", "traffic"],
                        outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="label", regParam=0.001),
    ]
    train = data.where((F.col("race_year") <= TRAIN_LAST_SEASON) & F.col("steady"))
    if not train.limit(1).collect():
        return data.limit(0).select("race_id", "race_year", "driver_id",
                                    F.lit(None).cast("bigint").alias("constructor_id"),
                                    F.lit(0).cast("bigint").alias("laps"),
                                    F.lit(None).cast("double").alias("pace_delta_ms"),
                                    F.lit(None).cast("int").alias("pace_rank"))
    scored = Pipeline(stages=stages).fit(train).transform(data)
    team = results.groupBy("race_id", "driver_id").agg(F.min_by("constructor_id", "result_id").alias("constructor_id"))
    pace = (scored.groupBy("race_id", "race_year", "driver_id").agg(
        F.count(F.lit(1)).alias("laps"),
        F.percentile((F.col("label") - F.col("prediction")) * F.col("race_med"), 0.5).alias("pace_delta_ms"))
        .join(team, ["race_id", "driver_id"], "left"))
    w = Window.partitionBy("race_id").orderBy("pace_delta_ms")
    return pace.withColumn("pace_rank", F.rank().over(w).cast("int")).select(
        "race_id", "race_year", "driver_id", "constructor_id", "laps", "pace_delta_ms", "pace_rank")
