"""How much of the points is owed to the driver and how much to the car.

Every result is explained as the mean plus an effect of its driver plus an
effect of its car (a team in one season), with a penalty on the squares of
all effects (ridge regression with two groups of indicators).  Each driver's
effect follows from the cars' effects, so it is eliminated first.  The linear
system that is left is never written out: conjugate gradients only multiply
it with a vector, which takes two joins and two sums over the pairs of driver
and car, however many there are of either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators.scan import materialize

CAR = ["constructor_id", "race_year"]


def driver_car_effects(spark: SparkSession, results: DataFrame, races: DataFrame,
                       error: float = 1e-6, max_rounds: int = 1000) -> DataFrame:
    """``kind, id, race_year, effect, results`` per driver and per car of a season.

    Minimises the sum of ``(y - mean - driver - car)^2`` plus the sum of the
    squared effects, where y is 11 minus the position in the top ten and else 0.
    No effect is further than ``error`` from the minimiser's.
    """
    scored = (results.join(races.select("race_id", "race_year"), "race_id")
              .where("driver_id IS NOT NULL AND constructor_id IS NOT NULL AND race_year IS NOT NULL")
              .withColumn("y", F.when(F.col("position") <= 10, 11 - F.col("position")).otherwise(0)))
    # One row per driver and car carries all that the fit needs.
    pairs = materialize(scored.groupBy("driver_id", *CAR).agg(F.count(F.lit(1)).alias("n"), F.sum("y").cast("double").alias("y")),
                        "effects-pairs")
    total = pairs.agg(F.sum("y") / F.sum("n")).first()[0]
    if total is None:
        return spark.createDataFrame([], "kind STRING, id BIGINT, race_year INT, effect DOUBLE, results BIGINT")
    pairs = pairs.withColumn("s", F.col("y") - F.lit(total) * F.col("n"))
    drivers = pairs.groupBy("driver_id").agg((F.sum("n") + 1).alias("dn"), F.sum("s").alias("ds"))
    pairs = materialize(pairs.join(drivers, "driver_id"), "effects-pairs")

    cars = pairs.groupBy(*CAR).agg(
        F.sum("n").alias("results"), (F.sum("n") + 1 - F.sum(F.col("n") * F.col("n") / F.col("dn"))).alias("diagonal"),
        F.sum(F.col("s") - F.col("n") * F.col("ds") / F.col("dn")).alias("rest"))
    cars = materialize(cars.withColumns({"effect": F.lit(0.0), "step": F.col("rest") / F.col("diagonal")}), "effects-cars")
    weighed, squared = F.sum(F.col("rest") ** 2 / F.col("diagonal")), F.sum(F.col("rest") ** 2)
    size, rest = cars.agg(weighed, squared).first()
    for _ in range(max_rounds):
        # The penalty keeps every eigenvalue at 1 or more, so the error is at most the length of the rest.
        if rest <= error ** 2:
            break
        by_driver = (pairs.join(cars.select(*CAR, "step"), CAR).groupBy("driver_id")
                          .agg((F.sum(F.col("n") * F.col("step")) / F.first("dn")).alias("moved")))
        by_car = pairs.join(by_driver, "driver_id").groupBy(*CAR).agg(F.sum(F.col("n") * F.col("moved")).alias("moved"))
        cars = materialize(cars.join(by_car, CAR).withColumn("image", (F.col("results") + 1) * F.col("step") - F.col("moved"))
                               .drop("moved"), "effects-cars")
        length = F.lit(size / cars.agg(F.sum(F.col("step") * F.col("image"))).first()[0])
        cars = cars.withColumns({"effect": F.col("effect") + length * F.col("step"),
                                 "rest": F.col("rest") - length * F.col("image")}).drop("image")
        before, (size, rest) = size, cars.agg(weighed, squared).first()
        cars = cars.withColumn("step", F.col("rest") / F.col("diagonal") + F.lit(size / before) * F.col("step"))
    else:
        raise RuntimeError(f"the effects did not settle in {max_rounds} rounds")

    of_drivers = (pairs.join(cars.select(*CAR, "effect"), CAR).groupBy("driver_id")
                  .agg((F.sum(F.col("s") - F.col("n") * F.col("effect")) / F.first("dn")).alias("effect"),
                       F.sum("n").alias("results")))
    return of_drivers.select(F.lit("driver").alias("kind"), F.col("driver_id").alias("id"),
                             F.lit(None).cast("int").alias("race_year"), "effect", "results").unionByName(
        cars.select(F.lit("car").alias("kind"), F.col("constructor_id").alias("id"), "race_year", "effect", "results"))
