"""Lap, pit-stop and qualifying analyses.

Inputs are processed tables after all drops.  A race's laps (drivers times
laps) and a driver's laps in one race are naturally bounded groups, so
windows partitioned by race or by race and driver are safe.  Circuits and
seasons are not bounded (a circuit hosts races every season), so their
minimums and medians are computed with aggregates and joins instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.columns import lap_time_ms
from pitwall.operators.joins import join_on_keys
from pitwall.operators.ranking import exact_median, rank_asc
from pitwall.operators.stats import exact_median_by
from pitwall.plans.reference_sql import over_processed
from pitwall.plans.results_stats import hat_tricks, pairs_within


def fastest_lap_per_race(lap_times: DataFrame) -> DataFrame:
    timed = lap_times.where(F.col("milliseconds").isNotNull())
    best = timed.groupBy("race_id").agg(F.min("milliseconds").alias("milliseconds"))
    return timed.join(best, ["race_id", "milliseconds"]).select("race_id", "driver_id", "lap", "milliseconds")


def lap_pace_per_driver_race(lap_times: DataFrame) -> DataFrame:
    return lap_times.groupBy("race_id", "driver_id").agg(
        F.count(F.lit(1)).alias("laps"), F.count("milliseconds").alias("timed_laps"),
        F.min("milliseconds").alias("best_ms"), F.avg("milliseconds").alias("mean_ms"),
        exact_median("milliseconds").alias("median_ms"),
        F.stddev_samp("milliseconds").alias("stddev_ms"))


def laps_led(lap_times: DataFrame) -> DataFrame:
    return (lap_times.where(F.col("position") == 1).groupBy("race_id", "driver_id")
            .agg(F.count(F.lit(1)).alias("laps_led"), F.min("lap").alias("first_lap_led")))


def laps_around_stops(lap_times: DataFrame, stops: DataFrame) -> DataFrame:
    """All drivers' laps just before and just after any stop of their race (``race_id``, ``driver_lap``).

    Joined by race, by which laps lie together already, so the others are never moved.
    """
    near = stops.groupBy("race_id").agg(F.array_union(F.collect_set(F.col("driver_lap") - 1),
                                                      F.collect_set(F.col("driver_lap") + 1)).alias("__near"))
    return lap_times.join(near, "race_id").where(F.array_contains("__near", F.col("lap"))).drop("__near")


def undercut_attempts(lap_times: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """Stops made earlier than the car directly ahead, and whether the driver then got past.

    The rival is looked up by race, lap and position, so no pairs of a field are formed.
    """
    stops = pit_stops.where("driver_id IS NOT NULL").select("race_id", "driver_id", "stop", F.col("lap").alias("driver_lap"))
    placed = laps_around_stops(lap_times, stops).where("driver_id IS NOT NULL AND position IS NOT NULL").select(
        "race_id", "driver_id", "lap", "position")
    before = stops.withColumn("lap", F.col("driver_lap") - 1).join(placed, ["race_id", "driver_id", "lap"])
    rivals = placed.select("race_id", F.col("driver_id").alias("rival_id"), "lap", (F.col("position") + 1).alias("position"))
    attempts = (before.join(rivals, ["race_id", "lap", "position"])
                .join(stops.select("race_id", F.col("driver_id").alias("rival_id"), "stop",
                                   F.col("driver_lap").alias("rival_lap")), ["race_id", "rival_id", "stop"])
                .where("rival_lap > driver_lap")
                .select("race_id", "driver_id", "rival_id", "stop", "driver_lap", "rival_lap",
                        (F.col("rival_lap") + 1).alias("lap")))
    after = attempts
    for who in ("driver", "rival"):
        after = after.join(placed.select("race_id", F.col("driver_id").alias(f"{who}_id"), "lap",
                                         F.col("position").alias(f"{who}_position")), ["race_id", f"{who}_id", "lap"], "left")
    return after.select("race_id", "driver_id", "rival_id", "stop", "driver_lap", "rival_lap",
                        (F.col("driver_position") < F.col("rival_position")).alias("succeeded"))


def lap_leaders(lap_times: DataFrame) -> DataFrame:
    """The leader of every lap that has exactly one position-1 row, of a known driver."""
    return (lap_times.where(F.col("position") == 1).groupBy("race_id", "lap")
            .agg(F.count(F.lit(1)).alias("__n"), F.min("driver_id").alias("leader"))
            .where((F.col("__n") == 1) & F.col("leader").isNotNull()).drop("__n"))


def lead_changes(lap_times: DataFrame) -> DataFrame:
    leaders = lap_leaders(lap_times)
    w = Window.partitionBy("race_id").orderBy(F.col("lap").asc_nulls_last())
    changes = leaders.withColumn("__prev", F.lag("leader").over(w))
    return changes.groupBy("race_id").agg(
        F.count(F.when(F.col("__prev").isNotNull() & ~F.col("__prev").eqNullSafe(F.col("leader")), 1))
         .alias("lead_changes"),
        F.countDistinct("leader").alias("leaders"))


def position_changes(lap_times: DataFrame) -> DataFrame:
    w = Window.partitionBy("race_id", "driver_id").orderBy("lap")
    prev = (lap_times.withColumn("__prev_lap", F.lag("lap").over(w))
                     .withColumn("__prev_pos", F.lag("position").over(w)))
    ok = (F.col("__prev_lap") == F.col("lap") - 1) & F.col("__prev_pos").isNotNull() & F.col("position").isNotNull()
    diff = F.when(ok, F.col("__prev_pos") - F.col("position"))
    return prev.groupBy("race_id", "driver_id").agg(
        F.coalesce(F.sum(F.when(diff > 0, diff)), F.lit(0)).cast("bigint").alias("places_gained"),
        F.coalesce(F.sum(F.when(diff < 0, -diff)), F.lit(0)).cast("bigint").alias("places_lost"))


def gap_to_leader(lap_times: DataFrame) -> DataFrame:
    """Elapsed time after each lap and the gap to the quickest elapsed time at that lap."""
    w = (Window.partitionBy("race_id", "driver_id").orderBy("lap")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    counted = F.when((F.col("lap") >= 1) & F.col("milliseconds").isNotNull(), 1).otherwise(0)
    run = (lap_times.withColumn("__timed", F.sum(counted).over(w))
                    .withColumn("__sum", F.sum(F.when(F.col("lap") >= 1, F.col("milliseconds").cast("bigint"))).over(w)))
    elapsed = F.when((F.col("lap") >= 1) & (F.col("__timed") == F.col("lap")), F.col("__sum"))
    run = run.withColumn("elapsed_ms", elapsed.cast("bigint"))
    wl = Window.partitionBy("race_id", "lap")
    return run.select("race_id", "driver_id", "lap", "elapsed_ms",
                      (F.col("elapsed_ms") - F.min("elapsed_ms").over(wl)).cast("bigint").alias("gap_ms"))


def pit_stop_summary(pit_stops: DataFrame) -> DataFrame:
    return pit_stops.groupBy("race_id", "driver_id").agg(
        F.count(F.lit(1)).alias("stops"), F.sum("milliseconds").cast("bigint").alias("total_ms"),
        F.min("milliseconds").alias("fastest_ms"), F.max("lap").alias("last_stop_lap"))


def pit_crew_ranking(pit_stops: DataFrame, results: DataFrame, races: DataFrame) -> DataFrame:
    """Teams per season by median stationary time (rank 1 = quickest median)."""
    team = results.groupBy("race_id", "driver_id").agg(
        F.min_by("constructor_id", "result_id").alias("constructor_id"))
    stops = (pit_stops.where(F.col("milliseconds").isNotNull())
                      .join(team, ["race_id", "driver_id"])
                      .join(races.select("race_id", "race_year"), "race_id"))
    counts = stops.groupBy("race_year", "constructor_id").agg(F.count(F.lit(1)).alias("stops"))
    med = exact_median_by(stops, ["race_year", "constructor_id"], "milliseconds", "median_ms")
    out = join_on_keys(counts, med, ["race_year", "constructor_id"])
    # One row per team and season; teams are a fixed set, so a season's
    # ranking is a small group.
    return rank_asc(out, "median_ms", ["race_year"], bounded=True).select(
        "race_year", "constructor_id", "stops", "median_ms", "rank")


def stint_lengths(lap_times: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """Stints between pit stops; stint of lap L = 1 + number of distinct pit laps before L."""
    marks = (pit_stops.where(F.col("lap").isNotNull()).select("race_id", "driver_id", "lap").distinct()
                      .withColumn("__mark", F.lit(1)).withColumn("milliseconds", F.lit(None).cast("int")))
    laps = lap_times.select("race_id", "driver_id", "lap", "milliseconds").withColumn("__mark", F.lit(0))
    both = laps.unionByName(marks)
    w = (Window.partitionBy("race_id", "driver_id").orderBy("lap", "__mark")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    tagged = both.withColumn("stint", (F.sum("__mark").over(w) + 1).cast("int")).where(F.col("__mark") == 0)
    return tagged.groupBy("race_id", "driver_id", "stint").agg(
        F.min("lap").alias("first_lap"), F.max("lap").alias("last_lap"),
        F.count(F.lit(1)).alias("laps"), F.avg("milliseconds").alias("mean_ms"))


def circuit_lap_records(lap_times: DataFrame, races: DataFrame) -> DataFrame:
    laps = (lap_times.where(F.col("milliseconds").isNotNull())
                     .join(races.select("race_id", "circuit_id", "race_year"), "race_id"))
    best = laps.groupBy("circuit_id").agg(F.min("milliseconds").alias("milliseconds"))
    # ``best`` has one row per circuit; AQE sees its real size after the
    # aggregate and broadcasts it instead of shuffling the lap rows.
    return (join_on_keys(laps, best, ["circuit_id", "milliseconds"])
                .select("circuit_id", "race_id", "race_year", "driver_id", "lap", "milliseconds"))


def lap_time_outliers(lap_times: DataFrame, factor: float = 1.5) -> DataFrame:
    timed = lap_times.where(F.col("milliseconds").isNotNull())
    med = timed.groupBy("race_id", "driver_id").agg(exact_median("milliseconds").alias("median_ms"))
    j = join_on_keys(timed, med, ["race_id", "driver_id"])
    return (j.where(F.col("milliseconds") >= F.lit(factor) * F.col("median_ms"))
             .select("race_id", "driver_id", "lap", "milliseconds", "median_ms",
                     (F.col("milliseconds") / F.col("median_ms")).alias("ratio")))


def grand_slams(qualifying: DataFrame, results: DataFrame, lap_times: DataFrame) -> DataFrame:
    """Hat tricks where the driver alone led every lap from 1 to the race's last lap."""
    last = lap_times.groupBy("race_id").agg(F.max("lap").alias("laps"))
    led = (lap_leaders(lap_times).join(last, "race_id")
           .where(F.col("lap").between(1, F.col("laps")))
           .groupBy("race_id", F.col("leader").alias("driver_id"), "laps")
           .agg(F.count(F.lit(1)).alias("__led")))
    slams = led.where(F.col("__led") == F.col("laps")).select("race_id", "driver_id", "laps")
    return hat_tricks(qualifying, results).join(slams, ["race_id", "driver_id"]).select(
        "race_id", "driver_id", F.col("laps").cast("int"))


def qualifying_gap_to_pole(qualifying: DataFrame) -> DataFrame:
    best = F.least(lap_time_ms("q1"), lap_time_ms("q2"), lap_time_ms("q3"))
    q = qualifying.select("qualify_id", "race_id", "driver_id", best.alias("best_ms"))
    w = Window.partitionBy("race_id")
    q = q.withColumn("pole_ms", F.min("best_ms").over(w))
    return q.withColumn("gap_pct", 100.0 * (F.col("best_ms") - F.col("pole_ms")) / F.col("pole_ms"))


def qualifying_head_to_head(qualifying: DataFrame, races: DataFrame) -> DataFrame:
    best = (qualifying.where(F.col("position").isNotNull())
            .join(races.select("race_id", "race_year"), "race_id")
            .groupBy("race_year", "race_id", "constructor_id", "driver_id")
            .agg(F.min("position").alias("pos")))
    pairs = pairs_within(best, ["race_id", "constructor_id"], "pos", ["race_year"])
    return pairs.groupBy("race_year", "constructor_id", "driver_a", "driver_b").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count(F.when(F.col("__a") < F.col("__b"), 1)).alias("a_ahead"),
        F.count(F.when(F.col("__b") < F.col("__a"), 1)).alias("b_ahead"))


def lap_time_consistency(lap_times: DataFrame) -> DataFrame:
    """Lap rows whose time text disagrees with their milliseconds."""
    parsed = lap_times.withColumn("parsed_ms", lap_time_ms("time"))
    # Named once, as Spark parses the text anew for each mention.
    return parsed.where(~F.col("parsed_ms").eqNullSafe(F.col("milliseconds"))).select("race_id", "driver_id", "lap", "time", "milliseconds", "parsed_ms")


# ---------------------------------------------------------------------------
# Approximate and sampled answers
# ---------------------------------------------------------------------------

def approx_distinct_drivers_per_circuit(results: DataFrame, races: DataFrame,
                                        rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct drivers per circuit (relative error ``rsd``)."""
    r = results.join(races.select("race_id", "circuit_id"), "race_id")
    return r.groupBy("circuit_id").agg(
        F.approx_count_distinct("driver_id", rsd).cast("double").alias("drivers"))


def approx_lap_quantiles(lap_times: DataFrame, races: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile lap times per circuit and season.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about
    1/accuracy), merged across partitions, so large groups cost no more memory.
    """
    laps = (lap_times.where(F.col("milliseconds").isNotNull())
                     .join(races.select("race_id", "circuit_id", "race_year"), "race_id"))
    q = F.percentile_approx("milliseconds", [0.1, 0.5, 0.9], accuracy)
    out = laps.groupBy("circuit_id", "race_year").agg(q.alias("__q"))
    return out.select("circuit_id", "race_year", F.col("__q")[0].cast("double").alias("p10"),
                      F.col("__q")[1].cast("double").alias("p50"),
                      F.col("__q")[2].cast("double").alias("p90"))


def sampled_circuit_pace(lap_times: DataFrame, races: DataFrame, seed: int = 42,
                         fraction: float = 0.01) -> DataFrame:
    """Mean lap time per circuit from a seeded Bernoulli sample of lap rows.

    A row is in the sample when a hash of its key and the seed falls below
    ``fraction``; the same seed gives the same sample whatever the
    partitioning, and the filter runs before any shuffle.
    """
    h = F.xxhash64("race_id", "driver_id", "lap", F.lit(seed))
    picked = lap_times.where(F.col("milliseconds").isNotNull() &
                             (F.pmod(h, F.lit(1_000_000)) < F.lit(int(fraction * 1_000_000))))
    r = picked.join(races.select("race_id", "circuit_id"), "race_id")
    return r.groupBy("circuit_id").agg(F.count(F.lit(1)).alias("sampled_laps"),
                                       F.avg("milliseconds").alias("mean_ms"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the processed tables, for tests
# ---------------------------------------------------------------------------

FASTEST_LAP_PER_RACE_SQL = over_processed("""
SELECT race_id, driver_id, lap, milliseconds FROM p_lap_times
WHERE milliseconds IS NOT NULL
QUALIFY milliseconds = min(milliseconds) OVER (PARTITION BY race_id)""", "p_lap_times")

LAP_PACE_PER_DRIVER_RACE_SQL = over_processed("""
SELECT race_id, driver_id, count(*) AS laps, count(milliseconds) AS timed_laps,
       min(milliseconds) AS best_ms, avg(milliseconds) AS mean_ms,
       CAST(quantile_cont(milliseconds, 0.5) AS DOUBLE) AS median_ms,
       stddev_samp(milliseconds) AS stddev_ms
FROM p_lap_times GROUP BY race_id, driver_id""", "p_lap_times")

LAPS_LED_SQL = over_processed("""
SELECT race_id, driver_id, count(*) AS laps_led, min(lap) AS first_lap_led
FROM p_lap_times WHERE position = 1 GROUP BY race_id, driver_id""", "p_lap_times")

_LEADERS = """leaders AS (SELECT race_id, lap, min(driver_id) AS leader FROM p_lap_times WHERE position = 1
                          GROUP BY race_id, lap HAVING count(*) = 1 AND min(driver_id) IS NOT NULL)"""

LEAD_CHANGES_SQL = over_processed(f"""
WITH {_LEADERS},
seq AS (SELECT race_id, leader, lag(leader) OVER (PARTITION BY race_id ORDER BY lap) AS prev FROM leaders)
SELECT race_id, count(*) FILTER (WHERE prev IS NOT NULL AND prev <> leader) AS lead_changes,
       count(DISTINCT leader) AS leaders
FROM seq GROUP BY race_id""", "p_lap_times")

POSITION_CHANGES_SQL = over_processed("""
SELECT a.race_id, a.driver_id,
       coalesce(sum(CASE WHEN b.position - a.position > 0 THEN b.position - a.position END), 0) AS places_gained,
       coalesce(sum(CASE WHEN a.position - b.position > 0 THEN a.position - b.position END), 0) AS places_lost
FROM p_lap_times a LEFT JOIN p_lap_times b
  ON b.race_id = a.race_id AND b.driver_id IS NOT DISTINCT FROM a.driver_id AND b.lap = a.lap - 1
GROUP BY a.race_id, a.driver_id""", "p_lap_times")

GAP_TO_LEADER_SQL = over_processed("""
WITH e AS (SELECT a.race_id, a.driver_id, a.lap,
                  CASE WHEN a.lap >= 1 AND (SELECT count(*) FROM p_lap_times b
                        WHERE b.race_id = a.race_id AND b.driver_id IS NOT DISTINCT FROM a.driver_id
                          AND b.lap BETWEEN 1 AND a.lap AND b.milliseconds IS NOT NULL) = a.lap
                       THEN (SELECT sum(b.milliseconds) FROM p_lap_times b
                        WHERE b.race_id = a.race_id AND b.driver_id IS NOT DISTINCT FROM a.driver_id
                          AND b.lap BETWEEN 1 AND a.lap) END AS elapsed_ms
           FROM p_lap_times a)
SELECT race_id, driver_id, lap, CAST(elapsed_ms AS BIGINT) AS elapsed_ms,
       CAST(elapsed_ms - min(elapsed_ms) OVER (PARTITION BY race_id, lap) AS BIGINT) AS gap_ms
FROM e""", "p_lap_times")

PIT_STOP_SUMMARY_SQL = over_processed("""
SELECT race_id, driver_id, count(*) AS stops, CAST(sum(milliseconds) AS BIGINT) AS total_ms,
       min(milliseconds) AS fastest_ms, max(lap) AS last_stop_lap
FROM p_pit_stops GROUP BY race_id, driver_id""", "p_pit_stops")

PIT_CREW_RANKING_SQL = over_processed("""
WITH team AS (SELECT race_id, driver_id, constructor_id FROM p_results
              QUALIFY row_number() OVER (PARTITION BY race_id, driver_id ORDER BY result_id) = 1),
s AS (SELECT ra.race_year, t.constructor_id, p.milliseconds FROM p_pit_stops p
      JOIN team t ON t.race_id = p.race_id AND t.driver_id = p.driver_id
      JOIN p_races ra ON ra.race_id = p.race_id WHERE p.milliseconds IS NOT NULL),
agg AS (SELECT race_year, constructor_id, count(*) AS stops,
               CAST(quantile_cont(milliseconds, 0.5) AS DOUBLE) AS median_ms FROM s GROUP BY race_year, constructor_id)
SELECT race_year, constructor_id, stops, median_ms,
       CAST(rank() OVER (PARTITION BY race_year ORDER BY median_ms) AS INTEGER) AS rank FROM agg""",
                                      "p_pit_stops", "p_results", "p_races")

STINT_LENGTHS_SQL = over_processed("""
WITH pits AS (SELECT DISTINCT race_id, driver_id, lap FROM p_pit_stops WHERE lap IS NOT NULL),
tagged AS (SELECT l.race_id, l.driver_id, l.lap, l.milliseconds,
                  CAST(1 + (SELECT count(*) FROM pits p WHERE p.race_id = l.race_id
                            AND p.driver_id IS NOT DISTINCT FROM l.driver_id AND p.lap < l.lap) AS INTEGER) AS stint
           FROM p_lap_times l)
SELECT race_id, driver_id, stint, min(lap) AS first_lap, max(lap) AS last_lap, count(*) AS laps,
       avg(milliseconds) AS mean_ms
FROM tagged GROUP BY race_id, driver_id, stint""", "p_lap_times", "p_pit_stops")

CIRCUIT_LAP_RECORDS_SQL = over_processed("""
SELECT ra.circuit_id, l.race_id, ra.race_year, l.driver_id, l.lap, l.milliseconds
FROM p_lap_times l JOIN p_races ra USING (race_id) WHERE l.milliseconds IS NOT NULL
QUALIFY l.milliseconds = min(l.milliseconds) OVER (PARTITION BY ra.circuit_id)""", "p_lap_times", "p_races")

LAP_TIME_OUTLIERS_SQL = over_processed("""
WITH m AS (SELECT race_id, driver_id, CAST(quantile_cont(milliseconds, 0.5) AS DOUBLE) AS median_ms
           FROM p_lap_times WHERE milliseconds IS NOT NULL GROUP BY race_id, driver_id)
SELECT l.race_id, l.driver_id, l.lap, l.milliseconds, m.median_ms, l.milliseconds / m.median_ms AS ratio
FROM p_lap_times l JOIN m ON m.race_id IS NOT DISTINCT FROM l.race_id AND m.driver_id IS NOT DISTINCT FROM l.driver_id
WHERE l.milliseconds IS NOT NULL AND l.milliseconds >= 1.5 * m.median_ms""", "p_lap_times")

GRAND_SLAMS_SQL = over_processed(f"""
WITH {_LEADERS},
last AS (SELECT race_id, max(lap) AS laps FROM p_lap_times GROUP BY race_id),
hat AS (SELECT DISTINCT r.race_id, r.driver_id FROM p_results r
        WHERE r.position = 1 AND r.rank = 1 AND EXISTS (SELECT 1 FROM p_qualifying q
              WHERE q.race_id = r.race_id AND q.driver_id = r.driver_id AND q.position = 1))
SELECT h.race_id, h.driver_id, CAST(t.laps AS INTEGER) AS laps
FROM hat h JOIN last t ON t.race_id = h.race_id
WHERE (SELECT count(*) FROM leaders x WHERE x.race_id = h.race_id AND x.leader = h.driver_id
       AND x.lap BETWEEN 1 AND t.laps) = t.laps""", "p_lap_times", "p_results", "p_qualifying")

_MS = "CASE WHEN regexp_full_match({c}, '[0-9]+:[0-5][0-9][.][0-9]{{3}}') THEN CAST(split_part({c}, ':', 1) AS BIGINT) * 60000 + CAST(substr(split_part({c}, ':', 2), 1, 2) AS BIGINT) * 1000 + CAST(substr(split_part({c}, ':', 2), 4, 3) AS BIGINT) END"

QUALIFYING_GAP_TO_POLE_SQL = over_processed(f"""
WITH b AS (SELECT qualify_id, race_id, driver_id,
                  CAST(least({_MS.format(c='q1')}, {_MS.format(c='q2')}, {_MS.format(c='q3')}) AS INTEGER) AS best_ms
           FROM p_qualifying)
SELECT qualify_id, race_id, driver_id, best_ms, min(best_ms) OVER (PARTITION BY race_id) AS pole_ms,
       100.0 * (best_ms - min(best_ms) OVER (PARTITION BY race_id)) / min(best_ms) OVER (PARTITION BY race_id) AS gap_pct
FROM b""", "p_qualifying")

QUALIFYING_HEAD_TO_HEAD_SQL = over_processed("""
WITH best AS (SELECT ra.race_year, q.race_id, q.constructor_id, q.driver_id, min(q.position) AS pos
              FROM p_qualifying q JOIN p_races ra USING (race_id) WHERE q.position IS NOT NULL
              GROUP BY ra.race_year, q.race_id, q.constructor_id, q.driver_id)
SELECT a.race_year, a.constructor_id, a.driver_id AS driver_a, b.driver_id AS driver_b, count(*) AS sessions,
       count(*) FILTER (WHERE a.pos < b.pos) AS a_ahead, count(*) FILTER (WHERE b.pos < a.pos) AS b_ahead
FROM best a JOIN best b ON a.race_id = b.race_id AND a.constructor_id = b.constructor_id
 AND a.race_year IS NOT DISTINCT FROM b.race_year AND a.driver_id < b.driver_id
GROUP BY a.race_year, a.constructor_id, a.driver_id, b.driver_id""", "p_qualifying", "p_races")

LAP_TIME_CONSISTENCY_SQL = over_processed(f"""
WITH p AS (SELECT race_id, driver_id, lap, time, milliseconds,
                  CASE WHEN {_MS.format(c='time')} <= 2147483647 THEN CAST({_MS.format(c='time')} AS INTEGER) END AS parsed_ms
           FROM p_lap_times)
SELECT * FROM p WHERE (milliseconds IS NOT NULL AND (parsed_ms IS NULL OR parsed_ms <> milliseconds))
                   OR (milliseconds IS NULL AND parsed_ms IS NOT NULL)""", "p_lap_times")

UNDERCUT_ATTEMPTS_SQL = over_processed("""
SELECT a.race_id, a.driver_id, b.driver_id AS rival_id, a.stop, a.lap AS driver_lap, b.lap AS rival_lap,
       da.position < ra.position AS succeeded
FROM p_pit_stops a
JOIN p_pit_stops b ON b.race_id = a.race_id AND b.stop = a.stop AND b.lap > a.lap
JOIN p_lap_times d ON d.race_id = a.race_id AND d.driver_id = a.driver_id AND d.lap = a.lap - 1
JOIN p_lap_times r ON r.race_id = a.race_id AND r.driver_id = b.driver_id AND r.lap = a.lap - 1
 AND d.position = r.position + 1
LEFT JOIN p_lap_times da ON da.race_id = a.race_id AND da.driver_id = a.driver_id AND da.lap = b.lap + 1
LEFT JOIN p_lap_times ra ON ra.race_id = a.race_id AND ra.driver_id = b.driver_id AND ra.lap = b.lap + 1""",
                                       "p_lap_times", "p_pit_stops")
