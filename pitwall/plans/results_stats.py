"""Analyses of processed results: winners, careers, seasons, streaks and pairs.

Inputs are processed tables after all drops (see ``ingest.ProcessedTables``).
Seasons come from the processed races; results whose race is unknown are left
out wherever a season or date is needed.

Scale notes.  One driver takes part in almost every race, so nothing here
runs a window over a driver's whole career in one task: sequential questions
(running totals, streaks) are split by season or by year and stitched
together from small per-chunk summaries.  Per-season rankings of individual
results use the small domain of the ranked value instead of a season-wide
sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.joins import join_on_keys
from pitwall.operators.ranking import rank_desc
from pitwall.operators.scan import running_total
from pitwall.plans.reference_sql import over_processed


def with_season(results: DataFrame, races: DataFrame, extra=()) -> DataFrame:
    """Results of known races with their season (and any extra race columns)."""
    ra = races.select("race_id", "race_year", *extra)
    return results.join(ra, "race_id")


def race_order_key(date_col: str = "date", race_col: str = "race_id",
                   tie_col: str | None = None):
    """A text key that sorts starts by race date, then race id (unknown dates last)."""
    parts = [F.coalesce(F.col(date_col), F.lit("9999-99-99")),
             F.lpad(F.col(race_col).cast("string"), 20, "0")]
    if tie_col:
        parts.append(F.lpad(F.col(tie_col).cast("string"), 20, "0"))
    return F.concat_ws("|", *parts)


def race_winners(results: DataFrame, races: DataFrame) -> DataFrame:
    """Every position-1 result with season, team and race time."""
    return (with_season(results.where(F.col("position") == 1), races)
            .select("race_id", "race_year", "driver_id", "constructor_id", "milliseconds"))


def driver_career_summary(results: DataFrame, races: DataFrame, qualifying: DataFrame) -> DataFrame:
    r = results.join(races.select("race_id", "race_year"), "race_id", "left")
    agg = r.groupBy("driver_id").agg(
        F.count(F.lit(1)).alias("starts"),
        F.count(F.when(F.col("position") == 1, 1)).alias("wins"),
        F.count(F.when(F.col("position").between(1, 3), 1)).alias("podiums"),
        F.sum("points").alias("points"),
        F.min("race_year").alias("first_season"),
        F.max("race_year").alias("last_season"))
    poles = qualifying.where(F.col("position") == 1).groupBy("driver_id").agg(
        F.count(F.lit(1)).alias("poles"))
    return (agg.join(poles, "driver_id", "left")
               .select("driver_id", "starts", "wins", "podiums",
                       F.coalesce("poles", F.lit(0)).cast("bigint").alias("poles"),
                       "points", "first_season", "last_season"))


def constructor_season_summary(results: DataFrame, races: DataFrame,
                               constructors: DataFrame) -> DataFrame:
    agg = with_season(results, races).groupBy("race_year", "constructor_id").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count(F.when(F.col("position") == 1, 1)).alias("wins"),
        F.count(F.when(F.col("position").between(1, 3), 1)).alias("podiums"),
        F.count(F.when(F.col("position").isNull(), 1)).alias("not_classified"),
        F.sum("points").alias("points"))
    teams = (constructors.select("constructor_id", F.col("name").alias("team")))
    return (agg.join(teams, "constructor_id", "left")
               .select("race_year", "constructor_id", "team", "entries", "wins", "podiums",
                       "not_classified", "points"))


def championship_progression(results: DataFrame, races: DataFrame) -> DataFrame:
    """Running season points of each driver after each of their races.

    Points are first summed per driver and race, so that two results of one
    driver in one race count together at that race; the running sum is a
    skew-safe segmented scan (a driver who enters almost every race is split
    across tasks).
    """
    r = with_season(results, races, ["date"])
    per_race = r.groupBy("race_year", "driver_id", "race_id", "date").agg(
        F.sum(F.coalesce("points", F.lit(0.0))).alias("race_points"))
    cum = running_total(per_race, ["race_year", "driver_id"],
                        [F.col("date").asc_nulls_last(), F.col("race_id")],
                        "race_points", "cumulative_points").drop("race_points", "date")
    return (join_on_keys(r, cum, ["race_year", "driver_id", "race_id"])
             .select("race_year", "race_id", "driver_id", "points", "cumulative_points"))


def _season_dates(r: DataFrame) -> DataFrame:
    """Index of every race date within its season (1 = first date)."""
    dates = r.select("race_year", "date").distinct()
    w = Window.partitionBy("race_year").orderBy(F.col("date").asc_nulls_last())
    return dates.withColumn("date_idx", F.row_number().over(w))


def standings_by_date(results: DataFrame, races: DataFrame) -> DataFrame:
    """Championship table of each season after every race date of that season.

    Each driver is carried forward from their first date to the season's last
    date by exploding a per-driver index range (work splits by driver, with no
    join between all drivers and all dates of a season).
    """
    r = with_season(results, races, ["date"]).where(F.col("date").isNotNull())
    dates = _season_dates(r)
    last = dates.groupBy("race_year").agg(F.max("date_idx").alias("n_dates"))
    day = (join_on_keys(r, dates, ["race_year", "date"])
            .groupBy("race_year", "driver_id", "date_idx")
            .agg(F.sum(F.coalesce("points", F.lit(0.0))).alias("day_points")))
    first = day.groupBy("race_year", "driver_id").agg(F.min("date_idx").alias("first_idx"))
    grid = (join_on_keys(first, last, ["race_year"])
                 .select("race_year", "driver_id",
                         F.explode(F.sequence("first_idx", "n_dates")).alias("date_idx")))
    w = (Window.partitionBy("race_year", "driver_id").orderBy("date_idx")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    cum = (join_on_keys(grid, day, ["race_year", "driver_id", "date_idx"], "left")
               .withColumn("cumulative_points",
                           F.sum(F.coalesce("day_points", F.lit(0.0))).over(w)))
    ranked = rank_desc(cum, "cumulative_points", ["race_year", "date_idx"])
    return (join_on_keys(ranked, dates, ["race_year", "date_idx"])
                  .select("race_year", "date", "driver_id", "cumulative_points", "rank"))


def season_champions(results: DataFrame, races: DataFrame) -> DataFrame:
    per = with_season(results, races).groupBy("race_year", "driver_id").agg(
        F.sum(F.coalesce("points", F.lit(0.0))).alias("total_points"),
        F.count(F.when(F.col("position") == 1, 1)).alias("wins"))
    best = per.groupBy("race_year").agg(F.max("total_points").alias("__best"))
    return (join_on_keys(per, best, ["race_year"])
               .where(F.col("total_points") == F.col("__best"))
               .select("race_year", "driver_id", "total_points", "wins"))


def pairs_within(best: DataFrame, group: list[str], order_col: str, carried: list[str] = ()) -> DataFrame:
    """Both members of every pair of different drivers within a group (a < b).

    ``best`` holds one row per group and driver.  Groups are a race's field
    or a team's cars in a race, whose size the sport bounds.  ``carried``
    columns follow from the group and may be NULL.
    """
    a = best.select(*group, *carried, F.col("driver_id").alias("driver_a"), F.col(order_col).alias("__a"))
    b = best.select(*group, F.col("driver_id").alias("driver_b"), F.col(order_col).alias("__b"))
    return a.join(b, group).where(F.col("driver_a") < F.col("driver_b"))


def teammate_head_to_head(results: DataFrame, races: DataFrame) -> DataFrame:
    best = (with_season(results, races)
            .groupBy("race_year", "race_id", "constructor_id", "driver_id")
            .agg(F.min("position_order").alias("po")))
    pairs = pairs_within(best, ["race_id", "constructor_id"], "po", ["race_year"])
    return pairs.groupBy("race_year", "constructor_id", "driver_a", "driver_b").agg(
        F.count(F.lit(1)).alias("races"),
        F.count(F.when(F.col("__a") < F.col("__b"), 1)).alias("a_ahead"),
        F.count(F.when(F.col("__b") < F.col("__a"), 1)).alias("b_ahead"))


def driver_pair_encounters(results: DataFrame) -> DataFrame:
    best = results.groupBy("race_id", "driver_id").agg(F.min("position_order").alias("po"))
    pairs = pairs_within(best, ["race_id"], "po")
    return pairs.groupBy("driver_a", "driver_b").agg(
        F.count(F.lit(1)).alias("meetings"),
        F.count(F.when(F.col("__a") < F.col("__b"), 1)).alias("a_ahead"),
        F.count(F.when(F.col("__b") < F.col("__a"), 1)).alias("b_ahead"))


def grid_to_finish_gain(results: DataFrame, races: DataFrame) -> DataFrame:
    r = (with_season(results, races)
         .where(F.col("position").isNotNull() & (F.col("grid") > 0))
         .withColumn("gain", (F.col("grid") - F.col("position")).cast("int")))
    return r.groupBy("race_year", "driver_id").agg(
        F.count(F.lit(1)).alias("starts"), F.avg("gain").alias("avg_gain"),
        F.max("gain").alias("best_gain"))


def pole_to_win_conversion(qualifying: DataFrame, results: DataFrame) -> DataFrame:
    poles = qualifying.where(F.col("position") == 1).select("race_id", "driver_id").distinct()
    wins = (results.where(F.col("position") == 1).select("race_id", "driver_id").distinct()
                   .withColumn("__won", F.lit(1)))
    j = poles.join(wins, ["race_id", "driver_id"], "left")
    out = j.groupBy("driver_id").agg(F.count(F.lit(1)).alias("poles"),
                                     F.count("__won").alias("pole_wins"))
    return out.withColumn("conversion", F.col("pole_wins") / F.col("poles"))


def hat_tricks(qualifying: DataFrame, results: DataFrame) -> DataFrame:
    poles = qualifying.where(F.col("position") == 1).select("race_id", "driver_id").distinct()
    wins = (results.where((F.col("position") == 1) & (F.col("rank") == 1))
                   .select("race_id", "driver_id").distinct())
    return wins.join(poles, ["race_id", "driver_id"], "left_semi")


def comeback_drives(results: DataFrame, races: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` greatest grid-to-finish gains of each season (ties at the boundary kept).

    A gain's rank is 1 + the number of results with a strictly greater gain in
    the season, so it is computed on the (small) distribution of gain values
    per season rather than by sorting a season's results.
    """
    r = (with_season(results.drop("rank"), races)
         .where(F.col("position").isNotNull() & (F.col("grid") > 0))
         .withColumn("gain", (F.col("grid") - F.col("position")).cast("int")))
    dist = r.groupBy("race_year", "gain").agg(F.count(F.lit(1)).alias("n"))
    w = (Window.partitionBy("race_year").orderBy(F.col("gain").desc())
               .rowsBetween(Window.unboundedPreceding, -1))
    ranks = (dist.withColumn("rank", (F.coalesce(F.sum("n").over(w), F.lit(0)) + 1).cast("int"))
                 .where(F.col("rank") <= top).select("race_year", "gain", "rank"))
    return (join_on_keys(r, ranks, ["race_year", "gain"])
             .select("race_year", "result_id", "race_id", "driver_id", "grid", "position",
                     "gain", "rank"))


def driver_nationality_points(results: DataFrame, races: DataFrame, drivers: DataFrame) -> DataFrame:
    nat = (drivers.where(F.col("driver_id").isNotNull())
                  .select("driver_id", "nationality").distinct())
    r = with_season(results, races).join(nat, "driver_id")
    return r.groupBy("race_year", "nationality").agg(
        F.countDistinct("driver_id").alias("drivers"), F.sum("points").alias("points"),
        F.count(F.when(F.col("position") == 1, 1)).alias("wins"))


def status_breakdown(results: DataFrame, races: DataFrame) -> DataFrame:
    per = with_season(results, races).groupBy("race_year", "status_id").agg(
        F.count(F.lit(1)).alias("results"))
    season = per.groupBy("race_year").agg(F.sum("results").alias("__all"))
    return (join_on_keys(per, season, ["race_year"])
               .select("race_year", "status_id", "results",
                       (F.col("results") / F.col("__all")).alias("share")))


def driver_age_at_first_win(results: DataFrame, races: DataFrame, drivers: DataFrame) -> DataFrame:
    wins = (with_season(results.where(F.col("position") == 1), races, ["date"])
            .withColumn("__k", race_order_key()))
    first = wins.groupBy("driver_id").agg(
        F.min_by(F.struct("race_id", "date"), "__k").alias("w"))
    facts = (drivers.where(F.col("driver_id").isNotNull()).groupBy("driver_id").agg(
        F.min("dob").alias("__lo"), F.max("dob").alias("__hi"),
        F.count(F.lit(1)).alias("__n"), F.count("dob").alias("__nd")))
    dob = F.when((F.col("__lo") == F.col("__hi")) & (F.col("__n") == F.col("__nd")), F.col("__lo"))
    out = first.join(facts, "driver_id", "left").select(
        "driver_id", F.col("w.race_id").alias("first_win_race_id"),
        F.try_to_date(F.col("w.date"), "yyyy-MM-dd").alias("first_win_date"), dob.alias("dob"))
    return (out.select("driver_id", "first_win_race_id", "first_win_date",
                       F.datediff("first_win_date", "dob").cast("int").alias("age_days"))
               .orderBy(F.col("age_days").asc_nulls_last()))


def win_streaks(results: DataFrame, races: DataFrame) -> DataFrame:
    """Longest run of consecutive wins per driver, over starts ordered by date then race.

    A win's streak is identified by the last non-win start before it: a
    running maximum of the non-win order keys, computed as a skew-safe
    segmented scan so that no task sees a driver's whole career.
    """
    r = (with_season(results, races, ["date"])
         .withColumn("__k", race_order_key("date", "race_id", "result_id"))
         .withColumn("__win", F.coalesce(F.col("position") == 1, F.lit(False))))
    r = r.withColumn("__loss_key", F.when(~F.col("__win"), F.col("__k")))
    r = running_total(r, ["driver_id"], ["__k"], "__loss_key", "__last_loss", how="max")
    wins = (r.where(F.col("__win"))
             .withColumn("__streak", F.coalesce("__last_loss", F.lit(""))))
    streaks = wins.groupBy("driver_id", "__streak").agg(
        F.count(F.lit(1)).alias("len"), F.min_by("race_id", "__k").alias("start_race"),
        F.min("__k").alias("start_key"))
    best = streaks.groupBy("driver_id").agg(
        F.max("len").alias("longest_streak"), F.sum("len").alias("wins"))
    first_best = (join_on_keys(streaks, best, ["driver_id"]).where(F.col("len") == F.col("longest_streak"))
                         .groupBy("driver_id", "longest_streak", "wins")
                         .agg(F.min_by("start_race", "start_key").alias("streak_start_race_id")))
    return first_best.select("driver_id", F.col("longest_streak").cast("int"),
                             "streak_start_race_id", "wins")


def title_clinch_race(results: DataFrame, races: DataFrame) -> DataFrame:
    """The race after which each season's champion could no longer be caught.

    Races of a season are ordered by date text, then race id.  After race k a
    rival can still gain, per remaining race, the most points anyone scored in
    that race.  The title is clinched at the first race where the champion's
    running total exceeds every rival's running total plus everything still
    available (a tie can still be forced, so it does not clinch).  Champions
    are the season's points leaders (``season_champions``); tied champions
    never clinch, so their clinch race is NULL.

    Columns: race_year, driver_id, clinch_race_id, clinch_date, races_after.
    """
    r = with_season(results, races, ["date"])
    # Position of each race in its season (a season's races are not a
    # bounded group, so the index is a skew-safe running count).
    order = running_total(r.select("race_year", "race_id", "date").distinct().withColumn("__one", F.lit(1)),
                          ["race_year"], [F.col("date").asc_nulls_last(), F.col("race_id")],
                          "__one", "k").drop("__one")
    n_races = order.groupBy("race_year").agg(F.max("k").alias("n"))
    pts = (r.groupBy("race_year", "race_id", "driver_id")
            .agg(F.sum(F.coalesce("points", F.lit(0.0))).alias("race_points"))
            .join(order.select("race_year", "race_id", "k"), ["race_year", "race_id"]))
    champs = season_champions(results, races).select("race_year", "driver_id")
    sole = (champs.groupBy("race_year").agg(F.count(F.lit(1)).alias("champions"), F.first("driver_id").alias("champion"))
                  .where("champions = 1"))
    # Totals never fall, so the best rival so far is a running maximum over
    # the totals that rivals had at their own races: a row per race suffices.
    own_races = (Window.partitionBy("race_year", "driver_id").orderBy("k")
                       .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    is_champion = F.col("driver_id").eqNullSafe(F.col("champion"))
    per_race = (pts.withColumn("total", F.sum("race_points").over(own_races)).join(sole, "race_year")
                   .groupBy("race_year", "k").agg(
                       F.max("race_points").alias("best"),
                       F.sum(F.when(is_champion, F.col("race_points")).otherwise(0.0)).alias("won"),
                       F.max(F.when(~is_champion, F.col("total"))).alias("rival")))
    so_far = Window.partitionBy("race_year").orderBy("k").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    later = Window.partitionBy("race_year").orderBy("k").rowsBetween(1, Window.unboundedFollowing)
    lead = (F.sum("won").over(so_far) - F.coalesce(F.max("rival").over(so_far), F.lit(0.0))
            - F.coalesce(F.sum("best").over(later), F.lit(0.0)))
    first_clinch = (per_race.withColumn("lead", lead).where("lead > 0")
                            .groupBy("race_year").agg(F.min("k").alias("k")))
    out = (champs.join(first_clinch, "race_year", "left")
                 .join(order, ["race_year", "k"], "left").join(n_races, "race_year"))
    return out.select("race_year", "driver_id", F.col("race_id").alias("clinch_race_id"),
                      F.col("date").alias("clinch_date"),
                      (F.col("n") - F.col("k")).cast("int").alias("races_after"))


def orphan_results(results: DataFrame, races: DataFrame, circuits: DataFrame,
                   drivers: DataFrame, constructors: DataFrame) -> DataFrame:
    """Processed results that the presentation joins drop, with the missing match."""
    ra = races.select("race_id", "circuit_id").withColumn("__race", F.lit(True))
    ci = (circuits.select("circuit_id").distinct().withColumn("__circuit", F.lit(True)))
    dr = (drivers.where(F.col("driver_id").isNotNull()).select("driver_id").distinct()
                 .withColumn("__driver", F.lit(True)))
    co = (constructors.select("constructor_id").distinct()
                           .withColumn("__team", F.lit(True)))
    j = (results.select("result_id", "race_id", "driver_id", "constructor_id")
                .join(ra, "race_id", "left").join(ci, "circuit_id", "left")
                .join(dr, "driver_id", "left").join(co, "constructor_id", "left"))
    out = j.select("result_id", "race_id", "driver_id",
                   F.col("__race").isNull().alias("no_race"),
                   F.col("__circuit").isNull().alias("no_circuit"),
                   F.col("__driver").isNull().alias("no_driver"),
                   F.col("__team").isNull().alias("no_constructor"))
    return out.where(F.col("no_race") | F.col("no_circuit") | F.col("no_driver") | F.col("no_constructor"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the processed tables, for tests
# ---------------------------------------------------------------------------

RACE_WINNERS_SQL = over_processed("""
SELECT r.race_id, ra.race_year, r.driver_id, r.constructor_id, r.milliseconds
FROM p_results r JOIN p_races ra USING (race_id) WHERE r.position = 1""", "p_results", "p_races")

DRIVER_CAREER_SUMMARY_SQL = over_processed("""
WITH poles AS (SELECT driver_id, count(*) AS poles FROM p_qualifying WHERE position = 1 GROUP BY driver_id),
agg AS (SELECT r.driver_id, count(*) AS starts, count(*) FILTER (WHERE position = 1) AS wins,
               count(*) FILTER (WHERE position BETWEEN 1 AND 3) AS podiums, sum(points) AS points,
               min(ra.race_year) AS first_season, max(ra.race_year) AS last_season
        FROM p_results r LEFT JOIN p_races ra USING (race_id) GROUP BY r.driver_id)
SELECT a.driver_id, starts, wins, podiums, coalesce(p.poles, 0) AS poles, points, first_season, last_season
FROM agg a LEFT JOIN poles p ON a.driver_id = p.driver_id""", "p_results", "p_races", "p_qualifying")

CONSTRUCTOR_SEASON_SUMMARY_SQL = over_processed("""
SELECT ra.race_year, r.constructor_id, c.name AS team, count(*) AS entries,
       count(*) FILTER (WHERE r.position = 1) AS wins,
       count(*) FILTER (WHERE r.position BETWEEN 1 AND 3) AS podiums,
       count(*) FILTER (WHERE r.position IS NULL) AS not_classified, sum(r.points) AS points
FROM p_results r JOIN p_races ra USING (race_id)
LEFT JOIN p_constructors c ON c.constructor_id = r.constructor_id
GROUP BY ra.race_year, r.constructor_id, c.name""", "p_results", "p_races", "p_constructors")

CHAMPIONSHIP_PROGRESSION_SQL = over_processed("""
WITH r AS (SELECT r.*, ra.race_year, ra.date FROM p_results r JOIN p_races ra USING (race_id))
SELECT a.race_year, a.race_id, a.driver_id, a.points,
       (SELECT sum(coalesce(b.points, 0)) FROM r b
        WHERE b.race_year = a.race_year AND b.driver_id IS NOT DISTINCT FROM a.driver_id
          AND (coalesce(b.date, '9999') < coalesce(a.date, '9999')
               OR (coalesce(b.date, '9999') = coalesce(a.date, '9999') AND b.race_id <= a.race_id))) AS cumulative_points
FROM r a""", "p_results", "p_races")

STANDINGS_BY_DATE_SQL = over_processed("""
WITH r AS (SELECT r.*, ra.race_year, ra.date FROM p_results r JOIN p_races ra USING (race_id)),
dates AS (SELECT DISTINCT race_year, date FROM r),
drivers AS (SELECT race_year, driver_id, min(date) AS first_date FROM r GROUP BY race_year, driver_id),
cum AS (SELECT d.race_year, d.date, v.driver_id,
               (SELECT coalesce(sum(coalesce(x.points, 0)), 0) FROM r x
                WHERE x.race_year = d.race_year AND x.driver_id IS NOT DISTINCT FROM v.driver_id
                  AND x.date <= d.date) AS cumulative_points
        FROM dates d JOIN drivers v ON v.race_year = d.race_year AND v.first_date <= d.date)
SELECT race_year, date, driver_id, cumulative_points,
       CAST(rank() OVER (PARTITION BY race_year, date ORDER BY cumulative_points DESC) AS INTEGER) AS rank
FROM cum""", "p_results", "p_races")

SEASON_CHAMPIONS_SQL = over_processed("""
WITH per AS (SELECT ra.race_year, r.driver_id, sum(coalesce(r.points, 0)) AS total_points,
                    count(*) FILTER (WHERE r.position = 1) AS wins
             FROM p_results r JOIN p_races ra USING (race_id) GROUP BY ra.race_year, r.driver_id)
SELECT race_year, driver_id, total_points, wins FROM per
QUALIFY total_points = max(total_points) OVER (PARTITION BY race_year)""", "p_results", "p_races")

TEAMMATE_HEAD_TO_HEAD_SQL = over_processed("""
WITH best AS (SELECT ra.race_year, r.race_id, r.constructor_id, r.driver_id, min(r.position_order) AS po
              FROM p_results r JOIN p_races ra USING (race_id)
              GROUP BY ra.race_year, r.race_id, r.constructor_id, r.driver_id)
SELECT a.race_year, a.constructor_id, a.driver_id AS driver_a, b.driver_id AS driver_b,
       count(*) AS races, count(*) FILTER (WHERE a.po < b.po) AS a_ahead,
       count(*) FILTER (WHERE b.po < a.po) AS b_ahead
FROM best a JOIN best b ON a.race_id = b.race_id AND a.constructor_id = b.constructor_id
 AND a.race_year = b.race_year AND a.driver_id < b.driver_id
GROUP BY a.race_year, a.constructor_id, a.driver_id, b.driver_id""", "p_results", "p_races")

DRIVER_PAIR_ENCOUNTERS_SQL = over_processed("""
WITH best AS (SELECT race_id, driver_id, min(position_order) AS po FROM p_results GROUP BY race_id, driver_id)
SELECT a.driver_id AS driver_a, b.driver_id AS driver_b, count(*) AS meetings,
       count(*) FILTER (WHERE a.po < b.po) AS a_ahead, count(*) FILTER (WHERE b.po < a.po) AS b_ahead
FROM best a JOIN best b ON a.race_id = b.race_id AND a.driver_id < b.driver_id
GROUP BY a.driver_id, b.driver_id""", "p_results")

GRID_TO_FINISH_GAIN_SQL = over_processed("""
SELECT ra.race_year, r.driver_id, count(*) AS starts, avg(r.grid - r.position) AS avg_gain,
       CAST(max(r.grid - r.position) AS INTEGER) AS best_gain
FROM p_results r JOIN p_races ra USING (race_id)
WHERE r.position IS NOT NULL AND r.grid > 0 GROUP BY ra.race_year, r.driver_id""", "p_results", "p_races")

POLE_TO_WIN_CONVERSION_SQL = over_processed("""
WITH poles AS (SELECT DISTINCT race_id, driver_id FROM p_qualifying WHERE position = 1),
wins AS (SELECT DISTINCT race_id, driver_id FROM p_results WHERE position = 1)
SELECT p.driver_id, count(*) AS poles, count(w.race_id) AS pole_wins, count(w.race_id) / count(*) AS conversion
FROM poles p LEFT JOIN wins w ON w.race_id = p.race_id AND w.driver_id = p.driver_id
GROUP BY p.driver_id""", "p_results", "p_qualifying")

HAT_TRICKS_SQL = over_processed("""
SELECT DISTINCT r.race_id, r.driver_id FROM p_results r
WHERE r.position = 1 AND r.rank = 1
  AND EXISTS (SELECT 1 FROM p_qualifying q WHERE q.race_id = r.race_id AND q.driver_id = r.driver_id AND q.position = 1)""",
                                "p_results", "p_qualifying")

COMEBACK_DRIVES_SQL = over_processed("""
WITH g AS (SELECT ra.race_year, r.result_id, r.race_id, r.driver_id, r.grid, r.position,
                  CAST(r.grid - r.position AS INTEGER) AS gain
           FROM p_results r JOIN p_races ra USING (race_id) WHERE r.position IS NOT NULL AND r.grid > 0)
SELECT * FROM (SELECT *, CAST(rank() OVER (PARTITION BY race_year ORDER BY gain DESC) AS INTEGER) AS rank FROM g)
WHERE rank <= 10""", "p_results", "p_races")

DRIVER_NATIONALITY_POINTS_SQL = over_processed("""
WITH nat AS (SELECT DISTINCT driver_id, nationality FROM p_drivers WHERE driver_id IS NOT NULL)
SELECT ra.race_year, n.nationality, count(DISTINCT r.driver_id) AS drivers, sum(r.points) AS points,
       count(*) FILTER (WHERE r.position = 1) AS wins
FROM p_results r JOIN p_races ra USING (race_id) JOIN nat n ON n.driver_id = r.driver_id
GROUP BY ra.race_year, n.nationality""", "p_results", "p_races", "p_drivers")

STATUS_BREAKDOWN_SQL = over_processed("""
WITH per AS (SELECT ra.race_year, r.status_id, count(*) AS results
             FROM p_results r JOIN p_races ra USING (race_id) GROUP BY ra.race_year, r.status_id)
SELECT race_year, status_id, results, results / sum(results) OVER (PARTITION BY race_year) AS share FROM per""",
                                      "p_results", "p_races")

DRIVER_AGE_AT_FIRST_WIN_SQL = over_processed("""
WITH w AS (SELECT r.driver_id, r.race_id, ra.date FROM p_results r JOIN p_races ra USING (race_id) WHERE r.position = 1),
first AS (SELECT * FROM w QUALIFY row_number() OVER (PARTITION BY driver_id ORDER BY date ASC NULLS LAST, race_id) = 1),
facts AS (SELECT driver_id, CASE WHEN min(dob) = max(dob) AND count(*) = count(dob) THEN min(dob) END AS dob
          FROM p_drivers WHERE driver_id IS NOT NULL GROUP BY driver_id)
SELECT f.driver_id, f.race_id AS first_win_race_id, TRY_CAST(f.date AS DATE) AS first_win_date,
       CAST(TRY_CAST(f.date AS DATE) - d.dob AS INTEGER) AS age_days
FROM first f LEFT JOIN facts d ON d.driver_id = f.driver_id
ORDER BY age_days ASC NULLS LAST""", "p_results", "p_races", "p_drivers")

WIN_STREAKS_SQL = over_processed("""
WITH s AS (SELECT r.driver_id, r.race_id, coalesce(r.position = 1, false) AS win,
                  row_number() OVER (PARTITION BY r.driver_id ORDER BY ra.date ASC NULLS LAST, r.race_id, r.result_id) AS n
           FROM p_results r JOIN p_races ra USING (race_id)),
isl AS (SELECT driver_id, race_id, n, n - row_number() OVER (PARTITION BY driver_id ORDER BY n) AS grp FROM s WHERE win),
runs AS (SELECT driver_id, grp, count(*) AS len, min(n) AS first_n FROM isl GROUP BY driver_id, grp),
best AS (SELECT driver_id, max(len) AS longest, sum(len) AS wins FROM runs GROUP BY driver_id),
pick AS (SELECT r.driver_id, min(r.first_n) AS first_n FROM runs r JOIN best b USING (driver_id)
         WHERE r.len = b.longest GROUP BY r.driver_id)
SELECT b.driver_id, CAST(b.longest AS INTEGER) AS longest_streak, i.race_id AS streak_start_race_id, b.wins
FROM best b JOIN pick p USING (driver_id) JOIN isl i ON i.driver_id = p.driver_id AND i.n = p.first_n""",
                                 "p_results", "p_races")

ORPHAN_RESULTS_SQL = over_processed("""
SELECT r.result_id, r.race_id, r.driver_id, ra.race_id IS NULL AS no_race,
       (ra.race_id IS NULL OR NOT EXISTS (SELECT 1 FROM p_circuits c WHERE c.circuit_id = ra.circuit_id)) AS no_circuit,
       NOT EXISTS (SELECT 1 FROM p_drivers d WHERE d.driver_id = r.driver_id) AS no_driver,
       NOT EXISTS (SELECT 1 FROM p_constructors k WHERE k.constructor_id = r.constructor_id) AS no_constructor
FROM p_results r LEFT JOIN p_races ra USING (race_id)
WHERE ra.race_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM p_circuits c WHERE c.circuit_id = ra.circuit_id)
   OR NOT EXISTS (SELECT 1 FROM p_drivers d WHERE d.driver_id = r.driver_id)
   OR NOT EXISTS (SELECT 1 FROM p_constructors k WHERE k.constructor_id = r.constructor_id)""",
                                    "p_results", "p_races", "p_circuits", "p_drivers", "p_constructors")
