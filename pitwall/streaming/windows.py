"""Fixed 168-hour batch windows.

Drops are scheduled once a week; a window is
``[anchor + 168k hours, anchor + 168(k+1) hours)`` for every integer ``k``.
The default anchor is 2021-03-14 22:00 UTC, so windows end on 2021-03-21,
2021-03-28, ... at 22:00 UTC.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.plans.reference_sql import over_processed

WEEK_ANCHOR = _dt.datetime(2021, 3, 14, 22, 0, tzinfo=_dt.timezone.utc)
WEEK_HOURS = 168


def window_end_date(ts: str | Column, anchor: _dt.datetime = WEEK_ANCHOR,
                    hours: int = WEEK_HOURS) -> Column:
    """UTC calendar date (``yyyy-MM-dd``) of the end of the window holding ``ts``.

    Computed on epoch seconds and whole days, so it does not depend on the
    session time zone; works on batch and streaming DataFrames alike.
    """
    t = F.col(ts) if isinstance(ts, str) else ts
    width = hours * 3600
    a = int(anchor.timestamp())
    secs = F.unix_seconds(t)
    end = F.lit(a) + (F.floor((secs - F.lit(a)) / F.lit(width)) + 1) * F.lit(width)
    days = F.floor(end / F.lit(86400)).cast("int")
    return F.date_format(F.date_add(F.lit("1970-01-01").cast("date"), days), "yyyy-MM-dd")


def weekly_batch_window(df: DataFrame, ts: str, anchor: _dt.datetime = WEEK_ANCHOR,
                        hours: int = WEEK_HOURS) -> DataFrame:
    """``df`` with ``window_end`` added; rows with a NULL timestamp get NULL."""
    return df.withColumn("window_end", window_end_date(ts, anchor, hours))


def weekly_race_windows(races: DataFrame) -> DataFrame:
    """Races per weekly window of their start time (races without a start time left out)."""
    timed = races.where(F.col("race_timestamp").isNotNull())
    return (weekly_batch_window(timed, "race_timestamp").groupBy("window_end")
            .agg(F.count(F.lit(1)).alias("races")))


# Reference SQL (DuckDB) for tests; 1615759200 is the anchor in epoch seconds.
WEEKLY_RACE_WINDOWS_SQL = over_processed("""
SELECT strftime(DATE '1970-01-01' + CAST(floor((1615759200 + (floor((epoch(race_timestamp) - 1615759200) / 604800) + 1) * 604800) / 86400) AS INTEGER), '%Y-%m-%d') AS window_end,
       count(*) AS races
FROM p_races WHERE race_timestamp IS NOT NULL GROUP BY window_end""", "p_races")
