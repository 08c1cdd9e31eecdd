"""Scalar column expressions.

Every function returns a Spark ``Column`` built from built-in functions, so it
stays inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A lap or session time as the feed writes it: minutes, two-digit seconds below
# 60 and milliseconds, for example 1:28.495.
LAP_TIME_PATTERN = r"^(\d+):([0-5]\d)\.(\d{3})$"


def full_name(name: str | Column = "name") -> Column:
    """Forename, one space, surname; NULL when either part is NULL."""
    c = F.col(name) if isinstance(name, str) else name
    return F.concat(c.getField("forename"), F.lit(" "), c.getField("surname"))


def whole_number(text: str | Column) -> Column:
    """Text read as a 64-bit whole number, NULL when it is not one (such as ``\\N``)."""
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c.rlike(r"^[+-]?\d+$"), c.try_cast("bigint"))


def race_timestamp(date: str | Column = "date", time: str | Column = "time") -> Column:
    """Start instant from ``yyyy-MM-dd`` and ``HH:mm:ss`` read in UTC; NULL when either fails.

    The zone is written into the text so the result does not depend on the
    session time zone.
    """
    d = F.col(date) if isinstance(date, str) else date
    t = F.col(time) if isinstance(time, str) else time
    return F.try_to_timestamp(F.concat(d, F.lit(" "), t, F.lit("Z")),
                              F.lit("yyyy-MM-dd HH:mm:ssX"))


def audit_clock(now: _dt.datetime | None = None) -> Column:
    """The run's timestamp: a fixed value when given, else the query start time."""
    return F.current_timestamp() if now is None else F.lit(now).cast("timestamp")


def audit_date(today: _dt.date | None = None) -> Column:
    return F.current_date() if today is None else F.lit(today).cast("date")


def normalized_points(position: str | Column = "position", cutoff: int = 10) -> Column:
    """``cutoff + 1 - position``: 10 for a win down to 1 for tenth, whatever the season paid."""
    p = F.col(position) if isinstance(position, str) else position
    return (F.lit(cutoff + 1) - p).cast("int")


def win_flag(position: str | Column = "position") -> Column:
    """TRUE for a win, otherwise NULL (so that ``count`` counts wins)."""
    p = F.col(position) if isinstance(position, str) else position
    return F.when(p == 1, F.lit(True))


def truncated_points(points: str | Column = "points") -> Column:
    """Points stored as an integer, truncated toward zero (half points are lost)."""
    p = F.col(points) if isinstance(points, str) else points
    return p.cast("int")


def lap_time_ms(text: str | Column) -> Column:
    """``m:ss.fff`` read as milliseconds; NULL for any other text (``\\N``, empty, ...)."""
    c = F.col(text) if isinstance(text, str) else text
    ok = c.rlike(LAP_TIME_PATTERN)
    minutes = F.regexp_extract(c, LAP_TIME_PATTERN, 1).try_cast("bigint")
    seconds = F.regexp_extract(c, LAP_TIME_PATTERN, 2).try_cast("bigint")
    millis = F.regexp_extract(c, LAP_TIME_PATTERN, 3).try_cast("bigint")
    total = minutes * 60000 + seconds * 1000 + millis
    return F.when(ok & (total <= F.lit(2147483647)), total.cast("int"))


def race_range(race_id: str | Column = "race_id", width: int = 1000) -> Column:
    """Storage folder of a race: consecutive ids grouped ``width`` at a time."""
    r = F.col(race_id) if isinstance(race_id, str) else race_id
    return F.floor(r / F.lit(width)).cast("bigint")
