"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import math
import os

import duckdb

SOURCES = ("circuits", "races", "constructors", "drivers", "results", "pit_stops",
           "lap_times", "qualifying")

# Columns whose value is the run's clock.
CLOCK_COLUMNS = {"ingested_date", "created_date", "updated_date"}


def duck_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    for name in SOURCES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits=6):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) if abs(v) < 1e12 else float(f"{v:.{digits}g}")
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def normalize(cols, rows, ignore=()):
    keep = [i for i, c in enumerate(cols) if c not in ignore]
    out = []
    for r in rows:
        out.append(tuple(
            (_norm(r[i]) if cols[i] not in CLOCK_COLUMNS else (r[i] is None)) for i in keep))
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def assert_same(df, tables_dir: str, sql: str, ignore=()):
    """Same columns in the same order and the same multiset of rows."""
    spark_cols = df.columns
    spark_rows = [tuple(r) for r in df.collect()]
    duck_cols, duck = duck_rows(tables_dir, sql)
    assert spark_cols == duck_cols, f"columns differ: {spark_cols} vs {duck_cols}"
    a = normalize(spark_cols, spark_rows, ignore)
    b = normalize(duck_cols, duck, ignore)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs reference {len(b)}"
    for x, y in zip(a, b):
        assert x == y, f"first differing row: spark {x} vs reference {y}"
