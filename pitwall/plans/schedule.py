"""The weekly schedule: one window at a time, its independent jobs side by side."""

from __future__ import annotations

import datetime as _dt
import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pitwall.operators.parallel import try_side_by_side
from pitwall.plans import presentation as P
from pitwall.plans.ingest import LoadOutcome, drop_results, ingest_source
from pitwall.plans.layers import Layers, sizes_frame
from pitwall.schemas import PRESENTATION_TABLES, PROCESSED_TABLES
from pitwall.sources.drops import DropSource
from pitwall.streaming.windows import WEEK_ANCHOR, WEEK_HOURS

log = logging.getLogger(__name__)

RUN_LOG_DDL = "window_end STRING, job STRING, outcome STRING, row_count BIGINT, cause STRING"


def window_ends(windows: int, anchor: _dt.datetime = WEEK_ANCHOR, hours: int = WEEK_HOURS) -> list[str]:
    """Dates on which the first ``windows`` windows after ``anchor`` end."""
    return [(anchor + _dt.timedelta(hours=hours * (k + 1))).date().isoformat() for k in range(windows)]


def run_window(spark: SparkSession, drops: DropSource, layers: Layers, window_end: str) -> list[tuple]:
    """Load the drop of one window and refresh the presentation tables if every load was good.

    Returns ``window_end, job, outcome, row_count, cause`` for each of the twelve
    jobs.  A failed job leaves its table as it was and does not stop the jobs
    that do without it; those that need it are skipped.
    """
    present = [s for s in PROCESSED_TABLES if drops.has_source(s, window_end)]
    if not present:
        return [(window_end, job, "no drop", None, None) for job in (*PROCESSED_TABLES, *PRESENTATION_TABLES)]
    causes: dict[str, str | None] = {}

    def run(jobs: dict[str, Callable]) -> bool:
        for name, result in try_side_by_side(spark, jobs).items():
            refused = isinstance(result, LoadOutcome) and result.status != "loaded"
            causes[name] = result.detail if refused else repr(result) if isinstance(result, Exception) else None
            if causes[name] is not None:
                log.error("job %s of window %s failed: %s", name, window_end, causes[name])
        return all(causes[name] is None for name in jobs)

    # A source without rows in the drop changes nothing.
    causes.update(dict.fromkeys(PROCESSED_TABLES))
    if run({s: partial(ingest_source, spark, drops, layers, s, window_end) for s in present}):
        if "results" in present:
            rows = lambda: drop_results(spark, layers, window_end)
            if run({"race_results": lambda: P.refresh_race_results(spark, layers, rows(), window_end),
                    "calculated_race_results": lambda: P.refresh_calculated(spark, layers, rows())}) or causes["race_results"] is None:
                run({t: partial(P.refresh_standings, spark, layers, window_end, tables=(t,))
                     for t in ("driver_standings", "constructor_standings")})
        else:
            causes.update(dict.fromkeys(PRESENTATION_TABLES))

    good = [job for job, cause in causes.items() if cause is None]
    tables = {t: layers.read_processed(t) if t in PROCESSED_TABLES else layers.read_presentation(t) for t in good}
    sizes = {r.table_name: r.row_count for r in sizes_frame(spark, tables).collect()} if tables else {}
    outcome = lambda job: "skipped" if job not in causes else "succeeded" if causes[job] is None else "failed"
    return [(window_end, job, outcome(job), sizes.get(job), causes.get(job)) for job in (*PROCESSED_TABLES, *PRESENTATION_TABLES)]


def run_schedule(spark: SparkSession, drops: DropSource, layers: Layers, ends: list[str]) -> DataFrame:
    """Run the windows that end on ``ends``, oldest first; the stored log of their jobs."""
    path = f"{layers.base}/_run_log"
    for end in sorted(ends):
        (spark.createDataFrame(run_window(spark, drops, layers, end), RUN_LOG_DDL).coalesce(1)
              .write.mode("overwrite").parquet(f"{path}/window={end}"))
    return spark.read.schema(RUN_LOG_DDL).parquet(path)
