"""Running independent jobs at the same time."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def try_side_by_side(spark: SparkSession, jobs: Mapping[str, Callable[[], Any]]) -> dict[str, Any]:
    """Run all ``jobs`` and wait for them; what each returned, or the exception that ended it.

    Every job has a scheduler pool of its own, so with fair scheduling a short
    one does not wait behind the tasks of a long one.
    """
    context = spark.sparkContext

    def run(name: str, job: Callable[[], Any]) -> Any:
        context.setLocalProperty("spark.scheduler.pool", name)
        try:
            return job()
        except Exception as error:
            return error
        finally:
            context.setLocalProperty("spark.scheduler.pool", None)

    if not jobs:
        return {}
    with ThreadPoolExecutor(len(jobs)) as threads:
        running = {name: threads.submit(inheritable_thread_target(spark)(run), name, job) for name, job in jobs.items()}
        return {name: future.result() for name, future in running.items()}


def side_by_side(spark: SparkSession, jobs: Mapping[str, Callable[[], Any]]) -> dict[str, Any]:
    """As ``try_side_by_side``, but once all have ended the first failure is raised."""
    results = try_side_by_side(spark, jobs)
    for name, result in results.items():
        if isinstance(result, Exception):
            result.add_note(f"in job {name}")
            raise result
    return results
