"""Every query with reference SQL gives the same rows as DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from compare import assert_same
from pitwall import jobs
from pitwall.plans import presentation as P
from pitwall.plans import reference_sql as R

# Jobs that run the stored pipeline drop by drop (slower: checked on the odd tables).
STORED = {
    "ingest_results": R.PROCESSED_RESULTS_SQL,
    "ingest_lap_times": R.PROCESSED_LAP_TIMES_SQL,
    "ingest_drivers": R.PROCESSED_DRIVERS_SQL,
    "ingest_races": R.PROCESSED_RACES_SQL,
    "race_results": P.RACE_RESULTS_SQL,
    "driver_standings": P.DRIVER_STANDINGS_SQL,
    "calculated_race_results": P.CALCULATED_RACE_RESULTS_SQL,
    "late_correction_refresh": P.LATE_CORRECTION_REFRESH_SQL,
    "results_partition_overwrite": R.RESULTS_BY_RACE_SQL,
    "backfill_drops": P.ALL_TABLE_SIZES_SQL,
    "standings_changes": P.STANDINGS_CHANGES_SQL,
}


@pytest.mark.parametrize("name", sorted(STORED))
def test_stored_pipeline_odd(spark, odd_dir, name):
    assert_same(getattr(jobs, name)(spark, odd_dir), odd_dir, STORED[name])


def test_data_folder_layout(tables_dir):
    assert os.path.exists(os.path.join(tables_dir, "results.parquet"))
