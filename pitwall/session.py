"""Session construction and the shared work folder.

Jobs that must store intermediate tables (the processed and presentation
layers of a run, stream checkpoints, staging tables) put them below the shared
folder that the cluster names in ``spark.checkpoint.dir``.  The setting is read
from the session; only a local session without one gets a private folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.scheduler.mode": "FAIR",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "pitwall",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    On a cluster, size ``shuffle_partitions`` so that one shuffle partition
    holds roughly 128-256 MB of the largest table (lap times); AQE coalesces
    small ones at run time.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")  # local-cluster has executors of its own


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting a private one only for local sessions."""
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    ctx_dir = spark.sparkContext.getCheckpointDir()
    if ctx_dir:
        return conf_dir or ctx_dir.rsplit("/", 1)[0]
    if conf_dir:
        spark.sparkContext.setCheckpointDir(conf_dir)
        return conf_dir
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a folder every executor can reach")
    local_dir = tempfile.mkdtemp(prefix="pitwall-checkpoints-")
    spark.sparkContext.setCheckpointDir(local_dir)
    return local_dir


def work_root(spark: SparkSession) -> str:
    """Shared folder under which jobs keep their stored tables."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/pitwall"


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder for one run of a job (never reused, never cleared)."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
