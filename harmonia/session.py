"""Spark session settings and the shared working folder.

Jobs never invent machine-local scratch space: intermediate tables, published
outputs and streaming checkpoints live under the folder that the cluster names
in ``spark.checkpoint.dir``.  Only when that setting is unset (local runs and
tests) does :func:`shared_dir` create a fresh folder and register it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution for runtime re-planning and
# skew splitting, UTC timestamps, and no web UI.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(app_name: str = "harmonia", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """Build (or reuse) a local-mode session with the recommended settings."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster-wide working folder, registering a local one if unset.

    The folder comes from ``spark.checkpoint.dir`` (or the context's
    checkpoint directory).  When neither is set, as in local tests, a new
    folder is created once per session and registered as the context's
    checkpoint directory, so later calls and ``DataFrame.checkpoint`` agree on it.
    On a cluster that is an error, as its machines don't see each other's disks.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.split("[")[0] == "local":
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder that the whole cluster shares")
    local = tempfile.mkdtemp(prefix="harmonia-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder, e.g. ``work_path(spark, "published", "rules")``."""
    base = shared_dir(spark)
    return "/".join([base, *parts])


def fresh_work_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused path under the shared folder for one run's output."""
    return work_path(spark, *parts[:-1], f"{parts[-1]}-{uuid.uuid4().hex[:12]}") if parts else work_path(
        spark, uuid.uuid4().hex[:12]
    )


def stage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Materialize a small intermediate once and cut its lineage.

    Used for aggregated stages (one row per series and year) that several
    later steps read: they then scan the saved rows instead of re-running the
    raw scans, joins and aggregations behind them.  The rows are written once
    as a parquet table in a new folder under the shared working folder (one
    job, no recomputation), so a lost executor does not lose them.
    """
    spark = df.sparkSession
    path = fresh_work_path(spark, "stages", name)
    df.write.parquet(path)
    return spark.read.parquet(path)
