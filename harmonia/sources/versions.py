"""Versioned outputs: publish without deleting anything.

A published table lives under a root folder as a series of version folders.
Each run writes a new version (Spark's commit protocol adds ``_SUCCESS`` only
when the whole write succeeded) and readers take the newest committed one.
So a failed run publishes nothing and leaves the previous version current,
and a rerun on the same inputs publishes an identical version; no earlier
output is ever removed.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession

VERSION_PREFIX = "v"
SUCCESS_MARKER = "_SUCCESS"


def new_version_path(root: str, label: str | None = None) -> str:
    """A fresh version folder under ``root``; names sort in creation order."""
    stamp = f"{int(time.time() * 1000):013d}"
    middle = f"-{label}" if label else ""
    return f"{root.rstrip('/')}/{VERSION_PREFIX}{stamp}{middle}-{uuid.uuid4().hex[:8]}"


def _filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path, jvm


def committed_versions(spark: SparkSession, root: str) -> list[str]:
    """Committed version folders under ``root``, oldest first."""
    fs, base, jvm = _filesystem(spark, root)
    if not fs.exists(base):
        return []
    names = sorted(
        status.getPath().getName()
        for status in fs.listStatus(base)
        if status.isDirectory() and status.getPath().getName().startswith(VERSION_PREFIX)
    )
    return [
        f"{root.rstrip('/')}/{name}"
        for name in names
        if fs.exists(jvm.org.apache.hadoop.fs.Path(base, f"{name}/{SUCCESS_MARKER}"))
    ]


def latest_version(spark: SparkSession, root: str) -> str:
    """The newest committed version folder under ``root``."""
    versions = committed_versions(spark, root)
    if not versions:
        raise FileNotFoundError(f"no committed version under {root}")
    return versions[-1]
