"""Shared storage locations for checkpoints and derived tables.

Iterative jobs cut lineage with reliable checkpoints, and derived tables are written
under the cluster's checkpoint folder (``spark.checkpoint.dir``), which must be shared
storage on a cluster. The setting is read from the session; only a local session may leave
it unset, and then a folder under the SQL warehouse directory is used.
"""

from __future__ import annotations

import hashlib
import re
import uuid

from pyspark.sql import SparkSession

_FALLBACK_SUBDIR = "_loghaven_checkpoints"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    A local session without one gets a folder under its warehouse directory. On a cluster
    that directory may be local to one machine, so a missing setting is an error there.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not re.match(r"local(\[|$)", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = warehouse.rstrip("/") + "/" + _FALLBACK_SUBDIR
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run's output under the checkpoint folder."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def derived_path(spark: SparkSession, name: str, *key) -> str:
    """A folder for a table derived from ``key`` (input paths and parameters).

    The same key maps to the same folder within one application, so jobs that resume
    (the warehouse rebuild) can share completed days between callers.
    """
    digest = hashlib.sha1(repr(key).encode("utf-8")).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/{name}-{digest}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the file system that holds it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def table_version(spark: SparkSession, path: str) -> str:
    """A text that changes when files under ``path`` are added, removed or replaced."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    summary, newest, folders = fs.getContentSummary(hpath), 0, [hpath]
    while folders:
        for status in fs.listStatus(folders.pop()):
            newest = max(newest, status.getModificationTime())
            if status.isDirectory():
                folders.append(status.getPath())
    return f"{summary.getLength()}-{summary.getFileCount()}-{newest}"


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder, sorted; none when it does not exist."""
    if not path_exists(spark, path):
        return []
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath))


def write_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (used to record that a step completed)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.create(hpath, True).close()


def remove_path(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job created itself in this run."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hpath, True)
