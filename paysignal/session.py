"""Session helpers: building a session and locating the shared work folder.

Jobs that cut lineage or store intermediate tables write under the folder the
cluster names in ``spark.checkpoint.dir``. That folder is shared storage on a
real cluster, so a lost executor never takes a stored table with it.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

WORK_SUBDIR = "paysignal"


def build_session(master: str | None = None, app_name: str = "paysignal", **conf: str) -> SparkSession:
    """Create (or reuse) a session with settings suited to these jobs.

    AQE coalesces small shuffle partitions and splits skewed join partitions at
    runtime; timestamps are kept without a time zone, so the session zone only
    matters for display.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for stored tables and checkpoints.

    Read from ``spark.checkpoint.dir``; when the session has none, fall back to
    a folder inside the session's warehouse directory (Spark's own home for
    managed tables) and register it as the checkpoint directory.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            root = None
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_paysignal_work"
        sc.setCheckpointDir(root)
    elif sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the work root for a named stored table."""
    return "/".join([work_root(spark), WORK_SUBDIR, *parts])


def source_tag(path: str) -> str:
    """A short stable tag for an input folder, to keep stored tables of different inputs apart."""
    norm = os.path.normpath(path)
    base = os.path.basename(norm) or "input"
    digest = hashlib.sha1(norm.encode()).hexdigest()[:10]
    safe = "".join(ch if ch.isalnum() else "_" for ch in base)
    return f"{safe}_{digest}"
