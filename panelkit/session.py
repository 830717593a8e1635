"""Session and storage-location helpers.

Jobs never invent machine-local folders. Output tables go under the session's
``spark.sql.warehouse.dir`` and intermediate or streaming state under the
shared ``spark.checkpoint.dir`` that a cluster names; both are read from the
session.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "panelkit",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs assume.

    ANSI mode stays on so that strict parsing fails a job instead of
    silently producing nulls; adaptive execution re-plans joins and
    coalesces shuffle partitions at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _strip_scheme(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") and not path.startswith("file://") else (
        path[len("file://"):] if path.startswith("file://") else path)


def warehouse_root(spark: SparkSession) -> str:
    """Folder for output tables: the session's ``spark.sql.warehouse.dir``."""
    return spark.conf.get("spark.sql.warehouse.dir")


def shared_work_root(spark: SparkSession) -> str:
    """Shared folder for intermediate tables and stream checkpoints.

    This is ``spark.checkpoint.dir``; the cluster sets it to storage that all
    executors see. It must be set: a job never falls back to a local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    return root


def source_tag(source_dir: str) -> str:
    """Stable short name for an input folder, used to keep outputs apart."""
    base = os.path.basename(os.path.normpath(_strip_scheme(source_dir))) or "source"
    digest = hashlib.sha1(os.path.normpath(source_dir).encode()).hexdigest()[:8]
    return f"{base}-{digest}"


def job_output_dir(spark: SparkSession, source_dir: str, job: str) -> str:
    """Output folder of one job run over one input folder, under the warehouse."""
    return "/".join([warehouse_root(spark).rstrip("/"), "panelkit", source_tag(source_dir), job])
