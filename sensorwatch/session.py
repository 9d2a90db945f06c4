"""Spark session set-up and the shared work folder.

Jobs that checkpoint, land tables or run streams need a folder that every
executor can reach.  The cluster names it in ``spark.checkpoint.dir``; this
module reads that setting and hands out one fresh sub-folder per run.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC timestamps, ANSI casts, adaptive execution
# (partition coalescing and skew splitting), Arrow for the pandas steps.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "sensorwatch",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by the cluster for checkpoints and job output.

    Read from ``spark.checkpoint.dir``.  When it is unset on a local master (a
    single machine, as in tests), a new temporary folder is taken and set; on
    a cluster the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root
    if spark.sparkContext.master.startswith("local"):
        return ensure_checkpoint_dir(spark, tempfile.mkdtemp(prefix="sensorwatch-"))
    raise RuntimeError(
        "spark.checkpoint.dir is not set; jobs that write state or output "
        "need a folder shared by all executors")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, or ``fallback`` when none is set.

    Intended for local runs and tests; on a cluster the setting is present and
    ``fallback`` is ignored.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        # The setting itself cannot change at runtime; the context's checkpoint
        # folder can, and is read back by checkpoint_root.
        os.makedirs(fallback, exist_ok=True)
        spark.sparkContext.setCheckpointDir(fallback)
        root = spark.sparkContext.getCheckpointDir() or fallback
    return root


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint root for one run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"
