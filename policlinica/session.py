"""Spark session settings for the clinic jobs, and the shared work folder.

Jobs that write tables or cut lineage use the folder the cluster names in
``spark.checkpoint.dir`` (or the context's checkpoint directory); they never
fall back to a machine-local temporary folder.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "policlinica",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with the settings the jobs assume (UTC, AQE on)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the session's shared checkpoint directory.

    The directory comes from the session (``spark.checkpoint.dir`` or the
    context's checkpoint directory). Only a single-machine ``local`` session
    without one gets a fresh temporary folder; on a cluster a missing setting
    raises, because a machine-local folder is not shared between executors.
    """
    base = spark.sparkContext.getCheckpointDir()
    if not base:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured and spark.sparkContext.master.startswith("local"):
            configured = tempfile.mkdtemp(prefix="run-")
        if not configured:
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        spark.sparkContext.setCheckpointDir(configured)
        base = spark.sparkContext.getCheckpointDir()
    return "/".join([base.rstrip("/"), "policlinica", *parts])
