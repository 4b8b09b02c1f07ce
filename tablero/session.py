"""Session helpers: where jobs store tables and checkpoints."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

# Spark setting that names the folder where report tables are stored.  When it
# is unset, the session's warehouse folder is used.
OUTPUT_DIR_CONF = "spark.tablero.output.dir"


def build_session(app_name: str = "tablero", master: str | None = None) -> SparkSession:
    """Create or fetch a session with settings suited to these jobs."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.requireAllClusterKeysForCoPartition", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    return builder.getOrCreate()


def output_root(spark: SparkSession) -> str:
    """Folder under which report tables are written."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the cluster's checkpoint folder, naming one only if none is set.

    Lineage is cut with reliable checkpoints, which must live on storage that
    every executor can read.  The folder named by ``spark.checkpoint.dir`` is
    used as it is; when a local session has none, a folder under the output
    root is named instead.  On a cluster that folder could be one machine's own,
    so there a missing setting is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured and not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    target = configured or os.path.join(output_root(spark), "_checkpoints")
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir()
