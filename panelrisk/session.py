"""Spark session for command-line runs and tests.

On a cluster the session comes from the platform: an active session is
used as it is, and ``spark.checkpoint.dir`` is read from it (it must name a
shared folder).  Only a new local session gets settings filled in, and a
local temporary checkpoint folder only when none is configured.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession


def _register_checkpoint_dir(spark: SparkSession, fallback: str | None) -> None:
    if spark.sparkContext.getCheckpointDir() is not None:
        return
    base = spark.conf.get("spark.checkpoint.dir", None) or fallback
    if base:
        spark.conf.set("spark.checkpoint.dir", base)
        spark.sparkContext.setCheckpointDir(base)


def build_session(master: str | None = None, app_name: str = "panelrisk", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None) -> SparkSession:
    active = SparkSession.getActiveSession()
    if active is not None:
        _register_checkpoint_dir(active, checkpoint_dir)
        return active
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", os.environ.get("PANELRISK_DRIVER_MEMORY", "8g"))
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    local = (master or spark.sparkContext.master).startswith("local")
    # a machine-local folder only for local runs; a cluster must configure a shared one
    _register_checkpoint_dir(spark, tempfile.mkdtemp(prefix="panelrisk-ckpt-") if local else None)
    return spark
