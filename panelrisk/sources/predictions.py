"""The prediction store: scores written by model runs, one current row per key.

Runs append rows; a key (run, target, split, patient or scoring id) may be
written more than once and the latest write wins.  The merge is one
aggregation on the key with map-side partial aggregation, so a hot run or
target only adds rows to combine, never a single oversized group.
"""

from __future__ import annotations

import os
import time
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelrisk import spec

PREDICTION_KEY = ("run_id", "target", "split", spec.ID_COLUMN, spec.TEST_ID_COLUMN)


def latest_predictions(raw: DataFrame) -> DataFrame:
    """One row per prediction key from the row with the latest ``written_at``.

    Among rows written at the same instant the greatest score wins, NaN
    ranking above every number (Spark orders NaN last ascending).  Rows
    without any patient or scoring id carry no key and are dropped.
    """
    keyed = raw.filter(F.col(spec.ID_COLUMN).isNotNull() | F.col(spec.TEST_ID_COLUMN).isNotNull())
    best = F.max_by(
        F.struct("fold", "score", "written_at"),
        F.struct("written_at", "score"),
    )
    merged = keyed.groupBy(*PREDICTION_KEY).agg(best.alias("_w"))
    return merged.select(
        *PREDICTION_KEY,
        F.col("_w.fold").alias("fold"),
        F.col("_w.score").alias("score"),
        F.col("_w.written_at").alias("written_at"),
    )


def oof_scores(predictions: DataFrame, runs=None, drop_nan: bool = True) -> DataFrame:
    """Out-of-fold rows (run_id, target, patient, fold, score) of the merged store."""
    df = predictions.filter(F.col("split") == "oof").filter(F.col(spec.ID_COLUMN).isNotNull())
    if runs is not None:
        df = df.filter(F.col("run_id").isin(list(runs)))
    if drop_nan:
        df = df.filter(F.col("score").isNotNull() & ~F.isnan("score"))
    return df.select("run_id", "target", spec.ID_COLUMN, "fold", "score")


def test_scores(predictions: DataFrame, runs=None) -> DataFrame:
    """Scoring rows (run_id, target, test_id, score) of the merged store."""
    df = predictions.filter(F.col("split") == "test").filter(F.col(spec.TEST_ID_COLUMN).isNotNull())
    if runs is not None:
        df = df.filter(F.col("run_id").isin(list(runs)))
    return df.select("run_id", "target", spec.TEST_ID_COLUMN, "score")


def upsert_predictions(rows: DataFrame, table_path: str, batch_id: str) -> None:
    """Upsert written prediction rows into the store at ``table_path``.

    The store is a log of batches, each a folder ``batch=<batch_id>``
    partitioned by run and target; :func:`read_store` folds it to one
    current row per key.  Writing a batch replaces only that batch's
    folder, so re-running an upsert with the same ``batch_id`` and input
    leaves the store unchanged, and a failed write can simply be repeated.
    """
    safe = "".join(ch if ch.isalnum() or ch in "-_." else "_" for ch in batch_id)
    rows.select(*PREDICTION_KEY, "fold", "score", "written_at").write.mode("overwrite") \
        .partitionBy("run_id", "target").parquet(os.path.join(table_path, f"batch={safe}"))


def read_store(spark, table_path: str) -> DataFrame:
    """Current prediction per key over every batch of the store (latest write wins)."""
    # explicit schema: partition values (run ids, targets) stay strings
    schema = ("run_id string, target string, split string, patient_id_anon string, test_id bigint, "
              "fold int, score double, written_at timestamp, batch string")
    raw = spark.read.schema(schema).option("basePath", table_path).parquet(table_path).drop("batch")
    return latest_predictions(raw.select(*PREDICTION_KEY, "fold", "score", "written_at"))


def replace_run(df: DataFrame, table_path: str, run_id: str) -> None:
    """Write ``df`` as the only rows of run ``run_id`` in the table at ``table_path``.

    Each write is a new version in its own folder and readers take a run's latest, so a repeated run replaces its
    rows, other runs stay as they are, and a reader never sees half of a write.
    """
    folder = os.path.join(table_path, f"run={quote(run_id, safe='')}", f"version={time.time_ns()}")
    df.withColumn("run_id", F.lit(run_id)).write.parquet(folder)


def read_runs(spark, table_path: str, run_id: str | None = None) -> DataFrame:
    """The latest rows of every run (or of one) in a table written by :func:`replace_run`."""
    rows = spark.read.option("basePath", table_path).parquet(table_path if run_id is None else os.path.join(table_path, f"run={quote(run_id, safe='')}"))
    latest = rows.groupBy("run").agg(F.max("version").alias("version"))
    return rows.join(F.broadcast(latest), ["run", "version"]).drop("run", "version")  # a row per run
