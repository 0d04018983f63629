"""Reading the cohort tables and the shared folder for intermediate results."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

COHORT_TABLES = (
    "cohort_train",
    "cohort_test",
    "submission_template",
    "visit_records",
    "run_predictions",
    "run_registry",
    "feature_importance",
    "column_dictionary",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``.

    Parquet keeps column pruning and filter push-down for every later step.
    A missing table raises Spark's ``AnalysisException`` (path not found).
    """
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def read_csv(spark: SparkSession, path: str, schema=None, encoding: str = "UTF-8") -> DataFrame:
    """CSV source with a header; an explicit schema avoids an inference pass.

    Dictionary exports are often Latin-1; pass ``encoding='ISO-8859-1'``.
    """
    reader = spark.read.option("header", True).option("encoding", encoding)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def checkpoint_base(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir`` (registered with the context if it
    is not yet).  Only a local session without the setting gets a fresh
    temporary folder; a cluster session without it is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
        import tempfile
        base = tempfile.mkdtemp(prefix="panelrisk-ckpt-")
    sc.setCheckpointDir(base)
    return sc.getCheckpointDir() or base


def materialize(df: DataFrame) -> DataFrame:
    """Eager reliable checkpoint of ``df`` into the shared checkpoint folder (cuts lineage)."""
    checkpoint_base(df.sparkSession)
    return df.checkpoint(eager=True)


def by_shuffle(df: DataFrame) -> DataFrame:
    """``df`` with the advice to join it by a shuffle of both sides, for tables with a wide row per patient.

    Spark estimates sizes from compressed files and counts an array as one value, so it would take such a table for a
    small one and collect it whole on the driver to broadcast it.
    """
    return df.hint("merge")


def shared_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared checkpoint folder for tables a job writes."""
    base = checkpoint_base(spark)
    return os.path.join(base.replace("file:", ""), f"{purpose}-{uuid.uuid4().hex}")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Register the shared checkpoint folder with the context so ``checkpoint()`` works."""
    checkpoint_base(spark)
