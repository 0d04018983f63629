"""Stream the site feed into the long visit table.

Design: the visit table is an append-only log of cleaned, per-batch
de-duplicated rows, one folder per micro-batch (``batch=<id>``), plus a
merge on read that keeps the latest version of each ``record_id``.

* Upsert without a table format: a correction is just a newer row in the
  log; readers fold the log with one ``max_by`` per ``record_id``.  No
  state store holds every record id, so late rows (months late) are kept
  without a watermark and without unbounded streaming state.
* Restart safety: each micro-batch overwrites only its own folder.  After a
  crash Spark replays the last uncommitted batch id from the checkpoint and
  the rewrite replaces the partial output, so no record is lost or doubled.
* Counts of rows whose value does not parse are written per batch beside
  the log in the same idempotent way.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrisk.sources.feed import FEED_SCHEMA, SENT_MEASURE, clean_rows, latest_version

LOG_DIR = "log"
METRICS_DIR = "metrics"


def _write_batch(table_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = clean_rows(batch).persist()
        try:
            latest_version(rows, keep_sent=True).write.mode("overwrite").parquet(
                os.path.join(table_path, LOG_DIR, f"batch={batch_id}"))
            rows.agg(
                F.count(F.lit(1)).alias("rows_in"),
                F.count_if(F.col("value").isNull()).alias("rows_unparsed"),
                F.count_if(F.col("value").isNull() & F.col("value_text").isNotNull()
                           & (F.trim(F.col("value_text")) != "")).alias("rows_unparsed_text"),
            ).withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
                os.path.join(table_path, METRICS_DIR, f"batch={batch_id}"))
        finally:
            rows.unpersist()
    return write


def read_feed(spark: SparkSession, source_path: str, table: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """The feed as a stream of rows as they were sent."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if table:
        # a glob with one match lets the stream read a single file as well as a folder
        source_path = f"{source_path.rstrip('/')}/{table[:-1]}[{table[-1]}]"
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source_path)


def start_ingest(spark: SparkSession, source_path: str, table_path: str, checkpoint_path: str,
                 files_per_trigger: int | None = None, available_now: bool = True,
                 table: str | None = None):
    """Start the streaming ingest from Parquet files in the folder ``source_path``.

    ``table`` names the feed's file or folder of part files when the source
    folder holds other tables too.

    ``available_now`` processes everything present and stops (scheduled
    runs); pass ``False`` for a continuously running query.  Returns the
    ``StreamingQuery``.
    """
    writer = read_feed(spark, source_path, table, files_per_trigger).writeStream.foreachBatch(_write_batch(table_path)).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


SNAPSHOT_DIR = "snapshots"


def _latest_snapshot(spark: SparkSession, table_path: str):
    """Highest batch id covered by a snapshot, or None when there is none."""
    path = os.path.join(table_path, SNAPSHOT_DIR)
    try:
        snaps = spark.read.schema(_log_schema().add("upto", "long")).parquet(path)
        return snaps.agg(F.max("upto")).collect()[0][0]
    except Exception as exc:  # no snapshot folder yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise


def read_visit_table(spark: SparkSession, table_path: str, keep_sent: bool = False) -> DataFrame:
    """The current visit table: newest snapshot plus later log batches, latest version per record.

    Both reads filter on their partition column, so a compacted table only
    scans the snapshot and the batches written after it.
    """
    log = spark.read.schema(_log_schema()).parquet(os.path.join(table_path, LOG_DIR))
    upto = _latest_snapshot(spark, table_path)
    if upto is None:
        return latest_version(log.drop("batch"), keep_sent)
    snap = spark.read.schema(_log_schema().add("upto", "long")).parquet(os.path.join(table_path, SNAPSHOT_DIR)) \
        .filter(F.col("upto") == upto).drop("upto", "batch")
    recent = log.filter(F.col("batch") > upto).drop("batch")
    return latest_version(snap.unionByName(recent), keep_sent)


def compact(spark: SparkSession, table_path: str) -> int:
    """Fold the visit table into a snapshot covering every batch written so far; returns that batch id.

    Earlier log folders and snapshots are left in place (their removal is a
    storage policy outside this job); readers skip them by partition.
    """
    log = spark.read.schema(_log_schema()).parquet(os.path.join(table_path, LOG_DIR))
    upto = log.agg(F.max("batch")).collect()[0][0]
    if upto is None:
        return -1
    current = read_visit_table(spark, table_path, keep_sent=True)
    current.withColumn("batch", F.lit(None).cast("long")).write.mode("overwrite").parquet(
        os.path.join(table_path, SNAPSHOT_DIR, f"upto={upto}"))
    return int(upto)


def unparsed_counts(spark: SparkSession, table_path: str) -> DataFrame:
    """Rows read, rows without a numeric value, and those with non-empty text, over all batches."""
    m = spark.read.parquet(os.path.join(table_path, METRICS_DIR))
    return m.agg(F.sum("rows_in").alias("rows_in"), F.sum("rows_unparsed").alias("rows_unparsed"),
                 F.sum("rows_unparsed_text").alias("rows_unparsed_text"))


def _log_schema():
    from pyspark.sql import types as T
    fields = {f.name: f for f in FEED_SCHEMA.fields}
    return T.StructType([
        fields["record_id"], fields["patient_id_anon"], fields["site_code"], fields["measure"],
        fields["visit"], T.StructField("value", T.DoubleType()), fields["value_text"], fields["unit"],
        fields["recorded_at"], fields["ingested_at"], T.StructField(SENT_MEASURE, T.StringType()), T.StructField("batch", T.LongType()),
    ])
