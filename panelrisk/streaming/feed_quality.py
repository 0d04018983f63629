"""What clinics send, as it arrives: resends, corrections, unreadable values and delays.

The visit table keeps one version per record, so it can't tell how often a
record was sent.  This log counts equal rows per micro-batch, one folder per
batch; a batch replayed after a failure replaces its own folder.  Readers add
the counts up, so neither late rows nor the order of arrival matter.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from panelrisk.functions.values import parse_decimal
from panelrisk.operators.ranks import exact_percentiles
from panelrisk.sources.feed import FEED_SCHEMA, SENT_MEASURE, VERSION_ORDER
from panelrisk.sources.tables import materialize
from panelrisk.streaming.feed_ingest import read_feed

SENT = FEED_SCHEMA.fieldNames()


def start_receipts(spark: SparkSession, source_path: str, log_path: str, checkpoint_path: str, table: str | None = None):
    """Count the rows of the feed that have arrived since the last run into the log at ``log_path``; returns the query."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.groupBy(*SENT).agg(F.count(F.lit(1)).alias("times")).write.mode("overwrite").parquet(os.path.join(log_path, f"batch={batch_id}"))

    stream = read_feed(spark, source_path, table)
    return stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_path).trigger(availableNow=True).start()


def read_receipts(spark: SparkSession, log_path: str) -> DataFrame:
    """Each different row that was sent, and how many ``times``; rows of one record lie together."""
    log = spark.read.schema(StructType([*FEED_SCHEMA.fields, StructField("times", LongType())])).parquet(log_path)
    return log.repartition("record_id").groupBy(*SENT).agg(F.sum("times").alias("times"))


def site_report(receipts: DataFrame) -> DataFrame:
    """One row per clinic and calendar month (UTC) in which its records were taken.

    All rows of a record count where its valid version belongs.  Rows equal in
    every column are resends; different rows under one record are corrections.
    Records without a time stand under a null month.
    """
    order = F.struct(*["measure" if c == SENT_MEASURE else c for c in VERSION_ORDER])
    records = receipts.groupBy("record_id").agg(
        F.max_by(F.struct("site_code", "recorded_at", "value_text"), order).alias("valid"),
        F.count(F.lit(1)).alias("versions"), F.sum("times").alias("rows"), F.min("ingested_at").alias("arrived"))
    day = F.date_from_unix_date(F.floor(F.unix_seconds("valid.recorded_at") / 86400).cast("int"))
    text = F.trim(F.coalesce("valid.value_text", F.lit("")))
    records = records.select(
        "valid.site_code", F.trunc(day, "month").alias("month"), "versions", "rows", (text == "").alias("missing"),
        ((text != "") & parse_decimal(F.col("valid.value_text")).isNull()).alias("unreadable"),
        ((F.unix_micros("arrived") - F.unix_micros("valid.recorded_at")) / 3.6e9).alias("delay"))
    records = records.withColumn("place", F.to_json(F.struct("site_code", "month")))  # never null, so it can be joined on
    records = materialize(records)  # the counts and each step of the median read it
    counts = records.groupBy("place", "site_code", "month").agg(
        F.count(F.lit(1)).alias("records"), F.sum(F.col("rows") - F.col("versions")).alias("resent_rows"),
        F.count_if(F.col("versions") > 1).alias("corrected_records"), F.count_if("missing").alias("missing_values"),
        F.count_if("unreadable").alias("unreadable_values"))
    median = exact_percentiles(records, ["place"], "delay", [0.5])
    return counts.join(median, "place", "left").select(
        "site_code", "month", "records", "resent_rows", "corrected_records", "missing_values", "unreadable_values",
        F.col("percentiles")[0].alias("median_delay_hours"))
