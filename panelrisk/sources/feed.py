"""The site measurement feed: one row per measurement as a clinic sent it.

Senders resend rows and send corrections under the same ``record_id``; the
valid version of a record is the one ingested last.  This module holds the
feed schema, the per-row cleaning (measure names, numeric values) and the
merge that keeps one current version per record.  Cleaning is a narrow
projection, so the same expressions serve the batch reader and the stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelrisk import spec
from panelrisk.functions.values import parse_decimal

FEED_SCHEMA = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("patient_id_anon", T.StringType()),
    T.StructField("site_code", T.StringType()),
    T.StructField("measure", T.StringType()),
    T.StructField("visit", T.IntegerType()),
    T.StructField("value_text", T.StringType()),
    T.StructField("unit", T.StringType()),
    T.StructField("recorded_at", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()),
])

CLEAN_COLUMNS = (
    "record_id", "patient_id_anon", "site_code", "measure", "visit", "value",
    "value_text", "unit", "recorded_at", "ingested_at",
)
# The measure name as sent, kept until the versions of a record are merged.
SENT_MEASURE = "measure_sent"

# Raw spellings that differ from a base name by more than case and blanks.
MEASURE_ALIASES = {"γgt": "ggt"}


def measure_name(raw: Column, bases=spec.VISIT_BASES) -> Column:
    """Trimmed, lower-cased raw name mapped to the export's base spelling.

    Names that match no base after trimming, lower-casing and the alias
    table are kept in their lower-case form.
    """
    low = F.lower(F.trim(raw))
    for alias, target in MEASURE_ALIASES.items():
        low = F.when(low == alias, F.lit(target)).otherwise(low)
    mapped = low
    for base in bases:
        mapped = F.when(low == base.lower(), F.lit(base)).otherwise(mapped)
    return mapped


def clean_rows(feed: DataFrame) -> DataFrame:
    """Normalised measure and parsed value beside the raw text; one row per input row."""
    return feed.select(
        "record_id", "patient_id_anon", "site_code",
        measure_name(F.col("measure")).alias("measure"),
        F.col("visit").cast("int").alias("visit"),
        parse_decimal(F.col("value_text")).alias("value"),
        "value_text", "unit", "recorded_at", "ingested_at", F.col("measure").alias(SENT_MEASURE),
    )


# Version order of one record: the latest ingestion wins, then the greatest
# text; the remaining columns only make exact ties deterministic (a filled
# value beats a missing one).
VERSION_ORDER = ("ingested_at", "value_text", "visit", "recorded_at", SENT_MEASURE, "unit", "site_code",
                 "patient_id_anon")


def latest_version(rows: DataFrame, keep_sent: bool = False) -> DataFrame:
    """One row per ``record_id``: latest ``ingested_at``, then greatest ``value_text``.

    With ``keep_sent`` the measure name as sent stays, for versions that are merged again later.  A single ``max_by`` aggregation: map-side partial aggregation folds
    resends before the shuffle on ``record_id``.
    """
    others = [c for c in CLEAN_COLUMNS if c != "record_id"] + [SENT_MEASURE] * keep_sent
    best = F.max_by(F.struct(*others), F.struct(*VERSION_ORDER))
    merged = rows.groupBy("record_id").agg(best.alias("_v"))
    return merged.select("record_id", *[F.col(f"_v.{c}").alias(c) for c in others])


def clean_feed(feed: DataFrame) -> DataFrame:
    """Batch form of the ingest: cleaned rows, latest version per record."""
    return latest_version(clean_rows(feed))
