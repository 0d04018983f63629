"""Streaming ingest of the site feed: result, restart safety and unparsed counts."""

from __future__ import annotations

import os

import panelrisk.sources as sources_pkg
from panelrisk.streaming.feed_ingest import read_visit_table, start_ingest, unparsed_counts

SQL = os.path.join(os.path.dirname(sources_pkg.__file__), "feed_latest_version.sql")


def _run(spark, source, base):
    q = start_ingest(spark, source, os.path.join(base, "table"), os.path.join(base, "ckpt"),
                     table="visit_records.parquet")
    q.awaitTermination()
    return read_visit_table(spark, os.path.join(base, "table"))


def test_replayed_batch_overwrites_its_own_output(spark, small_dir, scratch_dir):
    from panelrisk.streaming.feed_ingest import _write_batch

    base = os.path.join(scratch_dir, "feed-replay")
    batch = spark.read.parquet(os.path.join(small_dir, "visit_records.parquet"))
    write = _write_batch(os.path.join(base, "table"))
    write(batch, 0)
    write(batch, 0)  # the same batch id replayed after a failure
    table = read_visit_table(spark, os.path.join(base, "table"))
    assert table.count() == batch.select("record_id").distinct().count()
    counts = unparsed_counts(spark, os.path.join(base, "table")).collect()[0]
    assert counts["rows_in"] == batch.count()


def test_long_to_wide_round_trips_the_wide_to_long_reshape(spark):
    from pyspark.sql import functions as F

    from panelrisk.operators.feed_summary import long_to_wide

    # made-up long rows: two patients, repeated visit for one cell, a null value and a null visit
    rows = [
        (1, "p1", "alt", 1, 10.0, "2020-01-01 00:00:00"),
        (2, "p1", "alt", 1, 11.0, "2020-02-01 00:00:00"),
        (3, "p1", "alt", 3, 12.0, "2020-03-01 00:00:00"),
        (4, "p2", "BMI", 2, 30.5, "2021-01-01 00:00:00"),
        (5, "p2", "BMI", 1, None, "2021-01-01 00:00:00"),
        (6, "p2", "alt", None, 9.0, "2021-01-01 00:00:00"),
    ]
    df = spark.createDataFrame(rows, "record_id long, patient_id_anon string, measure string, visit int, "
                                     "value double, recorded_at string").withColumn("recorded_at", F.to_timestamp("recorded_at"))
    cols = [("alt", k, f"alt_v{k}") for k in (1, 2, 3)] + [("BMI", k, f"BMI_v{k}") for k in (1, 2)]
    got = {r["patient_id_anon"]: r.asDict() for r in long_to_wide(df, cols).collect()}
    assert got["p1"]["alt_v1"] == 11.0 and got["p1"]["alt_v2"] is None and got["p1"]["alt_v3"] == 12.0
    assert got["p2"]["BMI_v2"] == 30.5 and got["p2"]["BMI_v1"] is None and got["p2"]["alt_v1"] is None


def test_compaction_keeps_the_current_table(spark, small_dir, scratch_dir):
    from pyspark.sql import functions as F

    from panelrisk.sources.feed import clean_feed
    from panelrisk.streaming.feed_ingest import _write_batch, compact

    base = os.path.join(scratch_dir, "feed-compact", "table")
    feed = spark.read.parquet(os.path.join(small_dir, "visit_records.parquet"))
    first = feed.filter(F.col("record_id") % 2 == 0)
    second = feed.filter(F.col("record_id") % 2 == 1)
    write = _write_batch(base)
    write(first, 0)
    assert compact(spark, base) == 0
    write(second, 1)
    # a late correction of an already compacted record arrives in batch 2
    late = first.limit(1).withColumn("ingested_at", F.col("ingested_at") + F.expr("INTERVAL 400 DAYS")) \
        .withColumn("value_text", F.lit("12.5"))
    write(late, 2)
    got = {r["record_id"]: r.asDict() for r in read_visit_table(spark, base).collect()}
    want = {r["record_id"]: r.asDict() for r in clean_feed(feed.unionByName(late)).collect()}
    assert got == want
    assert compact(spark, base) == 2
    assert {r["record_id"]: r.asDict() for r in read_visit_table(spark, base).collect()} == want


def test_feed_stored_as_a_folder_of_part_files(spark, small_dir, scratch_dir):
    source = os.path.join(scratch_dir, "feed-folder")
    feed = spark.read.parquet(os.path.join(small_dir, "visit_records.parquet"))
    feed.repartition(3).write.parquet(os.path.join(source, "visit_records.parquet"))
    first = _run(spark, source, os.path.join(scratch_dir, "feed-folder-out")).count()
    assert first == feed.select("record_id").distinct().count()
    assert _run(spark, source, os.path.join(scratch_dir, "feed-folder-out")).count() == first
