"""FIB-4 over time and the monthly feed report against plain versions in Python."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict
from datetime import date, timezone
from statistics import median

import pytest

from panelrisk.operators.monitoring import fib4_course
from panelrisk.plans import jobs
from panelrisk.sources.feed import clean_feed


def _feed(spark, folder):
    return spark.read.parquet(os.path.join(folder, "visit_records.parquet"))


def test_course_equals_a_walk_through_each_patients_records(spark, odd_dir):
    feed = _feed(spark, odd_dir)
    records = [r for r in clean_feed(feed).collect() if r["measure"] in ("Age", "alt", "ast", "plt") and r["value"] and 0 < r["value"] < math.inf
               and r["patient_id_anon"] is not None and r["recorded_at"]]
    current, last, want = defaultdict(dict), {}, {}
    for r in sorted(records, key=lambda r: (r["recorded_at"], r["record_id"] is not None, r["record_id"])):
        patient, now = r["patient_id_anon"], current[r["patient_id_anon"]]
        now[r["measure"]] = r["value"]
        if len(now) == 4:
            fib4 = now["Age"] * now["ast"] / (now["plt"] * math.sqrt(now["alt"]))
            want[patient, r["recorded_at"]] = fib4
    rows = jobs.fib4_monitoring(spark, odd_dir).collect()
    assert {(r["patient_id_anon"], r["recorded_at"]): r["fib4_proxy"] for r in rows} == pytest.approx(want) and len(rows) == len(want) > 0
    for r in sorted(rows, key=lambda r: r["recorded_at"]):
        high = r["fib4_proxy"] > 2.67
        assert (r["risk_level"] == "high") == high and r["newly_high"] == (high and not last.get(r["patient_id_anon"], False))
        last[r["patient_id_anon"]] = high


def test_resends_change_nothing_in_the_course(spark, small_dir):
    feed = _feed(spark, small_dir)
    assert sorted(fib4_course(clean_feed(feed)).collect()) == sorted(fib4_course(clean_feed(feed.unionByName(feed).repartition(5))).collect())


def test_site_report_equals_plain_counts(spark, odd_dir, scratch_dir):
    feed = _feed(spark, odd_dir)
    sent = defaultdict(Counter)
    for r in feed.collect():
        sent[r["record_id"]][r] += 1
    valid = {r["record_id"]: r for r in clean_feed(feed).collect()}
    want = defaultdict(lambda: [0, 0, 0, 0, 0, []])
    for record, rows in sent.items():
        v = valid[record]
        at = v["recorded_at"] and v["recorded_at"].astimezone(timezone.utc)
        own = want[v["site_code"], at and date(at.year, at.month, 1)]
        text = (v["value_text"] or "").strip(" ")
        for k, n in enumerate((1, sum(rows.values()) - len(rows), len(rows) > 1, text == "", text != "" and v["value"] is None)):
            own[k] += n
        arrived = [r["ingested_at"] for r in rows if r["ingested_at"]]
        if at and arrived:
            own[5].append((min(arrived) - v["recorded_at"]).total_seconds() / 3600)
    log = os.path.join(scratch_dir, "receipts")
    for _ in range(2):  # a second run on the same log reads nothing new
        got = jobs.site_feed_report(spark, odd_dir, log).collect()
        assert {tuple(r)[:2]: tuple(r)[2:7] for r in got} == {k: tuple(x[:5]) for k, x in want.items()} and len(got) == len(want)
        for r in got:
            delays = want[r["site_code"], r["month"]][5]
            assert r["median_delay_hours"] == (pytest.approx(median(delays)) if delays else None)


def test_report_reads_the_receipts_once(spark):
    from pyspark.sql import functions as F

    from panelrisk.sources.feed import FEED_SCHEMA
    from panelrisk.streaming.feed_quality import site_report

    # one record made up for the test
    row = spark.createDataFrame([(1, "p", "s", "alt", 1, "5", "u", None, None)], FEED_SCHEMA).withColumn("times", F.lit(2).cast("long"))
    reads = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            reads.add(batch.num_rows)
            yield batch

    report = site_report(row.mapInArrow(counted, row.schema)).collect()
    assert [(r["site_code"], r["records"], r["resent_rows"]) for r in report] == [("s", 1, 1)]
    assert reads.value == 1
