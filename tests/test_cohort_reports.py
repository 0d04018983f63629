"""Survival, export drift, run summaries and feed features against their definitions, on made-up rows and the test tables."""

from __future__ import annotations

import json
import math
import random

import pytest
from pyspark.sql import functions as F

from panelrisk import spec
from panelrisk.operators.drift import column_drift
from panelrisk.operators.feed_summary import measure_features
from panelrisk.operators.ledger import blend_importances, recorded_baselines, run_summary
from panelrisk.operators.survival import event_free_share
from panelrisk.plans import experiments, jobs
from panelrisk.sources.predictions import read_runs, replace_run


def test_event_free_share_of_a_table_worked_by_hand(spark):
    # censored at 60 and 70 beside events at the same ages: they are still at risk there
    rows = [("a", 60.0, 1), ("a", 60.0, 0), ("a", 65.0, 0), ("a", 70.0, 1), ("a", 70.0, 1), ("a", 70.0, 0), ("a", 80.0, 1), ("b", 50.0, 0), ("b", 55.0, None), ("c", 40.0, 1)]
    got = [tuple(r) for r in event_free_share(spark.createDataFrame(rows, "g string, event_time double, label int"), ["g"]).orderBy("g", "event_time").collect()]
    assert [r[:4] for r in got] == [("a", 60.0, 7, 1), ("a", 70.0, 4, 2), ("a", 80.0, 1, 1), ("c", 40.0, 1, 1)]
    assert [r[4] for r in got] == pytest.approx([6 / 7, 3 / 7, 0, 0])


@pytest.mark.parametrize("where", ["sf_dir", "odd_dir"])
def test_survival_by_decile_keeps_its_laws(spark, request, where):
    rows = [tuple(r) for r in jobs.survival_by_decile(spark, request.getfixturevalue(where)).orderBy("target", "score_decile", "age").collect()]
    assert rows and len({r[:3] for r in rows}) == len(rows)
    for before, now in zip(rows, rows[1:], strict=False):
        assert 0 <= now[5] <= 1 and now[4] >= 1
        if before[:2] == now[:2]:
            assert now[5] <= before[5] and now[3] < before[3]


def test_column_drift_matches_all_thresholds(spark, monkeypatch):
    rng = random.Random(2)
    value = lambda: rng.choice([None, float("nan"), 9999.0, -1.5, *range(12)])
    old = [(value(), rng.choice(["1", " 2.5 ", "<0.1", None]), None, 1.0) for _ in range(300)]
    new = [(value(), 1.0, rng.choice(["2.5", "1"])) for _ in range(200)]
    a = spark.createDataFrame([(float(x) if x is not None else None, *r) for x, *r in old], "n double, t string, e double, gone double")
    b = spark.createDataFrame([(float(x) if x is not None else None, *r) for x, *r in new], "n double, e double, t string")
    numbers = lambda xs: [float(x) for x in xs if x not in (None, "<0.1") and not math.isnan(float(x))]
    columns = {"n": ([r[0] for r in old], [r[0] for r in new]), "t": ([r[1] for r in old], [r[2] for r in new]), "e": ([None] * 300, [1.0] * 200), "gone": ([1.0] * 300, [])}
    for rows_per_bucket in (200_000, 3):
        monkeypatch.setattr("panelrisk.operators.ranks.bucket_count", lambda df, keys, rows=None, k=rows_per_bucket: 1 if k > 3 else 4)
        got = {r["column_name"]: r for r in column_drift(a, b, list(columns)).collect()}
        assert list(sorted(got)) == sorted(columns)
        for name, (x, y) in columns.items():
            p, q = numbers(x), numbers(y)
            share = lambda xs, v: sum(x <= v for x in xs) / len(xs)
            assert got[name]["old_missing"] == pytest.approx(1 - len(p) / 300)
            assert got[name]["new_missing"] == pytest.approx(1 - len(q) / 200) and got[name]["in_new"] == (name != "gone")
            assert got[name]["distance"] == (pytest.approx(max(abs(share(p, v) - share(q, v)) for v in {*p, *q})) if p and q else None)


def test_equal_exports_do_not_drift(spark, small_dir):
    train = spark.read.parquet(f"{small_dir}/cohort_train.parquet")
    assert column_drift(train, train, ["Age_v1", "alt_v1"]).agg(F.max("distance"), F.min("in_new")).first() == (0.0, True)


def test_baseline_is_the_nearest_earlier_run_with_a_recorded_score(spark):
    registry = spark.createDataFrame([("r1", None), ("r2", "r1"), ("r3", "r2"), ("r4", "r3"), ("r5", "r0"), ("r6", "r5")], "run_id string, parent_run_id string")
    metrics = spark.createDataFrame([("r1", 0.5, 0.5), ("r2", 1.0, 0.0), ("r3", float("nan"), 0.9), ("r5", None, 0.9)], "run_id string, hepatic_cindex double, death_cindex double")
    got = {r["run_id"]: (r["baseline_run_id"], r["baseline_score"]) for r in recorded_baselines(registry, metrics).collect()}
    assert got == {"r2": ("r1", 0.5), "r3": ("r2", 0.7), "r4": ("r2", 0.7), "r5": (None, None), "r6": ("r2", 0.7)}


def test_run_summary_lists_features_and_compares(spark):
    registry = spark.createDataFrame([("r1", None), ("r2", "r1"), ("r3", "r1")], "run_id string, parent_run_id string")
    metrics = spark.createDataFrame([("r1", 0.5, 0.5)], "run_id string, hepatic_cindex double, death_cindex double")
    scores = spark.createDataFrame([("r2", 0.6, 0.7, 0.63)], "run_id string, cindex_hepatic double, cindex_death double, combined_score double")
    importance = spark.createDataFrame([("r2", "hepatic", "b"), ("r2", "death", "Z"), ("r2", "death", "b"), ("r2", "death", "raw")], "run_id string, target string, feature string")
    got = {r["run_id"]: r for r in run_summary(registry, scores, metrics, importance, ["raw"]).collect()}
    assert got["r2"]["feature_columns"] == ["Z", "b", "raw"] and got["r2"]["added_features"] == ["Z", "b"]
    assert got["r2"]["improvement"] == pytest.approx(0.13) and got["r2"]["accepted"]
    assert got["r3"]["feature_columns"] == [] and got["r3"]["improvement"] is None and got["r3"]["accepted"] is None and got["r3"]["baseline_score"] == 0.5


def test_summaries_are_written_one_document_per_run(spark, small_dir, tmp_path):
    summary = {r["run_id"]: r for r in jobs.run_summary_build(spark, small_dir, str(tmp_path)).collect()}
    files = {p.parent.name.removeprefix("run="): p for p in tmp_path.glob("summaries/run=*/*.json")}
    assert files.keys() == summary.keys() and all(len(p.read_text().splitlines()) == 1 for p in files.values())
    run = next(r for r, s in summary.items() if s["cindex_hepatic"] is not None)
    document = json.loads(files[run].read_text())
    assert {m["target"] for m in document["metrics"]} == {"hepatic", "death"} and document["combined_score"] == summary[run]["combined_score"]
    names = next(tmp_path.glob(f"added_features/run={run}/*.txt")).read_text().splitlines()
    assert names == summary[run]["added_features"] == sorted(names, key=str.encode)


def test_blend_names_the_learner_of_each_row(spark):
    importance = spark.createDataFrame([("a", "hepatic", "x", 1.0, "old"), ("b", "hepatic", "x", 0.0, None), ("c", "hepatic", "x", 2.0, None)],
                                       "run_id string, target string, feature string, importance double, source_model string")
    registry = spark.createDataFrame([("a", "forest")], "run_id string, model_class string")
    assert sorted(map(tuple, blend_importances(importance, registry, ("a", "b")).collect())) == [("a", "forest", "hepatic", "x", 1.0), ("b", None, "hepatic", "x", 0.0)]


def test_a_repeated_run_replaces_only_its_own_rows(spark, tmp_path):
    table = str(tmp_path / "runs")
    for run, values in (("001", [1, 2]), ("a/b", [3]), ("001", [4])):
        replace_run(spark.createDataFrame([(v,) for v in values], "v int"), table, run)
    assert sorted(map(tuple, read_runs(spark, table).select("run_id", "v").collect())) == [("001", 4), ("a/b", 3)]
    assert [r["v"] for r in read_runs(spark, table, "001").collect()] == [4]


def test_features_are_alike_from_both_forms_and_any_order(spark):
    visits = [("p", "alt", 1, 0.1, 5), ("p", "alt", 2, 0.2, 6), ("p", "alt", 3, 0.3, 7), ("p", "alt", 3, 0.9, 6), ("p", "alt", None, 8.0, 1), ("p", "alt", 4, None, 8), ("q", "other", 1, 1.0, 1)]
    schema = "patient_id_anon string, measure string, visit int, value double, recorded_at long"
    frames = [spark.createDataFrame(v, schema) for v in (visits, visits[::-1])]
    frames.append(frames[0].where("recorded_at != 6 or visit = 2").withColumn("recorded_at", F.lit(None).cast("timestamp")))
    got = [[tuple(r) for r in measure_features(f).collect()] for f in frames]
    at = spec.VISIT_BASES.index("alt") * 6
    assert got[0] == got[1] == got[2] and got[0][0][1][at:at + 6] == [3.0, 0.1, 0.3, 0.1, 0.3, pytest.approx(0.2)]


def test_feed_patients_with_equal_records_get_equal_scores(spark, small_dir, tmp_path):
    feed = spark.read.parquet(f"{small_dir}/visit_records.parquet")
    copies = feed.withColumns({"record_id": -F.col("record_id") - 1, "patient_id_anon": F.concat(F.lit("copy-"), "patient_id_anon"), "measure": F.concat(F.lit(" "), F.upper("measure"))})
    empty = feed.limit(1).withColumns({"patient_id_anon": F.lit("nothing"), "record_id": F.lit(10**15), "value_text": F.lit("NA")})
    feed.unionByName(copies).unionByName(feed.limit(50)).unionByName(empty).write.parquet(f"{tmp_path}/visit_records.parquet")
    for name in ("cohort_train", "cohort_test"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    got = {r[0]: tuple(r[1:]) for r in experiments.feed_risk_scoring(spark, str(tmp_path)).collect()}
    assert len(got) == 2 * feed.select("patient_id_anon").distinct().count() + 1 and "nothing" in got
    assert all(0 <= v <= 1 for scores in got.values() for v in scores)
    assert all(got[p] == got["copy-" + p] for p in got if "copy-" + p in got)


def test_submission_is_whole_or_fails(spark, sf_dir, tmp_path):
    result = jobs.submission_build(spark, sf_dir, out_path=f"{tmp_path}/out")
    written = spark.read.option("header", True).csv(f"{tmp_path}/out")
    template = spark.read.parquet(f"{sf_dir}/submission_template.parquet")
    assert written.columns == result.columns and written.count() == result.count() == template.select(spec.TEST_ID_COLUMN).distinct().count()
    assert len(list((tmp_path / "out").glob("*.csv"))) == 1

    for name in ("run_predictions", "late_predictions"):
        spark.read.parquet(f"{sf_dir}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    template.unionByName(template.limit(1).withColumn(spec.TEST_ID_COLUMN, F.lit(-5).cast("long"))).write.parquet(f"{tmp_path}/submission_template.parquet")  # an id made up for the test
    with pytest.raises(jobs.SubmissionGaps) as err:
        jobs.submission_build(spark, str(tmp_path))
    assert [r[0] for r in spark.read.parquet(err.value.path).collect()] == [-5] and err.value.total == 1
