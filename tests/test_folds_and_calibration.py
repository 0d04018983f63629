"""Stratified folds and isotonic calibration on the test tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from panelrisk.operators.calibration import isotonic_calibration, isotonic_cross_fit
from panelrisk.plans import jobs


def test_folds_are_complete_and_balanced(spark, sf_dir):
    folds = jobs.stratified_folds(spark, sf_dir)
    labels = jobs._labels(spark, sf_dir)
    assert folds.count() == labels.count()
    assert folds.select("target", "patient_id_anon").distinct().count() == folds.count()
    sizes = folds.groupBy("target", "label", "fold").count().groupBy("target", "label").agg(
        (F.max("count") - F.min("count")).alias("spread"), F.count_distinct("fold").alias("k")).collect()
    assert all(r["spread"] <= 1 and r["k"] == 5 for r in sizes)
    again = jobs.stratified_folds(spark, sf_dir)
    assert again.exceptAll(folds).count() == 0


def _pav(points):
    """Pool-adjacent-violators on (x, y) with tied x pooled first."""
    by_x = {}
    for x, y in points:
        s, n = by_x.get(x, (0.0, 0))
        by_x[x] = (s + y, n + 1)
    blocks = []
    for x in sorted(by_x):
        s, n = by_x[x]
        blocks.append([s, n, [x]])
        while len(blocks) > 1 and blocks[-2][0] / blocks[-2][1] > blocks[-1][0] / blocks[-1][1]:
            s2, n2, xs = blocks.pop()
            blocks[-1][0] += s2
            blocks[-1][1] += n2
            blocks[-1][2] += xs
    return {x: b[0] / b[1] for b in blocks for x in b[2]}


def test_isotonic_matches_pool_adjacent_violators(spark):
    rows = [("t", f"p{i}", y, s) for i, (y, s) in enumerate(
        [(0, 0.1), (1, 0.2), (0, 0.2), (0, 0.3), (1, 0.35), (0, 0.4), (1, 0.4), (1, 0.9), (0, 0.95), (1, 0.99)])]
    df = spark.createDataFrame(rows, "target string, patient_id_anon string, label int, score double")
    fitted = _pav([(s, y) for _, _, y, s in rows])
    got = {r["patient_id_anon"]: r["calibrated_score"] for r in isotonic_calibration(df).collect()}
    for _, p, _, s in rows:
        assert abs(got[p] - fitted[s]) < 1e-12


def test_cross_fit_uses_other_folds_and_nulls_lonely_fold(spark):
    rows = [("t", "a", 0, 0, 0.1), ("t", "b", 1, 0, 0.9), ("t", "c", 0, 1, 0.2), ("t", "d", 1, 1, 0.8),
            ("u", "e", 1, 0, 0.5)]
    df = spark.createDataFrame(rows, "target string, patient_id_anon string, label int, fold int, score double")
    got = {r["patient_id_anon"]: r["calibrated_score"] for r in isotonic_cross_fit(df).collect()}
    assert got["e"] is None
    assert got["a"] == 0.0 and got["b"] == 1.0  # fold 0 scored by the fit on fold 1 (clamped ends)


def test_calibration_reads_its_input_once_for_all_fits(spark, scratch_dir):
    path = f"{scratch_dir}/scored"
    spark.range(40).selectExpr("'death' AS target", "string(id) AS patient_id_anon", "int(id % 5) AS fold", "int(id % 3 = 0) AS label", "id / 40 AS score").write.parquet(path)
    for fit in (isotonic_calibration, isotonic_cross_fit):
        calibrated = fit(spark.read.parquet(path))
        assert calibrated.count() == 40 and not calibrated.inputFiles()


def test_prediction_upsert_rerun_changes_nothing(spark, sf_dir, scratch_dir):
    import os

    def rows(df):
        # NaN scores are kept; compare them by their text
        return sorted((tuple("nan" if isinstance(v, float) and v != v else v for v in r) for r in df.collect()), key=str)

    path = os.path.join(scratch_dir, "prediction-table")
    first = rows(jobs.prediction_store_merge(spark, sf_dir, path))
    again = rows(jobs.prediction_store_merge(spark, sf_dir, path))
    assert first == again
    parts = {p for p in os.listdir(os.path.join(path, "batch=run_predictions")) if p.startswith("run_id=")}
    assert parts and all(os.path.isdir(os.path.join(path, "batch=run_predictions", p)) for p in parts)


def test_schema_audit_written_as_one_json_document(spark, sf_dir, scratch_dir):
    import json
    import os

    out = os.path.join(scratch_dir, "audit")
    row = jobs.schema_audit(spark, sf_dir, out).collect()[0]
    files = [f for f in os.listdir(out) if f.endswith(".json")]
    assert len(files) == 1
    with open(os.path.join(out, files[0]), encoding="utf-8") as fh:
        doc = json.loads(fh.read())
    assert doc["row_count"] == row["row_count"] and doc["visit_groups"] == row["visit_groups"]


def test_blend_runs_write_their_test_scores(spark, sf_dir, scratch_dir):
    import os

    from panelrisk.sources.predictions import read_store

    path = os.path.join(scratch_dir, "blend-table")
    fold_path = os.path.join(scratch_dir, "blend-folds")
    summary = jobs.weight_grid_blend_run(spark, sf_dir, table_path=path, fold_path=fold_path).collect()
    jobs.blend_selection_run(spark, sf_dir, table_path=path)
    store = read_store(spark, path)
    runs = {r["run_id"] for r in store.select("run_id").distinct().collect()}
    assert runs == {"blend_weight_grid", "blend_selection"}
    assert store.filter("split <> 'test'").count() == 0
    assert {r["target"] for r in summary} <= {"hepatic", "death"}
    folds = spark.read.parquet(fold_path)
    assert folds.count() > 0


def test_kept_statistics_apply_to_the_scoring_table(spark, sf_dir, scratch_dir):
    import os

    from panelrisk.operators import transforms as tr

    w_path = os.path.join(scratch_dir, "winsor-model")
    r_path = os.path.join(scratch_dir, "robust-model")
    jobs.winsorize(spark, sf_dir, model_path=w_path).count()
    jobs.robust_scale(spark, sf_dir, model_path=r_path).count()
    cuts = tr.load_statistics(spark, w_path)
    scored = jobs.winsorize_scoring(spark, sf_dir, w_path)
    for b, (lo, hi) in cuts.items():
        row = scored.agg({f"wins_{b}": "min"}).collect()[0][0], scored.agg({f"wins_{b}": "max"}).collect()[0][0]
        assert row[0] is None or (lo - 1e-12 <= row[0] and row[1] <= hi + 1e-12)
    assert jobs.robust_scale_scoring(spark, sf_dir, r_path).count() == spark.read.parquet(
        os.path.join(sf_dir, "cohort_test.parquet")).count()


def test_summary_report_is_short_text(spark, sf_dir, scratch_dir):
    import os

    out = os.path.join(scratch_dir, "ea-report")
    rows = jobs.ea_summary(spark, sf_dir, report_path=out).collect()
    lines = [ln for f in os.listdir(out) if f.startswith("part-") for ln in open(os.path.join(out, f), encoding="utf-8")]
    assert len(lines) == len(rows) and all("rows" in ln for ln in lines)


def test_training_frame_reports_null_label_exclusions(spark, sf_dir):
    excluded = {r["target"]: r["excluded"] for r in jobs.training_frame_excluded(spark, sf_dir).collect()}
    clean = jobs.clean_outcomes(jobs._train(spark, sf_dir))
    assert excluded["death"] == clean.filter("death IS NULL").count()
    assert excluded["hepatic"] == clean.filter("evenements_hepatiques_majeurs IS NULL").count()


def test_full_stack_shape_and_rank_columns(spark, odd_dir):
    from panelrisk.plans import stacks

    raw = spark.read.parquet(f"{odd_dir}/cohort_train.parquet")
    frame, names, _ = stacks.build_features(raw, list(stacks.FAMILIES), materialize=True)
    assert len(names) == 428 and len(frame.columns) == len(raw.columns) + 428
    assert frame.count() == raw.count()
    ranked = jobs.percentile_rank(spark, odd_dir)
    key = ["patient_id_anon", "alt_visit_mean_pct_rank", "BMI_visit_mean_pct_rank"]
    assert sorted(map(tuple, frame.select(*key).collect())) == sorted(map(tuple, ranked.select(*key).collect()))
