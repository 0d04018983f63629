"""Tables with a wide row per patient are never collected on the driver to be joined."""

from __future__ import annotations

from panelrisk.operators import error_analysis as ea
from panelrisk.operators import outcome as oc
from panelrisk.plans import jobs
from panelrisk.sources.tables import by_shuffle, materialize, read_table


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_study_features_are_joined_by_a_shuffle(spark, capsys):
    buckets = spark.createDataFrame(
        [("hepatic", "a", "hard_fn"), ("hepatic", "b", "ambiguous"), ("death", "a", "hard_fp"), ("death", "c", "hard_fp")],
        "target string, patient_id_anon string, error_bucket string")
    context = materialize(spark.createDataFrame([("a", 1.0, 2), ("b", 3.0, 4), ("c", None, 6)], "patient_id_anon string, x double, y int"))
    chosen = spark.createDataFrame([("hepatic", "x"), ("hepatic", "y"), ("death", "x")], "target string, feature string")
    values = ea.feature_values(buckets, context, chosen)
    assert "BroadcastExchange" not in _plan(values, capsys)
    assert sorted(tuple(r) for r in values.drop("patient_id_anon").fillna(-1.0).collect()) == [
        ("death", "x", "hard_fp", -1.0), ("death", "x", "hard_fp", 1.0), ("hepatic", "x", "hard_fn", 1.0), ("hepatic", "y", "hard_fn", 2.0)]


def test_feature_arrays_are_joined_by_a_shuffle(spark, capsys):
    rows = materialize(spark.createDataFrame([("a", [1.0] * 300)], "patient_id_anon string, features array<double>"))
    labels = materialize(spark.createDataFrame([("a", 1)], "patient_id_anon string, label int"))
    assert "BroadcastExchange" not in _plan(labels.join(by_shuffle(rows), "patient_id_anon"), capsys)


def test_training_rows_need_no_join(spark, small_dir, capsys):
    rows, _ = oc.training_frame(read_table(spark, small_dir, "cohort_train"))
    assert "Join" not in _plan(rows, capsys)


def test_error_analysis_reads_the_wide_table_once_for_all_reports(spark, small_dir, tmp_path, monkeypatch):
    read = {}
    for name, frame_at in (("case_table", 2), ("subgroup_rates_top", 0), ("box_stats", 0), ("ea_summary", 1)):
        def seen(*args, name=name, frame_at=frame_at, plain=getattr(ea, name)):
            read[name] = args[frame_at].inputFiles()
            return plain(*args)
        monkeypatch.setattr(ea, name, seen)
    tables = jobs.error_analysis_run(spark, small_dir, out_path=str(tmp_path)).collect()
    assert read == dict.fromkeys(("case_table", "subgroup_rates_top", "box_stats", "ea_summary"), [])
    counts = {t["table_name"]: t["row_count"] for t in tables}
    assert len(counts) == 15 and counts["score_deciles"] == counts["error_buckets"] > 0
