"""Jobs over a folder of cohort tables: each takes ``(spark, data_dir)`` and returns a DataFrame.

These are the entry points a scheduler or notebook calls.  Each job reads
the Parquet tables it needs from ``data_dir`` and composes the library
operators; none of them collects rows to the driver except bounded
results (learned scalars, a handful of feature names).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrisk import spec
from panelrisk.operators import clinical as cl
from panelrisk.operators import ensemble as en
from panelrisk.operators import error_analysis as ea
from panelrisk.operators import level_model as lm
from panelrisk.operators import metrics as me
from panelrisk.operators import outcome as oc
from panelrisk.operators import quality as qa
from panelrisk.operators import transforms as tr
from panelrisk.operators import visits as vi
from panelrisk.plans import stacks
from panelrisk.sources.cohort import clean_outcomes, clean_patients, labelled_outcomes
from panelrisk.sources.predictions import latest_predictions, oof_scores, replace_run, test_scores
from panelrisk.sources.tables import materialize as persist_table
from panelrisk.sources.tables import read_table, shared_folder

ID = spec.ID_COLUMN


def _train(spark, d) -> DataFrame:
    return read_table(spark, d, "cohort_train")


def _store(spark, d, materialize: bool = False) -> DataFrame:
    """The merged prediction store; checkpointed when several branches of a job read it."""
    merged = latest_predictions(read_table(spark, d, "run_predictions"))
    return persist_table(merged) if materialize else merged


def _labels(spark, d) -> DataFrame:
    return labelled_outcomes(clean_outcomes(_train(spark, d)))


def scored_oof(spark, d, runs=None, materialize: bool = False) -> DataFrame:
    """Out-of-fold scores (latest write, NaN dropped) joined to clean labels and event times.

    With ``materialize`` the rows are checkpointed once, for jobs that run
    several metrics over them.
    """
    scored = oof_scores(_store(spark, d), runs).join(_labels(spark, d), ["target", ID])
    return persist_table(scored) if materialize else scored


# ------------------------------------------------------------ quality

def schema_audit(spark: SparkSession, d: str, out_path: str | None = None) -> DataFrame:
    """One-row audit of the training export, also written as one JSON document to ``out_path`` or a fresh shared folder."""
    audit = persist_table(qa.schema_audit(_train(spark, d)))
    audit.coalesce(1).write.mode("overwrite").json(out_path or shared_folder(spark, "schema-audit"))
    return audit


def duplicate_keys(spark: SparkSession, d: str) -> DataFrame:
    return qa.duplicate_keys({
        "cohort_train": (_train(spark, d), ID),
        "cohort_test": (read_table(spark, d, "cohort_test"), spec.TEST_ID_COLUMN),
        "submission_template": (read_table(spark, d, "submission_template"), spec.TEST_ID_COLUMN),
        "visit_records": (read_table(spark, d, "visit_records"), "record_id"),
    })


def semantic_profile(spark: SparkSession, d: str) -> DataFrame:
    return qa.semantic_profile(_train(spark, d), read_table(spark, d, "column_dictionary"))


def label_alignment(spark: SparkSession, d: str) -> DataFrame:
    return qa.label_alignment(clean_outcomes(_train(spark, d)), oof_scores(_store(spark, d), drop_nan=False))


def visits_wide_to_long(spark: SparkSession, d: str) -> DataFrame:
    return vi.visits_wide_to_long(_train(spark, d))


# ------------------------------------------------------------ visit families

def _visit_family(family):
    def job(spark: SparkSession, d: str) -> DataFrame:
        return vi.wide_family(_train(spark, d), family)
    job.__doc__ = family.__doc__
    return job


visit_summary = _visit_family(vi.visit_summary)
visit_stats = _visit_family(vi.visit_stats)
visit_trend = _visit_family(vi.visit_trend)
visit_coverage = _visit_family(vi.visit_coverage)
visit_trajectory = _visit_family(vi.visit_trajectory)
panel_missingness = _visit_family(vi.panel_missingness)
visit_context = _visit_family(vi.visit_context)


# ------------------------------------------------------------ clinical families

def _clinical(*families, outputs=None):
    """Job returning the patient key and one family's columns, dependencies computed on the way."""
    def job(spark: SparkSession, d: str) -> DataFrame:
        train = _train(spark, d)
        frame, names, _ = stacks.build_features(train, list(families), keep=[ID, *spec.STATIC_CODES])
        wanted = outputs or list(stacks._EXPR[families[-1]]().keys())
        return frame.select(ID, *wanted)
    return job


burden_count = _clinical("burden_count")
burden_metabolic = _clinical("burden_metabolic")
burden_inflammatory = _clinical("burden_inflammatory")
burden_cardio = _clinical("burden_cardio")
burden_renal = _clinical("burden_renal")
burden_total = _clinical("burden_total")
threshold_flags = _clinical("threshold_flags")
ratio_features = _clinical("ratio_features")
adjusted_measures = _clinical("adjusted_measures")
pairwise_interactions = _clinical("pairwise_interactions")
endpoint_block_a = _clinical("endpoint_block_a")
endpoint_block_b = _clinical("endpoint_block_b")
code_interactions = _clinical("code_interactions")
composite_index = _clinical("composite_index")
composite_log_index = _clinical("composite_log_index")
gated_interactions = _clinical("gated_interactions")
stress_interactions = _clinical("stress_interactions")
normalised_products = _clinical("normalised_products")


# ------------------------------------------------------------ learned transforms

def _levels(spark, d, bases):
    levels, _ = vi.visit_levels(_train(spark, d), keep=[ID, "gender"], bases=bases)
    return levels


def log_transform(spark: SparkSession, d: str) -> DataFrame:
    levels = _levels(spark, d, spec.LOG_WINSOR_BASES)
    return vi.apply_family(levels, cl.log_transform(), [ID])


def _winsorize(spark, d, exact, model_path=None):
    levels = _levels(spark, d, spec.LOG_WINSOR_BASES)
    model = tr.winsorize_fit(levels, exact=exact)
    tr.save_statistics(spark, model, ("p01", "p99"), model_path or shared_folder(spark, "winsorize-cut-points"))
    return vi.apply_family(levels, tr.winsorize_transform(model), [ID])


def winsorize(spark: SparkSession, d: str, model_path: str | None = None) -> DataFrame:
    """Winsorized levels; the learned cut points are kept in ``model_path`` or a fresh shared folder."""
    return _winsorize(spark, d, True, model_path)


def winsorize_scoring(spark: SparkSession, d: str, model_path: str) -> DataFrame:
    """Winsorize the scoring export with cut points kept from the training rows."""
    test = read_table(spark, d, "cohort_test")
    levels, _ = vi.visit_levels(test, keep=[spec.TEST_ID_COLUMN], bases=spec.LOG_WINSOR_BASES)
    return vi.apply_family(levels, tr.winsorize_transform(tr.load_statistics(spark, model_path)), [spec.TEST_ID_COLUMN])


def winsorize_approx(spark: SparkSession, d: str) -> DataFrame:
    return _winsorize(spark, d, False)


def _qbins(spark, d, exact):
    levels = _levels(spark, d, spec.QBIN_BASES)
    model = tr.quantile_bins_fit(levels, exact=exact)
    return vi.apply_family(levels, tr.quantile_bins_transform(model), [ID])


def quantile_bins(spark: SparkSession, d: str) -> DataFrame:
    return _qbins(spark, d, True)


def quantile_bins_approx(spark: SparkSession, d: str) -> DataFrame:
    return _qbins(spark, d, False)


def group_zscore(spark: SparkSession, d: str) -> DataFrame:
    levels = _levels(spark, d, spec.GROUP_Z_BASES)
    model = tr.group_zscore_fit(levels)
    return vi.apply_family(levels, tr.group_zscore_transform(model), [ID])


def age_band_zscore(spark: SparkSession, d: str) -> DataFrame:
    levels = _levels(spark, d, (spec.AGE_BASE, *spec.AGE_BAND_Z_BASES))
    return tr.age_band_zscore(levels)


def percentile_rank(spark: SparkSession, d: str) -> DataFrame:
    levels = _levels(spark, d, spec.PCT_RANK_BASES)
    return tr.percentile_rank(levels)


def robust_scale(spark: SparkSession, d: str, model_path: str | None = None) -> DataFrame:
    """Robust-scaled levels; the median and IQR are kept in ``model_path`` or a fresh shared folder."""
    levels = _levels(spark, d, spec.ROBUST_BASES)
    model = tr.robust_scale_fit(levels)
    tr.save_statistics(spark, model, ("median", "iqr"), model_path or shared_folder(spark, "robust-scale"))
    return vi.apply_family(levels, tr.robust_scale_transform(model), [ID])


def robust_scale_scoring(spark: SparkSession, d: str, model_path: str) -> DataFrame:
    """Robust-scale the scoring export with the median and IQR kept from the training rows."""
    test = read_table(spark, d, "cohort_test")
    levels, _ = vi.visit_levels(test, keep=[spec.TEST_ID_COLUMN], bases=spec.ROBUST_BASES)
    return vi.apply_family(levels, tr.robust_scale_transform(tr.load_statistics(spark, model_path)),
                           [spec.TEST_ID_COLUMN])


def scoring_level_transforms(spark: SparkSession, d: str, model_path: str | None = None) -> DataFrame:
    """The scoring export's levels, transformed by statistics of the training export alone.

    The learned statistics are stored in the new folder ``model_path`` or a fresh shared folder and read back from
    there, as for any later scoring export.
    """
    path = model_path or shared_folder(spark, "level-model")
    lm.learn(persist_table(lm.levels_of(_train(spark, d), [ID, "gender"])), path)
    scoring = lm.levels_of(read_table(spark, d, "cohort_test"), [spec.TEST_ID_COLUMN, "gender"])
    return lm.transform(persist_table(scoring), path, spec.TEST_ID_COLUMN)


# ------------------------------------------------------------ stacks

def feature_stack_full(spark: SparkSession, d: str) -> DataFrame:
    """Raw features plus all thirty families, learned scalars fitted on the export."""
    frame, _, _ = stacks.build_features(_train(spark, d), list(stacks.FAMILIES), materialize=True)
    return frame


def feature_stack_core(spark: SparkSession, d: str) -> DataFrame:
    frame, _, _ = stacks.build_features(_train(spark, d), list(stacks.CORE_FAMILIES), materialize=True)
    return frame


# ------------------------------------------------------------ outcomes and folds

def event_time(spark: SparkSession, d: str) -> DataFrame:
    return oc.event_time(_train(spark, d))


def training_frame(spark: SparkSession, d: str, report_path: str | None = None) -> DataFrame:
    """Labelled rows per outcome; the rows left out for a null label are counted in ``report_path`` or a fresh shared folder."""
    rows, excluded = oc.training_frame(_train(spark, d))
    excluded.write.mode("overwrite").parquet(report_path or shared_folder(spark, "training-frame-excluded"))
    return rows


def training_frame_excluded(spark: SparkSession, d: str) -> DataFrame:
    """Rows left out of each outcome's training frame for a null label (target, excluded)."""
    _, excluded = oc.training_frame(_train(spark, d))
    return excluded


def stratified_folds(spark: SparkSession, d: str) -> DataFrame:
    return oc.stratified_folds(_labels(spark, d))


def fold_balance(spark: SparkSession, d: str, run_id: str = spec.DEFAULT_RUN) -> DataFrame:
    oof = oof_scores(_store(spark, d), [run_id], drop_nan=False)
    folds = oof.join(_labels(spark, d), ["target", ID]).select("target", ID, "label", "fold")
    return oc.fold_balance(folds)


# ------------------------------------------------------------ metrics

def cindex(spark: SparkSession, d: str) -> DataFrame:
    return me.concordance(scored_oof(spark, d), ["run_id", "target"])


def roc_auc(spark: SparkSession, d: str) -> DataFrame:
    return me.roc_auc(scored_oof(spark, d), ["run_id", "target"])


def roc_auc_binned(spark: SparkSession, d: str) -> DataFrame:
    return me.roc_auc_binned(scored_oof(spark, d), ["run_id", "target"])


def average_precision(spark: SparkSession, d: str) -> DataFrame:
    return me.average_precision(scored_oof(spark, d), ["run_id", "target"])


def youden_threshold(spark: SparkSession, d: str) -> DataFrame:
    return me.youden_threshold(scored_oof(spark, d), ["run_id", "target"])


def combined_from(ci: DataFrame, ap: DataFrame, runs: DataFrame) -> DataFrame:
    """0.3 x death + 0.7 x hepatic concordance per run (0.5 for a missing target) and mean AP."""
    w = spec.COMBINED_WEIGHTS
    c = ci.groupBy("run_id").agg(
        F.max(F.when(F.col("target") == "hepatic", F.col("cindex"))).alias("cindex_hepatic"),
        F.max(F.when(F.col("target") == "death", F.col("cindex"))).alias("cindex_death"),
    )
    a = ap.groupBy("run_id").agg(
        F.max(F.when(F.col("target") == "hepatic", F.col("average_precision"))).alias("_ap_h"),
        F.max(F.when(F.col("target") == "death", F.col("average_precision"))).alias("_ap_d"),
    )
    j = runs.join(c, "run_id", "left").join(a, "run_id", "left")
    ch = F.coalesce(F.col("cindex_hepatic"), F.lit(0.5))
    cd = F.coalesce(F.col("cindex_death"), F.lit(0.5))
    return j.select(
        "run_id", ch.alias("cindex_hepatic"), cd.alias("cindex_death"),
        (F.lit(w["death"]) * cd + F.lit(w["hepatic"]) * ch).alias("combined_score"),
        ((F.col("_ap_h") + F.col("_ap_d")) / 2.0).alias("mean_average_precision"),
    )


def combined_score(spark: SparkSession, d: str) -> DataFrame:
    scored = scored_oof(spark, d, materialize=True)
    runs = read_table(spark, d, "run_predictions").select("run_id").distinct()
    return combined_from(me.concordance(scored, ["run_id", "target"]),
                         me.average_precision(scored, ["run_id", "target"]), runs)


def fold_scores(spark: SparkSession, d: str) -> DataFrame:
    """Per run, target and fold plus a pooled row (fold null) with all three metrics."""
    return me.fold_metrics(scored_oof(spark, d, materialize=True), ["run_id", "target"])


def run_ledger(spark: SparkSession, d: str) -> DataFrame:
    from panelrisk.operators.ledger import run_ledger as ledger
    return ledger(read_table(spark, d, "run_registry"), combined_score(spark, d))


# ------------------------------------------------------------ prediction tables and ensembles

def oof_table(spark: SparkSession, d: str, run_id: str = spec.DEFAULT_RUN) -> DataFrame:
    return en.oof_table(clean_outcomes(_train(spark, d)), oof_scores(_store(spark, d), [run_id], drop_nan=False))


def test_predictions(spark: SparkSession, d: str, run_id: str = spec.DEFAULT_RUN) -> DataFrame:
    return en.test_predictions(test_scores(_store(spark, d), [run_id]))


def blend_mean(spark: SparkSession, d: str, runs=None) -> DataFrame:
    return en.blend_mean(_store(spark, d), runs)


def blend_rank(spark: SparkSession, d: str, runs=None) -> DataFrame:
    return en.blend_rank(_store(spark, d), runs)


def submission_frame(spark: SparkSession, d: str, run_id: str = spec.DEFAULT_RUN) -> tuple[DataFrame, DataFrame]:
    """The run's submission and its gaps, from the prediction store and the scores delivered later; per id the latest write counts."""
    late = read_table(spark, d, "late_predictions").withColumns({"split": F.lit("test"), ID: F.lit(None).cast("string"), "fold": F.lit(None).cast("int")})
    written = read_table(spark, d, "run_predictions").unionByName(late)
    return en.submission(read_table(spark, d, "submission_template"), test_scores(latest_predictions(written), [run_id]))


def _write_blend_run(spark, test_rows: DataFrame, run_id: str, table_path: str | None) -> str:
    """Upsert blended test scores as run ``run_id`` into the prediction table; returns its folder."""
    from panelrisk.sources.predictions import upsert_predictions
    from panelrisk.sources.tables import shared_folder

    path = table_path or shared_folder(spark, "prediction-table")
    rows = test_rows.select(
        F.lit(run_id).alias("run_id"), "target", F.lit("test").alias("split"),
        F.lit(None).cast("string").alias(ID), F.col(spec.TEST_ID_COLUMN).cast("long").alias(spec.TEST_ID_COLUMN),
        F.lit(None).cast("int").alias("fold"), "score", F.current_timestamp().alias("written_at"))
    upsert_predictions(rows, path, run_id)
    return path


def blend_selection_run(spark: SparkSession, d: str, run_id: str = "blend_selection",
                        table_path: str | None = None) -> DataFrame:
    """Mean vs rank blend vs best single run per outcome; the chosen blend's test scores become a run."""
    summary, test_rows = en.blend_selection(_store(spark, d, materialize=True), _labels(spark, d))
    _write_blend_run(spark, test_rows, run_id, table_path)
    return summary


def weight_grid_blend_run(spark: SparkSession, d: str, first: str = "r037", second: str = "r035",
                          run_id: str = "blend_weight_grid", table_path: str | None = None,
                          fold_path: str | None = None) -> DataFrame:
    """Two-run blend with the grid weight maximising concordance.

    Writes the blended test scores as run ``run_id`` into the prediction
    table and the chosen blend's per-fold concordance to ``fold_path``
    (default: a fresh folder under ``spark.checkpoint.dir``).
    """
    from panelrisk.sources.tables import shared_folder

    summary, test_rows, per_fold = en.weight_grid_blend(
        _store(spark, d, materialize=True), _labels(spark, d), first, second)
    _write_blend_run(spark, test_rows, run_id, table_path)
    folds_out = fold_path or shared_folder(spark, "blend-fold-metrics")
    per_fold.write.mode("overwrite").parquet(f"{folds_out}/run_id={run_id}")
    return summary


def prediction_store_merge(spark: SparkSession, d: str, table_path: str | None = None) -> DataFrame:
    """Upsert ``run_predictions`` into a prediction table partitioned by run and target.

    The table goes to ``table_path`` or a fresh folder under
    ``spark.checkpoint.dir``; the merged current rows are returned.  Running
    it again on the same input rewrites the same batch and changes nothing.
    """
    from panelrisk.sources.predictions import read_store, upsert_predictions
    from panelrisk.sources.tables import shared_folder

    path = table_path or shared_folder(spark, "prediction-table")
    upsert_predictions(read_table(spark, d, "run_predictions"), path, "run_predictions")
    return read_store(spark, path)


# ------------------------------------------------------------ importance and ledger tables

def importance_table(spark: SparkSession, d: str) -> DataFrame:
    from panelrisk.operators.ledger import importance_table as table
    return table(read_table(spark, d, "feature_importance"))


def top_importance(spark: SparkSession, d: str, run_id: str = spec.DEFAULT_RUN) -> DataFrame:
    from panelrisk.operators.ledger import top_importance as top
    return top(read_table(spark, d, "feature_importance"), run_id)


def feature_diff(spark: SparkSession, d: str, run_id: str = spec.DEFAULT_RUN) -> DataFrame:
    from panelrisk.operators.ledger import feature_diff as diff
    return diff(read_table(spark, d, "feature_importance"), oc.feature_columns(_train(spark, d)), run_id)


def blend_importances(spark: SparkSession, d: str, first: str = "r037", second: str = "r035", run_id: str = "blend_weight_grid",
                      table_path: str | None = None) -> DataFrame:
    """Importances of both runs of a blend, written to the importance table as those of the blended run."""
    from panelrisk.operators.ledger import blend_importances as stacked
    rows = stacked(read_table(spark, d, "feature_importance"), read_table(spark, d, "run_registry"), (first, second))
    replace_run(rows.withColumnRenamed("run_id", "source_run"), table_path or shared_folder(spark, "importance"), run_id)
    return rows


def run_summary_build(spark: SparkSession, d: str, out_path: str | None = None) -> DataFrame:
    """Stored summary of every run, compared with the recorded score of its parent.

    Under ``out_path`` or a fresh shared folder: ``summaries`` with one JSON document per run, its metrics per outcome
    and fold included, and ``feature_columns`` and ``added_features`` with a text list for each run that has any.
    """
    from panelrisk.operators.ledger import run_summary
    scored = scored_oof(spark, d, materialize=True)
    per_fold = persist_table(me.fold_metrics(scored, ["run_id", "target"]))
    pooled = per_fold.where("fold IS NULL")
    runs = read_table(spark, d, "run_predictions").select("run_id").distinct()
    scores = combined_from(pooled, pooled, runs).drop("mean_average_precision")
    registry = read_table(spark, d, "run_registry")
    summary = persist_table(run_summary(registry, scores, read_table(spark, d, "run_metrics"), read_table(spark, d, "feature_importance"), oc.feature_columns(_train(spark, d))))

    base = out_path or shared_folder(spark, "run-summaries")
    metrics = per_fold.groupBy("run_id").agg(F.sort_array(F.collect_list(F.struct(*[c for c in per_fold.columns if c != "run_id"]))).alias("metrics"))
    documents = summary.join(metrics, "run_id", "left").withColumn("run", F.col("run_id"))
    documents.repartition("run").write.mode("overwrite").partitionBy("run").json(f"{base}/summaries")
    for names in ("feature_columns", "added_features"):
        lists = summary.select(F.col("run_id").alias("run"), F.explode(names).alias("value"))
        lists.repartition("run").sortWithinPartitions("run", "value").write.mode("overwrite").partitionBy("run").text(f"{base}/{names}")
    return summary


def export_drift(spark: SparkSession, d: str) -> DataFrame:
    """Missing shares and distance between the distributions of the training and the scoring export, column by column."""
    from panelrisk.operators.drift import column_drift
    train = _train(spark, d)
    drift = column_drift(persist_table(clean_patients(train)), read_table(spark, d, "cohort_test"), oc.feature_columns(train))
    return drift.select("column_name", F.col("in_new").alias("in_test"), F.col("old_missing").alias("train_missing"), F.col("new_missing").alias("test_missing"), "distance")


# ------------------------------------------------------------ error analysis

class ErrorAnalysis:
    """The error-analysis tables of one run, built lazily from shared intermediates."""

    def __init__(self, spark: SparkSession, d: str, run_id: str = spec.DEFAULT_RUN):
        self.spark = spark
        train = _train(spark, d)
        self.clean = clean_patients(train)
        oof = oof_scores(_store(spark, d), [run_id], drop_nan=False)
        # every table reads the master rows (two per patient at most) many times:
        # checkpoint them once instead of re-merging the store in each branch
        self.master = persist_table(ea.master_table(train, oof))
        self.bands = ea.bands(self.clean)
        self.rows = ea.analysis_rows(self.master)
        self.importance = read_table(spark, d, "feature_importance").filter(F.col("run_id") == run_id)
        self._context = None
        self._buckets = None

    def context(self):
        if self._context is None:
            frame, names = ea.context_frame(self.clean)
            self._context = (persist_table(frame), names)
        return self._context

    def deciles(self):
        return ea.score_deciles(self.rows)

    def buckets(self):
        if self._buckets is None:
            self._buckets = persist_table(ea.error_buckets(self.rows))
        return self._buckets

    def decile_summary(self):
        return ea.decile_summary(self.deciles())

    def subgroups(self):
        return ea.subgroup_summary(self.buckets(), ea.subgroup_levels(self.master, self.bands))

    def top_features(self):
        _, names = self.context()
        return ea.top_features(self.importance, names, self.spark)

    def feature_values(self):
        ctx, _ = self.context()
        return ea.feature_values(self.buckets(), ctx, self.top_features())

    def case_table(self, bucket, ascending):
        ctx, _ = self.context()
        return ea.case_table(self.buckets(), self.deciles(), self.bands, ctx, bucket, ascending)


def ea_master(spark: SparkSession, d: str) -> DataFrame:
    a = ErrorAnalysis(spark, d)
    ea.check_row_count(a.clean.select(ID), a.master)
    return a.master


def bands(spark: SparkSession, d: str) -> DataFrame:
    return ea.bands(_train(spark, d))


def score_deciles(spark: SparkSession, d: str) -> DataFrame:
    return ErrorAnalysis(spark, d).deciles().select("target", ID, "score", "score_rank_pct", "score_decile")


def survival_by_decile(spark: SparkSession, d: str, run_id: str = spec.DEFAULT_RUN) -> DataFrame:
    """Event-free share by age within each decile of a run's scores; patients of unknown age are left out."""
    from panelrisk.operators.survival import event_free_share
    deciles = ErrorAnalysis(spark, d, run_id).deciles().select("target", ID, "score_decile")
    rows = deciles.join(_labels(spark, d), ["target", ID]).where("event_time != 0").withColumnRenamed("event_time", "age")
    return event_free_share(rows, ["target", "score_decile"], "age")


def error_buckets(spark: SparkSession, d: str) -> DataFrame:
    return ErrorAnalysis(spark, d).buckets().drop("event_age")


def decile_summary(spark: SparkSession, d: str) -> DataFrame:
    return ErrorAnalysis(spark, d).decile_summary()


def subgroup_summary(spark: SparkSession, d: str) -> DataFrame:
    return ErrorAnalysis(spark, d).subgroups()


def top_features(spark: SparkSession, d: str) -> DataFrame:
    return ErrorAnalysis(spark, d).top_features()


def case_table_fn(spark: SparkSession, d: str) -> DataFrame:
    return ErrorAnalysis(spark, d).case_table("hard_fn", True)


def case_table_fp(spark: SparkSession, d: str) -> DataFrame:
    return ErrorAnalysis(spark, d).case_table("hard_fp", False)


def feature_bucket_summary(spark: SparkSession, d: str) -> DataFrame:
    return ea.feature_bucket_summary(ErrorAnalysis(spark, d).feature_values())


def box_stats(spark: SparkSession, d: str) -> DataFrame:
    return ea.box_stats(ErrorAnalysis(spark, d).feature_values())


def feature_gaps(spark: SparkSession, d: str) -> DataFrame:
    return ea.feature_gaps(ea.feature_bucket_summary(ErrorAnalysis(spark, d).feature_values()))


def worst_subgroups(spark: SparkSession, d: str) -> DataFrame:
    return ea.worst_subgroups(ErrorAnalysis(spark, d).subgroups())


def shared_axes(spark: SparkSession, d: str) -> DataFrame:
    return ea.shared_axes(ErrorAnalysis(spark, d).subgroups())


def subgroup_rates_top(spark: SparkSession, d: str) -> DataFrame:
    return ea.subgroup_rates_top(ErrorAnalysis(spark, d).subgroups())


def ea_summary(spark: SparkSession, d: str, report_path: str | None = None) -> DataFrame:
    """Headline facts per outcome, and a text report with a line for each in ``report_path`` or a fresh shared folder."""
    a = ErrorAnalysis(spark, d)
    summary = persist_table(ea.ea_summary(a.rows, a.decile_summary(), a.buckets()))
    line = F.format_string(
        "%s: %d rows, %d events, mean score %.4f, Youden threshold %s, event rate top decile %s, bottom decile %s",
        F.col("target"), F.col("row_count"), F.col("positive_count"), F.col("mean_score"),
        F.coalesce(F.format_number("youden_threshold", 4), F.lit("none")),
        F.coalesce(F.format_number("top_decile_event_rate", 3), F.lit("none")),
        F.coalesce(F.format_number("bottom_decile_event_rate", 3), F.lit("none")))
    summary.orderBy("target").select(line.alias("value")).coalesce(1).write.mode("overwrite").text(
        report_path or shared_folder(spark, "error-analysis-summary"))
    return summary


def score_histogram(spark: SparkSession, d: str) -> DataFrame:
    return ea.score_histogram(ErrorAnalysis(spark, d).rows)


# ------------------------------------------------------------ site feed

def visit_feed_ingest(spark: SparkSession, d: str, table_path: str | None = None) -> DataFrame:
    """Stream ``visit_records`` into the long visit table and return its current state.

    The table (append-only log plus checkpoint) goes to ``table_path`` or a
    fresh folder under ``spark.checkpoint.dir``; re-running with the same
    path resumes from the checkpoint instead of reading the feed again.
    """
    from panelrisk.sources.tables import shared_folder
    from panelrisk.streaming.feed_ingest import read_visit_table, start_ingest

    base = table_path or shared_folder(spark, "visit-feed")
    query = start_ingest(spark, d, f"{base}/table", f"{base}/checkpoint", table="visit_records.parquet")
    query.awaitTermination()
    return read_visit_table(spark, f"{base}/table")


def fib4_monitoring(spark: SparkSession, d: str, table_path: str | None = None) -> DataFrame:
    """Each patient's FIB-4 over time from the streamed feed; late and corrected records change earlier rows, too."""
    from panelrisk.operators.monitoring import fib4_course
    return fib4_course(visit_feed_ingest(spark, d, table_path))


def site_feed_report(spark: SparkSession, d: str, log_path: str | None = None) -> DataFrame:
    """Monthly quality of each clinic's feed, read as a stream; with the same ``log_path`` only new rows are read."""
    from panelrisk.streaming.feed_quality import read_receipts, site_report, start_receipts

    base = log_path or shared_folder(spark, "feed-receipts")
    start_receipts(spark, d, f"{base}/log", f"{base}/checkpoint", table="visit_records.parquet").awaitTermination()
    return site_report(read_receipts(spark, f"{base}/log"))


def visit_feed_summary(spark: SparkSession, d: str) -> DataFrame:
    from panelrisk.operators.feed_summary import feed_summary
    from panelrisk.sources.feed import clean_feed

    feed = read_table(spark, d, "visit_records")
    patients = feed.select(ID).unionByName(_train(spark, d).select(ID))
    return feed_summary(clean_feed(feed), patients)


def visits_long_to_wide(spark: SparkSession, d: str) -> DataFrame:
    """The cleaned feed reshaped to the export's wide visit columns, one row per patient.

    The visit columns are those of ``cohort_train`` (bases and visit counts
    read from its schema); feed values outside that grid are not columns of
    the export and are left out.
    """
    from panelrisk.operators.feed_summary import long_to_wide
    from panelrisk.sources.cohort import visit_groups
    from panelrisk.sources.feed import clean_feed

    groups = visit_groups(_train(spark, d).columns)
    columns = [(b, k, name) for b, cols in groups.items() for k, name in cols]
    return long_to_wide(clean_feed(read_table(spark, d, "visit_records")), columns)


def align_features(spark: SparkSession, d: str) -> DataFrame:
    """The scoring export aligned to the training features: same columns and order, all double.

    Training feature columns missing from ``cohort_test`` (export drift) are
    added as nulls; string cells are parsed as plain decimals.
    """
    from panelrisk.functions.values import as_double_sql

    test = read_table(spark, d, "cohort_test")
    types = {f.name: f.dataType for f in test.schema.fields}
    names = oc.feature_columns(_train(spark, d))
    cells = [f"{as_double_sql(n, types[n]) if n in types else 'CAST(NULL AS DOUBLE)'} AS `{n}`" for n in names]
    from panelrisk.functions.values import select_sql
    return select_sql(test, [f"`{spec.TEST_ID_COLUMN}`", *cells])


def submission_gaps(spark: SparkSession, d: str, run_id: str = spec.DEFAULT_RUN) -> DataFrame:
    """Template ids of a run lacking a non-NaN hepatic or death score, without failing."""
    sub, gaps = submission_frame(spark, d, run_id)
    return gaps.join(sub, spec.TEST_ID_COLUMN).select(
        F.lit(run_id).alias("run_id"), spec.TEST_ID_COLUMN,
        *[F.col(c).isNull().alias(f"missing_{c}") for c in spec.SUBMISSION_COLUMNS.values()])


# ------------------------------------------------------------ submission

class SubmissionGaps(ValueError):
    """Template ids without a score for some outcome: all ``total`` of them are in the Parquet table at ``path``."""

    def __init__(self, path: str, total: int):
        self.path = path
        self.total = total
        super().__init__(f"{total} template id(s) lack a score; they are listed in {path}")


def submission_build(spark: SparkSession, d: str, run_id: str = spec.DEFAULT_RUN,
                     out_path: str | None = None) -> DataFrame:
    """Template ids with the run's hepatic and death test scores, written as one CSV file with a header.

    The file goes to ``out_path`` or a fresh folder under
    ``spark.checkpoint.dir``; its size is that of the template, the scoring
    set.  Fails with :class:`SubmissionGaps` and writes no submission when a
    template id lacks a non-NaN score for either outcome.
    """
    sub, gaps = submission_frame(spark, d, run_id)
    gaps = persist_table(gaps)
    total = gaps.count()
    if total:
        path = shared_folder(spark, "submission-gaps")
        gaps.write.parquet(path)
        raise SubmissionGaps(path, total)
    out = out_path or shared_folder(spark, "submission")
    sub.orderBy(spec.TEST_ID_COLUMN).coalesce(1).write.mode("overwrite").option("header", True).csv(out)
    return sub


# ------------------------------------------------------------ calibration

def _calibration_rows(spark, d, run_id):
    oof = oof_scores(_store(spark, d), [run_id])
    return oof.join(_labels(spark, d).select("target", ID, "label"), ["target", ID])


def isotonic_calibration(spark: SparkSession, d: str, run_id: str = spec.DEFAULT_RUN,
                         report_path: str | None = None) -> DataFrame:
    """Calibrated scores; the ROC areas before and after go to ``report_path`` or a fresh shared folder."""
    from panelrisk.operators.calibration import calibration_report
    from panelrisk.operators.calibration import isotonic_calibration as fit
    calibrated = persist_table(fit(_calibration_rows(spark, d, run_id)))
    calibration_report(calibrated, "raw_score").write.mode("overwrite").parquet(report_path or shared_folder(spark, "calibration-report"))
    return calibrated


def isotonic_calibration_report(spark: SparkSession, d: str, run_id: str = spec.DEFAULT_RUN) -> DataFrame:
    """Patients and ROC area of a run's raw and calibrated scores per outcome."""
    from panelrisk.operators.calibration import calibration_report
    return calibration_report(persist_table(_calibration_rows(spark, d, run_id)))


def isotonic_cross_fit(spark: SparkSession, d: str, run_id: str = spec.DEFAULT_RUN) -> DataFrame:
    from panelrisk.operators.calibration import isotonic_cross_fit as fit
    return fit(_calibration_rows(spark, d, run_id))


# ------------------------------------------------------------ full error analysis

def error_analysis_run(spark: SparkSession, d: str, run_id: str = spec.DEFAULT_RUN,
                       out_path: str | None = None) -> DataFrame:
    """Every error-analysis table of a run, written as Parquet under one folder.

    What several tables share (scored rows, bands, deciles, subgroups and
    study values) is checkpointed once, so that no table reads the patients'
    wide rows or merges the prediction store again.  Returns a
    manifest: one row per table with its folder and row count.
    """
    from panelrisk.sources.tables import shared_folder

    base = out_path or shared_folder(spark, f"error-analysis-{run_id}")
    a = ErrorAnalysis(spark, d, run_id)
    a.bands = persist_table(a.bands)
    deciles = persist_table(a.deciles())
    decile_summary = persist_table(ea.decile_summary(deciles))
    subgroups = persist_table(a.subgroups())
    values = persist_table(a.feature_values())
    bucket_summary = persist_table(ea.feature_bucket_summary(values))
    case_table = lambda bucket, ascending: ea.case_table(a.buckets(), deciles, a.bands, a.context()[0], bucket, ascending)
    tables = {
        "score_deciles": deciles.select("target", ID, "score", "score_rank_pct", "score_decile"),
        "error_buckets": a.buckets().drop("event_age"),
        "decile_summary": decile_summary,
        "subgroup_summary": subgroups,
        "top_features": a.top_features(),
        "case_table_fn": case_table("hard_fn", True),
        "case_table_fp": case_table("hard_fp", False),
        "feature_bucket_summary": bucket_summary,
        "box_stats": ea.box_stats(values),
        "feature_gaps": ea.feature_gaps(bucket_summary),
        "worst_subgroups": ea.worst_subgroups(subgroups),
        "shared_axes": ea.shared_axes(subgroups),
        "subgroup_rates_top": ea.subgroup_rates_top(subgroups),
        "score_histogram": ea.score_histogram(a.rows),
        "ea_summary": ea.ea_summary(a.rows, decile_summary, a.buckets()),
    }
    manifest = []
    for name, df in tables.items():
        path = f"{base}/{name}"
        df.write.mode("overwrite").parquet(path)
        manifest.append((name, path, spark.read.parquet(path).count()))
    return spark.createDataFrame(manifest, "table_name string, path string, row_count bigint")
