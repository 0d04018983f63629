"""Model experiments: feature stacks scored by cross-validated learners.

Each experiment builds its feature table with Spark, fits one model per
fold and target through :mod:`panelrisk.operators.models`, scores the
out-of-fold and scoring rows, and reports the run's metrics next to those
of a baseline.  Scores, per-fold metrics and importances are written to a
prediction store under ``spark.checkpoint.dir`` (or a given folder), so a
lost executor only repeats the unfinished fits and later jobs read the
written tables instead of re-running the lineage.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrisk import spec
from panelrisk.functions.values import as_double_sql, q, select_sql
from panelrisk.operators import metrics as me
from panelrisk.operators import models as mo
from panelrisk.operators import outcome as oc
from panelrisk.plans import stacks
from panelrisk.sources.cohort import clean_outcomes, clean_patients, labelled_outcomes
from panelrisk.sources.predictions import read_runs, replace_run
from panelrisk.sources.tables import by_shuffle, materialize, read_table, shared_folder

ID = spec.ID_COLUMN
TEST_ID = spec.TEST_ID_COLUMN


def feature_array(frame: DataFrame, names, key: str) -> DataFrame:
    """(key, features array<double>) with ``names`` in order; absent columns are null."""
    types = {f.name: f.dataType for f in frame.schema.fields}
    cells = [as_double_sql(n, types[n]) if n in types else "CAST(NULL AS DOUBLE)" for n in names]
    return select_sql(frame, [q(key), f"array({', '.join(cells)}) AS features"])


class Stack:
    """A feature stack fitted on the clean training patients and applied to the scoring table."""

    def __init__(self, train: DataFrame, test: DataFrame, families):
        clean = clean_patients(train)
        fam = list(families)
        if fam:
            frame, _, model = stacks.build_features(clean, fam, materialize=True)
            test_frame, _, _ = stacks.build_features(test, fam, model=model)
        else:
            frame, test_frame = clean, test
        self.names = oc.feature_columns(frame)
        self.names = [n for n in self.names if n != TEST_ID]
        self.labels = materialize(labelled_outcomes(clean_outcomes(train)))
        feats = feature_array(frame, self.names, ID)
        self.rows = materialize(self.labels.join(by_shuffle(feats), ID))
        self.test = materialize(feature_array(test_frame, self.names, TEST_ID))
        self.folds = materialize(oc.stratified_folds(self.labels))


def run_metrics(oof: DataFrame, labels: DataFrame) -> DataFrame:
    """Per target and fold, plus pooled (fold null): concordance, ROC area, AP, rows, positives."""
    return me.fold_metrics(oof.join(labels, ["target", ID]), ["target"])


def combined(metrics: DataFrame) -> DataFrame:
    """One row: pooled concordance per target and the weighted combined score."""
    pooled = metrics.filter(F.col("fold").isNull())
    w = spec.COMBINED_WEIGHTS
    agg = pooled.agg(
        F.max(F.when(F.col("target") == "hepatic", F.col("cindex"))).alias("cindex_hepatic"),
        F.max(F.when(F.col("target") == "death", F.col("cindex"))).alias("cindex_death"),
        F.max(F.when(F.col("target") == "hepatic", F.col("roc_auc"))).alias("roc_auc_hepatic"),
        F.max(F.when(F.col("target") == "death", F.col("roc_auc"))).alias("roc_auc_death"),
        F.max(F.when(F.col("target") == "hepatic", F.col("average_precision"))).alias("ap_hepatic"),
        F.max(F.when(F.col("target") == "death", F.col("average_precision"))).alias("ap_death"),
    )
    return agg.withColumn("combined_score", F.lit(w["death"]) * F.coalesce("cindex_death", F.lit(0.5))
                          + F.lit(w["hepatic"]) * F.coalesce("cindex_hepatic", F.lit(0.5)))


class Store:
    """Folders of the prediction store: predictions, fold metrics, importances, summaries."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = path or shared_folder(spark, "prediction-store")

    def part(self, name: str) -> str:
        return os.path.join(self.path, name)

    def write(self, run_id: str, cv: mo.CrossValidated, metrics: DataFrame) -> DataFrame:
        """Write a run's scores, fold metrics and importances in place of what the run had before; returns its scores."""
        scores = cv.predictions.select(*mo.PREDICTION_COLUMNS, F.current_timestamp().alias("written_at"))
        replace_run(scores, self.part("predictions"), run_id)
        replace_run(metrics, self.part("fold_metrics"), run_id)
        replace_run(cv.importances, self.part("importance"), run_id)
        return self.predictions(run_id)

    def predictions(self, run_id: str) -> DataFrame:
        return read_runs(self.spark, self.part("predictions"), run_id).select(*mo.PREDICTION_COLUMNS)

    def metrics(self, run_id: str) -> DataFrame:
        return read_runs(self.spark, self.part("fold_metrics"), run_id).drop("run_id")

    def importances(self, run_id: str) -> DataFrame:
        return read_runs(self.spark, self.part("importance"), run_id).select("target", "feature", "importance")


def score_stack(stack: Stack, learners, store: Store, run_id: str, parallelism: int | None = None):
    """Cross-validate ``learners`` on ``stack``; write and return (predictions, metrics)."""
    cv = mo.cross_validate(stack.rows, stack.folds, stack.test, learners, stack.names, parallelism=parallelism)
    oof = cv.predictions.filter(F.col("split") == "oof").select("target", ID, "fold", "score")
    metrics = run_metrics(oof, stack.labels)
    preds = store.write(run_id, cv, metrics)
    return preds, store.metrics(run_id)


def at_once(*jobs):
    """Results of independent jobs in order; they run together, so one job's fits fill the cores that another leaves idle."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        return [started.result() for started in [pool.submit(job) for job in jobs]]


def _score_families(train: DataFrame, test: DataFrame, families, learner, store: Store, run_id: str):
    """Build a stack of ``families`` and cross-validate it: (stack, predictions, metrics)."""
    stack = Stack(train, test, families)
    return stack, *score_stack(stack, learner, store, run_id)


def _inputs(spark, d):
    return read_table(spark, d, "cohort_train"), read_table(spark, d, "cohort_test")


def gbt_cv_scores(spark: SparkSession, d: str, store_path: str | None = None, run_id: str = "gbt_cv",
                  learner: mo.Learner = mo.BOOSTED) -> DataFrame:
    """Boosted-tree out-of-fold and full-refit test scores on the raw features."""
    train, test = _inputs(spark, d)
    rows, _ = oc.training_frame(train)
    names = oc.feature_columns(train)
    labels = materialize(rows.select("target", ID, "label", "event_time"))
    folds = oc.stratified_folds(labels)
    test_rows = feature_array(test, names, TEST_ID)
    cv = mo.cross_validate(rows, folds, test_rows, learner, names)
    oof = cv.predictions.filter(F.col("split") == "oof").select("target", ID, "fold", "score")
    return Store(spark, store_path).write(run_id, cv, run_metrics(oof, labels))


def _summary(spark, run_id, family, learner_name, n_features, metrics: DataFrame, baseline: DataFrame | None):
    row = combined(metrics).withColumn("run_id", F.lit(run_id)).withColumn("family", F.lit(family)) \
        .withColumn("learner", F.lit(learner_name)).withColumn("feature_count", F.lit(n_features))
    if baseline is None:
        base = F.lit(None).cast("double")
        row = row.withColumn("baseline_score", base)
    else:
        row = row.withColumn("baseline_score", F.lit(combined(baseline).collect()[0]["combined_score"]))
    return row.withColumn("improvement", F.col("combined_score") - F.col("baseline_score")) \
        .withColumn("accepted", F.coalesce(F.col("improvement") > 0, F.lit(True))) \
        .select("run_id", "family", "learner", "feature_count", "cindex_hepatic", "cindex_death",
                "roc_auc_hepatic", "roc_auc_death", "ap_hepatic", "ap_death", "combined_score",
                "baseline_score", "improvement", "accepted")


def _submission_write(spark, d, preds: DataFrame, store: Store, run_id: str) -> None:
    """Write the run's submission CSV, or the template ids that it leaves without a score: a submission must be whole."""
    from panelrisk.operators.ensemble import submission

    tmpl = read_table(spark, d, "submission_template")
    test = preds.filter(F.col("split") == "test").select("target", TEST_ID, "score")
    sub, gaps = submission(tmpl, test)
    gaps = materialize(gaps)
    if gaps.isEmpty():
        sub.orderBy(TEST_ID).coalesce(1).write.mode("overwrite").option("header", True).csv(store.part(f"submission/run_id={run_id}"))
    else:
        replace_run(gaps, store.part("submission_gaps"), run_id)


def feature_family_run(spark: SparkSession, d: str, family: str = "burden_total",
                       run_id: str = "family_run", store_path: str | None = None,
                       learner: mo.Learner = mo.BOOSTED) -> DataFrame:
    """Cumulative families up to ``family`` (registry order) against the stack before it.

    The parent is the same chain without ``family``; both are
    cross-validated with the same folds and learner.  Writes scores, fold
    metrics, importances and the submission file of the run; where template ids
    lack a score, the ids are written instead of a submission with gaps.
    """
    train, test = _inputs(spark, d)
    order = list(stacks.FAMILIES)
    upto = order[: order.index(family) + 1]
    store = Store(spark, store_path)
    (stack, preds, metrics), (_, _, base_metrics) = at_once(
        lambda: _score_families(train, test, upto, learner, store, run_id),
        lambda: _score_families(train, test, upto[:-1], learner, store, run_id + "_parent"))
    _submission_write(spark, d, preds, store, run_id)
    return _summary(spark, run_id, family, learner.name, len(stack.names), metrics, base_metrics)


def curated_stack_run(spark: SparkSession, d: str, learner: mo.Learner = mo.BOOSTED,
                      run_id: str = "curated_run", store_path: str | None = None) -> DataFrame:
    """The eight-family curated stack against its parent, the cumulative chain up to the ratios."""
    train, test = _inputs(spark, d)
    store = Store(spark, store_path)
    order = list(stacks.FAMILIES)
    parent = order[: order.index("ratio_features") + 1]
    (stack, preds, metrics), (_, _, base_metrics) = at_once(
        lambda: _score_families(train, test, stacks.CORE_FAMILIES, learner, store, run_id),
        lambda: _score_families(train, test, parent, learner, store, run_id + "_parent"))
    _submission_write(spark, d, preds, store, run_id)
    return _summary(spark, run_id, "curated_stack", learner.name, len(stack.names), metrics, base_metrics)


def _per_target_table(spark, run_id, name, metrics: DataFrame) -> DataFrame:
    pooled = metrics.filter(F.col("fold").isNull())
    return pooled.select(F.lit(run_id).alias("run_id"), F.lit(name).alias("learner"), "target",
                         "cindex", "roc_auc", "average_precision", "row_count", "positive_count")


def model_class_compare(spark: SparkSession, d: str, learners=(mo.BOOSTED, mo.FOREST, mo.LOGISTIC),
                        store_path: str | None = None) -> DataFrame:
    """The curated stack scored by several learner classes with the same folds.

    One row per learner and outcome with pooled out-of-fold metrics and
    ``best`` marking the learner with the highest concordance per outcome
    (ties to the earlier learner in the list).
    """
    train, _ = _inputs(spark, d)
    stack = Stack(train, read_table(spark, d, "cohort_test"), stacks.CORE_FAMILIES)
    store = Store(spark, store_path)
    tables = []
    for i, lr in enumerate(learners):
        _, metrics = score_stack(stack, lr, store, f"class_{lr.name}")
        tables.append(_per_target_table(spark, f"class_{lr.name}", lr.name, metrics)
                      .withColumn("_order", F.lit(i)))
    out = tables[0]
    for t in tables[1:]:
        out = out.unionByName(t)
    best = out.groupBy("target").agg(F.max_by("learner", F.struct("cindex", -F.col("_order"))).alias("_best"))
    return out.join(best, "target").withColumn("best", F.col("learner") == F.col("_best")) \
        .drop("_best", "_order")


# Learner per outcome: deeper boosted trees for the hepatic event, the default for death.
ENDPOINT_LEARNERS = {"hepatic": mo.BOOSTED_DEEP, "death": mo.BOOSTED}


def endpoint_models(spark: SparkSession, d: str, learners=None, run_id: str = "endpoint_run",
                    store_path: str | None = None) -> DataFrame:
    """Different learner per outcome on the curated stack, combined into one run's predictions."""
    train, test = _inputs(spark, d)
    stack = Stack(train, test, stacks.CORE_FAMILIES)
    preds, _ = score_stack(stack, learners or ENDPOINT_LEARNERS, Store(spark, store_path), run_id)
    return preds


def sweep_settings(registry: DataFrame) -> list[dict]:
    """Learner settings listed by sweep runs of the registry (``params_json`` holding an array).

    The registry is a small fixed table of runs, so its rows are read on the driver.
    """
    import json

    settings = []
    for r in registry.filter(F.col("status") == "done").orderBy("run_id").select("params_json").collect():
        value = json.loads(r[0])
        if isinstance(value, list):
            settings += [v for v in value if isinstance(v, dict) and v not in settings]
    return settings or [{}]


def config_sweep(spark: SparkSession, d: str, store_path: str | None = None) -> DataFrame:
    """Score every swept setting with the same folds; per outcome keep the best concordance.

    One row per setting and outcome with pooled metrics; ``chosen`` marks
    the winner per outcome (ties to the earlier setting).
    """
    import json

    train, test = _inputs(spark, d)
    settings = sweep_settings(read_table(spark, d, "run_registry"))
    stack = Stack(train, test, stacks.CORE_FAMILIES)
    store = Store(spark, store_path)
    tables = []
    for i, s in enumerate(settings):
        lr = mo.learner_from_settings(f"setting_{i}", s)
        _, metrics = score_stack(stack, lr, store, f"sweep_{i}")
        tables.append(_per_target_table(spark, f"sweep_{i}", lr.name, metrics)
                      .withColumn("settings", F.lit(json.dumps(s, sort_keys=True))).withColumn("_order", F.lit(i)))
    out = tables[0]
    for t in tables[1:]:
        out = out.unionByName(t)
    best = out.groupBy("target").agg(F.max_by("learner", F.struct("cindex", -F.col("_order"))).alias("_best"))
    return out.join(best, "target").withColumn("chosen", F.col("learner") == F.col("_best")).drop("_best", "_order")


def importance_pruning(spark: SparkSession, d: str, learner: mo.Learner = mo.BOOSTED,
                       store_path: str | None = None) -> DataFrame:
    """Fold-safe pruning: per fold keep features with positive importance from a first fit, refit.

    The first fit of each fold sees only that fold's training rows, so the
    held-out rows never influence which features are kept (all features are
    kept when none has positive importance).  Returns one row per outcome
    and fold (fold null = the model on all rows) with the kept count and
    one row per outcome with fold -1 giving the size of the union over
    folds, beside the pooled concordance of the pruned out-of-fold scores.
    """
    train, test = _inputs(spark, d)
    stack = Stack(train, test, stacks.CORE_FAMILIES)
    first = mo.cross_validate(stack.rows, stack.folds, None, learner, stack.names)
    imp = mo.fold_models_importance(first, stack.names).unionByName(
        first.importances.withColumn("fold", F.lit(None).cast("int")).select("target", "fold", "feature", "importance"))
    kept = imp.filter(F.col("importance") > 0)
    # kept lists are bounded by the feature count per (outcome, fold)
    index = {n: i for i, n in enumerate(stack.names)}
    keep_sets = {(r["target"], r["fold"]): sorted(index[x] for x in r["f"])
                 for r in kept.groupBy("target", "fold").agg(F.collect_list("feature").alias("f")).collect()}
    data = materialize(by_shuffle(stack.rows).join(stack.folds.select("target", ID, "fold"), ["target", ID]))
    tasks = []
    for (t, f) in first.models:
        if f is None:
            continue
        cols = keep_sets.get((t, f)) or list(range(len(stack.names)))
        part = _slice(data.filter(F.col("target") == t), cols)
        tasks.append((part.filter(F.col("fold") != f), part.filter(F.col("fold") == f)))
    preds = mo.fit_predict(tasks, learner)
    metrics = run_metrics(preds.select("target", ID, "fold", "score"), stack.labels)
    counts = spark.createDataFrame(
        [(t, f, len(keep_sets.get((t, f)) or stack.names)) for (t, f) in first.models],
        "target string, fold int, kept_count int")
    union = kept.filter(F.col("fold").isNotNull()).groupBy("target").agg(
        F.count_distinct("feature").cast("int").alias("kept_count")).withColumn("fold", F.lit(-1))
    table = counts.unionByName(union.select("target", "fold", "kept_count"))
    pooled = metrics.filter(F.col("fold").isNull()).select("target", F.col("cindex").alias("pruned_cindex"))
    return table.join(pooled, "target", "left").withColumn("feature_count", F.lit(len(stack.names)))


def _slice(rows: DataFrame, cols) -> DataFrame:
    """Keep the feature positions ``cols`` (one lambda over a literal index list, compact codegen)."""
    idx = F.array(*[F.lit(int(i)) for i in cols])
    return rows.withColumn("features", F.transform(idx, lambda i: F.get(F.col("features"), i)))


def stack_compare(spark: SparkSession, d: str, learner: mo.Learner = mo.BOOSTED,
                  store_path: str | None = None) -> DataFrame:
    """Per outcome: shared stack vs the stack without the other outcome's feature block.

    The shared stack is the curated one plus both outcome blocks; the
    hepatic rows drop the death block and the death rows drop the hepatic
    block, so the separate variant is one cross-validation with per-outcome
    feature lists of the same length per outcome.  ``kept`` names the
    better variant per outcome (the shared one on ties).
    """
    train, test = _inputs(spark, d)
    fams = list(stacks.CORE_FAMILIES) + ["endpoint_block_a", "endpoint_block_b"]
    stack = Stack(train, test, fams)
    store = Store(spark, store_path)
    _, shared = score_stack(stack, learner, store, "stack_shared")
    block_a = set(stacks._EXPR["endpoint_block_a"]().keys())
    block_b = set(stacks._EXPR["endpoint_block_b"]().keys())
    keep_h = [i for i, n in enumerate(stack.names) if n not in block_b]
    keep_d = [i for i, n in enumerate(stack.names) if n not in block_a]
    rows = _slice(stack.rows.filter(F.col("target") == "hepatic"), keep_h).unionByName(
        _slice(stack.rows.filter(F.col("target") == "death"), keep_d))
    cv = mo.cross_validate(rows, stack.folds, None, learner, [stack.names[i] for i in keep_h])
    oof = cv.predictions.filter(F.col("split") == "oof").select("target", ID, "fold", "score")
    separate = run_metrics(oof, stack.labels)
    a = shared.filter(F.col("fold").isNull()).select("target", F.col("cindex").alias("shared_cindex"))
    b = separate.filter(F.col("fold").isNull()).select("target", F.col("cindex").alias("separate_cindex"))
    out = a.join(b, "target", "full")
    return out.withColumn("kept", F.when(F.col("separate_cindex") > F.col("shared_cindex"), F.lit("separate"))
                          .otherwise(F.lit("shared"))) \
        .withColumn("shared_feature_count", F.lit(len(stack.names))) \
        .withColumn("separate_feature_count", F.when(F.col("target") == "hepatic", F.lit(len(keep_h)))
                    .otherwise(F.lit(len(keep_d))))


def feature_importance_store(spark: SparkSession, d: str, store_path: str | None = None, run_id: str = "gbt_cv") -> DataFrame:
    """Importance of every raw feature per outcome in the model fitted on all labelled patients, read back from the store."""
    store = Store(spark, store_path)
    gbt_cv_scores(spark, d, store.path, run_id)
    return store.importances(run_id)


def pruned_feature_union(spark: SparkSession, d: str, learner: mo.Learner = mo.BOOSTED, names_path: str | None = None) -> DataFrame:
    """Features that pruning by zero importance keeps for either outcome, from one model per outcome on all labelled patients.

    An outcome without any important feature keeps them all.  The names also go to ``names_path`` or a fresh shared
    folder as a text list in byte order.
    """
    train, _ = _inputs(spark, d)
    frame, _, _ = stacks.build_features(clean_patients(train), list(stacks.CORE_FAMILIES), materialize=True)
    names = oc.feature_columns(frame)
    rows = materialize(labelled_outcomes(clean_outcomes(train)).join(by_shuffle(feature_array(frame, names, ID)), ID).select("target", ID, F.col("label").cast("double").alias("label"), "features"))

    def kept(outcome: spec.Outcome) -> set[str]:
        part = rows.where(F.col("target") == outcome.name)
        found = [] if part.isEmpty() else mo.fit_learner(learner, part).importances
        return {n for n, v in zip(names, found) if v > 0} or set(names)

    with ThreadPoolExecutor(2) as pool:
        hepatic, death = pool.map(kept, (spec.OUTCOME_BY_NAME[o] for o in ("hepatic", "death")))
    table = spark.createDataFrame([(n, n in hepatic, n in death) for n in sorted(hepatic | death, key=str.encode)], "feature string, kept_hepatic boolean, kept_death boolean")
    table.select("feature").coalesce(1).write.mode("overwrite").text(names_path or shared_folder(spark, "kept-features"))
    return table


def feed_risk_scoring(spark: SparkSession, d: str, learner: mo.Learner = mo.BOOSTED, table_path: str | None = None) -> DataFrame:
    """Risk of both outcomes for every patient of the site feed, by models learned from the training export.

    Features come from the visit measures only and are built by the same function from the feed and from the export's
    visit columns.  The scores are also written to ``table_path`` or a fresh shared folder.
    """
    from panelrisk.operators.feed_summary import MEASURE_STATISTICS, measure_features
    from panelrisk.operators.visits import visits_wide_to_long
    from panelrisk.sources.feed import clean_feed

    train, _ = _inputs(spark, d)
    nothing = F.array_repeat(F.lit(None).cast("double"), len(spec.VISIT_BASES) * len(MEASURE_STATISTICS))
    learned = measure_features(visits_wide_to_long(clean_patients(train)).withColumn("recorded_at", F.lit(None).cast("timestamp")))
    rows = materialize(labelled_outcomes(clean_outcomes(train)).join(by_shuffle(learned), ID, "left").select(
        "target", ID, F.col("label").cast("double").alias("label"), F.coalesce("features", nothing).alias("features")))
    feed = materialize(clean_feed(read_table(spark, d, "visit_records")).select(ID, "measure", "visit", "value", "recorded_at"))
    patients = feed.select(ID).distinct().join(by_shuffle(measure_features(feed)), ID, "left").withColumn("features", F.coalesce("features", nothing))
    for outcome, column in spec.SUBMISSION_COLUMNS.items():
        patients = mo.fit_learner(learner, rows.where(F.col("target") == outcome)).score(patients).withColumnRenamed("score", column)
    path = table_path or shared_folder(spark, "feed-risk")
    patients.drop("features").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
