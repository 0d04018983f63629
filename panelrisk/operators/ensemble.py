"""Prediction assembly and ensembles over the prediction store.

Runs are aligned by key (patient or scoring id), never by row position.
Blends are grouped aggregations over the long prediction table; the weight
grid is a join with a 21-row weight table whose size is fixed by the grid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelrisk import spec
from panelrisk.operators.metrics import concordance
from panelrisk.operators.ranks import average_rank

PATIENT_KEY = ["target", "split", spec.ID_COLUMN, spec.TEST_ID_COLUMN]


def oof_table(outcomes: DataFrame, oof: DataFrame) -> DataFrame:
    """Every clean patient with both outcomes' event ages, labels and one run's out-of-fold scores.

    ``oof`` holds one run's merged out-of-fold rows (NaN kept).  Scores are
    pivoted on the two known targets (a fixed value list) and left-joined.
    """
    wide = oof.groupBy(spec.ID_COLUMN).pivot("target", [o.name for o in spec.OUTCOMES]).agg(F.first("score"))
    wide = wide.toDF(spec.ID_COLUMN, *[f"_score_{o.name}" for o in spec.OUTCOMES])
    joined = outcomes.join(wide, spec.ID_COLUMN, "left")
    cols = [spec.ID_COLUMN]
    for o in spec.OUTCOMES:
        cols += [
            F.col(o.event_age).cast("double").alias(f"{o.name}_actual"),
            F.col(o.label).cast("int").alias(f"{o.name}_target"),
            F.col(f"_score_{o.name}").alias(f"{o.name}_oof_score"),
        ]
    return joined.select(*cols)


def test_predictions(test: DataFrame) -> DataFrame:
    """One run's test scores for both outcomes side by side; ids scored for both only.

    Raises ``ValueError`` when the run has no test rows for an outcome.
    """
    present = {r["target"] for r in test.select("target").distinct().collect()}
    missing = [o.name for o in spec.OUTCOMES if o.name not in present]
    if missing:
        raise ValueError(f"no test predictions for target(s) {missing}")
    parts = [
        test.filter(F.col("target") == o.name).select(
            spec.TEST_ID_COLUMN, F.col("score").alias(spec.TEST_PREDICTION_COLUMNS[o.name]))
        for o in spec.OUTCOMES
    ]
    return parts[0].join(parts[1], spec.TEST_ID_COLUMN, "inner").orderBy(spec.TEST_ID_COLUMN)


def _valid(preds: DataFrame) -> DataFrame:
    return preds.filter(F.col("score").isNotNull() & ~F.isnan("score"))


def blend_mean(preds: DataFrame, runs=None) -> DataFrame:
    """Mean of the listed runs' non-NaN scores per target, split and patient key."""
    df = _valid(preds if runs is None else preds.filter(F.col("run_id").isin(list(runs))))
    return df.groupBy(*PATIENT_KEY).agg(
        F.avg("score").alias("score"), F.count(F.lit(1)).cast("int").alias("n_runs")
    )


def blend_rank(preds: DataFrame, runs=None) -> DataFrame:
    """Mean over runs of each run's average-rank percentile (rank / count) per patient key."""
    df = _valid(preds if runs is None else preds.filter(F.col("run_id").isin(list(runs))))
    group = ["run_id", "target", "split"]
    ranks = average_rank(df, group, "score")
    pct = df.join(ranks, group + ["score"]).withColumn("_r", F.col("avg_rank") / F.col("n"))
    return pct.groupBy(*PATIENT_KEY).agg(
        F.avg("_r").alias("score"), F.count(F.lit(1)).cast("int").alias("n_runs")
    )


def submission(template: DataFrame, test: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Template ids with both targets' scores, and the ids lacking a non-NaN score.

    Returns (submission, gaps); the caller fails when ``gaps`` is not empty.
    """
    valid = _valid(test)
    wide = valid.groupBy(spec.TEST_ID_COLUMN).pivot("target", [o.name for o in spec.OUTCOMES]).agg(F.first("score"))
    ids = template.select(spec.TEST_ID_COLUMN)
    joined = ids.join(wide, spec.TEST_ID_COLUMN, "left")
    sub = joined.select(
        spec.TEST_ID_COLUMN,
        *[F.col(o.name).alias(spec.SUBMISSION_COLUMNS[o.name]) for o in spec.OUTCOMES],
    )
    gaps = sub.filter(
        F.greatest(*[F.col(spec.SUBMISSION_COLUMNS[o.name]).isNull().cast("int") for o in spec.OUTCOMES]) == 1
    ).select(spec.TEST_ID_COLUMN)
    return sub, gaps


def eligible_runs(preds: DataFrame, labels: DataFrame) -> DataFrame:
    """(run_id, target) pairs with a non-NaN oof score for every labelled patient and a
    test score for every scoring id that any run scores for that target."""
    valid = _valid(preds)
    oof = valid.filter(F.col("split") == "oof").join(labels.select("target", spec.ID_COLUMN), ["target", spec.ID_COLUMN])
    n_lab = labels.groupBy("target").agg(F.count(F.lit(1)).alias("_need_oof"))
    have_oof = oof.groupBy("run_id", "target").agg(F.count_distinct(spec.ID_COLUMN).alias("_oof"))
    test = valid.filter(F.col("split") == "test")
    n_test = preds.filter(F.col("split") == "test").groupBy("target").agg(
        F.count_distinct(spec.TEST_ID_COLUMN).alias("_need_test"))
    have_test = test.groupBy("run_id", "target").agg(F.count_distinct(spec.TEST_ID_COLUMN).alias("_test"))
    j = have_oof.join(n_lab, "target").join(have_test, ["run_id", "target"], "left").join(n_test, "target", "left")
    ok = (F.col("_oof") == F.col("_need_oof")) & (
        F.coalesce(F.col("_test"), F.lit(0)) == F.coalesce(F.col("_need_test"), F.lit(0)))
    return j.filter(ok).select("run_id", "target")


def blend_selection(preds: DataFrame, labels: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per target: mean blend vs rank blend vs best single eligible run by concordance.

    Returns (summary, chosen test scores as a new run's rows).  Candidates are
    scored in one concordance job grouped by (candidate, target).
    """
    elig = eligible_runs(preds, labels)
    p = _valid(preds).join(elig, ["run_id", "target"], "left_semi")
    n_runs = elig.groupBy("target").agg(F.count(F.lit(1)).cast("int").alias("n_runs"))
    mean = p.groupBy(*PATIENT_KEY).agg(F.avg("score").alias("score")).withColumn("candidate", F.lit("mean"))
    group = ["run_id", "target", "split"]
    ranks = average_rank(p, group, "score")
    rank = p.join(ranks, group + ["score"]).withColumn("_r", F.col("avg_rank") / F.col("n")) \
        .groupBy(*PATIENT_KEY).agg(F.avg("_r").alias("score")).withColumn("candidate", F.lit("rank"))
    single = p.select(*PATIENT_KEY, "score", F.concat(F.lit("run:"), F.col("run_id")).alias("candidate"))
    cands = mean.unionByName(rank).unionByName(single)
    oof = cands.filter(F.col("split") == "oof").join(labels, ["target", spec.ID_COLUMN])
    ci = concordance(oof, ["candidate", "target"]).select("candidate", "target", "cindex")
    per_t = ci.groupBy("target").agg(
        F.max(F.when(F.col("candidate") == "mean", F.col("cindex"))).alias("mean_cindex"),
        F.max(F.when(F.col("candidate") == "rank", F.col("cindex"))).alias("rank_cindex"),
    )
    singles = ci.filter(F.col("candidate").startswith("run:")).withColumn("run_id", F.substring("candidate", 5, 1000))
    # ties on cindex go to the smallest run id
    best = singles.join(singles.groupBy("target").agg(F.max("cindex").alias("_m")), "target") \
        .filter(F.col("cindex") == F.col("_m")).groupBy("target").agg(
            F.min("run_id").alias("best_single_run"), F.first("cindex").alias("best_single_cindex"))
    chosen = F.when(F.col("rank_cindex") > F.col("mean_cindex"), F.lit("rank")).otherwise(F.lit("mean"))
    summary = per_t.join(best, "target").join(n_runs, "target").select(
        "target", "n_runs", "mean_cindex", "rank_cindex", chosen.alias("chosen_method"),
        "best_single_run", "best_single_cindex",
        F.greatest(F.when(chosen == "rank", F.col("rank_cindex")).otherwise(F.col("mean_cindex")),
                   F.col("best_single_cindex")).alias("reported_cindex"),
    )
    choice = summary.select("target", F.col("chosen_method").alias("candidate"))
    test_rows = cands.filter(F.col("split") == "test").join(choice, ["target", "candidate"]) \
        .select("target", spec.TEST_ID_COLUMN, "score")
    return summary, test_rows


WEIGHTS = [round(i * 0.05, 2) for i in range(21)]


def weight_grid_blend(preds: DataFrame, labels: DataFrame, first: str, second: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Blend (1 - w) * first + w * second with w on a 21-step grid, per target.

    Out-of-fold patients with a label and non-NaN scores in both runs are
    scored for every w in one grouped concordance job: each row is expanded
    to the 21 grid weights with ``explode`` (a fixed factor, no join).  Highest index wins,
    ties to the smallest w.  Returns (summary, blended test rows, per-fold
    concordance of the chosen blend).
    """
    valid = _valid(preds)
    a = valid.filter(F.col("run_id") == first).select(*PATIENT_KEY, "fold", F.col("score").alias("a"))
    b = valid.filter(F.col("run_id") == second).select(*PATIENT_KEY, F.col("score").alias("b"))
    cond = [a[k].eqNullSafe(b[k]) for k in PATIENT_KEY]
    both = a.join(b, cond).select(*[a[k] for k in PATIENT_KEY], "fold", "a", "b")
    oof = both.filter(F.col("split") == "oof").join(labels, ["target", spec.ID_COLUMN])
    weights = F.explode(F.array(*[F.lit(w) for w in WEIGHTS])).alias("weight")
    grid = oof.select("*", weights).withColumn(
        "score", (F.lit(1.0) - F.col("weight")) * F.col("a") + F.col("weight") * F.col("b"))
    ci = concordance(grid, ["target", "weight"])
    best = ci.groupBy("target").agg(
        F.max_by(F.struct("weight", "cindex"), F.struct(F.col("cindex"), -F.col("weight"))).alias("_b"),
        F.first("n_patients").alias("n_patients"),
    ).select("target", F.col("_b.weight").alias("weight"), F.col("_b.cindex").alias("blend_cindex"), "n_patients")
    singles = ci.filter(F.col("weight").isin(0.0, 1.0)).groupBy("target").agg(
        F.max(F.when(F.col("weight") == 0.0, F.col("cindex"))).alias("first_cindex"),
        F.max(F.when(F.col("weight") == 1.0, F.col("cindex"))).alias("second_cindex"),
    )
    summary = best.join(singles, "target").select(
        "target", "weight", "blend_cindex", "first_cindex", "second_cindex", F.col("n_patients").cast("long"))
    chosen = summary.select("target", F.col("weight").alias("_w"))
    test = both.filter(F.col("split") == "test").join(chosen, "target").select(
        "target", spec.TEST_ID_COLUMN,
        ((F.lit(1.0) - F.col("_w")) * F.col("a") + F.col("_w") * F.col("b")).alias("score"))
    folds = oof.join(chosen, "target").withColumn(
        "score", (F.lit(1.0) - F.col("_w")) * F.col("a") + F.col("_w") * F.col("b"))
    per_fold = concordance(folds, ["target", "fold"]).select("target", "fold", "cindex")
    return summary, test, per_fold
