"""Run comparison: ledger of scores against parent runs, importance tables, feature lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelrisk import spec


def run_ledger(registry: DataFrame, scores: DataFrame) -> DataFrame:
    """Per registered run: its score, the parent's score, the improvement, acceptance, best so far.

    The registry holds one row per run (small and fixed in size), so the
    running best over creation time is a window over the registry only.
    """
    s = scores.select("run_id", F.col("combined_score").alias("score"))
    runs = registry.join(s, "run_id", "left")
    parent = s.select(F.col("run_id").alias("parent_run_id"), F.col("score").alias("parent_score"))
    j = runs.join(parent, "parent_run_id", "left")
    by_time = Window.orderBy("created_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    improvement = F.col("score") - F.col("parent_score")
    return j.select(
        "run_id", "parent_run_id", "status", "score", "parent_score",
        improvement.alias("improvement"),
        (improvement > 0).alias("accepted"),
        F.max("score").over(by_time).alias("best_so_far"),
    )


def importance_table(importance: DataFrame) -> DataFrame:
    """Features ranked by importance (ties by name) per run and target."""
    w = Window.partitionBy("run_id", "target").orderBy(F.col("importance").desc(), F.col("feature"))
    rows = importance.dropDuplicates(["run_id", "target", "feature"])
    return rows.select("run_id", "target", "feature", "importance", "source_model",
                       F.row_number().over(w).cast("int").alias("rank"))


def top_importance(importance: DataFrame, run_id: str = spec.DEFAULT_RUN, k: int = spec.TOP_IMPORTANCE_SIZE) -> DataFrame:
    """The ``k`` most important features of one run per target."""
    rows = importance.filter(F.col("run_id") == run_id).dropDuplicates(["target", "feature"])
    w = Window.partitionBy("target").orderBy(F.col("importance").desc(), F.col("feature"))
    ranked = rows.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
    return ranked.select("target", "rank", "feature", "importance")


def feature_diff(importance: DataFrame, baseline, run_id: str = spec.DEFAULT_RUN, target: str = "hepatic") -> DataFrame:
    """Features of a run (one target) that are not raw baseline columns."""
    spark = importance.sparkSession
    base = spark.createDataFrame([(c,) for c in baseline], "feature string")
    rows = importance.filter((F.col("run_id") == run_id) & (F.col("target") == target)).select("feature").distinct()
    return rows.join(base, "feature", "left_anti").select(F.lit(run_id).alias("run_id"), "feature")


def blend_importances(importance: DataFrame, registry: DataFrame, runs) -> DataFrame:
    """The importances of the runs that a blend combines, each row with its run and that run's learner."""
    learners = registry.select("run_id", F.col("model_class").alias("source_model"))
    rows = importance.where(F.col("run_id").isin(*runs)).dropDuplicates(["run_id", "target", "feature"])
    return rows.drop("source_model").join(learners, "run_id", "left").select("run_id", "source_model", "target", "feature", "importance")


def recorded_baselines(registry: DataFrame, metrics: DataFrame) -> DataFrame:
    """Per run with a parent, the run it is measured against and that one's recorded score.

    It is the parent if that has a recorded score, else the run with the greatest id below the parent's that has one.
    A score is recorded if neither concordance is missing.  Both tables have a row per run, so one window holds them.
    """
    w = spec.COMBINED_WEIGHTS
    score = F.lit(w["death"]) * F.nanvl("death_cindex", F.lit(None)) + F.lit(w["hepatic"]) * F.nanvl("hepatic_cindex", F.lit(None))
    recorded = metrics.select(F.col("run_id").alias("at"), F.struct(F.col("run_id").alias("id"), score.alias("score")).alias("found")).where("found.score IS NOT NULL")
    asked = registry.where("parent_run_id IS NOT NULL").select("run_id", F.col("parent_run_id").alias("at"))
    up_to = Window.orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    placed = recorded.unionByName(asked, allowMissingColumns=True).withColumn("latest", F.last("found", ignorenulls=True).over(up_to))
    return placed.where("run_id IS NOT NULL").select("run_id", F.col("latest.id").alias("baseline_run_id"), F.col("latest.score").alias("baseline_score"))


def run_summary(registry: DataFrame, scores: DataFrame, metrics: DataFrame, importance: DataFrame, baseline_columns) -> DataFrame:
    """One row per registered run: its features, those it added to ``baseline_columns``, its scores and how they compare.

    ``scores`` has ``run_id, cindex_hepatic, cindex_death, combined_score`` of the runs that have predictions.
    """
    names = importance.groupBy("run_id").agg(F.array_sort(F.collect_set("feature")).alias("feature_columns"))
    known = F.array(*[F.lit(c) for c in baseline_columns])
    none = F.array().cast("array<string>")
    joined = (registry.select("run_id", "parent_run_id").join(names, "run_id", "left").join(scores, "run_id", "left")
              .join(recorded_baselines(registry, metrics), "run_id", "left"))
    improvement = F.col("combined_score") - F.col("baseline_score")
    features = F.coalesce("feature_columns", none)
    return joined.select("run_id", "parent_run_id", features.alias("feature_columns"), F.array_except(features, known).alias("added_features"),
                         "cindex_hepatic", "cindex_death", "combined_score", "baseline_run_id", "baseline_score", improvement.alias("improvement"), (improvement > 0).alias("accepted"))
