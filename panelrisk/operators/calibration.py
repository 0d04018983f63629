"""Monotone (isotonic) calibration of risk scores.

Fits use MLlib's ``IsotonicRegression``: pool-adjacent-violators runs per
partition in parallel and the pooled blocks are merged once, so the
driver only sees block boundaries (at most one per distinct score).  Tied
raw scores are pooled before fitting; scores outside the fitted range are
clamped to the end values, and between two fitted scores the prediction is
interpolated linearly, as MLlib does.
"""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelrisk import spec
from panelrisk.functions.sweeps import rising_shares
from panelrisk.operators.metrics import roc_auc, roc_auc_of_counts
from panelrisk.operators.ranks import bucket_count, value_buckets
from panelrisk.sources.tables import materialize

ID = spec.ID_COLUMN


def _fit(rows: DataFrame):
    est = IsotonicRegression(featuresCol="raw_score", labelCol="_y", predictionCol="calibrated_score", isotonic=True)
    return est.fit(rows.withColumn("_y", F.col("label").cast("double")))


def isotonic_calibration(scored: DataFrame) -> DataFrame:
    """Per target, in-sample isotonic fit of ``score`` on ``label``.

    ``scored``: (target, patient, label, score) with non-null labels and
    scores.  Returns (target, patient, label, raw_score, calibrated_score).
    One fit per target; the target list is read from the data.
    """
    rows = scored.select("target", ID, F.col("label").cast("int").alias("label"), F.col("score").alias("raw_score"))
    rows = materialize(rows)  # every fit reads them
    targets = [r[0] for r in rows.select("target").distinct().collect()]
    parts = []
    for t in targets:
        part = rows.filter(F.col("target") == t)
        parts.append(_fit(part).transform(part).select("target", ID, "label", "raw_score", "calibrated_score"))
    return _union(parts, rows)


def isotonic_cross_fit(scored: DataFrame) -> DataFrame:
    """Leave-one-fold-out isotonic calibration.

    ``scored``: (target, patient, label, fold, score).  Each (target, fold)
    is calibrated by a fit on the target's other folds; a fold whose other
    folds are empty gets null.
    """
    rows = scored.select("target", ID, "fold", F.col("label").cast("int").alias("label"),
                         F.col("score").alias("raw_score"))
    rows = materialize(rows)  # every fold's fit and its scoring read them
    pairs = [(r[0], r[1]) for r in rows.select("target", "fold").distinct().collect()]
    parts = []
    for t, f in pairs:
        fold_pred = F.col("fold").isNull() if f is None else (F.col("fold") == f)
        others = rows.filter((F.col("target") == t) & ~F.coalesce(fold_pred, F.lit(False)))
        held = rows.filter((F.col("target") == t) & F.coalesce(fold_pred, F.lit(False)))
        if others.limit(1).count() == 0:
            parts.append(held.withColumn("calibrated_score", F.lit(None).cast("double")))
        else:
            parts.append(_fit(others).transform(held))
    out = _union([p.select("target", ID, "fold", "label", "raw_score", "calibrated_score") for p in parts], rows)
    return out


def calibration_blocks(scored: DataFrame, score: str = "score", buckets: int | None = None) -> DataFrame:
    """The steps of each target's isotonic fit: (target, top, pos, neg), with ``top`` the highest score of a step.

    Steps keep whole counts of positive and negative rows, so equal shares of
    positives always pool into one step, which rounded shares do not.  Ranges
    of scores are pooled first, each in a task of its own; what is left of
    them, far fewer steps than scores, is pooled again per target.
    """
    positive = F.coalesce(F.col("label") == 1, F.lit(False)).cast("long")
    cells = scored.groupBy("target", F.col(score).cast("double").alias("top")).agg(
        F.sum(positive).alias("pos"), F.sum(1 - positive).alias("neg"))
    buckets = buckets or bucket_count(cells, ["target"])
    schema = "target string, top double, pos long, neg long"
    if buckets > 1:
        cells = value_buckets(cells, ["target"], "top", buckets).groupBy("target", "_bucket").applyInPandas(
            lambda part: rising_shares(["target"], part), schema)
    return cells.groupBy("target").applyInPandas(lambda part: rising_shares(["target"], part), schema)


def calibration_report(scored: DataFrame, score: str = "score") -> DataFrame:
    """Per target the rows, and the ROC area of ``score`` before and after an isotonic fit; 0.5 if a class is absent."""
    raw = roc_auc(scored, ["target"], score)
    fitted = roc_auc_of_counts(calibration_blocks(scored, score), ["target"], "top")
    area = F.coalesce("roc_auc", F.lit(0.5))
    return raw.select("target", (F.col("n_positive") + F.col("n_negative")).alias("n_patients"), area.alias("raw_roc_auc")).join(
        fitted.select("target", area.alias("calibrated_roc_auc")), "target")


def _union(parts, like: DataFrame) -> DataFrame:
    if not parts:
        return like.limit(0).withColumn("calibrated_score", F.lit(None).cast("double"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
