"""Outcomes on the age axis, model-ready rows and stratified folds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelrisk import spec
from panelrisk.functions.values import as_double_sql, q, select_sql
from panelrisk.operators.ranks import row_positions
from panelrisk.sources.cohort import VisitPanel, clean_patients, outcome_frame


def event_time(train: DataFrame) -> DataFrame:
    """Per input row and outcome: label, last observed visit age and event time.

    event time = event age for events, last observed age otherwise, null as
    0.0; null labels are kept.  One narrow projection and a two-way stack.
    """
    panel = VisitPanel(train, bases=[spec.AGE_BASE])
    parts = []
    for o in spec.OUTCOMES:
        label = f"CAST({q(o.label)} AS INT)"
        parts.append(
            f"named_struct('target', '{o.name}', 'label', {label}, 'event_time', "
            f"coalesce(CASE WHEN {label} = 1 THEN {q(o.event_age)} ELSE _last END, 0D))"
        )
    base = select_sql(train, [q(spec.ID_COLUMN), *[q(c) for c in spec.OUTCOME_COLUMNS],
                              f"{panel.last(spec.AGE_BASE)} AS _last"])
    return select_sql(base, [q(spec.ID_COLUMN), "_last", f"inline(array({', '.join(parts)}))"]).select(
        spec.ID_COLUMN, "target", "label", F.col("_last").alias("last_age"), "event_time")


def feature_columns(train: DataFrame) -> list[str]:
    """Every column except the patient key and the outcome columns, in export order."""
    return [c for c in train.columns if c not in spec.NON_FEATURE_COLUMNS]


def training_frame(train: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Model-ready rows per outcome and the count of rows left out for a null label.

    Rows: clean patients with a non-null label; ``features`` holds every
    feature column as double (strings parsed) in export order, nulls kept.
    """
    clean = clean_patients(train)
    types = {f.name: f.dataType for f in clean.schema.fields}
    feats = f"array({', '.join(as_double_sql(c, types[c]) for c in feature_columns(clean))})"
    panel = VisitPanel(clean, bases=[spec.AGE_BASE])
    base = select_sql(clean, [q(spec.ID_COLUMN), *[q(c) for c in spec.OUTCOME_COLUMNS],
                              f"{panel.last(spec.AGE_BASE)} AS last_age", f"{feats} AS features"])
    frames, excluded = [], []
    for o in spec.OUTCOMES:
        frames.append(outcome_frame(base.filter(F.col(spec.ID_COLUMN).isNotNull()), o, drop_null_labels=False, keep=["features"]))
        excluded.append(base.agg(F.count_if(F.col(o.label).isNull()).alias("excluded")).select(
            F.lit(o.name).alias("target"), "excluded"))
    rows = frames[0].unionByName(frames[1])
    return (
        rows.filter(F.col("label").isNotNull()).select("target", spec.ID_COLUMN, "label", "event_time", "features"),
        excluded[0].unionByName(excluded[1]),
    )


def stratified_folds(labels: DataFrame, k: int = spec.N_FOLDS, seed: int = spec.FOLD_SEED) -> DataFrame:
    """Assign each (target, patient) with a label to one of ``k`` folds, balanced per class.

    Within a target and class, patients are ordered by a seeded hash of the
    id (ties by id) and dealt to folds in turn, continuing the deal from the
    previous class so fold totals stay balanced too.  Positions come from a
    bucketed row numbering, never a single-task window.
    """
    keyed = labels.select("target", spec.ID_COLUMN, "label").withColumn(
        "_h", F.xxhash64(F.lit(seed), F.col(spec.ID_COLUMN))
    )
    pos = row_positions(keyed, ["target", "label"], "_h", spec.ID_COLUMN)
    sizes = labels.groupBy("target", "label").agg(F.count(F.lit(1)).alias("_n"))
    earlier = sizes.alias("a").join(
        sizes.alias("b"), (F.col("a.target") == F.col("b.target")) & (F.col("b.label") < F.col("a.label")), "left"
    ).groupBy(F.col("a.target").alias("target"), F.col("a.label").alias("label")).agg(
        F.coalesce(F.sum("b._n"), F.lit(0)).alias("_offset")
    )
    out = pos.join(earlier, ["target", "label"])
    fold = ((F.col("_offset") + F.col("position") - 1) % k).cast("int")
    return out.select("target", spec.ID_COLUMN, "label", fold.alias("fold"))


def fold_balance(folds: DataFrame) -> DataFrame:
    """Rows, positives and positive rate per target and fold (null labels not counted)."""
    df = folds.filter(F.col("label").isNotNull())
    return df.groupBy("target", "fold").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("label") == 1).alias("positive_count"),
    ).withColumn("positive_rate", F.col("positive_count") / F.col("row_count"))
