"""Schema and data-quality checks of the exports and the prediction store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelrisk import spec
from panelrisk.functions.values import parse_decimal_sql, q, select_sql
from panelrisk.sources.cohort import visit_groups


def schema_audit(train: DataFrame) -> DataFrame:
    """One-row audit: sizes, distinct/repeated ids, visit groups and label counts.

    Everything but the group sizes (schema metadata) comes from one
    aggregation job; the distinct id count is the only shuffle.
    """
    groups = visit_groups(train.columns)
    visit_cols = {n for cols in groups.values() for _, n in cols}
    label_counts = []
    for o in spec.OUTCOMES:
        y = F.col(o.label)
        label_counts += [
            F.count_if(y == 1).alias(f"{o.name}_positive"),
            F.count_if(y == 0).alias(f"{o.name}_negative"),
            F.count_if(y.isNull()).alias(f"{o.name}_null"),
        ]
    counts = train.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct(spec.ID_COLUMN).alias("unique_id_count"),
        *label_counts,
    )
    group_map = F.create_map(*[x for b, cols in groups.items() for x in (F.lit(b), F.lit(len(cols)))]) \
        if groups else F.create_map().cast("map<string,int>")
    return counts.select(
        "row_count",
        F.lit(len(train.columns)).alias("column_count"),
        "unique_id_count",
        (F.col("row_count") - F.col("unique_id_count")).alias("duplicate_id_count"),
        F.lit(len(train.columns) - len(visit_cols)).alias("static_column_count"),
        F.lit(len(groups)).alias("visit_group_count"),
        group_map.alias("visit_groups"),
        *[F.col(f"{o.name}_{k}") for o in spec.OUTCOMES for k in ("positive", "negative", "null")],
    )


def duplicate_keys(tables: dict) -> DataFrame:
    """Keys seen in two or more rows of each keyed table, with row and distinct-row counts.

    ``tables`` maps a table name to ``(DataFrame, key column)``.  Repeated
    keys are found with one aggregation on the key; only their rows are then
    compared in full (a semi join), so the wide comparison touches the few
    repeated rows, not the table.
    """
    out = None
    for name, (df, key) in tables.items():
        repeated = df.groupBy(key).agg(F.count(F.lit(1)).alias("row_count")).filter("row_count > 1")
        rows = df.join(repeated.select(key), key, "left_semi")
        distinct = rows.dropDuplicates().groupBy(key).agg(F.count(F.lit(1)).alias("distinct_rows"))
        part = repeated.join(distinct, key).select(
            F.lit(name).alias("table_name"),
            F.col(key).cast("string").alias("key_value"),
            "row_count",
            "distinct_rows",
            (F.col("distinct_rows") > 1).alias("conflicting"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def semantic_profile(train: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Per-column counts of non-null, numeric and distinct values under semantic names.

    The export is unpivoted to (column, value) cells once; counting distinct
    values is a two-level aggregation (column, value) then column, so no
    per-column distinct aggregate multiplies the rows.
    """
    cells = []
    for i, f in enumerate(train.schema.fields):
        col = q(f.name)
        numeric = f"{parse_decimal_sql(col)} IS NOT NULL" if isinstance(f.dataType, T.StringType) else f"{col} IS NOT NULL"
        name = f.name.replace("'", "\\'")
        cells.append(f"named_struct('pos', {i}, 'raw_name', '{name}', 'value', CAST({col} AS STRING), "
                     f"'numeric', {numeric})")
    long = select_sql(train, [f"inline(array({', '.join(cells)}))"])
    per_value = long.groupBy("pos", "raw_name", "value").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("numeric").alias("n_numeric")
    )
    per_col = per_value.groupBy("pos", "raw_name").agg(
        F.sum(F.when(F.col("value").isNotNull(), F.col("n")).otherwise(0)).alias("non_null_count"),
        F.sum("n_numeric").alias("numeric_count"),
        F.count("value").alias("distinct_count"),
    )
    d = dictionary.select(
        F.col("variable_name").alias("raw_name"), F.col("semantic_name").alias("_sem"), "category"
    )
    return per_col.join(d, "raw_name", "left").orderBy("pos").select(
        "raw_name",
        F.coalesce(F.col("_sem"), F.col("raw_name")).alias("semantic_name"),
        "category",
        F.col("non_null_count").cast("long"),
        F.col("numeric_count").cast("long"),
        F.col("distinct_count").cast("long"),
    )


def label_alignment(outcomes: DataFrame, oof: DataFrame) -> DataFrame:
    """Per run and target: scored, unknown, null-label and missing patient counts, pass flag.

    ``outcomes`` are clean patients (one row each); ``oof`` the merged
    out-of-fold rows (NaN kept).  Two joins on (target, patient) and one
    aggregation per run and target.
    """
    labels = None
    for o in spec.OUTCOMES:
        part = outcomes.select(F.lit(o.name).alias("target"), spec.ID_COLUMN, F.col(o.label).cast("int").alias("label"))
        labels = part if labels is None else labels.unionByName(part)
    scored = oof.select("run_id", "target", spec.ID_COLUMN).join(
        labels.withColumn("_known", F.lit(True)), ["target", spec.ID_COLUMN], "left"
    )
    per_run = scored.groupBy("run_id", "target").agg(
        F.count_if(F.col("_known").isNotNull()).alias("n_scored"),
        F.count_if(F.col("_known").isNull()).alias("n_unknown"),
        F.count_if(F.col("_known").isNotNull() & F.col("label").isNull()).alias("n_null_label"),
    )
    labelled = labels.filter(F.col("label").isNotNull()).groupBy("target").agg(F.count(F.lit(1)).alias("_n_lab"))
    covered = scored.filter(F.col("_known").isNotNull() & F.col("label").isNotNull()).groupBy("run_id", "target") \
        .agg(F.count_distinct(spec.ID_COLUMN).alias("_n_cov"))
    out = per_run.join(labelled, "target", "left").join(covered, ["run_id", "target"], "left")
    missing = F.coalesce(F.col("_n_lab"), F.lit(0)) - F.coalesce(F.col("_n_cov"), F.lit(0))
    return out.select(
        "run_id", "target", "n_scored", "n_unknown", "n_null_label", missing.alias("n_missing"),
        ((F.col("n_unknown") == 0) & (missing == 0)).alias("passed"),
    )
