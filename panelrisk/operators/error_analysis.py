"""Error analysis of a run's out-of-fold scores.

Everything is computed per outcome over the long "analysis rows" table
(target, patient, label, score, event age): deciles from bucketed row
positions, error buckets from per-class percentiles (one grouped aggregate,
joined back), subgroup tables as one unpivot + one grouped aggregation, and
top-k reports as ``row_number`` over small per-target result tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelrisk import spec
from panelrisk.functions.values import code_level, dlit, q, select_sql
from panelrisk.operators import visits as vi
from panelrisk.operators.metrics import youden_threshold
from panelrisk.operators.ranks import average_rank, exact_percentiles, row_positions
from panelrisk.sources.cohort import VisitPanel, clean_patients
from panelrisk.sources.tables import by_shuffle, materialize


def master_table(train: DataFrame, oof: DataFrame) -> DataFrame:
    """Clean patients with static codes, both outcomes and one run's scores (NaN as null).

    Raises ``ValueError`` when a scored id repeats or the join changes the
    row count of the clean patient table.
    """
    cols = [spec.ID_COLUMN, *spec.STATIC_CODES, *spec.OUTCOME_COLUMNS]
    clean = clean_patients(train, cols)
    scores = oof.select("target", spec.ID_COLUMN,
                        F.when(~F.isnan("score"), F.col("score")).alias("score"))
    dup = scores.groupBy("target", spec.ID_COLUMN).count().filter("count > 1").limit(1).count()
    if dup:
        raise ValueError("scored ids repeat in the out-of-fold rows")
    wide = scores.groupBy(spec.ID_COLUMN).pivot("target", [o.name for o in spec.OUTCOMES]).agg(F.first("score"))
    wide = wide.toDF(spec.ID_COLUMN, *[f"_score_{o.name}" for o in spec.OUTCOMES])
    outcome_cols = []
    for o in spec.OUTCOMES:
        outcome_cols += [F.col(o.label).cast("int").alias(o.label), F.col(o.event_age)]
    return clean.join(wide, spec.ID_COLUMN, "left").select(
        spec.ID_COLUMN, *spec.STATIC_CODES, *outcome_cols,
        *[F.col(f"_score_{o.name}").alias(f"{o.name}_score") for o in spec.OUTCOMES],
    )


def check_row_count(before: DataFrame, after: DataFrame) -> None:
    """Fail when a left join changed the number of rows."""
    nb, na = before.count(), after.count()
    if nb != na:
        raise ValueError(f"join changed the row count from {nb} to {na}")


def _band(value: str, bands) -> str:
    """Right-closed bands with the lowest edge included; outside or null -> 'nan'."""
    whens = []
    for i, (lo, hi, label) in enumerate(bands):
        low = f"{value} >= {dlit(lo)}" if i == 0 else f"{value} > {dlit(lo)}"
        whens.append(f"WHEN {low} AND {value} <= {dlit(hi)} THEN '{label}'")
    return f"CASE {' '.join(whens)} ELSE '{spec.MISSING_LEVEL}' END"


def bands(train: DataFrame) -> DataFrame:
    """Age (last observed), BMI (visit mean) and visit-coverage (observed ages) bands per row."""
    panel = VisitPanel(train, bases=[spec.AGE_BASE, "BMI"])
    base = select_sql(train, [q(spec.ID_COLUMN), f"{panel.last(spec.AGE_BASE)} AS _age",
                              f"{panel.mean('BMI')} AS _bmi", f"{panel.count(spec.AGE_BASE)} AS _cov"])
    return select_sql(base, [
        q(spec.ID_COLUMN),
        f"{_band('_age', spec.AGE_BANDS)} AS age_band",
        f"{_band('_bmi', spec.BMI_BANDS)} AS bmi_band",
        f"{_band('_cov', spec.COVERAGE_BANDS)} AS visit_coverage_band",
    ])


def analysis_rows(master: DataFrame) -> DataFrame:
    """Long (target, patient, label, score, event_age) rows with a label and a score."""
    parts = [
        master.select(
            F.lit(o.name).alias("target"), spec.ID_COLUMN, F.col(o.label).cast("int").alias("label"),
            F.col(f"{o.name}_score").alias("score"), F.col(o.event_age).alias("event_age"),
        ) for o in spec.OUTCOMES
    ]
    rows = parts[0].unionByName(parts[1])
    return rows.filter(F.col("label").isNotNull() & F.col("score").isNotNull())


def score_deciles(rows: DataFrame) -> DataFrame:
    """Average-rank percentile and first-rank decile of each analysed score per target."""
    ranks = average_rank(rows, ["target"], "score")
    pos = row_positions(rows, ["target"], "score", spec.ID_COLUMN)
    j = pos.join(ranks, ["target", "score"])
    r, n = F.col("position"), F.col("n")
    dec = F.when(n == 1, F.lit(1)).otherwise(F.greatest(F.lit(1), F.ceil((r - 1) * 10 / (n - 1)))).cast("int")
    return j.select("target", spec.ID_COLUMN, "label", "score", "event_age",
                    (F.col("avg_rank") / n).alias("score_rank_pct"), dec.alias("score_decile"))


def bucket_cuts(rows: DataFrame) -> DataFrame:
    """Per target: positives' 25/75th and negatives' 25/90th score percentiles (0 and 1 when a class is absent)."""
    pl, ph, nl, nh = spec.BUCKET_QUANTILES
    probs = [pl, ph, nl, nh]
    q = exact_percentiles(rows.filter(F.col("label").isin(0, 1)), ["target", "label"], "score", probs)
    cuts = q.groupBy("target").agg(
        F.max(F.when(F.col("label") == 1, F.col("percentiles"))).alias("_p"),
        F.max(F.when(F.col("label") == 0, F.col("percentiles"))).alias("_n"),
    )
    targets = rows.select("target").distinct()
    return targets.join(cuts, "target", "left").select(
        "target",
        F.coalesce(F.col("_p")[0], F.lit(0.0)).alias("pos_low"),
        F.coalesce(F.col("_p")[1], F.lit(1.0)).alias("pos_high"),
        F.coalesce(F.col("_n")[2], F.lit(0.0)).alias("neg_low"),
        F.coalesce(F.col("_n")[3], F.lit(1.0)).alias("neg_high"),
    )


def error_buckets(rows: DataFrame) -> DataFrame:
    """Hard false negative / false positive, well ranked or ambiguous, plus the Youden label.

    Later rules win: hard_fn, hard_fp, well_ranked_positive, well_ranked_negative.
    """
    cuts = bucket_cuts(rows)
    yt = youden_threshold(rows, ["target"]).select("target", F.col("threshold").alias("youden_threshold"))
    j = rows.join(cuts, "target").join(yt, "target", "left")
    pos, neg, s = F.col("label") == 1, F.col("label") == 0, F.col("score")
    bucket = (
        F.when(neg & (s <= F.col("neg_low")), "well_ranked_negative")
        .when(pos & (s >= F.col("pos_high")), "well_ranked_positive")
        .when(neg & (s >= F.col("neg_high")), "hard_fp")
        .when(pos & (s <= F.col("pos_low")), "hard_fn")
        .otherwise("ambiguous")
    )
    return j.select(
        "target", spec.ID_COLUMN, "label", "score", "event_age", bucket.alias("error_bucket"),
        (bucket == "hard_fn").cast("int").alias("hard_fn_flag"),
        (bucket == "hard_fp").cast("int").alias("hard_fp_flag"),
        "youden_threshold",
        (s >= F.col("youden_threshold")).cast("int").alias("pred_label_youden"),
    )


def _median(df: DataFrame, keys, value: str, name: str) -> DataFrame:
    return exact_percentiles(df, keys, value, [0.5]).select(*keys, F.col("percentiles")[0].alias(name))


def decile_summary(deciles: DataFrame) -> DataFrame:
    """Per target and decile: counts, event rate, mean/median score and event age.

    Medians are exact and come from bucketed prefix counts, so a decile of a
    very large cohort is never held by one task.
    """
    keys = ["target", "score_decile"]
    base = deciles.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("label") == 1).alias("positive_count"),
        F.avg("score").alias("mean_score"),
        F.avg("event_age").alias("mean_event_age"),
    )
    j = base.join(_median(deciles, keys, "score", "median_score"), keys, "left") \
        .join(_median(deciles, keys, "event_age", "median_event_age"), keys, "left")
    return j.select(
        "target", "score_decile", "row_count", "positive_count",
        (F.col("positive_count") / F.col("row_count")).alias("event_rate"),
        "mean_score", "median_score", "mean_event_age", "median_event_age",
    ).orderBy("target", F.col("score_decile").desc())


def subgroup_levels(master: DataFrame, band_frame: DataFrame) -> DataFrame:
    """(patient, axis, level) rows: static codes written with one decimal, bands as labels."""
    j = master.select(spec.ID_COLUMN, *spec.STATIC_CODES).join(band_frame, spec.ID_COLUMN, "left")
    code_axes = [a for a in spec.SUBGROUP_AXES if a in spec.STATIC_CODES]
    band_axes = [a for a in spec.SUBGROUP_AXES if a not in spec.STATIC_CODES]
    pairs = [F.struct(F.lit(a).alias("subgroup"), code_level(F.col(a)).alias("level")) for a in code_axes]
    pairs += [F.struct(F.lit(a).alias("subgroup"), F.coalesce(F.col(a), F.lit(spec.MISSING_LEVEL)).alias("level"))
              for a in band_axes]
    return j.select(spec.ID_COLUMN, F.inline(F.array(*pairs)))


def subgroup_summary(buckets: DataFrame, levels: DataFrame) -> DataFrame:
    """Per target, axis and level: counts, event rate, mean score, hard-error counts and rates."""
    j = buckets.join(levels, spec.ID_COLUMN)
    agg = j.groupBy("target", "subgroup", "level").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("label") == 1).alias("positive_count"),
        F.count_if(F.col("label") == 0).alias("negative_count"),
        F.avg("score").alias("mean_score"),
        F.count_if(F.col("error_bucket") == "hard_fn").alias("hard_fn_count"),
        F.count_if(F.col("error_bucket") == "hard_fp").alias("hard_fp_count"),
    )
    return agg.select(
        "target", "subgroup", "level", "row_count", "positive_count", "negative_count",
        (F.col("positive_count") / F.col("row_count")).alias("event_rate"), "mean_score",
        "hard_fn_count", "hard_fp_count",
        F.try_divide(F.col("hard_fn_count"), F.when(F.col("positive_count") > 0, F.col("positive_count")))
        .alias("hard_fn_rate"),
        F.try_divide(F.col("hard_fp_count"), F.when(F.col("negative_count") > 0, F.col("negative_count")))
        .alias("hard_fp_rate"),
    )


def context_frame(train: DataFrame) -> tuple[DataFrame, list[str]]:
    """Visit context features of clean patients and their names."""
    clean = clean_patients(train)
    keep = [spec.ID_COLUMN, *spec.STATIC_CODES]
    levels, widths = vi.visit_levels(clean, keep=keep)
    feats = vi.visit_context(widths)
    return vi.apply_family(levels, feats, keep), list(feats)


def top_features(importance: DataFrame, available, spark) -> DataFrame:
    """Six features per target: the run's most important available features, then the fallback list."""
    avail = set(available)
    ranked = importance.filter(F.col("feature").isin(list(avail))).select(
        "target", "feature", F.lit(0).alias("_src"), (-F.col("importance")).alias("_k1"), F.col("feature").alias("_k2"))
    fallback_rows = [(t, f, 1, float(i), "") for t, fs in spec.FALLBACK_FEATURES.items()
                     for i, f in enumerate(fs) if f in avail]
    fb = spark.createDataFrame(fallback_rows, "target string, feature string, _src int, _k1 double, _k2 string")
    cands = ranked.select("target", "feature", "_src", F.col("_k1").cast("double"), "_k2").unionByName(fb)
    first = cands.groupBy("target", "feature").agg(F.min(F.struct("_src", "_k1", "_k2")).alias("_o"))
    w = Window.partitionBy("target").orderBy("_o")
    return first.withColumn("position", F.row_number().over(w)).filter(
        F.col("position") <= spec.N_STUDY_FEATURES).select("target", F.col("position").cast("int"), "feature")


def feature_values(buckets: DataFrame, context: DataFrame, features: DataFrame) -> DataFrame:
    """Long (target, feature, error_bucket, value) rows for each target's study features.

    The study features are at most six per target, so their names are read
    on the driver to build one unpivot expression.
    """
    chosen = [(r["target"], r["feature"]) for r in features.collect()]
    names = sorted({f for _, f in chosen})
    if not names:
        return buckets.sparkSession.createDataFrame([], "target string, feature string, error_bucket string, value double")
    # unpivoted after the join, so that a patient's values are shuffled as one row, and only those of the row's target
    studied = F.lit(None)
    for t in sorted({t for t, _ in chosen}):
        cells = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f"`{f}`").cast("double").alias("value"))
                          for f in sorted({f for u, f in chosen if u == t})])
        studied = F.when(F.col("target") == t, cells).otherwise(studied)
    hard = buckets.filter(F.col("error_bucket") != "ambiguous").select("target", spec.ID_COLUMN, "error_bucket")
    joined = hard.join(by_shuffle(context.select(spec.ID_COLUMN, *[f"`{n}`" for n in names])), spec.ID_COLUMN)
    return joined.select("target", spec.ID_COLUMN, "error_bucket", F.inline(studied)).select(
        "target", "feature", spec.ID_COLUMN, "error_bucket", "value")


def feature_bucket_summary(values: DataFrame) -> DataFrame:
    keys = ["target", "feature", "error_bucket"]
    base = values.groupBy(*keys).agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
    )
    return base.join(_median(values, keys, "value", "median"), keys, "left").select(
        *keys, "count", "mean", "median", "std")


def box_stats(values: DataFrame) -> DataFrame:
    agg = exact_percentiles(values, ["target", "feature", "error_bucket"], "value", (0.0, 0.25, 0.5, 0.75, 1.0)) \
        .withColumnRenamed("percentiles", "_q")
    return agg.select("target", "feature", "error_bucket",
                      *[F.col("_q")[i].alias(n) for i, n in enumerate(["p0", "p25", "p50", "p75", "p100"])])


def top_k(df: DataFrame, partition, order, k: int, name: str = "position") -> DataFrame:
    """First ``k`` rows per partition in ``order`` (a top-k report), numbered from 1."""
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("int")).filter(F.col(name) <= k)


def feature_gaps(summary: DataFrame) -> DataFrame:
    """Three largest median gaps per target: hard_fn vs well-ranked positives, hard_fp vs well-ranked negatives."""
    med = summary.groupBy("target", "feature").pivot(
        "error_bucket", ["hard_fn", "hard_fp", "well_ranked_positive", "well_ranked_negative"]).agg(F.first("median"))
    fn = med.select("target", "feature", F.lit("fn").alias("comparison"),
                    F.abs(F.col("hard_fn") - F.col("well_ranked_positive")).alias("gap"))
    fp = med.select("target", "feature", F.lit("fp").alias("comparison"),
                    F.abs(F.col("hard_fp") - F.col("well_ranked_negative")).alias("gap"))
    both = fn.unionByName(fp).filter(F.col("gap").isNotNull())
    return top_k(both, ["target", "comparison"], [F.col("gap").desc(), F.col("feature")], 3).select(
        "target", "comparison", "position", "feature", "gap")


def _worst(summary: DataFrame, kind: str, limit: int) -> DataFrame:
    rate, count = ("hard_fn_rate", "positive_count") if kind == "fn" else ("hard_fp_rate", "negative_count")
    min_count = 3 if kind == "fn" else 20
    df = summary.filter((F.col("row_count") >= 20) & (F.col(count) >= min_count) & F.col(rate).isNotNull())
    ranked = top_k(df, ["target"], [F.col(rate).desc(), F.col(count).desc(), F.col("subgroup"), F.col("level")], limit)
    return ranked.select("target", F.lit(kind).alias("kind"), "position", "subgroup", "level",
                         F.col(rate).alias("rate"), F.col(count).alias("count"))


def worst_subgroups(summary: DataFrame) -> DataFrame:
    return _worst(summary, "fn", 2).unionByName(_worst(summary, "fp", 2))


def shared_axes(summary: DataFrame) -> DataFrame:
    """Axes among the three worst false-negative and false-positive levels of both outcomes; none if one has no rows."""
    base = summary.filter(F.col("row_count") >= 20)
    parts = []
    for rate, count in (("hard_fn_rate", "positive_count"), ("hard_fp_rate", "negative_count")):
        df = base.filter(F.col(rate).isNotNull())
        parts.append(top_k(df, ["target"], [F.col(rate).desc(), F.col(count).desc(), F.col("subgroup"),
                                            F.col("level")], 3).select("target", "subgroup"))
    axes = parts[0].unionByName(parts[1]).distinct()
    return axes.groupBy("subgroup").agg(F.count(F.lit(1)).alias("_n")).filter(
        F.col("_n") == len(spec.SUBMISSION_COLUMNS)).select("subgroup").orderBy("subgroup")


def subgroup_rates_top(summary: DataFrame) -> DataFrame:
    worst = F.greatest(F.col("hard_fn_rate"), F.col("hard_fp_rate"))
    df = summary.filter(F.col("row_count") >= 20).withColumn("worst_rate", worst).filter(F.col("worst_rate").isNotNull())
    ranked = top_k(df, ["target"], [F.col("worst_rate").desc(), F.col("row_count").desc(), F.col("subgroup"),
                                    F.col("level")], 12)
    return ranked.select("target", "position", "subgroup", "level", "hard_fn_rate", "hard_fp_rate", "worst_rate")


def case_table(buckets: DataFrame, deciles: DataFrame, band_frame: DataFrame, context: DataFrame,
               bucket: str, ascending: bool) -> DataFrame:
    """Thirty lowest (false negatives) or highest (false positives) scored cases per target."""
    rows = buckets.filter(F.col("error_bucket") == bucket)
    order = [F.col("score").asc() if ascending else F.col("score").desc(), F.col(spec.ID_COLUMN)]
    top = materialize(top_k(rows, ["target"], order, spec.CASE_TABLE_SIZE))
    cases = F.broadcast(top.select(spec.ID_COLUMN).distinct())
    of_cases = lambda table: table.join(cases, spec.ID_COLUMN, "left_semi")
    pct = of_cases(deciles).select("target", spec.ID_COLUMN, "score_rank_pct")
    ctx = of_cases(context).select(spec.ID_COLUMN, "gender", "T2DM", "BMI_last_non_null", "alt_last_non_null",
                         "ast_last_non_null", "plt_last_non_null", "fibs_stiffness_med_BM_1_visit_mean")
    j = top.join(pct, ["target", spec.ID_COLUMN], "left").join(of_cases(band_frame), spec.ID_COLUMN, "left") \
        .join(ctx, spec.ID_COLUMN, "left")
    return j.select(
        "target", spec.ID_COLUMN, "label", "score", "score_rank_pct", F.col("event_age"),
        "age_band", "bmi_band", "visit_coverage_band", "gender", "T2DM", "BMI_last_non_null",
        "alt_last_non_null", "ast_last_non_null", "plt_last_non_null", "fibs_stiffness_med_BM_1_visit_mean",
    ).orderBy("target", *order)


def ea_summary(rows: DataFrame, deciles_summary: DataFrame, buckets: DataFrame) -> DataFrame:
    """Per target: rows, events, mean score, Youden threshold, top and bottom decile event rates."""
    base = rows.groupBy("target").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("label") == 1).alias("positive_count"),
        F.avg("score").alias("mean_score"),
    )
    thr = buckets.groupBy("target").agg(F.first("youden_threshold").alias("youden_threshold"))
    dec = deciles_summary.groupBy("target").agg(
        F.max(F.when(F.col("score_decile") == 10, F.col("event_rate"))).alias("top_decile_event_rate"),
        F.max(F.when(F.col("score_decile") == 1, F.col("event_rate"))).alias("bottom_decile_event_rate"),
    )
    return base.join(thr, "target", "left").join(dec, "target", "left").select(
        "target", "row_count", "positive_count", "mean_score", "youden_threshold",
        "top_decile_event_rate", "bottom_decile_event_rate")


def score_histogram(rows: DataFrame, bins: int = 30) -> DataFrame:
    """Thirty equal-width bins over each target's score range, densities per class, empty bins kept."""
    rng = rows.groupBy("target").agg(F.min("score").alias("lo"), F.max("score").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / bins
    j = rows.join(rng, "target")
    b = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(
        F.least(F.floor((F.col("score") - F.col("lo")) / width) + 1, F.lit(bins))).cast("int")
    counts = j.groupBy("target", "label", b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    class_n = rows.groupBy("target", "label").agg(F.count(F.lit(1)).alias("_n"))
    grid = class_n.join(rng, "target").select("*", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin")) \
        .filter((F.col("hi") != F.col("lo")) | (F.col("bin") == 1))
    full = grid.join(counts, ["target", "label", "bin"], "left")
    w = (F.col("hi") - F.col("lo")) / bins
    low = F.when(F.col("hi") == F.col("lo"), F.col("lo")).otherwise(F.col("lo") + (F.col("bin") - 1) * w)
    high = F.when(F.col("hi") == F.col("lo"), F.col("hi")).otherwise(
        F.when(F.col("bin") == bins, F.col("hi")).otherwise(F.col("lo") + F.col("bin") * w))
    cnt = F.coalesce(F.col("count"), F.lit(0)).cast("long")
    dens = F.when(F.col("hi") == F.col("lo"), cnt / F.col("_n")).otherwise(cnt / (F.col("_n") * w))
    return full.select("target", "label", "bin", low.alias("bin_low"), high.alias("bin_high"),
                       cnt.alias("count"), dens.alias("density"))


def union_all(frames):
    return reduce(lambda a, b: a.unionByName(b), frames)
