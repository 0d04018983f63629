"""Learned value transforms: winsorising, quantile bins, group z-scores, ranks, robust scaling.

Each transform has a fit step that learns a handful of scalars per measure
in ONE aggregation job over all measures (partial aggregation on every
partition, a tiny final merge), and a transform step that is a narrow
projection with those scalars as literals.  The fitted model is a plain
dictionary, so it can be stored and applied to the scoring table.
"""

from __future__ import annotations

import math
from collections import OrderedDict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelrisk import spec
from panelrisk.functions.values import dlit, q, select_sql, sql_on
from panelrisk.operators.ranks import average_rank, exact_percentiles, prefix_sums

# Rank accuracy of the approximate percentile sketches: a cut point lies
# within n / APPROX_ACCURACY ranks of the exact one.
APPROX_ACCURACY = 10000
# Levels closer than this are one value when ranks are looked up; means of equal visits can differ by rounding.
SAME_VALUE = 1e-9


def source(name: str) -> str:
    """A measure's visit-mean level, or any other named numeric column."""
    return q(f"{name}_visit_mean") if name in spec.VISIT_BASES else q(name)


def source_name(name: str) -> str:
    return f"{name}_visit_mean" if name in spec.VISIT_BASES else name


def fit_cut_points(levels: DataFrame, names, probs, exact: bool = True, min_values: int = 1) -> dict:
    """Learn percentiles of each level in one aggregation job.

    Returns ``{name: [cut, ...]}`` for levels with at least ``min_values``
    non-null values; exact percentiles interpolate linearly at (n - 1) p.
    """
    if exact:
        # exact cut points from bucketed prefix counts over (measure, value) cells,
        # so no task holds all values of a measure
        cells = ", ".join(f"named_struct('m', '{b}', 'v', CAST({source(b)} AS DOUBLE))" for b in names)
        long = sql_on(levels, f"SELECT inline(array({cells})) FROM {{t}}")
        cuts = exact_percentiles(long, ["m"], "v", list(probs))
        counts = long.groupBy("m").agg(F.count("v").alias("n"))
        rows = {r["m"]: r for r in counts.join(cuts, "m", "left").collect()}
        return {b: [float(x) for x in rows[b]["percentiles"]] for b in names
                if b in rows and rows[b]["n"] >= max(min_values, 1)}
    arr = f"array({', '.join(dlit(p) for p in probs)})"
    aggs = []
    for i, b in enumerate(names):
        fn = f"percentile_approx({source(b)}, {arr}, {APPROX_ACCURACY})"
        aggs += [f"count({source(b)}) AS n{i}", f"{fn} AS q{i}"]
    row = sql_on(levels, f"SELECT {', '.join(aggs)} FROM {{t}}").collect()[0]
    return {b: [float(x) for x in row[f"q{i}"]] for i, b in enumerate(names)
            if row[f"n{i}"] >= max(min_values, 1)}


def winsorize_fit(levels: DataFrame, bases=spec.LOG_WINSOR_BASES, exact: bool = True) -> dict:
    """1st and 99th percentile of each level; measures without any level are left out."""
    return fit_cut_points(levels, bases, (0.01, 0.99), exact)


def winsorize_transform(model: dict) -> "OrderedDict[str, str]":
    out = OrderedDict()
    for b, (lo, hi) in model.items():
        x = source(b)
        out[f"wins_{b}"] = f"CASE WHEN {x} < {dlit(lo)} THEN {dlit(lo)} WHEN {x} > {dlit(hi)} THEN {dlit(hi)} ELSE {x} END"
    return out


def quantile_bins_fit(levels: DataFrame, names=spec.QBIN_BASES, exact: bool = True) -> dict:
    """20/40/60/80th percentiles; levels with fewer than five values get no bins."""
    return fit_cut_points(levels, names, (0.2, 0.4, 0.6, 0.8), exact, spec.MIN_VALUES_FOR_CUTS)


def quantile_bins_transform(model: dict) -> "OrderedDict[str, str]":
    """Bin 1..5, right-closed (value <= cut), null level in bin 5."""
    out = OrderedDict()
    for b, cuts in model.items():
        x = source(b)
        whens = " ".join(f"WHEN {x} <= {dlit(v)} THEN {float(i)}D" for i, v in enumerate(cuts, start=1))
        out[f"{source_name(b)}_qbin5"] = f"CASE {whens} ELSE 5D END"
    return out


def robust_scale_fit(levels: DataFrame, names=spec.ROBUST_BASES) -> dict:
    """Median and interquartile range (0 becomes 1) of levels with at least five values."""
    cuts = fit_cut_points(levels, names, (0.25, 0.5, 0.75), True, spec.MIN_VALUES_FOR_CUTS)
    out = {}
    for b, (q1, med, q3) in cuts.items():
        iqr = q3 - q1
        out[b] = (med, iqr if iqr != 0 else 1.0)
    return out


def robust_scale_transform(model: dict) -> "OrderedDict[str, str]":
    return OrderedDict(
        (f"{source_name(b)}_robust", f"({source(b)} - {dlit(med)}) / {dlit(iqr)}") for b, (med, iqr) in model.items()
    )


def group_zscore_fit(levels: DataFrame, group_col="gender", bases=spec.GROUP_Z_BASES,
                     groups=spec.GROUP_Z_CODES, min_values=spec.GROUP_MIN_VALUES) -> dict:
    """Mean and population deviation (0 becomes 1) per group code, for groups with enough values.

    One grouped aggregation over the listed codes; the result has one row per code.
    """
    aggs = []
    for i, b in enumerate(bases):
        x = source(b)
        aggs += [f"count({x}) AS n{i}", f"avg({x}) AS mu{i}", f"stddev_pop({x}) AS sd{i}"]
    codes = ", ".join(dlit(g) for g in groups)
    rows = sql_on(levels, f"SELECT {q(group_col)} AS g, {', '.join(aggs)} FROM {{t}} "
                          f"WHERE {q(group_col)} IN ({codes}) GROUP BY {q(group_col)}").collect()
    model = {}
    for r in rows:
        for i, b in enumerate(bases):
            if r[f"n{i}"] >= min_values:
                sd = r[f"sd{i}"]
                model[(b, r["g"])] = (r[f"mu{i}"], sd if sd not in (None, 0.0) and not math.isnan(sd) else 1.0)
    return model


def group_zscore_transform(model: dict, group_col="gender", bases=spec.GROUP_Z_BASES,
                           groups=spec.GROUP_Z_CODES) -> "OrderedDict[str, str]":
    out = OrderedDict()
    for b in bases:
        for g in groups:
            if (b, g) in model:
                mu, sd = model[(b, g)]
                out[f"{source_name(b)}_sex{int(g)}_zscore"] = (
                    f"CASE WHEN {q(group_col)} = {dlit(g)} THEN ({source(b)} - {dlit(mu)}) / {dlit(sd)} END")
    return out


def age_band_zscore(levels: DataFrame, bases=spec.AGE_BAND_Z_BASES, keep=(spec.ID_COLUMN,)) -> DataFrame:
    """Long z-scores of levels within ten-year bands of the mean visit age.

    Band statistics come from one grouped aggregation (one row per band and
    measure); they are joined back on the band, null band being its own
    group.  The band table has one row per distinct band, so Spark's runtime
    size check normally broadcasts it.
    """
    pieces = ", ".join(f"named_struct('measure', '{b}', 'm', {source(b)})" for b in bases)
    long = select_sql(levels, [*[q(k) for k in keep], f"CAST(floor({source('Age')} / 10) AS INT) AS band",
                               f"inline(array({pieces}))"])
    stats = long.groupBy("band", "measure").agg(
        F.coalesce(F.avg("m"), F.lit(0.0)).alias("mu"), F.stddev_samp("m").alias("sd"))
    stats = stats.withColumnRenamed("band", "s_band").withColumnRenamed("measure", "s_measure")
    joined = long.join(stats, (F.col("band").eqNullSafe(F.col("s_band"))) & (F.col("measure") == F.col("s_measure")),
                       "left")
    return select_sql(joined, [
        *[q(k) for k in keep], "measure", "band",
        "CASE WHEN band IS NOT NULL THEN (m - mu) / "
        "(CASE WHEN sd IS NULL OR sd = 0 OR isnan(sd) THEN 1D ELSE sd END) END AS zscore",
    ])


def percentile_rank(levels: DataFrame, bases=spec.PCT_RANK_BASES, key=spec.ID_COLUMN) -> DataFrame:
    """Average rank of each level among non-null levels, divided by the count of ALL rows.

    Ranks come from ``average_rank`` (bucketed prefix counts, no single-task
    window) per measure and are joined back on the value, so a repeated
    value is ranked once and no row ids are needed.
    """
    sources = [source_name(b) for b in bases]
    ranked = attach_percentile_ranks(levels, sources, lambda c: f"{c}_pct_rank")
    return ranked.select(key, *[f"{c}_pct_rank" for c in sources])


def attach_percentile_ranks(frame: DataFrame, columns, name_of) -> DataFrame:
    """Add ``name_of(c)`` = average rank of ``c`` among non-null values / count of all rows.

    Each column's distinct values are ranked with bucketed prefix counts
    (no row ids, no single-task window).  The ranks are attached to the
    narrow table of distinct value tuples of ``columns`` first, and the wide
    frame is joined back once, null-safe on those values (equal values have
    equal ranks), so the wide rows are shuffled a single time.  A rank table
    with few values (a hot value) is small and is broadcast by adaptive
    execution.
    """
    n_rows = frame.count()
    # all columns ranked in one pass over (column, value) cells
    ranks = average_rank(_cells(frame, columns).filter("value IS NOT NULL"), ["measure"], "value")
    return _attach_by_value(frame, columns, ranks.select("measure", "value", (F.col("avg_rank") / F.lit(float(n_rows))).alias("rank")), name_of)


def value_distribution(frame: DataFrame, columns) -> DataFrame:
    """How many rows have each value of each column, (measure, value, cnt); a null value counts the rows without one."""
    return _cells(frame, columns).groupBy("measure", "value").agg(F.count(F.lit(1)).alias("cnt"))


def attach_learned_ranks(frame: DataFrame, distribution: DataFrame, columns, name_of) -> DataFrame:
    """Add ``name_of(c)`` = the percentile rank that a value of ``c`` has in a stored distribution.

    ``distribution`` comes from :func:`value_distribution` of the training
    rows.  A value that occurs there gets its average rank (that of the
    nearest one within ``SAME_VALUE``), any other the number of lower rows,
    both divided by the count of all training rows.  The values to look up
    join the prefix sums over the distribution as points without weight, so
    neither side is collected and no row depends on other rows of ``frame``.
    A column without any training value is null.
    """
    from panelrisk.sources.tables import materialize

    points = _cells(frame, columns).filter("value IS NOT NULL").distinct().withColumn("cnt", F.lit(0).cast("long"))
    known = distribution.filter("value IS NOT NULL").select("measure", "value", "cnt")
    below = prefix_sums(known.unionByName(points), ["measure"], "value", ["cnt"])
    rank = F.when(F.col("cnt") > 0, F.col("below_cnt") + (F.col("cnt") + 1) / 2).otherwise(F.col("below_cnt"))
    counted = materialize(below.select("measure", "value", "cnt", rank.cast("double").alias("place")))
    # equal levels can differ by rounding: look for a training value in the same or a neighbouring cell
    cell = F.floor(F.col("value") / SAME_VALUE)
    other = counted.filter("cnt = 0").select("measure", "value", F.explode(F.array(cell - 1, cell, cell + 1)).alias("cell"))
    trained = counted.filter("cnt > 0").select("measure", cell.alias("cell"), F.col("value").alias("same"), F.col("place").alias("near"))
    gap = F.abs(F.col("value") - F.col("same"))
    near = other.join(trained, ["measure", "cell"]).filter(gap < SAME_VALUE).groupBy("measure", "value").agg(F.min_by("near", F.struct(gap, "same")).alias("near"))
    sizes = distribution.groupBy("measure").agg(F.sum("cnt").alias("n"), F.count("value").alias("known")).filter("known > 0")
    found = counted.join(near, ["measure", "value"], "left").join(F.broadcast(sizes), "measure")  # sizes: one row per column
    return _attach_by_value(frame, columns, found.select("measure", "value", (F.coalesce("near", "place") / F.col("n")).alias("rank")), name_of)


def _cells(frame: DataFrame, columns) -> DataFrame:
    return frame.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("measure"), F.col(f"`{c}`").cast("double").alias("value")) for c in columns])))


def _attach_by_value(frame: DataFrame, columns, ranks: DataFrame, name_of) -> DataFrame:
    """Join ``ranks`` (measure, value, rank) to the distinct value tuples of ``columns``, and these to the frame once."""
    from panelrisk.sources.tables import materialize

    columns = list(columns)
    ranks = materialize(ranks)
    keys = [f"_k{i}" for i in range(len(columns))]
    tuples = frame.select(*[F.col(f"`{c}`").alias(k) for c, k in zip(columns, keys)]).distinct()
    for c, k in zip(columns, keys):
        r = ranks.filter(F.col("measure") == c).select(F.col("value").alias(k), F.col("rank").alias(name_of(c)))
        tuples = tuples.join(r, k, "left")
    cond = [frame[f"`{c}`"].eqNullSafe(tuples[k]) for c, k in zip(columns, keys)]
    return frame.join(tuples, cond, "left").drop(*keys)


def save_statistics(spark, model: dict, names, path: str) -> None:
    """Store learned per-measure statistics (``{measure: (a, b)}``) as a small Parquet table.

    The table has one row per measure, so the scoring table can be
    transformed later with exactly the values learned on the training rows.
    """
    rows = [(m, *[float(v) for v in vals]) for m, vals in model.items()]
    spark.createDataFrame(rows, f"measure string, {names[0]} double, {names[1]} double") \
        .coalesce(1).write.mode("overwrite").parquet(path)


def load_statistics(spark, path: str) -> dict:
    """Read statistics stored by :func:`save_statistics` back into ``{measure: (a, b)}``."""
    df = spark.read.parquet(path)
    a, b = [c for c in df.columns if c != "measure"]
    return {r["measure"]: (r[a], r[b]) for r in df.collect()}
