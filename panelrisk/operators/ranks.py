"""Global ranks and prefix counts without a single-task window.

A window with ``orderBy`` but no ``partitionBy`` runs in one task.  Instead,
values are first collapsed to distinct (group, value) cells with their
counts (partial aggregation absorbs hot values), cut into value buckets by
approximate quantile split points, and ranked inside each (group, bucket)
window; a tiny table of bucket totals gives each bucket its offset.  The
result is exact: buckets are value ranges, so every row of an earlier bucket
is smaller than every row of a later one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelrisk.sources.tables import materialize

# Distinct values one window task may hold; larger groups are cut into
# value buckets of about this size.
ROWS_PER_BUCKET = 200_000
MAX_BUCKETS = 4096
SPLIT_ACCURACY = 10000


def bucket_count(df: DataFrame, keys, rows_per_bucket: int = ROWS_PER_BUCKET) -> int:
    """Buckets needed so that no (group, bucket) window exceeds ``rows_per_bucket`` rows."""
    largest = df.groupBy(*keys).count().agg(F.max("count")).collect()[0][0] or 0
    return int(min(MAX_BUCKETS, max(1, -(-largest // rows_per_bucket))))


def value_buckets(cells: DataFrame, keys, value: str, buckets: int) -> DataFrame:
    """``cells`` with ``_bucket``, the number of the value range a row falls into within its group."""
    if buckets <= 1:
        return cells.withColumn("_bucket", F.lit(0))
    probs = F.array(*[F.lit(i / buckets) for i in range(1, buckets)])
    splits = cells.groupBy(*keys).agg(
        F.percentile_approx(value, probs, SPLIT_ACCURACY).alias("_splits")
    )
    if not keys:
        # one group: the split points are a bounded list of numbers
        points = splits.collect()[0]["_splits"] or []
        return cells.withColumn("_bucket", F.size(F.filter(
            F.array(*[F.lit(p) for p in points]).cast("array<double>"), lambda s: s < F.col(value))))
    joined = cells.join(splits, list(keys), "left")
    bucket = F.size(F.filter(F.col("_splits"), lambda s: s < F.col(value)))
    return joined.withColumn("_bucket", bucket).drop("_splits")


def prefix_sums(cells: DataFrame, keys, value: str, weights, buckets: int | None = None,
                descending: bool = False) -> DataFrame:
    """For each distinct (keys, value): sums of ``weights`` over strictly smaller values.

    ``cells`` may hold repeated values; they are aggregated first.  Output
    columns: keys, value, each weight ``w`` as its total at the value, and
    ``below_w`` = total over values ordered before it (ascending, or
    descending when ``descending``).
    """
    keys = list(keys)
    agg = cells.groupBy(*keys, value).agg(*[F.sum(w).alias(w) for w in weights])
    order_value = "_ord"
    agg = agg.withColumn(order_value, -F.col(value) if descending else F.col(value))
    if buckets is None:
        buckets = bucket_count(agg, keys)
    if buckets <= 1:
        w = Window.partitionBy(*keys).orderBy(order_value).rowsBetween(Window.unboundedPreceding, -1)
        return agg.select(*keys, value, *weights,
                          *[F.coalesce(F.sum(x).over(w), F.lit(0)).alias(f"below_{x}") for x in weights])
    b = value_buckets(agg, keys, order_value, buckets)
    totals = b.groupBy(*keys, "_bucket").agg(*[F.sum(w).alias(f"_t_{w}") for w in weights])
    offs_w = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys, "_bucket",
        *[F.coalesce(F.sum(f"_t_{w}").over(offs_w), F.lit(0)).alias(f"_o_{w}") for w in weights],
    )
    inner_w = Window.partitionBy(*keys, "_bucket").orderBy(order_value).rowsBetween(Window.unboundedPreceding, -1)
    local = b.select(
        *keys, value, "_bucket", *weights,
        *[F.coalesce(F.sum(w).over(inner_w), F.lit(0)).alias(f"_l_{w}") for w in weights],
    )
    out = local.join(offsets, keys + ["_bucket"], "left")
    return out.select(
        *keys, value, *weights,
        *[(F.col(f"_o_{w}") + F.col(f"_l_{w}")).alias(f"below_{w}") for w in weights],
    )


def average_rank(df: DataFrame, keys, value: str, buckets: int | None = None) -> DataFrame:
    """Average rank (1 = smallest, ties share the mean rank) of each distinct value per group.

    Output: keys, value, ``cnt`` (rows with the value), ``n`` (rows in the
    group) and ``avg_rank``.  Null values must be filtered out by the caller.
    """
    keys = list(keys)
    cells = df.select(*keys, value, F.lit(1).cast("long").alias("cnt"))
    pre = prefix_sums(cells, keys, value, ["cnt"], buckets)
    ranked = pre.select(*keys, value, "cnt", (F.col("below_cnt") + (F.col("cnt") + 1) / 2.0).alias("avg_rank"))
    sizes = group_sizes(df, keys)
    if not keys:
        return ranked.withColumn("n", F.lit(sizes.collect()[0]["n"]))
    return ranked.join(sizes, keys, "left")


def group_sizes(df: DataFrame, keys) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def row_positions(df: DataFrame, keys, value: str, tiebreak: str, buckets: int | None = None) -> DataFrame:
    """1-based position of each row in (value, tiebreak) order within its group.

    Large groups are cut into ranges of (value, tiebreak) and numbered inside
    each (group, range) window; offsets come from a small table of range
    counts.  Rows that share one value spread over as many ranges as they need.
    """
    keys = list(keys)
    if buckets is None:
        buckets = bucket_count(df, keys)
    if buckets <= 1:
        w = Window.partitionBy(*keys).orderBy(value, tiebreak)
        return df.withColumn("position", F.row_number().over(w).cast("long"))
    ranges = max(buckets, -(-df.count() // ROWS_PER_BUCKET))
    # the ranges are cut by a sample: kept once, so that both reads below see the same ones
    b = materialize(df.repartitionByRange(ranges, *keys, value, tiebreak).withColumn("_bucket", F.spark_partition_id()))
    totals = b.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_t"))
    offs_w = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, "_bucket", F.coalesce(F.sum("_t").over(offs_w), F.lit(0)).alias("_o"))
    inner = Window.partitionBy(*keys, "_bucket").orderBy(value, tiebreak)
    numbered = b.withColumn("_l", F.row_number().over(inner))
    out = numbered.join(offsets, keys + ["_bucket"], "left")
    return out.withColumn("position", F.col("_o") + F.col("_l")).drop("_bucket", "_o", "_l")


def exact_percentiles(df: DataFrame, keys, value: str, probs, buckets: int | None = None) -> DataFrame:
    """Exact percentiles per group without holding a group's values in one task.

    Same definition as Spark's ``percentile``: non-null values sorted, the
    value at 0-based position (n - 1) p, interpolated linearly between the
    two neighbouring positions.  Values collapse to distinct (group, value)
    cells with counts, prefix counts come from :func:`prefix_sums`, and each
    cell emits only the probabilities whose neighbouring positions fall on
    it.  Output: keys and ``percentiles`` (array aligned with ``probs``);
    groups without values are absent.
    """
    keys = list(keys)
    group = keys or ["_all"]
    vals = df.filter(F.col(value).isNotNull()).select(
        *([F.col(k) for k in keys] or [F.lit(0).alias("_all")]), F.col(value).cast("double").alias("_v"))
    cells = vals.groupBy(*group, "_v").agg(F.count(F.lit(1)).alias("cnt"))
    pre = prefix_sums(cells, group, "_v", ["cnt"], buckets)
    sizes = cells.groupBy(*group).agg(F.sum("cnt").alias("_n"))
    j = pre.join(sizes, group)
    lo_hits, hi_hits = [], []
    for i, p in enumerate(probs):
        h = (F.col("_n") - 1) * F.lit(float(p))
        lo, hi = F.floor(h), F.ceil(h)
        lo_hits.append(F.when((F.col("below_cnt") <= lo) & (lo < F.col("below_cnt") + F.col("cnt")), F.lit(i)))
        hi_hits.append(F.when((F.col("below_cnt") <= hi) & (hi < F.col("below_cnt") + F.col("cnt")), F.lit(i)))
    hits = j.select(
        *group, "_v", "_n",
        F.explode(F.array_union(
            F.transform(F.array_compact(F.array(*lo_hits)), lambda i: F.struct(i.alias("i"), F.lit(True).alias("lo"))),
            F.transform(F.array_compact(F.array(*hi_hits)), lambda i: F.struct(i.alias("i"), F.lit(False).alias("lo"))),
        )).alias("_h"))
    per = hits.groupBy(*group, "_n", F.col("_h.i").alias("i")).agg(
        F.max(F.when(F.col("_h.lo"), F.col("_v"))).alias("vlo"),
        F.max(F.when(~F.col("_h.lo"), F.col("_v"))).alias("vhi"))
    prob = F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("i") + 1)
    h = (F.col("_n") - 1) * prob
    frac = h - F.floor(h)
    interp = (F.ceil(h) - h) * F.col("vlo") + (h - F.floor(h)) * F.col("vhi")
    per = per.withColumn("q", F.when(frac == 0, F.col("vlo")).otherwise(interp))
    out = per.groupBy(*group).agg(
        F.array(*[F.max(F.when(F.col("i") == i, F.col("q"))) for i in range(len(probs))]).alias("percentiles"))
    return out.drop("_all") if not keys else out
