"""Ranking metrics of risk scores: censored concordance, ROC AUC, average precision, Youden.

All metrics are exact and grouped (by run, target, fold, ...).  None of them
compares all pairs: rows are first collapsed to distinct (time, score) or
score cells with counts (partial aggregation), and pair counts come from
prefix sums over those cells (``ranks.prefix_sums``, bucketed so that no
window runs in a single task).

Concordance needs a two-dimensional count (later time AND lower score).  A
group of ordinary size is counted by one numpy sweep over its cells.  A larger
one is cut into blocks of time and blocks of score, a grid: whole blocks are
counted on the grid, and only what shares a block of time or of score is
compared row by row, so every row takes part in two sweeps and is shuffled once
for each, at any size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelrisk import spec
from panelrisk.functions.sweeps import block_counts, grid_counts, pair_counts
from panelrisk.operators.ranks import prefix_sums
from panelrisk.sources.tables import materialize

EPS = spec.SCORE_TIE_TOLERANCE
# Distinct (time, score) cells of a group that one task counts; larger groups are cut into blocks.
CELLS_PER_TASK = 200_000


# ---------------------------------------------------------------- AUC / AP

def _score_cells(df: DataFrame, keys, score="score", label="label") -> DataFrame:
    return df.groupBy(*keys, score).agg(
        F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).cast("long").alias("pos"),
        F.sum(F.when(F.col(label) == 1, 0).otherwise(1)).cast("long").alias("neg"),
    )


def roc_auc(df: DataFrame, keys, score="score", label="label") -> DataFrame:
    """Mann-Whitney ROC area per group, ties counted one half; null for one class."""
    return roc_auc_of_counts(_score_cells(df, list(keys), score, label), keys, score)


def roc_auc_of_counts(cells: DataFrame, keys, score="score") -> DataFrame:
    """ROC area from the numbers of positive (``pos``) and negative (``neg``) rows at each score."""
    keys = list(keys)
    pre = prefix_sums(cells, keys, score, ["pos", "neg"])
    out = pre.groupBy(*keys).agg(
        F.sum("pos").alias("n_positive"),
        F.sum("neg").alias("n_negative"),
        F.sum(F.col("pos") * (F.col("below_neg") + F.col("neg") * 0.5)).alias("_u"),
    )
    auc = F.when((F.col("n_positive") > 0) & (F.col("n_negative") > 0),
                 F.col("_u") / (F.col("n_positive") * F.col("n_negative")))
    return out.select(*keys, "n_positive", "n_negative", auc.alias("roc_auc"))


def roc_auc_binned(df: DataFrame, keys, score="score", label="label", bins: int = 512) -> DataFrame:
    """Approximate ROC area from score histograms (for very large score tables).

    Bins are cut at quantiles of the negatives' scores, and each cut is a bin of its own, so a score that many rows
    share is counted exactly.  Pairs inside one bin count one half; as no other bin holds more than about 1 / ``bins``
    of the negatives, the error is below half of that, wherever the scores crowd.
    """
    keys = list(keys)
    positive = F.coalesce(F.col(label) == 1, F.lit(False))
    quantiles = F.percentile_approx(F.when(~positive, F.col(score)), [k / bins for k in range(1, bins)], 10 * bins)
    cuts = df.groupBy(*keys).agg(F.array_distinct(F.coalesce(quantiles, F.array().cast("array<double>"))).alias("_cuts"))
    place = 2 * F.size(F.filter("_cuts", lambda cut: cut < F.col(score))) + F.array_contains("_cuts", F.col(score).cast("double")).cast("int")
    return roc_auc(df.join(cuts, keys).select(*keys, place.alias("_bin"), positive.cast("int").alias("_positive")), keys, "_bin", "_positive")


def _descending_counts(cells, keys, score):
    """Per distinct score: positives/negatives at the score and at or above it."""
    pre = prefix_sums(cells, keys, score, ["pos", "neg"], descending=True)
    return pre.withColumn("tp", F.col("below_pos") + F.col("pos")).withColumn("fp", F.col("below_neg") + F.col("neg"))


def average_precision(df: DataFrame, keys, score="score", label="label") -> DataFrame:
    """Sum over distinct thresholds (high to low) of recall gain times precision; null without positives."""
    return average_precision_of_counts(_score_cells(df, list(keys), score, label), keys, score)


def average_precision_of_counts(cells: DataFrame, keys, score="score") -> DataFrame:
    """Average precision from the numbers of positive (``pos``) and negative (``neg``) rows at each score."""
    keys = list(keys)
    cnt = _descending_counts(cells, keys, score)
    out = cnt.groupBy(*keys).agg(
        F.sum("pos").alias("n_positive"),
        F.sum(F.col("pos") * (F.col("tp") / (F.col("tp") + F.col("fp")))).alias("_s"),
    )
    ap = F.when(F.col("n_positive") > 0, F.col("_s") / F.col("n_positive"))
    return out.select(*keys, "n_positive", ap.alias("average_precision"))


def youden_threshold(df: DataFrame, keys, score="score", label="label") -> DataFrame:
    """Threshold maximising TPR - FPR over distinct scores and +infinity; ties to the highest threshold."""
    keys = list(keys)
    cnt = _descending_counts(_score_cells(df, keys, score, label), keys, score)
    tot = cnt.groupBy(*keys).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    j = cnt.join(tot, keys)
    # integer numerator of TPR - FPR keeps ties exact
    j = j.withColumn("_num", F.col("tp") * F.col("N") - F.col("fp") * F.col("P"))
    best = j.groupBy(*keys, "P", "N").agg(F.max(F.struct("_num", score)).alias("_b"))
    num = F.col("_b._num")
    use_inf = num <= 0
    thr = F.when(use_inf, F.lit(float("inf"))).otherwise(F.col(f"_b.{score}"))
    bj = best.join(j.select(*keys, score, "tp", "fp"),
                   [*(best[k] == j[k] for k in keys), best["_b"][score] == j[score]], "left")
    tp = F.when(use_inf, 0).otherwise(F.col("tp"))
    fp = F.when(use_inf, 0).otherwise(F.col("fp"))
    res = bj.select(
        *[best[k] for k in keys], "P", "N", thr.alias("threshold"),
        (tp / F.col("P")).alias("tpr"), (fp / F.col("N")).alias("fpr"),
    )
    valid = (F.col("P") > 0) & (F.col("N") > 0)
    return res.select(
        *keys,
        F.when(valid, F.col("threshold")).alias("threshold"),
        F.when(valid, F.col("tpr")).alias("tpr"),
        F.when(valid, F.col("fpr")).alias("fpr"),
        F.when(valid, F.col("tpr") - F.col("fpr")).alias("youden_j"),
    )


# ---------------------------------------------------------------- concordance

def concordance(df: DataFrame, keys, time="event_time", score="score", label="label") -> DataFrame:
    """Exact censored concordance index per group.

    Pair (i, j) is comparable when i is an event and t_i < t_j, or t_i = t_j
    and j is censored.  It is concordant when s_i > s_j and tied when
    |s_i - s_j| <= 1e-8.  cindex = (concordant + tied / 2) / comparable, 0.5
    without comparable pairs.  Output: keys, n_patients, n_events,
    comparable, concordant, tied, cindex.
    """
    keys = list(keys)
    rows = df.select(*keys, F.col(time).alias("t"), F.col(score).alias("s"), F.col(label).cast("long").alias("e"))
    cells = materialize(rows.groupBy(*keys, "t", "s").agg(F.count(F.lit(1)).alias("n"), F.sum("e").alias("e")))
    totals = cells.groupBy(*keys).agg(F.sum("n").alias("n_patients"), F.sum("e").alias("n_events"), F.count(F.lit(1)).alias("_cells"))
    counts = ["comparable", "concordant", "tied"]
    schema = ", ".join([*(f"`{k}` {cells.schema[k].dataType.simpleString()}" for k in keys), *(f"{c} long" for c in counts)])
    largest = totals.agg(F.max("_cells")).first()[0] or 0
    if largest <= CELLS_PER_TASK:
        pairs = cells.groupBy(*keys).applyInPandas(lambda table: pair_counts(keys, table), schema)
    else:
        parts = _pairs_by_blocks(cells, totals.where(F.col("_cells") > CELLS_PER_TASK), keys, -(-largest // max(CELLS_PER_TASK, int(largest ** (2 / 3)))), schema)
        pairs = parts.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in counts])
    cindex = F.when(F.col("comparable") > 0, (F.col("concordant") + F.col("tied") / 2.0) / F.col("comparable")).otherwise(F.lit(0.5))
    return totals.drop("_cells").join(pairs, keys).withColumn("cindex", cindex)


def _block(value, cuts: str):
    """The number of the block of ``value`` between ascending cuts; odd for a cut itself, which is a block of its own."""
    return 2 * F.size(F.filter(cuts, lambda cut: cut < value)) + F.coalesce(F.array_contains(cuts, value), F.lit(False)).cast("int")


def _pairs_by_blocks(cells: DataFrame, large: DataFrame, keys, blocks: int, schema: str) -> DataFrame:
    """Partial counts of pairs per group, where the ``large`` groups are cut into ``blocks`` of time and of score.

    Blocks are cut at approximate quantiles.  A time or score with a block's share of the rows is a cut, so it has a block
    of its own, in which nothing has to be compared.  Pairs within a block of time are counted there; of the other pairs
    the later one is known by its block, so their scores are compared on the grid or within a block of scores.
    """
    quantiles = [i / blocks for i in range(1, blocks)]
    cuts = lambda c: F.array_sort(F.array_distinct(F.percentile_approx(F.col(c).cast("double"), quantiles, 10 * blocks)))
    # a row per large group, each of which fills several tasks
    cut = cells.join(F.broadcast(large.select(*keys)), keys).groupBy(*keys).agg(cuts("t").alias("times"), cuts("s").alias("scores"))
    cut = F.broadcast(materialize(cut))
    timed = cells.join(cut, keys, "left").withColumn("block", F.when(F.col("times").isNull(), 0).otherwise(_block(F.col("t").cast("double"), "times")))
    same_time = timed.where("block % 2 = 0").groupBy(*keys, "block").applyInPandas(lambda table: pair_counts(keys, table), schema)

    # an event's later points have a higher ``late``: of one time, censored rows are later than events
    one_time, alone = F.col("block") % 2 == 1, F.lit(0).cast("long")
    points = timed.where("times IS NOT NULL").select(*keys, F.col("s").cast("double").alias("s"), "scores", F.inline(F.when(one_time, F.array(
        F.struct((2 * F.col("block")).alias("late"), F.col("e").alias("w"), F.col("e").alias("e")),
        F.struct((2 * F.col("block") + 1).alias("late"), (F.col("n") - F.col("e")).alias("w"), alone.alias("e")))).otherwise(F.array(
            F.struct((2 * F.col("block")).alias("late"), F.col("n").alias("w"), F.col("e").alias("e")))))).where("w > 0")
    points = points.select(*keys, "late", "s", "w", "e", _block(F.col("s"), "scores").alias("own"), _block(F.col("s") - EPS, "scores").alias("low"), _block(F.col("s") + EPS, "scores").alias("high"))
    total = [F.sum("w").alias("w"), F.sum("e").alias("e")]
    grid = points.groupBy(*keys, "late", "own", "low", "high").agg(*total)
    on_grid = grid.groupBy(*keys).applyInPandas(lambda table: grid_counts(keys, table), schema)

    # many rows may share a score that is a cut, but few of them differ in their block of time
    shared = points.where("own % 2 = 1").groupBy(*keys, "late", "s", "own", "low", "high").agg(*total).select(points.columns)
    asked = F.when(F.col("e") > 0, F.array_distinct(F.array("own", "low", "high"))).otherwise(F.array("own"))
    compared = points.where("own % 2 = 0").unionByName(shared).withColumn("block", F.explode(F.filter(asked, lambda b: b % 2 == 0)))
    here = lambda column, weight: F.when(F.col(column) == F.col("block"), F.col(weight)).otherwise(0).alias(f"{column}_{weight}")
    compared = compared.select(*keys, "block", "late", "s", here("own", "w"), here("low", "e"), here("high", "e"))
    same_score = compared.groupBy(*keys, "block").applyInPandas(lambda table: block_counts(keys, table), schema)
    return same_time.unionByName(on_grid).unionByName(same_score)


# Fold value under which the pooled rows are computed: group keys must not
# be null, because the metrics join their partial counts on the keys.
POOLED_FOLD = -1


def fold_metrics(scored: DataFrame, keys) -> DataFrame:
    """Per ``keys`` and fold, plus one pooled row per ``keys`` (fold null) over all folds.

    ``scored``: (keys..., fold, label, event_time, score).  Pooled rows are
    computed on all rows together, not averaged over folds.
    """
    keys = list(keys)
    both = scored.unionByName(scored.withColumn("fold", F.lit(POOLED_FOLD).cast("int")))
    k = [*keys, "fold"]
    ci = concordance(both, k).select(*k, "cindex")
    cells = materialize(_score_cells(both, k))
    auc = roc_auc_of_counts(cells, k).select(*k, "roc_auc", "n_positive", "n_negative")
    ap = average_precision_of_counts(cells, k).select(*k, "average_precision")
    j = ci.join(auc, k, "full").join(ap, k, "full")
    fold = F.when(F.col("fold") != POOLED_FOLD, F.col("fold")).cast("int")
    return j.select(*keys, fold.alias("fold"), "cindex", "roc_auc", "average_precision",
                    (F.col("n_positive") + F.col("n_negative")).alias("row_count"),
                    F.col("n_positive").alias("positive_count"))
