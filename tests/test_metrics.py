"""Ranking metrics against brute-force pair counts on small made-up score tables."""

from __future__ import annotations

import itertools
import math
import random

import pytest

from panelrisk.operators import metrics as me
from panelrisk.operators.ranks import average_rank, exact_percentiles


def _rows(seed: int, n: int, ties: bool):
    rng = random.Random(seed)
    out = []
    for i in range(n):
        score = round(rng.random(), 1) if ties else rng.random()
        label = 1 if rng.random() < 0.3 else 0
        t = float(rng.choice([50, 55, 60, 60, 65, 70]))
        out.append(("g", f"p{i:03d}", label, t, score))
    return out


def _brute_cindex(rows):
    comp = conc = tied = 0
    for (_, _, ei, ti, si), (_, _, ej, tj, sj) in itertools.permutations(rows, 2):
        if ei == 1 and (ti < tj or (ti == tj and ej == 0)):
            comp += 1
            if abs(si - sj) <= 1e-8:
                tied += 1
            elif si > sj:
                conc += 1
    return comp, conc, tied, (conc + tied / 2) / comp if comp else 0.5


def _brute_auc(rows):
    pos = [r[4] for r in rows if r[2] == 1]
    neg = [r[4] for r in rows if r[2] == 0]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p in pos for q in neg)
    return wins / (len(pos) * len(neg))


def _brute_ap(rows):
    npos = sum(r[2] for r in rows)
    if npos == 0:
        return None
    ap = 0.0
    for t in sorted({r[4] for r in rows}, reverse=True):
        above = [r for r in rows if r[4] >= t]
        ap += sum(r[2] for r in rows if r[4] == t) / npos * sum(r[2] for r in above) / len(above)
    return ap


SCHEMA = "g string, patient_id_anon string, label int, event_time double, score double"


@pytest.mark.parametrize("seed,n,ties", [(1, 40, True), (2, 60, False), (3, 7, True), (4, 1, False)])
def test_metrics_match_brute_force(spark, seed, n, ties):
    rows = _rows(seed, n, ties)
    df = spark.createDataFrame(rows, SCHEMA)
    comp, conc, tied, ci = _brute_cindex(rows)
    got = me.concordance(df, ["g"]).collect()[0]
    assert (got["comparable"], got["concordant"], got["tied"]) == (comp, conc, tied)
    assert math.isclose(got["cindex"], ci)
    auc = me.roc_auc(df, ["g"]).collect()[0]["roc_auc"]
    want = _brute_auc(rows)
    assert (auc is None and want is None) or math.isclose(auc, want)
    ap = me.average_precision(df, ["g"]).collect()[0]["average_precision"]
    want = _brute_ap(rows)
    assert (ap is None and want is None) or math.isclose(ap, want)


@pytest.mark.parametrize("block", [5, 40])
def test_concordance_in_blocks_matches_one_sweep(spark, monkeypatch, block):
    """Also with one score and one time that most rows share."""
    rng = random.Random(7)
    rows = _rows(5, 120, False) + _rows(6, 80, True)
    rows += [("hot score", f"s{i}", rng.randint(0, 1), rng.random(), 0.5 if i % 4 else rng.random()) for i in range(200)]
    rows += [("hot time", f"t{i}", rng.randint(0, 1), 60.0 if i % 4 else rng.random() * 100, rng.random()) for i in range(200)]
    rows += [("near ties", f"n{i}", rng.randint(0, 1), float(rng.randint(1, 30)), 0.5 + rng.randint(0, 9) * 4e-9) for i in range(100)]
    df = spark.createDataFrame(rows, SCHEMA)
    counts = ("n_patients", "n_events", "comparable", "concordant", "tied", "cindex")
    whole = {r["g"]: [r[c] for c in counts] for r in me.concordance(df, ["g"]).collect()}
    for g, got in whole.items():
        assert tuple(got[2:5]) == _brute_cindex([r for r in rows if r[0] == g])[:3]
    monkeypatch.setattr(me, "CELLS_PER_TASK", block)
    assert {r["g"]: [r[c] for c in counts] for r in me.concordance(df, ["g"]).collect()} == whole


def test_concordance_in_blocks_ranks_no_rows(spark, monkeypatch):
    """Ranks over all rows cost several shuffles; blocks only need cut points."""
    df = spark.createDataFrame(_rows(5, 200, False), SCHEMA)
    whole = me.concordance(df, ["g"]).collect()
    monkeypatch.setattr(me, "CELLS_PER_TASK", 50)
    monkeypatch.setattr(me, "prefix_sums", None)
    assert me.concordance(df, ["g"]).collect() == whole


def test_average_rank_ties_share_mean_rank(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("a", 2.0), ("a", 5.0), ("b", 3.0)], "k string, v double")
    got = {(r["k"], r["v"]): r["avg_rank"] for r in average_rank(df, ["k"], "v", buckets=2).collect()}
    assert got == {("a", 1.0): 1.0, ("a", 2.0): 2.5, ("a", 5.0): 4.0, ("b", 3.0): 1.0}


def test_exact_percentiles_match_spark_percentile(spark):
    from pyspark.sql import functions as F

    rng = random.Random(9)
    rows = [(g, rng.choice([None, round(rng.random(), 1), rng.random()])) for g in range(4) for _ in range([1, 3, 50, 400][g])]
    df = spark.createDataFrame(rows, "g int, v double")
    probs = [0.0, 0.2, 0.5, 0.75, 0.99, 1.0]
    want = {r["g"]: r["p"] for r in df.groupBy("g").agg(F.percentile("v", F.array(*[F.lit(p) for p in probs])).alias("p")).collect()}
    got = {r["g"]: r["percentiles"] for r in exact_percentiles(df, ["g"], "v", probs, buckets=3).collect()}
    assert set(got) == {g for g, p in want.items() if p is not None}
    for g, qs in got.items():
        assert all(math.isclose(a, b, rel_tol=1e-12) for a, b in zip(qs, want[g]))


def test_pooled_fold_rows_equal_the_whole_run_metrics(spark, sf_dir):
    from panelrisk.plans import jobs

    folds = jobs.fold_scores(spark, sf_dir)
    pooled = {(r["run_id"], r["target"]): r for r in folds.filter("fold IS NULL").collect()}
    assert folds.filter("fold IS NULL").count() == len(pooled)
    ci = {(r["run_id"], r["target"]): r["cindex"] for r in jobs.cindex(spark, sf_dir).collect()}
    auc = {(r["run_id"], r["target"]): r["roc_auc"] for r in jobs.roc_auc(spark, sf_dir).collect()}
    assert set(pooled) == set(ci)
    for k, r in pooled.items():
        assert math.isclose(r["cindex"], ci[k])
        assert (r["roc_auc"] is None and auc[k] is None) or math.isclose(r["roc_auc"], auc[k])


def test_binned_roc_auc_within_bound_of_exact(spark, sf_dir):
    from panelrisk.plans import jobs

    exact = {(r["run_id"], r["target"]): r for r in jobs.roc_auc(spark, sf_dir).collect()}
    binned = {(r["run_id"], r["target"]): r for r in jobs.roc_auc_binned(spark, sf_dir).collect()}
    assert set(exact) == set(binned)
    for k, e in exact.items():
        b = binned[k]
        assert (b["n_positive"], b["n_negative"]) == (e["n_positive"], e["n_negative"])
        if e["roc_auc"] is None:
            assert b["roc_auc"] is None
        else:
            assert abs(b["roc_auc"] - e["roc_auc"]) <= 0.002


def test_binned_roc_auc_of_crowded_scores(spark):
    rng = random.Random(4)
    rows = [("low", f"a{i}", int(rng.random() < 0.2), 1.0, rng.random() * 1e-6) for i in range(3000)]
    rows += [("hot", f"b{i}", int(i % 50 == 0), 1.0, 0.4 if i % 50 == 0 else rng.choice([0.41, rng.random()])) for i in range(3000)]
    df = spark.createDataFrame(rows, SCHEMA)
    exact = {r["g"]: r["roc_auc"] for r in me.roc_auc(df, ["g"]).collect()}
    assert all(abs(r["roc_auc"] - exact[r["g"]]) <= 0.002 for r in me.roc_auc_binned(df, ["g"]).collect())


def test_approximate_cut_points_within_rank_bound(spark, sf_dir):
    from panelrisk.operators import transforms as tr
    from panelrisk.plans import jobs

    levels = jobs._levels(spark, sf_dir, ("alt", "ast", "ggt", "BMI"))
    cuts = tr.fit_cut_points(levels, ("alt", "ast", "ggt", "BMI"), (0.01, 0.2, 0.5, 0.8, 0.99), exact=False)
    for b, used in cuts.items():
        values = sorted(r[0] for r in levels.select(f"{b}_visit_mean").collect() if r[0] is not None)
        n = len(values)
        for p, c in zip((0.01, 0.2, 0.5, 0.8, 0.99), used):
            # rank range the used cut point occupies in the sorted levels
            lo = sum(1 for v in values if v < c)
            hi = sum(1 for v in values if v <= c) - 1
            target = (n - 1) * p
            assert lo - 0.001 * n - 1 <= target <= hi + 0.001 * n + 1, (b, p, c, lo, hi, target)
