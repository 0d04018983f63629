"""Levels transformed by stored statistics, exact calibration areas, positions under one hot score, missing inputs."""

from __future__ import annotations

import itertools
import os
import random

import pytest
from pyspark.sql import functions as F
from panelrisk.operators import calibration, ranks
from panelrisk.operators import transforms as tr


def test_ranks_are_looked_up_in_the_training_distribution(spark):
    train = [1.0, 2.0, 2.0, 5.0, None, 7.0]
    known = tr.value_distribution(spark.createDataFrame([(x, None) for x in train], "m double, never double"), ["m", "never"])
    asked = [None, 0.5, 1.0, 2.0, 2.0 + 1e-12, 3.0, 7.0, 9.0, 9.0]
    scoring = spark.createDataFrame([(i, x, 1.0) for i, x in enumerate(asked)], "i int, m double, never double")
    got = tr.attach_learned_ranks(scoring, known, ["m", "never"], lambda c: f"{c}_rank").orderBy("i").collect()

    def expected(x):
        if x is None:
            return None
        lower = sum(t is not None and t <= x - 1e-9 for t in train)
        same = sum(t is not None and abs(t - x) < 1e-9 for t in train)
        return (lower + (same + 1) / 2 if same else lower) / len(train)

    assert [r["m_rank"] for r in got] == pytest.approx([expected(x) for x in asked])
    assert all(r["never_rank"] is None for r in got)


def _area(rows):
    pairs = [(p > n) + (p == n) / 2 for (p, a), (n, b) in itertools.product(rows, rows) if a == 1 and b == 0]
    return sum(pairs) / len(pairs) if pairs else 0.5


def _fitted(rows):
    """Isotonic fit by its definition: the largest, over starts at or below, of the smallest mean up to an end at or above."""
    from fractions import Fraction

    scores = sorted({s for s, _ in rows})
    mean = {(a, b): Fraction(sum(y for s, y in rows if a <= s <= b), sum(a <= s <= b for s, _ in rows)) for a in scores for b in scores if a <= b}
    return [(max(min(mean[a, b] for b in scores if b >= s) for a in scores if a <= s), y) for s, y in rows]


@pytest.mark.parametrize("buckets", [None, 4])
def test_calibration_report_equals_exact_fit(spark, buckets):
    rng = random.Random(5)
    made = {t: [(rng.randrange(12) / 7, int(rng.random() < share)) for _ in range(60)] for t, share in (("a", 0.3), ("b", 0.5), ("none", 0.0))}
    df = spark.createDataFrame([(t, s, y) for t, rows in made.items() for s, y in rows], "target string, score double, label int")
    for r in calibration.calibration_report(df).collect():
        rows = made[r["target"]]
        assert r["n_patients"] == len(rows)
        assert r["raw_roc_auc"] == pytest.approx(_area(rows), abs=1e-12)
        assert r["calibrated_roc_auc"] == pytest.approx(_area(_fitted(rows)), abs=1e-12)
        assert r["calibrated_roc_auc"] >= r["raw_roc_auc"]
    steps = {t: [tuple(r)[1:] for r in calibration.calibration_blocks(df, buckets=buckets).where(F.col("target") == t).orderBy("top").collect()] for t in made}
    for t, rows in made.items():
        assert len(steps[t]) == len({v for v, _ in _fitted(rows)}) and sum(p + n for _, p, n in steps[t]) == len(rows)


def test_positions_spread_one_hot_score_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(ranks, "ROWS_PER_BUCKET", 100)
    rows = spark.range(2000).select((F.col("id") % 2).alias("g"), F.when(F.col("id") < 1800, 0.5).otherwise(F.col("id") / 2000).alias("score"), F.col("id").alias("key"))
    got = ranks.row_positions(rows, ["g"], "score", "key", buckets=10).collect()
    for g in (0, 1):
        own = sorted((r["score"], r["key"], r["position"]) for r in got if r["g"] == g)
        assert [p for *_, p in own] == list(range(1, 1001))


def test_a_fitted_stack_ranks_other_rows_against_its_training_rows(spark, small_dir):
    from panelrisk.plans import stacks

    train = spark.read.parquet(os.path.join(small_dir, "cohort_train.parquet"))
    ranked = [f"{c}_pct_rank" for c in stacks.PCT_RANK_SOURCES]
    frame, _, model = stacks.build_features(train, ["percentile_rank"], materialize=True)
    part, _, _ = stacks.build_features(train.where("gender = 1"), ["percentile_rank"], model=model)
    key = lambda r: tuple(-1.0 if x is None else x for x in r)
    whole, own = (sorted(map(key, df.where("gender = 1").select(ranked).collect())) for df in (frame, part))
    assert len(own) == len(whole) > 0
    for a, b in zip(own, whole, strict=True):
        assert a == pytest.approx(b, abs=1e-12)
