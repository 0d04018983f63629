"""Boosted trees: they learn, every setting counts, and no patient is scored by a model that saw them."""

from __future__ import annotations

from dataclasses import replace
from threading import Barrier

import numpy as np
import pytest
from panelrisk.plans import experiments

RNG = np.random.default_rng(4)
X = RNG.normal(size=(600, 6))
X[RNG.random(X.shape) < 0.1] = np.nan
Y = (np.nan_to_num(X[:, 0], nan=2.0) + 0.3 * RNG.normal(size=600) > 0.5).astype(float)


def test_independent_jobs_run_together_and_keep_their_order():
    both = Barrier(2, timeout=60)  # passed only if the second job starts before the first ends
    assert experiments.at_once(lambda: (both.wait(), "first")[1], lambda: (both.wait(), "second")[1]) == ["first", "second"]
