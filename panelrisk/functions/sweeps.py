"""Vectorised per-group kernels run inside Spark tasks (``applyInPandas``).

The module only depends on numpy and pandas and is shipped to the workers
by value, so executors do not need the package installed to run it.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

TIE = 1e-8  # scores this close count as equal


def weight_below(x, y, weight, below_x, below_y) -> np.ndarray:
    """For each query the total weight of the points with ``x < below_x`` and ``y < below_y``.

    Points lie in order of x; bit by bit of their rank in y they are parted in two, keeping the order, while each
    query's range of points follows its own rank.  All queries take a step at once, and there are as many steps as bits.
    """
    order = np.argsort(x, kind="stable")
    end = np.searchsorted(x[order], below_x, "left")
    ranked = np.sort(y)
    rank, limit = np.searchsorted(ranked, y[order], "left"), np.searchsorted(ranked, below_y, "left")
    weight, start, total = weight[order].astype(np.int64), np.zeros(len(end), np.int64), np.zeros(len(end), np.int64)
    for bit in range(len(y).bit_length() - 1, -1, -1):
        low = (rank >> bit) & 1 == 0
        count = np.concatenate([[0], np.cumsum(low)])
        sums = np.concatenate([[0], np.cumsum(np.where(low, weight, 0))])
        above = (limit >> bit) & 1 == 1
        total += np.where(above, sums[end] - sums[start], 0)
        start, end = (np.where(above, count[-1] + at - count[at], count[at]) for at in (start, end))
        parted = np.concatenate([np.flatnonzero(low), np.flatnonzero(~low)])
        rank, weight = rank[parted], weight[parted]
    return total


def pair_counts(keys: list[str], cells: pd.DataFrame) -> pd.DataFrame:
    """Comparable, concordant and tied pairs of one group from its cells: time ``t``, score ``s``, rows ``n``, events ``e``."""
    t, s, n, e = (cells[c].to_numpy() for c in "tsne")
    when = 2 * np.unique(-t, return_inverse=True)[1]  # the latest time first; censored rows come just before events of the same time
    x, y, weight = np.concatenate([when, when + 1]), np.concatenate([s, s]), np.concatenate([n - e, e])
    event = e > 0
    count = lambda limit: int((e[event] * weight_below(x, y, weight, when[event] + 1, limit)).sum())
    lower, upper = count(s[event] - TIE), count(np.nextafter(s[event] + TIE, np.inf))
    return pd.DataFrame([[*cells[keys].iloc[0], count(np.full(event.sum(), np.inf)), lower, upper - lower]], columns=[*keys, "comparable", "concordant", "tied"])


def grid_counts(keys: list[str], rows: pd.DataFrame) -> pd.DataFrame:
    """Pairs of one group whose blocks of time and of score tell their order, from the blocks' weights.

    ``own``, ``low`` and ``high`` are the blocks of the score and of the limits below which another score is lower or
    tied; an odd block holds one score, which is not above a limit equal to it.
    """
    late, own, low, high, weight, events = (rows[c].to_numpy().astype(np.int64) for c in ("late", "own", "low", "high", "w", "e"))
    asks = events > 0
    count = lambda limit: int((events[asks] * weight_below(-late, own, weight, -late[asks], limit)).sum())
    lower, upper = count(low[asks]), count((high + high % 2)[asks])
    return pd.DataFrame([[*rows[keys].iloc[0], count(np.full(asks.sum(), np.inf)), lower, upper - lower]], columns=[*keys, "comparable", "concordant", "tied"])


def block_counts(keys: list[str], rows: pd.DataFrame) -> pd.DataFrame:
    """Pairs within one block of scores: points weigh ``own_w``; ``low_e`` and ``high_e`` events ask for lower and for tied scores in it."""
    late, s, weight = (rows[c].to_numpy() for c in ("late", "s", "own_w"))
    point, found = weight > 0, []
    for events, limit in ((rows["low_e"].to_numpy(), s - TIE), (rows["high_e"].to_numpy(), np.nextafter(s + TIE, np.inf))):
        asks = events > 0
        found.append(int((events[asks] * weight_below(-late[point], s[point], weight[point], -late[asks], limit[asks])).sum()))
    return pd.DataFrame([[*rows[keys].iloc[0], 0, found[0], found[1] - found[0]]], columns=[*keys, "comparable", "concordant", "tied"])


def rising_shares(keys: list[str], cells: pd.DataFrame) -> pd.DataFrame:
    """Neighbours of one group, by score ``top``, pooled until the share of ``pos`` rises from each step to the next."""
    steps: list[tuple[float, int, int]] = []
    for top, pos, neg in sorted(zip(*(cells[c].tolist() for c in ("top", "pos", "neg")), strict=True)):
        while steps and steps[-1][1] * neg >= pos * steps[-1][2]:  # whole numbers: equal shares pool too
            _, p, n = steps.pop()
            pos, neg = pos + p, neg + n
        steps.append((top, pos, neg))
    out = pd.DataFrame(steps, columns=["top", "pos", "neg"])
    for at, key in enumerate(keys):
        out.insert(at, key, cells[key].iloc[0])
    return out
