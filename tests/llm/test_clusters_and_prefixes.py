"""Clustering and the conversation trie against brute-force versions, odd rows included."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelrisk.llm.clustering import cluster_vectors
from panelrisk.llm.conversation_trie import Parentheses, conversation_nodes


@pytest.mark.parametrize("cell_count", [256, 2])
def test_clusters_match_plain_k_means(spark, cell_count):
    rng = np.random.default_rng(4)
    m = rng.integers(-30, 30, (600, 5)) + rng.integers(0, 4, (600, 1)) * 40
    m[200:400] = m[0]  # a hot vector
    m[5] = 2**27  # an outlier
    rows = [(k, v.tolist(), "c", 0) for k, v in enumerate(m)] + [(7, m[7].tolist(), "c", 0)]
    odd = [(900, None, "c", 0), (901, [1] * 4, "c", 0), (902, [None] * 5, "c", 0), (903, [2**40] * 5, "c", 0), (None, [1] * 5, "c", 0)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<long>, cluster string, row int")  # the last two clash with names used inside
    got = cluster_vectors(frame, -F.col("vec_id"), k=4, rounds=6, size=5, cell_count=cell_count).collect()

    ids, m = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    centroids = m[np.argsort(-ids, kind="stable")[:4]]
    for _ in range(6):
        near = ((m[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        centroids = np.stack([m[near == c].sum(axis=0) // max(1, (near == c).sum()) if (near == c).any() else centroids[c] for c in range(4)])
    distance = ((m[:, None] - centroids) ** 2).sum(axis=2)
    near, distance = distance.argmin(axis=1), distance.min(axis=1)
    assert sorted((r["vec_id"], r["cluster"], r["distance"]) for r in got) == sorted(zip(ids.tolist(), near.tolist(), distance.tolist(), strict=True))
    for r in got:
        assert r["inertia"] == distance.sum() and r["cluster_inertia"] == distance[near == r["cluster"]].sum() and r["centroid"] == centroids[r["cluster"]].tolist()


def test_few_vectors_are_their_own_centroids(spark):
    frame = spark.createDataFrame([(1, [3, 4]), (2, [0, 0])], "vec_id long, embedding array<long>")
    assert {(r["vec_id"], r["cluster"], r["distance"]) for r in cluster_vectors(frame, F.col("vec_id"), size=2).collect()} == {(1, 0, 0), (2, 1, 0)}
    assert cluster_vectors(frame.limit(0), F.col("vec_id"), size=2).count() == 0


def test_parentheses_close_where_a_stack_says():
    rng = random.Random(1)
    for count in (1, 2, 70, 3000):
        depths = [0]
        while len(depths) < count:
            depths.append(rng.randint(max(1, depths[-1] - rng.choice((0, 2, 200))), depths[-1] + 1))
        tree = Parentheses(np.array(depths))
        stack, closes = [], {}
        for place, bit in enumerate(tree.bits.tolist()):
            if bit:
                stack.append(place)
            else:
                closes[stack.pop()] = place
        assert tree.find_close().tolist() == [closes[p] for p in tree.opens.tolist()]


def expected_nodes(rows, others=()):
    """Every prefix of every conversation by its definition."""
    turns = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    convs = {c: [t[2:] for t in sorted(turns[c])] for c in {*turns, *others}}
    members, ends = defaultdict(list), defaultdict(list)
    for c in sorted(convs):
        for d in range(len(convs[c]) + 1):
            members[tuple(convs[c][:d])].append(c)
        ends[tuple(convs[c])].append(c)
    out = []
    for node, inside in members.items():
        below = [n for n in members if n[:len(node)] == node]
        out.append((inside[0], len(node), members[node[:-1]][0] if node else -1, len(inside), sum(len(n) == len(node) + 1 for n in below),
                    sum(not any(m[:-1] == n and m for m in below) for n in below), sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n),
                    hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest()))
    return sorted(out)


@pytest.mark.parametrize("limits", [{}, {"shard_turns": 12, "merged_paths": 6}])
def test_conversation_nodes_match_all_prefixes(spark, limits):
    rng = random.Random(3)  # invented turns
    rows = [(c, t, rng.choice(("user", None)), rng.choice(("ja", "né", "", None))) for c in range(60) for t in range(rng.randint(1, 5))]
    rows += [(c, t, "user", f"hot {t}") for c in range(100, 140) for t in range(4)]  # copies of one conversation
    rows += [(200, t, "user", f"long {t}") for t in range(150)] + [(9, None, "user", "first"), (9, 1, "user", "tie"), rows[0], (None, 1, "user", "no conversation")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumns({"path": F.lit(1), "own": F.lit("x")})
    more = spark.createDataFrame([(500,), (3,)], "conv_id long")
    got = sorted(tuple(-1 if x is None else x for x in r) for r in conversation_nodes(frame, more, **limits).collect())
    assert got == expected_nodes(rows, (500,))


def test_no_conversation_gives_no_node(spark):
    assert conversation_nodes(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
