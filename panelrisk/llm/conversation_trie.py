"""A trie of all conversation prefixes, built from sorted shards.

Sorted by their turns, conversations come in the order in which a walk through
the trie meets them.  Each run of neighbours is a shard: its part of the trie is
encoded as balanced parentheses, in which a search over blocks of least excess
finds where each subtree closes, and running sums give what it holds.

Only nodes on the first or last path of a shard can reach into another one.
These spines carry what their finished branches add up to, are sorted again
and merged like conversations, level by level, until one shard holds all.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelrisk.llm.batches import looked_up, strings, written

SHARD_TURNS = 500_000
MERGED_PATHS = 4096
KEY_BYTES = 16  # of the SHA-256 of a turn
_BLOCK = 64
_OWN = np.dtype([("members", "<i8"), ("children", "<i8"), ("leaves", "<i8"), ("saved", "<i8"), ("low", "<i8")])
_SUMS = ("members", "children", "leaves", "saved")
_NONE = np.iinfo(np.int64).max
_FIELDS = {"conv_id": pa.int64(), "depth": pa.int64(), "parent_conv_id": pa.int64(), "n_convs": pa.int64(), "n_children": pa.int64(), "n_leaves": pa.int64(), "saved_tokens": pa.int64(),
           "ends_sha256": pa.string(), "node": pa.binary(), "parent_node": pa.binary(), "path": pa.binary(), "sizes": pa.list_(pa.int64()), "own": pa.binary(), "ends": pa.string()}
_SCHEMA = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
           "ends_sha256 string, node binary, parent_node binary, path binary, sizes array<long>, own binary, ends string")
_NODE = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


class Parentheses:
    """A tree as balanced parentheses: one pair for each node, its children's pairs inside."""

    def __init__(self, depths: np.ndarray):
        """``depths`` lists the nodes in the order of a walk from the root, which has depth 0."""
        self.opens = 2 * np.arange(len(depths)) - depths
        self.bits = np.zeros(2 * len(depths), np.int8)
        self.bits[self.opens] = 1
        excess = np.cumsum(2 * self.bits - 1, dtype=np.int64)
        self.excess = np.append(excess, np.full(-len(excess) % _BLOCK, _NONE))
        self.least = [self.excess.reshape(-1, _BLOCK).min(axis=1)]  # of each block, then of each two, four ... blocks
        while len(self.least[-1]) > 1:
            below = np.append(self.least[-1], [_NONE] * (len(self.least[-1]) % 2))
            self.least.append(below.reshape(-1, 2).min(axis=1))

    def _scan(self, at: np.ndarray, target: np.ndarray, found: np.ndarray, todo: np.ndarray) -> np.ndarray:
        """Look for ``target`` from ``at`` to the end of its block; returns those that don't find it."""
        missed = []
        while len(todo):
            hit = self.excess[at[todo]] == target[todo]
            found[todo[hit]] = at[todo[hit]]
            todo = todo[~hit]
            at[todo] += 1
            over = at[todo] % _BLOCK == 0
            missed.append(todo[over])
            todo = todo[~over]
        return np.concatenate(missed) if missed else todo

    def find_close(self) -> np.ndarray:
        """The place of the parenthesis that closes each node."""
        target, found = self.excess[self.opens] - 1, np.zeros(len(self.opens), np.int64)
        at = self.opens + 1
        first = at % _BLOCK == 0
        far = np.concatenate([np.flatnonzero(first), self._scan(at, target, found, np.flatnonzero(~first))])
        block, level, pending = self.opens // _BLOCK, np.zeros(len(self.opens), np.int64), far
        for height, least in enumerate(self.least):  # up to the first range of later blocks that goes as low
            right = np.minimum(block[pending] + 1, len(least) - 1)
            hit = (block[pending] % 2 == 0) & (right > block[pending]) & (least[right] <= target[pending])
            block[pending[hit]], level[pending[hit]] = right[hit], height
            pending = pending[~hit]
            block[pending] //= 2
        for height in range(len(self.least) - 1, 0, -1):  # and down to its first block
            down = far[level[far] == height]
            left = 2 * block[down]
            block[down], level[down] = np.where(self.least[height - 1][left] <= target[down], left, left + 1), height - 1
        at[far] = block[far] * _BLOCK
        self._scan(at, target, found, far)
        return found

    def leaves(self) -> np.ndarray:
        """Whether each node's pair is empty."""
        return self.bits[self.opens + 1] == 0


def _prefix_ids(path: bytes) -> list[bytes]:
    """An id for each node of a path, the root first."""
    running = hashlib.sha256()
    ids = [running.digest()]
    for at in range(0, len(path), KEY_BYTES):
        running.update(path[at:at + KEY_BYTES])
        ids.append(running.copy().digest())
    return ids


class _Shard:
    """A run of neighbouring paths and the trie they form."""

    def __init__(self):
        self.parent, self.depth, self.size = [-1], [0], [0]
        self.stack, self.path, self.first = [0], None, None
        self.ended: dict[int, list[int]] = {}
        self.carried: list[tuple[np.ndarray, np.ndarray]] = []
        self.names: dict[int, bytes] = {}  # ids of nodes that other shards may have too

    def add(self, path: bytes, sizes: list[int], conv: int, own: bytes | None) -> None:
        shared, before = 0, self.path
        if before is None:
            self.first = (path, sizes)
        elif path.startswith(before):
            shared = len(before) // KEY_BYTES
        else:
            while path[shared * KEY_BYTES:(shared + 1) * KEY_BYTES] == before[shared * KEY_BYTES:(shared + 1) * KEY_BYTES]:
                shared += 1
        self.path, self.sizes = path, sizes
        del self.stack[shared + 1:]
        for depth in range(shared + 1, len(sizes) + 1):
            self.parent.append(self.stack[-1])
            self.stack.append(len(self.depth))
            self.depth.append(depth)
            self.size.append(sizes[depth - 1])
        if own is None:
            self.ended.setdefault(self.stack[-1], []).append(conv)
        else:
            self.carried.append((np.array(self.stack), np.frombuffer(own, _OWN)))
            self.names |= zip(self.stack, _prefix_ids(path), strict=True)

    def rows(self, last: bool) -> Iterator[pa.RecordBatch]:
        """The finished nodes, all of them in the ``last`` shard, and otherwise the spines and the conversations that end on them."""
        count, parent, depth = len(self.depth), np.array(self.parent), np.array(self.depth)
        own = np.zeros(count, _OWN)
        own["low"] = _NONE
        for node, convs in self.ended.items():
            own["members"][node], own["low"][node] = len(convs), convs[0]
        for nodes, values in self.carried:
            for field in _SUMS:
                own[field][nodes] += values[field]
            own["low"][nodes] = np.minimum(own["low"][nodes], values["low"])

        tree = Parentheses(depth)
        start = np.arange(count)
        end = start + (tree.find_close() - tree.opens + 1) // 2
        within = lambda values: np.diff(np.concatenate([[0], np.cumsum(values)])[np.stack([start, end])], axis=0)[0]
        total = np.zeros(count, _OWN)
        total["members"] = within(own["members"])
        total["leaves"] = within(own["leaves"] + (tree.leaves() & (own["children"] == 0)))
        total["saved"] = within(own["saved"] + (total["members"] - 1) * np.array(self.size))
        total["children"] = own["children"] + np.bincount(parent[1:], minlength=count)
        total["low"] = own["low"]
        by_depth = np.argsort(-depth, kind="stable")
        for level in np.split(by_depth, np.flatnonzero(np.diff(depth[by_depth])) + 1)[:-1]:
            np.minimum.at(total["low"], parent[level], total["low"][level])

        spine = np.zeros(count, bool)
        first = np.arange(len(self.first[1]) + 1)  # the first path's nodes come first
        if not last:
            spine[first] = spine[self.stack] = True
            self.names |= zip(first.tolist(), _prefix_ids(self.first[0]), strict=True)
            self.names |= zip(self.stack, _prefix_ids(self.path), strict=True)
        done = np.flatnonzero(~spine)
        if len(done):
            above = parent[done]
            known = (above >= 0) & ~spine[above]
            yield _batch(conv_id=total["low"][done], depth=depth[done], parent_conv_id=pa.array(total["low"][above], mask=~known), n_convs=total["members"][done],
                         n_children=total["children"][done], n_leaves=total["leaves"][done], saved_tokens=total["saved"][done],
                         ends_sha256=None if self.carried else [_listed(self.ended.get(n, [])) for n in done.tolist()],
                         node=[self.names[n] for n in done.tolist()] if self.carried else None,
                         parent_node=[None if k or a < 0 else self.names[a] for a, k in zip(above.tolist(), known.tolist(), strict=True)])
        if last:
            return
        top = np.flatnonzero(~spine & spine[parent])  # finished branches of the spines
        for field, values in (("members", total["members"]), ("children", np.ones(count, np.int64)), ("leaves", total["leaves"]), ("saved", total["saved"])):
            np.add.at(own[field], parent[top], values[top])
        np.minimum.at(own["low"], parent[top], total["low"][top])
        paths = [(*self.first, own[first].tobytes())]
        if self.path != self.first[0]:
            right = own[self.stack]
            right[np.array(self.stack) <= first[-1]] = (0, 0, 0, 0, _NONE)
            paths.append((self.path, self.sizes, right.tobytes()))
        yield _batch(path=[p for p, _, _ in paths], sizes=[s for _, s, _ in paths], own=[o for _, _, o in paths])
        open_ends = [(self.names[node], convs[0], ",".join(map(str, convs))) for node, convs in self.ended.items() if spine[node]]
        if open_ends:
            node, conv, ends = zip(*open_ends, strict=True)
            yield _batch(node=node, conv_id=conv, ends=ends)


def _listed(convs: list[int]) -> str:
    return hashlib.sha256(",".join(map(str, convs)).encode()).hexdigest()


def _batch(**columns) -> pa.RecordBatch:
    """Rows with the given columns; the others are null."""
    columns = {name: values for name, values in columns.items() if values is not None}
    rows = len(next(iter(columns.values())))
    return pa.RecordBatch.from_arrays([pa.nulls(rows, kind) if name not in columns else columns[name] if isinstance(columns[name], pa.Array) else pa.array(columns[name], kind)
                                       for name, kind in _FIELDS.items()], list(_FIELDS))


def _build(batches: Iterator[pa.RecordBatch], last: bool = False, shard_turns: float = math.inf) -> Iterator[pa.RecordBatch]:
    shard = _Shard()
    for batch in batches:
        own = strings(batch, "own") if "own" in batch.schema.names else [None] * batch.num_rows
        for row in zip(strings(batch, "path"), batch.column("sizes").to_pylist(), batch.column("conv_id").to_pylist(), own, strict=True):
            shard.add(*row)
            if len(shard.depth) + len(shard.ended) > shard_turns:
                yield from shard.rows(last)
                shard = _Shard()
    if shard.path is not None:
        yield from shard.rows(last)


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One hash for each node from its lists of ids, which follow each other; nothing but the running hash is kept."""
    node, running = None, None
    for batch in batches:
        done = []
        for name, ends in zip(strings(batch, "node"), strings(batch, "ends"), strict=True):
            if name == node:
                running.update(b"," + ends)
            else:
                done += [(node, running.hexdigest())] if node else []
                node, running = name, hashlib.sha256(ends)
        yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.binary()), pa.array([d[1] for d in done], pa.string())], ["node", "hashed"])
    if node:
        yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([running.hexdigest()])], ["node", "hashed"])


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: ``path``, the hashes of its turns in order, and ``sizes``, the bytes of their texts."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    key = F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), 1, 2 * KEY_BYTES)
    turn = F.struct(F.col("turn").isNotNull().alias("late"), "turn", role.alias("role"), F.substring(text, 1, 32).alias("head"), key.alias("key"), F.octet_length(text).cast("long").alias("size"))
    rows = turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    ordered = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    return ordered.select("conv_id", F.unhex(F.array_join("turns.key", "")).alias("path"), F.col("turns.size").alias("sizes"))


def conversation_nodes(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS, merged_paths: int = MERGED_PATHS) -> DataFrame:
    """Every distinct conversation prefix (node) of ``turns`` (``conv_id, turn, role, text``).

    ``conversations`` may name more conversations (``conv_id``), which have no turns.  Turns are ordered by ``turn``,
    null first, ties by role, then text (its first 32 characters); a null role or text is an empty one.  Rows without
    a ``conv_id`` are left out, repeated rows are turns of their own, an empty table gives no node.

    Returns for each node ``conv_id`` (the smallest conversation that starts with it), ``depth`` (number of turns, 0 at
    the root), ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes below or the node itself),
    ``saved_tokens`` (bytes of text saved at and below it by storing each node once) and ``ends_sha256`` (of the ids of
    the conversations that end there, ascending, joined by commas).

    A conversation's turns are held in one task as 16 bytes each; texts stay where they are.
    """
    paths = written(conversation_paths(turns, conversations), "conversation-paths")
    order = ["path", "conv_id"]
    level = written(paths.repartitionByRange(*order).sortWithinPartitions(*order)
                    .mapInArrow(lambda batches: _build(batches, shard_turns=shard_turns), _SCHEMA), "conversation-shards")
    nodes = level.where("n_convs is not null")
    ends = level.where("ends is not null").select("node", "conv_id", "ends")
    hashed = ends.repartition("node").sortWithinPartitions("node", "conv_id").mapInArrow(_hash_ends, "node binary, hashed string")
    merged = []
    while True:
        spines = level.where("own is not null").select("path", "sizes", "own", "conv_id")
        count = spines.count()
        last = count <= merged_paths
        parts = spines.repartition(1) if last else spines.repartitionByRange(math.ceil(count / merged_paths), "path")
        level = written(parts.sortWithinPartitions("path").mapInArrow(lambda batches, last=last: _build(batches, last), _SCHEMA), "conversation-spines")
        merged.append(level.where("n_convs is not null"))
        if last:
            break
    spine = merged[0]
    for more in merged[1:]:
        spine = spine.unionByName(more)
    spine = spine.join(hashed, "node", "left").withColumn("ends_sha256", F.coalesce("hashed", F.lit(_listed([]))))
    every = nodes.unionByName(spine.drop("hashed"))
    parents = looked_up(spine.select(F.col("node").alias("parent_node"), F.col("conv_id").alias("above")), "spine-nodes", 64)
    below = every.where("parent_node is not null").join(parents, "parent_node").withColumn("parent_conv_id", F.col("above"))
    return every.where("parent_node is null").select(_NODE).unionByName(below.select(_NODE))
