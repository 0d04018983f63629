"""Exact Jaccard self-join of texts on word n-grams by vertical partitioning.

The n-gram sets are ordered by hash, and this global order is cut into
fragments.  Each fragment counts its own part of every overlap, and the parts
are summed per text or pair:

1. The fragments of the first three eighths of the order tell how many
   n-grams of a text occur in any other text.  A text that cannot reach the
   threshold any more is done.
2. For the others all fragments are read.  N-grams in a single text are
   dropped, and texts that share one of their rarest n-grams (prefix filter)
   form candidate groups; no linking pair is split by this.
3. Inside a candidate group overlaps are counted per fragment as products of
   0/1 matrices and summed per pair.  Large groups are cut into blocks, and a
   task compares two blocks.  Only a spanning forest of the links leaves the task.

Equal sets collapse to one before all this, so copies cost nothing.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelrisk.llm.batches import looked_up, map_groups, numbers, strings, text_bytes, text_parts, written
from panelrisk.llm.components import connected_components
from panelrisk.llm.hashing import SHINGLE_WORDS, set_digest, shingle_set

FIRST_PART = 3 / 8
FRAGMENT_POSTINGS = 3_000_000
BLOCK_SETS = 512
BLOCK_SHINGLES = 1_000_000
_MATRIX_COLUMNS = 4096


def _needed(n, percent: int):
    """Shared n-grams that a set of ``n`` needs at least to reach ``percent``."""
    return -(-n * percent // 100)


def _fragment_rows(sets: list[np.ndarray], keys: np.ndarray, fragments: int, part: float):
    """Postings of many sets, grouped by fragment of the hash order: (fragment, 40-bit rests, set numbers, keys)."""
    sizes = [len(s) for s in sets]
    hashes = np.concatenate([np.empty(0, np.uint64), *sets])
    owner = np.repeat(np.arange(len(sets), dtype=np.uint32), sizes)
    width = np.uint64(math.ceil(part * 2**56 / fragments))
    place = (hashes >> np.uint64(8)) // width
    order = np.argsort(place.astype(np.uint32), kind="stable")
    cuts = np.searchsorted(place[order], np.arange(fragments + 1, dtype=np.uint64))
    for f in range(fragments):
        chosen = order[cuts[f]:cuts[f + 1]]
        if len(chosen):
            present, number = np.unique(owner[chosen], return_inverse=True)
            yield f, hashes[chosen], number.astype(np.uint32), keys[present]


def _profile(id_column: str, text_column: str, words: int, fragments: int):
    """Per batch of texts: one row of sizes and digests, and its postings in the first part of the order."""

    def run(batches):
        for batch in text_parts(batches, text_column):
            ids, sizes, keys, firsts, sets = batch.column(id_column), [], [], [], {}
            for text in strings(batch, text_column):
                s = shingle_set(text or b"", words)
                key = set_digest(s)[0]
                low = s[:np.searchsorted(s, np.uint64(int(FIRST_PART * 2**64)))]
                sizes.append(len(s))
                keys.append(key)
                firsts.append(len(low))
                if len(s):
                    sets.setdefault(key, low)
            yield pa.RecordBatch.from_pydict({
                "fragment": pa.array([-1], pa.int32()), "ids": pa.array([ids.cast(pa.int64()).to_pylist()], pa.list_(pa.int64())),
                "keys": pa.array([keys], pa.list_(pa.int64())), "sizes": pa.array([sizes], pa.list_(pa.int64())),
                "firsts": pa.array([firsts], pa.list_(pa.int64())), "rests": pa.array([None], pa.binary()), "owners": pa.array([None], pa.binary())})
            for f, h, number, present in _fragment_rows(list(sets.values()), np.fromiter(sets, np.int64, len(sets)), fragments, FIRST_PART):
                # five bytes tell n-grams of one fragment apart well enough for a filter; a clash only keeps a text longer
                rest = np.ascontiguousarray((h * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(24)).view(np.uint8).reshape(-1, 8)[:, :5])
                yield pa.RecordBatch.from_pydict({
                    "fragment": pa.array([f], pa.int32()), "ids": pa.array([None], pa.list_(pa.int64())), "keys": pa.array([present], pa.list_(pa.int64())),
                    "sizes": pa.array([None], pa.list_(pa.int64())), "firsts": pa.array([None], pa.list_(pa.int64())),
                    "rests": pa.array([rest.tobytes()], pa.binary()),
                    "owners": pa.array([number.astype(np.uint16 if len(present) <= 2**16 else np.uint32).tobytes()], pa.binary())})

    return run


def _shared_counts(table: pa.Table, ranges: int) -> pa.RecordBatch:
    """Of one fragment: how many of its n-grams each set has in common with any different set, packed by ranges of keys."""
    hashes, keys = [], []
    for rest, owner, present in zip(strings(table, "rests"), strings(table, "owners"), table.column("keys").to_pylist(), strict=True):
        wide = np.zeros((len(rest) // 5, 8), np.uint8)
        wide[:, :5] = np.frombuffer(rest, np.uint8).reshape(-1, 5)
        h = wide.view(np.uint64)[:, 0]
        number = np.frombuffer(owner, np.uint16 if len(owner) == 2 * len(h) else np.uint32)
        hashes.append(h)
        keys.append(np.array(present, np.int64)[number])
    h, k = np.concatenate(hashes), np.concatenate(keys)
    order = np.argsort(h, kind="stable")
    h, k = h[order], k[order]
    starts = np.flatnonzero(np.r_[True, h[1:] != h[:-1]])
    sizes = np.diff(starts, append=len(h))
    mixed = np.maximum.reduceat(k, starts) != np.minimum.reduceat(k, starts)  # in two different sets at least
    k, h = k[np.repeat(mixed, sizes)], h[np.repeat(mixed, sizes)]
    order = np.lexsort((h, k))
    k, h = k[order], h[order]
    k = k[np.r_[True, (h[1:] != h[:-1]) | (k[1:] != k[:-1])]] if len(k) else k  # copies in other batches count once
    first = np.flatnonzero(np.r_[True, k[1:] != k[:-1]]) if len(k) else np.zeros(0, np.int64)
    key, count = k[first], np.diff(first, append=len(k))
    cuts = np.searchsorted(key, np.linspace(-2.0**63, 2.0**63, ranges, endpoint=False)[1:].astype(np.int64))
    return pa.RecordBatch.from_pydict({"range": pa.array(range(ranges), pa.int32()), "keys": pa.array([x.tobytes() for x in np.split(key, cuts)], pa.binary()),
                                       "counts": pa.array([x.tobytes() for x in np.split(count, cuts)], pa.binary())})


def _sum_counts(table: pa.Table) -> pa.RecordBatch:
    """Of one range of keys: the counts of all fragments summed per set."""
    key = np.frombuffer(b"".join(strings(table, "keys")), np.int64)
    count = np.frombuffer(b"".join(strings(table, "counts")), np.int64)
    order = np.argsort(key, kind="stable")
    key, count = key[order], count[order]
    first = np.flatnonzero(np.r_[True, key[1:] != key[:-1]]) if len(key) else np.zeros(0, np.int64)
    return pa.RecordBatch.from_pydict({"key": key[first], "shared": np.add.reduceat(count, first) if len(key) else count})


def _postings(text_column: str, words: int, fragments: int):
    """All postings of the chosen texts by fragment; a text whose digest is not the wanted one is another row with its id."""

    def run(batches):
        for batch in text_parts(batches, text_column):
            sets = {}
            for text, key in zip(strings(batch, text_column), numbers(batch, "key").tolist(), strict=True):
                if key not in sets and set_digest(s := shingle_set(text or b"", words))[0] == key:
                    sets[key] = s
            for f, h, number, present in _fragment_rows(list(sets.values()), np.fromiter(sets, np.int64, len(sets)), fragments, 1.0):
                yield pa.RecordBatch.from_pydict({"fragment": pa.array([f], pa.int32()), "keys": pa.array([present], pa.list_(pa.int64())),
                                                  "hashes": pa.array([h.tobytes()], pa.binary()), "owners": pa.array([number.tobytes()], pa.binary())})

    return run


def _frequencies(table: pa.Table) -> pa.RecordBatch | None:
    """Of one fragment: each set's n-grams that other sets have too, with the number of sets that have them."""
    hashes, keys = [], []
    for data, owner, present in zip(strings(table, "hashes"), strings(table, "owners"), table.column("keys").to_pylist(), strict=True):
        hashes.append(np.frombuffer(data, np.uint64))
        keys.append(np.array(present, np.int64)[np.frombuffer(owner, np.uint32)])
    h, k = np.concatenate(hashes), np.concatenate(keys)
    order = np.lexsort((k, h))
    h, k = h[order], k[order]
    once = np.r_[True, (h[1:] != h[:-1]) | (k[1:] != k[:-1])]  # a set may have come by two rows with one id
    h, k = h[once], k[once]
    starts = np.flatnonzero(np.r_[True, h[1:] != h[:-1]])
    sizes = np.diff(starts, append=len(h))
    count = np.repeat(sizes, sizes)
    h, k, count = h[count > 1], k[count > 1], count[count > 1]
    if not len(h):
        return None
    order = np.argsort(k, kind="stable")
    h, k, count = h[order], k[order], count[order].astype(np.uint32)
    cuts = np.flatnonzero(np.r_[True, k[1:] != k[:-1]])
    ends = [*cuts[1:], len(k)]
    return pa.RecordBatch.from_pydict({"key": pa.array(k[cuts], pa.int64()), "hashes": pa.array([h[a:b].tobytes() for a, b in zip(cuts, ends, strict=True)], pa.binary()),
                                       "counts": pa.array([count[a:b].tobytes() for a, b in zip(cuts, ends, strict=True)], pa.binary())})


def _rarest(percent: int):
    """The prefix of each set: its rarest n-grams, so many that any partner at ``percent`` has one of them in its own prefix."""

    def run(batches):
        for batch in batches:
            keys, grams = [], []
            for key, n, parts, counts in zip(numbers(batch, "key").tolist(), numbers(batch, "n").tolist(), batch.column("hashes").to_pylist(),
                                             batch.column("counts").to_pylist(), strict=True):
                h, c = np.frombuffer(b"".join(parts), np.uint64), np.frombuffer(b"".join(counts), np.uint32)
                wanted = n - _needed(n, percent) + 1 - (n - len(h))  # n-grams of this set alone come first
                if wanted > 0:
                    chosen = h[np.lexsort((h, c))[:wanted]]
                    grams.append(chosen.view(np.int64))
                    keys.append(np.full(len(chosen), key))
            if keys:
                yield pa.RecordBatch.from_pydict({"gram": np.concatenate(grams), "key": np.concatenate(keys)})

    return run


def _links(percent: int):
    """Count overlaps inside a group or between two of its blocks and return a spanning forest of the links."""

    def run(table: pa.Table) -> pa.RecordBatch | None:
        keys, n = numbers(table, "key"), numbers(table, "n")
        sets = [np.frombuffer(b"".join(parts), np.uint64) for parts in table.column("hashes").to_pylist()]
        if len(keys) < 2:
            return None
        h, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        order = np.argsort(h, kind="stable")
        h, owner = h[order], owner[order]
        column = np.cumsum(np.r_[False, h[1:] != h[:-1]])
        overlap = np.zeros((len(sets), len(sets)), np.float64)
        for start in range(0, int(column[-1]) + 1, _MATRIX_COLUMNS):
            a, b = np.searchsorted(column, (start, start + _MATRIX_COLUMNS))
            has = np.zeros((len(sets), int(column[b - 1]) - start + 1), np.float32)
            has[owner[a:b], column[a:b] - start] = 1
            overlap += has @ has.T
        linked = 100 * overlap >= percent * (n[:, None] + n[None, :] - overlap)
        np.fill_diagonal(linked, True)
        root = np.arange(len(sets))
        while True:
            nearer = np.where(linked, root[None, :], len(sets)).min(axis=1)
            if (nearer == root).all():
                break
            root = nearer
        chosen = root != np.arange(len(sets))
        return pa.RecordBatch.from_pydict({"a": keys[chosen], "b": keys[root[chosen]]})

    return run


def similar_text_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", percent: int = 75,
                        words: int = SHINGLE_WORDS, block_sets: int = BLOCK_SETS) -> DataFrame:
    """Group texts whose word n-gram sets are similar: ``doc_id``, ``n_shingles``, ``component_id``.

    Words are runs of characters other than ASCII white space, with A-Z lower-cased; the set of a text holds
    its distinct runs of ``words`` words, or its whole word sequence if it has fewer.  Two texts link when
    ``100 * intersection >= percent * union``.  ``component_id`` is the smallest id reachable by links.

    One row comes back per input row.  Null, empty and blank texts have no n-grams and link with nothing, not
    even with each other.  A row without an id has a null ``component_id`` and links with nothing.  Rows that
    repeat an id are judged each by its own text.  Other columns are ignored.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    total = text_bytes(rows, "text")
    fragments = max(1, math.ceil(total / 6 * FIRST_PART / FRAGMENT_POSTINGS))
    profile = written(rows.mapInArrow(_profile("doc_id", "text", words, fragments),
                                      "fragment int, ids array<long>, keys array<long>, sizes array<long>, firsts array<long>, rests binary, owners binary"), "ngram-profile")
    sizes = (profile.where("fragment < 0").select(F.explode(F.arrays_zip("ids", "keys", "sizes", "firsts")).alias("r"))
             .select(F.col("r.ids").alias("doc_id"), F.col("r.keys").alias("key"), F.col("r.sizes").alias("n"), F.col("r.firsts").alias("first")))
    sets = sizes.where("n > 0").groupBy("key").agg(F.min("doc_id").alias("doc_id"), F.first("n").alias("n"), F.first("first").alias("first"))

    counts = map_groups(profile.where("fragment >= 0"), ["fragment"], fragments, lambda t, n=fragments: _shared_counts(t, n), "range int, keys binary, counts binary")
    shared = map_groups(counts, ["range"], fragments, _sum_counts, "key long, shared long")
    # of the n-grams in the first part, all but n - needed must be shared
    missing = F.expr(f"n - ceil(n * {percent} / 100)")
    hopeful = written(sets.join(shared, "key", "left").where(F.coalesce("shared", F.lit(0)) >= F.col("first") - missing).select("key", "doc_id", "n"), "ngram-hopeful")

    wanted = looked_up(hopeful.where("doc_id is not null").select("doc_id", "key"), "ngram-wanted")
    postings = rows.join(wanted, "doc_id").select("key", "text")
    grams = hopeful.agg(F.sum("n")).first()[0] or 0
    fragments = max(1, math.ceil(grams / FRAGMENT_POSTINGS))
    found = map_groups(postings.mapInArrow(_postings("text", words, fragments), "fragment int, keys array<long>, hashes binary, owners binary"),
                       ["fragment"], fragments, _frequencies, "key long, hashes binary, counts binary")
    found = found.groupBy("key").agg(F.collect_list("hashes").alias("hashes"), F.collect_list("counts").alias("counts"))
    found = written(found.join(hopeful.select("key", "n"), "key"), "ngram-sets")

    prefix = found.mapInArrow(_rarest(percent), "gram long, key long")
    lowest = prefix.groupBy("gram").agg(F.min("key").alias("low"), F.max("key").alias("high")).where("low != high").select("gram", "low")
    groups = connected_components(prefix.join(lowest, "gram").select(F.col("key").alias("a"), F.col("low").alias("b")))
    members = groups.join(found.select("key", "n"), F.col("node") == F.col("key")).select("key", "component", "n")
    blocks = members.groupBy("component").agg(F.greatest(F.ceil(F.count("*") / block_sets), F.ceil(F.sum("n") / BLOCK_SHINGLES)).alias("blocks"))
    own = F.pmod(F.xxhash64("key"), F.col("blocks"))
    tasks = (members.join(blocks, "component").withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .select("key", "component", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))
    parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(grams / FRAGMENT_POSTINGS))
    links = map_groups(tasks.join(found.select("key", "n", "hashes"), "key"), ["component", "low", "high"], parts, _links(percent), "a long, b long")
    labels = connected_components(links)

    named = labels.join(sets.select("key", "doc_id"), F.col("node") == F.col("key")).select("key", "component", "doc_id")
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("smallest"))
    named = named.join(smallest, "component").select("key", "smallest")
    # copies of a linked or unlinked set share its smallest id; texts without n-grams stand alone
    names = sets.select("key", F.col("doc_id").alias("same")).join(named, "key", "left").select("key", F.coalesce("smallest", "same").alias("component"))
    return (sizes.join(names, "key", "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id")))
