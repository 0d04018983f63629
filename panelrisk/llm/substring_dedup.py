"""Remove every byte covered by a long string that occurs more than once in a corpus.

All suffixes that start with the same bytes form a bucket, and buckets are
refined by the identifiers of the buckets that later offsets fall into, until
``length`` bytes are told apart (bucket-pointer refinement).  Identifiers are
hashes of content, so every task names a bucket alike and no global suffix
array has to exist:

1. Of each window of ``length`` bytes the q-gram with the smallest hash is its
   anchor.  Neighbouring windows mostly share it, so about one position in 85
   is kept, and equal windows have equal anchors at equal places.
2. Anchors are bucketed by q-gram.  Alone in its bucket, an anchor's windows
   are unique.  Otherwise the bucket is refined by the identifier of the whole
   stretch that the windows cover; equal stretches repeat throughout.
3. Only the windows of what is left, at the edges of repeats, are refined one
   by one.  The identifier of 2k bytes is made from those of k bytes at two
   offsets, each level reusing the one before.

Between tasks, rows hold the anchors, windows or ranges of many texts, so their
number does not grow with the buckets that each text has a part in.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelrisk.llm.batches import free_name, looked_up, map_groups, numbers, strings, text_bytes, text_parts, written
from panelrisk.llm.hashing import mix, string_hashes

LENGTH = 200
GRAM = 32
FRAGMENT_ROWS = 1_000_000
_BLOCK = 1 << 20
_NEXT = np.uint64(0x9E3779B97F4A7C15)
_ANCHOR = np.dtype([("gram", "<u8"), ("stretch", "<u8"), ("low", "<u4"), ("high", "<u4"), ("text", "<u4")])
_WINDOW = np.dtype([("window", "<u8"), ("at", "<u4"), ("text", "<u4")])
_RANGE = np.dtype([("low", "<u4"), ("high", "<u4"), ("kind", "u1"), ("text", "<u4")])  # kind: 1 to be refined, 2 repeats, 3 both
_PLACE = np.dtype([("at", "<u4"), ("text", "<u4")])


def prefix_ids(data: bytes, length: int) -> np.ndarray:
    """The identifier of the ``length`` (8 or more) bytes from each position, by doubling."""
    ids = np.array(np.ndarray((len(data) - 7,), "<u8", data, 0, (1,)))
    k = 8
    while k < length:
        step = min(k, length - k)
        ids = mix(ids[:-step] * _NEXT + ids[step:])
        k += step
    return ids


def _sliding_first_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The position of the smallest of each ``width`` neighbours, the first among equals."""
    n = len(values) - width + 1
    keyed = np.full(-(-len(values) // width) * width, 2**64 - 1, np.uint64)
    keyed[:len(values)] = values & np.uint64(0xFFFFFFFF00000000) | np.arange(len(values), dtype=np.uint64)
    blocks = keyed.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return (np.minimum(behind[:n], ahead[width - 1:width - 1 + n]) & np.uint64(0xFFFFFFFF)).astype(np.int64)


def anchors(data: bytes, length: int = LENGTH, gram: int = GRAM) -> np.ndarray:
    """The anchors of a text, each with the range of window starts it stands for; long texts are worked in blocks."""
    parts = []
    for begin in range(0, len(data) - length + 1, _BLOCK):
        part = data[begin:begin + _BLOCK + length - 1]
        grams = prefix_ids(part, gram)
        at = _sliding_first_minimum(grams, length - gram + 1)
        low = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
        high = np.append(low[1:] - 1, len(at) - 1)
        out = np.zeros(len(low), _ANCHOR)
        out["gram"], out["low"], out["high"] = grams[at[low]], low + begin, high + begin
        # the stretch's content and the place of the anchor in it
        out["stretch"] = string_hashes(part, low, high - low + length) + mix((at[low] - low).astype(np.uint64))
        parts.append(out)
    return np.concatenate(parts) if parts else np.zeros(0, _ANCHOR)


def _pack(rows: np.ndarray, keys: np.ndarray, by: np.ndarray, fragments: int) -> pa.RecordBatch:
    """Rows of many texts by fragment, dealt by the hashes ``by``: (fragment, rows, keys of the texts they number)."""
    place = mix(by) % np.uint64(fragments)
    order = np.argsort(place.astype(np.uint32), kind="stable")
    cuts = np.searchsorted(place[order], np.arange(fragments + 1, dtype=np.uint64))
    fragment, data, names = [], [], []
    for f in np.flatnonzero(np.diff(cuts)).tolist():
        own = rows[order[cuts[f]:cuts[f + 1]]]
        present = np.flatnonzero(np.bincount(own["text"]))
        own["text"] = np.searchsorted(present, own["text"])
        fragment.append(f)
        data.append(own.tobytes())
        names.append(keys[present])
    return pa.RecordBatch.from_pydict({"fragment": pa.array(fragment, pa.int32()), "rows": pa.array(data, pa.binary()), "keys": pa.array(names, pa.list_(pa.int64()))})


def _unpack(table: pa.Table, kind: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    rows, keys = [], []
    for data, names in zip(strings(table, "rows"), table.column("keys").to_pylist(), strict=True):
        part = np.frombuffer(data, kind)
        rows.append(part)
        keys.append(np.array(names, np.int64)[part["text"]])
    return np.concatenate(rows), np.concatenate(keys)


def _dealt_by_text(rows: np.ndarray, keys: np.ndarray, fragments: int) -> pa.RecordBatch | None:
    """What one task found in texts with these ``keys``, packed for the fragments that gather each text's finds."""
    if not len(rows):
        return None
    texts, rows["text"] = np.unique(keys, return_inverse=True)
    rows = rows[np.argsort(rows["text"], kind="stable")]
    return _pack(rows, texts, texts.astype(np.uint64)[rows["text"]], fragments)


def _by_text(keys: np.ndarray, low: np.ndarray, high: np.ndarray, kind: np.ndarray) -> pa.RecordBatch:
    """One row per text, whose rows are neighbours: its ranges of window starts that repeat, and those still to be refined (``asked``)."""
    cuts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1], True])

    def ranges(chosen: np.ndarray) -> pa.Array:
        data, ends = np.stack([low[chosen], high[chosen]], axis=1).astype("<u4"), np.r_[0, chosen.cumsum()][cuts]
        return pa.array([data[a:b].tobytes() for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)], pa.binary())

    wanted = np.where(kind % 2 == 1, high.astype(np.int64) - low + 1, 0)
    return pa.RecordBatch.from_pydict({"key": pa.array(keys[cuts[:-1]], pa.int64()), "windows": pa.array(np.add.reduceat(wanted, cuts[:-1])),
                                       "asked": ranges(kind % 2 == 1), "ranges": ranges(kind >= 2)})


def _refine_grams(table: pa.Table, fragments: int) -> pa.RecordBatch | None:
    rows, keys = _unpack(table, _ANCHOR)
    order = np.lexsort((rows["stretch"], rows["gram"]))
    rows, keys = rows[order], keys[order]
    new_gram = np.r_[True, rows["gram"][1:] != rows["gram"][:-1]]
    new_stretch = new_gram | np.r_[True, rows["stretch"][1:] != rows["stretch"][:-1]]
    first = np.flatnonzero(new_stretch)
    copies = np.diff(first, append=len(rows))
    bucket = np.cumsum(new_gram) - 1
    mixed = (np.bincount(bucket[first]) > 1)[bucket]
    repeats = np.repeat(copies > 1, copies)
    ask = mixed & new_stretch  # one of each kind of stretch is compared window by window
    chosen = repeats | ask
    out = np.zeros(np.count_nonzero(chosen), _RANGE)
    out["low"], out["high"], out["kind"] = rows["low"][chosen], rows["high"][chosen], (ask + 2 * repeats)[chosen]
    return _dealt_by_text(out, keys[chosen], fragments)


def _gather_ranges(table: pa.Table) -> pa.RecordBatch:
    rows, keys = _unpack(table, _RANGE)
    order = np.lexsort((rows["low"], keys))
    rows = rows[order]
    return _by_text(keys[order], rows["low"], rows["high"], rows["kind"])


def _refine_windows(table: pa.Table, fragments: int) -> pa.RecordBatch | None:
    rows, keys = _unpack(table, _WINDOW)
    order = np.argsort(rows["window"], kind="stable")
    rows, keys = rows[order], keys[order]
    first = np.flatnonzero(np.r_[True, rows["window"][1:] != rows["window"][:-1]])
    copies = np.diff(first, append=len(rows))
    chosen = np.repeat(copies > 1, copies)
    out = np.zeros(np.count_nonzero(chosen), _PLACE)
    out["at"] = rows["at"][chosen]
    return _dealt_by_text(out, keys[chosen], fragments)


def _gather_windows(table: pa.Table) -> pa.RecordBatch:
    """The ranges that neighbouring windows of a text form; a text may come from several tasks, its equal places are one."""
    rows, keys = _unpack(table, _PLACE)
    order = np.lexsort((rows["at"], keys))
    at, keys = rows["at"][order].astype(np.int64), keys[order]
    first = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]) | (at[1:] > at[:-1] + 1)])
    return _by_text(keys[first], at[first], at[np.append(first[1:] - 1, len(at) - 1)], np.full(len(first), 2))


def _covered(ranges: list[bytes], length: int) -> np.ndarray:
    """Maximal runs of removed bytes, as rows of start and end, from ranges of repeated window starts."""
    r = np.frombuffer(b"".join(ranges), "<u4").reshape(-1, 2).astype(np.int64)
    r = r[np.argsort(r[:, 0], kind="stable")]
    end = np.maximum.accumulate(r[:, 1] + length) if len(r) else r[:, 1]
    first = np.flatnonzero(np.r_[True, r[1:, 0] > end[:-1]]) if len(r) else np.zeros(0, np.int64)
    return np.stack([r[first, 0], end[np.append(first[1:] - 1, len(r) - 1)]], axis=1) if len(r) else np.zeros((0, 2), np.int64)


def repeated_spans(docs: DataFrame, text_column: str = "text", length: int = LENGTH) -> DataFrame:
    """For each distinct text with repeats: ``key`` (``xxhash64`` of the text) and ``spans``, the maximal runs of repeated bytes."""
    gram = min(GRAM, length)
    rows = docs.select(F.xxhash64(text_column).alias("key"), F.col(text_column).alias("text")).where(F.octet_length("text") >= length)
    fragments = max(1, math.ceil(text_bytes(rows, "text") / (length - gram + 2) * 2 / FRAGMENT_ROWS))

    def find_anchors(batches):
        for batch in text_parts(batches, "text"):
            keys, copies = np.unique(numbers(batch, "key"), return_counts=True)
            texts = dict(zip(batch.column("key").to_pylist(), strings(batch, "text"), strict=True))
            found = []
            for k, (key, n) in enumerate(zip(keys.tolist(), copies.tolist(), strict=True)):
                own = anchors(texts[key], length, gram)
                own["text"] = k
                found += [own] * min(n, 2)  # two copies show as well as thousands that a text repeats
            found = np.concatenate(found)
            yield _pack(found, keys, found["gram"], fragments)

    packed = "fragment int, rows binary, keys array<long>"
    ranges = "key long, windows long, asked binary, ranges binary"
    first = map_groups(rows.mapInArrow(find_anchors, packed), ["fragment"], fragments, lambda table: _refine_grams(table, fragments), packed)
    first = written(map_groups(first, ["fragment"], fragments, _gather_ranges, ranges), "substring-anchors")
    asked = first.where("windows > 0").select("key", "asked")

    window_fragments = max(1, math.ceil((first.agg(F.sum("windows")).first()[0] or 0) / FRAGMENT_ROWS))

    def find_windows(batches):
        for batch in text_parts(batches, "text", 1 << 20):
            texts, found = {}, []
            for key, text, ranges_asked in zip(batch.column("key").to_pylist(), strings(batch, "text"), batch.column("asked").to_pylist(), strict=True):
                if key in texts:
                    continue
                number = texts.setdefault(key, len(texts))
                wanted = np.frombuffer(ranges_asked, "<u4").reshape(-1, 2).astype(np.int64)
                sizes = wanted[:, 1] - wanted[:, 0] + 1
                at = np.arange(sizes.sum()) + np.repeat(wanted[:, 0] - np.cumsum(sizes) + sizes, sizes)
                out = np.zeros(len(at), _WINDOW)
                out["window"], out["at"], out["text"] = prefix_ids(text, length)[at], at, number
                found.append(out)
            if found:
                found = np.concatenate(found)
                yield _pack(found, np.fromiter(texts, np.int64, len(texts)), found["window"], window_fragments)

    asked = looked_up(asked, "substring-asked", 16 + F.octet_length("asked"))
    texts = rows.join(asked, "key").mapInArrow(find_windows, packed)
    second = map_groups(texts, ["fragment"], window_fragments, lambda table: _refine_windows(table, window_fragments), packed)
    second = map_groups(second, ["fragment"], window_fragments, _gather_windows, ranges)
    both = first.select("key", "ranges").unionByName(second.select("key", "ranges")).groupBy("key").agg(F.collect_list("ranges").alias("ranges"))

    def merge(batches):
        for batch in batches:
            spans = [_covered(parts, length).tolist() for parts in batch.column("ranges").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(spans, pa.list_(pa.list_(pa.int64())))], ["key", "spans"])

    return both.mapInArrow(merge, "key long, spans array<array<long>>").where("size(spans) > 0")


def remove_repeated_substrings(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = LENGTH) -> DataFrame:
    """``docs`` with ``kept`` (the remaining bytes) and ``spans`` (start and end of each removed run) added."""
    docs = docs.drop("kept", "spans")
    names = docs.columns
    key, found_spans = free_name(docs, "key"), free_name(docs, "found_spans")
    keyed = docs.withColumn(key, F.xxhash64(text_column))
    spans = looked_up(repeated_spans(docs, text_column, length).select(F.col("key").alias(key), F.col("spans").alias(found_spans)), "substring-spans", 16 + 40 * F.size(found_spans))

    def cut(batches):
        for batch in text_parts(batches, text_column):
            kept, removed = [], []
            for text, runs in zip(strings(batch, text_column), batch.column(found_spans).to_pylist(), strict=True):
                runs = runs or []
                edges = [0, *(x for run in runs for x in run), len(text or b"")]
                kept.append(b"".join((text or b"")[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
                removed.append(runs)
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in range(len(names))), pa.array(kept, pa.binary()), pa.array(removed, pa.list_(pa.list_(pa.int64())))],
                                             [*names, "kept", "spans"])

    schema = docs.withColumns({"kept": F.lit(None).cast("binary"), "spans": F.lit(None).cast("array<array<long>>")}).schema
    return keyed.join(spans, key, "left").select(*names, found_spans).mapInArrow(cut, schema)
