"""Pack tokenised documents into training sequences by vector best-fit.

A sequence has three capacities: tokens, documents and attention cost (the
sum of squared piece lengths, as each piece attends to itself only).  Pieces
are placed in order of falling size, each into the open sequence that fits it
under every capacity and scores best: by the smallest weighted norm of what
would be left, or by the largest weighted dot product of the piece with what
is free.

Pieces are dealt at random into groups that one task packs at a time, so work
and memory per task stay the same at every corpus size.  Sequences that stay
badly filled are opened again and their pieces mixed with those of other
groups; this repeats while it saves sequences.
"""

from __future__ import annotations

import math
import os
import zlib
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelrisk.llm.batches import map_groups, numbers, text_slices, written

GROUP_PIECES = 16_384
_CACHED_WORDS = 1_000_000


@dataclass(frozen=True)
class Capacity:
    """What one sequence may hold, and how much each kind of free room counts in the choice of a sequence."""

    tokens: int = 2048
    documents: int = 2048
    attention: int = 2048 * 2048
    weights: tuple[float, float, float] = (1.0, 0.0, 0.0)
    rule: str = "residual-norm"  # or "dot-product"

    def __post_init__(self):
        if min(self.tokens, self.documents, self.attention) < 1 or self.rule not in ("residual-norm", "dot-product"):
            raise ValueError(f"unusable capacity: {self}")

    @property
    def piece_tokens(self) -> int:
        """The longest piece that an empty sequence takes."""
        return min(self.tokens, math.isqrt(self.attention))


class WordTokenizer:
    """Token ids of whole texts, with the ids of each word kept between texts.

    Holds for tokenizers that split at white space before anything else and ignore case, which makes a
    text's ids the ids of its words in a row.  Texts that might hold a special token are encoded as they are.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.clear()

    def clear(self) -> None:
        self.words: dict[bytes, int] = {}
        self.ids, self.ends = np.zeros(1 << 20, np.uint32), np.zeros(1 << 16, np.int64)  # ends[k] is where word k - 1 ends

    def _learn(self, new: list[bytes]) -> None:
        found = [x.ids for x in self.tokenizer.encode_batch_fast([w.decode() for w in new], add_special_tokens=False)]
        at, sizes = len(self.words), np.fromiter(map(len, found), np.int64, len(found))
        ends = self.ends[at] + np.cumsum(sizes)
        while at + len(new) >= len(self.ends):
            self.ends = np.concatenate([self.ends, np.zeros_like(self.ends)])
        while ends[-1] > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ids[self.ends[at]:ends[-1]] = np.fromiter(chain.from_iterable(found), np.uint32, int(sizes.sum()))
        self.ends[at + 1:at + 1 + len(new)] = ends
        self.words.update(zip(new, range(at, at + len(new)), strict=True))

    def encode_all(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text of an array without nulls."""
        words = pc.ascii_split_whitespace(pc.if_else(pc.string_is_ascii(texts), pc.ascii_lower(texts), texts))
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.cast(pa.large_binary()).to_pylist()
        new = [w for w in distinct if w not in self.words]
        if new and len(self.words) + len(new) > _CACHED_WORDS:
            self.clear()
            new = distinct
        if new:
            self._learn(new)
        known = np.fromiter(map(self.words.__getitem__, distinct), np.int64, len(distinct))[coded.indices.to_numpy()]
        starts, ends = self.ends[known], self.ends[known + 1]
        after = np.concatenate([[0], np.cumsum(ends - starts)])
        flat = self.ids[np.arange(after[-1]) + np.repeat(starts - after[:-1], ends - starts)]
        bounds = after[np.concatenate([[0], np.cumsum(pc.list_value_length(words).to_numpy())])]
        out = [flat[a:b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
        for mark in self.special:
            for k in np.flatnonzero(pc.match_substring(texts, mark).to_numpy(zero_copy_only=False)).tolist():
                out[k] = np.array(self.tokenizer.encode(texts[k].as_py(), add_special_tokens=False).ids, np.uint32)
        return out


@lru_cache(maxsize=1)
def _tokenizer(definition: str) -> WordTokenizer:
    """One tokenizer for all tasks of a worker process, so that later ones find most words known."""
    return WordTokenizer(definition)


def tokenised_pieces(docs: DataFrame, vocabulary: str, piece_tokens: int, end_token: int = 0, id_column: str = "doc_id",
                     text_column: str = "text", with_ids: bool = False) -> DataFrame:
    """Token pieces of each document: ``doc_id, piece, start, length, ids_crc32`` and, if asked for, ``ids``.

    ``vocabulary`` is the path of a tokenizer file, read once on the driver.  ``end_token`` follows every
    document; a null or empty text is that token alone.  Only documents longer than ``piece_tokens`` are cut.
    """
    with open(vocabulary, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<long>" * with_ids

    def run(batches):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = _tokenizer(definition.value)
        for batch in batches:
            rows = []
            encoded = (ids for part in text_slices(batch, "text") for ids in tokenizer.encode_all(part.column("text").fill_null("")))
            for doc, ids in zip(batch.column("doc_id").to_pylist(), encoded, strict=True):
                ids = np.append(ids, np.uint32(end_token)).astype("<u4")
                for piece, start in enumerate(range(0, len(ids), piece_tokens)):
                    part = ids[start:start + piece_tokens]
                    rows.append((doc, piece, start, len(part), zlib.crc32(part.tobytes()), *([part.tolist()] if with_ids else [])))
            columns = list(zip(*rows, strict=True))
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64())]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
            if columns:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=False)], names[:len(columns)])

    return docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")).mapInArrow(run, schema)


def best_fit(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """The bin and the offset in it of each piece; bins are numbered from 0."""
    limits = np.array([capacity.tokens, capacity.documents, capacity.attention], np.float64)
    weights = np.array(capacity.weights, np.float64) / limits**2
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    order = np.argsort(-lengths, kind="stable")
    smallest = int(lengths.min()) if len(lengths) else 0
    free, number = np.zeros((3, len(lengths))), np.zeros(len(lengths), np.int64)  # the open sequences come first
    opened = used = 0
    for k, i in enumerate(order.tolist()):
        need = np.array([lengths[i], 1.0, float(lengths[i]) ** 2])
        room = free[:, :used]
        fits = np.flatnonzero((room[0] >= need[0]) & (room[1] >= need[1]) & (room[2] >= need[2]))
        if len(fits):
            left = room[:, fits]
            if capacity.rule == "dot-product":
                at = fits[np.argmax(weights @ (left * need[:, None]))]
            else:
                at = fits[np.argmin(weights @ (left - need[:, None]) ** 2)]
        else:
            at, used = used, used + 1
            free[:, at], number[at] = limits, opened
            opened += 1
        bins[i], offsets[i] = number[at], capacity.tokens - free[0, at]
        free[:, at] -= need
        if free[0, at] < smallest or free[1, at] < 1 or free[2, at] < smallest**2:  # closed: the last open one takes its place
            used -= 1
            free[:, at], number[at] = free[:, used], number[used]
    return bins, offsets


def pack_pieces(pieces: DataFrame, capacity: Capacity = Capacity(), group_pieces: int = GROUP_PIECES, well_filled: float = 0.97,
                least_saved: float = 0.002) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a table of pieces with a ``length`` column.

    Every piece gets a place; a null length or one that no empty sequence takes is an error.  Sequence ids are
    arbitrary.  Pieces of one sequence follow each other without gaps from offset 0.  An empty table stays empty.
    """
    longest = capacity.piece_tokens

    def run(table: pa.Table) -> pa.RecordBatch:
        lengths = numbers(table, "length")
        if table.column("length").null_count or lengths.min() < 0 or lengths.max() > longest:
            raise ValueError(f"pieces must have 0 to {longest} tokens")
        bins, offsets = best_fit(lengths, capacity)
        filled = np.bincount(bins, lengths)
        table = table.drop_columns(["sequence_id", "offset", "filled"]).append_column("sequence_id", pa.array((numbers(table, "pack_group") << 24) + bins))
        table = table.append_column("offset", pa.array(offsets)).append_column("filled", pa.array(filled[bins].astype(np.int64)))
        return table.select(names).combine_chunks().to_batches()[0]

    open_ones = pieces.withColumns({"sequence_id": F.lit(None).cast("long"), "offset": F.lit(None).cast("long"), "filled": F.lit(0).cast("long"), "pack_group": F.lit(0).cast("long")})
    names, schema = open_ones.columns, open_ones.schema.simpleString()[7:-1]
    done, base, sequences = [], 0, None
    while True:
        size = open_ones.count()
        groups = max(1, math.ceil(size / group_pieces))
        # a fresh random deal each time; rows that are equal in all columns may share a group
        dealt = open_ones.withColumn("pack_group", F.pmod(F.xxhash64(*pieces.columns, F.lit(base)), F.lit(groups)) + base)
        packed = written(map_groups(dealt, ["pack_group"], groups, run, schema), "packed")
        base += groups
        now = packed.where("offset = 0").agg(F.countDistinct("sequence_id")).first()[0]
        loose = packed.where(F.col("filled") < well_filled * capacity.tokens)
        if groups == 1 or sequences is not None and now > sequences * (1 - least_saved):
            done.append(packed)
            break
        done.append(packed.where(F.col("filled") >= well_filled * capacity.tokens))
        sequences = loose.where("offset = 0").agg(F.countDistinct("sequence_id")).first()[0]
        open_ones = loose
        if not sequences:
            break
    result = done[0]
    for part in done[1:]:
        result = result.unionByName(part)
    return result.drop("filled", "pack_group")


def pack_documents(docs: DataFrame, vocabulary: str, capacity: Capacity = Capacity(), end_token: int = 0, id_column: str = "doc_id",
                   text_column: str = "text", with_ids: bool = False) -> DataFrame:
    """Tokenise all documents and pack their pieces: one row per piece with its sequence and offset.

    Null and empty texts are packed as one end token.  Repeated rows are packed each on its own.
    """
    pieces = written(tokenised_pieces(docs, vocabulary, capacity.piece_tokens, end_token, id_column, text_column, with_ids), "pieces")
    return pack_pieces(pieces, capacity)
