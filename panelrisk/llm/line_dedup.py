"""Remove passages of several lines that occur more than once in a corpus.

Lines are hashed, and a rolling hash over neighbouring line hashes decides
where a chunk ends.  The boundaries depend on the lines around them only, so
equal passages are cut alike wherever they stand.  Chunks of several lines
with equal hashes are compared byte by byte with their first occurrence,
which stays; true repeats are cut out.

Chunks rarely end where a repeated passage does.  Pairs of neighbouring lines
that lie in no repeated chunk are therefore compared in the same way: they
extend the cuts to the edges of a passage and find passages without a chunk
of their own.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelrisk.llm.batches import free_name, looked_up, strings, text_parts, written
from panelrisk.llm.hashing import has_words, mix, sequence_hashes, string_hashes

ROLLING_LINES = 2
MEAN_LINES = 4


def _text_lines(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """The lines of several texts: text number, start, end, hash and whether the line is blank.

    Blank lines belong to the line before them and do not change its hash; only a text's first line can be blank.
    """
    data = b"".join(texts)
    begin = np.cumsum([0, *map(len, texts)])
    starts = np.union1d(begin, np.flatnonzero(np.frombuffer(data, np.uint8) == 10) + 1)[:-1]  # the last one is the end of the data
    if not len(starts):
        return (starts,) * 5
    ends = np.append(starts[1:], len(data))
    owner = np.searchsorted(begin, starts, side="right") - 1
    blank = ~has_words(data, starts)
    own = ~blank | np.r_[True, owner[1:] != owner[:-1]]
    starts, ends, owner, blank = starts[own], ends[own], owner[own], blank[own]
    lines = string_hashes(data, starts, ends - starts - (np.frombuffer(data, np.uint8)[ends - 1] == 10))  # a text's last line may lack its end mark
    return owner, starts - begin[owner], np.append(starts[1:], len(data)) - begin[owner], lines, blank


def line_chunks(texts: list[bytes], mean_lines: int = MEAN_LINES, rolling: int = ROLLING_LINES) -> tuple[np.ndarray, ...]:
    """The chunks of several texts: text number, start, end, hash and count of lines that are not blank; a chunk includes its last line's end mark."""
    owner, starts, ends, lines, blank = _text_lines(texts)
    if not len(starts):
        return (starts,) * 5
    number = np.arange(len(lines))
    opens = np.r_[True, owner[1:] != owner[:-1]]
    before = number - number[opens][np.cumsum(opens) - 1]  # lines of the same text before each line
    cut = np.zeros(len(lines), bool)
    if len(lines) >= rolling:
        cut[rolling - 1:] = sequence_hashes(lines, rolling) % np.uint64(mean_lines) == 0
    first = np.flatnonzero(opens | np.r_[False, (cut & (before >= rolling - 1))[:-1]])
    count = np.diff(first, append=len(lines))
    place = number - np.repeat(first, count)
    hashes = mix(np.add.reduceat(mix(lines + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), first))
    return owner[first], starts[first], ends[first + count - 1], hashes, np.add.reduceat((~blank).astype(np.int64), first)


def line_pairs(texts: list[bytes], cuts: list[list[dict] | None]) -> tuple[np.ndarray, ...]:
    """Neighbouring lines that do not lie inside one of their text's ``cuts``: text number, start, end and hash."""
    owner, starts, ends, lines, blank = _text_lines(texts)
    if len(lines) < 2:
        return (starts[:0],) * 4
    begin = np.cumsum([0, *map(len, texts)])
    known = np.array([(begin[k] + x["start"], begin[k] + x["end"]) for k, found in enumerate(cuts) for x in found or ()], np.int64).reshape(-1, 2)
    known = np.vstack([[[-1, -1]], known])
    start, end = begin[owner[:-1]] + starts[:-1], begin[owner[1:]] + ends[1:]
    inside = end <= known[np.searchsorted(known[:, 0], start, side="right") - 1, 1]
    pair = np.flatnonzero((owner[1:] == owner[:-1]) & ~blank[:-1] & ~blank[1:] & ~inside)
    return owner[pair], starts[pair], ends[pair + 1], sequence_hashes(lines, 2)[pair]


def _cut_out(batches):
    """The bytes of the wanted pieces of each text, without blank lines and the last line's end mark."""
    for part in text_parts(batches, "text"):
        rows = [(row, x["hash"], x["start"], x["end"], b"\n".join(line for line in text[x["start"]:x["end"]].split(b"\n") if line.strip()))
                for row, text, found in zip(part.column("row").to_pylist(), strings(part, "text"), part.column("pieces").to_pylist(), strict=True) for x in found]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), [*[pa.int64()] * 4, pa.binary()], strict=True)],
                                         ["row", "hash", "start", "end", "piece"])


def _later_copies(rows: DataFrame, pieces_of: Callable[[pa.RecordBatch], tuple[np.ndarray, ...]]) -> DataFrame:
    """Pieces of texts that equal an earlier piece, as ``row, start, end``.

    ``pieces_of`` gives the text number, start, end and hash of the pieces of a batch of ``rows``.
    """

    def cut(batches):
        for part in text_parts(batches, "text"):
            text, start, end, h = pieces_of(part)
            if len(text):
                own = part.select(["row", "id"]).take(pa.array(text))
                yield pa.RecordBatch.from_arrays([*own.columns, *(pa.array(x.astype(np.int64)) for x in (h.view(np.int64), start, end))],
                                                 ["row", "id", "hash", "start", "end"])

    pieces = written(rows.mapInArrow(cut, "row long, id long, hash long, start long, end long"), "line-pieces")
    repeated = looked_up(pieces.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash"), "line-hashes", 8)
    again = pieces.join(repeated, "hash")
    place = F.struct(F.col("id").isNull().alias("unnamed"), "id", "row", "start", "end")
    first = written(again.groupBy("hash").agg(F.min(place).alias("first")).select("hash", "first.row", "first.start", "first.end"), "line-firsts")

    def texts_of(wanted: DataFrame, purpose: str) -> DataFrame:
        wanted = wanted.groupBy("row").agg(F.collect_set(F.struct("hash", "start", "end")).alias("pieces"))
        wanted = looked_up(wanted, purpose, 16 + 24 * F.size("pieces"))
        return rows.join(wanted, "row").select("row", "text", "pieces").mapInArrow(_cut_out, "row long, hash long, start long, end long, piece binary")

    # rows that agree in id and text bring the same piece several times
    kept = texts_of(first, "lines-first").dropDuplicates(["hash"]).select("hash", F.col("piece").alias("kept"))
    kept = looked_up(kept, "lines-kept", 16 + F.octet_length("kept"))
    others = again.join(first, ["hash", "row", "start"], "left_anti")
    return texts_of(others, "lines-again").join(kept, "hash").where("piece = kept").select("row", "start", "end")


def repeated_line_chunks(rows: DataFrame, mean_lines: int = MEAN_LINES) -> DataFrame:
    """Passages to cut per row, as ``row, cuts`` with ``cuts`` a sorted array of ``(start, end)`` byte positions, which may overlap.

    ``rows`` has ``row`` (a key), ``id`` (the smallest id keeps its passage) and ``text``.
    """

    def chunks(part):
        *found, count = line_chunks([x or b"" for x in strings(part, "text")], mean_lines)
        return tuple(x[count > 1] for x in found)

    def pairs(part):
        return line_pairs([x or b"" for x in strings(part, "text")], part.column("cuts").to_pylist())

    def by_row(cuts: DataFrame) -> DataFrame:
        return cuts.groupBy("row").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("cuts"))

    whole = written(_later_copies(rows, chunks), "line-chunks")
    # a pair inside a repeated chunk has an earlier copy in the chunk's first occurrence, so the first copy of every pair is still compared
    rest = rows.join(looked_up(by_row(whole), "line-chunk-cuts", 16 + 16 * F.size("cuts")), "row", "left")
    return by_row(whole.unionByName(_later_copies(rest, pairs)))


def remove_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", mean_lines: int = MEAN_LINES) -> DataFrame:
    """``docs`` with repeated passages cut from the text, and ``lines_removed`` added.

    A line goes if it and a neighbour stand together earlier: in a document with a smaller id (rows without an id
    come last) or further up in the same one.  The first occurrence of each line therefore stays.  Single lines
    between others are never cut, however often they occur.  Blank lines do not count and go with the line before
    them.  Null and empty texts stay as they are.  Rows that agree in id and text count as one document and are
    treated alike.
    """
    docs = docs.drop("lines_removed")
    names = docs.columns
    row, found_cuts = free_name(docs, "row"), free_name(docs, "cuts")
    keyed = docs.withColumn(row, F.xxhash64(F.col(id_column).cast("long"), text_column))
    cuts = repeated_line_chunks(keyed.select(F.col(row).alias("row"), F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")), mean_lines)

    def clean(batches):
        at = names.index(text_column)
        for batch in text_parts(batches, text_column):
            texts, removed = [], []
            for text, found in zip(strings(batch, text_column), batch.column(found_cuts).to_pylist(), strict=True):
                kept, last, lines = [], 0, 0
                for x in found or ():
                    if x["end"] > last:
                        kept.append(text[last:x["start"]])
                        lines += text.count(b"\n", max(last, x["start"]), x["end"] - 1) + 1
                        last = x["end"]
                texts.append(text if not found else b"".join([*kept, text[last:]]))
                removed.append(lines)
            columns = [batch.column(i) for i in range(len(names))]
            columns[at] = pa.array(texts, pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([*columns, pa.array(removed, pa.int64())], [*names, "lines_removed"])

    cuts = looked_up(cuts.select(F.col("row").alias(row), F.col("cuts").alias(found_cuts)), "line-cuts", 16 + 16 * F.size(found_cuts))
    joined = keyed.join(cuts, row, "left")
    return joined.select(*names, found_cuts).mapInArrow(clean, docs.withColumn("lines_removed", F.lit(0).cast("long")).schema)
