"""Find short texts inside long ones with MinHash sketches and SQL functions only.

A text's word shingles are hashed, and the hash range is cut into bins, a
fixed number per shingle.  The smallest hash of each bin is kept (one
permutation MinHash).  The number of bins follows the size of the long text,
so a shingle of the short text survives there with the same probability
whatever the length of what surrounds it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelrisk.llm.batches import looked_up

SHINGLE_WORDS = 5
BROADCAST_ROWS = 1_000_000


def word_shingles(words: Column, size: int = SHINGLE_WORDS) -> Column:
    """The hash of each run of ``size`` words in order; fewer words give one hash of them all, none an empty array.

    ``words`` should be a column of its own, not an expression, so that it is computed once per row.
    """
    n = F.size(words)
    many = F.transform(F.sequence(F.lit(0), n - size), lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(size)]))
    return F.when(n >= size, many).when(n > 0, F.array(F.xxhash64(words))).otherwise(F.array().cast("array<long>"))


def once(value: Column) -> Column:
    """``value``, computed once per row: the optimiser copies plain expressions into filters and lambdas, where they would run per element."""
    return F.when(F.monotonically_increasing_id() >= 0, value)


def split_words(text: Column) -> Column:
    """Lower-cased runs of letters and digits; null gives an empty array."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def bins_per_shingle(shared: int, miss: float) -> int:
    """The smallest power of two of bins per shingle at which ``shared`` common shingles are all lost with probability ``miss`` at most."""
    for k in range(-1, 30):
        load = 2.0**-k
        if (1 + math.expm1(-load) / load) ** shared <= miss:
            break
    return k


def bin_minima(hashes: Column, log_bins: Column) -> Column:
    """The smallest hash of each of ``2**log_bins`` bins of the hash range that has any, from a sorted array of hashes."""
    place = lambda h: F.call_function("shiftright", h, F.lit(64) - log_bins)
    return F.filter(hashes, lambda h, i: (i == 0) | (place(h) != place(F.get(hashes, i - 1))))


def shingle_index(items: DataFrame, key: str, text: str) -> DataFrame:
    """``item`` and its sorted distinct ``item_shingles``; items without words are left out, repeated rows count once."""
    words = items.select(F.col(key).alias("item"), once(split_words(F.col(text))).alias("w")).where("size(w) > 0 and item is not null")
    return words.select("item", F.sort_array(F.array_distinct(word_shingles(F.col("w")))).alias("item_shingles")).distinct()


def small(table: DataFrame, rows: int) -> DataFrame:
    """Mark a table for broadcasting if its counted size allows; a larger one is joined by shuffling."""
    return F.broadcast(table) if rows <= BROADCAST_ROWS else table


def contained(texts: DataFrame, items: DataFrame, threshold: float = 0.75, miss: float = 1e-6, window: int | None = None,
              overlap: int = 0) -> DataFrame:
    """Items of which a text holds at least ``threshold`` of the shingles: ``id, start, item, item_size, shared``.

    ``texts`` has ``id`` and ``text``, ``items`` comes from :func:`shingle_index`.  With ``window``, texts are cut
    into windows of so many shingles that overlap by ``overlap``, and ``start`` is where the window begins;
    otherwise a text is one window.  Candidates are found by sketches and verified on all shingles.
    """
    sizes = items.agg(F.min(F.ceil(threshold * F.size("item_shingles"))), F.sum(F.size("item_shingles")), F.count("*")).first()
    extra, total, count = bins_per_shingle(int(sizes[0] or 1), miss), int(sizes[1] or 0), sizes[2]
    index = small(items.select("item", F.explode("item_shingles").alias("shingle")), total)

    def windows(rows: DataFrame) -> DataFrame:
        rows = rows.withColumn("w", once(split_words(F.col("text"))))
        return rows.withColumn("s", once(word_shingles(F.col("w")))).drop("w", "text")

    cut = windows(texts.where("id is not null"))
    if window:
        starts = F.sequence(F.lit(0), F.greatest(F.size("s") - 1 - overlap, F.lit(0)), F.lit(window - overlap))
        # neighbours are cut from one row, which is sent nowhere
        cut = cut.select("id", F.explode(F.transform(starts, lambda a: F.struct(a.alias("start"), F.slice("s", a + 1, F.lit(window)).alias("s")))).alias("x")).select("id", "x.start", "x.s")
    else:
        cut = cut.withColumn("start", F.lit(0))
    sorted_ = cut.select("id", "start", once(F.sort_array("s")).alias("s")).where("size(s) > 0")
    # texts are partitioned by size: the bins of a class are a multiple of its largest size
    log_bins = F.least(F.ceil(F.log2(F.size("s"))).cast("int") + extra, F.lit(62))
    sketch = sorted_.select("id", "start", F.explode(bin_minima(F.col("s"), F.greatest(log_bins, F.lit(1)))).alias("shingle"))
    found = sketch.join(index, "shingle").select("id", "start", "item").distinct()
    found = looked_up(found, "contained", 256)

    check = windows(texts.join(found, "id")).join(small(items, total), "item")
    part = F.slice("s", F.col("start") + 1, F.lit(window)) if window else F.col("s")
    shared = F.size(F.array_intersect(part, F.col("item_shingles")))
    return (check.select("id", "start", "item", F.size("item_shingles").alias("item_size"), shared.alias("shared"))
            .where(F.col("shared") >= threshold * F.col("item_size")))
