"""Language identification by prediction with partial matching (PPM).

For each language a tree of byte contexts up to three bytes long holds how
often each byte followed.  A byte costs ``-log2`` of its share in the longest
known context, or that context's escape cost plus the cost in the next shorter
one.  The statistics are frozen after training, so a text's code length is an
exact sum of table entries, and the language with the shortest code wins.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelrisk.llm.batches import free_name, looked_up, strings, text_parts

UNKNOWN = "und"
_BLOCK = 1 << 20
_SPARE_BITS = 100  # short texts vary: so much more is allowed to any text


@dataclass(frozen=True)
class ContextModel:
    """Code lengths in bits: ``bits[node[three classes before] * classes + class]`` has one column per language."""

    languages: tuple[str, ...]
    byte_class: bytes  # the class of each byte; bytes rare in training share class 0
    classes: int
    node: np.ndarray
    bits: np.ndarray
    usual: np.ndarray  # bits per byte that each language's model needs for the texts it learned from

    def code_lengths(self, text: bytes) -> np.ndarray:
        """Bits that each language's model needs for the whole text, worked in blocks of bounded size."""
        total = np.zeros(len(self.languages))
        for start in range(0, len(text), _BLOCK):
            before = text[max(0, start - 3):start].rjust(3, b" ")
            c = np.frombuffer((before + text[start:start + _BLOCK]).translate(self.byte_class), np.uint8).astype(np.int32)
            context = (c[:-3] * self.classes + c[1:-2]) * self.classes + c[2:-1]
            total += self.bits.take(self.node.take(context) * self.classes + c[3:], axis=0).sum(axis=0, dtype=np.float64)
        return total


def _escape(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Bits per following byte: by the counts in this context, else an escape (method C) and the shorter context's bits."""
    total, kinds = counts.sum(axis=-1, keepdims=True), (counts > 0).sum(axis=-1, keepdims=True)
    with np.errstate(divide="ignore", invalid="ignore"):
        seen, escaped = np.log2((total + kinds) / counts), np.log2((total + kinds) / kinds) + shorter
    return np.where(total == 0, shorter, np.where(counts > 0, seen, escaped)).astype(np.float32)


def train(labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text", language_column: str = "lang",
          texts_per_language: int = 1000, max_classes: int = 128, max_contexts: int = 8192) -> ContextModel:
    """Learn a model from labelled rows; rows with a null text or language teach nothing.

    At most ``texts_per_language`` rows of each language are used, chosen by a hash of their id and text.  Their whole texts are
    counted on the executors; the driver receives counts of four-byte strings only.  ``max_classes`` and
    ``max_contexts`` (of three bytes, the most frequent ones) bound the size of the model.
    """
    rows = (labelled.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(language_column).alias("lang"))
            .where("lang is not null and text is not null").withColumn("h", F.xxhash64("id", "text")))
    sizes = looked_up(rows.groupBy("lang").agg(F.count("*").alias("size")), "language-sizes", 64)
    # hashes are spread evenly: twice the share wanted holds the lowest ones, and no other text has to move
    low = rows.join(sizes, "lang").where(F.col("h") / 2.0**64 + 0.5 <= 2.0 * texts_per_language / F.col("size"))
    order = Window.partitionBy("lang").orderBy("h", "id")
    sample = low.withColumn("k", F.row_number().over(order)).where(F.col("k") <= texts_per_language).select("lang", "text")

    def count(batches):
        for batch in batches:
            found: dict[str, list[np.ndarray]] = {}
            for lang, text in zip(batch.column("lang").to_pylist(), strings(batch, "text"), strict=True):
                b = np.frombuffer(b"   " + text, np.uint8).astype(np.int64)
                found.setdefault(lang, []).append(((b[:-3] << 8 | b[1:-2]) << 8 | b[2:-1]) << 8 | b[3:])
            for lang, grams in found.items():
                gram, n = np.unique(np.concatenate(grams), return_counts=True)
                yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(gram), pa.string()), "gram": gram, "n": n.astype(np.int64)})

    counted = sample.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    languages = tuple(sorted(counted["lang"].unique()))
    gram, n = counted["gram"].to_numpy(np.int64), counted["n"].to_numpy(np.float64)
    of = np.searchsorted(np.array(languages, object), counted["lang"].to_numpy(object)) if languages else np.zeros(0, np.int64)
    common = np.argsort(-np.bincount(gram & 255, n, 256), kind="stable")[:max_classes - 1]
    common = np.sort(common[np.isin(common, gram & 255)])
    table = np.zeros(256, np.uint8)
    table[common] = np.arange(1, len(common) + 1)
    a = len(common) + 1
    c3, c2, c1, c0 = (table[gram >> s & 255].astype(np.int64) for s in (24, 16, 8, 0))
    context = (c3 * a + c2) * a + c1
    frequent = np.argsort(-np.bincount(context, n, a**3), kind="stable")[:max_contexts]
    frequent = frequent[np.isin(frequent, context)]
    node = np.tile(np.arange(a * a, dtype=np.int32), a)  # without a three-byte context the last two bytes count
    node[frequent] = a * a + np.arange(len(frequent))
    bits = np.empty(((a * a + len(frequent)) * a, len(languages)), np.float32)
    usual = np.zeros(len(languages))
    for k in range(len(languages)):
        own = of == k
        tally = lambda at, size: np.bincount(at[own], n[own], size)
        zero = _escape(tally(c0, a), np.full(a, 8.0))
        one = _escape(tally(c1 * a + c0, a * a).reshape(a, a), zero)
        two = _escape(tally((c2 * a + c1) * a + c0, a**3).reshape(a, a, a), one[None, :, :]).reshape(a * a, a)
        known = own & (node[context] >= a * a)
        three = np.bincount((node[context[known]] - a * a) * a + c0[known], n[known], len(frequent) * a).reshape(-1, a)
        bits[:, k] = np.concatenate([two, _escape(three, two[frequent % (a * a)])]).ravel()
        usual[k] = np.average(bits[node[context[own]] * a + c0[own], k], weights=n[own])
    return ContextModel(languages, table.tobytes(), a, node, bits, usual)


def identify_language(docs: DataFrame, model: ContextModel, text_column: str = "text", most: float | None = None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row, judged by its whole text alone.

    ``score`` is the winner's probability if all languages were equally likely before.  Texts that are null
    or have no letter, and all texts if the model knows no language, get ``und`` with score 0; ties go to
    the first language in alphabetical order.  With ``most``, so do texts in none of the languages: those that
    need more than ``most`` times the bits per byte of the winner's own texts, and 100 bits besides.  Existing columns of these two names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("lang_pred", "score")
    names = docs.columns
    letters_column = free_name(docs, "letters")

    def run(batches):
        for batch in text_parts(batches, text_column):
            best, sure = [], []
            for text, letters in zip(strings(batch, text_column), batch.column(letters_column).to_pylist(), strict=True):
                if not letters or not shared.value.languages:
                    best.append(UNKNOWN)
                    sure.append(0.0)
                    continue
                bits = shared.value.code_lengths(text)
                k = int(bits.argmin())
                if most is not None and bits[k] > most * shared.value.usual[k] * len(text) + _SPARE_BITS:
                    best.append(UNKNOWN)
                    sure.append(0.0)
                    continue
                best.append(shared.value.languages[k])
                sure.append(float(1 / np.exp2(np.maximum(bits[k] - bits, -1000)).sum()))
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in range(len(names))), pa.array(best, pa.string()), pa.array(sure, pa.float64())],
                                             [*names, "lang_pred", "score"])

    schema = docs.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema
    return docs.withColumn(letters_column, F.coalesce(F.col(text_column).rlike(r"\p{L}"), F.lit(False))).mapInArrow(run, schema)
