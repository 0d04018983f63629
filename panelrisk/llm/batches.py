"""Helpers for operators that work on Arrow batches inside Spark tasks."""

from __future__ import annotations

import contextlib
import ctypes
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelrisk.sources.tables import shared_folder

BROADCAST_BYTES = 64 << 20


def strings(batch: pa.RecordBatch | pa.Table, column: str) -> list[bytes | None]:
    """A text or binary column as UTF-8 bytes, nulls as None."""
    return batch.column(column).cast(pa.large_binary()).to_pylist()


def numbers(batch: pa.RecordBatch | pa.Table, column: str, kind=np.int64) -> np.ndarray:
    """A numeric column without nulls as a numpy array."""
    values = batch.column(column)
    values = values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
    return np.asarray(values.to_numpy(zero_copy_only=False)).astype(kind, copy=False)


def text_slices(batch: pa.RecordBatch, column: str, size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """A batch cut into slices with about ``size`` bytes of text each; a longer text comes alone or last."""
    total = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < batch.num_rows:
        end = max(at + 1, int(np.searchsorted(total, (total[at - 1] if at else 0) + size)))
        yield batch.slice(at, end - at)
        at = end


def text_parts(batches: Iterator[pa.RecordBatch], column: str, size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The slices of all batches of a task; afterwards, memory no longer needed goes back to the system.

    Workers serve many tasks.  Without this each would hold its highest use while later steps need room.
    """
    for batch in batches:
        yield from text_slices(batch, column, size)
    pa.default_memory_pool().release_unused()
    with contextlib.suppress(OSError, AttributeError):  # only the GNU library has it
        ctypes.CDLL(None).malloc_trim(0)


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Tables of the rows that are equal in ``keys``, from batches in which such rows are neighbours.

    Unlike a grouped apply, many small groups cost no call from the JVM each.
    """
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        cols = [numbers(batch, k) for k in keys]
        change = np.zeros(batch.num_rows, bool)
        for c in cols:
            change[1:] |= c[1:] != c[:-1]
        first = tuple(int(c[0]) for c in cols)
        if held and first != last:
            yield pa.Table.from_batches(held)
            held = []
        cuts = [0, *np.flatnonzero(change).tolist(), batch.num_rows]
        for a, b in zip(cuts[:-2], cuts[1:-1], strict=True):
            yield pa.Table.from_batches([*held, batch.slice(a, b - a)])
            held = []
        held.append(batch.slice(cuts[-2], cuts[-1] - cuts[-2]))
        last = tuple(int(c[-1]) for c in cols)
    if held:
        yield pa.Table.from_batches(held)


def map_groups(df: DataFrame, keys: list[str], parts: int, function: Callable[[pa.Table], pa.RecordBatch | None],
               schema: str) -> DataFrame:
    """Bring rows with equal ``keys`` (integers) together and call ``function`` on each group's table."""

    def run(batches):
        for table in sorted_groups(batches, keys):
            out = function(table)
            if out is not None and out.num_rows:
                yield out

    return df.repartition(parts, *keys).sortWithinPartitions(*keys).mapInArrow(run, schema)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it; Spark ignores case in names."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def text_bytes(docs: DataFrame, column: str) -> int:
    """The total length of a text column in bytes, from which jobs derive how finely to split their work."""
    return docs.select(F.sum(F.octet_length(column))).first()[0] or 0


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as Parquet under the shared checkpoint folder and read again; cuts the lineage."""
    spark = df.sparkSession
    path = os.path.join(shared_folder(spark, purpose), "table")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def looked_up(df: DataFrame, purpose: str, row_bytes: Column | int = 16) -> DataFrame:
    """A table to join with texts: written once, measured, and broadcast if it is small enough, so that the texts stay where they are.

    ``row_bytes`` is the size of a row.  A table beyond ``BROADCAST_BYTES`` is joined by a shuffle of both sides.
    """
    table = written(df, purpose)
    size = table.agg(F.sum(row_bytes if isinstance(row_bytes, Column) else F.lit(row_bytes))).first()[0] or 0
    return F.broadcast(table) if size <= BROADCAST_BYTES else table
