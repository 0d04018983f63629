"""Exact nearest vectors by inner product with a pivot-distance index.

Vectors are keyed by their nearest pivot and the distance to it.  Sorted by
this key they are cut into blocks, each an annulus around a pivot.  A query
first looks into its own annulus, which bounds how near a better vector must
be; by the triangle inequality only annuli within that distance of the
query's own distance to a pivot can hold one, and only these are searched.

A largest inner product is a smallest distance once every vector gets one more
component that makes all equally long (and queries get a zero there).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelrisk.llm.batches import numbers, strings, written

PIVOTS = 32
BLOCK_ROWS = 2048
_SLACK = 1e-6  # relative; keeps rounding from excluding an annulus


def _matrix(column, size: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.asarray(column.flatten().to_numpy(zero_copy_only=False), np.float64).reshape(-1, size)


def _best(scores: np.ndarray, ids: np.ndarray, own: np.ndarray, k: int, least: np.ndarray):
    """Per query (row) its ``k`` highest scores of at least ``least``, ties to smaller ids, never itself: rows, ids, scores."""
    rows, out_ids, out_scores = [], [], []
    for q in range(len(scores)):
        s = scores[q]
        floor = least[q]
        if len(s) > k + 1:  # one place more, as the query itself may be among them
            floor = max(floor, np.partition(s, len(s) - k - 1)[len(s) - k - 1])
        at = np.flatnonzero((s >= floor) & (ids != own[q]))
        at = at[np.lexsort((ids[at], -s[at]))[:k]]
        rows.append(np.full(len(at), own[q]))
        out_ids.append(ids[at])
        out_scores.append(s[at])
    return np.concatenate(rows), np.concatenate(out_ids), np.concatenate(out_scores)


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 20, id_column: str = "vec_id", vector_column: str = "embedding",
                       pivots: int = PIVOTS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The ``k`` highest inner products of each query with any other row: ``query_id, rank, vec_id, score``.

    ``is_query`` picks the queries.  Components should be whole numbers; scores are then exact up to 2**53.
    Equal scores rank by smaller id.  A query with fewer other rows gets them all.  Rows with a null id, a null
    vector, a null or non-finite component or another length than most vectors take no part.  Of rows that
    repeat an id and vector one counts.  ``pivots`` vectors, the first by hash of their id, serve as pivots; this
    affects speed only.
    """
    v = F.col("v")
    rows = (vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("v"), F.coalesce(is_query, F.lit(False)).alias("asks"))
            .where(F.col("id").isNotNull() & v.isNotNull() & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & (F.size(v) > 0)))
    sizes = rows.groupBy(F.size("v").alias("size")).agg(F.count("*").alias("n"), F.max(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x)).alias("longest"))
    common = sizes.orderBy(F.desc("n"), "size").first()
    result = "query_id long, vec_id long, score long"
    if common is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    size, longest = common["size"], common["longest"]
    rows = rows.where(F.size("v") == size).dropDuplicates(["id", "v"])
    chosen = np.array([r["v"] for r in rows.orderBy(F.xxhash64("id"), "id").select("v").limit(pivots).collect()], np.float64)
    lift = lambda m: np.sqrt(np.maximum(longest - (m * m).sum(axis=1), 0))
    centre = np.column_stack([chosen, lift(chosen)])

    def distances(m: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum((m * m).sum(axis=1)[:, None] + (centre * centre).sum(axis=1) - 2 * m @ centre.T, 0))

    def key(batches):
        for batch in batches:
            if batch.num_rows:
                m = _matrix(batch.column("v"), size)
                d = distances(np.column_stack([m, lift(m)]))
                near = d.argmin(axis=1)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(near.astype(np.int32)), pa.array(d[np.arange(len(d)), near])], ["id", "v", "asks", "pivot", "distance"])

    keyed = rows.mapInArrow(key, "id long, v array<double>, asks boolean, pivot int, distance double")

    def annuli(batches):
        """Pack neighbours of one pivot, search the block for its own queries and note how far each must look."""
        from pyspark import TaskContext

        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            pivot = numbers(batch, "pivot")
            cuts = np.flatnonzero(np.r_[True, pivot[1:] != pivot[:-1]]) if len(pivot) else pivot
            for a, b in zip(cuts.tolist(), [*cuts[1:].tolist(), len(pivot)], strict=True):
                for start in range(a, b, block_rows):
                    part = batch.slice(start, min(block_rows, b - start))
                    m, ids, d = _matrix(part.column("v"), size), numbers(part, "id"), numbers(part, "distance", np.float64)
                    asks = np.flatnonzero(part.column("asks").to_numpy(zero_copy_only=False))
                    q, own = m[asks], ids[asks]
                    least, low, high = np.full(len(q), -np.inf), np.zeros((0, len(centre))), np.zeros((0, len(centre)))
                    if len(q):
                        scores = q @ m.T
                        if len(m) > k:
                            others = np.where(ids[None, :] == own[:, None], -np.inf, scores)
                            least = np.partition(others, len(m) - k, axis=1)[:, len(m) - k]
                        reach = np.sqrt(np.maximum((q * q).sum(axis=1) + longest - 2 * least, 0)) * (1 + _SLACK) + _SLACK
                        to = distances(np.column_stack([q, np.zeros(len(q))]))
                        low, high = to - reach[:, None], to + reach[:, None]
                    number += 1
                    yield pa.RecordBatch.from_pydict({
                        "block": pa.array([number], pa.int64()), "pivot": pa.array([int(pivot[a])], pa.int32()), "near": [float(d.min())], "far": [float(d.max())],
                        "ids": pa.array([ids.tobytes()], pa.binary()), "m": pa.array([m.tobytes()], pa.binary()), "own": pa.array([own.tobytes()], pa.binary()),
                        "q": pa.array([q.tobytes()], pa.binary()), "least": pa.array([least.tobytes()], pa.binary()),
                        "low": pa.array([low.min(axis=0).tolist() if len(q) else []], pa.list_(pa.float64())), "high": pa.array([high.max(axis=0).tolist() if len(q) else []], pa.list_(pa.float64()))})

    blocks = written(keyed.repartitionByRange("pivot", "distance", "id").sortWithinPartitions("pivot", "distance", "id").mapInArrow(
        annuli, "block long, pivot int, near double, far double, ids binary, m binary, own binary, q binary, least binary, low array<double>, high array<double>"), "annuli")
    # which blocks must a block's queries look into: compare distances to the pivots only
    looks = blocks.select(F.col("block").alias("asking"), F.posexplode(F.arrays_zip("low", "high")).alias("pivot", "r")).select("asking", "pivot", "r.low", "r.high")
    pairs = looks.join(blocks.select("block", "pivot", "near", "far"), "pivot").where("far >= low and near <= high").select("asking", "block")
    questions = blocks.select(F.col("block").alias("asking"), "own", "q", "least")
    work = pairs.join(questions, "asking").join(blocks.select("block", "ids", "m"), "block").select("own", "q", "least", "ids", "m")

    def search(batches):
        for batch in batches:
            for own, q, least, ids, m in zip(*(strings(batch, c) for c in ("own", "q", "least", "ids", "m")), strict=True):
                q, m = np.frombuffer(q).reshape(-1, size), np.frombuffer(m).reshape(-1, size)
                query, vec, score = _best(q @ m.T, np.frombuffer(ids, np.int64), np.frombuffer(own, np.int64), k, np.frombuffer(least))
                yield pa.RecordBatch.from_pydict({"query_id": query, "vec_id": vec, "score": score.astype(np.int64)})

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (work.mapInArrow(search, result).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
