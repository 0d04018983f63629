"""Exact k-means over an index of vector approximations (a VA-file).

Every vector is written once beside a compressed form: the cell of eight bits
that each component falls into.  A round reads the compressed forms only.  One
lookup table per centroid turns cells into the least and the greatest distance
that the vector can have.  Where one centroid's interval lies below all others
the assignment is certain; full vectors are fetched only where intervals
overlap or the cluster changes, and move from one cluster's sum to the other's.
All arithmetic is on whole numbers, so results are exact and the same in every
run.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelrisk.llm.batches import looked_up, numbers, written

CELLS = 256  # for each component; a cell number takes one byte
LARGEST = 2**27  # of a component; squared distances of thousands of such components still fit 64 bits
_ROWS = 4096  # vectors worked at once


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return np.asarray(column.flatten().to_numpy(zero_copy_only=False), np.int64).reshape(-1, size)


class Cells:
    """Cells of equal width over three deviations around each component's mean; the outer ones reach to the extremes."""

    def __init__(self, low: np.ndarray, high: np.ndarray, mean: np.ndarray, deviation: np.ndarray, count: int = CELLS):
        self.count = count
        self.start = np.floor(np.maximum(low, mean - 3 * deviation)).astype(np.int64)
        end = np.ceil(np.minimum(high, mean + 3 * deviation)).astype(np.int64)
        self.width = np.maximum(1, -(-(end - self.start + 1) // self.count))
        edges = self.start[:, None] + np.arange(self.count + 1) * self.width[:, None]
        self.low, self.high = edges[:, :-1], edges[:, 1:] - 1
        self.low[:, 0], self.high[:, -1] = np.minimum(self.low[:, 0], low), np.maximum(self.high[:, -1], high)

    def compress(self, vectors: np.ndarray) -> np.ndarray:
        return np.clip((vectors - self.start) // self.width, 0, self.count - 1).astype(np.uint8)

    def certain(self, cells: np.ndarray, centroids: np.ndarray) -> np.ndarray:
        """The nearest centroid where the distance intervals leave no doubt, else -1.

        Distances leave out what is the same for all centroids: the vector's own length and its product with their mean.
        """
        least, greatest = np.empty((len(centroids), len(cells)), np.int64), np.empty((len(centroids), len(cells)), np.int64)
        place = cells + np.arange(cells.shape[1]) * self.count
        for k, c in enumerate(centroids):
            away = (centroids.sum(axis=0) // len(centroids) - c)[:, None]
            a, b = 2 * self.low * away, 2 * self.high * away
            least[k] = (c * c).sum() + np.minimum(a, b).ravel()[place].sum(axis=1)
            greatest[k] = (c * c).sum() + np.maximum(a, b).ravel()[place].sum(axis=1)
        possible = least <= greatest.min(axis=0)
        return np.where(possible.sum(axis=0) == 1, possible.argmax(axis=0), -1)


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of each vector's nearest centroid, the smaller one of equals, and the squared distance."""
    distances = np.stack([((vectors - c) ** 2).sum(axis=1) for c in centroids])
    best = distances.argmin(axis=0)
    return best, distances[best, np.arange(len(vectors))]


def _slices(batches):
    for batch in batches:
        for at in range(0, batch.num_rows, _ROWS):
            yield batch.slice(at, _ROWS)


def _cell_ranges(table: DataFrame, size: int, count: int) -> Cells:
    def moments(batches):
        for part in _slices(batches):
            v = _matrix(part.column("v"), size)
            yield pa.RecordBatch.from_pydict({"at": np.arange(size), "n": np.full(size, len(v)), "total": v.sum(axis=0), "squares": (v.astype(float) ** 2).sum(axis=0),
                                              "low": v.min(axis=0), "high": v.max(axis=0)})

    parts = table.select("v").mapInArrow(moments, "at long, n long, total long, squares double, low long, high long")
    rows = parts.groupBy("at").agg(F.sum("n"), F.sum("total"), F.sum("squares"), F.min("low"), F.max("high")).orderBy("at").collect()
    n, total, squares, low, high = np.array([r[1:] for r in rows], float).T
    mean = total / n
    return Cells(low.astype(np.int64), high.astype(np.int64), mean, np.sqrt(np.maximum(squares / n - mean**2, 0)), count)


def _moves(vectors: DataFrame, before: np.ndarray | None, now: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What each cluster's sum and count change by when ``vectors`` go from the nearest centroids ``before`` to those of ``now``."""
    k, size = now.shape

    def change(batches):
        for part in _slices(batches):
            v = np.column_stack([_matrix(part.column("v"), size), np.ones(part.num_rows, np.int64)])
            new = nearest(v[:, :-1], now)[0]
            old = nearest(v[:, :-1], before)[0] if before is not None else np.full(len(v), -1)
            out = np.stack([v[(new == c) & (old != c)].sum(axis=0) - v[(old == c) & (new != c)].sum(axis=0) for c in range(k)])
            yield pa.RecordBatch.from_pydict({"at": np.arange(out.size), "by": out.ravel()})

    total = np.zeros(k * (size + 1), np.int64)
    for at, by in vectors.select("v").mapInArrow(change, "at long, by long").groupBy("at").agg(F.sum("by")).collect():
        total[at] = by
    total = total.reshape(k, size + 1)
    return total[:, :-1], total[:, -1]


def cluster_vectors(vectors: DataFrame, seed_order: Column, k: int = 8, rounds: int = 10, size: int = 64, id_column: str = "vec_id", vector_column: str = "embedding",
                    cell_count: int = CELLS) -> DataFrame:
    """K-means of whole-number vectors: ``vec_id, cluster, distance, cluster_inertia, inertia, centroid``.

    The ``k`` vectors with the smallest ``seed_order`` (any sortable value; ties: smaller id, then smaller vector) are
    the first centroids, in that order.  Each of up to ``rounds`` rounds assigns every vector to the nearest
    centroid by squared distance (ties: smaller number) and replaces each centroid by the floor of its vectors'
    mean; one without vectors stays.  Then all are assigned once more.  ``distance`` is squared; ``cluster_inertia``
    and ``inertia`` sum it over the cluster and over all.

    Rows with a null id, a null vector, a null component, another number of components than ``size`` or one beyond
    2**27 take no part.  Repeated rows count each on its own.  With fewer than ``k`` vectors each is a centroid; an
    empty table gives an empty one.
    """
    spark = vectors.sparkSession
    result = "vec_id long, cluster int, distance long"
    v = F.col("v")
    rows = (vectors.select(F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).cast("array<long>").alias("v"), seed_order.alias("seed"))
            .where(F.col("vec_id").isNotNull() & (F.size("v") == size) & F.forall(v, lambda x: x.isNotNull() & x.between(-LARGEST, LARGEST))))
    plain = written(rows.withColumn("row", F.monotonically_increasing_id()), "vectors")
    chosen = plain.orderBy("seed", "vec_id", "v").limit(k).select("v").collect()
    if not chosen:
        return spark.createDataFrame([], f"{result}, cluster_inertia long, inertia long, centroid array<long>")
    centroids = np.array([r["v"] for r in chosen], np.int64)
    cells = _cell_ranges(plain, size, cell_count)

    def compress(batches):
        for part in _slices(batches):
            packed = cells.compress(_matrix(part.column("v"), size))
            yield pa.RecordBatch.from_arrays([part.column("row"), pa.array([row.tobytes() for row in packed], pa.binary())], ["row", "cells"])

    index = written(plain.select("row", "v").mapInArrow(compress, "row long, cells binary"), "vector-cells")

    sums, counts, before = np.zeros_like(centroids), np.zeros(len(centroids), np.int64), None
    for _ in range(rounds):
        if before is None:
            fetched = plain
        else:
            def unsettled(batches, before=before, now=centroids):
                for part in _slices(batches):
                    packed = np.frombuffer(b"".join(part.column("cells").to_pylist()), np.uint8).reshape(-1, size)
                    old, new = cells.certain(packed, before), cells.certain(packed, now)
                    yield pa.RecordBatch.from_pydict({"row": numbers(part, "row")[(old != new) | (new < 0)]})

            fetched = plain.join(looked_up(index.select("row", "cells").mapInArrow(unsettled, "row long"), "unsettled-vectors"), "row")
        by, count = _moves(fetched, before, centroids)
        sums, counts = sums + by, counts + count
        before, centroids = centroids, np.where(counts[:, None] > 0, sums // np.maximum(counts, 1)[:, None], centroids)
        if (before == centroids).all():
            break

    def assign(batches):
        for part in _slices(batches):
            cluster, distance = nearest(_matrix(part.column("v"), size), centroids)
            yield pa.RecordBatch.from_arrays([part.column("vec_id"), pa.array(cluster.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    # every distance is asked for, so the last assignment reads all full vectors
    assigned = written(plain.select("vec_id", "v").mapInArrow(assign, result), "clusters")
    inertia = {r["cluster"]: r["inertia"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    clusters = [(c, i, sum(inertia.values()), centroids[c].tolist()) for c, i in inertia.items()]
    return assigned.join(F.broadcast(spark.createDataFrame(clusters, "cluster int, cluster_inertia long, inertia long, centroid array<long>")), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
