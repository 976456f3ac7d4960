"""Clusters vectors around centroids, with distances to a few pivots standing in for most comparisons.

The distance of every vector to each pivot is computed once and stored beside
it. By the triangle inequality, a centroid is at least as far from a vector as
their distances to any pivot differ. Each round, only the centroids that this
leaves as candidates get their exact integer distance.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.llm.storage import stored

PIVOTS = 8
BIGGEST_LONG = 2**63 - 1


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances between the rows of two integer arrays."""
    gap = a - b
    return np.einsum("ij,ij->i", gap, gap)


def choose_pivots(seeds: np.ndarray, count: int = PIVOTS) -> np.ndarray:
    """Rows of ``seeds`` far from each other: each next one has the greatest summed distance to those before."""
    if not len(seeds):
        return seeds
    chosen, far = [0], np.zeros(len(seeds))
    while len(chosen) < min(count, len(seeds)):
        far += np.sqrt(squared_distances(seeds, seeds[chosen[-1]]))
        far[chosen] = -1
        chosen.append(int(far.argmax()))
    return seeds[chosen]


def pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.stack([squared_distances(vectors, p) for p in pivots], axis=1))


def nearest_centroids(vectors: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray,
                      pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and exact squared distance of each vector's nearest centroid; ties go to the smaller number."""
    table = pivot_distances(centroids, pivots)
    least = np.zeros((len(vectors), len(centroids)))
    for p in range(len(pivots)):
        np.maximum(least, np.abs(to_pivots[:, p, None] - table[None, :, p]), out=least)
    number = least.argmin(1)
    best = squared_distances(vectors, centroids[number])
    # The bounds are rounded, so they give way by more than the rounding.
    least = least * (1 - 1e-9) - 1e-6
    for c, centroid in enumerate(centroids):
        rows = np.flatnonzero((least[:, c] <= np.sqrt(best)) & (number != c))
        distance = squared_distances(vectors[rows], centroid)
        closer = (distance < best[rows]) | ((distance == best[rows]) & (c < number[rows]))
        number[rows[closer]], best[rows[closer]] = c, distance[closer]
    return number, best


def _rows(column: pa.Array, width: int) -> np.ndarray:
    return np.asarray(column.flatten()).reshape(-1, width)


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, size: int = 64, scale: int = 64,
                    seed: int = 1, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The cluster of every vector with ``size`` components, each rounded down to steps of ``1 / scale``.

    The first centroids are the vectors with the smallest SHA-256 of
    ``<seed>:<id>``. Every round assigns all vectors to their nearest centroid
    and moves each centroid to its vectors' componentwise mean, rounded down; a
    centroid without vectors stays. After ``rounds`` rounds all vectors are
    assigned once more. Returns ``id_col``, ``cluster``, ``distance`` (squared,
    in steps), its sum over the cluster (``cluster_inertia``) and over all
    (``inertia``), and ``centroid_sha256``, the hash of the final centroid.

    Vectors that are null, of another size, or hold null or non-finite
    components take no part. A vector without id is clustered but never a first
    centroid. Fewer vectors than ``clusters`` give fewer clusters. Components are
    cut to a range in which a squared distance fits 64 bits (for 64 components,
    2**27 steps either way); a sum that does not fit is null.
    """
    spark = vectors.sparkSession
    kind = vectors.schema[id_col].dataType.simpleString()
    most = int((2**62 / size) ** 0.5) // 2
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    steps = F.transform(vector_col, lambda x: F.floor(
        F.greatest(F.lit(float(-most)), F.least(F.lit(float(most)), x.cast("double") * scale))))
    kept = vectors.where((F.size(vector_col) == size) & finite).select(F.col(id_col).alias("id"), steps.alias("vector"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = kept.where("id IS NOT NULL").orderBy(order, "vector").limit(clusters).collect()
    centroids = np.array([r.vector for r in first], np.int64).reshape(-1, size)
    pivots = choose_pivots(centroids)
    result = f"id {kind}, cluster int, distance bigint"

    def with_pivots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pivot_distances(_rows(batch.column(1), size), pivots)
            lists = pa.FixedSizeListArray.from_arrays(pa.array(table.ravel()), len(pivots)).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], ["id", "vector", "to_pivots"])

    if not len(centroids):
        assigned = spark.createDataFrame([], result)
    else:
        table = stored(kept.mapInArrow(with_pivots, f"id {kind}, vector array<bigint>, to_pivots array<double>"), "pivot-table")

    def nearest(batch: pa.RecordBatch, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rows = _rows(batch.column(1), size)
        return rows, *nearest_centroids(rows, _rows(batch.column(2), len(pivots)), centroids, pivots)

    def totals_under(centroids: np.ndarray):
        def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            # One more column counts the vectors.
            sums = np.zeros((len(centroids), size + 1), np.int64)
            for batch in batches:
                rows, number, _ = nearest(batch, centroids)
                for c in np.unique(number):
                    sums[c, :size] += rows[number == c].sum(0)
                sums[:, size] += np.bincount(number, minlength=len(centroids))
            c, at = (axis.ravel().astype(np.int32) for axis in np.indices(sums.shape))
            yield pa.RecordBatch.from_arrays([pa.array(c), pa.array(at), pa.array(sums.ravel())], ["cluster", "at", "total"])

        return totals

    for _ in range(rounds if len(centroids) else 0):
        parts = table.mapInArrow(totals_under(centroids), "cluster int, at int, total bigint")
        # One row for each component of each centroid reaches the driver.
        sums = {(r.cluster, r.at): int(r.total) for r in parts.groupBy("cluster", "at").agg(
            F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()}
        centroids = np.array([
            [sums[c, i] // sums[c, size] for i in range(size)] if sums[c, size] else centroids[c].tolist()
            for c in range(len(centroids))
        ], np.int64)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, number, distance = nearest(batch, centroids)
            columns = [batch.column(0), pa.array(number.astype(np.int32)), pa.array(distance)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "cluster", "distance"])

    if len(centroids):
        assigned = stored(table.mapInArrow(assign, result), "assigned-vectors")
    inertia = {r.cluster: int(r.total) for r in assigned.groupBy("cluster").agg(
        F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    total = sum(inertia.values())
    about = [
        (c, *[n if n <= BIGGEST_LONG else None for n in (inertia[c], total)],
         hashlib.sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest())
        for c in inertia
    ]
    of_cluster = spark.createDataFrame(about, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return assigned.withColumnRenamed("id", id_col).join(F.broadcast(of_cluster), "cluster").select(
        id_col, "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
