"""K-means clustering of embeddings, with exact integer arithmetic.

Each vector looks for its nearest centroid by the threshold algorithm. For
every dimension the centroids are sorted by value; from the vector's own value
the lists are walked outwards, nearest first. Centroids met on the way are
measured exactly. One not met yet is at least as far away in every dimension as
the list has been walked, so the search ends once the sum of those distances
exceeds the best exact one. Vectors of a batch take their steps together.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.columns import col, literal_table
from ordermart.session import checkpoint_dir

FAR = np.iinfo(np.int64).max
BATCH = 2_000


class SortedCentroids:
    """Centroids, and for every dimension the order of their values."""

    def __init__(self, centroids: np.ndarray) -> None:
        self.centroids = centroids
        self.order = np.argsort(centroids, axis=0, kind="stable")
        self.values = np.take_along_axis(centroids, self.order, axis=0)

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of the nearest centroid of every point; of equal ones the first."""
        n, (k, dims) = len(points), self.centroids.shape
        best, distance = np.full(n, k), np.full(n, FAR)
        seen = np.zeros((n, k), bool)
        right = np.stack([np.searchsorted(self.values[:, d], points[:, d]) for d in range(dims)], axis=1)
        left, dim, open_rows = right - 1, np.arange(dims), np.arange(n)
        while len(open_rows):
            x = points[open_rows]
            below = np.where(left >= 0, x - self.values[np.maximum(left, 0), dim], FAR)
            above = np.where(right < k, self.values[np.minimum(right, k - 1), dim] - x, FAR)
            # After k steps a list has ended, and then every centroid has been met.
            ended = (left[:, 0] < 0) & (right[:, 0] >= k)
            frontier = np.where(ended[:, None], 0, np.minimum(below, above))
            done = ended | ((frontier * frontier).sum(axis=1) > distance[open_rows])
            open_rows, left, right, below, above = (part[~done] for part in (open_rows, left, right, below, above))
            down = below <= above
            met = self.order[np.where(down, left, right), dim]
            left, right = left - down, right + ~down
            fresh = np.zeros((len(open_rows), k), bool)
            np.put_along_axis(fresh, met, True, axis=1)
            fresh &= ~seen[open_rows]
            seen[open_rows] |= fresh
            at, centroid = np.nonzero(fresh)
            exact = np.full((len(open_rows), k), FAR)
            exact[at, centroid] = ((points[open_rows[at]] - self.centroids[centroid]) ** 2).sum(axis=1)
            found = exact.argmin(axis=1)
            closest = np.take_along_axis(exact, found[:, None], axis=1)[:, 0]
            old, old_best = distance[open_rows], best[open_rows]
            better = (closest < old) | ((closest == old) & (found < old_best))
            best[open_rows] = np.where(better, found, old_best)
            distance[open_rows] = np.where(better, closest, old)
        return best, distance


def grid_points(vectors: pa.Array, dims: int, scale: int) -> np.ndarray:
    """Vectors of ``dims`` finite components as whole numbers, floor(scale * x) each."""
    scaled = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    if len(scaled) and np.abs(scaled).max() > isqrt(FAR // dims) // 2:
        raise OverflowError("a component is so large that squared distances exceed 64 bits")
    return scaled.astype(np.int64).reshape(-1, dims)


def _cluster_sums(centroids: np.ndarray, scale: int):
    """Over (key, vector): number and sum of the vectors nearest to each centroid, one row per centroid and task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k, dims = centroids.shape
        search, counts, sums = SortedCentroids(centroids), np.zeros(k, np.int64), np.zeros((k, dims), np.int64)
        for batch in batches:
            for at in range(0, len(batch), BATCH):
                points = grid_points(batch["vector"][at : at + BATCH], dims, scale)
                cluster, _ = search.nearest(points)
                counts += np.bincount(cluster, minlength=k)
                np.add.at(sums, cluster, points)
        used = np.flatnonzero(counts)
        columns = [pa.array(used), pa.array(counts[used]), pa.array(list(sums[used]), pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["cluster", "n", "sums"])

    return run


def _assigned(centroids: np.ndarray, scale: int):
    """Over (key, vector): the nearest centroid of every vector and its squared distance."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = SortedCentroids(centroids)
        for batch in batches:
            for at in range(0, len(batch), BATCH):
                part = batch[at : at + BATCH]
                cluster, distance = search.nearest(grid_points(part["vector"], centroids.shape[1], scale))
                columns = [part["key"], pa.array(cluster.astype(np.int32)), pa.array(distance)]
                yield pa.RecordBatch.from_arrays(columns, ["key", "cluster", "distance"])

    return run


def _moved(vectors: DataFrame, centroids: np.ndarray, scale: int) -> np.ndarray:
    """Centroids at the floor of the mean of their vectors; one without vectors stays. Few numbers reach the driver."""
    dims = centroids.shape[1]
    sums = vectors.mapInArrow(_cluster_sums(centroids, scale), "cluster bigint, n bigint, sums array<bigint>")
    totals = sums.groupBy("cluster").agg(
        F.sum("n").alias("n"), F.array(*[F.sum(F.get("sums", F.lit(d)).cast("decimal(28,0)")) for d in range(dims)]).alias("sums")
    )
    moved = centroids.copy()
    for row in totals.collect():
        moved[row.cluster] = [int(total) // row.n for total in row.sums]
    return moved


def cluster_vectors(
    df: DataFrame, key: str = "vec_id", vector: str = "embedding", dims: int = 64, n_clusters: int = 16, rounds: int = 3,
    scale: int = 64, seed: int = 1,
) -> DataFrame:
    """(key, cluster, distance, cluster_inertia, inertia, centroid) of every usable vector.

    Vectors with another number of components, or with a null or non-finite
    one, are left out. Components become whole numbers, floor(scale * x), so the
    result does not depend on the order of any sum. The first centroids are the
    vectors whose keys have the smallest hashes (of equal keys, the smallest
    vector); with fewer vectors there are fewer clusters. ``distance`` is
    squared; the inertias sum it up over the cluster and over all. Repeated
    rows count each, and a null key hashes like an empty one. An empty table
    gives an empty result.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))
    vectors = df.select(col(key).alias("key"), col(vector).alias("vector")).where((F.size("vector") == dims) & finite)
    hashed = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("key").cast("string"), F.lit(""))), 256)
    first = [row.vector for row in vectors.orderBy(hashed, "vector").limit(n_clusters).collect()]
    centroids = grid_points(pa.array(first, pa.list_(pa.float64())), dims, scale)
    for _ in range(rounds if first else 0):
        centroids = _moved(vectors, centroids, scale)
    key_type = vectors.schema["key"].dataType.simpleString()
    found = vectors.mapInArrow(_assigned(centroids, scale), f"key {key_type}, cluster int, distance bigint").checkpoint()
    inertia = {row.cluster: row.total for row in found.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    clusters = [
        {"cluster": i, "cluster_inertia": total, "inertia": sum(inertia.values()), "centroid": centroids[i].tolist()}
        for i, total in inertia.items()
    ]
    known = literal_table(spark, clusters, "cluster int, cluster_inertia bigint, inertia bigint, centroid array<bigint>")
    # One row per cluster.
    return found.join(F.broadcast(known), "cluster").select(
        F.col("key").alias(key), "cluster", "distance", "cluster_inertia", "inertia", "centroid"
    )
