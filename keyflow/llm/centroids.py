"""Clusters of vectors around centroids, with distances ruled out by Ptolemy's inequality.

For a vector q, a centroid c and two pivots p and s, the distances obey

    d(q, c) * d(p, s) >= |d(q, p) * d(c, s) - d(q, s) * d(c, p)|

so distances to pivots, taken once and kept with each vector, give a lower bound on
the distance to any centroid. Only centroids whose bound does not exceed the best
distance found so far are compared component by component. Kept distances are rounded
to 32 bits, and bounds are lowered by more than that can change them, so no centroid is
ruled out wrongly and the result is the same as without bounds.

The pivots are the centroids of an earlier round: bounds are tightest near pivots.
They are fixed anew every ``PIVOT_ROUNDS`` rounds, as centroids move away from them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.tables import stored
from keyflow.llm.vectors import FINITE, as_matrix, whole_numbers
from keyflow.session import table_path

CLUSTERS = 40
ROUNDS = 5
SEED = 2
COMPONENTS = 64
PIVOT_ROUNDS = 2
# Pivot pairs tried for each centroid.
PAIRS = 12
# Above the relative error of products of two distances that are rounded to 32 bits.
ROUNDING = 1e-6


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every vector of ``embeddings``."""
    return cluster(spark.read.parquet(table_path(data_dir, "embeddings")))


def cluster(
    vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = SEED, components: int = COMPONENTS
) -> DataFrame:
    """Assign each vector to the nearest of ``clusters`` centroids after ``rounds`` moves of these.

    ``vectors`` has ``vec_id`` and ``embedding``, an array of numbers. Rows take part
    if their vector has ``components`` components, all finite; repeated rows count as
    often as they occur. Components become whole numbers (see ``vectors``) and distances
    are squared. The centroids start at the vectors whose ``seed:vec_id`` has the
    smallest SHA-256, and each moves to the rounded-down mean of its vectors; one without
    vectors stays. Equal distances go to the centroid with the smaller number. With fewer
    vectors than ``clusters``, each is a centroid; without any, the result is empty.

    Returns ``vec_id, cluster, distance``, the sum of distances over the cluster and over
    all (``cluster_inertia``, ``inertia``), and ``centroid_sha256`` of the final centroid.
    """
    spark = vectors.sparkSession
    usable = vectors.filter(F.size("embedding") == components).filter(FINITE)
    rows = stored(usable.select("vec_id", whole_numbers().alias("vector")), "clusters")
    chance = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = rows.orderBy(chance.asc_nulls_last(), "vector").limit(clusters).collect()
    if not first:
        return spark.createDataFrame(
            [], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
        )
    centroids = np.array([row["vector"] for row in first], np.int64)
    for number in range(rounds):
        if number % PIVOT_ROUNDS == 0:
            pivots = Pivots(centroids)
            rows = stored(with_pivot_distances(rows, pivots), "clusters")
        centroids = moved(centroids, rows, pivots)
    if rounds % PIVOT_ROUNDS == 0:
        pivots = Pivots(centroids)
        rows = with_pivot_distances(rows, pivots)
    nearest = rows.mapInArrow(nearest_centroids(pivots, centroids), "vec_id long, cluster int, distance long")
    nearest = stored(nearest, "clusters")
    sums = {row["cluster"]: row["sum"] for row in nearest.groupBy("cluster").agg(F.sum("distance").alias("sum")).collect()}
    total = sum(sums.values())
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    about = spark.createDataFrame(
        [(c, inertia, total, digests[c]) for c, inertia in sums.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    return nearest.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", *about.columns[1:])


def squared_distances(rows: np.ndarray, point: np.ndarray) -> np.ndarray:
    return ((rows - point) ** 2).sum(1)


class Pivots:
    """Fixed points, and for any centroid the pairs of them that bound distances to it."""

    def __init__(self, points: np.ndarray):
        self.points = points
        self.apart = self.distances(points)

    def distances(self, rows: np.ndarray) -> np.ndarray:
        """Distance of each row to each pivot."""
        return np.sqrt(np.stack([squared_distances(rows, p) for p in self.points], axis=1).astype(np.float64))

    def pairs(self, to_pivots: np.ndarray) -> list[tuple[int, int]]:
        """The pairs for a centroid with these distances to the pivots: a near one and any other, the nearest first."""
        near = np.argsort(to_pivots, kind="stable")
        pairs = [(p, s) for p in near[:3] for s in near[::-1] if self.apart[p, s] > 0]
        return sorted(pairs, key=lambda pair: to_pivots[pair[0]] / self.apart[pair])[:PAIRS]

    def lower_bounds(self, kept: np.ndarray, centroid: np.ndarray) -> np.ndarray:
        """At most the squared distance of each row to the centroid, from the row's ``kept`` distances."""
        to_pivots = self.distances(centroid[None])[0]
        bounds = np.zeros(len(kept))
        for p, s in self.pairs(to_pivots):
            one, other = kept[:, p] * to_pivots[s], kept[:, s] * to_pivots[p]
            least = np.abs(one - other) - ROUNDING * (one + other)
            np.maximum(bounds, least / self.apart[p, s], out=bounds)
        return bounds**2 * (1 - ROUNDING)


def with_pivot_distances(rows: DataFrame, pivots: Pivots) -> DataFrame:
    """``vec_id, vector`` and ``kept``, the distances to all pivots as 32-bit numbers."""
    width = pivots.points.shape[1]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pivots.distances(as_matrix(batch.column("vector"), width)).astype(np.float32)
            starts = np.arange(0, found.size + 1, found.shape[1], dtype=np.int32)
            kept = pa.ListArray.from_arrays(starts, found.ravel())
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("vector"), kept], ["vec_id", "vector", "kept"])

    return rows.select("vec_id", "vector").mapInArrow(measure, "vec_id long, vector array<int>, kept array<float>")


def assign(rows: np.ndarray, kept: np.ndarray, pivots: Pivots, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Nearest centroid of each row, its squared distance, and how many distances that took."""
    bounds = np.stack([pivots.lower_bounds(kept, c) for c in centroids], axis=1)
    nearest = bounds.argmin(1)
    best = ((rows - centroids[nearest]) ** 2).sum(1)
    first, measured = nearest.copy(), len(rows)
    for number, centroid in enumerate(centroids):
        open_rows = np.flatnonzero((bounds[:, number] <= best) & (first != number))
        found = squared_distances(rows[open_rows], centroid)
        measured += len(open_rows)
        closer = (found < best[open_rows]) | ((found == best[open_rows]) & (number < nearest[open_rows]))
        nearest[open_rows[closer]], best[open_rows[closer]] = number, found[closer]
    return nearest, best, measured


def assigned_batches(pivots: Pivots, centroids: np.ndarray, batches: Iterator[pa.RecordBatch]):
    """Each batch with its rows as a matrix, their nearest centroids and distances."""
    for batch in batches:
        if len(batch):
            rows = as_matrix(batch.column("vector"), centroids.shape[1])
            kept = batch.column("kept").flatten().to_numpy().reshape(len(rows), -1).astype(np.float64)
            yield batch, rows, *assign(rows, kept, pivots, centroids)[:2]


def nearest_centroids(pivots: Pivots, centroids: np.ndarray) -> Callable:
    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, found, distances in assigned_batches(pivots, centroids, batches):
            columns = [batch.column("vec_id"), pa.array(found.astype(np.int32)), pa.array(distances)]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "cluster", "distance"])

    return nearest


def moved(centroids: np.ndarray, rows: DataFrame, pivots: Pivots) -> np.ndarray:
    """Each centroid at the rounded-down mean of its rows, which every task sums up on its own first."""
    count, width = centroids.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, sizes = np.zeros((count, width), np.int64), np.zeros(count, np.int64)
        for _, vectors, found, _ in assigned_batches(pivots, centroids, batches):
            sizes += np.bincount(found, minlength=count)
            for number in np.unique(found):
                totals[number] += vectors[found == number].sum(0)
        used = np.flatnonzero(sizes)
        columns = [np.repeat(used, width), np.tile(np.arange(width), len(used)), totals[used].ravel(), np.repeat(sizes[used], width)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["cluster", "axis", "total", "size"])

    parts = rows.mapInArrow(sums, "cluster long, axis long, total long, size long")
    centroids = centroids.copy()
    for row in parts.groupBy("cluster", "axis").agg(F.sum("total").alias("total"), F.sum("size").alias("size")).collect():
        centroids[row["cluster"], row["axis"]] = row["total"] // row["size"]
    return centroids
