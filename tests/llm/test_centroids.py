"""Clusters around centroids: equal to plain distances, with fewer of them."""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import functions as F

from keyflow.llm.centroids import Pivots, assign, cluster, vector_clusters


def plain_clusters(rows, clusters, rounds):
    """Every distance compared, with Python's whole numbers."""
    kept = [(i, np.floor(256 * np.array(v, float)).astype(int)) for i, v in rows]
    start = sorted(kept, key=lambda r: hashlib.sha256(f"2:{r[0]}".encode()).hexdigest())[:clusters]
    centroids = np.array([v for _, v in start])
    points = np.array([v for _, v in kept])
    for _ in range(rounds + 1):
        distances = ((points[:, None] - centroids[None]) ** 2).sum(2)
        nearest, last = distances.argmin(1), centroids.copy()
        for c in set(nearest.tolist()):
            mine = points[nearest == c]
            centroids[c] = [int(total) // len(mine) for total in mine.sum(0)]
    best = distances.min(1)
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in last.tolist()]
    return sorted(
        (i, int(c), int(d), int(best[nearest == c].sum()), int(best.sum()), digest[c])
        for (i, _), c, d in zip(kept, nearest, best)
    )


def test_clusters_match_plain_distances(spark, data_root):
    folder = f"{data_root}/sf0.01"
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
    assert sorted(map(tuple, vector_clusters(spark, folder).collect())) == plain_clusters(rows, 40, 5)


def test_ties_and_a_vector_held_by_a_third_of_all_rows(spark):
    rng = np.random.default_rng(3)
    vectors = rng.integers(-2, 3, (300, 4)) / 256.0
    vectors[100:200] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    for rounds in (0, 1, 4):
        got = sorted(map(tuple, cluster(frame, 12, rounds, components=4).collect()))
        assert got == plain_clusters(rows, 12, rounds)


def test_pivots_save_distances_and_rule_out_no_nearest():
    rng = np.random.default_rng(4)
    middles = rng.normal(size=(20, 64)) * 60
    rows = np.floor(middles[rng.integers(0, 20, 4000)] + rng.normal(size=(4000, 64)) * 6).astype(np.int64)
    pivots = Pivots(np.floor(middles).astype(np.int64))
    centroids = np.floor(middles + rng.normal(size=(20, 64))).astype(np.int64)
    nearest, best, measured = assign(rows, pivots.distances(rows).astype(np.float32).astype(float), pivots, centroids)
    distances = ((rows[:, None] - centroids[None]) ** 2).sum(2)
    assert (nearest == distances.argmin(1)).all() and (best == distances.min(1)).all()
    assert measured < 0.2 * distances.size


def test_odd_vectors(spark):
    odd = [(1, None), (2, []), (3, [1.0]), (4, [None, 1.0]), (5, [float("nan"), 1.0]), (6, [float("inf"), 1.0])]
    good = [(7, [0.5, -0.001]), (7, [0.5, -0.001]), (None, [0.5, 1e30]), (8, [-0.5, 0.0])]
    rows = spark.createDataFrame(odd + good, "vec_id long, embedding array<double>").withColumn("cluster", F.lit("x"))
    got = cluster(rows, 2, 3, components=2).collect()
    assert sorted(str(r.vec_id) for r in got) == ["7", "7", "8", "None"]
    assert len({(r.cluster, r.distance) for r in got if r.vec_id == 7}) == 1
    assert cluster(rows.limit(0)).collect() == [] and cluster(rows, components=9).collect() == []
