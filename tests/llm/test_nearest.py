"""Nearest neighbours: recall and order against brute force, odd vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from keyflow.llm import nearest
from keyflow.llm.nearest import find_nearest, hadamard, nearest_vectors


def brute_force(ids, vectors, query, neighbours=20):
    scores = (vectors * vectors[ids == query][0]).sum(1)
    order = np.lexsort([ids, -scores])
    return [(int(ids[i]), scores[i]) for i in order if ids[i] != query][:neighbours]


def compare(got, ids, vectors, queries):
    """Check ranks and scores and return the recall."""
    by_query = {int(q): [] for q in queries}
    for r in sorted(got, key=lambda r: (r.query_id, r.rank)):
        by_query[r.query_id].append(r)
    found = wanted = 0
    for query, rows in by_query.items():
        best = brute_force(ids, vectors, query)
        assert [r["rank"] for r in rows] == list(range(1, len(best) + 1))
        assert [(-r.score, r.vec_id) for r in rows] == sorted((-r.score, r.vec_id) for r in rows)
        for r in rows:
            assert r.score == pytest.approx(vectors[ids == query][0] @ vectors[ids == r.vec_id][0], abs=1e-12)
        found += len({r.vec_id for r in rows} & {i for i, _ in best})
        wanted += len(best)
    return found / wanted


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.1"])
def test_recall(spark, data_root, folder):
    rows = spark.read.parquet(f"{data_root}/{folder}/embeddings.parquet").collect()
    ids, vectors = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows])
    got = nearest_vectors(spark, f"{data_root}/{folder}").collect()
    assert compare(got, ids, vectors, ids[ids % 20 == 0]) >= 0.9


def test_uneven_lengths_common_vectors_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(nearest, "BLOCK_ROWS", 50)
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(1500, 12)) * rng.lognormal(0, 0.5, (1500, 1))
    vectors[500:1000] = vectors[500]  # a third of all rows share one vector
    ids = rng.permutation(1500)
    rows = [(int(i), v.tolist()) for i, v in zip(ids, vectors)]
    got = find_nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0)
    assert compare(got.collect(), ids, vectors, ids[ids % 20 == 0]) >= 0.9


@pytest.mark.parametrize("few", [0, 1000])
def test_one_very_long_vector(spark, monkeypatch, few):
    monkeypatch.setattr(nearest, "FEW_VECTORS", few)
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(3000, 48)) + 2 * rng.normal(size=(30, 48))[np.arange(3000) % 30]
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    vectors[7] *= 100
    ids = np.arange(3000)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    got = find_nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0)
    assert compare(got.collect(), ids, vectors, ids[ids % 20 == 0]) >= 0.9


def test_odd_vectors(spark):
    good = [(i, [1.0, float(i)], "x") for i in range(5)]
    odd = [(20, None, "x"), (21, [0.0, 0.0], "x"), (22, [1.0, None], "x"), (23, [float("nan"), 1.0], "x"),
           (24, [float("inf"), 1.0], "x"), (25, [1.0], "x"), (26, [], "x"), (None, [1.0, 9.0], "x"), good[3]]
    rows = spark.createDataFrame(good + odd, "vec_id long, embedding array<float>, score string")
    got = sorted(find_nearest(rows, F.col("vec_id") % 20 == 0).collect(), key=lambda r: r["rank"])
    assert [(r.query_id, r["rank"], r.vec_id, r.score) for r in got] == [(0, i, i, 1.0) for i in (1, 2, 3, 4)]
    assert find_nearest(rows.limit(0), F.col("vec_id") % 20 == 0).collect() == []
    assert find_nearest(rows.filter("vec_id = 21"), F.lit(True)).collect() == []


def test_hadamard_keeps_angles():
    x = np.random.default_rng(1).normal(size=(5, 16))
    assert np.allclose(hadamard(x) @ hadamard(x).T, 16 * x @ x.T)
