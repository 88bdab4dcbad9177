"""Hard negatives against plain sorting of all scores."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from keyflow.llm import hard_negatives
from keyflow.llm.hard_negatives import mine


def plain(rows, anchors, positives=5, negatives=5, lowest=80, highest=100):
    """Every score of every anchor, sorted anew for each positive."""
    vectors = {i: [int(np.floor(256 * x)) for x in v] for i, _, v in rows}
    labels = {i: label for i, label, _ in rows}
    found = []
    for a in anchors:
        score = {i: sum(x * y for x, y in zip(vectors[a], v)) for i, v in vectors.items() if i != a}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if labels[i] == labels[a]][:positives]:
            near = [i for i in order if labels[i] != labels[a] and lowest * score[p] <= 100 * score[i] <= highest * score[p]]
            found += [(a, p, rank + 1, n, score[p], score[n]) for rank, n in enumerate(near[:negatives])]
    return sorted(found)


def mined(spark, rows, *numbers):
    frame = spark.createDataFrame([(i, label, v.tolist()) for i, label, v in rows], "vec_id long, label int, embedding array<double>")
    return sorted(map(tuple, mine(frame, F.col("vec_id") % 10 == 0, *numbers).collect()))


@pytest.mark.parametrize("numbers", [(), (3, 2, 50, 90), (7, 4, 95, 120)])
def test_negatives_match_plain_sorting(spark, monkeypatch, numbers):
    monkeypatch.setattr(hard_negatives, "ANCHORS_AT_A_TIME", 20)
    monkeypatch.setattr(hard_negatives, "SCORES_AT_A_TIME", 700)
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(600, 6)) * 0.1 + 0.1
    vectors[200:400] = vectors[200]  # a third of all rows share one vector, with many ties
    rows = [(i, int(rng.integers(0, 4)), v) for i, v in enumerate(vectors)]
    want = plain(rows, range(0, 600, 10), *numbers)
    assert len(want) > 300 and mined(spark, rows, *numbers) == want


def test_large_numbers_stay_exact(spark):
    rng = np.random.default_rng(9)
    rows = [(i, i % 3, rng.normal(size=5) * 1e5) for i in range(60)]
    assert mined(spark, rows) == plain(rows, range(0, 60, 10))


def test_odd_rows(spark):
    good = [(0, 1, [1.0, 1.0]), (1, 1, [1.0, 1.0]), (2, 2, [1.0, 0.9]), (2, 2, [1.0, 0.9]), (3, 2, [1.9]), (5, 2, [])]
    odd = [(10, None, [1.0, 1.0]), (11, 1, None), (12, 2, [1.0, None]), (13, 2, [float("nan"), 1.0]), (None, 2, [1.0, 1.0])]
    frame = spark.createDataFrame(good + odd, "vec_id long, label int, embedding array<double>").withColumn("score", F.lit("x"))
    got = sorted(map(tuple, mine(frame, F.col("vec_id") % 10 == 0).collect()))
    one = 256 * 256
    assert got == [(0, 1, 1, 2, 2 * one, one + 256 * 230), (0, 1, 2, 3, 2 * one, 256 * 486)]  # equal scores
    assert mine(frame.limit(0), F.lit(True)).collect() == []
    assert mine(frame.filter("vec_id = 0"), F.lit(True)).collect() == []
