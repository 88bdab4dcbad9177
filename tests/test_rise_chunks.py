"""Sustained-rise alerts when runs of rises cross many chunk boundaries."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from keyflow.operators import alerts
from keyflow.operators.scan import fixed_buckets
from tests.test_brute_force import rise_model


def _rows(seed: int):
    rng = random.Random(seed)
    rows = []
    line = 0
    # "up": rises every second for a long stretch (one run over all chunks);
    # "steps": rises with equal values and gaps between clocks;
    # "walk": random ups and downs with repeated clocks.
    for key, n in (("up", 300), ("steps", 200), ("walk", 400)):
        clock, temp = 0, 0.0
        for _ in range(n):
            line += 1
            if key == "up":
                clock += 1
                temp += 1.0
            elif key == "steps":
                clock += rng.choice([1, 1, 2, 5, 13])
                temp += rng.choice([0.0, 0.0, 1.0])
            else:
                clock += rng.choice([0, 1, 1, 3])
                temp += rng.choice([-1.0, 0.0, 1.0, 2.0])
            rows.append((key, clock, line, temp))
    return rows


@pytest.mark.parametrize("width,duration", [(3, 10), (7, 10), (25, 4), (1000, 10)])
def test_chunked_rise_alerts_match_sequential_model(spark, width, duration):
    rows = _rows(width * 31 + duration)
    df = spark.createDataFrame(rows, "k string, c long, line long, temp double")
    df = df.withColumn("chunk", fixed_buckets(F.col("c"), width))
    got = alerts.sustained_rise_alerts(df, "k", ["c", "line"], "chunk", "c", duration, "temp", 0.0)
    got = {(r.k, r.armed_at, r.fired_at) for r in got.collect()}
    assert got == rise_model(rows, duration)
