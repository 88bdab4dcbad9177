"""Chunked ordered scans equal plain per-key windows, whatever the chunking."""

from __future__ import annotations

import random

import pytest
from conftest import bag
from pyspark.sql import Window
from pyspark.sql import functions as F

from keyflow.operators.scan import Running, fixed_buckets, order_buckets, previous_values, running_aggregates


def _rows(seed: int, n: int = 400):
    rnd = random.Random(seed)
    # One key takes most rows, as a hot sensor or word would; values include nulls and NaN.
    keys = ["hot"] * 6 + ["a", "b", "c", None]
    vals = [None, float("nan"), -3.0, 0.0, 1.5, 7.0, 7.0, 12.25]
    rows, o = [], 0
    for _ in range(n):
        o += rnd.choice([1, 1, 3])  # unique, increasing, with gaps
        rows.append((o, rnd.choice(keys), rnd.choice(vals)))
    return rows


@pytest.mark.parametrize("seed,width", [(1, 1), (2, 7), (3, 50), (4, 10_000)])
def test_running_and_previous_match_windows(spark, seed, width):
    df = spark.createDataFrame(_rows(seed), "o long, k string, v double").where(F.col("k").isNotNull())
    df = df.withColumn("ch", fixed_buckets(F.col("o"), width))
    got = running_aggregates(
        df,
        ["k"],
        ["o"],
        "ch",
        [
            Running("mx", "max", "v"),
            Running("mn_before", "min", "v", include_current=False),
            Running("n", "count", F.lit(1)),
            Running("s_before", "sum", "v", include_current=False),
        ],
    )
    got = previous_values(got, ["k"], ["o"], "ch", ["v"], depth=2)
    w = Window.partitionBy("k").orderBy("o")
    upto, before = w.rowsBetween(Window.unboundedPreceding, 0), w.rowsBetween(Window.unboundedPreceding, -1)
    want = df.select(
        "o",
        F.max("v").over(upto).alias("mx"),
        F.min("v").over(before).alias("mn_before"),
        F.count(F.lit(1)).over(upto).alias("n"),
        F.sum("v").over(before).alias("s_before"),
        F.lag(F.struct("v"), 1).over(w).alias("prev1"),
        F.lag(F.struct("v"), 2).over(w).alias("prev2"),
    )
    cols = ["o", "mx", "mn_before", "n", "s_before", "prev1", "prev2"]
    assert bag(got.select(*cols).collect()) == bag(want.collect())


def test_global_running_max_without_keys(spark):
    df = spark.createDataFrame(_rows(9), "o long, k string, v double")
    df = df.withColumn("ch", order_buckets(df, F.col("o"), target_rows=37))
    got = running_aggregates(df, [], ["o"], "ch", [Running("m", "max", "v", include_current=False)])
    want = df.select("o", F.max("v").over(Window.orderBy("o").rowsBetween(Window.unboundedPreceding, -1)).alias("m"))
    assert bag(got.select("o", "m").collect()) == bag(want.collect())


def test_buckets_ignore_outliers(spark):
    rows = [(i,) for i in range(1000)] + [(9_000_000_000_000_000_000,), (-9_000_000_000_000_000_000,)]
    df = spark.createDataFrame(rows, "o long")
    chunks = df.select(order_buckets(df, F.col("o"), target_rows=100).alias("c")).distinct().count()
    assert chunks >= 8
