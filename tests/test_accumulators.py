"""User-defined aggregates on tables and streams, against built-in ones."""

from __future__ import annotations

import pytest
from conftest import bag
from pyspark.sql import functions as F

from keyflow.functions import accumulators
from keyflow.functions.accumulators import Accumulator, accumulate, mean, top
from keyflow.operators.aggregates import top_n_by_key
from keyflow.plans import streams


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_own_functions_match_built_in_ones(spark, data_root, folder):
    rows = spark.read.parquet(f"{data_root}/{folder}/readings.parquet")
    want = top_n_by_key(rows, "sensor_id", "temp", 3)
    assert bag(accumulate(rows, "sensor_id", "temp", top(3)).collect()) == bag(want.collect())
    used = rows.where("sensor_id is not null and not isnan(temp)").groupBy("sensor_id").agg(F.avg("temp")).where("`avg(temp)` is not null")
    assert bag(accumulate(rows, "sensor_id", "temp", mean()).collect()) == bag(used.collect())


def test_a_common_key_sends_one_list_per_task(spark, monkeypatch):
    rows = spark.range(0, 60_000, 1, 3).select(F.lit("hot").alias("k"), F.col("id").cast("double").alias("v"))
    counted = Accumulator(lambda v: [1.0, len(v)], lambda a, b: [a[0], a[1] + b[1]], lambda s: [(s[1],)], "n double")
    lists = Accumulator(lambda v: [0.0], lambda a, b: [a[0] + b[0] + 1], lambda s: [(s[0],)], "merges double")
    assert accumulate(rows, "k", "v", counted).collect()[0].n == 60_000
    monkeypatch.setattr(accumulators, "KEYS_AT_A_TIME", 0)  # a list per batch instead
    assert accumulate(rows, "k", "v", lists).collect()[0].merges >= 5


@pytest.mark.parametrize("own", [top(2), mean()], ids=["top", "mean"])
def test_stream_in_parts_gives_the_batch_result(spark, data_root, tmp_path, own):
    whole = spark.read.parquet(f"{data_root}/sf0.001/readings.parquet")
    for part in range(3):
        whole.where(F.col("line_no") % 3 == part).write.mode("append").parquet(f"{tmp_path}/in/readings.parquet")
        got = streams.sensor_user_aggregates(spark, f"{tmp_path}/in", f"{tmp_path}/out", own)
    assert bag(got.collect()) == bag(accumulate(whole, "sensor_id", "temp", own).collect())
