"""Sustained-rise alerts from a stream that stops and goes on."""

from __future__ import annotations

from conftest import bag
from pyspark.sql import functions as F

from keyflow.operators.alerts import calls_for
from keyflow.plans import feed, streams


def test_restarts_give_the_batch_alerts(spark, data_root, tmp_path):
    folder, out = f"{tmp_path}/in", f"{tmp_path}/out"
    whole = spark.read.parquet(f"{data_root}/sf0.001/reading_lines.parquet")
    cuts = whole.select(F.percentile_approx(F.unix_micros("arrived_at"), [0.3, 0.6])).first()[0]
    part = sum((F.unix_micros("arrived_at") > cut).cast("int") for cut in cuts)
    for i in range(3):
        whole.where(part == i).write.mode("append").parquet(f"{folder}/reading_lines.parquet")
        got = streams.sustained_rise_alerts_arrival_clock(spark, folder, out_dir=out)
    want = feed.sustained_rise_alerts_arrival_clock(spark, f"{data_root}/sf0.001")
    assert bag(got.collect()) == bag(want.collect())
    assert spark.read.parquet(f"{out}/results").count() > 0.9 * want.count()


def test_deadlines_across_micro_batches(spark, tmp_path):
    folder, out = f"{tmp_path}/in", f"{tmp_path}/out"

    def deliver(*rows):
        df = spark.createDataFrame([(i, s, f"{sensor},1709251519,{t}") for i, s, sensor, t in rows], "msg_id long, s long, line string")
        df = df.select("msg_id", F.timestamp_seconds("s").alias("arrived_at"), F.lit("h").alias("source_host"), "line")
        df.coalesce(1).write.mode("append").parquet(f"{folder}/reading_lines.parquet")
        streams.sustained_rise_alerts_arrival_clock(spark, folder, out_dir=out, wait_sec=0)
        raised = spark.read.parquet(f"{out}/results").collect()
        return {(r.sensor_id[-3:], r.armed_at // 10**6, r.fired_at // 10**6) for r in raised}

    assert deliver((1, 100, "sensor_aaa", 5.0), (2, 101, "sensor_bbb", 5.0), (3, 102, "sensor_ccc", "Infinity")) == set()
    assert deliver((4, 105, "sensor_aaa", 4.0), (5, 106, "sensor_bbb", 6.0)) == set()  # aaa fell in time
    fired = {("bbb", 101, 111), ("ccc", 102, 112)}
    assert deliver((6, 112, "sensor_aaa", 3.0)) == fired  # silent sensors too
    assert deliver((7, 113, "sensor_ccc", "Infinity"), (8, 114, "sensor_bbb", 6.5), (9, 130, "sensor_aaa", 2.0)) == fired | {("bbb", 114, 124)}


def test_ten_times_the_rows_take_ten_times_the_calls():
    assert calls_for(50_000_000_000, 200) == 10 * calls_for(5_000_000_000, 200)
    assert calls_for(10, 8) == 32
