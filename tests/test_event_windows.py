"""Windows with allowed lateness and trailing rows on a stream that delivers in parts and restarts."""

from __future__ import annotations

import os

import pytest
from conftest import bag
from pyspark.sql import functions as F

from keyflow.plans import feed, streams

START = 1_709_251_200


def deliver(spark, folder, rows):
    """Add a file of lines ``(msg_id, seconds of arrival, line)`` to the feed."""
    df = spark.createDataFrame(rows, "msg_id long, sec double, line string")
    df = df.select("msg_id", F.timestamp_micros((F.col("sec") * 1_000_000 + START * 1_000_000).cast("long")).alias("arrived_at"),
                   F.lit("host").alias("source_host"), "line")
    df.coalesce(1).write.mode("append").parquet(f"{folder}/reading_lines.parquet")


@pytest.fixture()
def parts(spark, data_root, tmp_path):
    """A folder, and the feed of a real table as six files in order of arrival, a few rows swapped between neighbours."""
    rows = spark.read.parquet(f"{data_root}/sf0.001/reading_lines.parquet").toPandas().sort_values(["arrived_at", "msg_id"])
    cut = [len(rows) * i // 6 for i in range(7)]
    files = [rows.iloc[a:b] for a, b in zip(cut, cut[1:])]

    def start(i):
        own = files[i].iloc[3:] if i else files[i]
        early = [files[i + 1].iloc[:3]] if i < 5 else []
        for part in (own, *early):
            spark.createDataFrame(part).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in/reading_lines.parquet")

    os.makedirs(f"{tmp_path}/in/reading_lines.parquet")
    return f"{tmp_path}/in", start


@pytest.mark.parametrize("job, batch", [
    (streams.sensor_window_min_last_lateness, feed.sensor_window_min_last_lateness),
    (streams.trailing_count_avg, feed.trailing_count_avg),
])
def test_restarts_give_the_batch_result(spark, data_root, tmp_path, parts, job, batch):
    folder, start = parts
    for i in range(6):
        start(i)
        if i % 2:
            got = job(spark, folder, str(tmp_path / "out"))
    want = bag(batch(spark, f"{data_root}/sf0.001").collect())
    assert bag(got.collect()) == want
    assert bag(job(spark, folder, str(tmp_path / "out")).collect()) == want  # nothing new


def test_every_result_of_a_running_stream_is_published_once(spark, data_root, tmp_path, parts):
    folder, start = parts
    out = str(tmp_path / "out")
    for i in range(6):
        start(i)
        results, late = streams._event_windows(spark, folder, out, 15, 3, 60, 3600)
    columns = ["sensor_id", "window_end_sec", "seq", "min_temp", "last_ts_sec"]
    want = feed.window_min_emissions(spark, f"{data_root}/sf0.001").withColumn("window_end_sec", F.unix_seconds("window_end"))
    assert bag(results.select(columns).collect()) == bag(want.select(columns).collect())
    want = feed.late_reading_side_output(spark, f"{data_root}/sf0.001")
    assert bag(late.select("msg_id", "temp").collect()) == bag(want.select("msg_id", "temp").collect())
    published = spark.read.parquet(f"{out}/results")
    assert published.count() > 0.9 * results.count()  # before the input ended


def test_first_result_correction_and_late_row(spark, tmp_path):
    folder, out = str(tmp_path / "in"), str(tmp_path / "out")

    def line(sec, temp, sensor="sensor_100"):
        return f"{sensor},{START + sec},{temp}"

    def run():
        results, late = streams._event_windows(spark, folder, out, 15, 3, 60, 0)
        published = spark.read.parquet(f"{out}/results").where(f"window_end_sec = {START + 15} and sensor_id = 'sensor_100'")
        return sorted((r.seq, r.cnt, r.min_temp) for r in published.collect()), {r.msg_id for r in late.collect()}

    deliver(spark, folder, [(1, 1.0, line(1, 20.0)), (2, 2.0, line(2, 18.0))])
    assert run() == ([], set())  # the window is open
    deliver(spark, folder, [(3, 20.0, line(18, 25.0, "sensor_200"))])
    assert run() == ([(1, 2, 18.0)], set())
    deliver(spark, folder, [(4, 21.0, line(3, 17.5)), (5, 22.0, line(4, 30.0))])
    assert run() == ([(1, 2, 18.0), (2, 3, 17.5), (3, 4, 17.5)], set())
    deliver(spark, folder, [(6, 90.0, line(78, 25.0, "sensor_200")), (7, 91.0, line(5, 1.0))])
    assert run() == ([(1, 2, 18.0), (2, 3, 17.5), (3, 4, 17.5)], {7})


def test_far_off_clocks_and_long_ids(spark, tmp_path):
    folder, long_id = str(tmp_path / "in"), "sensor_" + "x" * 500
    deliver(spark, folder, [(1, 1.0, f"{long_id},{START},20.0"), (2, 2.0, f"sensor_1,{-2**63},1.0"),
                            (3, 3.0, f"sensor_1,{START},30.0"), (4, 4.0, f"sensor_1,{2**63 - 1},2.0")])
    db = streams.window_count_avg_to_db(spark, folder, str(tmp_path / "db"))
    assert {(r.sensor_id, r.cnt, r.avg_temp) for r in db.collect()} == {(long_id, 1, 20.0), ("sensor_1", 1, 30.0), ("sensor_1", 1, 2.0)}
    for job in (feed.late_reading_routes, feed.tumbling_count_avg, feed.sensor_window_min_last_lateness, feed.trailing_count_avg,
                feed.ascending_watermark_windows, streams.sensor_window_min_last_lateness, streams.trailing_count_avg):
        assert any(r.sensor_id == long_id for r in job(spark, folder).collect())
