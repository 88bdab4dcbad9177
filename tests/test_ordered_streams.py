"""Streams whose input turns up in several parts, late parts first, and across restarts."""

from __future__ import annotations

import os
import shutil

import pytest
from conftest import bag
from pyspark.sql import functions as F

from keyflow.functions.readings import parse_readings, validate_lines
from keyflow.operators.aggregates import top_n_by_key
from keyflow.operators.alerts import jump_alerts
from keyflow.plans import feed, streams


@pytest.fixture()
def halves(spark, data_root, tmp_path):
    """A table folder and a function that delivers its feed in two parts, the later one first."""

    def start(name, order):
        whole = f"{data_root}/sf0.001/{name}.parquet"
        rows = spark.read.parquet(whole)
        middle = rows.select(F.percentile_approx(F.col(order).cast("double"), 0.5)).first()[0]
        os.makedirs(f"{tmp_path}/in/{name}.parquet")

        def deliver(late):
            part = rows.where((F.col(order).cast("double") > middle) == F.lit(late))
            part.write.mode("append").parquet(f"{tmp_path}/in/{name}.parquet")

        return deliver

    return start


JOBS = {
    "jump": (streams.sensor_jump_alert_stream, "reading_lines", "arrived_at"),
    "avg": (streams.avg_temp_retract_stream, "reading_lines", "arrived_at"),
    "count": (streams.sensor_count_retract_stream, "readings", "line_no"),
    "persons": (streams.person_messages_to_db_table, "person_messages", "kafka_ts"),
    "index": (streams.person_index_upsert, "person_messages", "kafka_ts"),
}


@pytest.mark.parametrize("job", JOBS)
def test_two_parts_give_the_same_as_one(spark, data_root, tmp_path, halves, job):
    run, table, order = JOBS[job]
    shutil.copytree(f"{data_root}/sf0.001", f"{tmp_path}/in", ignore=lambda _, names: {f"{table}.parquet"} & set(names))
    os.chmod(f"{tmp_path}/in", 0o755)
    deliver = halves(table, order)
    out = str(tmp_path / "out")
    for late in (True, False):
        deliver(late)
        got = run(spark, f"{tmp_path}/in", out_dir=out)
    again = run(spark, f"{tmp_path}/in", out_dir=out)
    want = bag(run(spark, f"{data_root}/sf0.001", out_dir=str(tmp_path / "one")).collect())
    assert bag(got.collect()) == want and bag(again.collect()) == want


def test_carriage_returns_and_odd_numbers(spark):
    lines = ["sensor_1,1709251519,\r", "sensor_1,1709251519\r,20.0", "sensor_1,1709251519,20.0\r"]
    rows = spark.createDataFrame(list(enumerate(lines)), "msg_id long, line string")
    assert [r.reason for r in validate_lines(rows).orderBy("msg_id").collect()] == ["bad_temperature", "bad_timestamp", None]
    with pytest.raises(Exception, match="unparseable reading line"):
        parse_readings(rows, on_error="fail").collect()


def test_padding_adds_missing_ranks_only(spark):
    rows = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("a", 3.0), ("b", 1.0)], "k string, v double")
    got = top_n_by_key(rows, "k", "v", 2, pad=True).collect()
    assert sorted((r.k, r["rank"]) for r in got) == [("a", 1), ("a", 2), ("b", 1), ("b", 2)]


def test_equal_infinities_do_not_alert(spark):
    inf = float("inf")
    rows = spark.createDataFrame([(0, "a", inf), (1, "a", inf), (2, "a", 1.0)], "n long, k string, temp double")
    got = jump_alerts(rows.withColumn("c", F.lit(0)), "k", ["n"], "c").collect()
    assert [r.n for r in got] == [2]


def test_far_off_clock_gives_no_error(spark, tmp_path):
    rows = [(1, "sensor_1,1709251519000000000,20.0"), (2, "sensor_1,1709251519,20.0")]
    df = spark.createDataFrame(rows, "msg_id long, line string").withColumn("arrived_at", F.current_timestamp())
    df.withColumn("source_host", F.lit("h")).write.parquet(f"{tmp_path}/reading_lines.parquet")
    assert feed.late_reading_routes(spark, str(tmp_path)).count() == 2


def feed_part(spark, folder, *rows):
    """Add a file with readings ``(msg_id, arrival second, temperature)`` of one sensor."""
    df = spark.createDataFrame(rows, "msg_id long, sec long, temp double")
    line = F.concat(F.lit("sensor_12345,1709251519,"), "temp")
    df.select("msg_id", F.timestamp_seconds("sec").alias("arrived_at"), F.lit("h").alias("source_host"), line.alias("line")).coalesce(
        1
    ).write.mode("append").parquet(f"{folder}/reading_lines.parquet")


def test_no_alert_is_published_before_its_order_is_final(spark, tmp_path):
    folder, out = str(tmp_path / "in"), str(tmp_path / "out")

    def published(ended=False):
        return {(r.msg_id, r.value) for r in streams.jump_alerts_to_topic(spark, folder, out_dir=out, ended=ended).collect()}

    feed_part(spark, folder, (1, 1000, 10.0), (3, 1010, 24.0))
    assert published() == set()
    feed_part(spark, folder, (2, 1005, 17.0))
    assert published() == set()
    feed_part(spark, folder, (4, 9000, 50.0))
    assert published() == set()  # 10, 17 and 24 do not jump, and 50 may still change
    assert published(ended=True) == {(4, "sensor_12345,24.0,50.0")}


def test_a_micro_batch_does_not_read_earlier_rows(spark, tmp_path):
    """Files of an earlier batch can be gone once it is worked off, as long as rows come in order."""
    folder, out = str(tmp_path / "in"), str(tmp_path / "out")
    for i in range(4):
        feed_part(spark, folder, (2 * i, 10_000 * i, 10.0), (2 * i + 1, 10_000 * i + 1, 20.0 + i))
        got = streams.avg_temp_retract_stream(spark, folder, out)
        for old in range(i):
            shutil.rmtree(f"{out}/rows/batch_id={old}", ignore_errors=True)
    want = feed.avg_temp_changes(spark, folder)
    assert bag(got.collect()) == bag(want.collect())
    written = spark.read.parquet(f"{out}/results")
    assert written.count() == written.select("msg_id", "is_add").distinct().count()
