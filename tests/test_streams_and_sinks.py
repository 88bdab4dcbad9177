"""Streams equal their batch forms; sinks round-trip and survive replays."""

from __future__ import annotations

import glob
import math
import os

import pytest
from conftest import bag
from pyspark.sql import functions as F

from keyflow.functions import udfs
from keyflow.functions.hashing import scaled_string_hash
from keyflow.functions.text import tokens
from keyflow.operators.aggregates import top_n_by_key
from keyflow.plans import feed, readings_table, streams, text_jobs


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def test_stream_changelogs_equal_batch(spark, small, tmp_path):
    assert bag(streams.avg_temp_retract_stream(spark, small, str(tmp_path / "a")).collect()) == bag(
        feed.avg_temp_changes(spark, small).collect()
    )
    assert bag(streams.top2_temp_retract_stream(spark, small, str(tmp_path / "t")).collect()) == bag(
        feed.top2_temp_changes(spark, small).collect()
    )
    assert bag(streams.sensor_jump_alert_stream(spark, small, 10, str(tmp_path / "j")).collect()) == bag(
        feed.jump_alerts_in_arrival_order(spark, small).collect()
    )


def test_change_logs_fold_to_aggregates(spark, odd, tmp_path):
    changes = streams.sensor_count_retract_stream(spark, odd, str(tmp_path / "c"))
    folded = changes.groupBy("sensor_id").agg(F.sum(F.when(F.col("is_add"), F.col("cnt")).otherwise(-F.col("cnt"))).alias("cnt"))
    assert bag(folded.collect()) == bag(readings_table.count_per_sensor(spark, odd).collect())
    adds = changes.groupBy("sensor_id").agg(F.sum(F.col("is_add").cast("int")).alias("a"), F.sum((~F.col("is_add")).cast("int")).alias("r"))
    assert all(r.a == r.r + 1 for r in adds.collect())


def test_csv_files_round_trip_exactly(spark, odd, tmp_path):
    back = streams.readings_to_csv_files(spark, odd, str(tmp_path / "csv"))
    want = readings_table.readings_table(spark, odd, None).select("sensor_id", "ts_sec", "temp")
    assert bag(back.collect()) == bag(want.collect())


def test_db_and_index_upserts_match_counts_and_replays(spark, odd, tmp_path):
    counts = bag(readings_table.count_per_sensor(spark, odd).collect())
    out = str(tmp_path / "db")
    assert bag(streams.sensor_count_db_upsert(spark, odd, out).collect()) == counts
    # Starting again from the same checkpoint and table leaves the table unchanged.
    assert bag(streams.sensor_count_db_upsert(spark, odd, out).collect()) == counts
    ix = f"file:{tmp_path}/ix"
    docs = streams.sensor_count_index_upsert(spark, odd, ix).collect()
    assert bag([(d.id, d["count"]) for d in docs]) == counts and all(d.doc_id == d.id for d in docs)
    for f in glob.glob(f"{tmp_path}/ix/index/sensor/*.ndjson"):
        with open(f, encoding="utf-8") as fh:
            requests = fh.read().split("\n\n")
        assert all(len(request.splitlines()) <= 20 for request in requests)  # at most 10 actions each


def _py_relay(line: str):
    """Brute-force CSV relay rule for one message."""
    import csv
    import io

    body = line[:-1] if line.endswith("\r") else line
    try:
        fields = next(csv.reader(io.StringIO(body), strict=True))
    except (StopIteration, csv.Error):
        return None
    if len(fields) != 3:
        return None
    import re

    if not re.fullmatch(r"[+-]?[0-9]+", fields[1]) or not (-(2**63) <= int(fields[1]) < 2**63):
        return None
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN", fields[2]):
        return None
    temp = float(fields[2])
    sid = fields[0]
    if any(c in sid for c in ',"\r\n'):
        sid = '"' + sid.replace('"', '""') + '"'
    text = "NaN" if math.isnan(temp) else repr(temp)
    return f"{sid},{text}"


def test_topic_relay_matches_brute_force(spark, small, tmp_path):
    got = {r.msg_id: r.value for r in streams.topic_csv_relay(spark, small, str(tmp_path / "r")).collect()}
    lines = feed.feed(spark, small, ("msg_id", "line")).collect()
    want = {r.msg_id: v for r in lines if (v := _py_relay(r.line)) is not None}
    assert got == want
    with pytest.raises(ValueError):
        streams.topic_csv_relay(spark, small, str(tmp_path / "same"), input_topic="t", output_topic="t")


def test_feed_table_is_exactly_once_across_restarts(spark, small, tmp_path):
    out = str(tmp_path / "ft")
    first = streams.reading_feed_to_table(spark, small, out).count()
    again = streams.reading_feed_to_table(spark, small, out)
    good = feed.reading_line_validation(spark, small).where("ok").count()
    assert first == good and again.count() == good and again.select("msg_id").distinct().count() == good
    bad = spark.read.parquet(f"{out}/quarantine").count()
    assert good + bad == feed.feed(spark, small, ("msg_id",)).count()


def test_udfs_equal_native_forms(spark, small):
    parsed = feed.parsed_feed(spark, small, ("msg_id",))
    a = parsed.select("msg_id", scaled_string_hash(F.col("sensor_id")).alias("h"))
    b = parsed.select("msg_id", udfs.scaled_hash_udf()(F.col("sensor_id")).alias("h"))
    assert bag(a.collect()) == bag(b.collect())
    parsed = parsed.where(~F.isnan("temp"))
    parsed.createOrReplaceTempView("udf_readings")
    udfs.register_split_parts(spark)
    via_udtf = spark.sql(
        "SELECT r.msg_id, r.sensor_id, p.pos, p.word, p.length FROM udf_readings r, LATERAL split_parts(r.sensor_id, '_') p"
    )
    native_split = parsed.select("msg_id", "sensor_id", F.posexplode(tokens(F.col("sensor_id"), "_")).alias("pos", "word"))
    native_split = native_split.select("msg_id", "sensor_id", "pos", "word", F.length("word").alias("length"))
    assert bag(via_udtf.collect()) == bag(native_split.collect())
    udfs.register_mean_udf(spark)
    mean_sql = spark.sql("SELECT sensor_id, mean_udf(temp) AS m FROM udf_readings GROUP BY sensor_id")
    native = parsed.groupBy("sensor_id").agg(F.avg("temp").alias("m"))
    assert bag(mean_sql.collect()) == bag(native.collect())
    clean = parsed
    assert bag(udfs.apply_top_n(clean, "sensor_id", "temp").collect()) == bag(
        top_n_by_key(clean, "sensor_id", "temp").select("sensor_id", "rank", "temp").collect()
    )


def test_word_count_stream_equals_batch(spark, small, tmp_path):
    stream = streams.word_count_line_stream(spark, small, str(tmp_path / "w"))
    batch = text_jobs.word_count_batch(spark, small, keep_empty=False)
    assert bag(stream.collect()) == bag(batch.collect())


def test_text_and_csv_file_sources(spark, tmp_path):
    from keyflow.sources.files import csv_table, text_lines

    folder = tmp_path / "in"
    folder.mkdir()
    (folder / "a.txt").write_text("sensor_1,1547718199,35.8\nsensor_6,1547718201,15.4\n", encoding="utf-8")
    assert [r.value for r in text_lines(spark, str(folder)).collect()] == ["sensor_1,1547718199,35.8", "sensor_6,1547718201,15.4"]
    table = csv_table(spark, str(folder), "sensor_id string, ts_sec bigint, temp double", view="sensor_csv")
    assert spark.sql("SELECT sum(ts_sec) AS s FROM sensor_csv").first().s == 1547718199 + 1547718201
    assert table.count() == 2
