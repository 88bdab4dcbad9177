"""The eight sample readings and hand-checked edge cases, through the real jobs."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from conftest import bag, write_table

from keyflow.plans import feed, readings_table, streams

SAMPLE = [
    "sensor_1,1547718199,35.8",
    "sensor_6,1547718201,15.4",
    "sensor_7,1547718202,6.7",
    "sensor_10,1547718205,38.1",
    "sensor_1,1547718206,32",
    "sensor_1,1547718208,36.2",
    "sensor_1,1547718210,29.7",
    "sensor_1,1547718213,30.9",
]
LINES_SCHEMA = "msg_id long, arrived_at timestamp, source_host string, line string"
READINGS_SCHEMA = "line_no long, sensor_id string, ts_sec long, temp double"
T0 = dt.datetime(2024, 3, 1, 0, 0, 0)


def feed_rows(lines):
    return [(i + 1, T0 + dt.timedelta(seconds=i), "gw", line) for i, line in enumerate(lines)]


def reading_rows(lines):
    out = []
    for i, line in enumerate(lines):
        s, t, v = line.split(",")[:3]
        out.append((i + 1, s, int(t), float(v)))
    return out


@pytest.fixture()
def sample_dir(spark, table_dir):
    write_table(spark, table_dir, "reading_lines", feed_rows(SAMPLE), LINES_SCHEMA)
    write_table(spark, table_dir, "readings", reading_rows(SAMPLE), READINGS_SCHEMA)
    return table_dir


def test_one_key_select_sql_and_fluent_agree(spark, sample_dir):
    sql = feed.sensor_one_key_select(spark, sample_dir, "sensor_1", via="sql").collect()
    fluent = feed.sensor_one_key_select(spark, sample_dir, "sensor_1", via="fluent").collect()
    assert sorted(r.msg_id for r in sql) == [1, 5, 6, 7, 8]
    assert bag(sql) == bag(fluent)


def test_at_most_and_routes(spark, sample_dir):
    assert sorted(r.line_no for r in readings_table.readings_at_most(spark, sample_dir, 30).collect()) == [2, 3, 7]
    routes = {r.msg_id: r.route for r in feed.sensor_threshold_routes(spark, sample_dir, 30).collect()}
    assert sorted(k for k, v in routes.items() if v == "main") == [1, 4, 5, 6, 8]
    assert sorted(k for k, v in routes.items() if v == "side") == [2, 3, 7]


def test_lateral_split_inline_and_sql(spark, sample_dir):
    inline = feed.sensor_id_lateral_split(spark, sample_dir).collect()
    sql = feed.sensor_id_lateral_split(spark, sample_dir, via="sql").collect()
    assert len(inline) == 16
    assert {(r.word, r.length) for r in inline if r.sensor_id == "sensor_10"} == {("sensor", 6), ("10", 2)}
    assert bag(inline) == bag(sql)


def test_trailing_count_avg_per_sensor(spark, sample_dir):
    rows = readings_table.trailing_count_avg_history(spark, sample_dir).collect()
    s1 = sorted((r.line_no, r.cnt, r.avg_temp) for r in rows if r.sensor_id == "sensor_1")
    assert [c for _, c, _ in s1] == [1, 2, 3, 3, 3]
    assert [round(a, 4) for _, _, a in s1] == [35.8, 33.9, 34.6667, 32.6333, 32.2667]


def test_jump_alerts(spark, sample_dir):
    assert readings_table.jump_alert_history(spark, sample_dir, 10).count() == 0
    five = readings_table.jump_alert_history(spark, sample_dir, 5).collect()
    assert [(r.sensor_id, r.prev_temp, r.temp) for r in five] == [("sensor_1", 36.2, 29.7)]
    seeded = readings_table.jump_alert_seeded(spark, sample_dir, 10).collect()
    assert sorted((r.sensor_id, r.prev_temp, r.temp) for r in seeded) == [
        ("sensor_1", 0.0, 35.8),
        ("sensor_10", 0.0, 38.1),
        ("sensor_6", 0.0, 15.4),
    ]


def test_counts_means_top2_and_hash(spark, sample_dir):
    counts = {r.sensor_id: r.cnt for r in readings_table.count_per_sensor(spark, sample_dir).collect()}
    assert counts == {"sensor_1": 5, "sensor_6": 1, "sensor_7": 1, "sensor_10": 1}
    means = {r.sensor_id: r.avg_temp for r in readings_table.avg_temp_per_sensor(spark, sample_dir).collect()}
    assert means["sensor_1"] == pytest.approx(32.92)
    top = bag(readings_table.top_n_temp_per_sensor(spark, sample_dir).collect())
    assert ("sensor_1", 1, 36.2) in top and ("sensor_1", 2, 35.8) in top and len(top) == 5
    padded = readings_table.top_n_temp_per_sensor(spark, sample_dir, pad=True).collect()
    assert sorted(r.temp for r in padded if r.rank == 2)[:3] == [-1.7976931348623157e308] * 3
    hashes = {r.sensor_id: r.hash_value for r in feed.scaled_string_hash_readings(spark, sample_dir).collect()}
    assert hashes == {"sensor_1": 1657443616, "sensor_6": 1657444116, "sensor_7": 1657444216, "sensor_10": -158550656}
    sql = {r.sensor_id: r.hash_value for r in feed.scaled_string_hash_readings(spark, sample_dir, via="sql").collect()}
    assert sql == hashes


def test_count_retract_log(spark, sample_dir, tmp_path):
    from keyflow.operators import changelog
    from keyflow.operators.ordering import with_chunk
    from pyspark.sql import functions as F

    df = readings_table.readings_table(spark, sample_dir, None)
    batch = changelog.count_changes(with_chunk(df, F.col("line_no"), "_chunk", width=3), "sensor_id", ["line_no"], "_chunk", "line_no")
    rows = batch.collect()
    assert sum(r.is_add for r in rows) == 8 and sum(not r.is_add for r in rows) == 4
    s1 = [(r.cnt if r.is_add else -r.cnt) for r in sorted(rows, key=lambda r: (r.line_no, r.is_add)) if r.sensor_id == "sensor_1"]
    assert s1 == [1, -1, 2, -2, 3, -3, 4, -4, 5]
    streamed = streams.sensor_count_retract_stream(spark, sample_dir, out_dir=str(tmp_path / "out")).collect()
    assert bag(streamed) == bag(rows)


def test_tumbling_and_window_min(spark, sample_dir):
    rows = feed.tumbling_count_avg(spark, sample_dir).collect()
    got = {(r.sensor_id, int(r.window_end.replace(tzinfo=dt.timezone.utc).timestamp())): (r.cnt, round(r.avg_temp, 4)) for r in rows}
    assert got == {
        ("sensor_1", 1547718200): (1, 35.8),
        ("sensor_1", 1547718210): (2, 34.1),
        ("sensor_1", 1547718220): (2, 30.3),
        ("sensor_6", 1547718210): (1, 15.4),
        ("sensor_7", 1547718210): (1, 6.7),
        ("sensor_10", 1547718210): (1, 38.1),
    }


def test_sustained_rise_cases(spark, table_dir):
    cases = {
        "steady": [(0, 10), (4, 11), (8, 12)],
        "fall": [(0, 10), (4, 9)],
        "equal": [(0, 10), (4, 10)],
        "one_up": [(0, 5)],
        "one_down": [(0, -5)],
        "restart_fall": [(0, 10), (4, 9), (6, 11)],
        "restart_alert": [(0, 1), (6, 2), (12, 3), (18, 4)],
        "fall_at_deadline": [(0, 10), (10, 9)],
    }
    want = {"steady": [10], "fall": [], "equal": [10], "one_up": [10], "one_down": [], "restart_fall": [16],
            "restart_alert": [10, 22], "fall_at_deadline": [10]}
    rows, n = [], 0
    for key, pts in cases.items():
        for t, v in pts:
            n += 1
            rows.append((n, key, t, float(v)))
    write_table(spark, table_dir, "readings", rows, READINGS_SCHEMA)
    out = readings_table.sustained_rise_alerts_event_time(spark, table_dir, 10, target_rows=2).collect()
    got = {k: sorted(r.fired_at_sec for r in out if r.sensor_id == k) for k in cases}
    assert got == want


def test_late_routes_and_final_windows(spark, table_dir):
    # One key, event times in seconds, one row per arrival.
    pts = [(1, 1, 20.0), (2, 18, 25.0), (3, 5, 10.0), (4, 78, 30.0), (5, 6, 5.0), (6, 7, 1.0)]
    lines = [f"k,{t},{v}" for _, t, v in pts]
    write_table(spark, table_dir, "reading_lines", feed_rows(lines), LINES_SCHEMA)
    routes = {r.msg_id: r.route for r in feed.late_reading_routes(spark, table_dir, 15, 3, 60).collect()}
    assert routes == {1: "on_time", 2: "on_time", 3: "allowed", 4: "on_time", 5: "late", 6: "late"}
    final = feed.sensor_window_min_last_lateness(spark, table_dir, 15, 3, 60).collect()
    got = sorted((int(r.window_end.replace(tzinfo=dt.timezone.utc).timestamp()), r.min_temp, r.last_ts_sec) for r in final)
    assert got == [(15, 10.0, 5), (30, 25.0, 18), (90, 30.0, 78)]
    emitted = feed.window_min_emissions(spark, table_dir, 15, 3, 60).collect()
    first_window = sorted((r.seq, r.min_temp, r.last_ts_sec) for r in emitted if r.window_end.replace(tzinfo=dt.timezone.utc).timestamp() == 15)
    assert first_window == [(1, 20.0, 1), (2, 10.0, 5)]


def test_parse_edge_lines(spark, table_dir):
    lines = [
        "s_1,1547718199,35.85",
        "sensor_1,1547718199,35.8,x",
        "sensor_1,not_a_number,35.8",
        "sensor_1,1547718199,NaN",
        "sensor_1,1547718199, 7.5\r",
        "sensor_1,1547718199,29.8C",
        "",
    ]
    write_table(spark, table_dir, "reading_lines", feed_rows(lines), LINES_SCHEMA)
    checked = {r.msg_id: r for r in feed.reading_line_validation(spark, table_dir).collect()}
    assert checked[1].ok and checked[2].ok and checked[5].temp == 7.5
    assert checked[3].reason == "bad_timestamp" and checked[6].reason == "bad_temperature"
    assert checked[7].reason == "too_few_fields" and math.isnan(checked[4].temp)
    kept = {r.msg_id for r in feed.sensor_threshold_routes(spark, table_dir).collect()}
    assert 1 not in kept and 2 in kept  # exactly 20 characters is not longer than 20
