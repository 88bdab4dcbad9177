"""Jobs without a SQL statement, checked against plain Python models."""

from __future__ import annotations

import json
import math
import os
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from keyflow.plans import feed, readings_table, streams, text_jobs


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def rise_model(rows, duration, initial=0.0):
    """rows: (key, clock, order, temp) already skipping unusable rows."""
    by_key = defaultdict(list)
    for k, c, o, t in rows:
        by_key[k].append((c, o, t))
    out = set()
    for k, pts in by_key.items():
        pts.sort()
        last, pending, armed = initial, None, None
        for c, _, t in pts:
            if pending is not None and pending <= c:
                out.add((k, armed, pending))
                pending = None
            if t > last and pending is None:
                pending, armed = c + duration, c
            elif t < last:
                pending = None
            last = t
        if pending is not None:
            out.add((k, armed, pending))
    return out


def test_rise_alerts_event_time_match_model(spark, folder):
    rows = readings_table.readings_table(spark, folder, None).collect()
    usable = [
        (r.sensor_id, r.ts_sec, r.line_no, r.temp)
        for r in rows
        if r.sensor_id is not None and r.ts_sec is not None and r.temp is not None and not math.isnan(r.temp)
    ]
    got = {
        (r.sensor_id, r.armed_at_sec, r.fired_at_sec)
        for r in readings_table.sustained_rise_alerts_event_time(spark, folder, target_rows=500).collect()
    }
    assert got == rise_model(usable, 10)


def test_rise_alerts_arrival_clock_match_model(spark, folder):
    parsed = feed.parsed_feed(spark, folder, ("msg_id", "arrived_at"), min_length=20)
    rows = parsed.select("sensor_id", F.unix_micros("arrived_at").alias("c"), "msg_id", "temp").collect()
    usable = [(r.sensor_id, r.c, r.msg_id, r.temp) for r in rows if not math.isnan(r.temp)]
    got = feed.sustained_rise_alerts_arrival_clock(spark, folder, target_rows=500)
    got = {(r.sensor_id, r.a, r.f) for r in got.select("sensor_id", F.unix_micros("armed_at").alias("a"), F.unix_micros("fired_at").alias("f")).collect()}
    assert got == rise_model(usable, 10_000_000)


def _person(v):
    if not v or not v.startswith("{") or not v.endswith("}"):
        return None
    try:
        o = json.loads(v)
    except ValueError:
        return None
    if not isinstance(o, dict):
        return None

    def text(x):
        if x is None:
            return None
        if isinstance(x, bool):
            return "true" if x else "false"
        return x if isinstance(x, str) else json.dumps(x)

    a = o.get("age")
    age = None
    if isinstance(a, bool):
        age = None
    elif isinstance(a, int):
        age = a if -(2**63) <= a < 2**63 else None
    elif isinstance(a, float):
        age = int(a) if a.is_integer() and abs(a) < 2**63 else None
    elif isinstance(a, str) and re.fullmatch(r"-?[0-9]+", a) and -(2**63) <= int(a) < 2**63:
        age = int(a)
    return text(o.get("name")), age, text(o.get("sex"))


def _num(x: float) -> str:
    return "NaN" if math.isnan(x) else repr(x)


def test_jump_alert_messages_match_batch_alerts(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    alerts = feed.jump_alerts_in_arrival_order(spark, folder).collect()
    want = {}
    for a in alerts:
        sid = a.sensor_id
        if any(c in sid for c in ',"\r\n'):
            sid = '"' + sid.replace('"', '""') + '"'
        want[a.msg_id] = f"{sid},{_num(a.prev_temp)},{_num(a.temp)}"
    got = {r.msg_id: r.value for r in streams.jump_alerts_to_topic(spark, folder, out_dir=str(tmp_path / "t")).collect()}
    assert got == want


def test_approximate_jobs_stay_within_bounds(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    lines = text_jobs.text_lines(spark, folder, ("file_name", "line")).collect()
    exact = defaultdict(set)
    counts = Counter()
    for r in lines:
        for w in r.line.split(" "):
            if w:
                exact[r.file_name].add(w)
                counts[w] += 1
    for r in text_jobs.approx_distinct_words(spark, folder).collect():
        assert abs(r.distinct_words - len(exact[r.file_name])) <= 0.05 * len(exact[r.file_name])
    n = sum(counts.values())
    heavy = {r.word: r.approx_cnt for r in text_jobs.heavy_hitter_words(spark, folder).collect()}
    assert {w for w, c in counts.items() if c >= 0.001 * n} <= set(heavy)
    assert all(counts[w] >= 0.0009 * n and counts[w] - 0.0001 * n <= c <= counts[w] for w, c in heavy.items())
    groups = defaultdict(list)
    for r in readings_table.readings_table(spark, folder, None).collect():
        if r.sensor_id is not None and r.ts_sec is not None and r.temp is not None and not math.isnan(r.temp):
            groups[(r.sensor_id, r.ts_sec // 86400)].append(r.temp)
    for r in readings_table.approx_temp_quantiles(spark, folder).collect():
        vals = sorted(groups[(r.sensor_id, (r.day.toordinal() - 719163))])
        assert r.n == len(vals)
        for q, v in ((0.5, r.p50), (0.95, r.p95)):
            target = math.ceil(q * len(vals))
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * len(vals)
