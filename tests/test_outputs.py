"""Streams with several outputs: every row reaches one, and each output can be read back."""

from __future__ import annotations

import pytest
from conftest import bag
from pyspark.sql import functions as F

from keyflow.plans import feed, streams


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.mark.parametrize("job, batch, table", [
    (streams.reading_line_validation, feed.reading_line_validation, "reading_lines"),
])
def test_bad_rows_are_quarantined_with_their_text(spark, folder, tmp_path, job, batch, table):
    out = str(tmp_path / "out")
    want = batch(spark, folder)
    assert bag(job(spark, folder, out).collect()) == bag(want.collect())
    assert bag(job(spark, folder, out).collect()) == bag(want.collect())  # nothing new
    bad = spark.read.parquet(f"{out}/quarantine")
    text = "line" if table == "reading_lines" else "value"
    source = spark.read.parquet(f"{folder}/{table}.parquet")
    assert bad.count() > 0 and bad.join(source, [c for c in bad.columns if c in source.columns], "left_anti").isEmpty()
    assert bad.where(f"{text} is null or reason is null").isEmpty()
    counts = {r.output: r["rows"] for r in spark.read.parquet(f"{out}/counts").collect()}
    assert counts == {"table": want.where("ok").count(), "quarantine": bad.count()}


def test_threshold_has_two_outputs(spark, folder, tmp_path):
    got = streams.sensor_threshold_side_output(spark, folder, 30.0, str(tmp_path / "out"))
    assert bag(got.collect()) == bag(feed.sensor_threshold_routes(spark, folder).collect())
    main, side = (spark.read.parquet(f"{tmp_path}/out/{name}") for name in ("main", "side"))
    assert main.where("temp <= 30 or isnan(temp)").isEmpty() and side.where("temp > 30 and not isnan(temp)").isEmpty()


def test_processing_time_is_that_of_the_run(spark, folder):
    before = spark.range(1).select(F.current_timestamp()).first()[0]
    got = feed.processing_time_column(spark, folder).agg(F.min("pt"), F.max("pt"), F.count("*")).first()
    after = spark.range(1).select(F.current_timestamp()).first()[0]
    assert before <= got[0] == got[1] <= after and got[2] == feed.parsed_feed(spark, folder).count()
