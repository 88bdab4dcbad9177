"""Tokenizing, word counts, the string hash and JSON message decoding."""

from __future__ import annotations

import datetime as dt

from conftest import write_table
from pyspark.sql import functions as F

from keyflow.functions.hashing import scaled_string_hash
from keyflow.functions.text import tokens
from keyflow.plans import streams, text_jobs

TEXT_SCHEMA = "line_id long, file_name string, line_no int, line string"
MSG_SCHEMA = "kafka_partition int, kafka_offset long, kafka_ts timestamp, msg_key string, value string"


def test_tokens_follow_split_rules(spark):
    df = spark.createDataFrame([("a  b ",), (" a",), ("",), ("  ",), ("a",), ("x\ty",)], "line string")
    got = [r.t for r in df.select(tokens(F.col("line")).alias("t")).collect()]
    assert got == [["a", "", "b"], ["", "a"], [""], [], ["a"], ["x\ty"]]


def test_word_counts_batch_stream_and_history(spark, table_dir, tmp_path):
    lines = ["a  b ", " a", "", "  ", "a"]
    write_table(spark, table_dir, "text_lines", [(i, "f.txt", i + 1, s) for i, s in enumerate(lines)], TEXT_SCHEMA)
    batch = {r.word: r.cnt for r in text_jobs.word_count_file_to_csv(spark, table_dir, str(tmp_path / "csv")).collect()}
    assert batch == {"a": 3, "b": 1, "": 3}
    stream = {r.word: r.cnt for r in streams.word_count_line_stream(spark, table_dir, str(tmp_path / "s")).collect()}
    assert stream == {"a": 3, "b": 1}
    hist = sorted((r.line_id, r.pos, r.word, r.cnt) for r in text_jobs.word_count_running_history(spark, table_dir).collect())
    assert hist == [(0, 0, "a", 1), (0, 1, "b", 1), (1, 0, "a", 2), (4, 0, "a", 3)]


def test_word_count_stream_resumes_without_double_counting(spark, table_dir, tmp_path):
    first = [(0, "f.txt", 1, "x y x"), (1, "f.txt", 2, "y")]
    write_table(spark, table_dir, "text_lines", first, TEXT_SCHEMA)
    out = str(tmp_path / "wc")
    streams.word_count_line_stream(spark, table_dir, out)
    # A second file arrives; the job restarts from its checkpoint.
    spark.createDataFrame([(2, "g.txt", 1, "x z")], TEXT_SCHEMA).coalesce(1).write.mode("append").parquet(
        f"{table_dir}/text_lines.parquet"
    )
    counts = {r.word: r.cnt for r in streams.word_count_line_stream(spark, table_dir, out).collect()}
    assert counts == {"x": 3, "y": 2, "z": 1}


def test_scaled_hash_examples(spark):
    df = spark.createDataFrame([("",), ("温度",), ("a😀",)], "s string")
    assert [r.h for r in df.select(scaled_string_hash(F.col("s")).alias("h")).collect()] == [-10000, 89836100, 186601600]
