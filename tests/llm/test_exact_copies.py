"""Exact deduplication against reference SQL and a plain Python model."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from keyflow.llm.exact_copies import EXACT_COPIES_SQL, exact_copies, find_copies, same_text, without_copies

SCHEMA = "doc_id long, text string, kept string"
ROWS = [
    (1, "Same text", "a"),
    (2, "same TEXT", "b"),
    (3, "same text ", "c"),
    (4, None, "d"),
    (5, "", "e"),
    (6, "É same", "f"),
    (7, "é same", "g"),
    (8, "é Same", "h"),
    (9, "long " * 50_000, "i"),
    (10, "LONG " * 50_000, None),
]


def model(rows):
    groups = defaultdict(list)
    lower = {c: c + 32 for c in range(65, 91)}
    for doc_id, text, *_ in rows:
        groups[(text or "").translate(lower)].append(doc_id)
    return sorted(
        (i, max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items()
        for i in ids
    )


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, data_root, folder):
    got = sorted(map(tuple, exact_copies(spark, f"{data_root}/{folder}").collect()))
    db = duckdb.connect()
    db.execute(f"CREATE VIEW documents AS SELECT * FROM '{data_root}/{folder}/documents.parquet'")
    assert got == sorted(db.execute(EXACT_COPIES_SQL).fetchall())


def test_odd_rows(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    assert sorted(map(tuple, find_copies(docs).drop("row_key").collect())) == model(ROWS)
    assert find_copies(docs.limit(0)).collect() == []


def test_texts_with_equal_digests_are_told_apart(spark):
    rows = [(i, f"text {i % 20}", None) for i in range(60)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = find_copies(docs, digest=lambda sha256: F.substring(sha256, 1, 1))
    assert sorted(map(tuple, got.drop("row_key").collect())) == model(rows)


def test_state_is_kept_between_calls(spark, tmp_path):
    folder = f"{tmp_path}/state"
    find_copies(spark.createDataFrame(ROWS[:5], SCHEMA), folder).collect()
    got = find_copies(spark.createDataFrame(ROWS[5:] + [(11, "SAME text", "")], SCHEMA), folder)
    assert sorted(map(tuple, got.drop("row_key").collect())) == model([*ROWS, (11, "SAME text")])


def test_one_row_stays_for_each_text(spark):
    rows = [*ROWS, ROWS[1], ROWS[1], (None, "no id", "x"), (None, "no id", "x"), (3, "other", "y")]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = without_copies(docs)
    assert got.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text[:9]) for r in got.collect() if r.text) == [
        (0, "no id"), (2, "same TEXT"), (3, "other"), (3, "same text"), (6, "É same"), (8, "é Same"), (10, "LONG LONG"),
    ]
    assert got.count() == 8


def test_only_ascii_letters_change(spark):
    texts = ["ABC xyz", "ÀÉ Abc İ", None]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(same_text(F.col("t"))).collect()
    assert [r[0] for r in got] == ["abc xyz", "ÀÉ abc İ", ""]
