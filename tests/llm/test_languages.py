"""Language identification: held-out accuracy, calibration and odd rows."""

from __future__ import annotations

import zlib

import numpy as np
from pyspark.sql import functions as F

from keyflow.llm.languages import document_languages, fit_languages, in_known_language, language, ngrams, train


def test_held_out_accuracy(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "lang")
    got = document_languages(spark, f"{data_root}/sf0.01").join(docs, "doc_id").collect()
    assert len(got) == 1000
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in got)
    held_out = [r for r in got if r.held_out]
    right = np.mean([r.lang_pred == r.lang for r in held_out])
    assert right >= 0.97
    assert abs(np.mean([r.score for r in held_out]) - right) < 0.05


def test_unusual_texts(spark, data_root):
    model = fit_languages(spark.read.parquet(f"{data_root}/odd/documents.parquet"))
    texts = [None, "", "123 !?", "the", "the " * 1_000_000]
    rows = spark.createDataFrame([(t, "x") for t in texts], "text string, score string")
    got = rows.select(language(model, F.col("text")).alias("found")).select("found.*").collect()
    assert [r.lang_pred for r in got] == ["und", "und", "und", "en", "en"]
    assert all(0 <= r.score <= 1 for r in got)


def test_without_labels_nothing_is_known(spark):
    docs = spark.createDataFrame([(1, "some words", None)], "doc_id long, text string, lang string")
    assert in_known_language(docs).collect() == []
    assert in_known_language(docs.limit(0)).collect() == []


def test_filter_keeps_rows_as_they_are(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet")
    left = in_known_language(docs)
    assert left.columns == docs.columns
    texts = docs.filter("text rlike '[a-zA-Z]'").count()
    assert texts * 0.99 <= left.count() <= texts


def test_long_texts_are_read_whole():
    short = np.concatenate(list(ngrams("ab " * 10)))
    long = np.concatenate(list(ngrams("ab " * 700_000)))
    assert set(short) <= set(long) and len(long) > 4_000_000


def test_most_weights_are_zero():
    texts = ["aba bab", "cdc dcd", "efe fef"] * 40
    model = train(texts, ["one", "two", "three"] * 40)
    assert np.count_nonzero(model.weights) < 100
    assert model.predict("bababa")[0] == "one" and model.predict("dcdc")[0] == "two"
