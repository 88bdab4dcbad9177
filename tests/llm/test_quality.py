"""Text quality: counts against a plain count, and verdicts against labels that the rules never see."""

from __future__ import annotations

import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from keyflow.llm.quality import count_text, document_quality, fit_rules, judge, probability_good


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    inside = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)}
    repeated_lines = sum(line in lines[:i] for i, line in enumerate(lines))
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), repeated_lines, len(inside)


def counted(text):
    found = count_text(text)
    return found[0], found[1], found[2], found[4], found[5]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(["a", "b", " ", "\n", " ", " ", "#", "é", "\x1c", "a b a b a b a b a b "]), max_size=60))
def test_counts_match_a_plain_count(parts):
    assert counted("".join(parts)) == plain_counts("".join(parts))


def test_verdicts_fit_the_labels(spark, data_root):
    folder = f"{data_root}/sf0.1"
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").filter("doc_id % 50 = 0").collect()}
    rows = document_quality(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id", "left").collect()
    assert len(rows) == spark.read.parquet(f"{folder}/documents.parquet").count()
    for r in rows:
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
        assert not (r.kept and r.base_failed) and 0 <= r.good <= 1
        if r.doc_id in texts and r.n_words < 1000:
            assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_counts(texts[r.doc_id] or "")
    kept = {q: np.mean([r.kept for r in rows if r.quality == q and r.n_words >= 20]) for q in (0, 1)}
    assert kept[1] > 0.98 and kept[0] < 0.05


def test_accuracies_are_found_without_labels():
    rng = np.random.default_rng(2)
    good = rng.random(20_000) < 0.7
    right = np.array([[0.95, 0.9, 0.85, 0.8, 0.97], [0.6, 0.7, 0.8, 0.5, 0.65]])
    votes = np.where(rng.random((20_000, 5)) < right[1 - good.astype(int)], 1, -1) * np.where(good, 1, -1)[:, None]
    votes[rng.random(votes.shape) < 0.2] = 0
    patterns, texts = np.unique(votes, axis=0, return_counts=True)
    share, accuracy = fit_rules(patterns, texts.astype(float))
    assert abs(share - 0.7) < 0.03 and np.abs(accuracy - right).max() < 0.05
    assert ((probability_good(votes, share, accuracy) > 0.5) == good).mean() > 0.9


def test_one_bad_vote_does_not_decide():
    patterns = np.array([[1] * 8, [-1] * 4 + [1] * 4, [1] * 7 + [-1]])
    good = probability_good(patterns, *fit_rules(patterns, np.array([900.0, 100.0, 3.0])))
    assert (good > 0.5).tolist() == [True, False, True]


def test_odd_texts(spark):
    fine = " ".join(f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(300))
    rows = [(1, fine), (1, fine), (2, None), (3, ""), (4, "x" * 3_000_000), (5, "a " * 1_000_000), (None, fine), (6, " \n\t")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("votes", F.lit("x")).withColumn("counts", F.lit(1))
    got = {(r.doc_id, r.n_words, r.n_repeat_words, r.kept) for r in judge(docs).collect()}
    assert got == {
        (1, 300, 0, True), (2, 0, 0, False), (3, 0, 0, False), (4, 1, 0, False),
        (5, 1_000_000, 1_000_000, False), (None, 300, 0, True), (6, 0, 0, False),
    }
    assert judge(docs).count() == len(rows) and judge(docs.limit(0)).collect() == []
