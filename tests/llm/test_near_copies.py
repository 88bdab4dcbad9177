"""Near-duplicate classes against a brute-force comparison of all pairs."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from keyflow.llm.classes import connected_classes
from keyflow.llm.near_copies import find_near_copies, shingles, similar, without_near_copies

SCHEMA = "doc_id long, text string, class_id string"


def common_in_order(a, b):
    """Length of the longest common subsequence, the slow way."""
    row = [0] * (len(b) + 1)
    for x in a:
        last = 0
        for j, y in enumerate(b):
            last, row[j + 1] = row[j + 1], last + 1 if x == y else max(row[j + 1], row[j])
    return row[-1]


def edited(words, rng, edits):
    words = list(words)
    for _ in range(edits):
        at = rng.randrange(len(words))
        words[at : at + 1] = rng.choice([[], [f"new{rng.random()}"], [words[at], "more"]])
    return words


def test_alignment_matches_plain_common_subsequence():
    rng = random.Random(1)
    seen = set()
    for _ in range(300):
        a = [f"w{rng.randrange(60)}" for _ in range(rng.randrange(6, 120))]
        b = edited(a, rng, rng.randrange(0, 4))
        if rng.random() < 0.2:
            b = b[len(b) // 2 :] + b[: len(b) // 2]
        x, y = (shingles(" ".join(w)).astype(np.uint32) for w in (a, b))
        common = common_in_order(x.tolist(), y.tolist())
        alike = common / (len(x) + len(y) - common) >= 0.8
        assert similar(x, y) == alike
        seen.add(alike)
    assert seen == {True, False}


def test_classes_match_all_pairs(spark):
    rng = random.Random(2)
    passage = [f"shared{i}" for i in range(60)]
    texts = []
    for group in range(40):
        base = [f"g{group}w{rng.randrange(400)}" for _ in range(rng.randrange(30, 300))]
        if group % 2:
            base[10:10] = passage
        texts += [" ".join(edited(base, rng, len(base) // 60)) for _ in range(1 + group % 4)]
    texts += [" ".join(edited(passage * 3, rng, 2)) for _ in range(60)]
    rows = [(i, text, "x") for i, text in enumerate(texts)]
    rng.shuffle(rows)
    items = [shingles(text).astype(np.uint32) for text in texts]
    root = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if similar(items[i], items[j]):
                root = [min(root[i], root[j]) if r in (root[i], root[j]) else r for r in root]
    got = find_near_copies(spark.createDataFrame(rows, SCHEMA).repartition(6)).collect()
    assert {r.doc_id: r.class_id for r in got} == dict(enumerate(root))
    assert {r.doc_id for r in got if r.kept} == set(root)
    assert all(r.class_size == root.count(r.class_id) for r in got)


def test_pairs_among_texts_that_share_a_long_passage(spark):
    passage = " ".join(f"shared{i}" for i in range(174))
    texts = [
        " ".join([passage, *(f"pair{i // 2}w{j}" for j in range(12)), *(f"own{i}w{j}" for j in range(18))])
        for i in range(2000)
    ]  # two of a pair are alike at 0.83, all others at 0.74
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], SCHEMA)
    got = {r.doc_id: r.class_id for r in find_near_copies(docs.repartition(6)).collect()}
    assert got == {i: i - i % 2 for i in range(2000)}


def test_odd_rows(spark):
    long = " ".join(f"word{i % 5000}" for i in range(60_000))
    rows = [
        (1, None, "a"), (2, "", "a"), (3, "?!", None), (4, "one two", "b"), (5, "One, two.", "b"), (6, "one", "b"),
        (7, long, "c"), (8, long + " end", "c"), (9, "a a a a a a a a", "d"), (9, "a a a a a a a a", "d"),
        (None, "no id at all here now", "e"), (None, "No id at all here now!", "e"),
    ]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = sorted((r.doc_id or 0, r.class_id or 0, r.class_size) for r in find_near_copies(docs).collect())
    assert got == [
        (0, 0, 2), (0, 0, 2), (1, 1, 1), (2, 2, 1), (3, 3, 1), (4, 4, 2), (5, 4, 2), (6, 6, 1), (7, 7, 2), (8, 7, 2),
        (9, 9, 2), (9, 9, 2),
    ]
    left = without_near_copies(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in left.collect()) == [0, 1, 2, 3, 4, 6, 7, 9]
    assert find_near_copies(docs.limit(0)).collect() == []


@pytest.mark.parametrize("seed", [1, 2])
def test_connected_classes(spark, seed):
    rng = random.Random(seed)
    links = [(i, i + 1) for i in range(100, 140)] + [(200, i) for i in range(201, 260)]
    links += [tuple(rng.sample(range(1000, 1200), 2)) for _ in range(120)]
    root = defaultdict(int)
    for a, b in links:
        root[a], root[b] = a, b
    for _ in range(200):
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    got = connected_classes(spark.createDataFrame(links, "a long, b long"))
    assert {r.node: r["class"] for r in got.collect()} == root
