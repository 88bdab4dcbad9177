"""Personal data: patterns against plain regular expressions, decoding against all labellings.

All addresses, numbers and names here are made up for the tests.
"""

from __future__ import annotations

import itertools
import random
import re
import time

import numpy as np
import pytest

from keyflow.llm.personal_data import (
    EXAMPLES, KINDS, base_spans, features, find_all, is_card, locate, read_examples, redact, train, written,
)

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def passes(kind, found):
    digits = re.sub(r"\D", "", found)
    if kind == "ip":
        return all(int(part) <= 255 for part in found.split("."))
    return {"email": True, "card": is_card(digits), "phone": 10 <= len(digits) <= 15}[kind]


def plain_spans(text):
    found = [
        (m.start(), k, m.end())
        for k, kind in enumerate(KINDS)
        for m in re.finditer(PATTERNS[kind], text)
        if passes(kind, m[0])
    ]
    return sorted(found)


@pytest.mark.parametrize("letters", ["a@b.c%-_", "0123.45 -", "+1( )2-3.45", "a1@.+ é\n9-"])
def test_patterns_match_plain_expressions(letters):
    rng = random.Random(letters)
    for _ in range(4000):
        text = "".join(rng.choice(letters) for _ in range(rng.randrange(60)))
        assert base_spans(text) == plain_spans(text), text


def test_typical_texts():
    text = "Mail a.b+c@mail3.example.com. Call +1 (017) 555-7713, pay 4111 1111 1111 1111 at 10.20.30.40, not 10.20.30.256"
    assert base_spans(text) == plain_spans(text)
    assert [KINDS[k] for _, k, _ in base_spans(text)] == ["email", "phone", "card", "ip"]


def test_luhn():
    assert is_card("4111111111111111") and not is_card("4111111111111112") and not is_card("0" * 20)


def test_time_grows_with_the_text_only():
    for part in ("a", "1", "1.", "a@", "+1", "@", "1 "):
        start = time.process_time()
        base_spans(part * 500_000)
        assert time.process_time() - start < 15


def test_field_learns_its_examples_and_finds_new_spellings():
    field = train(EXAMPLES)
    for run, labels in read_examples(EXAMPLES):
        assert field.decode([run]) == [labels]
    texts = ["ring 555-867-5309 or bob[at]corp[dot]org", "on 12.3.2020 at 4pm, 16 of 300", None, ""]
    assert [written(more) for _, _, more in find_all(texts, field)] == ["phone:5:17,email:21:40", "", "", ""]


def test_decoding_finds_the_best_labels():
    field = train(EXAMPLES)
    rng = np.random.default_rng(3)
    words = ["1", "555-1234", "a@b", "(020)", "7946", "[x]", "12.5"]
    runs = [[words[i] for i in rng.integers(0, len(words), n)] for n in (1, 2, 3, 4, 5, 5, 3)]
    field.pairs += rng.normal(0, 1, field.pairs.shape)
    for run, labels in zip(runs, field.decode(runs)):
        scores = np.array([sum(field.unary[field.index.get(x, -1)] for x in word) for word in features(run)])

        def total(path):
            steps = zip([0, *path], [*path, 0])
            return sum(scores[i, label] for i, label in enumerate(path)) + sum(field.pairs[a, b] for a, b in steps)

        best = max(itertools.product(range(5), repeat=len(run)), key=total)
        assert total(labels) == pytest.approx(total(best))


def test_columns_and_redaction(spark):
    rows = [
        (1, "é a@b.co and +1 (017) 555-7713", 30, "x"), (2, None, None, "x"), (3, "", 0, "x"),
        (4, "nothing " * 100_000, 800_000, "x"), (4, "ip 1.2.3.4", 10, "x"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, spans string")
    got = docs.select("doc_id", locate(docs["text"]).alias("f")).select("doc_id", "f.*").collect()
    assert [(r.n_email, r.n_ip, r.n_card, r.n_phone) for r in got] == [(1, 0, 0, 1), *[(0, 0, 0, 0)] * 3, (0, 1, 0, 0)]
    assert got[0].spans == "email:2:8,phone:13:30" and got[1].spans == ""
    assert got[1].base_sha256 == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
    hidden = redact(docs)
    assert hidden.schema == docs.schema
    assert [(r.text, r.n_chars) for r in hidden.collect()][:3] == [("é <EMAIL> and <PHONE>", 21), (None, None), ("", 0)]
    assert redact(docs.limit(0)).collect() == []
