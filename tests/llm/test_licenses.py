"""Licence scan against a plain model of TF-IDF cosines, and inheritance by path."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from keyflow.llm.licenses import SIMILARITY, WORD, file_licenses, notices

PROSE = "some plain words of prose that say nothing about rights at all"
APACHE = """# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at
#     http://www.apache.org/licenses/LICENSE-2.0
import this"""


def scan(spark, rows):
    files = spark.createDataFrame(rows, "doc_id long, path string, text string, license string")
    return {r.doc_id: r for r in file_licenses(files, notices(spark)).collect()}


def test_notices_and_inheritance(spark):
    texts = {
        1: ("a/LICENSE", "Released under the MIT License."),
        2: ("a/b/one.txt", PROSE),
        3: ("a/b/two.txt", f"{PROSE}\n{APACHE}"),
        4: ("a/b/c/LICENSE.md", f"{PROSE}\r\nLicensed under CC BY-NC 4.0.\r\n"),
        5: ("a/b/c/d/e.txt", None),
        6: ("ab/f.txt", PROSE),
        7: ("top.txt", ""),
        8: (None, "released under the mit license"),
        9: (None, PROSE),
        10: ("z/COPYING", PROSE),
        11: ("z/g.txt", "This work is licensed under the GNU General Public License, version 3. " + PROSE * 2000),
        12: ("a/b/c", PROSE),
    }
    got = scan(spark, [(i, *row, "x") for i, row in texts.items()])
    assert {i: (r.license, r.license_path) for i, r in got.items()} == {
        1: ("MIT", "a/LICENSE"), 2: ("MIT", "a"), 3: ("Apache-2.0", "a/b/two.txt"), 4: ("CC-BY-NC-4.0", "a/b/c/LICENSE.md"),
        5: ("CC-BY-NC-4.0", "a/b/c"), 6: (None, None), 7: (None, None), 8: ("MIT", None), 9: (None, None), 10: (None, None),
        11: ("GPL-3.0", "z/g.txt"), 12: ("MIT", "a"),
    }


def test_common_words_do_not_hide_a_notice(spark):
    rows = [(i, None, PROSE, None) for i in range(300)] + [(300, None, f"Released under the MIT License {PROSE}", None)]
    assert {i: r.license for i, r in scan(spark, rows).items() if r.license} == {300: "MIT"}


def test_notice_within_a_paragraph_and_across_lines(spark):
    long = " ".join(f"word{i}" for i in range(500))
    notice = "This work is licensed under the GNU\nGeneral Public License,\nversion 3"
    rows = [(1, None, f"{long} Released under the MIT License. {long}", None), (2, None, f"{long} {notice} {long}", None)]
    assert {i: r.license for i, r in scan(spark, rows).items()} == {1: "MIT", 2: "GPL-3.0"}


def test_close_licences_are_told_apart(spark):
    known = [(r.license, r.notice) for r in notices(spark).collect()]
    rows = [(i, None, f"{PROSE}\n{notice}\n{PROSE}", None) for i, (_, notice) in enumerate(known)]
    got = scan(spark, rows)
    assert [(got[i].license, notice) for i, (_, notice) in enumerate(known)] == known


def test_other_wordings_and_denials(spark):
    texts = [
        ("Licensed under the GNU Lesser General Public License v2.1", "LGPL-2.1"),
        ("This work is licensed under the GNU General Public License, version 2 or later", "GPL-2.0"),
        ("This work is licensed under the GNU General Public License, version 7", None),
        ("This file is not licensed under the MIT License", None),
        ("Released under the FOO License", None),
    ]
    got = scan(spark, [(i, None, text, None) for i, (text, _) in enumerate(texts)] + [(i, None, PROSE, None) for i in range(100, 300)])
    assert [got[i].license for i in range(len(texts))] == [name for _, name in texts]


def test_top_directory_and_repeated_rows(spark):
    rows = [(1, "LICENSE", "Released under the MIT License", None), (2, "x/y.txt", PROSE, None), (2, "x/y.txt", PROSE, None)]
    files = spark.createDataFrame(rows, "doc_id long, path string, text string, license string")
    got = file_licenses(files, notices(spark))
    assert sorted((r.doc_id, r.license, r.license_path) for r in got.collect()) == [
        (1, "MIT", "LICENSE"), (2, "MIT", ""), (2, "MIT", ""),
    ]
    assert file_licenses(files.limit(0), notices(spark)).collect() == []
    assert {r.license for r in file_licenses(files, notices(spark).limit(0)).collect()} == {None}


def test_scores_match_a_plain_model(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    got = file_licenses(docs.selectExpr("doc_id", "cast(doc_id as string) AS path", "text"), notices(spark)).collect()
    texts = {r.doc_id: r.text for r in docs.collect()}
    pattern = re.compile(WORD.replace(r"\p{L}\p{N}", r"^\W_").replace(r"\p{N}", r"\d"))

    def split(text):
        return Counter(pattern.findall(text.lower()))

    files = Counter(word for text in texts.values() for word in split(text))

    def weights(text):
        return {w: n * (math.log((1 + len(texts)) / (1 + files[w])) + 1) for w, n in split(text).items()}

    known = [(r.license, weights(r.notice)) for r in notices(spark).collect()]

    def cosine(a, b):
        return sum(a[w] * b.get(w, 0) for w in a) / math.hypot(*a.values()) / math.hypot(*b.values())

    for r in got:
        best = max(
            (cosine(line, notice), name)
            for line in (weights(text) for text in texts[r.doc_id].split("\n") if split(text))
            for name, notice in known
        )
        if best[0] >= SIMILARITY:
            assert (r.license, r.score) == (best[1], pytest.approx(best[0]))
    assert 15 <= sum(r.license is not None for r in got) <= 60
