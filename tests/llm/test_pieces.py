"""Sentence pieces against the sentencepiece library and exact round trips."""

from __future__ import annotations

import random
import struct
import time

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from keyflow.llm.pieces import MARK, PieceCoder, build_trie, encode_and_check, load_pieces, make_pieces


def field(number, kind, value):
    """One field of a model file; kind 0 is a number, 2 bytes and 5 a float."""
    def varint(n):
        return bytes([n]) if n < 128 else bytes([n % 128 + 128]) + varint(n // 128)

    body = {0: lambda: varint(value), 2: lambda: varint(len(value)) + value, 5: lambda: struct.pack("<f", value)}
    return varint(number * 8 + kind) + body[kind]()


def library_model(names, scores):
    """A unigram model of the library: <unk>, all bytes, then the given pieces."""
    rows = [("<unk>", 0.0, 2), *((f"<0x{i:02X}>", 0.0, 6) for i in range(256)), *((n, s, 1) for n, s in zip(names, scores))]
    pieces = b"".join(
        field(1, 2, field(1, 2, n.encode()) + field(2, 5, s) + field(3, 0, kind)) for n, s, kind in rows
    )
    trainer = field(2, 2, field(3, 0, 1) + field(35, 0, 1))
    normalizer = field(3, 2, field(1, 2, b"identity") + field(3, 0, 1) + field(4, 0, 0) + field(5, 0, 1))
    return SentencePieceProcessor(model_proto=pieces + trainer + normalizer), [n for n, *_ in rows]


@pytest.mark.parametrize("seed", range(3))
def test_same_pieces_as_the_library(seed):
    rng = random.Random(seed)
    letters = "abcé가"
    names = {"".join(rng.choice(letters) for _ in range(rng.randrange(1, 6))) for _ in range(300)}
    names = sorted(names | {MARK + name for name in list(names)[:100]} | {MARK, MARK * 2} | set(letters[:4]))
    scores = [float(np.float32(-rng.uniform(1, 12))) for _ in names]
    library, all_names = library_model(names, scores)
    pieces = make_pieces(all_names, np.array([0.0] * 257 + scores), range(257, len(all_names)), range(1, 257))
    texts = ["".join(rng.choice(letters + "  z😀\n") for _ in range(rng.randrange(1, 60))) for _ in range(2000)]
    coder = PieceCoder(pieces)
    for text, ids in zip(texts, coder.encode(texts)):
        if ids.tolist() != (other := library.encode(text)):  # only where several ways score the same
            assert len(ids) == len(other)
            assert pieces.scores[ids].sum() == pytest.approx(pieces.scores[other].sum(), abs=1e-4)
        assert coder.decode(ids) == text


def test_trie_holds_exactly_its_pieces():
    rng = random.Random(9)
    pieces = {bytes(rng.choices(range(256), k=rng.randrange(1, 5))): i for i in range(3000)}
    trie = build_trie(pieces)
    for text, i in pieces.items():
        node = 0
        for byte in text:
            step = trie.base[node] + byte + 1
            assert trie.parent[step] == node
            node = step
        assert trie.piece[node] == i
    assert np.count_nonzero(trie.piece >= 0) == len(pieces)


def test_long_texts_without_spaces():
    coder = PieceCoder(load_pieces())
    rng = random.Random(4)
    words = ["".join(rng.choices("aaaetxQ9.é가字😀", k=400)).encode() for _ in range(40)] + [b"a" * 900]
    for word in words:
        assert [coder._best_pieces_of_long(word)] == list(coder._best_pieces([word]))
    text = "".join(rng.choices("abcdefgh가", k=1_000_000)) + "a" * 1_000_000
    start = time.process_time()
    assert coder.decode(coder.encode([text])[0]) == text
    assert time.process_time() - start < 40


def test_documents_are_restored(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet")
    odd = ["", None, " ", "  two  spaces ", "\n\t\x00", "x" * 30_000, "word " * 500_000, "가나다 😀", MARK]
    texts = docs.select("text").union(spark.createDataFrame([(t,) for t in odd], "text string"))
    got = texts.select("text", encode_and_check(load_pieces(), F.col("text")).alias("f")).select("text", "f.*").collect()
    assert [r.text for r in got if not r.restored] == [MARK]
    assert all(bool(r.ids) == bool(r.text) for r in got)
    words = [len(r.text.split()) for r in got if r.text]
    assert sum(words) < sum(len(r.ids) for r in got) < 6 * sum(words)
