"""Packing: every piece placed once, sequences gapless, few sequences, odd rows."""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pytest

from keyflow.llm.packing import pack, plan_packing
from tests.llm.test_token_files import plain_ids


def places(histogram):
    """(sequence, offset, length) of every piece, by walking through the plan."""
    p = plan_packing(histogram)
    runs = list(zip(*(x.tolist() for x in (p.length, p.first, p.sequence, p.each, p.offset))))
    for (n, first, sequence, each, offset), after in zip(runs, [*runs[1:], (None,)]):
        until = after[1] if after[0] == n else histogram[n]
        for i in range(until - first):
            yield sequence + i // each, offset + i % each * n, n


@pytest.mark.parametrize("seed", range(6))
def test_plan_places_every_piece_without_gaps(seed):
    rng = np.random.default_rng(seed)
    lengths = np.minimum(rng.lognormal(3 + seed % 3, 1, 4000).astype(int) + 1, 256)
    if seed == 5:
        lengths[:2000] = 90  # one length holds half of the pieces
    histogram = np.bincount(lengths, minlength=257)
    sequences = defaultdict(list)
    for sequence, offset, n in places(histogram):
        sequences[sequence].append((offset, n))
    assert sum(len(x) for x in sequences.values()) == len(lengths)
    for pieces in sequences.values():
        end = 0
        for offset, n in sorted(pieces):
            assert offset == end
            end += n
        assert end <= 256
    if seed < 5:
        assert len(sequences) <= 1.02 * lengths.sum() / 256 + 1


def test_pieces_hold_the_documents_ids(spark):
    texts = {1: "a few words", 2: None, 3: "", 4: "long text " * 3000, 5: "a few words"}
    rows = [(i, t, 1) for i, t in texts.items()] + [(5, "a few words", 1), (None, "no id", 1)]
    got = pack(spark.createDataFrame(rows, "doc_id long, text string, length int")).collect()
    by_doc = defaultdict(list)
    for r in got:
        by_doc[r.doc_id].append(r)
    for i, text in texts.items():
        ids = plain_ids(text, 0)
        for r in by_doc[i]:
            assert r.start == r.piece * 2048 and r.length == len(ids[r.start : r.start + 2048])
            assert r.ids_crc32 == zlib.crc32(np.array(ids[r.start : r.start + 2048], "<u4"))
    assert len(by_doc[5]) == 2 and len(by_doc[None]) == 1 and len(by_doc[4]) == 3
    ends = defaultdict(int)
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 2048 and len(ends) == 3


def test_empty_table(spark):
    assert pack(spark.createDataFrame([], "doc_id long, text string")).collect() == []
