"""Token files: exact round trips, random access, document order and odd rows."""

from __future__ import annotations

import io
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from keyflow.llm import token_files
from keyflow.llm.token_files import TokenFile, read_documents, write_file, write_token_files
from keyflow.llm.tokens import WordEncoder, larger_batches, tokenizer_file


def plain_ids(text, end):
    from tokenizers import Tokenizer

    return [*Tokenizer.from_file(tokenizer_file()).encode(text or "", add_special_tokens=False).ids, end]


@pytest.mark.parametrize("size", [1, 7, 8, 511, 512, 513, 5000])
def test_any_id_can_be_read_alone(size):
    rng = np.random.default_rng(size)
    ids = (rng.integers(0, 2**32, size, dtype=np.uint64) >> rng.integers(0, 32, size).astype(np.uint64)).astype(np.uint32)
    out = io.BytesIO()
    write_file(out, [5, None], [ids[: size // 2], ids[size // 2 :]])
    file = TokenFile(out.getvalue())
    assert file.ids(0, size).tolist() == ids.tolist()
    assert [file.token(i) for i in range(size)] == ids.tolist()
    for a, b in np.sort(rng.integers(0, size + 1, (20, 2)), axis=1).tolist():
        assert file.ids(a, b).tolist() == ids[a:b].tolist()
    assert file.no_id.tolist() == [False, True]


def test_documents_are_read_back_in_id_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "IDS_PER_FILE", 50)
    texts = {i: f"Text number {i}, with some words 가나 \t {'é' * (i % 5)}." for i in range(60)}
    texts |= {7: None, 8: "", 9: "word " * 400, 10: "<|endoftext|>", 11: "\n \n"}
    texts |= {12: "One.<|endoftext|>Two <|ENDOFTEXT|> three", 13: "a<|startoftext|>, b <|end"}
    rows = [(i, text, "x") for i, text in texts.items()][::-1]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(5)
    got = {r.doc_id: r for r in read_documents(write_token_files(docs, f"{tmp_path}/files")).collect()}
    start = 0
    for i in sorted(texts):
        ids = np.array(plain_ids(texts[i], 1), "<u4")
        assert (got[i].start, got[i].n_tokens, got[i].ids_crc32) == (start, len(ids), zlib.crc32(ids))
        start += len(ids)
    assert len(got) == len(texts)


def test_repeated_and_null_ids_and_an_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([(3, "b"), (3, "b"), (None, "a c"), (1, "d")], "doc_id long, text string")
    got = read_documents(write_token_files(docs, f"{tmp_path}/a")).orderBy("start").collect()
    assert [r.doc_id for r in got] == [None, 1, 3, 3]
    assert [r.start for r in got] == [0, 3, 5, 7]
    assert read_documents(write_token_files(docs.limit(0), f"{tmp_path}/b")).collect() == []


def test_encoder_gives_the_ids_of_the_library():
    """Texts made up of odd parts, with so few words kept that the encoder often starts afresh."""
    parts = ["a", "B", "é", "É", "ß", "µ", "÷", " ", "  ", "\n", "\t", "\u00a0", "\u0301", "İ", "K", "가", "12", ".", ",", "!?"]
    parts += ["'s", "'re", "_", "<|", "|>", "<|endoftext|>", "😀", "\x01", "ing", "the", "x. ", "y, ", "Σ"]
    pick = random.Random(5)
    texts = ["".join(pick.choices(parts, k=pick.randrange(12))) for _ in range(3000)]
    with open(tokenizer_file(), encoding="utf-8") as file:
        encoder = WordEncoder(file.read(), words_kept=500)
    want = [x.ids for x in encoder.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
    assert [ids.tolist() for at in range(0, 3000, 50) for ids in encoder.encode(texts[at : at + 50])] == want


def test_a_known_word_with_other_signs_is_not_encoded_again(monkeypatch):
    with open(tokenizer_file(), encoding="utf-8") as file:
        encoder = WordEncoder(file.read())
    list(encoder.encode(["harbour lights"]))
    asked = []
    learn = encoder._plain_ids
    monkeypatch.setattr(encoder, "_plain_ids", lambda words: asked.extend(words) or learn(words))
    text = "Harbour, harbour!! (lights) lights; boats."
    assert next(encoder.encode([text])).tolist() == plain_ids(text, 1)[:-1]
    assert asked == ["boats"]


def test_small_batches_are_joined():
    batches = [pa.RecordBatch.from_pydict({"text": [str(i), None]}) for i in range(5)]
    assert [b.to_pydict() for b in larger_batches(batches)] == [{"text": [x for i in range(5) for x in (str(i), None)]}]
    assert list(larger_batches([])) == []
