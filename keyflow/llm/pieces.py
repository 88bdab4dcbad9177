"""Encoding whole texts into sentence pieces, and decoding them again.

A text is cut into the pieces whose log scores add up to the most (Viterbi). The
pieces that begin at each byte are found in a double-array trie, for all new words
of an Arrow batch at once. A character that no piece covers falls back to its bytes.
Spaces are written as a marker in front of the next word. No piece reaches over a
marker that follows a word, so words are encoded on their own and remembered.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.tables import read_table
from keyflow.llm.tokens import text_parts

PIECE_MODEL = "piece_bpe_32k.model"
MARK = "▁"
# What a character without a piece costs below the rarest piece.
UNKNOWN_PENALTY = 10.0
WORDS_KEPT = 1_000_000
WORD = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")
# Bytes of words in one table of the search.
BYTES_AT_A_TIME = 100_000
# Longer words, in bytes, are searched one by one, as tables would be wide and nearly empty.
LONG_WORD = 2000
NONE = -1e30


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document of ``documents``, and whether decoding them gives its text back."""
    docs = read_table(spark, data_dir, "documents")
    found = encode_and_check(load_pieces(), F.col("text"))
    return docs.select("doc_id", found.alias("found")).select("doc_id", "found.*")


def encode_and_check(pieces: Pieces, text: Column) -> Column:
    """``ids`` of a text and ``restored``: whether they decode to it.

    A null text counts as empty and has no ids. Only texts that hold the space
    marker itself are not restored, as it decodes to a space.
    """
    shared = SparkSession.active().sparkContext.broadcast(pieces)

    @F.pandas_udf("ids array<int>, restored boolean")
    def encode(texts: pd.Series) -> pd.DataFrame:
        coder = worker_coder(shared)
        texts = [text or "" for text in texts]
        ids = coder.encode(texts)
        return pd.DataFrame({"ids": ids, "restored": [coder.decode(x) == text for x, text in zip(ids, texts)]})

    return encode(text)


_coders: dict[str, Pieces | PieceCoder] = {}


def worker_coder(shared) -> PieceCoder:
    """This Python worker's coder for broadcast pieces."""
    pieces = shared.value
    if _coders.get("pieces") is not pieces:
        _coders.update(pieces=pieces, coder=PieceCoder(pieces))
    return _coders["coder"]


@dataclass
class Trie:
    """A double-array trie: from ``node``, byte ``b`` leads to ``base[node] + b + 1`` if ``parent`` says so."""

    base: np.ndarray
    parent: np.ndarray
    piece: np.ndarray  # id of the piece that ends at a node, or -1


@dataclass
class Pieces:
    texts: list[bytes]  # what each id stands for
    scores: np.ndarray
    byte_ids: np.ndarray  # id of each single byte
    trie: Trie


def load_pieces(path: str | None = None) -> Pieces:
    """Pieces and log scores of a sentencepiece model file, by default the one in TOKENIZER_DIR.

    Some models hold merge ranks in place of log scores. The r-th piece is then
    taken to be as frequent as words of rank r usually are, in proportion to 1 / r.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))
    ids = range(model.get_piece_size())
    names = [model.id_to_piece(i) for i in ids]
    plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    scores = np.array([model.get_score(i) for i in ids])
    if np.all(scores[plain] == np.round(scores[plain])):
        scores = -np.log(1 - scores)
    return make_pieces(names, scores, plain, [i for i in ids if model.is_byte(i)])


def make_pieces(names: Sequence[str], scores: np.ndarray, plain: Sequence[int], bytes_: Sequence[int]) -> Pieces:
    """``plain`` are the ids of ordinary pieces, ``bytes_`` those written like ``<0x0A>``; others stand for nothing."""
    texts = [b""] * len(names)
    byte_ids = np.zeros(256, np.int32)
    for i in bytes_:
        value = int(names[i][3:-1], 16)
        texts[i], byte_ids[value] = bytes([value]), i
    for i in plain:
        texts[i] = names[i].encode()
    if any(MARK in names[i].lstrip(MARK) for i in plain):
        raise ValueError("a piece reaches over the beginning of a word")
    return Pieces(texts, scores, byte_ids, build_trie({texts[i]: i for i in plain}))


def build_trie(pieces: dict[bytes, int]) -> Trie:
    """Place the children of each node in the first gap that fits all of them."""
    children: dict[bytes, list[int]] = {b"": []}
    for text in pieces:
        for end in range(len(text), 0, -1):
            known = text[: end - 1] in children
            children.setdefault(text[: end - 1], []).append(text[end - 1])
            if known:
                break
    size = 2 * sum(map(len, children.values())) + 200_000
    base, parent, piece = (np.full(size, value, np.int32) for value in (0, -1, -1))
    free = np.ones(size, bool)
    free[0] = False
    begin = np.ones(257, np.int64)  # where to look for a gap, by the number of children
    waiting = [(b"", 0)]
    while waiting:
        text, node = waiting.pop()
        piece[node] = pieces.get(text, -1)
        if not (codes := np.unique(np.array(children.get(text, []), np.int64)) + 1).size:
            continue
        near = max(begin[len(codes)], codes[0])
        while True:
            gaps = near + np.flatnonzero(free[near : near + 256]) - codes[0]
            if (fits := gaps[free[gaps[:, None] + codes].all(1)]).size:
                break
            near += 256
        at = fits[0]
        begin[len(codes)] = near
        base[node] = at
        parent[at + codes] = node
        free[at + codes] = False
        waiting += [(text + bytes([code - 1]), at + code) for code in codes.tolist()]
    return Trie(base, parent, piece)


class WordCache:
    """Encodes texts by looking up their words; ``learn`` returns the ids of new ones as bytes."""

    def __init__(self, split: Callable[[str], list[str]], learn: Callable[[list[str]], Iterable[bytes]], kept: int):
        self.split, self.learn, self.kept = split, learn, kept
        self.known: dict[str, bytes] = {}

    def encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        words = [self.split(text) for text in texts]
        found = [list(map(self.known.get, part)) for part in words]
        unknown = [[at for at, ids in enumerate(part) if ids is None] for part in found]
        new = list({part[at] for part, places in zip(words, unknown) for at in places})
        if new:
            if len(self.known) + len(new) > self.kept:
                self.known = {}
            self.known.update(zip(new, self.learn(new)))
            for part, ids, places in zip(words, found, unknown):
                for at in places:
                    ids[at] = self.known[part[at]]
        return [np.frombuffer(b"".join(ids), np.uint32) for ids in found]


class PieceCoder:
    """Encodes and decodes texts with a set of pieces."""

    def __init__(self, pieces: Pieces):
        self.pieces = pieces
        ordinary = np.unique(pieces.trie.piece[pieces.trie.piece >= 0])
        self.unknown_score = (pieces.scores[ordinary].min() if len(ordinary) else 0) - UNKNOWN_PENALTY
        self.cache = WordCache(WORD.findall, self._learn, WORDS_KEPT)

    def encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Piece ids of each text."""
        parts = [list(text_parts(text)) for text in texts]
        marked = [(MARK * (i == 0) + part).replace(" ", MARK) for text in parts for i, part in enumerate(text)]
        ids = iter(self.cache.encode(marked))
        return [np.concatenate([np.zeros(0, np.uint32), *(next(ids) for _ in text)]).view(np.int32) for text in parts]

    def decode(self, ids: np.ndarray) -> str:
        """The text that piece ids stand for."""
        text = b"".join(map(self.pieces.texts.__getitem__, ids.tolist())).decode(errors="replace")
        return text.replace(MARK, " ")[1:]

    def _learn(self, words: list[str]) -> Iterable[bytes]:
        raw = [word.encode("utf-8", "replace") for word in words]
        found: dict[int, bytes] = {}
        found.update((i, self._best_pieces_of_long(word)) for i, word in enumerate(raw) if len(word) > LONG_WORD)
        order = sorted((i for i in range(len(raw)) if i not in found), key=lambda i: len(raw[i]), reverse=True)
        while order:
            count = max(1, BYTES_AT_A_TIME // len(raw[order[0]]))
            part, order = order[:count], order[count:]
            found.update(zip(part, self._best_pieces([raw[i] for i in part])))
        return (found[i] for i in range(len(raw)))

    def _best_pieces(self, words: list[bytes]) -> Iterable[bytes]:
        """Ids of the best pieces of each word, as bytes."""
        trie, longest = self.pieces.trie, len(words[0])
        letters = np.zeros((len(words), longest + 1), np.int32)
        for i, word in enumerate(words):
            letters[i, : len(word)] = np.frombuffer(word, np.uint8)
            letters[i, : len(word)] += 1  # 0 stands behind the end and leads nowhere
        size = np.select([letters > 0xF0, letters > 0xE0, letters > 0xC0], [4, 3, 2], 1)
        begins = (letters > 0) & ((letters <= 0x80) | (letters > 0xC0))
        row, at = np.nonzero(begins)
        node = np.zeros(len(row), np.int32)
        steps: list[tuple[np.ndarray, np.ndarray]] = []  # scores and ids of pieces of 1, 2, ... bytes
        covered = np.zeros(letters.shape, bool)
        while len(row):
            letter = letters[row, np.minimum(at + len(steps), longest)]
            next_ = trie.base[node] + letter
            alive = (letter > 0) & (trie.parent[next_] == node)
            row, at, node = row[alive], at[alive], next_[alive]
            ends = trie.piece[node] >= 0
            scores, ids = np.full(letters.shape, NONE), np.full(letters.shape, -1, np.int32)
            ids[row[ends], at[ends]] = trie.piece[node[ends]]
            scores[row[ends], at[ends]] = self.pieces.scores[trie.piece[node[ends]]]
            steps.append((scores, ids))
            covered |= (ids >= 0) & (size == len(steps))
        for length in range(1, 5):
            alone = begins & ~covered & (size == length)
            if alone.any():
                while len(steps) < length:
                    steps.append((np.full(letters.shape, NONE), np.full(letters.shape, -1, np.int32)))
                steps[length - 1][0][alone] = self.unknown_score
        best = np.full((len(words), longest + 1), 2 * NONE)
        best[:, 0] = 0
        came = np.zeros(best.shape, np.int32)
        for start in range(longest):
            for length, (scores, _) in enumerate(steps[: longest - start], 1):
                total = best[:, start] + scores[:, start]
                better = total > np.maximum(best[:, start + length], NONE / 2)
                best[better, start + length] = total[better]
                came[better, start + length] = length
        for i, word in enumerate(words):
            end, ids = len(word), []
            while end:
                length = int(came[i, end])
                end -= length
                piece = int(steps[length - 1][1][i, end])
                ids += [piece] if piece >= 0 else self.pieces.byte_ids[list(word[end : end + length])][::-1].tolist()
            yield np.array(ids[::-1], np.int32).tobytes()

    @cached_property
    def _lists(self) -> tuple[list[int], list[int], list[int], list[float]]:
        """The trie and the scores as lists, which are faster to read one by one."""
        trie = self.pieces.trie
        return trie.base.tolist(), trie.parent.tolist(), trie.piece.tolist(), self.pieces.scores.tolist()

    def _best_pieces_of_long(self, word: bytes) -> bytes:
        """The same for one word of any length, in time and memory in proportion to it."""
        base, parent, piece, scores = self._lists
        best = array("d", [2 * NONE]) * (len(word) + 1)
        best[0] = 0
        begins, ids = array("q", [0]) * len(best), array("i", [-1]) * len(best)
        for start, first in enumerate(word):
            if 0x80 <= first < 0xC0:  # within a character
                continue
            character = start + (4 if first >= 0xF0 else 3 if first >= 0xE0 else 2 if first >= 0xC0 else 1)
            node, end, covered = 0, start, False
            while end < len(word) and parent[next_ := base[node] + word[end] + 1] == node:
                node, end = next_, end + 1
                if (found := piece[node]) >= 0:
                    covered |= end == character
                    if best[start] + scores[found] > best[end]:
                        best[end], begins[end], ids[end] = best[start] + scores[found], start, found
            if not covered and best[start] + self.unknown_score > best[character]:
                best[character], begins[character], ids[character] = best[start] + self.unknown_score, start, -1
        end, pieces = len(word), array("i")
        while end:
            start = begins[end]
            pieces.extend([ids[end]] if ids[end] >= 0 else self.pieces.byte_ids[list(word[start:end])][::-1].tolist())
            end = start
        return pieces[::-1].tobytes()
