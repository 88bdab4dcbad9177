"""Turning whole texts into token ids inside Spark tasks.

White space always separates tokens for the tokenizers used here, so a text's
ids are the ids of its space-separated words in order. Words repeat far more
often than texts do: each Python worker therefore looks up a word once for many
texts, keeps the ids of the words it has met and asks the tokenizers library
only for new ones.
"""

from __future__ import annotations

import os
import re
import string
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

WORD_TOKENIZER = "word_bpe_49k.json"
# Words a worker remembers before it starts afresh; bounds its memory.
WORDS_KEPT = 1_600_000
# Characters encoded at a time; longer texts are taken in parts cut at spaces.
CHARS_AT_A_TIME = 2_000_000
# Characters of shorter texts whose words are looked up together.
CHARS_TOGETHER = 12_000_000
# New words encoded as one text; bounds the library's memory.
WORDS_AT_A_TIME = 20_000
SIGNS = string.punctuation
# Lower-case Latin-1 letters: normalising leaves them as they are.
PLAIN_LETTERS = [chr(c) for c in (*range(0x61, 0x7B), *range(0xDF, 0x100)) if c != 0xF7]
PLAIN_WORD = re.compile(f"([{''.join(PLAIN_LETTERS)}]+)([{re.escape(SIGNS)}]*)")

_encoders: dict[int, WordEncoder] = {}


def tokenizer_file(path: str | None = None) -> str:
    """``path``, or the word tokenizer in the folder named by TOKENIZER_DIR."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)


def share_tokenizer(spark: SparkSession, path: str | None = None):
    """The tokenizer's definition as a broadcast, so executors need no file."""
    with open(tokenizer_file(path), encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def worker_encoder(shared) -> WordEncoder:
    """This Python worker's encoder for a broadcast tokenizer definition."""
    definition = shared.value
    key = hash(definition)
    if key not in _encoders:
        _encoders[key] = WordEncoder(definition)
    return _encoders[key]


class WordEncoder:
    """Encodes texts with the tokenizers library and remembers the ids of each word."""

    def __init__(self, definition: str, words_kept: int = WORDS_KEPT):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_str(definition)
        # Literals such as <|endoftext|> have an id of their own, whatever stands around them.
        self.special = [token.content.lower() for token in self.tokenizer.get_added_tokens_decoder().values()]
        vocab = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocab.values()) + 1, bool)
        self.ends_word[[i for token, i in vocab.items() if token.endswith("</w>")]] = True
        self.ignores_case = _ids(self.tokenizer, ["A"]) == _ids(self.tokenizer, ["a"])
        # Plain words need no normalising, so the same model without it gives their ids sooner.
        self.plain = Tokenizer(self.tokenizer.model)
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.plain.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), as_bytes])
        pairs = [a + b for a in PLAIN_LETTERS for b in PLAIN_LETTERS]
        signs = [a + b for a in SIGNS for b in SIGNS]
        apart = [a + b for a, b in zip(_ids(self.tokenizer, ["a"] * len(signs)), _ids(self.tokenizer, signs))]
        together = _ids(self.tokenizer, ["a" + sign for sign in signs])
        self.knows_plain = self._plain_ids(pairs) == _ids(self.tokenizer, pairs) and apart == together
        self.known: dict[str, bytes] = {}
        self.words_kept = words_kept

    def encode(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """The ids of each text, in order; a null text counts as empty."""
        batch: list[str] = []
        size = 0
        for text in texts:
            text = text or ""
            lower = text.lower()
            special = any(token in lower for token in self.special)
            if special or len(text) > CHARS_AT_A_TIME:
                yield from self._encode_words(batch)
                batch, size = [], 0
            if special:
                yield np.frombuffer(_ids(self.tokenizer, [text])[0], np.uint32)
                continue
            # The tokenizer ignores case, and lower-casing makes more words repeat. It is
            # safe to do so first in texts without combining marks.
            if self.ignores_case and is_latin(text):
                text = lower
            if len(text) > CHARS_AT_A_TIME:
                yield np.concatenate([self._encode_words([part])[0] for part in text_parts(text)])
                continue
            batch.append(text)
            size += len(text)
            if size > CHARS_TOGETHER:
                yield from self._encode_words(batch)
                batch, size = [], 0
        yield from self._encode_words(batch)

    def _encode_words(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text; every word is looked up once, however often it occurs in ``texts``."""
        if not texts:
            return []
        parts = pc.split_pattern(pc.replace_substring(pa.array(texts, pa.string()), "\n", " "), " ")
        words = parts.flatten().dictionary_encode()
        ids = self._word_ids(words.dictionary.to_numpy(zero_copy_only=False).tolist())
        placed = pa.array(ids, pa.large_binary()).take(words.indices)
        ends = np.cumsum(np.append(0, pc.binary_length(placed).to_numpy() // 4))[parts.offsets.to_numpy()].tolist()
        all_ids = np.frombuffer(placed.buffers()[2] or b"", np.uint32)
        return [all_ids[a:b] for a, b in zip(ends, ends[1:])]

    def _word_ids(self, words: list[str]) -> list[bytes]:
        """The ids of different words, as bytes."""
        found = list(map(self.known.get, words))
        new = [word for word, ids in zip(words, found) if ids is None]
        if not new:
            return found
        if len(self.known) + 2 * len(new) > self.words_kept:
            self.known = {}
        # Many new words are an old one with other signs behind it.
        cuts = [self.knows_plain and PLAIN_WORD.fullmatch(word) for word in new]
        forms = [cut[1] if cut else word for cut, word in zip(cuts, new)]
        signs = [cut[2] if cut else "" for cut in cuts]
        plain = list({form for form, cut in zip(forms, cuts) if cut and form not in self.known})
        other = [form for form, cut in zip(forms, cuts) if not cut]
        other += [sign for sign in {"", *signs} if sign not in self.known]
        for at in range(0, len(plain), WORDS_AT_A_TIME):
            part = plain[at : at + WORDS_AT_A_TIME]
            self.known.update(zip(part, self._plain_ids(part) or _ids(self.tokenizer, part)))
        self.known.update(zip(other, _ids(self.tokenizer, other)))
        learnt = [self.known[form] + self.known[sign] for form, sign in zip(forms, signs)]
        self.known.update(zip(new, learnt))
        rest = iter(learnt)
        return [next(rest) if ids is None else ids for ids in found]

    def _plain_ids(self, words: list[str]) -> list[bytes]:
        """The ids of words of plain letters, encoded as one text and told apart by their word-ending ids.

        Empty if the model does not mark where each word ends.
        """
        ids = _ids(self.plain, [" ".join(words)])[0]
        ends = (4 * (np.flatnonzero(self.ends_word[np.frombuffer(ids, np.uint32)]) + 1)).tolist()
        return [ids[a:b] for a, b in zip([0, *ends], ends)] if len(ends) == len(words) else []


def _ids(tokenizer, texts: list[str]) -> list[bytes]:
    """The ids of each text as the tokenizers library gives them, as bytes."""
    return [np.array(x.ids, np.uint32).tobytes() for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def larger_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in fewer batches, as words are looked up once a batch."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        if held and size + batch.nbytes > CHARS_TOGETHER:
            yield pa.concat_batches(held)
            held, size = [], 0
        held.append(batch)
        size += batch.nbytes
    if held:
        yield pa.concat_batches(held)


def is_latin(text: str) -> bool:
    """Whether all characters are in Latin-1, which has no combining marks."""
    try:
        return text.encode("latin-1") is not None
    except UnicodeEncodeError:
        return False


def text_parts(text: str) -> Iterator[str]:
    """A long text in parts that begin at spaces."""
    start = 0
    while start < len(text):
        end = text.find(" ", start + CHARS_AT_A_TIME)
        end = len(text) if end < 0 else end
        yield text[start:end]
        start = end
