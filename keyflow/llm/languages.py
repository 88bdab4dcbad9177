"""Language of whole texts by multinomial logistic regression on character n-grams.

Features are TF-IDF weights of hashed 1- to 3-grams of letters. The classifier is
fitted on the driver, on a bounded sample of labelled texts, by following the
regularised leader (FTRL-proximal) with an elastic-net penalty, which leaves most
weights at zero. A temperature fitted on texts held back from that makes the
probabilities honest. Every text is then scored whole.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.tables import read_table, small_batches

UNKNOWN = "und"
HASH_BITS = 18
# Bounds of the sample that the classifier is fitted on.
TRAIN_TEXTS = 4000
TRAIN_CHARS = 2000
TRAIN_LANGUAGES = 200
PASSES = 3
# FTRL-proximal: step size and smoothing, L1 and L2 penalties.
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.02, 0.1
# Brings term frequencies of whole texts near one.
SCALE = 10.0
CHARS_AT_A_TIME = 50_000


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from three quarters of them.

    Documents whose ``crc32(doc_id) mod 4`` is 2 are held out from learning, so
    that the predictions for them show how good the classifier is.
    """
    docs = read_table(spark, data_dir, "documents")
    found = language(held_in_model(docs), F.col("text"))
    return docs.select("doc_id", held_out().alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", "found.*"
    )


def in_known_language(docs: DataFrame, least: float = 0.0) -> DataFrame:
    """The rows of ``docs`` whose language is recognised with a score of ``least`` or more.

    By default only texts without a letter go: a short or mixed text can have a
    low score and still be good.
    """
    small_batches(docs.sparkSession)
    found = language(held_in_model(docs), F.col("text"))
    return docs.filter((found["lang_pred"] != UNKNOWN) & (found["score"] >= least))


def held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def held_in_model(docs: DataFrame) -> LanguageModel:
    return fit_languages(docs.filter(~held_out()))


def language(model: LanguageModel, text: Column) -> Column:
    """``lang_pred`` and ``score`` (0 to 1) of a text; ``und`` and 0 if it is null or has no letter.

    If nothing was learnt because no row had a label, every text is ``und``.
    """
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(text) for text in texts], columns=["lang_pred", "score"])

    return predict(text)


def fit_languages(labelled: DataFrame) -> LanguageModel:
    """Fit a model to ``text`` and ``lang`` of a sample of rows, evenly over languages.

    Rows without a language are left out. The sample holds about ``TRAIN_TEXTS``
    texts with ``TRAIN_CHARS`` characters from the middle of each, of the
    ``TRAIN_LANGUAGES`` most frequent languages.
    """
    labelled = labelled.filter("lang is not null and text is not null")
    counts = labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(TRAIN_LANGUAGES).collect()
    if not counts:
        return LanguageModel([], np.zeros((1, 0), np.float32), 1.0)
    wanted = TRAIN_TEXTS / len(counts)
    shares = F.create_map(*[F.lit(x) for row in counts for x in (row["lang"], wanted / row["count"])])
    drawn = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) / (1 << 30)
    middle = F.greatest(F.lit(1), F.floor((F.char_length("text") - TRAIN_CHARS) / 2)).cast("int")
    sample = (
        labelled.filter(drawn < shares[F.col("lang")])
        .select("lang", F.substring("text", middle, F.lit(TRAIN_CHARS)).alias("text"))
        .orderBy("text", "lang")
        .collect()
    )
    return train([row["text"] for row in sample], [row["lang"] for row in sample])


@cache
def letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def ngrams(text: str | None) -> Iterator[np.ndarray]:
    """Hashed 1- to 3-grams of the text's letters, part by part; a gap between words counts as one character."""
    text = text or ""
    for start in range(0, len(text), CHARS_AT_A_TIME):
        part = text[start : start + CHARS_AT_A_TIME].lower()
        codes = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), np.uint32)
        codes = np.where(letters()[codes], codes, 0).astype(np.uint64)
        codes = np.concatenate([[0], codes, [0]]).astype(np.uint64)
        codes = codes[np.append(True, (codes[1:] != 0) | (codes[:-1] != 0))]
        if len(codes) < 3:
            continue
        pairs = codes[:-1] << np.uint64(21) | codes[1:]
        triples = pairs[:-1] << np.uint64(21) | codes[2:]
        grams = np.concatenate([codes[codes != 0], pairs, triples])
        grams ^= grams >> np.uint64(27)
        yield (grams * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - HASH_BITS)).astype(np.int64)


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # n-gram x language, with the inverse document frequency in it
    temperature: float

    def logits(self, text: str | None) -> np.ndarray | None:
        total, count = np.zeros(len(self.languages)), 0
        for grams in ngrams(text):
            total += self.weights[grams].sum(0, dtype=np.float64)
            count += len(grams)
        return total / count if count else None

    def predict(self, text: str | None) -> tuple[str, float]:
        logits = self.logits(text) if self.languages else None
        if logits is None:
            return UNKNOWN, 0.0
        probabilities = softmax(logits / self.temperature)
        best = int(np.argmax(probabilities))
        return self.languages[best], float(probabilities[best])


def softmax(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max(-1, keepdims=True))
    return powers / powers.sum(-1, keepdims=True)


def train(texts: Sequence[str], labels: Sequence[str]) -> LanguageModel:
    """Fit weights on four fifths of the texts and the temperature on the rest."""
    languages = sorted(set(labels))
    rows = []
    for text, label in zip(texts, labels):
        if parts := list(ngrams(text)):
            grams, counts = np.unique(np.concatenate(parts), return_counts=True)
            rows.append((grams, SCALE * counts / counts.sum(), languages.index(label)))
    seen = np.zeros(1 << HASH_BITS)
    for grams, *_ in rows:
        seen[grams] += 1
    rarity = np.log((1 + len(rows)) / (1 + seen)) + 1
    order = np.random.default_rng(0).permutation(len(rows))
    fit_on = [rows[i] for i in order if i % 5 or len(rows) < 50]
    weights = follow_leader(fit_on, rarity, len(languages))
    model = LanguageModel(languages, (SCALE * rarity[:, None] * weights).astype(np.float32), 1.0)
    held_back = [rows[i] for i in order if i % 5 == 0]
    if held_back:
        logits = np.array([(x * rarity[grams]) @ weights[grams] for grams, x, _ in held_back])
        model.temperature = fit_temperature(logits, np.array([label for *_, label in held_back]))
    return model


def follow_leader(rows: Sequence[tuple[np.ndarray, np.ndarray, int]], rarity: np.ndarray, languages: int) -> np.ndarray:
    """Sparse weights by FTRL-proximal with per-coordinate steps."""
    z = np.zeros((len(rarity), languages))
    n = np.zeros_like(z)

    def leader(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z) * np.maximum(np.abs(z) - L1, 0)
        return -shrunk / ((BETA + np.sqrt(n)) / ALPHA + L2)

    for _ in range(PASSES):
        for grams, x, label in rows:
            x = x * rarity[grams]
            old = n[grams]
            weights = leader(z[grams], old)
            error = softmax(x @ weights)
            error[label] -= 1
            gradient = x[:, None] * error
            new = old + gradient**2
            z[grams] += gradient - (np.sqrt(new) - np.sqrt(old)) / ALPHA * weights
            n[grams] = new
    return leader(z, n)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The temperature under which the labels are most likely, from 1/20 to 20."""
    choices = np.geomspace(0.05, 20, 121)
    rows = np.arange(len(labels))
    loss = [-np.log(softmax(logits / t)[rows, labels] + 1e-12).mean() for t in choices]
    return float(choices[int(np.argmin(loss))])
