"""Text quality from rules that vote or abstain, weighed by how often each is right.

A rule looks at one trait of a text, such as the share of symbols, and votes for good or
bad text or abstains where the trait says little. No text needs to be labelled: texts
with the same votes are counted, and expectation-maximisation over these counts finds how
common good texts are and how accurate each rule is, as the values under which the counts
are most likely. A text is kept if it is more likely good than bad given its votes, so one
rule alone rarely decides, as it would if all had to pass.

Texts that are very short or mostly repetition are dropped whatever the votes.
"""

from __future__ import annotations

from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.tables import read_table, small_batches, stored

SYMBOLS = b"#*$%&|<>"
REPEAT_WORDS = 8  # words in a window that counts as repeated
LEAST_WORDS = 20
MOST_REPEATED = 30  # percent of words
KEEP_FROM = 0.5  # probability of being good

# Each rule: a trait, votes for good up to the first limit, for bad from the second, and
# abstains between them and where the trait is null. Traits start at 0; higher is worse.
RULES = {
    "symbols": ("try_divide(n_symbols, n_words)", 0.05, 0.2),
    "repeated_words": ("try_divide(n_repeat_words, n_words)", 0.05, 0.3),
    "repeated_lines": ("try_divide(n_dup_lines, n_lines)", 0.1, 0.5),
    "marks": ("try_divide(n_marks, word_chars)", 0.1, 0.25),
    "no_letters": ("try_divide(n_bare_words, n_words)", 0.05, 0.2),
    "capitals": ("try_divide(n_capitals, n_ascii_letters)", 0.15, 0.5),
    "same_words": ("1 - try_divide(n_distinct_words, least(n_words, 100))", 0.6, 0.85),
    "word_length": ("try_divide(abs(word_chars - 6 * n_words), 6 * n_words)", 0.5, 0.9),
}
# How often a rule is right about good and about bad texts before any are counted (bad texts
# have few of the bad traits each), and how many votes that assumption is worth.
ACCURACY, WEIGHT = np.array([0.95, 0.4]), 10.0
# No rule counts as more accurate than this, so that no single vote decides.
MOST_ACCURATE = 0.98
ROUNDS = 100

COUNTS = (
    "n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, n_repeat_words long,"
    " n_distinct_words long, n_bare_words long, n_marks long, n_capitals long, n_ascii_letters long"
)
_CAPITALS = bytes(range(65, 91))
_LETTERS = _CAPITALS + bytes(range(97, 123))
_BLANKS = b" \t\n\v\f\r"
_MARKS = bytes(set(range(33, 127)) - set(_LETTERS))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict for every row of ``documents``."""
    return judge(read_table(spark, data_dir, "documents"))


def judge(docs: DataFrame) -> DataFrame:
    """What ``docs`` (``doc_id, text``) look like and whether to keep each: one row for every row.

    Words are runs of other characters than spaces, tabs and line breaks. Returns the
    number of words, ``word_chars`` in them, ``n_symbols``, ``n_dup_lines`` (lines with a
    word that equal an earlier one), ``n_repeat_words`` (words within windows of eight that
    the text has more than once), ``base_failed``, ``kept`` and ``good``, the probability of
    good text. A null text counts as empty and fails. With an empty table the result is empty.
    """
    small_batches(docs.sparkSession)
    counts = docs.select("doc_id", text_counts(F.col("text")).alias("counts")).select("doc_id", "counts.*")
    counts = stored(counts.withColumn("votes", F.array(*[vote(*rule) for rule in RULES.values()])), "quality")
    patterns = counts.groupBy("votes").agg(F.count("*").alias("texts")).collect()  # at most 3 to the number of rules
    if not patterns:
        patterns = [([0] * len(RULES), 0)]
    votes, texts = np.array([p[0] for p in patterns]), np.array([p[1] for p in patterns], float)
    good = probability_good(votes, *fit_rules(votes, texts))
    weighed = docs.sparkSession.createDataFrame(
        [(v, g) for v, g in zip(votes.tolist(), good.tolist())], "votes array<int>, good double"
    )
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return counts.join(F.broadcast(weighed), "votes").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & (F.col("good") >= KEEP_FROM)).alias("kept"), "good",
    )


def vote(trait: str, good_to: float, bad_from: float) -> Column:
    """1 for good, -1 for bad, 0 to abstain."""
    share = F.expr(trait)
    return F.when(share <= good_to, 1).when(share >= bad_from, -1).otherwise(0)


def text_counts(text: Column) -> Column:
    """The struct ``COUNTS`` of a text."""

    @F.pandas_udf(COUNTS)
    def counts(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([count_text(t or "") for t in texts], columns=[c.split()[0] for c in COUNTS.split(", ")])

    return counts(text)


def count_text(text: str) -> tuple[int, ...]:
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()  # at ASCII blanks only
    lines = [line for line in data.split(b"\n") if line.strip()]

    def holds(characters: bytes) -> int:
        return len(data) - len(data.translate(None, characters))

    first_seen: dict[bytes, int] = {}
    numbers = np.fromiter(map(first_seen.setdefault, words, count()), np.int64, len(words))
    repeated = words_in_repeats(numbers, REPEAT_WORDS) if len(first_seen) < len(words) else 0
    return (
        len(words), len(text) - holds(_BLANKS), holds(SYMBOLS), len(lines), len(lines) - len(set(lines)), repeated,
        len(set(words[:100])), len(words) - len(data.translate(None, _MARKS).split()), holds(_MARKS), holds(_CAPITALS), holds(_LETTERS),
    )


def words_in_repeats(words: np.ndarray, width: int) -> int:
    """How many words lie in a window of ``width`` words (a power of two) that occurs more than once."""
    windows, size = words, 1
    while size < width and len(windows) > size:
        pairs = windows[:-size] * (len(words) + 1) + windows[size:]
        _, windows, times = np.unique(pairs, return_inverse=True, return_counts=True)
        size *= 2
    if size < width or len(windows) == 0:
        return 0
    edges = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(times[windows] > 1)
    edges[starts] += 1
    edges[starts + width] -= 1
    return int((np.cumsum(edges) > 0).sum())


def fit_rules(votes: np.ndarray, texts: np.ndarray) -> tuple[float, np.ndarray]:
    """The share of good texts, and how often each rule is right about good and about bad ones.

    ``texts`` is the number of texts with each row of ``votes``.
    """
    share, accuracy = 0.5, np.repeat(ACCURACY[:, None], votes.shape[1], axis=1)
    for _ in range(ROUNDS):
        good = probability_good(votes, share, accuracy)
        weights = np.stack([good, 1 - good]) * texts
        cast = weights @ (votes != 0)
        right = np.stack([weights[0] @ (votes > 0), weights[1] @ (votes < 0)])
        accuracy = np.minimum((right + ACCURACY[:, None] * WEIGHT) / (cast + WEIGHT), MOST_ACCURATE)
        share = (weights[0].sum() + WEIGHT / 2) / (texts.sum() + WEIGHT)
    return share, accuracy


def probability_good(votes: np.ndarray, share: float, accuracy: np.ndarray) -> np.ndarray:
    """Probability of good text for each row of votes; abstentions count for neither."""
    on_good, on_bad = accuracy
    odds = np.log(share / (1 - share)) + (votes > 0) @ np.log(on_good / (1 - on_bad)) + (votes < 0) @ np.log((1 - on_good) / on_bad)
    return 1 / (1 + np.exp(-odds))
