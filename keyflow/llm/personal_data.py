"""Personal data in whole texts: fixed patterns, and a random field for other spellings.

The patterns find e-mail and IP addresses, payment cards and international phone
numbers. A linear-chain conditional random field then labels what else looks like
one of these, such as ``555-013-4477`` or ``name[at]example[dot]com``. It sees
only the shapes of words, is trained on the lines of ``EXAMPLES``, and decodes all
candidate runs of an Arrow batch together by Viterbi. A word without a digit, an @
or a bracket is never personal data to it, so only runs of other words need to be
decoded, which gives the same labels as decoding whole texts.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.tables import read_table, small_batches

KINDS = ("email", "ip", "card", "phone")

# Labelled lines, all invented: {kind:text} marks personal data.
EXAMPLES = """
call me on {phone:555-013-4477} after lunch
my number is {phone:(555) 013-4477} at work
office {phone:555.013.4477} or desk 12
reach us at {phone:020 7946 0958} today
phone {phone:0044 20 7946 0958} for help
mobile {phone:07700 900123} only
ring {phone:1-555-013-4477} now
ask at {phone:(020) 7946-0958} first
fax {phone:030 5550 1234} and wait
write to {email:jane[at]example[dot]com} soon
or {email:sam.lee(at)example.org} for more
mail {email:info@localhost} please
send it to {email:kim@intranet} by 5 pm
host {ip:2001:db8:0:1:1:0:0:1} is down
the server {ip:fe80:0:0:0:202:b3ff:fe1e:8329} answers
card {card:3714-496353-98431} was used
pay with {card:6011-0009-9013-9424} then
in 2024 there were 12 of 30
on 2024-05-12 at 10:30 we met
on 12.05.2024 and 13/05/2024 again
version 1.2.3 and 10.4 came out
it cost 1,299.99 or 1.299,99 then
order 4785380592391141 was sent
item 123456789 of 987654321
room 12-34 on floor 5
pages 100-120 and 121-130 are new
chapter 3 (12) and note [4] here
a token 24be64439e3e49cf46b2d7c90f3602a3d0b907ff was lost
id 550e8400-e29b-41d4-a716-446655440000 is taken
from 1999-2004 the 2nd and 3rd
the 90s [sic] and (see 4) too
isbn 978-3-16-148410-0 is a book
at 10:30:00 or 23:59 sharp
score 3-2 and 10-12 today
follow @home and @work there
mix 3x4 and 7b or b12
a 1 2 3 4 5 list
""".strip().splitlines()

PENALTY = 0.02
STEPS = 400


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of personal data in every document of ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    found = locate(F.col("text"))
    return docs.select("doc_id", found.alias("found")).select("doc_id", "found.*")


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by its kind, as in ``<EMAIL>``.

    A null text stays null. ``n_chars``, if there, follows the new text.
    """
    small_batches(docs.sparkSession)
    field = train(EXAMPLES)

    @F.pandas_udf("string")
    def hide(texts: pd.Series) -> pd.Series:
        hidden = (hide_spans(text, base + more) for text, base, more in find_all(texts, field))
        return pd.Series([None if old is None else new for old, new in zip(texts, hidden)], dtype=object)

    new = docs.withColumn("text", hide("text"))
    if "n_chars" in docs.columns:
        new = new.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return new


def locate(text: Column) -> Column:
    """Counts of pattern matches per kind, their digest, and all places as ``kind:start:end``.

    Places are in code points, the end excluded. A null text counts as empty.
    """
    field = train(EXAMPLES)

    @F.pandas_udf("n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")
    def find(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for _, base, more in find_all(texts, field):
            counts = [sum(kind == k for _, k, _ in base) for kind in range(len(KINDS))]
            rows.append((*counts, hashlib.sha256(written(base).encode()).hexdigest(), written(base + more)))
        return pd.DataFrame(rows, columns=["n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"])

    return find(text)


Span = tuple[int, int, int]  # start, index of the kind, end


def written(spans: Sequence[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(spans))


def hide_spans(text: str, spans: Sequence[Span]) -> str:
    parts, at = [], 0
    for start, kind, end in sorted(spans):
        if start >= at:
            parts += [text[at:start], f"<{KINDS[kind].upper()}>"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def find_all(texts: Sequence[str | None], field: RandomField) -> Iterator[tuple[str, list[Span], list[Span]]]:
    """Each text with the places found by patterns, and those that the field adds."""
    texts = [text or "" for text in texts]
    runs = [(i, run) for i, text in enumerate(texts) if UNUSUAL.search(text) for run in unusual_runs(text)]
    added: dict[int, list[Span]] = {}
    for (i, run), labels in zip(runs, field.decode([[word for word, _ in run] for _, run in runs])):
        added.setdefault(i, []).extend(labelled_spans(run, labels))
    for i, text in enumerate(texts):
        base = base_spans(text)
        more = [s for s in added.get(i, ()) if all(s[2] <= start or end <= s[0] for start, _, end in base)]
        yield text, base, more


# Patterns -------------------------------------------------------------------

DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL_END = re.compile(r"[A-Za-z0-9._%+-]*")
ADDRESS = re.compile(r"([0-9]++(?:\.[0-9]++){3})|[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def base_spans(text: str) -> list[Span]:
    """Matches of the fixed patterns that pass their checks, leftmost and apart within a kind.

    All patterns take time in proportion to the text, whatever it holds.
    """
    found = [(start, 0, end) for start, end in emails(text)] if "@" in text else []
    for match in ADDRESS.finditer(text):  # a run of digits without an address behind it is skipped whole
        if match[1] and all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in match[1].split(".")):
            found.append((match.start(), 1, match.end()))
    for match in CARD.finditer(text):
        if match.end() - match.start() >= 14 and is_card(re.sub("[ -]", "", match[0])):
            found.append((match.start(), 2, match.end()))
    for match in PHONE.finditer(text) if "+" in text else ():
        if 10 <= sum(c.isdigit() for c in match[0]) <= 15:
            found.append((match.start(), 3, match.end()))
    return sorted(found)


def emails(text: str) -> Iterator[tuple[int, int]]:
    last = begin = 0
    for at in re.finditer("@", text):
        # The part before an @ holds no other one, so no character is looked at twice.
        before = LOCAL_END.match(text[max(last, begin) : at.start()][::-1]).end()
        begin = at.end()
        if before and (domain := DOMAIN.match(text, at.start())):
            last = domain.end()
            yield at.start() - before, last


def is_card(digits: str) -> bool:
    """14 to 19 digits whose Luhn checksum is right."""
    if not 14 <= len(digits) <= 19:
        return False
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


# Random field -----------------------------------------------------------------

UNUSUAL = re.compile(r"[0-9@\[(]")
DIGITS_OR_LETTERS = re.compile(r"[0-9]+|[^\W\d_]+|.", re.DOTALL)
OUTSIDE = "\"'`.,;:!?*#$%&|<>{}"

Word = tuple[str, int]  # a word without outer punctuation, and its start


def unusual_runs(text: str) -> Iterator[list[Word]]:
    """Runs of neighbouring words that each hold a digit, an @ or a bracket."""
    run: list[Word] = []
    for match in re.finditer(r"\S+", text):
        word = match[0].lstrip(OUTSIDE)
        if UNUSUAL.search(word):
            run.append((word.rstrip(OUTSIDE), match.end() - len(word)))
        elif run:
            yield run
            run = []
    if run:
        yield run


def labelled_spans(run: Sequence[Word], labels: Sequence[int]) -> Iterator[Span]:
    """Neighbouring words with the same label as one place each."""
    start = 0
    for i in range(1, len(run) + 1):
        if i == len(run) or labels[i] != labels[start]:
            if labels[start]:
                yield run[start][1], labels[start] - 1, run[i - 1][1] + len(run[i - 1][0])
            start = i


def shape(word: str) -> str:
    """The word with runs of digits as their length and runs of letters as ``a``."""
    parts = DIGITS_OR_LETTERS.findall(word)
    return "".join(str(min(len(x), 9)) if x.isdigit() else "a" if x.isalpha() else x for x in parts)


def features(run: Sequence[str]) -> list[list[str]]:
    """For each word its own shape, its neighbours' and coarser traits."""
    shapes = ["", *map(shape, run), ""]
    found = []
    for i, word in enumerate(run, 1):
        digits = min(sum(c.isdigit() for c in word), 16)
        signs = "".join(sorted({c for c in word if not c.isalnum()}))
        found.append(
            [f"own {shapes[i]}", f"before {shapes[i - 1]}", f"after {shapes[i + 1]}", f"traits {digits} {signs}", "any"]
        )
    return found


@dataclass
class RandomField:
    """Scores of features per label and of neighbouring labels; label 0 is no personal data."""

    index: dict[str, int]
    unary: np.ndarray
    pairs: np.ndarray

    def scores(self, runs: Sequence[Sequence[str]]) -> np.ndarray:
        """Scores (run, position, label); unknown features count nothing."""
        longest = max(map(len, runs))
        ids = np.full((len(runs), longest, 5), len(self.index))
        for r, run in enumerate(runs):
            ids[r, : len(run)] = [[self.index.get(x, len(self.index)) for x in word] for word in features(run)]
        return self.unary[ids].sum(2)

    def decode(self, runs: Sequence[Sequence[str]], at_a_time: int = 1000) -> list[list[int]]:
        """The best labels of each run by Viterbi, for runs of like length together."""
        labels: list[list[int]] = [[] for _ in runs]
        order = sorted(range(len(runs)), key=lambda r: len(runs[r]))
        while order:
            most = max(1, min(at_a_time, 200_000 // len(runs[order[-1]])))
            part, order = order[-most:], order[:-most]
            for r, found in zip(part, self._viterbi([runs[r] for r in part])):
                labels[r] = found
        return labels

    def _viterbi(self, runs: Sequence[Sequence[str]]) -> Iterator[list[int]]:
        scores = self.scores(runs)
        lengths = np.array([len(run) for run in runs])
        best = scores[:, 0] + self.pairs[0]
        back = np.zeros(scores.shape, np.int8)
        back[:] = np.arange(scores.shape[2])
        for t in range(1, scores.shape[1]):
            steps = best[:, :, None] + self.pairs
            inside = (t < lengths)[:, None]
            back[:, t] = np.where(inside, steps.argmax(1), back[:, t])
            best = np.where(inside, steps.max(1) + scores[:, t], best)
        label = (best + self.pairs[:, 0]).argmax(1)
        path = np.zeros(scores.shape[:2], np.int64)
        for t in range(scores.shape[1] - 1, -1, -1):
            path[:, t] = label
            label = back[np.arange(len(runs)), t, label]
        return (row[:n].tolist() for row, n in zip(path, lengths))


def read_examples(lines: Sequence[str]) -> Iterator[tuple[list[str], list[int]]]:
    """The unusual runs of labelled lines and the labels of their words."""
    for line in lines:
        text, marks = "", []
        for plain, kind, inside in re.findall(r"([^{]*)(?:\{(\w+):([^}]*)\})?", line):
            text += plain
            if kind:
                marks.append((len(text), len(text) + len(inside), KINDS.index(kind) + 1))
                text += inside
        for run in unusual_runs(text):
            labels = [next((k for a, b, k in marks if a <= start < b), 0) for _, start in run]
            yield [word for word, _ in run], labels


def train(lines: Sequence[str]) -> RandomField:
    """Fit a field to labelled lines by gradient ascent on their likelihood."""
    examples = list(read_examples(lines))
    names = sorted({x for run, _ in examples for word in features(run) for x in word})
    index = {name: i for i, name in enumerate(names)}
    size = len(KINDS) + 1
    field = RandomField(index, np.zeros((len(index) + 1, size)), np.zeros((size, size)))
    ids = [np.array([[index[x] for x in word] for word in features(run)]) for run, _ in examples]
    speed = [np.zeros_like(field.unary), np.zeros_like(field.pairs)]
    for _ in range(STEPS):
        unary, pairs = -PENALTY * field.unary, -PENALTY * field.pairs
        for words, (_, labels) in zip(ids, examples):
            single, double = marginals(field.unary[words].sum(1), field.pairs)
            wrong = np.eye(size)[labels] - single
            np.add.at(unary, words.ravel(), np.repeat(wrong, words.shape[1], axis=0))
            pairs -= double
            np.add.at(pairs, ([0, *labels], [*labels, 0]), 1)
        for weights, gradient, sum_ in zip((field.unary, field.pairs), (unary, pairs), speed):
            sum_ += gradient**2
            weights += 0.5 * gradient / (np.sqrt(sum_) + 1e-8)
        field.unary[-1] = 0  # unknown features
    return field


def marginals(scores: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities of each label, and expected label pairs; label 0 stands at both ends."""
    step = np.exp(pairs)
    here = np.exp(scores - scores.max(1, keepdims=True))
    forward, backward = [step[0] * here[0]], [step[:, 0]]
    for x in here[1:]:
        forward.append(forward[-1] / forward[-1].sum() @ step * x)
    for x in here[:0:-1]:
        backward.append(step @ (x * backward[-1] / backward[-1].sum()))
    backward.reverse()
    single = np.array(forward) * np.array(backward)
    single /= single.sum(1, keepdims=True)
    double = np.zeros_like(pairs)
    double[0] += single[0]
    double[:, 0] += single[-1]
    for f, x, b in zip(forward, here[1:], backward[1:]):
        both = f[:, None] * step * (x * b)
        double += both / both.sum()
    return single, double
