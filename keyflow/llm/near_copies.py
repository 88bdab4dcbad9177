"""Near-duplicate texts by order MinHash and banded alignment.

A text is read as its sequence of five-word shingles, the n-th occurrence of a
shingle being different from the first. For each of ``BANDS`` hash functions the
``KEPT`` smallest shingles are kept in the order in which the text has them.
Texts that agree on such a list are candidates: they share much text, in the same
order. Candidates are then aligned, and linked if the shingles they have in
common, in order, are at least ``SIMILARITY`` of all their shingles.

Identical word sequences are handled as one text throughout. In a bucket each text
is compared with one member at first. Buckets whose texts are not all in one class
by then are compared completely if they are small. In large ones each text is compared
with two other members, and again until a round finds few new links. So large classes
come together, although most of their pairs are never formed.

Large buckets can still hold several classes, as many texts may share a long passage
and little else. Their texts are then matched by their rarest shingles, of which two
texts that are alike always share one: first one pair for each two classes, then all
pairs of the classes that are still apart. This last step misses no pair.
"""

from __future__ import annotations

import hashlib
import itertools
import re
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.classes import connected_classes
from keyflow.llm.tables import read_table, row_key, rows_with_keys, small_batches, stored

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# A pair at SIMILARITY agrees on one band with a probability of about 0.8 ** 4,
# so all bands miss it with (1 - 0.41) ** 20, below 1 in 10,000.
BANDS = 20
KEPT = 4
# Share of the shingles of two texts together that must match.
MATCHED = SIMILARITY / (1 + SIMILARITY)
# Orders by which later rounds choose members of a large bucket to compare with.
ENDS = 1
# Buckets of at most so many texts are compared completely.
SMALL_BUCKET = 16
# Such rounds go on while more than one in so many pairs is alike.
WORTHWHILE = 10
# Shingles are counted by this many leading bits of their 32.
COUNTED_BITS = 20

WORD = re.compile(r"\w+")
_numbers = np.random.default_rng(20).integers(1, 2**63, (2, BANDS), dtype=np.uint64)
ODD, ADD = _numbers[0] * np.uint64(2) + np.uint64(1), _numbers[1]
# Hash values computed at a time for one text.
VALUES_AT_A_TIME = 4_000_000

MEMBERS = "row long, doc_id long, row_key string, text_key binary, bands array<long>"


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of near-duplicate texts for every document of ``documents``."""
    return find_near_copies(read_table(spark, data_dir, "documents")).drop("row_key")


def without_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each class of near-duplicate texts, all columns unchanged."""
    return rows_with_keys(docs, find_near_copies(docs).filter("kept").select("row_key"))


def find_near_copies(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, class_id, class_size, kept, row_key``.

    ``class_id`` is the smallest ``doc_id`` of the class, and one row with that
    id is marked as kept. ``docs`` needs an integer ``doc_id`` and ``text``;
    other columns are ignored. Case and punctuation do not count. Texts of
    fewer than five words are alike only if all their words are. Null texts
    and texts without a word are each a class of their own.
    """
    members = stored(sketch_documents(docs), "near_copies")
    texts = stored(
        members.filter("text_key is not null")
        .groupBy("text_key")
        .agg(
            F.min(F.struct("row", "row_key")).alias("one"),
            F.first("bands").alias("bands"),
            F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")).alias("keep"),
            F.count("*").alias("rows"),
        )
        .withColumn("text", F.col("one.row")),
        "near_copies",
    )
    classes = linked_classes(docs, texts)
    texts = stored(
        texts.join(classes, F.col("text") == F.col("node"), "left").select(
            "text_key", "keep", "rows", F.coalesce("class", "text").alias("class")
        ),
        "near_copies",
    )
    totals = stored(
        texts.groupBy("class").agg(F.min("keep").alias("keep"), F.sum("rows").alias("class_size")), "near_copies"
    )
    found = stored(texts.select("text_key", "class").join(totals, "class").drop("class"), "near_copies")
    alone = F.col("text_key").isNull()
    return (
        members.select("row", "doc_id", "row_key", "text_key")
        .join(found, "text_key", "left")
        .select(
            "doc_id",
            F.when(alone, F.col("doc_id")).otherwise(F.col("keep.doc_id")).alias("class_id"),
            F.coalesce("class_size", F.lit(1)).alias("class_size"),
            (alone | (F.col("row") == F.col("keep.row"))).alias("kept"),
            "row_key",
        )
    )


def shingles(text: str | None) -> np.ndarray:
    """Hashes of the text's occurrence-labelled shingles, in order."""
    words = WORD.findall((text or "").lower())
    if not words:
        return np.zeros(0, np.uint64)
    hashed = pd.util.hash_array(np.array(words, object))
    hashed = np.pad(hashed, (0, max(0, SHINGLE_WORDS - len(words))))
    size = len(hashed) - SHINGLE_WORDS + 1
    mixed = hashed[:size].copy()
    for i in range(1, SHINGLE_WORDS):
        mixed ^= mixed >> np.uint64(29)
        mixed *= ODD[0]
        mixed += hashed[i : i + size]
    order = np.argsort(mixed, kind="stable")
    starts = np.flatnonzero(np.append(True, np.diff(mixed[order]) != 0))
    if len(starts) < size:  # the n-th occurrence of a shingle gets its own value
        occurrence = np.arange(size) - np.repeat(starts, np.diff(np.append(starts, size)))
        mixed[order] += occurrence.astype(np.uint64) * ADD[0]
    return mixed


def sketch(items: np.ndarray) -> np.ndarray:
    """For each band, a hash of the text's smallest shingles in text order."""
    items = items ^ (items >> np.uint64(31))
    bands = []
    step = max(1, VALUES_AT_A_TIME // len(items))
    for first in range(0, BANDS, step):
        values = items * ODD[first : first + step, None] + ADD[first : first + step, None]
        values ^= values >> np.uint64(32)
        if len(items) > KEPT:
            smallest = np.sort(np.argpartition(values, KEPT, axis=1)[:, :KEPT], axis=1)
            values = np.take_along_axis(values, smallest, axis=1)
        band = np.arange(first, first + len(values), dtype=np.uint64)
        for column in values.T:
            band = (band ^ (band >> np.uint64(30))) * ODD[1] + column
        bands.append(band)
    return np.concatenate(bands)


def sketch_documents(docs: DataFrame) -> DataFrame:
    """Each row's number, key, hash of its word sequence, and bands."""
    small_batches(docs.sparkSession)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 40
        for batch in batches:
            found = [shingles(text) for text in batch.column("text").to_pylist()]
            keys = [hashlib.blake2b(items, digest_size=16).digest() if len(items) else None for items in found]
            bands = [sketch(items).view(np.int64) if len(items) else None for items in found]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.arange(first, first + len(found))),
                    batch.column("doc_id"),
                    batch.column("row_key"),
                    pa.array(keys, pa.binary()),
                    pa.array(bands, pa.list_(pa.int64())),
                ],
                ["row", "doc_id", "row_key", "text_key", "bands"],
            )
            first += len(found)

    docs = docs.select(F.col("doc_id").cast("long"), "text", row_key(docs).alias("row_key"))
    return docs.mapInArrow(rows, MEMBERS)


def linked_classes(docs: DataFrame, texts: DataFrame) -> DataFrame:
    """``node, class`` for every text that is like another one."""
    banded = texts.select("text", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("text").alias("first"), F.max("text").alias("last"), F.count("*").alias("size"))
    shared = stored(shared.filter("first < last").select("band", (F.col("size") <= SMALL_BUCKET).alias("small")), "near_copies")
    met = stored(banded.join(shared, "band"), "near_copies")
    sequences = stored(sequences_of(docs, texts.join(met, "text", "left_semi")), "near_copies")
    compared = classes = None
    for order in itertools.count():
        pairs = pairs_to_compare(met, classes, order)
        pairs = stored(pairs if compared is None else pairs.join(compared, ["a", "b"], "left_anti"), "near_copies")
        links = stored(alike_pairs(pairs, sequences), "near_copies")
        settled = order > 0 and links.count() * WORTHWHILE <= pairs.count()
        if classes is not None:
            links = links.union(classes)  # each text with the first of its class stands for older links
        compared = pairs if compared is None else compared.union(pairs)
        classes = connected_classes(links)
        if settled:
            break
    leading = None
    for whole in (False, True):
        rest = stored(unsettled_texts(met, classes), "near_copies")
        if rest.isEmpty():
            break
        if leading is None:
            leading = stored(leading_shingles(sequences.join(rest, "text", "left_semi")), "near_copies")
        pairs = pairs_by_leading_shingles(leading.join(rest, "text"), whole)
        pairs = stored(pairs.join(compared, ["a", "b"], "left_anti"), "near_copies")
        links = stored(alike_pairs(pairs, sequences), "near_copies")
        compared = compared.union(pairs)
        if not links.isEmpty():
            classes = connected_classes(links.union(classes))
    return classes


def sequences_of(docs: DataFrame, texts: DataFrame) -> DataFrame:
    """``text, shingles`` of the given texts, read again from the documents."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items = [shingles(words).astype(np.uint32).tobytes() for words in batch.column("words").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("text"), pa.array(items, pa.binary())], ["text", "shingles"])

    rows = docs.select(row_key(docs).alias("row_key"), F.col("text").alias("words")).dropDuplicates(["row_key"])
    wanted = texts.select("text", F.col("one.row_key").alias("row_key"))
    return rows.join(wanted, "row_key").select("text", "words").mapInArrow(cut, "text long, shingles binary")


def with_classes(met: DataFrame, classes: DataFrame) -> DataFrame:
    """``met`` with the class of each text, which is the text itself if it has no link."""
    members = met.join(classes, F.col("text") == F.col("node"), "left")
    return members.select("text", "band", "small", F.coalesce("class", "text").alias("class"))


def pairs_to_compare(met: DataFrame, classes: DataFrame | None, order: int) -> DataFrame:
    """Pairs of each text with members of its buckets that are not in its class.

    Those are the first by one order at the start, when nearly all texts of a
    class find each other. Later they are all members of a small bucket, once,
    and the first and last of a large one by ``ENDS`` other orders.
    """
    members = met.withColumn("class", F.col("text")) if classes is None else with_classes(met, classes)
    members = stored(members if order < 2 else members.filter("not small"), "near_copies")

    def place(seed: int) -> Column:
        return F.struct(F.xxhash64("text", F.lit(seed)).alias("place"), "text", "class")

    seeds = range(ENDS * order, ENDS * (order + 1))
    ends = [F.min(place(0))] if classes is None else [end(place(seed)) for seed in seeds for end in (F.min, F.max)]
    chosen = members if classes is None else members.filter("not small")
    ends = chosen.groupBy("band").agg(
        F.array_distinct(F.array(*ends)).alias("ends"), F.min("class").alias("a"), F.max("class").alias("b")
    )
    ends = ends.filter("a < b").select("band", F.explode("ends").alias("end"))
    ends = ends.select("band", F.col("end.text").alias("other"), F.col("end.class").alias("other_class"))
    if classes is not None:
        ends = ends.union(members.filter("small").select("band", "text", "class"))
    ends = stored(ends, "near_copies")
    pairs = members.join(ends, (members["band"] == ends["band"]) & (F.col("class") != F.col("other_class")))
    return pairs.select(F.least("text", "other").alias("a"), F.greatest("text", "other").alias("b")).distinct()


def unsettled_texts(met: DataFrame, classes: DataFrame) -> DataFrame:
    """``text, class`` of the texts in large buckets that hold more than one class."""
    members = stored(with_classes(met.filter("not small"), classes), "near_copies")
    several = members.groupBy("band").agg(F.min("class").alias("a"), F.max("class").alias("b")).filter("a < b")
    return members.join(several, "band", "left_semi").select("text", "class").distinct()


def leading_shingles(sequences: DataFrame) -> DataFrame:
    """``text, size, shingle, left``: the rarest shingles of each text, of which two texts that are alike share one.

    Put the shingles of all texts in one order. From the first shingle that two
    texts have in common, both must have as many left as they need to share. So
    it is among the first fifth of each text and the first ninth of the shorter
    one. With rare shingles first, texts that share only a common passage do not
    meet. The order has to be the same for all texts, but counts may be rough.
    """
    counts = shingle_counts(sequences)

    def leading(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, items in zip(*(column.to_pylist() for column in batch.columns)):
                size = len(items) // 4
                values = np.unique(np.frombuffer(items, np.uint32))
                found = counts[values >> (32 - COUNTED_BITS)]
                order = np.argsort(found, kind="stable")
                left = np.arange(len(values), 0, -1)
                use = (left >= SIMILARITY * size - 1e-9) & (found[order] > 1)  # one that no other text has joins nothing
                columns = [np.full(use.sum(), x) for x in (text, size)] + [values[order][use].astype(np.int64), left[use]]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["text", "size", "shingle", "left"])

    return sequences.select("text", "shingles").mapInArrow(leading, "text long, size long, shingle long, left long")


def pairs_by_leading_shingles(longer: DataFrame, whole: bool) -> DataFrame:
    """Pairs of texts of different classes that can be alike, by a leading shingle that they share.

    All such pairs if ``whole``. Else each two classes meet in one pair for each shingle, which
    is enough to join most classes that belong together before all pairs are formed.
    """
    shorter = longer.filter(F.col("left") >= 2 * MATCHED * F.col("size") - 1e-9)
    # Classes meet before their texts do, so that no pair within a class is formed. Two texts
    # can only be alike if each has at least MATCHED of both sizes left, so what a text has left
    # beyond MATCHED of its own size must cover that share of the other's.
    spare = F.col("left") - MATCHED * F.col("size") + 1e-9

    def by_class(texts: DataFrame, prefix: str) -> DataFrame:
        found = texts.groupBy("shingle", F.col("class").alias(f"{prefix}class"))
        return found.agg(
            F.max(spare).alias(f"{prefix}most_spare"), (MATCHED * F.min("size")).alias(f"{prefix}least_needed"),
            F.max_by("text", F.struct(spare, F.xxhash64("text", "shingle"))).alias(f"{prefix}text"),
        )

    classes = by_class(shorter, "").join(by_class(longer, "other_"), "shingle").filter(
        "class <> other_class and most_spare >= other_least_needed and other_most_spare >= least_needed"
    )
    if not whole:
        return classes.select(F.least("text", "other_text").alias("a"), F.greatest("text", "other_text").alias("b")).distinct()
    classes = classes.drop("text", "other_text")
    one = shorter.select("shingle", "class", F.col("text").alias("one"), spare.alias("spare"), (MATCHED * F.col("size")).alias("needed"))
    other = longer.select(
        "shingle", F.col("class").alias("other_class"), "text", spare.alias("other_spare"), (MATCHED * F.col("size")).alias("other_needed")
    )
    pairs = classes.join(one, ["shingle", "class"]).filter("spare >= other_least_needed and other_most_spare >= needed")
    pairs = pairs.join(other, ["shingle", "other_class"]).filter("spare >= other_needed and other_spare >= needed")
    return pairs.select(F.least("one", "text").alias("a"), F.greatest("one", "text").alias("b")).distinct()


def shingle_counts(sequences: DataFrame) -> np.ndarray:
    """For each value of a shingle's leading bits, how often texts have such shingles."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNTED_BITS, np.int64)
        for batch in batches:
            for items in batch.column("shingles").to_pylist():
                np.add.at(counts, np.unique(np.frombuffer(items, np.uint32)) >> (32 - COUNTED_BITS), 1)
        slots = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(counts[slots])], ["slot", "times"])

    found = sequences.mapInArrow(count, "slot long, times long").groupBy("slot").agg(F.sum("times").alias("times")).toArrow()
    counts = np.zeros(1 << COUNTED_BITS, np.int64)
    counts[found["slot"].to_numpy()] = found["times"].to_numpy()
    return counts


def alike_pairs(pairs: DataFrame, sequences: DataFrame) -> DataFrame:
    """The pairs whose texts are alike."""

    def alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = batch.column("both").to_pylist()
            linked = [similar(*(np.frombuffer(x, np.uint32) for x in pair)) for pair in both]
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    sides = pairs.select("a", "b", F.explode(F.array("a", "b")).alias("text")).join(sequences, "text")
    both = sides.groupBy("a", "b").agg(F.collect_list("shingles").alias("both"))
    return both.mapInArrow(alike, "a long, b long")


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether an alignment of two sequences leaves few shingles unmatched.

    The shingles matched in order must be at least ``SIMILARITY`` of all. This
    bounds how far an alignment may leave the diagonal, so matches outside that
    band are ignored. As no shingle occurs twice, the best alignment of the rest
    is their longest increasing subsequence.
    """
    least = MATCHED * (len(a) + len(b)) - 1e-9
    if min(len(a), len(b)) < least:
        return False
    _, at_a, at_b = np.intersect1d(a, b, return_indices=True)
    near = np.abs(at_a - at_b) <= len(a) + len(b) - 2 * least
    at_a, at_b = at_a[near], at_b[near]
    if len(at_a) < least:
        return False
    at_b = at_b[np.argsort(at_a)]
    if np.all(at_b[1:] > at_b[:-1]):
        return True
    ends: list[int] = []
    for x in at_b.tolist():
        i = bisect_left(ends, x)
        ends[i : i + 1] = [x]
    return len(ends) >= least
