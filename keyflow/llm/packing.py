"""Packing documents into training sequences of a fixed length.

Only the histogram of piece lengths decides which lengths share a sequence, so
the packing is planned on the driver from at most ``SEQUENCE_LENGTH`` counts:

1. enumerate patterns of up to three lengths that fill a sequence,
2. fit how often to use each pattern to the histogram by non-negative least
   squares and round to whole numbers,
3. pack what is left by best fit, longest first.

The plan says for the n-th piece of each length which sequence and place it
gets. Pieces are numbered per length inside the tasks that cut them, so no
length is ever gathered in one place, however common it is.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.llm.tables import read_table, small_batches, stored
from keyflow.llm.tokens import larger_batches, share_tokenizer, worker_encoder

SEQUENCE_LENGTH = 2048
END_ID = 0
FIT_STEPS = 60

PIECES = "piece int, start long, length long, ids_crc32 long, task int, nth long"


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every document of ``documents`` with its place in a training sequence."""
    return pack(read_table(spark, data_dir, "documents"))


def pack(docs: DataFrame, tokenizer: str | None = None, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Cut and place the documents' token ids in sequences of at most ``length`` ids.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Each row
    is one document, repeated rows and repeated or null ids included. A null
    text counts as empty and still gives its end id. The result has one row
    per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id,
    offset``; an empty table gives an empty result.
    """
    pieces = stored(cut_documents(docs, tokenizer, length), "packing")
    counts = pieces.groupBy("task", "length").agg(F.count("*").alias("n"))
    histogram = np.zeros(length + 1, np.int64)
    for row in counts.groupBy("length").agg(F.sum("n").alias("n")).collect():  # one row per length
        histogram[row["length"]] = row["n"]
    place = place_pieces(pieces.sparkSession.sparkContext.broadcast(plan_packing(histogram)))
    earlier_tasks = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.withColumn("before", F.coalesce(F.sum("n").over(earlier_tasks), F.lit(0))).drop("n")
    return (
        pieces.join(before, ["task", "length"])
        .withColumn("place", place("length", F.col("nth") + F.col("before")))
        .select("doc_id", "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset")
    )


def cut_documents(docs: DataFrame, tokenizer: str | None, length: int) -> DataFrame:
    """Pieces of at most ``length`` ids, numbered per length within each task."""
    small_batches(docs.sparkSession)
    shared = share_tokenizer(docs.sparkSession, tokenizer)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(shared)
        seen = np.zeros(length + 1, np.int64)
        task = TaskContext.get().partitionId()
        for batch in larger_batches(batches):
            rows = []
            for row, ids in enumerate(encoder.encode(batch.column("text").to_pylist())):
                ids = np.append(ids, np.uint32(END_ID)).astype("<u4")
                for piece, start in enumerate(range(0, len(ids), length)):
                    part = ids[start : start + length]
                    rows.append((row, piece, start, len(part), zlib.crc32(part), task, seen[len(part)]))
                    seen[len(part)] += 1
            row, *columns = map(np.array, zip(*rows)) if rows else [np.zeros(0, np.int64)] * 7
            types = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row)), *(pa.array(c, t) for c, t in zip(columns, types))],
                ["doc_id", "piece", "start", "length", "ids_crc32", "task", "nth"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {id_type}, {PIECES}")


@dataclass
class Plan:
    """Runs of pieces: from the ``first``-th piece of ``length`` on, ``each`` pieces
    go to every sequence from ``sequence`` on, starting at ``offset``."""

    length: np.ndarray
    first: np.ndarray
    sequence: np.ndarray
    each: np.ndarray
    offset: np.ndarray


def place_pieces(plan):
    """Column function (length, nth) -> sequence_id and offset for a broadcast plan."""

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, nth: pd.Series) -> pd.DataFrame:
        p = plan.value
        # Runs are sorted by (length, first): find the last that starts at or before.
        run_keys = p.length.astype(np.int64) << 48 | p.first
        run = np.searchsorted(run_keys, length.to_numpy() << 48 | nth.to_numpy(), "right") - 1
        sequence, position = np.divmod(nth.to_numpy() - p.first[run], p.each[run])
        return pd.DataFrame(
            {"sequence_id": p.sequence[run] + sequence, "offset": p.offset[run] + position * p.length[run]}
        )

    return place


def plan_packing(histogram: np.ndarray) -> Plan:
    """Place ``histogram[n]`` pieces of each length n in few sequences of ``len(histogram) - 1``."""
    size = len(histogram) - 1
    left = histogram.astype(np.int64).copy()
    used = np.zeros_like(left)
    runs: list[tuple[int, int, int, int, int]] = []
    sequences = 0

    def add(length: int, count: int, sequence: int, each: int, offset: int) -> None:
        runs.append((length, used[length], sequence, each, offset))
        used[length] += count
        left[length] -= count

    patterns = length_patterns(np.flatnonzero(left[:size]), size)
    for pattern, repeats in zip(*fit_repeats(patterns, left)):
        lengths, each = np.unique(pattern[pattern > 0], return_counts=True)
        repeats = min(repeats, *(left[lengths] // each))
        if repeats > 0:
            offset = 0
            for n, k in zip(lengths.tolist(), each.tolist()):
                add(n, repeats * k, sequences, k, offset)
                offset += n * k
            sequences += repeats

    # Best fit for the rest; open[r] lists (first sequence, how many) with r ids free.
    open_: dict[int, list[tuple[int, int]]] = defaultdict(list)
    for n in range(size, 0, -1):
        while left[n]:
            free = min((r for r, groups in open_.items() if r >= n and groups), default=0)
            if free:
                first, many = open_[free].pop()
                take = min(many, left[n])
                if take < many:
                    open_[free].append((first + take, many - take))
                add(n, take, first, 1, size - free)
                open_[free - n].append((first, take))
            else:
                each = min(size // n, left[n])
                many = left[n] // each
                add(n, many * each, sequences, each, 0)
                open_[size - n * each].append((sequences, many))
                sequences += many
    table = np.array(sorted(runs), np.int64).reshape(-1, 5)
    return Plan(*table.T)


def length_patterns(lengths: np.ndarray, size: int) -> np.ndarray:
    """Up to three of ``lengths`` that fill ``size`` exactly; 0 stands for no piece."""
    have = np.zeros(size + 1, bool)
    have[lengths] = True
    have[0] = True
    either = np.concatenate([[0], lengths]).astype(np.int32)
    small, middle = (x.ravel() for x in np.meshgrid(either[either <= size // 3], either, indexing="ij"))
    large = size - small - middle
    fits = (small <= middle) & (middle <= large)
    fits[fits] = have[large[fits]]
    return np.stack([small[fits], middle[fits], large[fits]], axis=1)


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How often to use each pattern so that their pieces add up to the histogram.

    Non-negative least squares by multiplicative steps, which keep every count
    at or above zero. The fitted counts are rounded along their running sum,
    so that many small fractions still add up to whole sequences.
    """
    if not len(patterns):
        return patterns, np.zeros(0, np.int64)
    wanted = histogram.astype(float)
    wanted[0] = 0

    def per_pattern(x: np.ndarray) -> np.ndarray:
        return x[patterns[:, 0]] + x[patterns[:, 1]] + x[patterns[:, 2]]

    target = per_pattern(wanted)
    repeats = np.full(len(patterns), wanted.sum() / (3 * len(patterns)))
    for _ in range(FIT_STEPS):
        got = sum(np.bincount(patterns[:, i], repeats, len(wanted)) for i in range(3))
        got[0] = 0
        repeats *= target / np.maximum(per_pattern(got), 1e-12)
    whole = np.diff(np.floor(np.cumsum(repeats) + 0.5), prepend=0).astype(np.int64)
    return patterns[whole > 0], whole[whole > 0]
