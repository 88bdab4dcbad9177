"""Hard negatives: vectors of another label that score almost as high as a positive.

Each positive of an anchor accepts negatives within a window of scores that ends at the
positive's own limit. The windows of an anchor overlap, but their upper limits split all
scores into disjoint slots. Every task keeps the first few negatives of each slot, and so
does the merge of the tasks' finds. Read from the highest slot down, the slots from a
positive's limit on hold the first negatives of its window, so one pass over the vectors
serves all positives.

Every vector is scored against every anchor. Anchors are taken in chunks of bounded size,
which every task holds as a matrix, so the vectors themselves are shuffled only once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflow.llm.tables import stored
from keyflow.llm.vectors import FINITE, as_matrix, whole_numbers

POSITIVES = 5
NEGATIVES = 5
# Percent of the positive's score that a negative scores at least and at most.
LOWEST, HIGHEST = 80, 100
ANCHORS_AT_A_TIME = 20_000
SCORES_AT_A_TIME = 4_000_000
NO_SCORE = np.iinfo(np.int64).min


def mine(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    lowest: int = LOWEST,
    highest: int = HIGHEST,
) -> DataFrame:
    """The first ``negatives`` hard negatives for each anchor and each of its first ``positives`` positives.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``, an array of numbers. A score is
    the inner product of two vectors whose components became whole numbers (see
    ``vectors``); of vectors of different length only the components that both have count.
    Higher scores come first, then smaller ids. Positives are the first other rows with
    the anchor's label; negatives have another label and score from ``lowest`` to
    ``highest`` percent of the positive. Rows without an id, a label or a whole, finite
    vector take no part, and of rows that share an id only one does.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.
    """
    usable = vectors.filter("vec_id is not null and label is not null").filter(FINITE)
    row = F.struct(whole_numbers().alias("vector"), F.col("label").cast("string").alias("label"), is_anchor.alias("anchor"))
    rows = usable.select(F.col("vec_id").cast("long"), row.alias("row")).groupBy("vec_id").agg(F.min("row").alias("row"))
    rows = stored(rows.select("vec_id", "row.*"), "negatives")
    chunks = -(-rows.filter("anchor").count() // ANCHORS_AT_A_TIME)
    found = vectors.sparkSession.createDataFrame(
        [], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    )
    for chunk in range(chunks):
        own = rows.filter("anchor").filter(F.pmod(F.xxhash64("vec_id"), F.lit(chunks)) == chunk).toPandas()
        if len(own):
            found = found.union(stored(mine_for(Anchors(own), rows, positives, negatives, lowest, highest), "negatives"))
    return found


def mine_for(anchors: Anchors, rows: DataFrame, positives: int, negatives: int, lowest: int, highest: int) -> DataFrame:
    """Hard negatives of a chunk of anchors among all ``rows``."""
    any_score = np.full((len(anchors.ids), 1), np.iinfo(np.int64).max)
    liked = first_of_slots(rows, anchors, any_score, np.full(len(anchors.ids), NO_SCORE), True, positives)
    liked = stored(liked.select("anchor_id", F.col("nth").alias("at"), "vec_id", "score"), "negatives")
    upper = np.full((len(anchors.ids), positives), NO_SCORE)
    lower = np.full(len(anchors.ids), np.iinfo(np.int64).max)
    at = liked.toPandas()  # a few rows for each anchor of the chunk
    places, scores = anchors.places(at["anchor_id"]), at["score"].to_numpy(np.int64)
    upper[places, at["at"] - 1] = highest * scores // 100
    np.minimum.at(lower, places, -(-lowest * scores // 100))
    in_slots = first_of_slots(rows, anchors, upper, lower, False, negatives)
    # At most positives times negatives rows for each anchor.
    slots = in_slots.groupBy("anchor_id").agg(
        F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("order"), "vec_id", "score", "slot"))).alias("slots")
    )
    window = F.filter("slots", lambda n: (n["slot"] >= F.col("at")) & (n["score"] * 100 >= F.col("score") * lowest))
    chosen = liked.join(slots, "anchor_id").select(
        "anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"),
        F.posexplode(F.slice(window, 1, negatives)).alias("nth", "negative"),
    )
    return chosen.select(
        "anchor_id", "positive_id", (F.col("nth") + 1).alias("rank"), F.col("negative.vec_id").alias("negative_id"),
        "positive_score", F.col("negative.score").alias("negative_score"),
    )


class Anchors:
    """A chunk of anchors as a matrix."""

    def __init__(self, rows: pd.DataFrame):
        rows = rows.sort_values("vec_id")
        self.ids, self.labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy(str)
        vectors = pa.array(rows["vector"], pa.list_(pa.int32()))
        self.width = max(vectors.value_lengths().to_pylist())
        self.vectors = as_matrix(vectors, self.width)

    def places(self, ids: pd.Series) -> np.ndarray:
        return np.searchsorted(self.ids, ids)

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Exact inner products, by floating-point numbers where these are exact."""
        largest = self.width * int(np.abs(self.vectors).max(initial=0)) * int(np.abs(rows).max(initial=0))
        if largest < 2**53:
            return (self.vectors.astype(float) @ rows.T.astype(float)).astype(np.int64)
        return self.vectors @ rows.T


def first_of_slots(
    rows: DataFrame, anchors: Anchors, upper: np.ndarray, lower: np.ndarray, same_label: bool, count: int
) -> DataFrame:
    """``anchor_id, slot, score, vec_id, nth``: the first ``count`` rows of each anchor's slots.

    ``upper`` has the limits of an anchor's slots in descending order. Slot n, from 1, holds
    the scores that n of them reach. Scores below ``lower`` or above all limits have none.
    """
    schema = "anchor_id long, slot long, score long, vec_id long"
    found = rows.select("vec_id", "vector", "label").mapInArrow(slot_finder(anchors, upper, lower, same_label, count), schema)
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("nth", F.row_number().over(order)).filter(F.col("nth") <= count)


def slot_finder(anchors: Anchors, upper: np.ndarray, lower: np.ndarray, same_label: bool, count: int) -> Callable:
    """Function that keeps the first ``count`` rows of each anchor's slots over all rows of a task."""

    def first(found: np.ndarray) -> np.ndarray:
        """The first of each slot among rows of (anchor, slot, negated score, id)."""
        found = found[np.lexsort(found.T[::-1])]
        starts = np.append(True, (found[1:, :2] != found[:-1, :2]).any(1))
        begin = np.maximum.accumulate(np.where(starts, np.arange(len(found)), 0)) if len(found) else 0
        return found[np.arange(len(found)) - begin < count]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = np.zeros((0, 4), np.int64)
        step = max(1, SCORES_AT_A_TIME // len(anchors.ids))
        for batch in (part for whole in batches for part in slices(whole, step)):
            ids, labels = batch.column("vec_id").to_numpy(), batch.column("label").to_numpy(zero_copy_only=False).astype(str)
            scores = anchors.scores(as_matrix(batch.column("vector"), anchors.width))
            slot = sum((scores <= limit[:, None]).astype(np.int8) for limit in upper.T)
            fits = (slot > 0) & (scores >= lower[:, None]) & ((anchors.labels[:, None] == labels) == same_label)
            anchor, row = np.nonzero(fits & (anchors.ids[:, None] != ids))
            new = np.stack([anchor, slot[anchor, row], -scores[anchor, row], ids[row]], axis=1)
            kept = first(np.concatenate([kept, new]))
        columns = [anchors.ids[kept[:, 0]], kept[:, 1], -kept[:, 2], kept[:, 3]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor_id", "slot", "score", "vec_id"])

    return find


def slices(batch: pa.RecordBatch, rows: int) -> Iterator[pa.RecordBatch]:
    return (batch.slice(start, rows) for start in range(0, len(batch), rows))
