"""Embedding vectors as whole numbers, so that scores and distances are exact everywhere."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# A component x becomes floor(STEPS * x), held within LIMIT. Sums of 64 squared
# differences of such numbers fit in 64 bits.
STEPS = 256
LIMIT = 2**27

FINITE = "embedding is not null and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"


def whole_numbers(embedding: str = "embedding") -> Column:
    """The components as whole numbers, in an ``array<int>``."""

    def whole(x: Column) -> Column:
        steps = F.floor(F.greatest(F.least(x.cast("double") * STEPS, F.lit(float(LIMIT))), F.lit(-float(LIMIT))))
        return steps.cast("int")

    return F.transform(embedding, whole)


def as_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """The vectors of an Arrow batch as rows; shorter ones end in zeros, longer ones are cut."""
    values, lengths = vectors.flatten().to_numpy().astype(np.int64), vectors.value_lengths().to_numpy()
    if (lengths == width).all():
        return values.reshape(len(vectors), width)
    rows = np.zeros((len(vectors), width), np.int64)
    at = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    inside = at < width
    rows[np.repeat(np.arange(len(vectors)), lengths)[inside], at[inside]] = values[inside]
    return rows
