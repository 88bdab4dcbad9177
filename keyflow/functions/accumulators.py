"""A user's own aggregate functions, combined before the shuffle and usable on streams.

An :class:`Accumulator` folds the values of a key into a short list of numbers. Every task
does so for its own rows first, so that a key with many rows sends one list per task, and the
lists are merged by key. On a stream the merged list is the key's state.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Keys that a task folds at a time; beyond that it sends what it has.
KEYS_AT_A_TIME = 100_000


@dataclass(frozen=True)
class Accumulator:
    """An aggregate of one column: one result row for each key, or several.

    ``fold`` makes a list of numbers of some values (a float array without nulls and NaN),
    ``merge`` makes one of two, and ``rows`` turns the last one into result rows of
    ``schema``. The order in which values and lists come must not matter.
    """

    fold: Callable[[np.ndarray], list[float]]
    merge: Callable[[list[float], list[float]], list[float]]
    rows: Callable[[list[float]], list[tuple]]
    schema: str


def mean() -> Accumulator:
    """The mean as ``avg``."""
    return Accumulator(
        lambda values: [values.sum(), len(values)],
        lambda a, b: [a[0] + b[0], a[1] + b[1]],
        lambda state: [(state[0] / state[1],)],
        "avg double",
    )


def top(n: int = 2) -> Accumulator:
    """The ``n`` highest values with their ``rank``; repeated values take several ranks."""

    def highest(values) -> list[float]:
        return np.sort(values)[::-1][:n].tolist()

    return Accumulator(
        highest, lambda a, b: highest([*a, *b]), lambda state: [(i + 1, x) for i, x in enumerate(state)], "rank int, value double"
    )


def accumulate(df: DataFrame, key: str, value: str, own: Accumulator) -> DataFrame:
    """``key`` and the result rows of ``own`` for each key of a table or a stream.

    Rows with a null key, or a null or NaN value, are skipped. A stream must be written in
    update mode: each micro-batch then gives all result rows of the keys that it touches.
    """

    def fold(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lists: dict[str, list[float]] = {}
        for frame in frames:
            for k, values in frame.groupby("key", sort=False)["value"]:
                new = own.fold(values.to_numpy(dtype="float64"))
                lists[k] = own.merge(lists[k], new) if k in lists else new
            if len(lists) > KEYS_AT_A_TIME:
                yield pd.DataFrame({"key": list(lists), "numbers": list(lists.values())})
                lists = {}
        if lists:
            yield pd.DataFrame({"key": list(lists), "numbers": list(lists.values())})

    names = [column.split()[0] for column in own.schema.split(", ")]

    def merged(frames: Iterator[pd.DataFrame], numbers: list[float] | None = None) -> list[float]:
        for frame in frames:
            for more in frame["numbers"]:
                numbers = list(more) if numbers is None else own.merge(numbers, list(more))
        return numbers

    def results(k: str, numbers: list[float]) -> pd.DataFrame:
        found = pd.DataFrame(own.rows(numbers), columns=names)
        found.insert(0, key, k)
        return found

    def finish(k: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        return results(k[0], merged([frame]))

    def go_on(k: tuple, frames: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        numbers = merged(frames, list(state.get[0]) if state.exists else None)
        state.update(([float(x) for x in numbers],))
        yield results(k[0], numbers)

    usable = df.where(F.col(key).isNotNull() & F.col(value).isNotNull() & ~F.isnan(value))
    lists = usable.select(F.col(key).alias("key"), F.col(value).cast("double").alias("value"))
    lists = lists.mapInPandas(fold, "key string, numbers array<double>").groupBy("key")
    schema = f"{key} string, {own.schema}"
    if df.isStreaming:
        return lists.applyInPandasWithState(go_on, schema, "numbers array<double>", "update", "NoTimeout")
    return lists.applyInPandas(finish, schema)
