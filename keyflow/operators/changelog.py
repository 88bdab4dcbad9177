"""Retract change logs of running per-key results.

A retract stream reports an updating result as changes: when a key's result
moves from ``old`` to ``new`` it emits ``(is_add=false, old)`` and then
``(is_add=true, new)``; a key's first result has no retraction. Folding
additions minus retractions gives the current result.

The batch forms compute the running result per key in arrival order with the
chunked scans of :mod:`keyflow.operators.scan` and expand each input row into
its change rows. A stream goes on from each key's last row, with the running values in place
of the row's own (:mod:`keyflow.streaming.keyed`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.operators.scan import Running, running_aggregates
from keyflow.session import materialize


def _explode_changes(df: DataFrame, keep: Sequence[str], changes: list[Column]) -> DataFrame:
    """One row per non-null change struct in ``changes`` (kept in that order)."""
    arr = F.filter(F.array(*changes), lambda c: c.isNotNull())
    return df.select(*keep, F.posexplode(arr).alias("_change_pos", "_c")).select(*keep, "_change_pos", "_c.*")


def running_counts(df: DataFrame, key: str, order: Sequence[str], chunk_col: str, rows: Column | None = None) -> DataFrame:
    """Add ``running_rows``, the key's rows so far; ``rows`` is how many each row stands for."""
    return running_aggregates(df, [key], [F.col(o) for o in order], chunk_col, [Running("running_rows", "sum", _one(rows))])


def count_change_rows(running: DataFrame, key: str, row_id: str) -> DataFrame:
    """``(key, row_id, is_add, cnt)`` for rows with ``running_rows``."""
    n = F.col("running_rows")
    retract = F.when(n > 1, F.struct(F.lit(False).alias("is_add"), (n - 1).alias("cnt")))
    add = F.struct(F.lit(True).alias("is_add"), n.alias("cnt"))
    return _explode_changes(running, [key, row_id], [retract, add]).drop("_change_pos")


def count_changes(df: DataFrame, key: str, order: Sequence[str], chunk_col: str, row_id: str) -> DataFrame:
    """``(key, row_id, is_add, cnt)``: running row count per key as a retract log."""
    return count_change_rows(running_counts(df, key, order, chunk_col), key, row_id)


def _one(rows: Column | None) -> Column:
    return F.lit(1).cast("long") if rows is None else rows


def running_sums(
    df: DataFrame, key: str, order: Sequence[str], chunk_col: str, value: str = "temp", rows: Column | None = None
) -> DataFrame:
    """Add ``running_sum`` and ``running_rows``, and both without the row itself (``sum_before``, ``rows_before``)."""
    specs = [
        Running("running_sum", "sum", value),
        Running("running_rows", "sum", _one(rows)),
        Running("sum_before", "sum", value, include_current=False),
        Running("rows_before", "sum", _one(rows), include_current=False),
    ]
    return running_aggregates(df, [key], [F.col(o) for o in order], chunk_col, specs)


def avg_change_rows(running: DataFrame, key: str, row_id: str, value: str = "temp") -> DataFrame:
    """``(key, row_id, is_add, avg_{value})`` for rows with running sums."""
    cur = F.col("running_sum") / F.col("running_rows")
    prev = F.col("sum_before") / F.col("rows_before")
    first = F.coalesce(F.col("rows_before"), F.lit(0)) == 0
    changed = first | ~(cur.eqNullSafe(prev))
    out = f"avg_{value}"
    retract = F.when(~first & changed, F.struct(F.lit(False).alias("is_add"), prev.alias(out)))
    add = F.when(changed, F.struct(F.lit(True).alias("is_add"), cur.alias(out)))
    return _explode_changes(running, [key, row_id], [retract, add]).drop("_change_pos")


def avg_changes(
    df: DataFrame, key: str, order: Sequence[str], chunk_col: str, row_id: str, value: str = "temp"
) -> DataFrame:
    """``(key, row_id, is_add, avg_{value})``: running mean per key as a retract log.

    After a key's n-th row the mean is the sum of its first n values over n
    (NaN once any is NaN). An unchanged mean emits nothing; NaN equals NaN.
    """
    return avg_change_rows(running_sums(df, key, order, chunk_col, value), key, row_id, value)


def running_top2(
    df: DataFrame, key: str, order: Sequence[str], chunk_col: str, value: str = "temp", second: Column | None = None
) -> DataFrame:
    """Add the key's two highest values so far (``top1``, ``top2``) and before the row (``top1_before``, ``top2_before``).

    Rank 2 uses the identity "second largest so far = running max of min(x, max of the
    values before x)", so both ranks are running maxima and split over chunks like any
    other. A row may stand for several: then ``second`` is the second highest of them.
    """
    o = [F.col(c) for c in order]
    tops = [Running("top1", "max", value), Running("top1_before", "max", value, include_current=False)]
    d = running_aggregates(df, [key], o, chunk_col, tops)
    # least() skips nulls, so guard the first row: it has no earlier maximum.
    runner_up = F.when(F.col("top1_before").isNotNull(), F.least(F.col(value), F.col("top1_before")))
    d = materialize(d.withColumn("_y", runner_up if second is None else F.greatest(runner_up, second)))
    tops = [Running("top2", "max", "_y"), Running("top2_before", "max", "_y", include_current=False)]
    return running_aggregates(d, [key], o, chunk_col, tops).drop("_y")


def top2_change_rows(running: DataFrame, key: str, row_id: str, value: str = "temp") -> DataFrame:
    """``(key, row_id, is_add, rank, value)`` for rows with their running top two."""

    def change(is_add: bool, rank: int, top: str) -> Column:
        return F.when(
            F.col(top).isNotNull(),
            F.struct(F.lit(is_add).alias("is_add"), F.lit(rank).alias("rank"), F.col(top).alias(value)),
        )

    changes = [change(False, 1, "top1_before"), change(False, 2, "top2_before"), change(True, 1, "top1"), change(True, 2, "top2")]
    return _explode_changes(running, [key, row_id], changes).drop("_change_pos")


def top2_changes(
    df: DataFrame, key: str, order: Sequence[str], chunk_col: str, row_id: str, value: str = "temp"
) -> DataFrame:
    """``(key, row_id, is_add, rank, value)``: running top two per key as a retract log.

    On every row all previously added rows of the key are retracted, then the
    current list is added, changed or not.
    """
    return top2_change_rows(running_top2(df, key, order, chunk_col, value), key, row_id, value)
