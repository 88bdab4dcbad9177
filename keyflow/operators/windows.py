"""Row-based trailing windows per key ("the row and the n rows before it")."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.operators.scan import previous_values


def trailing_count_avg(
    df: DataFrame,
    key: str,
    order: Sequence[Column | str],
    chunk_col: str,
    value: str = "temp",
    preceding: int = 2,
) -> DataFrame:
    """Add ``cnt`` (rows in the frame) and ``avg_{value}`` over each row and the
    ``preceding`` rows before it of the same key, in ``order``.

    The mean covers the non-null values of the frame; it is null when there
    are none and NaN when any is NaN. Values are added oldest first, the same
    order a running frame would use. Implemented with
    :func:`keyflow.operators.scan.previous_values`, so a hot key is split
    across chunks instead of landing in one task.
    """
    d = previous_values(df, [key], order, chunk_col, [value], depth=preceding, prefix="_tw")
    frame: list[tuple[Column, Column]] = []
    for j in range(preceding, 0, -1):
        prev = F.col(f"_tw{j}")
        frame.append((prev.isNotNull(), prev[value]))
    frame.append((F.lit(True), F.col(value)))
    cnt = sum((present.cast("bigint") for present, _ in frame), F.lit(0).cast("bigint"))
    n_values = sum((v.isNotNull().cast("bigint") for _, v in frame), F.lit(0).cast("bigint"))
    total: Column | None = None
    for _, v in frame:
        total = v if total is None else F.when(total.isNull(), v).when(v.isNull(), total).otherwise(total + v)
    avg = F.when(n_values == 0, F.lit(None).cast("double")).otherwise(total / n_values)
    return d.withColumn("cnt", cnt).withColumn(f"avg_{value}", avg).drop(*[f"_tw{j}" for j in range(1, preceding + 1)])
