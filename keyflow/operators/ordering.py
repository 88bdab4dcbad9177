"""Arrival and file order as sortable columns, plus chunking of that order.

A DataFrame has no row order. Jobs that depend on "previous", "last" or
"earlier" name the order explicitly: arrival order is ``(arrived_at, msg_id)``
for a delivered feed, ``line_no`` for a file, ``(line_id, pos)`` for tokens.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.operators.scan import DEFAULT_TARGET_ROWS, fixed_buckets, order_buckets

ARRIVAL_ORDER = ("arrived_at", "msg_id")


def arrival_micros(col: str = "arrived_at") -> Column:
    """Arrival time as epoch microseconds, a numeric order key."""
    return F.unix_micros(F.col(col))


def with_chunk(
    df: DataFrame,
    order_value: Column,
    chunk_col: str = "_chunk",
    target_rows: int = DEFAULT_TARGET_ROWS,
    width: int | None = None,
    sizing: DataFrame | None = None,
    key: str | None = None,
) -> DataFrame:
    """Add ``chunk_col``, an order-monotone bucket of ``order_value``.

    With ``width`` the buckets are fixed ranges of the order value; otherwise
    the width is sized from the data (or from ``sizing``, a cheaper frame
    with the same column) to about ``target_rows`` rows per bucket. With
    ``key`` only keys of more than ``target_rows`` rows are cut; any other key
    stays whole in bucket 0, so there are about as many groups as keys.
    """
    if width is not None:
        bucket = fixed_buckets(order_value, width)
    else:
        bucket = order_buckets(df, order_value, target_rows, sizing)
    if bucket is None:
        return df.withColumn(chunk_col, F.lit(0).cast("bigint"))
    if key is None:
        return df.withColumn(chunk_col, bucket)
    # There are at most as many large keys as buckets.
    large = df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > target_rows)
    cut = df.join(F.broadcast(large), key, "left")
    return cut.withColumn(chunk_col, F.when(F.col("_rows").isNull(), F.lit(0)).otherwise(bucket).cast("bigint")).drop("_rows")
