"""Keyed aggregates: counts, means, minimums, top-n and approximate summaries.

All of them are built-in Spark aggregates, which combine partially on the map
side before the shuffle, so a hot key costs one partial row per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rank-2 filler used when a key has fewer values than requested and padding is on.
LOWEST_DOUBLE = -1.7976931348623157e308


def nan_min(value: Column) -> Column:
    """Minimum that is NaN as soon as any value is NaN (nulls ignored).

    Spark orders NaN above every number, so plain ``min`` would skip it.
    """
    return F.when(F.max(F.isnan(value)), F.lit(float("nan"))).otherwise(F.min(value))


def count_by_key(df: DataFrame, key: str, out: str = "cnt") -> DataFrame:
    """Rows per non-null key."""
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(out))


def avg_by_key(df: DataFrame, key: str, value: str) -> DataFrame:
    """Mean of non-null values per non-null key, with ``n`` non-null values.

    The mean is null when ``n`` is 0 and NaN when any value is NaN.
    """
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.avg(value).alias(f"avg_{value}"), F.count(value).alias("n"))
    )


def top_n_by_key(
    df: DataFrame,
    key: str,
    value: str,
    n: int = 2,
    pad: bool = False,
    rank_col: str = "rank",
) -> DataFrame:
    """The ``n`` highest values per key as ``(key, rank, value)``.

    Repeated values take several ranks. Null and NaN values are skipped.
    ``row_number() <= n`` is planned as a window group limit that also runs
    before the shuffle, so each map task sends at most ``n`` rows per key.
    With ``pad``, keys with fewer than ``n`` values get the missing ranks with
    the lowest double as value.
    """
    v = F.col(value)
    clean = df.where(F.col(key).isNotNull() & v.isNotNull() & ~F.isnan(v)).select(key, value)
    w = Window.partitionBy(key).orderBy(v.desc())
    top = clean.select(key, F.row_number().over(w).alias(rank_col), value).where(F.col(rank_col) <= n)
    top = top.withColumn(rank_col, F.col(rank_col).cast("int"))
    if not pad:
        return top
    have = top.groupBy(key).agg(F.max(rank_col).alias("_have")).where(F.col("_have") < n)
    missing = have.select(
        key,
        F.explode(F.sequence(F.col("_have") + 1, F.lit(n))).alias(rank_col),
    )
    missing = missing.select(key, F.col(rank_col).cast("int").alias(rank_col), F.lit(LOWEST_DOUBLE).alias(value))
    return top.unionByName(missing)


def tumbling_end(ts_sec: Column, size_sec: int) -> Column:
    """End of the epoch-aligned window ``[size*k, size*k + size)`` holding ``ts_sec``; null beyond 64 bits."""
    return F.try_add(ts_sec, F.lit(size_sec) - F.pmod(ts_sec, F.lit(size_sec)))


def epoch_time(sec: Column | str) -> Column:
    """Epoch seconds as a timestamp; null when a far-off clock does not fit one."""
    return F.timestamp_micros(F.try_multiply(F.col(sec) if isinstance(sec, str) else sec, F.lit(1_000_000)))


def window_summary(
    df: DataFrame,
    keys: Sequence[str],
    window_end: Column,
    value: str,
    last_of: str,
    last_by: Column,
) -> DataFrame:
    """Per key and window: rows, mean, NaN-aware minimum and the last ``last_of``.

    ``last_by`` is the order (for example file position) that decides which
    row is last. Means follow SQL null rules and are NaN when any value is NaN.
    """
    return df.groupBy(*keys, window_end.alias("_wend")).agg(
        F.count(F.lit(1)).alias("cnt"),
        F.avg(value).alias(f"avg_{value}"),
        F.min(value).alias(f"min_{value}"),
        F.max_by(F.col(last_of), last_by).alias(f"last_{last_of}"),
    )


def approx_distinct(df: DataFrame, keys: Sequence[str], value: str, out: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct count per group (relative standard deviation ``rsd``)."""
    return df.groupBy(*keys).agg(F.approx_count_distinct(value, rsd).alias(out))


def approx_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    quantiles: Sequence[float],
    names: Sequence[str],
    accuracy: int = 10_000,
) -> DataFrame:
    """Exact row count and approximate quantiles per group.

    ``percentile_approx`` keeps a mergeable sketch per group, with rank error
    at most ``n / accuracy``.
    """
    q = F.percentile_approx(value, list(quantiles), accuracy)
    agg = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select(*keys, "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(names)])
