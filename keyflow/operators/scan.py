"""Ordered per-key scans that stay balanced when one key is hot.

Running aggregates and lags "in order within a key" are usually written as a
window partitioned by the key. That puts every row of a key in one task: a
sensor or word that holds a third of all rows then holds a third of the job.

These helpers cut each key's sequence into chunks of consecutive positions in
the order (``chunk`` is a coarse, order-monotone bucket such as
``line_no div width`` or a time bucket). The work happens in three steps:

1. a window partitioned by ``(key, chunk)`` computes the local running value
   and, on every row, the chunk's total;
2. the chunk totals, one row per ``(key, chunk)``, are scanned per key to get
   the carry from all earlier chunks (a small table: chunks per key are bounded
   by the order range divided by the chunk width);
3. the carry is joined back on ``(key, chunk)`` and combined with the local
   value.

Step 3 reuses the hash partitioning of step 1, so the rows themselves are
shuffled once. With no key at all (``keys=[]``) the same code computes a
global running value, for example the largest event time seen so far in
arrival order, without moving all rows to one partition.

:func:`order_buckets` picks a chunk width from the data so that a chunk holds
about ``target_rows`` rows on average; that bounds both the rows per window
partition and the number of chunks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_TARGET_ROWS = 2_000_000

_LOCAL_AGG = {
    "max": F.max,
    "min": F.min,
    "sum": F.sum,
    "count": F.count,
}
# How chunk totals of each kind are folded into a carry.
_CARRY_AGG = {
    "max": F.max,
    "min": F.min,
    "sum": F.sum,
    "count": F.sum,
}


@dataclass(frozen=True)
class Running:
    """One running aggregate: ``kind`` of ``column`` over rows so far.

    ``include_current`` chooses between "up to and including this row" and
    "strictly before this row".
    """

    name: str
    kind: str
    column: Column | str
    include_current: bool = True

    def col(self) -> Column:
        return F.col(self.column) if isinstance(self.column, str) else self.column


def order_buckets(
    df: DataFrame, value: Column, target_rows: int = DEFAULT_TARGET_ROWS, sizing: DataFrame | None = None
) -> Column | None:
    """An order-monotone bucket of ``value`` with about ``target_rows`` rows each; None if one is enough.

    Runs one small aggregate over ``value`` to size the buckets: the count and
    the 1% and 99% percentiles, so a few wild values (a clock decades off)
    cannot stretch the width; they simply land in buckets of their own. Equal
    values always share a bucket, so ties in the order never straddle chunks.
    ``sizing`` is an optional cheaper frame holding the same order column (for
    example the raw input read with only that column) to take the statistics
    from; the buckets stay correct with any sizing, only their size varies.
    """
    v = value.cast("double")
    stats = (sizing if sizing is not None else df).agg(
        F.percentile_approx(v, [0.01, 0.99], 10_000).alias("q"),
        F.count(v).alias("n"),
    ).first()
    q, n = stats["q"], stats["n"]
    if not q or n <= target_rows or q[0] is None:
        return None
    lo, hi = float(q[0]), float(q[1])
    span = max(hi - lo, 0.0) + 1.0
    # 98% of the rows lie in [lo, hi].
    width = max(1.0, math.ceil(span * target_rows / (0.98 * n)))
    return F.floor(_clamp((v - F.lit(lo)) / F.lit(width))).cast("bigint")


def _clamp(x: Column, bound: float = 9.0e18) -> Column:
    """Keep a double bucket number inside the bigint range."""
    return F.least(F.greatest(x, F.lit(-bound)), F.lit(bound))


def fixed_buckets(value: Column, width: int) -> Column:
    """Bucket ``value`` into fixed ranges of ``width`` (for example line numbers)."""
    return F.floor(_clamp(value.cast("double") / F.lit(float(width)))).cast("bigint")


def _combine(kind: str, carry: Column, local: Column) -> Column:
    if kind == "max":
        return F.greatest(carry, local)
    if kind == "min":
        return F.least(carry, local)
    if kind == "count":
        return F.coalesce(carry, F.lit(0)) + local
    if kind == "sum":
        return F.when(carry.isNull(), local).when(local.isNull(), carry).otherwise(carry + local)
    raise ValueError(f"unknown running aggregate kind {kind!r}")


def running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    chunk_col: str,
    specs: Sequence[Running],
    descending: bool = False,
) -> DataFrame:
    """Add one column per spec holding its running value in ``order`` per key.

    ``chunk_col`` must already be a column of ``df`` and must not decrease
    along ``order`` within a key. Key columns must not be null (drop such rows
    first): the carry is joined back on plain key equality. With ``descending`` the scan runs backwards
    (from the last row of the order), which gives "over the rows after this
    one" values while keeping the same partitioning.
    """
    part = [*keys, chunk_col]
    if descending:
        order = [(F.col(o) if isinstance(o, str) else o).desc() for o in order]
    w = Window.partitionBy(*part).orderBy(*order)
    w_incl = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    w_excl = w.rowsBetween(Window.unboundedPreceding, -1)

    local = df.select(
        "*",
        *[
            _LOCAL_AGG[s.kind](s.col()).over(w_incl if s.include_current else w_excl).alias(f"_loc_{s.name}")
            for s in specs
        ],
    )

    # Chunk totals straight from the input: the aggregate is partial on the
    # map side, so only one small row per (key, chunk, map task) is shuffled.
    summary = df.groupBy(*part).agg(*[_LOCAL_AGG[s.kind](s.col()).alias(f"_tot_{s.name}") for s in specs])
    chunk_order = F.col(chunk_col).desc() if descending else F.col(chunk_col)
    wc = Window.partitionBy(*keys).orderBy(chunk_order).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        *part, *[_CARRY_AGG[s.kind](f"_tot_{s.name}").over(wc).alias(f"_car_{s.name}") for s in specs]
    )

    out = local.join(carry, on=part, how="left")
    for s in specs:
        out = out.withColumn(s.name, _combine(s.kind, F.col(f"_car_{s.name}"), F.col(f"_loc_{s.name}")))
    drop = [f"_{p}_{s.name}" for s in specs for p in ("loc", "car")]
    return out.drop(*drop)


def previous_values(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    chunk_col: str,
    values: Sequence[str],
    depth: int = 1,
    prefix: str = "prev",
) -> DataFrame:
    """Add the values of the ``depth`` rows before each row of its key.

    For ``j`` in ``1..depth`` a struct column ``{prefix}{j}`` holds ``values``
    of the j-th previous row, or is null when the key has fewer earlier rows.
    A null struct therefore means "no such row", while a struct with null
    fields is a row whose values are null. Key columns must not be null.
    """
    part = [*keys, chunk_col]
    w = Window.partitionBy(*part).orderBy(*order)
    row = F.struct(*[F.col(v) for v in values])
    local = df.select(
        "*",
        F.row_number().over(w).alias("_pv_rn"),
        *[F.lag(row, j).over(w).alias(f"_pv_lag{j}") for j in range(1, depth + 1)],
    )

    # The last `depth` rows of every chunk, oldest first. The rank filter is
    # applied before the shuffle as well (a window group limit), so at most
    # `depth` rows per chunk and map task are moved.
    desc = [(F.col(o) if isinstance(o, str) else o).desc() for o in order]
    tail_rank = F.row_number().over(Window.partitionBy(*part).orderBy(*desc))
    tails = (
        df.select(*part, row.alias("_pv_row"), tail_rank.alias("_pv_back"))
        .where(F.col("_pv_back") <= depth)
        .groupBy(*part)
        .agg(F.sort_array(F.collect_list(F.struct((-F.col("_pv_back")).alias("k"), F.col("_pv_row")))).alias("_pv_tail"))
        .select(*part, F.transform("_pv_tail", lambda t: t["_pv_row"]).alias("_pv_tail"))
    )
    wc = Window.partitionBy(*keys).orderBy(chunk_col)
    # A chunk holds at least one row, so the last `depth` earlier rows lie in
    # the `depth` chunks before it.
    earlier = [F.lag("_pv_tail", j).over(wc) for j in range(depth, 0, -1)]
    no_rows = F.array().cast(tails.schema["_pv_tail"].dataType)
    carry = tails.select(*part, F.concat(*[F.coalesce(e, no_rows) for e in earlier]).alias("_pv_carry"))

    out = local.join(carry, on=part, how="left")
    rn = F.col("_pv_rn")
    for j in range(1, depth + 1):
        from_carry = F.try_element_at(F.col("_pv_carry"), (rn - j - 1).cast("int"))
        out = out.withColumn(f"{prefix}{j}", F.when(rn > j, F.col(f"_pv_lag{j}")).otherwise(from_carry))
    return out.drop("_pv_rn", "_pv_carry", *[f"_pv_lag{j}" for j in range(1, depth + 1)])
