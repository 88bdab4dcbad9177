"""Stateful alerts per key: sudden jumps and sustained rises.

Both are sequential rules over each key's readings in a given order. The batch
forms below use the chunked scans of :mod:`keyflow.operators.scan`, so they
stay balanced when one sensor sends a large share of the readings.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflow.operators.scan import DEFAULT_TARGET_ROWS, previous_values
from keyflow.session import materialize


def usable(df: DataFrame, key: str, value: str, *also_not_null: str) -> DataFrame:
    """Rows with a key and a non-null, non-NaN value (and the given columns set)."""
    cond = F.col(key).isNotNull() & F.col(value).isNotNull() & ~F.isnan(F.col(value))
    for c in also_not_null:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def jump_alerts(
    df: DataFrame,
    key: str,
    order: Sequence[Column | str],
    chunk_col: str,
    value: str = "temp",
    threshold: float = 10.0,
    initial: float | None = None,
    prev_col: str = "prev_temp",
) -> DataFrame:
    """Rows whose value differs from the key's previous value by more than ``threshold``.

    Every row becomes the previous value of the next one. With ``initial``
    None a key's first row never alerts; otherwise it is compared with
    ``initial``. A difference of exactly ``threshold`` is silent. The caller
    skips unusable rows first (see :func:`usable`).
    """
    return jumps(with_previous(df, key, order, chunk_col, value, initial, prev_col), value, threshold, prev_col)


def with_previous(
    df: DataFrame,
    key: str,
    order: Sequence[Column | str],
    chunk_col: str,
    value: str = "temp",
    initial: float | None = None,
    prev_col: str = "prev_temp",
) -> DataFrame:
    """Add the key's previous value; ``initial`` on its first row."""
    d = previous_values(df, [key], order, chunk_col, [value], depth=1, prefix="_jp")
    prev = F.col("_jp1")[value]
    if initial is not None:
        prev = F.when(F.col("_jp1").isNull(), F.lit(float(initial))).otherwise(prev)
    return d.withColumn(prev_col, prev).drop("_jp1")


def jumps(d: DataFrame, value: str = "temp", threshold: float = 10.0, prev_col: str = "prev_temp") -> DataFrame:
    """Rows whose value differs from the previous one by more than ``threshold``."""
    # Two equal infinities differ by NaN, which ranks above every number.
    change = F.abs(F.col(value) - F.col(prev_col))
    return d.where(F.col(prev_col).isNotNull() & ~F.isnan(change) & (change > F.lit(float(threshold))))


# Least number of pandas calls per shuffle partition that small keys are dealt to.
KEYS_CALLS_PER_TASK = 4


def calls_for(rows: int, partitions: int, rows_per_call: int = DEFAULT_TARGET_ROWS) -> int:
    """How many pandas calls share ``rows``, so that each gets about one chunk at most."""
    return max(partitions * KEYS_CALLS_PER_TASK, -(-rows // rows_per_call))


ALERT_SCHEMA_FIELDS = "armed_at long, fired_at long"


class _RiseSteps:
    """The timer rule of one chunk of a key's readings, as a jump table.

    ``clock`` is non-decreasing (the chunk's rows in order). With no pending
    deadline, a walk from row ``i`` goes to the first rise at or after ``i``;
    a rise ``r`` arms ``clock[r] + duration`` and the walk continues after
    that deadline fires at the first row whose clock reaches it, or after a
    fall that clears it first, or stops with the deadline still pending.
    ``settle[i]`` is where a walk from ``i`` stops: ``n`` (nothing pending)
    or the rise whose deadline is still pending at the chunk's end. It is
    found by pointer doubling, so no Python loop runs over the rows.
    """

    def __init__(self, clock: np.ndarray, rise: np.ndarray, fall: np.ndarray, duration: int):
        n = len(clock)
        self.n, self.clock, self.duration = n, clock, duration
        idx = np.arange(n)
        # First rise / fall at or after each position (position n: none).
        self.rise_from = np.append(np.minimum.accumulate(np.where(rise, idx, n)[::-1])[::-1], n)
        fall_from = np.append(np.minimum.accumulate(np.where(fall, idx, n)[::-1])[::-1], n)
        self.first_fall = int(fall_from[0])
        self.fall_after = fall_from[1:]
        self.reach = np.searchsorted(clock, clock + duration, side="left")
        self.fires = rise & (self.reach < n) & (self.reach <= self.fall_after)
        cleared = rise & ~self.fires & (self.fall_after < n)
        hop = self.rise_from[:n].copy()
        hop[self.fires] = self.rise_from[self.reach[self.fires]]
        hop[cleared] = self.rise_from[self.fall_after[cleared]]
        held = rise & ~self.fires & ~cleared
        hop[held] = idx[held]
        settle = np.append(hop, n)
        for _ in range(max(1, (n + 1).bit_length())):
            settle = settle[settle]
        self.settle = settle

    def pending_after(self, start: int):
        """Arming clock of the deadline pending at the end when walking from ``start``, or None."""
        s = int(self.settle[start])
        return None if s == self.n else int(self.clock[s])

    def entry_start(self, deadline: int):
        """How a deadline pending at the chunk's start plays out.

        Returns ``(fired, start)``: whether it fires in this chunk and the row
        from which the walk continues with nothing pending, or ``start`` None
        when the deadline is still pending after the last row.
        """
        j = int(np.searchsorted(self.clock, deadline, side="left"))
        if j < self.n and j <= self.first_fall:
            return True, j
        if self.first_fall < self.n:
            return False, self.first_fall
        return False, None

    def alerts_from(self, start: int, flush: bool) -> list[tuple[int, int]]:
        """Deadlines that fire on a walk from ``start``; with ``flush`` also the one left pending."""
        out: list[tuple[int, int]] = []
        r = int(self.rise_from[start])
        while r < self.n:
            c = int(self.clock[r])
            if self.fires[r]:
                out.append((c, c + self.duration))
                r = int(self.rise_from[self.reach[r]])
            elif self.fall_after[r] < self.n:
                r = int(self.rise_from[self.fall_after[r]])
            else:
                if flush:
                    out.append((c, c + self.duration))
                break
        return out


def _chunk_arrays(pdf: pd.DataFrame, order: Sequence[str], clock: str):
    pdf = pdf.sort_values(list(order), kind="mergesort")
    return (
        pdf,
        pdf[clock].to_numpy(dtype="int64"),
        pdf["_rise"].to_numpy(dtype=bool),
        pdf["_fall"].to_numpy(dtype=bool),
    )


def sustained_rise_alerts(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    chunk_col: str,
    clock: str,
    duration: int,
    value: str = "temp",
    initial: float | None = 0.0,
    flush: bool = True,
) -> DataFrame:
    """Alerts for values that rise and then do not fall for ``duration``.

    Per key, in ``order`` (whose first column is ``clock``, an integer clock):
    a rise over the previous value (``initial`` before the first row) arms a
    deadline ``clock + duration`` unless one is pending; a fall cancels it; an
    equal value does neither. Before each row a pending deadline at or before
    its clock fires. With ``flush`` a deadline still pending at the end fires.

    The rule is sequential, but the only state is "nothing pending" or "a
    deadline armed at clock A". Each ``(key, chunk)`` group (bounded rows)
    is summarised as a small table of how its end state depends on the state
    it starts in: a deadline pending at the chunk's start can only matter up
    to the first fall, and only through the first row at or after it, whose
    clock lies within ``duration`` of the chunk's first clock (or is the first
    clock past that). A scan over those summaries per key (one row per chunk)
    gives every chunk its starting state, and a second pass per chunk emits
    the alerts. No group ever holds more than one chunk of rows, so a sensor
    that keeps rising for its whole history stays spread over many tasks.
    Returns ``(key, armed_at, fired_at)`` in clock units.
    """
    o = [F.col(c) for c in order]
    d = previous_values(df, [key], o, chunk_col, [value], depth=1, prefix="_sr")
    last = F.col("_sr1")[value]
    if initial is not None:
        last = F.when(F.col("_sr1").isNull(), F.lit(float(initial))).otherwise(last)
    d = d.withColumn("_last", last).drop("_sr1")
    d = d.withColumn("_rise", F.coalesce(F.col(value) > F.col("_last"), F.lit(False)))
    d = d.withColumn("_fall", F.coalesce(F.col(value) < F.col("_last"), F.lit(False)))
    rows = materialize(d.select(key, *order, chunk_col, "_rise", "_fall"))

    def summarise(pdf: pd.DataFrame) -> pd.DataFrame:
        _, c, up, down = _chunk_arrays(pdf, order, clock)
        steps = _RiseSteps(c, up, down, duration)
        n = len(c)
        firsts = np.flatnonzero(np.r_[True, c[1:] != c[:-1]])
        firsts = firsts[firsts <= steps.first_fall]
        near = int(np.searchsorted(c[firsts], c[0] + duration, side="right"))
        firsts = firsts[: near + 1]
        has_fall = steps.first_fall < n
        return pd.DataFrame(
            {
                key: [pdf[key].iloc[0]],
                chunk_col: [int(pdf[chunk_col].iloc[0])],
                "_from_none": pd.array([steps.pending_after(0)], dtype="Int64"),
                "_has_fall": [has_fall],
                "_after_fall": pd.array([steps.pending_after(steps.first_fall) if has_fall else None], dtype="Int64"),
                "_cand_clock": [c[firsts].tolist()],
                "_cand_after": [[steps.pending_after(int(i)) for i in firsts]],
            }
        )

    summary_schema = (
        f"{key} string, {chunk_col} long, _from_none long, _has_fall boolean, _after_fall long, "
        "_cand_clock array<long>, _cand_after array<long>"
    )
    # Which chunks each key has: one small row per (key, chunk), partially
    # aggregated before the shuffle. A key's last chunk is never summarised
    # (no chunk follows it), so a key held in one chunk skips straight to the
    # emitting pass.
    w = Window.partitionBy(key)
    chunks = rows.select(key, chunk_col).distinct().select(
        key,
        chunk_col,
        (F.col(chunk_col) == F.max(chunk_col).over(w)).alias("_last_chunk"),
        (F.count(F.lit(1)).over(w) == 1).alias("_only_chunk"),
        F.lead(chunk_col).over(w.orderBy(chunk_col)).alias("_next_chunk"),
    )
    followed = chunks.where(~F.col("_last_chunk")).select(key, chunk_col, "_next_chunk")
    summaries = (
        rows.join(followed.drop("_next_chunk"), on=[key, chunk_col], how="left_semi")
        .groupBy(key, chunk_col)
        .applyInPandas(summarise, summary_schema)
        .join(followed, on=[key, chunk_col])
    )

    def starts(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(chunk_col, kind="mergesort")
        armed = None
        entry = []
        for from_none, has_fall, after_fall, cand, cand_after in zip(
            pdf["_from_none"], pdf["_has_fall"], pdf["_after_fall"], pdf["_cand_clock"], pdf["_cand_after"]
        ):
            entry.append(armed)
            if armed is None:
                nxt = from_none
            else:
                k = int(np.searchsorted(np.asarray(cand, dtype="int64"), armed + duration, side="left"))
                if k < len(cand):
                    nxt = cand_after[k]
                elif has_fall:
                    nxt = after_fall
                else:
                    nxt = armed
            armed = None if nxt is None or pd.isna(nxt) else int(nxt)
        entry.append(armed)
        return pd.DataFrame(
            {
                key: [pdf[key].iloc[0]] * len(entry),
                chunk_col: [*pdf[chunk_col].tolist(), int(pdf["_next_chunk"].iloc[-1])],
                "_entry_armed": pd.array(entry, dtype="Int64"),
            }
        )

    entry_schema = f"{key} string, {chunk_col} long, _entry_armed long"
    started = summaries.groupBy(key).applyInPandas(starts, entry_schema)
    entries = chunks.drop("_next_chunk").join(started, on=[key, chunk_col], how="left")

    def emit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf, c, up, down = _chunk_arrays(pdf, order, clock)
        steps = _RiseSteps(c, up, down, duration)
        at_end = flush and bool(pdf["_last_chunk"].iloc[0])
        armed = pdf["_entry_armed"].iloc[0]
        fired: list[tuple[int, int]] = []
        start = 0
        if not pd.isna(armed):
            armed = int(armed)
            went_off, start = steps.entry_start(armed + duration)
            if went_off or (start is None and at_end):
                fired.append((armed, armed + duration))
        if start is not None:
            fired.extend(steps.alerts_from(start, at_end))
        k = pdf[key].iloc[0]
        return pd.DataFrame(
            {
                key: pd.Series([k] * len(fired), dtype=object),
                "armed_at": pd.Series([a for a, _ in fired], dtype="int64"),
                "fired_at": pd.Series([f for _, f in fired], dtype="int64"),
            }
        )

    def emit_each(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.concat([emit(rows) for _, rows in pdf.groupby([key, chunk_col], sort=False)])

    # Keys with one chunk are small: many of them share a call.
    with_entry = rows.join(entries, on=[key, chunk_col], how="inner")
    calls = calls_for(rows.count(), int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    call = F.when(F.col("_only_chunk"), F.pmod(F.xxhash64(key), F.lit(calls))).otherwise(F.xxhash64(key, chunk_col))
    schema = f"{key} string, {ALERT_SCHEMA_FIELDS}"
    return with_entry.groupBy(call.alias("_call")).applyInPandas(emit_each, schema)


def rise_message(key: Column, duration_text: Column) -> Column:
    """Human-readable alert text naming the key and the duration."""
    return F.format_string("sensor %s: temperature rose and has not fallen for %s", key, duration_text)
