"""Stateful per-key stream processors for ``applyInPandasWithState``.

Each factory returns ``(func, output_schema, state_schema)``. The function gets
one key's new rows of a micro-batch, possibly in several pandas chunks and in
no particular order, so it concatenates them and sorts by the order columns
before applying the rule. State carries everything needed to continue in the
next micro-batch or after a restart from the checkpoint. The source must
deliver each key's rows in order across micro-batches.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd


def _rows(pdfs: Iterator[pd.DataFrame], order: Sequence[str]) -> pd.DataFrame:
    pdf = pd.concat(list(pdfs), ignore_index=True)
    return pdf.sort_values(list(order), kind="mergesort").reset_index(drop=True)


def sustained_rise_processing_time(key: str, order: Sequence[str], value: str, duration_ms: int, initial: float = 0.0):
    """Rise-then-no-fall alerts on processing time, with a state timeout as the timer.

    A rise arms a deadline ``now + duration`` unless one is pending; a fall
    cancels it; an equal value does neither. The timeout fires the alert and
    clears the deadline but keeps the last value. Output
    ``(key, armed_at_ms, fired_at_ms)``.
    """
    out_schema = f"{key} string, armed_at_ms long, fired_at_ms long"
    state_schema = "last double, deadline long, armed long"
    empty = pd.DataFrame({key: pd.Series([], dtype=object), "armed_at_ms": pd.Series([], dtype="int64"),
                          "fired_at_ms": pd.Series([], dtype="int64")})

    def func(k, pdfs, state):
        if state.hasTimedOut:
            last, deadline, armed = state.get
            state.update((last, None, None))
            yield pd.DataFrame({key: [k[0]], "armed_at_ms": [int(armed)], "fired_at_ms": [int(deadline)]})
            return
        pdf = _rows(pdfs, order)
        last, deadline, armed = state.get if state.exists else (initial, None, None)
        now = state.getCurrentProcessingTimeMs()
        fired = []
        for x in pdf[value].tolist():
            if x is None or np.isnan(x):
                continue
            if deadline is not None and deadline <= now:
                fired.append((armed, deadline))
                deadline = armed = None
            if x > last and deadline is None:
                deadline, armed = now + duration_ms, now
            elif x < last:
                deadline = armed = None
            last = x
        state.update((last, deadline, armed))
        if deadline is not None:
            state.setTimeoutDuration(max(1, int(deadline - now)))
        if fired:
            yield pd.DataFrame(
                {key: [k[0]] * len(fired), "armed_at_ms": [a for a, _ in fired], "fired_at_ms": [d for _, d in fired]}
            )
        else:
            yield empty

    return func, out_schema, state_schema
