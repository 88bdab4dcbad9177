"""Streams of results that depend on the earlier rows of the same key.

A snapshot holds one row for each key, which stands for all of its rows so far: the next
micro-batch only reads it and the new rows, however long a key's history is. Rows that turn
up after later ones of their key were worked off make the key start anew: its results are
computed again from all of its rows and replace the earlier ones.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.operators.ordering import ARRIVAL_ORDER, arrival_micros, with_chunk
from keyflow.streaming.arrivals import DEFAULT_WAIT_SEC, Moment, OrderedJob, Step, run_in_order


@dataclass(frozen=True)
class KeyedRule:
    """A rule over the rows of a key in order.

    ``scan(rows, chunk)`` adds running values to rows, in which ``chunk`` cuts large keys,
    and ``results`` makes result rows of these. ``carry`` says which columns of a key's last
    row take running values, so that the row stands for all before it.
    """

    scan: Callable[[DataFrame, str], DataFrame]
    results: Callable[[DataFrame], DataFrame]
    carry: dict[str, str] = field(default_factory=dict)


def run_keyed(
    rows: DataFrame,
    key: str,
    out: str,
    rule: KeyedRule,
    order: Sequence[str] = ARRIVAL_ORDER,
    position: Column | None = None,
    wait: int = DEFAULT_WAIT_SEC * 1_000_000,
    ended: bool = True,
    prepare: Callable[[DataFrame], DataFrame] = lambda batch: batch,
) -> DataFrame:
    """Run a stream of rows with a non-null ``key`` and return the results of all of them.

    ``order`` tells a key's rows apart; ``position``, ``wait``, ``ended`` and ``prepare`` are
    those of ``run_in_order``. Results hold the key. All is kept under ``out``, for a later run to go on from.
    """
    at = F.struct(*order)
    position = arrival_micros() if position is None else position
    empty = prepare(rows.sparkSession.createDataFrame([], rows.schema))
    columns = empty.columns

    def scanned(rows: DataFrame) -> DataFrame:
        return rule.scan(with_chunk(rows, position, "_chunk", key=key), "_chunk")

    def step(new: DataFrame, state: DataFrame, moment: Moment) -> Step:
        first = new.groupBy(key).agg(F.min(at).alias("first")).persist()
        last = state.select(key, at.alias("last"))
        anew = first.join(last, key).where(F.col("first") < F.col("last")).select(key).persist()
        known = state.join(first, key, "left_semi")
        if not anew.isEmpty():
            known = known.join(anew, key, "left_anti")
            new = new.unionByName(moment.earlier.join(anew, key, "left_semi"))
        done = scanned(new.withColumn("carried", F.lit(False)).unionByName(known.withColumn("carried", F.lit(True)))).persist()
        last = done.groupBy(key).agg(F.max_by(F.struct(*[c for c in done.columns if c != key]), at).alias("row"))
        last = last.select(*[F.col(key) if c == key else F.col(f"row.{rule.carry.get(c, c)}").alias(c) for c in columns])
        others = state.join(first, key, "left_anti")
        return Step(rule.results(done.where(~F.col("carried"))), anew, last.unionByName(others), (first, anew, done))

    schema = rule.results(scanned(empty.withColumn("carried", F.lit(False)))).schema
    job = OrderedJob(step, schema, empty.select(key).schema, empty.schema, keeps_rows=True)
    results, anew = run_in_order(rows, out, job, wait, position, ended=ended, prepare=prepare)
    anew = anew.groupBy(key).agg(F.max("batch_id").alias("since"))
    valid = results.join(anew, key, "left").where(F.col("since").isNull() | (F.col("batch_id") >= F.col("since")))
    return valid.select(schema.names)
