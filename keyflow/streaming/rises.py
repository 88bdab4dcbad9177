"""Sustained-rise alerts on a stream, with the time at which rows arrive as the timer clock.

Between micro-batches a sensor is its last value and the time its pending deadline was
armed. One or two made-up rows before its new ones bring the batch rule into that state, so
the rule itself and its way of splitting large sensors are those of the batch form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.operators.alerts import sustained_rise_alerts
from keyflow.operators.ordering import arrival_micros, with_chunk
from keyflow.streaming.arrivals import Moment, OrderedJob, Step

ALERT = "sensor_id string, armed_at long, fired_at long"
ROW = "msg_id long, arrived_at timestamp, sensor_id string, ts_sec long, temp double"


def sustained_rises(duration: int, initial: float = 0.0) -> OrderedJob:
    """Alerts for sensors that rise and do not fall for ``duration`` microseconds; ``initial`` is their value before the first row."""

    def step(rows: DataFrame, state: DataFrame, moment: Moment) -> Step:
        # A row that turns up after its turn counts as arriving now.
        clock = arrival_micros() if moment.since is None else F.greatest(arrival_micros(), F.lit(moment.since))
        new = rows.select("sensor_id", clock.alias("_clock"), "msg_id", "temp").persist()
        last = new.groupBy("sensor_id").agg(F.min("_clock").alias("first"), F.max_by("temp", F.struct("_clock", "msg_id")).alias("temp"))
        last = last.persist()
        known = last.select("sensor_id", "first").join(state.withColumnRenamed("temp", "before"), "sensor_id", "left")
        at = F.coalesce("armed", "first").alias("_clock")
        lowest = F.when(F.col("armed").isNotNull(), F.struct(at, F.lit(-2).alias("msg_id"), F.lit(float("-inf")).alias("temp")))
        value = F.struct(at, F.lit(-1).alias("msg_id"), F.coalesce("before", F.lit(initial)).alias("temp"))
        start = known.select("sensor_id", F.inline(F.array_compact(F.array(lowest, value))))
        whole = with_chunk(new.unionByName(start), F.col("_clock"), "_chunk", key="sensor_id")
        fired = sustained_rise_alerts(whole, "sensor_id", ["_clock", "msg_id"], "_chunk", "_clock", duration, initial=None)
        silent = state.join(last, "sensor_id", "left_anti")
        waiting = silent.where("armed is not null").select("sensor_id", F.col("armed").alias("armed_at"), (F.col("armed") + duration).alias("fired_at"))
        fired = fired.unionByName(waiting).persist()
        due = F.lit(True) if moment.ended else F.col("fired_at") <= moment.until
        pending = fired.where(~due).select("sensor_id", F.col("armed_at").alias("armed"))  # one for each sensor at most
        values = last.select("sensor_id", "temp").unionByName(silent.select("sensor_id", "temp"))
        return Step(fired.where(due), rows.limit(0), values.join(pending, "sensor_id", "left"), (new, last, fired))

    return OrderedJob(step, ALERT, ROW, "sensor_id string, temp double, armed long")
