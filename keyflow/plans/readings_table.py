"""Jobs over the typed reading table ``(line_no, sensor_id, ts_sec, temp)``.

The table is a headerless CSV file set read with the schema
``(sensor_id, ts_sec, temp)``; ``line_no`` is the position in the file set and
gives the file order. Sensor ids are compared exactly (case and spaces count,
the empty string is an id).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.operators import aggregates, alerts, routes, windows
from keyflow.operators.aggregates import epoch_time
from keyflow.operators.ordering import with_chunk
from keyflow.operators.scan import DEFAULT_TARGET_ROWS
from keyflow.session import use_utc
from keyflow.sources.tables import read_table, register_view

READINGS = "readings"

# Rows of the reading table at or below a bound (NaN and null temperatures excluded).
READINGS_AT_MOST_SQL = """
SELECT line_no, sensor_id, ts_sec, temp
FROM readings
WHERE temp <= 30 AND NOT isnan(temp)
"""

COUNT_PER_SENSOR_SQL = """
SELECT sensor_id, count(*) AS cnt
FROM readings
WHERE sensor_id IS NOT NULL
GROUP BY sensor_id
"""

AVG_TEMP_PER_SENSOR_SQL = """
SELECT sensor_id, avg(temp) AS avg_temp, count(temp) AS n
FROM readings
WHERE sensor_id IS NOT NULL
GROUP BY sensor_id
"""

TOP2_TEMP_PER_SENSOR_SQL = """
SELECT sensor_id, CAST(rank AS INTEGER) AS rank, temp FROM (
  SELECT sensor_id, temp, row_number() OVER (PARTITION BY sensor_id ORDER BY temp DESC) AS rank
  FROM readings
  WHERE sensor_id IS NOT NULL AND temp IS NOT NULL AND NOT isnan(temp)
) WHERE rank <= 2
"""

JUMP_ALERT_HISTORY_SQL = """
SELECT line_no, sensor_id, prev_temp, temp FROM (
  SELECT line_no, sensor_id, temp,
         lag(temp) OVER (PARTITION BY sensor_id ORDER BY line_no) AS prev_temp
  FROM readings
  WHERE sensor_id IS NOT NULL AND temp IS NOT NULL AND NOT isnan(temp)
) WHERE prev_temp IS NOT NULL AND abs(temp - prev_temp) > 10
"""

JUMP_ALERT_SEEDED_SQL = """
SELECT line_no, sensor_id, prev_temp, temp FROM (
  SELECT line_no, sensor_id, temp,
         coalesce(lag(temp) OVER (PARTITION BY sensor_id ORDER BY line_no), 0.0) AS prev_temp
  FROM readings
  WHERE sensor_id IS NOT NULL AND temp IS NOT NULL AND NOT isnan(temp)
) WHERE abs(temp - prev_temp) > 10
"""

TRAILING_COUNT_AVG_HISTORY_SQL = """
SELECT line_no, sensor_id, to_timestamp(ts_sec) AS ts,
       count(*) OVER w AS cnt, avg(temp) OVER w AS avg_temp
FROM readings
WHERE sensor_id IS NOT NULL AND ts_sec IS NOT NULL
WINDOW w AS (PARTITION BY sensor_id ORDER BY ts_sec, line_no ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
"""

SENSOR_WINDOW_SUMMARY_SQL = """
SELECT sensor_id, to_timestamp(ts_sec - (ts_sec % 10 + 10) % 10 + 10) AS window_end,
       count(*) AS cnt, avg(temp) AS avg_temp,
       min(temp) AS min_temp,
       arg_max(ts_sec, line_no) AS last_ts_sec
FROM readings
WHERE sensor_id IS NOT NULL AND ts_sec IS NOT NULL
GROUP BY 1, 2
"""

THRESHOLD_SPLIT_READINGS_SQL = """
SELECT line_no, sensor_id, ts_sec, temp,
       CASE WHEN temp > 30 AND NOT isnan(temp) THEN 'main' ELSE 'side' END AS route
FROM readings
"""


def readings_table(spark: SparkSession, data_dir: str, view: str | None = READINGS) -> DataFrame:
    """The reading table with its fixed schema, optionally registered as a view."""
    df = read_table(spark, data_dir, READINGS, ["line_no", "sensor_id", "ts_sec", "temp"])
    if view:
        register_view(df, view)
    return df


def readings_at_most(spark: SparkSession, data_dir: str, bound: float = 30.0) -> DataFrame:
    """Rows with temperature at most ``bound``, queried through the named table."""
    readings_table(spark, data_dir, READINGS)
    return routes.filter_value_at_most(spark.table(READINGS), "temp", bound)


def count_per_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per sensor id (null ids skipped)."""
    return aggregates.count_by_key(readings_table(spark, data_dir, None), "sensor_id")


def avg_temp_per_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean temperature and number of non-null temperatures per sensor."""
    out = aggregates.avg_by_key(readings_table(spark, data_dir, None), "sensor_id", "temp")
    return out.select("sensor_id", "avg_temp", "n")


def top_n_temp_per_sensor(spark: SparkSession, data_dir: str, n: int = 2, pad: bool = False) -> DataFrame:
    """The ``n`` highest temperatures per sensor with their ranks."""
    df = readings_table(spark, data_dir, None)
    return aggregates.top_n_by_key(df, "sensor_id", "temp", n=n, pad=pad).select("sensor_id", "rank", "temp")


def _file_ordered(df: DataFrame, target_rows: int) -> DataFrame:
    return with_chunk(df, F.col("line_no"), "_chunk", target_rows, key="sensor_id")


def jump_alert_history(
    spark: SparkSession,
    data_dir: str,
    threshold: float = 10.0,
    initial: float | None = None,
    target_rows: int = DEFAULT_TARGET_ROWS,
) -> DataFrame:
    """Consecutive readings of a sensor (file order) differing by more than ``threshold``."""
    df = alerts.usable(readings_table(spark, data_dir, None), "sensor_id", "temp")
    df = _file_ordered(df, target_rows)
    out = alerts.jump_alerts(df, "sensor_id", ["line_no"], "_chunk", "temp", threshold, initial)
    return out.select("line_no", "sensor_id", "prev_temp", "temp")


def jump_alert_seeded(
    spark: SparkSession, data_dir: str, threshold: float = 10.0, target_rows: int = DEFAULT_TARGET_ROWS
) -> DataFrame:
    """Jump alerts where each sensor's first reading is compared with 0.0."""
    return jump_alert_history(spark, data_dir, threshold, initial=0.0, target_rows=target_rows)


def trailing_count_avg_history(
    spark: SparkSession, data_dir: str, preceding: int = 2, target_rows: int = DEFAULT_TARGET_ROWS
) -> DataFrame:
    """Count and mean over each row and the rows before it, per sensor in event-time order."""
    use_utc(spark)
    df = readings_table(spark, data_dir, None).where(F.col("sensor_id").isNotNull() & F.col("ts_sec").isNotNull())
    df = with_chunk(df, F.col("ts_sec"), "_chunk", target_rows, key="sensor_id")
    out = windows.trailing_count_avg(df, "sensor_id", ["ts_sec", "line_no"], "_chunk", "temp", preceding)
    return out.select("line_no", "sensor_id", epoch_time("ts_sec").alias("ts"), "cnt", "avg_temp")


def sensor_window_summary(spark: SparkSession, data_dir: str, size_sec: int = 10) -> DataFrame:
    """Per sensor and tumbling window: count, mean, minimum and last timestamp in file order."""
    use_utc(spark)
    df = readings_table(spark, data_dir, None).where(F.col("sensor_id").isNotNull() & F.col("ts_sec").isNotNull())
    wend = aggregates.tumbling_end(F.col("ts_sec"), size_sec)
    out = aggregates.window_summary(df, ["sensor_id"], wend, "temp", "ts_sec", F.col("line_no"))
    return out.select(
        "sensor_id",
        epoch_time("_wend").alias("window_end"),
        "cnt",
        "avg_temp",
        "min_temp",
        "last_ts_sec",
    )


def threshold_split(spark: SparkSession, data_dir: str, threshold: float = 30.0) -> DataFrame:
    """Every row with ``route`` = main (above the threshold) or side (all others)."""
    df = readings_table(spark, data_dir, None)
    return routes.with_threshold_route(df, "temp", threshold)


def approx_temp_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile per sensor and UTC day, with exact counts."""
    use_utc(spark)
    df = alerts.usable(readings_table(spark, data_dir, None), "sensor_id", "temp", "ts_sec")
    df = df.withColumn("day", F.to_date(epoch_time("ts_sec")))
    return aggregates.approx_quantiles(df, ["sensor_id", "day"], "temp", [0.5, 0.95], ["p50", "p95"], accuracy)


def sustained_rise_alerts_event_time(
    spark: SparkSession,
    data_dir: str,
    duration_sec: int = 10,
    initial: float = 0.0,
    target_rows: int = DEFAULT_TARGET_ROWS,
) -> DataFrame:
    """Rise-then-no-fall alerts with event time (``ts_sec``) as the timer clock."""
    df = alerts.usable(readings_table(spark, data_dir, None), "sensor_id", "temp", "ts_sec")
    df = with_chunk(df, F.col("ts_sec"), "_chunk", target_rows, key="sensor_id")
    fired = alerts.sustained_rise_alerts(
        df, "sensor_id", ["ts_sec", "line_no"], "_chunk", "ts_sec", duration_sec, "temp", initial, flush=True
    )
    return fired.select(
        "sensor_id",
        F.col("armed_at").alias("armed_at_sec"),
        F.col("fired_at").alias("fired_at_sec"),
        alerts.rise_message(F.col("sensor_id"), F.lit(f"{duration_sec} seconds")).alias("message"),
    )

# Running row count per sensor in file order, as additions and retractions.
COUNT_RETRACT_LOG_SQL = """
WITH r AS (
  SELECT sensor_id, line_no, row_number() OVER (PARTITION BY sensor_id ORDER BY line_no) AS n
  FROM readings WHERE sensor_id IS NOT NULL
)
SELECT sensor_id, line_no, true AS is_add, n AS cnt FROM r
UNION ALL
SELECT sensor_id, line_no, false AS is_add, n - 1 AS cnt FROM r WHERE n > 1
"""

# The reading table's three CSV columns, every row.
READINGS_CSV_COPY_SQL = "SELECT sensor_id, ts_sec, temp FROM readings"

# Final row count per sensor, as the upserted table and as index documents.
SENSOR_COUNT_TABLE_SQL = "SELECT sensor_id AS id, count(*) AS cnt FROM readings WHERE sensor_id IS NOT NULL GROUP BY sensor_id"
SENSOR_COUNT_DOCUMENTS_SQL = (
    "SELECT sensor_id AS doc_id, sensor_id AS id, count(*) AS count FROM readings "
    "WHERE sensor_id IS NOT NULL GROUP BY sensor_id"
)
