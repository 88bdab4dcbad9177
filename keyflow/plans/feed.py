"""Jobs over the delivered sensor feed ``reading_lines``.

Each row is one delivered text line ``sensor_id,epoch_seconds,temperature``
with its delivery id ``msg_id`` and arrival time ``arrived_at``. Arrival order
is ``(arrived_at, msg_id)``; every delivery counts, repeats included. Lines
are parsed with :func:`keyflow.functions.readings.parse_readings`.

Order-dependent jobs (watermarks, alerts, running results) are batch
computations over the whole feed in arrival order; they give the results a
continuously running stream job reaches once all lines have arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.hashing import register_scaled_hash_sql, scaled_string_hash
from keyflow.functions.readings import parse_readings, validate_lines
from keyflow.functions.text import tokens
from keyflow.operators import alerts, changelog, lateness, routes, windows
from keyflow.operators.aggregates import epoch_time, tumbling_end
from keyflow.operators.ordering import ARRIVAL_ORDER, arrival_micros, with_chunk
from keyflow.operators.scan import DEFAULT_TARGET_ROWS
from keyflow.session import materialize, use_utc
from keyflow.sources.tables import read_table, register_view

READING_LINES = "reading_lines"
PARSED_VIEW = "sensor_readings"


def feed(spark: SparkSession, data_dir: str, columns=("msg_id", "arrived_at", "line")) -> DataFrame:
    return read_table(spark, data_dir, READING_LINES, list(columns))


def parsed_feed(
    spark: SparkSession,
    data_dir: str,
    keep=("msg_id", "arrived_at"),
    min_length: int | None = None,
) -> DataFrame:
    """Parsed readings ``(*keep, sensor_id, ts_sec, temp)``; bad lines dropped."""
    cols = tuple(dict.fromkeys([*keep, "line"]))
    return parse_readings(spread(feed(spark, data_dir, cols)), keep=tuple(keep), min_length=min_length)


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over all cores when the input has fewer splits than that.

    Parsing lines is CPU work. A feed stored in a few large row groups scans
    as a few tasks; a round-robin repartition then lets every core parse. On
    inputs with enough splits (the normal case at scale) it does nothing.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


# ---------------------------------------------------------------- projections


def sensor_one_key_select(spark: SparkSession, data_dir: str, key: str = "sensor_1", via: str = "sql") -> DataFrame:
    """``(msg_id, sensor_id, temp)`` of one sensor through a named view.

    ``via`` picks the SQL text or the fluent form; both read the view.
    """
    register_view(parsed_feed(spark, data_dir, ("msg_id",), min_length=20), PARSED_VIEW)
    if via == "sql":
        return spark.sql(
            f"SELECT msg_id, sensor_id, temp FROM {PARSED_VIEW} WHERE sensor_id = :key", args={"key": key}
        )
    view = spark.table(PARSED_VIEW)
    return routes.filter_key_equals(view, "sensor_id", key).select("msg_id", "sensor_id", "temp")


def sensor_threshold_routes(spark: SparkSession, data_dir: str, threshold: float = 30.0) -> DataFrame:
    """Every kept reading with ``route``: main above ``threshold``, side otherwise."""
    df = parsed_feed(spark, data_dir, ("msg_id",), min_length=20)
    return routes.with_threshold_route(df, "temp", threshold).select("msg_id", "sensor_id", "ts_sec", "temp", "route")


def processing_time_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed readings with ``pt``, the wall-clock time the row was processed."""
    df = parsed_feed(spark, data_dir, ("msg_id",))
    return df.select("msg_id", "sensor_id", "ts_sec", "temp", F.current_timestamp().alias("pt"))


_UNIT_MICROS = {"seconds": 1_000_000, "milliseconds": 1_000, "microseconds": 1}


def event_time_column(
    spark: SparkSession, data_dir: str, unit: str = "seconds", delay: str = "1 second"
) -> DataFrame:
    """Parsed readings with ``rt``, the event time, carrying a watermark ``delay`` behind.

    ``unit`` says what the epoch field counts. The watermark matters once the
    frame feeds a stateful streaming operator; on a batch frame it is inert.
    """
    use_utc(spark)
    df = parsed_feed(spark, data_dir, ("msg_id",))
    rt = F.timestamp_micros(F.try_multiply(F.col("ts_sec"), F.lit(_UNIT_MICROS[unit])))
    out = df.select("msg_id", "sensor_id", "ts_sec", "temp", rt.alias("rt"))
    return out.withWatermark("rt", delay)


def scaled_string_hash_readings(spark: SparkSession, data_dir: str, factor: int = 100, via: str = "inline") -> DataFrame:
    """Parsed readings with the scaled 32-bit hash of their sensor id."""
    df = parsed_feed(spark, data_dir, ("msg_id",))
    if via == "sql":
        register_view(df, PARSED_VIEW)
        fn = register_scaled_hash_sql(spark, "scaled_hash", factor)
        return spark.sql(f"SELECT msg_id, sensor_id, temp, {fn}(sensor_id) AS hash_value FROM {PARSED_VIEW}")
    return df.select("msg_id", "sensor_id", "temp", scaled_string_hash(F.col("sensor_id"), factor).alias("hash_value"))


def sensor_id_lateral_split(spark: SparkSession, data_dir: str, separator: str = "_", via: str = "inline") -> DataFrame:
    """Each parsed reading paired with every part of its id split at ``separator``.

    An inner lateral join: a reading whose id has no parts (only separators)
    gives no row. ``via="sql"`` states it with SQL ``LATERAL`` syntax.
    """
    df = parsed_feed(spark, data_dir, ("msg_id",))
    if via == "sql":
        register_view(df, PARSED_VIEW)
        return spark.sql(
            f"""
            SELECT r.msg_id, r.sensor_id, CAST(p.pos AS INT) AS pos, p.word, CAST(length(p.word) AS INT) AS length
            FROM {PARSED_VIEW} r,
                 LATERAL posexplode(
                   CASE WHEN r.sensor_id = '' THEN array('')
                        WHEN regexp_replace(r.sensor_id, concat('(', :sep_re, ')+$'), '') = '' THEN array()
                        ELSE split(regexp_replace(r.sensor_id, concat('(', :sep_re, ')+$'), ''), :sep_re, -1)
                   END) AS p(pos, word)
            """,
            args={"sep_re": _re(separator)},
        )
    parts = df.select("msg_id", "sensor_id", F.posexplode(tokens(F.col("sensor_id"), separator)).alias("pos", "word"))
    return parts.select(
        "msg_id", "sensor_id", F.col("pos").cast("int").alias("pos"), "word", F.length("word").cast("int").alias("length")
    )


def _re(s: str) -> str:
    import re

    return re.escape(s)


def reading_line_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed line with ``ok``, its typed values or the reason it is bad."""
    return validate_lines(spread(feed(spark, data_dir, ("msg_id", "line"))), keep=("msg_id",))


# ---------------------------------------------------------------- event time


def late_reading_routes(
    spark: SparkSession,
    data_dir: str,
    window_sec: int = 15,
    delay_sec: int = 3,
    lateness_sec: int = 60,
    target_rows: int = DEFAULT_TARGET_ROWS,
) -> DataFrame:
    """Every parsed reading tagged on_time, allowed or late for its window."""
    use_utc(spark)
    df = parsed_feed(spark, data_dir)
    routed = lateness.route_late_rows(
        df, window_sec, delay_sec, lateness_sec, target_rows=target_rows, sizing=_arrivals(spark, data_dir)
    )
    return routed.select(
        "msg_id", "sensor_id", "ts_sec", epoch_time("window_end_sec").alias("window_end"), "route"
    )


def sensor_window_min_last_lateness(
    spark: SparkSession,
    data_dir: str,
    window_sec: int = 15,
    delay_sec: int = 3,
    lateness_sec: int = 60,
    target_rows: int = DEFAULT_TARGET_ROWS,
) -> DataFrame:
    """Final per-window minimum and last timestamp over on-time and allowed rows.

    Late rows are left out here; :func:`late_reading_routes` returns them.
    """
    use_utc(spark)
    routed = lateness.route_late_rows(
        parsed_feed(spark, data_dir), window_sec, delay_sec, lateness_sec, target_rows=target_rows,
        sizing=_arrivals(spark, data_dir),
    )
    accepted = routed.where(F.col("route") != lateness.LATE)
    out = lateness.window_min_last(accepted, ["sensor_id"], F.col("window_end_sec"))
    return out.select("sensor_id", epoch_time("_wend").alias("window_end"), "min_temp", "last_ts_sec")


def late_reading_side_output(
    spark: SparkSession,
    data_dir: str,
    window_sec: int = 15,
    delay_sec: int = 3,
    lateness_sec: int = 60,
    target_rows: int = DEFAULT_TARGET_ROWS,
) -> DataFrame:
    """The readings the lateness window job diverts: too late even for allowed lateness."""
    use_utc(spark)
    routed = lateness.route_late_rows(
        parsed_feed(spark, data_dir), window_sec, delay_sec, lateness_sec, target_rows=target_rows,
        sizing=_arrivals(spark, data_dir),
    )
    late = routed.where(F.col("route") == lateness.LATE)
    return late.select(
        "msg_id", "sensor_id", "ts_sec", "temp", epoch_time("window_end_sec").alias("window_end")
    )


def window_min_emissions(
    spark: SparkSession,
    data_dir: str,
    window_sec: int = 15,
    delay_sec: int = 3,
    lateness_sec: int = 60,
    target_rows: int = DEFAULT_TARGET_ROWS,
) -> DataFrame:
    """Every result of the minimum-and-last window job, first firing and corrections."""
    use_utc(spark)
    routed = lateness.route_late_rows(
        parsed_feed(spark, data_dir), window_sec, delay_sec, lateness_sec, target_rows=target_rows,
        sizing=_arrivals(spark, data_dir),
    )
    out = lateness.window_emissions(routed, ["sensor_id"])
    return out.select(
        "sensor_id",
        epoch_time("window_end_sec").alias("window_end"),
        "seq",
        "min_temp",
        "last_ts_sec",
    )


def ascending_watermark_windows(
    spark: SparkSession, data_dir: str, window_sec: int = 15, target_rows: int = DEFAULT_TARGET_ROWS
) -> DataFrame:
    """Window minimum and last timestamp when the feed is declared time-ordered.

    A row whose window already ended by the largest earlier event time is
    dropped, since an ascending watermark never waits for disorder.
    """
    use_utc(spark)
    df = parsed_feed(spark, data_dir)
    wend = tumbling_end(F.col("ts_sec"), window_sec)
    kept = lateness.drop_behind_watermark(
        df, lateness.behind(F.col("max_before"), wend, 0), target_rows=target_rows, sizing=_arrivals(spark, data_dir)
    )
    out = lateness.window_min_last(kept, ["sensor_id"], tumbling_end(F.col("ts_sec"), window_sec))
    return out.select("sensor_id", epoch_time("_wend").alias("window_end"), "min_temp", "last_ts_sec")


def tumbling_count_avg(
    spark: SparkSession,
    data_dir: str,
    window_sec: int = 10,
    delay_sec: int = 1,
    lateness_sec: int = 0,
    target_rows: int = DEFAULT_TARGET_ROWS,
) -> DataFrame:
    """Per sensor and tumbling window: count and mean over rows the watermark accepts.

    A row is dropped when the largest earlier event time is at least
    ``window_end + delay + lateness``; windows still open at the end count.
    """
    use_utc(spark)
    df = parsed_feed(spark, data_dir)
    wend = tumbling_end(F.col("ts_sec"), window_sec)
    kept = lateness.drop_behind_watermark(
        df, lateness.behind(F.col("max_before"), wend, delay_sec + lateness_sec), target_rows=target_rows,
        sizing=_arrivals(spark, data_dir),
    )
    out = lateness.window_count_avg(kept, ["sensor_id"], tumbling_end(F.col("ts_sec"), window_sec))
    return out.select("sensor_id", epoch_time("_wend").alias("window_end"), "cnt", "avg_temp")


def arrival_time_window_min_last(spark: SparkSession, data_dir: str, window_sec: int = 15) -> DataFrame:
    """Per sensor and processing-time window of arrival: minimum and last timestamp.

    Each row belongs to the window in which it arrived, so no row is late.
    """
    use_utc(spark)
    df = parsed_feed(spark, data_dir)
    micros = arrival_micros("arrived_at")
    size = window_sec * 1_000_000
    wend = micros - F.pmod(micros, F.lit(size)) + F.lit(size)
    out = lateness.window_min_last(df, ["sensor_id"], wend)
    return out.select("sensor_id", F.timestamp_micros("_wend").alias("window_end"), "min_temp", "last_ts_sec")


def trailing_count_avg(
    spark: SparkSession,
    data_dir: str,
    preceding: int = 2,
    delay_sec: int = 1,
    target_rows: int = DEFAULT_TARGET_ROWS,
) -> DataFrame:
    """Count and mean over each reading and the two before it, in event-time order.

    Rows behind the watermark (``ts_sec < max_before - delay``) are dropped
    first, as a streaming job releasing rows in event-time order would.
    """
    use_utc(spark)
    df = parsed_feed(spark, data_dir)
    kept = lateness.drop_behind_watermark(
        df, F.coalesce(F.col("ts_sec") < F.try_subtract("max_before", F.lit(delay_sec)), F.lit(False)), target_rows=target_rows,
        sizing=_arrivals(spark, data_dir),
    )
    kept = materialize(with_chunk(kept, F.col("ts_sec"), "_chunk", target_rows, sizing=_event_times(spark, data_dir), key="sensor_id"))
    out = windows.trailing_count_avg(kept, "sensor_id", ["ts_sec", "msg_id"], "_chunk", "temp", preceding)
    return out.select("msg_id", "sensor_id", epoch_time("ts_sec").alias("ts"), "cnt", "avg_temp")


# ---------------------------------------------------------------- keyed state


def _arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival times alone: a cheap frame to size arrival-order chunks from."""
    return feed(spark, data_dir, ("arrived_at",))


def _event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event times cut roughly from the raw lines: a cheap frame to size event-time chunks."""
    raw = feed(spark, data_dir, ("line",))
    return raw.select(F.get(F.split("line", ","), 1).try_cast("bigint").alias("ts_sec"))


def _arrival_chunked(df: DataFrame, target_rows: int, sizing: DataFrame | None = None) -> DataFrame:
    return with_chunk(df, arrival_micros("arrived_at"), "_chunk", target_rows, sizing=sizing, key="sensor_id")


def jump_alerts_in_arrival_order(
    spark: SparkSession,
    data_dir: str,
    threshold: float = 10.0,
    min_length: int | None = 20,
    target_rows: int = DEFAULT_TARGET_ROWS,
) -> DataFrame:
    """``(msg_id, sensor_id, prev_temp, temp)`` for consecutive readings jumping by more than ``threshold``."""
    rows = parsed_feed(spark, data_dir, min_length=min_length)
    return arrival_jump_alerts(rows, threshold, target_rows, _arrivals(spark, data_dir))


def arrival_jump_alerts(
    rows: DataFrame, threshold: float = 10.0, target_rows: int = DEFAULT_TARGET_ROWS, sizing: DataFrame | None = None
) -> DataFrame:
    """Jump alerts of parsed feed rows in arrival order."""
    df = _arrival_chunked(alerts.usable(rows, "sensor_id", "temp"), target_rows, sizing)
    out = alerts.jump_alerts(df, "sensor_id", list(ARRIVAL_ORDER), "_chunk", "temp", threshold)
    return out.select("msg_id", "sensor_id", "prev_temp", "temp")


def avg_temp_changes(spark: SparkSession, data_dir: str, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Running mean temperature per sensor as a retract change log."""
    return arrival_avg_changes(parsed_feed(spark, data_dir), target_rows, _arrivals(spark, data_dir))


def arrival_avg_changes(
    rows: DataFrame, target_rows: int = DEFAULT_TARGET_ROWS, sizing: DataFrame | None = None
) -> DataFrame:
    """Change log of the running means of parsed feed rows in arrival order."""
    df = _arrival_chunked(rows, target_rows, sizing)
    out = changelog.avg_changes(df.where(F.col("sensor_id").isNotNull()), "sensor_id", list(ARRIVAL_ORDER), "_chunk", "msg_id")
    return out.select("sensor_id", "msg_id", "is_add", "avg_temp")


def top2_temp_changes(spark: SparkSession, data_dir: str, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Running top two temperatures per sensor as a retract change log of (rank, temp)."""
    return arrival_top2_changes(parsed_feed(spark, data_dir), target_rows, _arrivals(spark, data_dir))


def arrival_top2_changes(
    rows: DataFrame, target_rows: int = DEFAULT_TARGET_ROWS, sizing: DataFrame | None = None
) -> DataFrame:
    """Change log of the running top two of parsed feed rows in arrival order."""
    df = _arrival_chunked(alerts.usable(rows, "sensor_id", "temp"), target_rows, sizing)
    out = changelog.top2_changes(df, "sensor_id", list(ARRIVAL_ORDER), "_chunk", "msg_id")
    return out.select("sensor_id", "msg_id", "is_add", F.col("rank").cast("int").alias("rank"), "temp")


def sustained_rise_alerts_arrival_clock(
    spark: SparkSession,
    data_dir: str,
    duration_sec: int = 10,
    initial: float = 0.0,
    target_rows: int = DEFAULT_TARGET_ROWS,
) -> DataFrame:
    """Rise-then-no-fall alerts with arrival time as the timer clock."""
    use_utc(spark)
    df = alerts.usable(parsed_feed(spark, data_dir, min_length=20), "sensor_id", "temp")
    df = df.withColumn("_clock", arrival_micros("arrived_at"))
    df = with_chunk(df, F.col("_clock"), "_chunk", target_rows, sizing=_arrivals(spark, data_dir).select(arrival_micros("arrived_at").alias("_clock")), key="sensor_id")
    fired = alerts.sustained_rise_alerts(
        df, "sensor_id", ["_clock", "msg_id"], "_chunk", "_clock", duration_sec * 1_000_000, "temp", initial
    )
    return fired.select(
        "sensor_id",
        F.timestamp_micros("armed_at").alias("armed_at"),
        F.timestamp_micros("fired_at").alias("fired_at"),
        alerts.rise_message(F.col("sensor_id"), F.lit(f"{duration_sec} seconds")).alias("message"),
    )


# ---------------------------------------------------------------- reference SQL
#
# DuckDB statements over the table ``reading_lines`` stating what the jobs
# above return; tests compare the two. PARSED_FEED_SQL is the parsing rule as
# a common table expression.

PARSED_FEED_SQL = r"""
feed_split AS (
  SELECT msg_id, arrived_at, line,
         CASE WHEN regexp_replace(line, ',+$', '') = '' THEN ['']
              ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f
  FROM reading_lines
), feed_fields AS (
  SELECT msg_id, arrived_at, line, len(f) >= 3 AS enough, f[1] AS f1, f[2] AS f2,
         regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t3
  FROM feed_split
), feed_typed AS (
  SELECT msg_id, arrived_at, line, enough, f1,
         CASE WHEN regexp_full_match(f2, '[+-]?[0-9]+') THEN TRY_CAST(f2 AS BIGINT) END AS ts,
         CASE WHEN regexp_full_match(t3, '[+-]?(NaN|Infinity|([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)')
              THEN TRY_CAST(t3 AS DOUBLE) END AS tv
  FROM feed_fields
), parsed AS (
  SELECT msg_id, arrived_at, line, f1 AS sensor_id, ts AS ts_sec, tv AS temp
  FROM feed_typed WHERE enough AND ts IS NOT NULL AND tv IS NOT NULL
)
"""

READING_LINE_VALIDATION_SQL = (
    "WITH "
    + PARSED_FEED_SQL
    + """
SELECT msg_id, reason IS NULL AS ok,
       CASE WHEN reason IS NULL THEN f1 END AS sensor_id,
       CASE WHEN reason IS NULL THEN ts END AS ts_sec,
       CASE WHEN reason IS NULL THEN tv END AS temp,
       reason
FROM (SELECT *, CASE WHEN NOT enough THEN 'too_few_fields'
                     WHEN ts IS NULL THEN 'bad_timestamp'
                     WHEN tv IS NULL THEN 'bad_temperature' END AS reason
      FROM feed_typed)
"""
)

SENSOR_ONE_KEY_SELECT_SQL = (
    "WITH " + PARSED_FEED_SQL + "SELECT msg_id, sensor_id, temp FROM parsed WHERE length(line) > 20 AND sensor_id = 'sensor_1'"
)

# Largest event time of all earlier rows in arrival order, and the window end.
_ROUTED_SQL = (
    "WITH "
    + PARSED_FEED_SQL
    + """, marked AS (
  SELECT *, max(ts_sec) OVER (ORDER BY arrived_at, msg_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m,
         ts_sec - ((ts_sec % {w}) + {w}) % {w} + {w} AS e
  FROM parsed
)
"""
)

LATE_READING_ROUTES_SQL = _ROUTED_SQL.format(w=15) + """
SELECT msg_id, sensor_id, ts_sec, to_timestamp(e) AS window_end,
       CASE WHEN m IS NULL OR m - e < 3 THEN 'on_time' WHEN m - e < 63 THEN 'allowed' ELSE 'late' END AS route
FROM marked
"""

_MIN_LAST_SQL = """
SELECT sensor_id, to_timestamp(e) AS window_end,
       CASE WHEN bool_or(isnan(temp)) THEN 'NaN'::DOUBLE ELSE min(temp) END AS min_temp,
       max(CASE WHEN last_rank = 1 THEN ts_sec END) AS last_ts_sec
FROM (SELECT *, row_number() OVER (PARTITION BY sensor_id, e ORDER BY arrived_at DESC, msg_id DESC) AS last_rank
      FROM kept)
GROUP BY sensor_id, e
"""

SENSOR_WINDOW_MIN_LAST_LATENESS_SQL = (
    _ROUTED_SQL.format(w=15) + ", kept AS (SELECT * FROM marked WHERE m IS NULL OR m - e < 63)" + _MIN_LAST_SQL
)

ASCENDING_WATERMARK_WINDOWS_SQL = (
    _ROUTED_SQL.format(w=15) + ", kept AS (SELECT * FROM marked WHERE m IS NULL OR m < e)" + _MIN_LAST_SQL
)

_COUNT_AVG_SQL = """
SELECT sensor_id, to_timestamp(e) AS window_end, count(*) AS cnt, avg(temp) AS avg_temp
FROM kept GROUP BY sensor_id, e
"""

TUMBLING_COUNT_AVG_SQL = (
    _ROUTED_SQL.format(w=10) + ", kept AS (SELECT * FROM marked WHERE m IS NULL OR m - e < 1)" + _COUNT_AVG_SQL
)

WINDOW_COUNT_AVG_TO_DB_SQL = (
    _ROUTED_SQL.format(w=10) + ", kept AS (SELECT * FROM marked WHERE m IS NULL OR m - e < 63)" + _COUNT_AVG_SQL
)

TRAILING_COUNT_AVG_SQL = _ROUTED_SQL.format(w=10) + """
SELECT msg_id, sensor_id, to_timestamp(ts_sec) AS ts,
       count(*) OVER w AS cnt, avg(temp) OVER w AS avg_temp
FROM marked WHERE m IS NULL OR ts_sec >= m - 1
WINDOW w AS (PARTITION BY sensor_id ORDER BY ts_sec, msg_id ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
"""

ARRIVAL_TIME_WINDOW_MIN_LAST_SQL = (
    "WITH "
    + PARSED_FEED_SQL
    + """, kept AS (
  SELECT *, epoch_us(arrived_at) - ((epoch_us(arrived_at) % 15000000) + 15000000) % 15000000 + 15000000 AS e_us
  FROM parsed
)
SELECT sensor_id, make_timestamptz(e_us) AS window_end,
       CASE WHEN bool_or(isnan(temp)) THEN 'NaN'::DOUBLE ELSE min(temp) END AS min_temp,
       max(CASE WHEN last_rank = 1 THEN ts_sec END) AS last_ts_sec
FROM (SELECT *, row_number() OVER (PARTITION BY sensor_id, e_us ORDER BY arrived_at DESC, msg_id DESC) AS last_rank
      FROM kept)
GROUP BY sensor_id, e_us
"""
)

SENSOR_JUMP_ALERT_STREAM_SQL = (
    "WITH "
    + PARSED_FEED_SQL
    + """
SELECT msg_id, sensor_id, prev_temp, temp FROM (
  SELECT msg_id, sensor_id, temp,
         lag(temp) OVER (PARTITION BY sensor_id ORDER BY arrived_at, msg_id) AS prev_temp
  FROM parsed WHERE length(line) > 20 AND NOT isnan(temp)
) WHERE prev_temp IS NOT NULL AND abs(temp - prev_temp) > 10
"""
)

SENSOR_ID_LATERAL_SPLIT_SQL = (
    "WITH "
    + PARSED_FEED_SQL
    + """, parts AS (
  SELECT msg_id, sensor_id,
         CASE WHEN sensor_id = '' THEN ['']
              WHEN rtrim(sensor_id, '_') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(sensor_id, '_'), '_') END AS p
  FROM parsed
)
SELECT msg_id, sensor_id, CAST(generate_subscripts(p, 1) - 1 AS INTEGER) AS pos, unnest(p) AS word,
       CAST(length(unnest(p)) AS INTEGER) AS length
FROM parts
"""
)

SENSOR_THRESHOLD_SIDE_OUTPUT_SQL = (
    "WITH "
    + PARSED_FEED_SQL
    + """
SELECT msg_id, sensor_id, ts_sec, temp,
       CASE WHEN temp > 30 AND NOT isnan(temp) THEN 'main' ELSE 'side' END AS route
FROM parsed WHERE length(line) > 20
"""
)

WINDOW_MIN_EMISSIONS_SQL = _ROUTED_SQL.format(w=15) + """, routed AS (
  SELECT *, CASE WHEN m IS NULL OR m - e < 3 THEN 'on_time' WHEN m - e < 63 THEN 'allowed' ELSE 'late' END AS route
  FROM marked
), firsts AS (
  SELECT sensor_id, e, 1 AS seq,
         CASE WHEN bool_or(isnan(temp)) THEN 'NaN'::DOUBLE ELSE min(temp) END AS min_temp,
         max(CASE WHEN last_rank = 1 THEN ts_sec END) AS last_ts_sec
  FROM (SELECT *, row_number() OVER (PARTITION BY sensor_id, e ORDER BY arrived_at DESC, msg_id DESC) AS last_rank
        FROM routed WHERE route = 'on_time')
  GROUP BY sensor_id, e
), running AS (
  SELECT sensor_id, e, route, ts_sec,
         CASE WHEN bool_or(isnan(temp)) OVER w THEN 'NaN'::DOUBLE ELSE min(temp) OVER w END AS min_temp,
         sum(CASE WHEN route = 'allowed' THEN 1 ELSE 0 END) OVER w AS nth
  FROM routed WHERE route <> 'late'
  WINDOW w AS (PARTITION BY sensor_id, e ORDER BY arrived_at, msg_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT sensor_id, to_timestamp(e) AS window_end, seq, min_temp, last_ts_sec FROM firsts
UNION ALL
SELECT r.sensor_id, to_timestamp(r.e), CAST(r.nth + CASE WHEN f.seq IS NULL THEN 0 ELSE 1 END AS INTEGER), r.min_temp, r.ts_sec
FROM running r LEFT JOIN firsts f ON r.sensor_id = f.sensor_id AND r.e = f.e
WHERE r.route = 'allowed'
"""


EVENT_TIME_COLUMN_SQL = (
    "WITH " + PARSED_FEED_SQL + "SELECT msg_id, sensor_id, ts_sec, temp, to_timestamp(ts_sec) AS rt FROM parsed"
)

READING_FEED_TABLE_SQL = (
    "WITH "
    + PARSED_FEED_SQL
    + "SELECT msg_id, arrived_at, sensor_id, ts_sec, temp, CAST(to_timestamp(ts_sec) AS DATE) AS event_date FROM parsed"
)

# Running top two per sensor in arrival order; rank 2 is the running maximum
# of min(temp, largest earlier temp).
TOP2_RETRACT_LOG_SQL = (
    "WITH "
    + PARSED_FEED_SQL
    + """, r AS (
  SELECT sensor_id, msg_id, arrived_at, temp,
         max(temp) OVER (PARTITION BY sensor_id ORDER BY arrived_at, msg_id
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS r1,
         max(temp) OVER (PARTITION BY sensor_id ORDER BY arrived_at, msg_id
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS r1p
  FROM parsed WHERE NOT isnan(temp)
), y AS (
  SELECT *, CASE WHEN r1p IS NULL THEN NULL ELSE least(temp, r1p) END AS y FROM r
), t AS (
  SELECT *,
         max(y) OVER (PARTITION BY sensor_id ORDER BY arrived_at, msg_id
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS r2,
         max(y) OVER (PARTITION BY sensor_id ORDER BY arrived_at, msg_id
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS r2p
  FROM y
)
SELECT sensor_id, msg_id, false AS is_add, 1 AS rank, r1p AS temp FROM t WHERE r1p IS NOT NULL
UNION ALL SELECT sensor_id, msg_id, false, 2, r2p FROM t WHERE r2p IS NOT NULL
UNION ALL SELECT sensor_id, msg_id, true, 1, r1 FROM t
UNION ALL SELECT sensor_id, msg_id, true, 2, r2 FROM t WHERE r2 IS NOT NULL
"""
)


LATE_READING_SIDE_OUTPUT_SQL = _ROUTED_SQL.format(w=15) + """
SELECT msg_id, sensor_id, ts_sec, temp, to_timestamp(e) AS window_end FROM marked WHERE m IS NOT NULL AND m - e >= 63
"""


def reference_sql() -> dict[str, str]:
    return {
        "late_reading_side_output": LATE_READING_SIDE_OUTPUT_SQL,
        "event_time_column": EVENT_TIME_COLUMN_SQL,
        "reading_feed_to_table": READING_FEED_TABLE_SQL,
        "top2_temp_retract_stream": TOP2_RETRACT_LOG_SQL,
        "reading_line_validation": READING_LINE_VALIDATION_SQL,
        "sensor_one_key_select": SENSOR_ONE_KEY_SELECT_SQL,
        "late_reading_routes": LATE_READING_ROUTES_SQL,
        "sensor_window_min_last_lateness": SENSOR_WINDOW_MIN_LAST_LATENESS_SQL,
        "ascending_watermark_windows": ASCENDING_WATERMARK_WINDOWS_SQL,
        "tumbling_count_avg": TUMBLING_COUNT_AVG_SQL,
        "window_count_avg_to_db": WINDOW_COUNT_AVG_TO_DB_SQL,
        "trailing_count_avg": TRAILING_COUNT_AVG_SQL,
        "arrival_time_window_min_last": ARRIVAL_TIME_WINDOW_MIN_LAST_SQL,
        "sensor_jump_alert_stream": SENSOR_JUMP_ALERT_STREAM_SQL,
        "sensor_id_lateral_split": SENSOR_ID_LATERAL_SPLIT_SQL,
        "sensor_threshold_side_output": SENSOR_THRESHOLD_SIDE_OUTPUT_SQL,
        "window_min_emissions": WINDOW_MIN_EMISSIONS_SQL,
    }
