"""Parsing sensor reading lines (``sensor_id,epoch_seconds,temperature``).

All parsing is done with built-in column expressions, so it runs inside
whole-stage code generation and never leaves the JVM.

Rules, in order:

* split the line at commas, dropping empty fields at the end of the line;
* at least three fields must remain (``too_few_fields``);
* field 2 must be an optional sign and digits that fit in 64 bits, with no
  spaces (``bad_timestamp``);
* field 3, after removing surrounding spaces and control characters, must be a
  decimal number with an optional exponent, ``NaN`` or ``Infinity``
  (``bad_temperature``).

Field 1 is the sensor id exactly as written; fields after the third are
ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.operators.routes import keep_rows

# Field 2: optional sign and decimal digits, nothing else.
TIMESTAMP_PATTERN = r"^[+-]?[0-9]+\z"
# Field 3: decimal number with optional exponent, NaN or Infinity, optional sign.
TEMPERATURE_PATTERN = r"^[+-]?(NaN|Infinity|([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\z"
# Characters removed around field 3: spaces and ASCII control characters.
EDGE_CONTROL_PATTERN = r"^[\x00-\x20]+|[\x00-\x20]+\z"

TOO_FEW_FIELDS = "too_few_fields"
BAD_TIMESTAMP = "bad_timestamp"
BAD_TEMPERATURE = "bad_temperature"


def _re_escape(s: str) -> str:
    import re

    return re.escape(s)


def _typed_stages(df: DataFrame, line_col: str, keep: tuple[str, ...]) -> DataFrame:
    """``(*keep, _sensor, _ts, _temp, _reason)``, computed in stages.

    Each stage is its own projection, and each expensive value (the split
    array, the trimmed third field) is referenced several times by the next
    stage, so the optimizer keeps the stages apart and evaluates every regular
    expression once per line instead of inlining it into every output column.
    """
    line = F.col(line_col)
    esc = _re_escape(",")
    s1 = df.select(*keep, line.alias("_line"), F.regexp_replace(line, rf"(?:{esc})+\z", "").alias("_stripped"))
    s2 = s1.select(
        *keep,
        "_line",
        F.when(F.col("_stripped") == "", F.array(F.lit(""))).otherwise(F.split("_stripped", esc, -1)).alias("_f"),
    )
    s3 = s2.select(
        *keep,
        (F.col("_line").isNull() | (F.size("_f") < 3)).alias("_short"),
        F.get("_f", 0).alias("_f1"),
        F.get("_f", 1).alias("_f2"),
        F.regexp_replace(F.get("_f", 2), EDGE_CONTROL_PATTERN, "").alias("_t3"),
    )
    t3 = F.col("_t3")
    unsigned = F.regexp_replace(t3, r"^[+-]", "")
    special = F.when(unsigned == "NaN", F.lit(float("nan"))).when(
        unsigned == "Infinity", F.when(t3.startswith("-"), F.lit(float("-inf"))).otherwise(F.lit(float("inf")))
    )
    s4 = s3.select(
        *keep,
        "_short",
        "_f1",
        F.when(F.col("_f2").rlike(TIMESTAMP_PATTERN), F.col("_f2").try_cast("bigint")).alias("_ts"),
        F.when(t3.rlike(TEMPERATURE_PATTERN), F.coalesce(special, t3.try_cast("double"))).alias("_temp"),
    )
    reason = (
        F.when(F.col("_short"), F.lit(TOO_FEW_FIELDS))
        .when(F.col("_ts").isNull(), F.lit(BAD_TIMESTAMP))
        .when(F.col("_temp").isNull(), F.lit(BAD_TEMPERATURE))
    )
    return s4.select(*keep, "_f1", "_ts", "_temp", reason.alias("_reason"))


def validate_lines(df: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ("msg_id",)) -> DataFrame:
    """Every input row with ``ok``, the typed values and a reason when bad."""
    st = _typed_stages(df, line_col, keep)
    ok = F.col("_reason").isNull()
    return st.select(
        *keep,
        ok.alias("ok"),
        F.when(ok, F.col("_f1")).alias("sensor_id"),
        F.when(ok, F.col("_ts")).alias("ts_sec"),
        F.when(ok, F.col("_temp")).alias("temp"),
        F.col("_reason").alias("reason"),
    )


def parse_readings(
    df: DataFrame,
    line_col: str = "line",
    keep: tuple[str, ...] = ("msg_id",),
    min_length: int | None = None,
    on_error: str = "drop",
) -> DataFrame:
    """Typed readings ``(*keep, sensor_id, ts_sec, temp)`` from text lines.

    ``min_length`` keeps only lines strictly longer than it, a cheap guard
    applied before parsing. ``on_error`` is ``"drop"`` (bad lines vanish) or
    ``"fail"`` (the first bad line raises when the job runs).
    """
    if on_error not in ("drop", "fail"):
        raise ValueError(f"on_error must be 'drop' or 'fail', not {on_error!r}")
    src = df
    if min_length is not None:
        src = src.where(F.length(F.col(line_col)) > min_length)
    st = _typed_stages(src, line_col, keep)
    if on_error == "fail":
        st = st.withColumn(
            "_reason",
            F.when(F.col("_reason").isNull(), F.col("_reason")).otherwise(
                F.raise_error(F.concat(F.lit("unparseable reading line: "), F.col("_reason")))
            ),
        )
    st = st.select(*keep, F.col("_f1").alias("sensor_id"), F.col("_ts").alias("ts_sec"), F.col("_temp").alias("temp"), "_reason")
    return keep_rows(st, F.col("_reason").isNull(), [*keep, "sensor_id", "ts_sec", "temp"])
