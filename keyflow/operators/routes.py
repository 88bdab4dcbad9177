"""Filters and routing of rows to a main and a side output."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

MAIN = "main"
SIDE = "side"


def filter_line_length(df: DataFrame, col: str, longer_than: int) -> DataFrame:
    """Keep rows whose text in ``col`` is strictly longer than ``longer_than``."""
    return df.where(F.length(F.col(col)) > longer_than)


def filter_json_shape(df: DataFrame, col: str) -> DataFrame:
    """Keep non-empty strings that start with ``{`` and end with ``}`` (no trimming)."""
    return df.where(json_shaped(F.col(col)))


def json_shaped(c: Column) -> Column:
    return (F.length(c) > 0) & c.startswith("{") & c.endswith("}")


def filter_key_equals(df: DataFrame, key_col: str, key: str) -> DataFrame:
    """Rows of one key, compared exactly."""
    return df.where(F.col(key_col) == F.lit(key))


def filter_value_at_most(df: DataFrame, value_col: str, bound: float) -> DataFrame:
    """Rows whose value is at most ``bound``; null and NaN values are excluded."""
    v = F.col(value_col)
    return df.where(v.isNotNull() & ~F.isnan(v) & (v <= F.lit(float(bound))))


def threshold_route(value: Column, threshold: float) -> Column:
    """``'main'`` when value > threshold, else ``'side'`` (equal, lower, NaN, null)."""
    return F.when(value.isNotNull() & ~F.isnan(value) & (value > F.lit(float(threshold))), F.lit(MAIN)).otherwise(
        F.lit(SIDE)
    )


def with_threshold_route(df: DataFrame, value_col: str, threshold: float, route_col: str = "route") -> DataFrame:
    return df.withColumn(route_col, threshold_route(F.col(value_col), threshold))


def keep_rows(df: DataFrame, condition: Column, columns: Sequence[str]) -> DataFrame:
    """``columns`` of the rows where ``condition`` holds, without a Filter node.

    The optimizer pushes a filter below projections and inlines their
    expressions into its condition, which re-runs expensive parsing (regular
    expressions, JSON) once more per reference. Emitting a zero- or
    one-element array and exploding it keeps the rows where the condition
    holds while every expression is evaluated once.
    """
    row = F.struct(*[F.col(c) for c in columns])
    row_type = df.select(row.alias("r")).schema["r"].dataType
    kept = F.when(condition, F.array(row)).otherwise(F.array().cast(ArrayType(row_type)))
    return df.select(F.inline(kept))
