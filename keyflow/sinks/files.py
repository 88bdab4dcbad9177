"""File sinks: single CSV files, append-only CSV folders and folder-per-route output."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# CSV options that keep values exactly: no trimming of surrounding spaces,
# empty strings written as "" and nulls as the usual \N marker, so the two
# stay apart when the files are read back.
NULL_MARKER = "\\N"
EXACT_CSV_OPTIONS = {
    "header": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": '""',
    "nullValue": NULL_MARKER,
    "nanValue": "NaN",
    "escape": '"',
    "lineSep": "\n",
}
EXACT_CSV_READ_OPTIONS = {
    "header": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
    "nullValue": NULL_MARKER,
    "nanValue": "NaN",
    "escape": '"',
    "mode": "FAILFAST",
}


def escaped(df: DataFrame) -> DataFrame:
    """``df`` with backslashes and line breaks in its texts written as escapes.

    A CSV row then is one line, and no text equals the null marker.
    """

    def escape(text: Column) -> Column:
        return F.replace(F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")), F.lit("\r"), F.lit("\\r"))

    return _with_texts(df, escape)


def unescaped(df: DataFrame) -> DataFrame:
    """The reverse of :func:`escaped`."""

    def unescape(text: Column) -> Column:
        parts = F.split(text, r"\\\\", -1)  # at escaped backslashes
        line_breaks = F.transform(
            parts, lambda part: F.replace(F.replace(part, F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r"))
        )
        return F.array_join(line_breaks, "\\")

    return _with_texts(df, unescape)


def _with_texts(df: DataFrame, change: Callable[[Column], Column]) -> DataFrame:
    return df.select(*[change(F.col(name)).alias(name) if kind == "string" else name for name, kind in df.dtypes])


def write_word_count_csv(counts: DataFrame, path: str) -> None:
    """One headerless file of ``word,count`` lines, written without quoting.

    The empty word is written as an empty first field. Lines are assembled as
    text so no CSV quoting or escaping is applied.
    """
    lines = counts.select(F.concat(F.col("word"), F.lit(","), F.col("cnt").cast("string")).alias("value"))
    lines.repartition(1).write.mode("errorifexists").option("lineSep", "\n").text(path)


def read_word_count_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read ``word,count`` lines back; the count follows the last comma."""
    text = spark.read.option("lineSep", "\n").text(path)
    return text.select(
        F.regexp_extract("value", r"(?s)^(.*),([0-9]+)\z", 1).alias("word"),
        F.regexp_extract("value", r"(?s)^(.*),([0-9]+)\z", 2).cast("bigint").alias("cnt"),
    )


def write_routes(df: DataFrame, path: str, route_col: str = "route") -> None:
    """Write each route to its own folder (``route=main``, ``route=side``)."""
    df.write.mode("errorifexists").partitionBy(route_col).parquet(path)
