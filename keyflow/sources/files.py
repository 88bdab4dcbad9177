"""Text and CSV files as tables and streams.

* :func:`text_lines` reads files as one row per line (``value``), in batch or
  as a stream over a landing folder (new files become new lines);
* :func:`csv_table` exposes headerless CSV files as a typed, named table with
  a fixed schema (never inferred), in batch or as a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyflow.sinks.files import EXACT_CSV_READ_OPTIONS, unescaped


def text_lines(spark: SparkSession, path: str, stream: bool = False, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of the text files under ``path`` as column ``value`` (split at ``\\n`` only)."""
    if stream:
        reader = spark.readStream.option("lineSep", "\n")
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.text(path)
    return spark.read.option("lineSep", "\n").text(path)


def csv_table(
    spark: SparkSession,
    path: str,
    schema: str,
    view: str | None = None,
    stream: bool = False,
    options: dict[str, str] | None = None,
    escapes: bool = False,
) -> DataFrame:
    """Headerless CSV files read with ``schema``, optionally registered as ``view``.

    ``escapes`` tells that texts were escaped with :func:`keyflow.sinks.files.escaped`.
    """
    opts = {**EXACT_CSV_READ_OPTIONS, "mode": "PERMISSIVE", **(options or {})}
    reader = (spark.readStream if stream else spark.read).schema(schema).options(**opts)
    df = unescaped(reader.csv(path)) if escapes else reader.csv(path)
    if view:
        df.createOrReplaceTempView(view)
    return df
