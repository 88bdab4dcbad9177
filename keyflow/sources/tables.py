"""Reading the input tables.

Every job names the columns it needs, so the Parquet scan reads only those
(``ReadSchema`` in the plan) and filters reach the scan as pushed predicates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from keyflow.session import table_path

# Schemas of the inputs, as the jobs expect them.
READING_LINES_SCHEMA = "msg_id bigint, arrived_at timestamp, source_host string, line string"
READINGS_SCHEMA = "line_no bigint, sensor_id string, ts_sec bigint, temp double"
READINGS_CSV_SCHEMA = "sensor_id string, ts_sec bigint, temp double"
TEXT_LINES_SCHEMA = "line_id bigint, file_name string, line_no int, line string"
PERSON_MESSAGES_SCHEMA = (
    "kafka_partition int, kafka_offset bigint, kafka_ts timestamp, msg_key string, value string"
)
PERSON_SCHEMA = "name string, age bigint, sex string"
STARTUP_MESSAGES_SCHEMA = "kafka_partition int, kafka_offset bigint, kafka_ts timestamp, value string"

SCHEMAS = {
    "reading_lines": READING_LINES_SCHEMA,
    "readings": READINGS_SCHEMA,
    "text_lines": TEXT_LINES_SCHEMA,
    "person_messages": PERSON_MESSAGES_SCHEMA,
    "person_store": PERSON_SCHEMA,
    "startup_messages": STARTUP_MESSAGES_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, name: str, columns: Sequence[str | Column] | None = None) -> DataFrame:
    """The Parquet table ``name`` of ``data_dir``, projected to ``columns``."""
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def register_view(df: DataFrame, name: str) -> str:
    """Expose ``df`` to SQL under ``name`` for this session."""
    df.createOrReplaceTempView(name)
    return name


# Files per micro-batch when streaming a table: a backlog (a replay or a
# backfill) is worked off in bounded batches instead of one huge one.
DEFAULT_FILES_PER_TRIGGER = 1000


def read_stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    columns: Sequence[str] | None = None,
    max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER,
) -> DataFrame:
    """The table ``name`` as a stream: each new file of the table becomes new rows.

    The stream watches ``data_dir`` and takes the files named like the table
    (``name.parquet``), so tables can be appended to by dropping files in.
    Files are taken oldest first, at most ``max_files_per_trigger`` per
    micro-batch.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(data_dir, name)
    if _is_local_file(path):
        # A one-file table: watch its folder, taking only this table's file.
        df = reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)
    else:
        df = reader.parquet(path)
    return df.select(*columns) if columns else df


def _is_local_file(path: str) -> bool:
    import os

    return "://" not in path and os.path.isfile(path)
