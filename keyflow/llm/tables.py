"""Reading corpus tables and keeping intermediate tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.session import new_run_dir, table_path

# Rows per Arrow batch handed to Python: texts can be long, so few at a time.
ROWS_PER_BATCH = 256


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` of ``data_dir``, with small Arrow batches for its texts."""
    small_batches(spark)
    return spark.read.parquet(table_path(data_dir, name))


def small_batches(spark: SparkSession) -> None:
    """Bound the memory of Python workers that are given whole texts."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_PER_BATCH)


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the shared folder and read back from there.

    Later steps read the result instead of repeating the work, and a lost
    executor costs only a new read.
    """
    path = f"{new_run_dir(df.sparkSession, job)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_key(docs: DataFrame) -> Column:
    """Tells rows of ``docs`` apart by id and text, also where ids repeat or are null."""
    return F.concat_ws(":", F.coalesce(docs["doc_id"].cast("string"), F.lit("none")), F.hex(F.xxhash64(docs["text"])))


def rows_with_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``row_key`` is in ``keys``; one of those that share a key."""
    rows = docs.select(row_key(docs).alias("row_key"), F.struct("*").alias("row"))
    return rows.dropDuplicates(["row_key"]).join(keys, "row_key", "left_semi").select("row.*")
