"""Exact deduplication of whole texts with streaming state that never expires.

Each document arrives as a small record: its id, the SHA-256 digest of its text
and the file it lies in. A streaming aggregation keeps one state entry per
digest, on disk, for as long as its folder is kept: the largest id, where that
document lies and how many documents had the digest. A later call with the same
folder carries on from there. Digests that several documents share are checked
byte by byte; texts that differ after all are grouped by the texts themselves.

Everything runs on built-in expressions. Partial aggregation reduces a text that
a large part of all documents share before it crosses the network.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.tables import row_key, rows_with_keys, stored
from keyflow.session import new_run_dir, table_path

ARRIVALS = "doc_id long, row_key string, text_sha256 string, digest string, file string"
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # State is small per partition, so space is not reserved ahead.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
}

EXACT_COPIES_SQL = """
WITH t AS (
    SELECT doc_id, sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                    'abcdefghijklmnopqrstuvwxyz')) AS text_sha256
    FROM documents
)
SELECT doc_id,
       max(doc_id) OVER (PARTITION BY text_sha256) AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size,
       doc_id = max(doc_id) OVER (PARTITION BY text_sha256) AS kept,
       text_sha256
FROM t
"""


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which document with the same text stays."""
    return find_copies(spark.read.parquet(table_path(data_dir, "documents"))).drop("row_key")


def same_text(text: Column) -> Column:
    """``text`` with A-Z in lower case and nothing else changed; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def find_copies(
    docs: DataFrame, folder: str | None = None, digest: Callable[[Column], Column] = lambda sha256: sha256
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, keep_id, group_size, kept, text_sha256, row_key``.

    ``docs`` needs an integer ``doc_id`` and ``text``; other columns are
    ignored. Of equal texts the largest ``doc_id`` stays (null only where all
    ids are null). Rows that repeat both id and text of the one that stays are
    marked as kept too; ``without_copies`` leaves one of them. With a
    ``folder`` that an earlier call used, its documents are part of the
    result. ``digest`` derives the state's key from the SHA-256 digest.
    """
    spark = docs.sparkSession
    folder = folder or new_run_dir(spark, "exact_copies")
    arrivals = with_digests(docs, digest).drop("text")
    arrivals.write.mode("append").parquet(f"{folder}/arrivals")
    groups = update_state(spark, folder)
    members = spark.read.schema(ARRIVALS).parquet(f"{folder}/arrivals").join(groups, "digest")
    differing = stored(differing_texts(docs, digest), "exact_copies")
    if not differing.isEmpty():
        members = members.join(differing, "digest", "left_anti").unionByName(
            group_by_text(docs, digest, differing)
        )
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    return members.select("doc_id", "keep_id", "group_size", kept.alias("kept"), "text_sha256", "row_key")


def with_digests(docs: DataFrame, digest: Callable[[Column], Column]) -> DataFrame:
    """The columns of ``ARRIVALS`` and the text as it is compared."""
    texts = docs.select(
        F.col("doc_id").cast("long"),
        row_key(docs).alias("row_key"),
        same_text(F.col("text")).alias("text"),
        F.input_file_name().alias("file"),
    ).withColumn("text_sha256", F.sha2("text", 256))
    return texts.withColumn("digest", digest(F.col("text_sha256")))


def update_state(spark: SparkSession, folder: str) -> DataFrame:
    """Feed new arrivals to the state and return its entries: ``digest, keep_id, group_size, file``."""
    for setting, value in STATE_SETTINGS.items():
        spark.conf.set(setting, value)
    entries = (
        spark.readStream.schema(ARRIVALS)
        .parquet(f"{folder}/arrivals")
        .groupBy("digest")
        .agg(F.count("*").alias("group_size"), F.max(F.struct("doc_id", "file")).alias("keep"))
    )

    def save(changed: DataFrame, batch: int) -> None:
        changed.write.mode("overwrite").parquet(f"{folder}/entries/batch={batch}")

    query = (
        entries.writeStream.outputMode("update")
        .option("checkpointLocation", f"{folder}/state")
        .trigger(availableNow=True)
        .foreachBatch(save)
        .start()
    )
    query.awaitTermination()
    # An entry is written again whenever it changes, and its count only grows.
    latest = (
        spark.read.schema(entries.schema)
        .parquet(f"{folder}/entries")
        .groupBy("digest")
        .agg(F.max(F.struct("group_size", "keep")).alias("last"))
        .select("digest", "last.group_size", F.col("last.keep.doc_id").alias("keep_id"))
    )
    return stored(latest, "exact_copies")


def differing_texts(docs: DataFrame, digest: Callable[[Column], Column]) -> DataFrame:
    """Digests whose texts are not all the same, byte by byte."""
    texts = docs.select(same_text(F.col("text")).alias("text"))
    return (
        texts.groupBy(digest(F.sha2("text", 256)).alias("digest"))
        .agg(F.min("text").alias("first"), F.max("text").alias("last"))
        .filter("first <> last")
        .select("digest")
    )


def group_by_text(docs: DataFrame, digest: Callable[[Column], Column], digests: DataFrame) -> DataFrame:
    """The members of these digests, grouped by their texts."""
    texts = with_digests(docs, digest).join(digests, "digest", "left_semi")
    groups = texts.groupBy("text").agg(F.count("*").alias("group_size"), F.max("doc_id").alias("keep_id"))
    return texts.join(groups, "text").drop("text")


def without_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each text, all columns unchanged."""

    return rows_with_keys(docs, find_copies(docs).filter("kept").select("row_key"))
