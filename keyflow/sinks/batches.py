"""Idempotent micro-batch output for ``foreachBatch``.

Every micro-batch is written to its own folder named by the batch id, with
overwrite. If a batch is replayed after a failure (``foreachBatch`` is
at-least-once), it rewrites the same folder instead of adding duplicates, so
the output as a whole is exactly once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def batch_folder_writer(path: str, fmt: str = "parquet") -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing batch ``n`` to ``{path}/batch_id=n``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").format(fmt).save(f"{path}/batch_id={batch_id}")

    return write


def read_batches(spark: SparkSession, path: str, schema: str, fmt: str = "parquet") -> DataFrame:
    """All batches written by :func:`batch_folder_writer` (with a ``batch_id`` column)."""
    return spark.read.schema(f"{schema}, batch_id long").format(fmt).load(path)
