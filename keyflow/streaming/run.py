"""Running a streaming query over everything currently available.

Jobs here are real Structured Streaming queries: they read with
``readStream``, keep state in the checkpoint and write through a sink. For
replays, backfills and tests they run with the ``availableNow`` trigger, which
processes all input present at start (in rate-limited micro-batches) and then
stops, and can be restarted from the same checkpoint later.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (spills to disk instead of the JVM heap)."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


def run_available(writer: DataStreamWriter, checkpoint: str, name: str | None = None) -> None:
    """Start ``writer`` with ``availableNow`` and wait until all available input is processed."""
    w = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if name:
        w = w.queryName(name)
    query = w.start()
    try:
        query.awaitTermination()
    finally:
        if query.isActive:
            query.stop()


def run_with_timers(
    writer: DataStreamWriter, checkpoint: str, settle_s: float, interval: str = "1 second"
) -> None:
    """Run a query whose state has processing-time timeouts, then stop it.

    Such a query always has possible work (a timer may come due), so it never
    stops by itself. This waits until the input is consumed (a micro-batch
    that read rows, then one that read none), keeps the query running for
    ``settle_s`` seconds so pending timers fire, and stops it.
    """
    import time

    query = writer.option("checkpointLocation", checkpoint).trigger(processingTime=interval).start()
    start = time.time()
    try:
        seen_rows = drained = False
        while not drained and query.isActive:
            time.sleep(0.5)
            for p in query.recentProgress:
                if p["numInputRows"] > 0:
                    seen_rows = True
                elif seen_rows or time.time() - start > 30:
                    drained = True
        settle_until = time.time() + settle_s
        while query.isActive and time.time() < settle_until:
            time.sleep(0.5)
    finally:
        if query.isActive:
            query.stop()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")
