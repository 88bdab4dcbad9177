"""Writing documents to a search index in bulk requests.

Each micro-batch is turned into bulk requests of at most ``bulk_size`` actions,
sent from the executors (``foreachPartition``), never through the driver.
An action is either ``index`` (new document, optional id) or ``update`` with
``doc_as_upsert`` (one document per id, replaced on every write).

The transport is pluggable. :class:`BulkFileTransport` stores the requests of a
partition in one newline-delimited JSON file named by batch and partition, so a
replayed batch rewrites the same files; :func:`read_index` folds the stored
requests into the index's current documents.
"""

from __future__ import annotations

import itertools
import json
import os
import re
from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_BULK_SIZE = 10


class BulkFileTransport:
    """Stores bulk requests as NDJSON files under ``root/index``, with an empty line between requests.

    Files are written through ``pyarrow.fs``, so ``root`` may be a local path
    or a shared-storage URI that every executor can reach. Each file is
    written to a temporary name and moved into place, so a reader never sees
    half a file, and a replayed batch replaces its own files.
    """

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def send(self, index: str, batch_id: int, partition: int, requests: Iterable[str]) -> None:
        from pyarrow import fs as pafs

        # Hadoop writes local paths as file:/x, which is no URI for others.
        root = re.sub(r"^file:/+", "file:///", self.root)
        filesystem, base = pafs.FileSystem.from_uri(root if "://" in root else os.path.abspath(root))
        folder = f"{base}/{index}"
        filesystem.create_dir(folder, recursive=True)
        name = f"bulk-{batch_id:012d}-{partition:06d}.ndjson"
        tmp = f"{folder}/.{name}.tmp"
        with filesystem.open_output_stream(tmp) as out:
            for i, request in enumerate(requests):
                out.write(("\n" * bool(i) + request).encode("utf-8"))
        filesystem.move(tmp, f"{folder}/{name}")


class HttpBulkTransport:
    """Sends bulk requests to a search cluster's ``_bulk`` endpoint over HTTP.

    ``endpoint`` is the cluster URL; ``headers`` may carry authentication.
    Requests are retried on connection errors; a response reporting item
    errors raises, so the micro-batch fails and is replayed.
    """

    def __init__(self, endpoint: str, headers: dict[str, str] | None = None, retries: int = 3, timeout_s: float = 30.0):
        self.endpoint = endpoint.rstrip("/")
        self.headers = {"Content-Type": "application/x-ndjson", **(headers or {})}
        self.retries = retries
        self.timeout_s = timeout_s

    def send(self, index: str, batch_id: int, partition: int, requests: Iterable[str]) -> None:
        for request in requests:
            self._post(index, request)

    def _post(self, index: str, body: str) -> None:
        import time
        import urllib.request

        req = urllib.request.Request(f"{self.endpoint}/_bulk", data=body.encode("utf-8"), headers=self.headers, method="POST")
        for attempt in range(self.retries):
            try:
                with urllib.request.urlopen(req, timeout=self.timeout_s) as resp:
                    result = json.loads(resp.read().decode("utf-8"))
                if result.get("errors"):
                    raise RuntimeError(f"bulk request to {index} reported item errors")
                return
            except OSError:
                if attempt == self.retries - 1:
                    raise
                time.sleep(2**attempt)


def _bulk_lines(index: str, doc: dict, doc_id: str | None, upsert: bool) -> str:
    if upsert:
        action = {"update": {"_index": index, "_id": doc_id}}
        body = {"doc": doc, "doc_as_upsert": True}
    else:
        action = {"index": {"_index": index}} if doc_id is None else {"index": {"_index": index, "_id": doc_id}}
        body = doc
    return json.dumps(action, ensure_ascii=False) + "\n" + json.dumps(body, ensure_ascii=False) + "\n"


def bulk_writer(
    transport: BulkFileTransport | HttpBulkTransport,
    index: str,
    doc_columns: list[str],
    id_column: str | None = None,
    upsert: bool = False,
    bulk_size: int = DEFAULT_BULK_SIZE,
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function sending the batch's rows as bulk requests."""

    def bulk_requests(rows: Iterable) -> Iterator[str]:
        while some := list(itertools.islice(rows, bulk_size)):
            docs = [({c: row[c] for c in doc_columns}, None if id_column is None else row[id_column]) for row in some]
            yield "".join(_bulk_lines(index, doc, doc_id, upsert) for doc, doc_id in docs)

    def send_partition(batch_id: int) -> Callable[[Iterable], None]:
        def run(rows: Iterable) -> None:
            from pyspark import TaskContext

            rows = iter(rows)
            if (first := next(rows, None)) is not None:
                requests = bulk_requests(itertools.chain([first], rows))
                transport.send(index, batch_id, TaskContext.get().partitionId(), requests)

        return run

    def write(batch: DataFrame, batch_id: int) -> None:
        cols = list(dict.fromkeys(doc_columns + ([id_column] if id_column else [])))
        batch.select(*cols).foreachPartition(send_partition(batch_id))

    return write


def read_index(spark: SparkSession, root: str, index: str, doc_schema: str) -> DataFrame:
    """The documents of ``index`` after applying every stored bulk request in order.

    Documents without an id are kept one per action; documents with an id
    keep the last version written (by batch, partition and line).
    """
    requests = spark.read.option("lineSep", "\n\n").text(os.path.join(root, index))
    at = F.struct("_metadata.file_path", "_metadata.file_block_start", F.monotonically_increasing_id().alias("row"))
    lines = F.filter(F.split("value", "\n"), lambda line: line != "")
    requests = requests.select(at.alias("_file"), lines.alias("_lines")).where(F.size("_lines") > 1)
    actions = F.transform(
        F.sequence(F.lit(0), F.size("_lines") - 2, F.lit(2)),
        lambda i: F.struct(F.get("_lines", i).alias("_text"), F.get("_lines", i + 1).alias("_body")),
    )
    pairs = requests.select("_file", F.posexplode(actions).alias("_n", "_pair")).select("_file", "_n", "_pair.*")
    act = F.from_json("_text", "map<string, struct<_index: string, _id: string>>")
    pairs = pairs.select(
        "_file",
        "_n",
        F.map_values(act)[0]["_id"].alias("doc_id"),
        F.map_keys(act)[0].alias("_op"),
        "_body",
    )
    doc = F.when(F.col("_op") == "update", F.get_json_object("_body", "$.doc")).otherwise(F.col("_body"))
    docs = pairs.select("_file", "_n", "doc_id", F.from_json(doc, doc_schema).alias("_doc"))
    with_id = docs.where(F.col("doc_id").isNotNull())
    latest = with_id.groupBy("doc_id").agg(F.max_by("_doc", F.struct("_file", "_n")).alias("_doc"))
    no_id = docs.where(F.col("doc_id").isNull()).select("doc_id", "_doc")
    return latest.unionByName(no_id).select("doc_id", "_doc.*")
