"""Token files with random access to every id.

Ids are stored as directly addressable codes. Level 0 holds the lowest byte of
every id; an id that needs more bytes is continued on the next level. A bitmap
per level marks the continued ids, and a rank directory counts the marks before
each block of bits, so the place of an id on the next level is one count away.
Any id can be read with a few small reads, without decoding its neighbours.

Layout, all numbers little-endian: magic, then int64 counts (documents, ids,
levels); per document int64 id, uint8 null flag and int64 end; per level an int64
size, its bytes, its bitmap and an int64 rank per ``RANK_BITS`` bits.
"""

from __future__ import annotations

import io
import re
import uuid
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.llm.tables import read_table, small_batches, stored
from keyflow.llm.tokens import larger_batches, share_tokenizer, worker_encoder
from keyflow.session import new_run_dir

MAGIC = b"KFTOKEN1"
RANK_BITS = 512
END_ID = 1
IDS_PER_FILE = 4_000_000

FILES = "task int, file int, path string, documents long, ids long"
DOCUMENTS = "doc_id long, start long, n_tokens long, ids_crc32 long"


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all token ids of ``documents`` to token files and describe each document as read back."""
    docs = read_table(spark, data_dir, "documents")
    return read_documents(write_token_files(docs, f"{new_run_dir(spark, 'token_files')}/files"))


def write_token_files(docs: DataFrame, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write the ids of all documents in ascending ``doc_id`` order to files in ``folder``.

    ``docs`` needs an integer ``doc_id`` and ``text``; other columns are
    ignored. A null text counts as empty; every document ends with ``END_ID``.
    Null ids come first and rows with equal ids follow each other in text order.
    Returns the list of files with the number of ids before each (``start``).
    Only listed files count: a repeated task writes new files under new names.
    """
    small_batches(docs.sparkSession)
    shared = share_tokenizer(docs.sparkSession, tokenizer)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(shared)
        task = TaskContext.get().partitionId()
        doc_ids: list[int | None] = []
        texts: list[np.ndarray] = []
        held = files = 0

        def flush() -> pa.RecordBatch:
            path = f"{folder}/{task:06d}-{files:06d}-{uuid.uuid4().hex}.ids"
            store, name = open_store(path)
            store.create_dir(name.rsplit("/", 1)[0], recursive=True)
            with store.open_output_stream(name) as out:
                write_file(out, doc_ids, texts)
            row = {"task": task, "file": files, "path": path, "documents": len(doc_ids), "ids": held}
            return pa.RecordBatch.from_pylist([row], FILES_ARROW)

        for batch in larger_batches(batches):
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(batch.column("text").to_pylist())):
                doc_ids.append(doc_id)
                texts.append(np.append(ids, np.uint32(END_ID)))
                held += len(texts[-1])
                if held >= IDS_PER_FILE:
                    yield flush()
                    doc_ids, texts, held, files = [], [], 0, files + 1
        if doc_ids:
            yield flush()

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
    files = stored(ordered.sortWithinPartitions("doc_id", "text").mapInArrow(write, FILES), "token_files")
    earlier = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    in_task = Window.partitionBy("task").orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    tasks = files.groupBy("task").agg(F.sum("ids").alias("ids"))  # one row per task
    before = tasks.select("task", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("before"))
    start = F.col("before") + F.coalesce(F.sum("ids").over(in_task), F.lit(0))
    return files.join(before, "task").withColumn("start", start).drop("before")


FILES_ARROW = pa.schema(
    [("task", pa.int32()), ("file", pa.int32()), ("path", pa.string()), ("documents", pa.int64()), ("ids", pa.int64())]
)


def read_documents(files: DataFrame) -> DataFrame:
    """One row per document in the listed token files: its place, length and checksum of its ids."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
                with TokenFile(path) as file:
                    ids = file.ids(0, file.size).astype("<u4")
                    ends = file.ends.tolist()
                    begins = [0, *ends[:-1]]
                    checks = [zlib.crc32(ids[a:b]) for a, b in zip(begins, ends)]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(file.doc_ids, pa.int64(), mask=file.no_id),
                            pa.array(np.array(begins, np.int64) + start),
                            pa.array(np.diff(file.ends, prepend=0)),
                            pa.array(checks, pa.int64()),
                        ],
                        ["doc_id", "start", "n_tokens", "ids_crc32"],
                    )

    # A row is a whole file, so deal the short list out one by one.
    return files.select("path", "start").repartition(max(1, files.count())).mapInArrow(read, DOCUMENTS)


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``path`` and the path within it."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


def write_file(out, doc_ids: Sequence[int | None], texts: Sequence[np.ndarray]) -> None:
    """Write documents and their ids in the layout described above."""
    ids = np.concatenate([np.zeros(0, np.uint32), *texts])
    levels = encode_levels(ids)
    out.write(MAGIC)
    out.write(np.array([len(doc_ids), len(ids), len(levels)], "<i8").tobytes())
    out.write(np.array([x or 0 for x in doc_ids], "<i8").tobytes())
    out.write(np.array([x is None for x in doc_ids], np.uint8).tobytes())
    out.write(np.cumsum([len(x) for x in texts], dtype="<i8").tobytes())
    for low, marks, ranks in levels:
        out.write(np.array([len(low)], "<i8").tobytes())
        for part in (low, marks, ranks):
            out.write(part.tobytes())


def encode_levels(ids: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Bytes, continuation bitmap and rank directory of each level."""
    levels = []
    while len(ids):
        more = ids > 0xFF
        blocks = np.add.reduceat(more, np.arange(0, len(more), RANK_BITS), dtype="<i8")
        ranks = np.cumsum(blocks) - blocks
        levels.append(((ids & 0xFF).astype(np.uint8), np.packbits(more, bitorder="little"), ranks.astype("<i8")))
        ids = ids[more] >> 8
    return levels


class TokenFile:
    """An open token file: ``token(i)`` reads one id, ``ids(a, b)`` a range."""

    def __init__(self, source: str | bytes):
        if isinstance(source, bytes):
            self.file = io.BytesIO(source)
        else:
            store, name = open_store(source)
            self.file = store.open_input_file(name)
        if self.file.read(len(MAGIC)) != MAGIC:
            raise ValueError(f"not a token file: {source[:200]!r}")
        documents, self.size, levels = self._numbers(3)
        self.doc_ids = np.frombuffer(self.file.read(8 * documents), "<i8")
        self.no_id = np.frombuffer(self.file.read(documents), np.uint8).astype(bool)
        self.ends = np.frombuffer(self.file.read(8 * documents), "<i8")
        self.levels = []  # (start of bytes, of bitmap, of ranks)
        for _ in range(levels):
            (size,) = self._numbers(1)
            low = self.file.tell()
            marks = low + size
            ranks = marks + -(-size // 8)
            self.levels.append((low, marks, ranks))
            self.file.seek(ranks + 8 * -(-size // RANK_BITS))

    def __enter__(self) -> TokenFile:
        return self

    def __exit__(self, *_) -> None:
        self.file.close()

    def _numbers(self, count: int) -> list[int]:
        return np.frombuffer(self.file.read(8 * count), "<i8").tolist()

    def _read(self, at: int, size: int) -> bytes:
        self.file.seek(at)
        return self.file.read(size)

    def _rank(self, level: int, i: int) -> int:
        """Continued ids before position ``i`` of ``level``."""
        _, marks, ranks = self.levels[level]
        block, bits = divmod(i, RANK_BITS)
        if not bits and not i:
            return 0
        if not bits:  # the block may lie past the end of the directory
            block, bits = block - 1, RANK_BITS
        before = int.from_bytes(self._read(ranks + 8 * block, 8), "little")
        word = int.from_bytes(self._read(marks + block * RANK_BITS // 8, -(-bits // 8)), "little")
        return before + (word & ((1 << bits) - 1)).bit_count()

    def token(self, i: int) -> int:
        """The id at position ``i``."""
        if not 0 <= i < self.size:
            raise IndexError(i)
        value = 0
        for level, (low, marks, _) in enumerate(self.levels):
            value |= self._read(low + i, 1)[0] << 8 * level
            if not self._read(marks + i // 8, 1)[0] >> i % 8 & 1:
                break
            i = self._rank(level, i)
        return value

    def ids(self, start: int, end: int) -> np.ndarray:
        """The ids from position ``start`` up to ``end``."""
        return self._range(0, start, end) if end > start else np.zeros(0, np.uint32)

    def _range(self, level: int, start: int, end: int) -> np.ndarray:
        low, marks, _ = self.levels[level]
        values = np.frombuffer(self._read(low + start, end - start), np.uint8).astype(np.uint32)
        packed = np.frombuffer(self._read(marks + start // 8, -(-end // 8) - start // 8), np.uint8)
        more = np.unpackbits(packed, bitorder="little")[start % 8 :][: end - start].astype(bool)
        if more.any():
            first = self._rank(level, start)
            values[more] |= self._range(level + 1, first, first + int(more.sum())) << 8
        return values
