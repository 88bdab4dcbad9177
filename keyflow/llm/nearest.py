"""Approximate nearest neighbours by cross-polytope hashing.

A pseudo-rotation (random signs and a fast Hadamard transform, three times over)
spreads each unit vector over all axes; its bucket is the signed axis it is nearest
to. Several rotations give several tables. A query looks into the buckets of its
``PROBES`` nearest signed axes in each table, and the candidates found there are
ranked by their exact inner product in double precision.

Vectors of uneven length are hashed in ranges of similar length, as one long vector
would otherwise push all others together. Ranges with few vectors are compared with
every query, and queries that find too few rows are compared with all vectors.

Equal vectors are indexed once, with the smallest ids that have them. A bucket with
many vectors or many queries is cut into blocks, so the size of a task is bounded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.llm.tables import stored
from keyflow.session import table_path

NEIGHBOURS = 20
TABLES = 4
# Share of all signed axes that a query looks into, per table. With four tables this
# finds over nine tenths of the nearest vectors even where vectors are spread evenly.
PROBED = 0.25
# Largest by smallest length within a range, and the most vectors of a range that
# every query is compared with.
RANGE = 1.25
FEW_VECTORS = 1000
BLOCK_ROWS = 20_000
SCORES_AT_A_TIME = 10_000_000

USABLE = (
    "embedding is not null and exists(embedding, x -> x <> 0)"
    " and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest vectors of every twentieth vector of ``embeddings``."""
    vectors = spark.read.parquet(table_path(data_dir, "embeddings"))
    return find_nearest(vectors, F.col("vec_id") % 20 == 0)


def find_nearest(vectors: DataFrame, is_query: Column, neighbours: int = NEIGHBOURS) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the nearest rows found for each query row.

    ``vectors`` has ``vec_id`` and ``embedding``, an array of numbers. Nearest is
    the largest inner product; ties go to the smaller ``vec_id``. A query is no
    neighbour of rows with its own id. Rows take no part if their id is null, if
    their vector is null, zero or holds a null or non-finite component, or if its
    length is not the most common one.
    """
    usable = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    usable = usable.filter("vec_id is not null").filter(USABLE)
    sizes = usable.groupBy(F.size("embedding").alias("size"))
    square = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x)
    common = sizes.agg(F.count("*").alias("n"), F.max(square).alias("most"), F.min(square).alias("least"))
    common = common.orderBy(F.desc("n"), "size").first()
    if common is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    usable = usable.filter(F.size("embedding") == common["size"])
    few = None
    if common["most"] > 1.001 * common["least"]:
        ranges = usable.groupBy(F.floor(F.log(square) / (2 * np.log(RANGE))).alias("range"))
        ranges = ranges.agg(F.approx_count_distinct(F.xxhash64("embedding")).alias("n"))
        few = np.array([row["range"] for row in ranges.filter(F.col("n") <= FEW_VECTORS).collect()], np.int64)
    rotations = Rotations(common["size"], few)
    same = Window.partitionBy("embedding").orderBy("vec_id")
    entries = (
        usable.withColumn("nth", F.row_number().over(same))
        .filter(F.col("nth") <= neighbours + 1)
        .groupBy("embedding")
        .agg(F.sort_array(F.collect_set("vec_id")).alias("ids"))
    )
    queries = usable.filter(is_query).dropDuplicates(["vec_id", "embedding"]).select("embedding", F.array("vec_id").alias("ids"))
    entries = stored(in_buckets(entries, rotations), "nearest")
    queries = stored(in_buckets(queries, rotations, max(1, int(PROBED * 2 * rotations.size))), "nearest")
    best = stored(best_rows(entries, queries, neighbours), "nearest")
    full = best.filter(F.size("all") == neighbours)
    lacking = queries.join(full, F.col("ids")[0] == F.col("query_id"), "left_anti")
    if not lacking.isEmpty():
        entries, lacking = (df.select("ids", "vector", F.lit(0).alias("bucket")).distinct() for df in (entries, lacking))
        best = full.union(best_rows(stored(entries, "nearest"), stored(lacking, "nearest"), neighbours))
    best = best.select("query_id", F.posexplode("all").alias("at", "one"))
    return best.select("query_id", (F.col("at") + 1).alias("rank"), "one.vec_id", "one.score")


def best_rows(entries: DataFrame, queries: DataFrame, neighbours: int) -> DataFrame:
    """``query_id, all``: the nearest rows that each query has in its buckets, in order."""
    entries, queries = in_blocks(entries, queries)
    block = ["bucket", "entry_block", "query_block"]
    found = queries.groupBy(*block).cogroup(entries.groupBy(*block)).applyInPandas(
        rank_block(neighbours), "query_id long, score double, vec_id long"
    )
    # A query gets a bounded number of rows from each of its buckets.
    best = found.groupBy("query_id").agg(F.collect_set(F.struct((-F.col("score")).alias("order"), "vec_id", "score")).alias("all"))
    return best.select("query_id", F.slice(F.sort_array("all"), 1, neighbours).alias("all"))


class Rotations:
    """Pseudo-rotations of vectors; if their lengths differ, one more axis evens out each range.

    With that axis the nearest of a range by angle are its largest by inner product.
    ``few`` has the ranges with few vectors, or is None if all lengths are alike.
    """

    def __init__(self, components: int, few: np.ndarray | None):
        self.components, self.few = components, few
        self.size = 1 << max(1, (components + (few is not None) - 1).bit_length())
        self.signs = np.random.default_rng(7).choice([-1.0, 1.0], (TABLES, 3, self.size))

    def ranges(self, vectors: np.ndarray) -> np.ndarray:
        """The number of each vector's range of lengths."""
        return np.floor(np.log((vectors**2).sum(1)) / (2 * np.log(RANGE))).astype(np.int64)

    def nearest_axes(self, vectors: np.ndarray, axes: int, is_query: bool) -> Iterator[np.ndarray]:
        """For each table, the ``axes`` signed axes nearest to each vector."""
        whole = np.zeros((len(vectors), self.size))
        whole[:, : self.components] = vectors
        if self.few is not None and not is_query:  # queries lie at zero on the extra axis
            longest = RANGE ** (2.0 * (self.ranges(vectors) + 1))
            whole[:, self.components] = np.sqrt(np.maximum(longest - (vectors**2).sum(1), 0))
        for signs in self.signs:
            turned = whole
            for sign in signs:
                turned = hadamard(turned * sign)
            both = np.concatenate([-turned, turned], axis=1)
            yield np.argpartition(both, axes - 1, axis=1)[:, :axes] if axes < both.shape[1] else (
                np.tile(np.arange(both.shape[1]), (len(both), 1))
            )


def hadamard(rows: np.ndarray) -> np.ndarray:
    """The fast Walsh-Hadamard transform of each row."""
    count, size = rows.shape
    step = 1
    while step < size:
        halves = rows.reshape(count, -1, 2, step)
        rows = np.stack([halves[:, :, 0] + halves[:, :, 1], halves[:, :, 0] - halves[:, :, 1]], axis=2)
        step *= 2
    return rows.reshape(count, size)


def in_buckets(vectors: DataFrame, rotations: Rotations, probes: int | None = None) -> DataFrame:
    """``ids, vector, bucket``: each vector in the buckets of its nearest axes.

    Queries have a number of ``probes`` for each table. All of them also look into
    one more bucket, which holds the vectors of ranges with few.
    """
    shared = 2 * rotations.size * TABLES

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("embedding").flatten().to_numpy().reshape(-1, rotations.components)
            axes = rotations.nearest_axes(rows, probes or 1, probes is not None)
            buckets = list(np.concatenate([2 * rotations.size * t + axis for t, axis in enumerate(axes)], axis=1).astype(np.int32))
            if rotations.few is not None:
                if probes is None:
                    alone = np.isin(rotations.ranges(rows), rotations.few)
                    buckets = [np.int32([shared]) if one else own for one, own in zip(alone, buckets)]
                else:
                    buckets = [np.append(own, np.int32(shared)) for own in buckets]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("ids"),
                    pa.array([row.tobytes() for row in rows], pa.binary()),
                    pa.array(buckets, pa.list_(pa.int32())),
                ],
                ["ids", "vector", "buckets"],
            )

    found = vectors.mapInArrow(hashed, "ids array<long>, vector binary, buckets array<int>")
    return found.select("ids", "vector", F.explode("buckets").alias("bucket"))


def in_blocks(entries: DataFrame, queries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both sides with the blocks of their bucket; every two blocks of a bucket meet once."""
    counts = [df.groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias(name)) for df, name in
              ((entries, "entry_blocks"), (queries, "query_blocks"))]
    blocks = F.broadcast(counts[0].join(counts[1], "bucket"))  # a row per bucket, TABLES times twice the axes at most
    own = F.xxhash64("ids")
    return (
        entries.join(blocks, "bucket").select(
            "bucket", "ids", "vector", F.pmod(own, "entry_blocks").alias("entry_block"),
            F.explode(F.expr("sequence(0, query_blocks - 1)")).alias("query_block"),
        ),
        queries.join(blocks, "bucket").select(
            "bucket", "ids", "vector", F.pmod(own, "query_blocks").alias("query_block"),
            F.explode(F.expr("sequence(0, entry_blocks - 1)")).alias("entry_block"),
        ),
    )


def rank_block(neighbours: int):
    """Function that ranks a block of vectors for a block of queries by exact inner product."""

    def matrix(vectors: pd.Series) -> np.ndarray:
        return np.frombuffer(b"".join(vectors), np.float64).reshape(len(vectors), -1)

    def rank(queries: pd.DataFrame, entries: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(entries):
            q, e = matrix(queries["vector"]), matrix(entries["vector"])
            query_ids = np.array([ids[0] for ids in queries["ids"]])
            id_counts = np.array([len(ids) for ids in entries["ids"]])
            id_starts = np.cumsum(id_counts) - id_counts
            all_ids = np.concatenate(list(entries["ids"]))
            step = max(1, SCORES_AT_A_TIME // len(e))
            for start in range(0, len(q), step):
                scores = q[start : start + step] @ e.T
                if len(e) > neighbours + 1:
                    last = np.partition(scores, -neighbours - 1, axis=1)[:, -neighbours - 1]
                    i, j = np.nonzero(scores >= last[:, None] - 1e-12 * np.abs(last[:, None]))
                else:
                    i, j = np.indices(scores.shape).reshape(2, -1)
                i += start
                # Summed one by one, so that a pair scores the same in every block.
                exact = (q[i] * e[j]).sum(1)
                copies = id_counts[j]
                nth = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
                rows = pd.DataFrame({
                    "query_id": np.repeat(query_ids[i], copies),
                    "score": np.repeat(exact, copies),
                    "vec_id": all_ids[np.repeat(id_starts[j], copies) + nth],
                })
                found.append(rows[rows["query_id"] != rows["vec_id"]])
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "score": [], "vec_id": []})

    return rank
