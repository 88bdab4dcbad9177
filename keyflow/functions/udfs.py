"""User-defined function surface: scalar, table, aggregate and table-aggregate.

These are the extension points for logic of one's own. The sample functions
below mirror built-in forms elsewhere in the package (the scaled string hash,
the lateral id split, the mean and the top-n per key), which stay the
defaults because they run inside the JVM; the Python versions exist to show
and test the plumbing, and all of them are vectorized or per-group, never a
row-at-a-time Python call in a hot path.

* scalar: a pandas UDF, callable inline and registered by name for SQL;
* table: a Python UDTF, callable inline and from SQL with ``LATERAL``;
* aggregate: a grouped-aggregate pandas UDF, usable in ``groupBy().agg`` and
  in SQL ``GROUP BY`` once registered;
* table aggregate: a function of one group's values returning several, which
  become rows of their own. It is a grouped-aggregate pandas UDF too, as these
  cost far less per group than ``applyInPandas``.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf, udtf

from keyflow.functions.hashing import DEFAULT_FACTOR, HASH_OFFSET

_MASK = (1 << 32) - 1


def _java_hash(s: str) -> int:
    units = np.frombuffer(s.encode("utf-16-be"), dtype=">u2")
    h = 0
    for u in units.tolist():
        h = (h * 31 + u) & _MASK
    return h


def scaled_hash_udf(factor: int = DEFAULT_FACTOR):
    """A pandas UDF: ``(hashCode(s) * factor - 10000)`` as a signed 32-bit int."""

    @pandas_udf("int")
    def scaled_hash(s: pd.Series) -> pd.Series:
        def one(x):
            if x is None:
                return None
            v = (_java_hash(x) * factor - HASH_OFFSET) & _MASK
            return v - (1 << 32) if v >= (1 << 31) else v

        return s.map(one).astype("Int32")

    return scaled_hash


def register_scaled_hash_udf(spark: SparkSession, name: str = "scaled_hash_udf", factor: int = DEFAULT_FACTOR) -> str:
    spark.udf.register(name, scaled_hash_udf(factor))
    return name


class SplitParts:
    """Every part of a string split at a separator, with its position and length.

    Empty parts at the end are dropped; the empty string gives one empty part.
    Wrap it with :func:`split_parts_udtf` to use it.
    """

    def eval(self, s: str, sep: str = "_"):
        if s is None:
            return
        parts = s.split(sep)
        while parts and parts[-1] == "" and len(parts) > 1:
            parts.pop()
        if parts == [""] and s != "":
            return
        for i, p in enumerate(parts):
            yield i, p, len(p)


def split_parts_udtf():
    """:class:`SplitParts` as a Python UDTF returning ``(pos, word, length)``."""
    return udtf(SplitParts, returnType="pos int, word string, length int")


def register_split_parts(spark: SparkSession, name: str = "split_parts") -> str:
    """Register the UDTF for SQL, e.g. ``FROM t, LATERAL split_parts(t.id, '_')``."""
    spark.udtf.register(name, split_parts_udtf())
    return name


def _mean(v: pd.Series) -> float:
    x = v.to_numpy(dtype="float64")
    return float(x.sum() / len(x)) if len(x) else None


def mean_udf():
    """A grouped-aggregate pandas UDF: mean of a group's values.

    Arrow hands nulls to pandas as NaN and Spark reads a NaN result back as
    null, so drop null and NaN values before applying it.
    """
    return pandas_udf(_mean, "double")


def register_mean_udf(spark: SparkSession, name: str = "mean_udf") -> str:
    spark.udf.register(name, mean_udf())
    return name


def top_n_udf(n: int = 2):
    """A grouped-aggregate pandas UDF: the ``n`` highest values of a group, highest first."""

    def top(v: pd.Series) -> list:
        x = v.to_numpy(dtype="float64")
        return np.sort(x[~np.isnan(x)])[::-1][:n].tolist()

    return pandas_udf(top, "array<double>")


def apply_top_n(df: DataFrame, key: str, value: str, n: int = 2) -> DataFrame:
    """The ``n`` highest values of each key as rows with their ``rank``; null keys are left out."""
    top = df.where(F.col(key).isNotNull()).groupBy(key).agg(top_n_udf(n)(F.col(value)).alias("_top"))
    return top.select(key, F.posexplode("_top").alias("_pos", value)).select(key, (F.col("_pos") + 1).alias("rank"), value)
