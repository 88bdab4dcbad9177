"""A 32-bit polynomial string hash, bit-compatible with Java's ``String.hashCode``.

For a string of UTF-16 code units ``u_0 .. u_(n-1)``:
``h = sum(u_i * 31^(n-1-i)) mod 2^32``. The scaled form is
``(h * factor - 10000) mod 2^32`` read as a signed 32-bit integer.

``String.hashCode`` implements exactly this sum, so the fast path asks the JVM
for it through SQL ``java_method``. A portable form walks the UTF-16 code
units with ``aggregate`` over the hex digits of ``encode(s, 'UTF-16BE')``,
keeping the accumulator in 64-bit arithmetic reduced modulo 2^32. Both run in
the JVM without a Python worker. Spark's own ``hash`` is Murmur3 and gives
other values.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

TWO_32 = 1 << 32
TWO_31 = 1 << 31
# Offset subtracted after scaling the hash.
HASH_OFFSET = 10000
DEFAULT_FACTOR = 100


def _to_signed32(x: Column) -> Column:
    return F.when(x >= TWO_31, x - TWO_32).otherwise(x).cast("int")


def utf16_hash_unsigned(s: Column) -> Column:
    """``h`` in ``[0, 2^32)`` as bigint; null for a null string."""
    hx = F.hex(F.encode(s, "UTF-16BE"))
    n_units = F.length(hx) / 4
    units = F.sequence(F.lit(0), (n_units - 1).cast("int"))
    h = F.aggregate(
        units,
        F.lit(0).cast("bigint"),
        lambda acc, i: F.pmod(
            acc * 31 + F.conv(F.substring(hx, i * 4 + 1, 4), 16, 10).cast("bigint"),
            F.lit(TWO_32),
        ),
    )
    return F.when(s.isNull(), F.lit(None).cast("bigint")).when(n_units == 0, F.lit(0).cast("bigint")).otherwise(h)


def jvm_string_hash(s: Column) -> Column:
    """``String.hashCode`` computed by the JVM itself, through SQL ``java_method``.

    This is the fast path: one static call per row instead of a per-character
    lambda. It equals :func:`utf16_hash_unsigned` read as a signed int.
    """
    return F.when(s.isNotNull(), F.call_function("java_method", F.lit("java.util.Objects"), F.lit("hashCode"), s).cast("int"))


def string_hash(s: Column) -> Column:
    """Java ``String.hashCode`` of ``s`` as a signed int."""
    return jvm_string_hash(s)


def scaled_string_hash(s: Column, factor: int = DEFAULT_FACTOR) -> Column:
    """``(hashCode(s) * factor - 10000)`` in wrapping 32-bit arithmetic."""
    h = F.pmod(jvm_string_hash(s).cast("bigint"), F.lit(TWO_32))
    scaled = F.pmod(h * F.lit(factor % TWO_32) - HASH_OFFSET, F.lit(TWO_32))
    return _to_signed32(scaled)


def scaled_string_hash_portable(s: Column, factor: int = DEFAULT_FACTOR) -> Column:
    """The same value from plain SQL expressions, for engines that disallow ``java_method``."""
    h = utf16_hash_unsigned(s)
    scaled = F.pmod(h * F.lit(factor % TWO_32) - HASH_OFFSET, F.lit(TWO_32))
    return _to_signed32(scaled)


def scaled_hash_sql_body(factor: int = DEFAULT_FACTOR) -> str:
    """The scaled hash of a STRING parameter ``s`` as a Spark SQL expression."""
    f = factor % TWO_32
    h = f"pmod(CAST(java_method('java.util.Objects', 'hashCode', s) AS BIGINT), {TWO_32})"
    m = f"pmod(({h}) * {f} - {HASH_OFFSET}, {TWO_32})"
    return f"CASE WHEN s IS NULL THEN NULL ELSE CAST(CASE WHEN {m} >= {TWO_31} THEN {m} - {TWO_32} ELSE {m} END AS INT) END"


def register_scaled_hash_sql(spark: SparkSession, name: str = "scaled_hash", factor: int = DEFAULT_FACTOR) -> str:
    """Register ``name(s)`` as a SQL function with a JVM body.

    The body is a SQL user-defined function, so calls from SQL keep whole-stage
    code generation and need no Python worker.
    """
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING) RETURNS INT "
        f"RETURN {scaled_hash_sql_body(factor)}"
    )
    return name
