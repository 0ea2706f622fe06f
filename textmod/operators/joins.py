"""Joins of a large table to a keyed lookup table.

A lookup side is broadcast only after it has been measured: one small
aggregate counts its rows and string bytes. Beyond the bound, both sides are
salted, so a key that holds a large share of the large side is spread over
many tasks instead of landing in one."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType

# Broadcast bounds of a lookup table: rows and bytes of its strings and arrays.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 64 * 1024 * 1024
# Salts of the large side when the lookup table is too large to broadcast.
SALT_BUCKETS = 64


def held_bytes(value: Column, kind: DataType) -> Column:
    """Bytes that a string or an array takes; other values count as none, since the bound of rows covers them."""
    if isinstance(kind, StringType):
        size = F.octet_length(value).cast("long")
    elif isinstance(kind, ArrayType) and isinstance(kind.elementType, (StringType, ArrayType)):
        size = F.aggregate(value, F.lit(0).cast("long"), lambda total, v: total + 8 + held_bytes(v, kind.elementType))
    elif isinstance(kind, ArrayType):
        size = 8 * F.size(value).cast("long")
    else:
        size = F.lit(0).cast("long")
    return F.coalesce(F.greatest(size, F.lit(0)), F.lit(0).cast("long"))


def measure(df: DataFrame) -> tuple[int, int]:
    """(rows, bytes of strings and arrays) of ``df`` in one aggregate."""
    size = sum((held_bytes(F.col(f.name), f.dataType) for f in df.schema.fields), F.lit(0))
    row = df.agg(F.count(F.lit(1)).alias("n"), F.sum(size).alias("b")).first()
    return int(row["n"]), int(row["b"] or 0)


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES) -> bool:
    rows, size = measure(df)
    return rows <= max_rows and size <= max_bytes


def lookup_join(big: DataFrame, small: DataFrame, on: Sequence[str], how: str = "inner",
                salt_buckets: int = SALT_BUCKETS) -> DataFrame:
    """Join ``big`` to ``small`` on ``on`` (``how`` is inner or left).

    A measured-small lookup side is broadcast, so the large side is not
    shuffled at all. Otherwise every lookup row is replicated over
    ``salt_buckets`` salts and each large row picks one salt from a hash of
    its own columns; a hot key then spreads over that many tasks."""
    on = list(on)
    if fits_broadcast(small):
        return big.join(F.broadcast(small), on, how)
    salts = F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1)))
    salted_small = small.withColumn("_salt", salts)
    salted_big = big.withColumn("_salt", F.pmod(F.xxhash64(*big.columns), F.lit(salt_buckets)))
    return salted_big.join(salted_small, [*on, "_salt"], how).drop("_salt")
