"""Seeded hash keys for reproducible order.

Rows are ordered by ``md5(seed || ':' || key)`` as lower-case hex text, then by
the key itself. The order depends only on the data, never on partitioning, and
DuckDB computes the same key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from textmod.functions.lexicons import SEED


def seeded_hash(*keys: Column | str, seed: int = SEED) -> Column:
    """md5 of 'seed:k1:k2...' as 32 lower-case hex digits."""
    parts: list[Column] = [F.lit(f"{seed}")]
    for k in keys:
        parts.append(F.lit(":"))
        parts.append((F.col(k) if isinstance(k, str) else k).cast("string"))
    return F.md5(F.concat(*parts))


def hash_bucket(hex_hash: Column, digits: int = 4) -> Column:
    """Leading hex digits of a hash: a bucket that is monotone in hash order."""
    return F.substring(hex_hash, 1, digits)
