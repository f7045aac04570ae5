"""Seeded hashes that place rows in splits independently of partitioning and row order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def split_key_text(seed: int, *keys: Column | str) -> Column:
    """The text ``'<seed>:<key>'`` (several keys joined by ':') that the split hash digests."""
    parts = [F.col(k) if isinstance(k, str) else k for k in keys]
    return F.concat_ws(":", F.lit(str(seed)), *[p.cast("string") for p in parts])


def hash32(seed: int, *keys: Column | str) -> Column:
    """First 8 hex digits of md5('<seed>:<key>') as an unsigned 32-bit integer (a bigint)."""
    return F.conv(F.substring(F.md5(split_key_text(seed, *keys)), 1, 8), 16, 10).cast("bigint")


def unit_hash(seed: int, *keys: Column | str) -> Column:
    """``hash32`` divided by 2^32: a value in [0, 1) fixed by seed and key alone."""
    return hash32(seed, *keys) / F.lit(TWO_POW_32)
