"""Reproducible train/test splits.

Both splits hash ``'<seed>:<key>'`` with md5, so a row's part depends only on
the seed and its key: not on partitioning, row order or the other rows.

* ``random_split`` compares the hash with the cumulative weights: one
  projection, no shuffle, no action.
* ``exact_split`` puts exactly ``floor(f * N)`` rows in training.  It orders
  rows by (hash, key) and finds the k-th smallest by radix selection on the
  32-bit hash: one count per 16-bit hash prefix (at most 65,536 groups), one
  count per low 16 bits inside the chosen prefix, and a top-k over the rows
  sharing the chosen hash value (collisions only).  No global sort and no
  unpartitioned window; every step is a partial aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heldout.functions.hashing import hash32, unit_hash

TRAIN = "train"
TEST = "test"


def random_split(df: DataFrame, keys: Sequence[str], seed: int, train_fraction: float,
                 part_col: str = "part") -> DataFrame:
    """Add ``part``: 'train' when the unit hash of (seed, keys) is below ``train_fraction``."""
    if not 0.0 <= train_fraction <= 1.0:
        raise ValueError("train_fraction must lie in [0, 1]")
    h = unit_hash(seed, *keys)
    return df.withColumn(part_col, F.when(h < F.lit(float(train_fraction)), F.lit(TRAIN)).otherwise(F.lit(TEST)))


def _kth(counts: list[tuple[int, int]], k: int) -> tuple[int, int]:
    """Bucket holding the k-th (1-based) element of sorted bucket counts, and k within it."""
    seen = 0
    for bucket, n in sorted(counts):
        if seen + n >= k:
            return bucket, k - seen
        seen += n
    raise ValueError("k exceeds the number of rows")


def exact_split_threshold(df: DataFrame, key: str, seed: int, train_fraction: float):
    """(N, k, h*, key*) such that the k = floor(f N) smallest (hash, key) pairs are <= (h*, key*)."""
    h = hash32(seed, key)
    hashed = df.select(h.alias("_h"), F.col(key).alias("_k"))
    level1 = [(r[0], r[1]) for r in
              hashed.groupBy(F.shiftright("_h", 16).alias("_b")).count().collect()]
    n = sum(c for _, c in level1)
    k = int(train_fraction * n)
    if k == 0:
        return n, 0, None, None
    hi, k1 = _kth(level1, k)
    level2 = [(r[0], r[1]) for r in
              hashed.where(F.shiftright("_h", 16) == F.lit(hi))
              .groupBy(F.col("_h").bitwiseAND(F.lit(0xFFFF)).alias("_b")).count().collect()]
    lo, k2 = _kth(level2, k1)
    h_star = (hi << 16) | lo
    key_star = (hashed.where(F.col("_h") == F.lit(h_star)).select("_k")
                .orderBy("_k").limit(k2).agg(F.max("_k")).first()[0])
    return n, k, h_star, key_star


def exact_split(df: DataFrame, key: str, seed: int, train_fraction: float,
                part_col: str = "part") -> DataFrame:
    """Add ``part`` with exactly ``floor(train_fraction * N)`` 'train' rows; ``key`` must be unique."""
    if not 0.0 <= train_fraction <= 1.0:
        raise ValueError("train_fraction must lie in [0, 1]")
    _, k, h_star, key_star = exact_split_threshold(df, key, seed, train_fraction)
    if k == 0:
        return df.withColumn(part_col, F.lit(TEST))
    h = hash32(seed, key)
    train: Column = (h < F.lit(h_star)) | ((h == F.lit(h_star)) & (F.col(key) <= F.lit(key_star)))
    return df.withColumn(part_col, F.when(train, F.lit(TRAIN)).otherwise(F.lit(TEST)))
