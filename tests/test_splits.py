"""Reproducible splits: SQL parity, partition invariance and exact training counts."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from heldout.operators.split import exact_split, random_split


def test_random_split_ignores_partitioning_and_other_rows(spark):
    df = spark.range(0, 2000).withColumnRenamed("id", "k")
    a = {r.k: r.part for r in random_split(df, ["k"], 11, 0.7).collect()}
    b = {r.k: r.part for r in random_split(df.repartition(7).orderBy(F.rand(3)), ["k"], 11, 0.7).collect()}
    c = {r.k: r.part for r in random_split(df.where("k % 3 = 0"), ["k"], 11, 0.7).collect()}
    assert a == b
    assert all(a[k] == v for k, v in c.items())
    share = sum(v == "train" for v in a.values()) / len(a)
    assert abs(share - 0.7) <= max(0.01, 3 * (0.21 / len(a)) ** 0.5)
    other = {r.k: r.part for r in random_split(df, ["k"], 12, 0.7).collect()}
    assert other != a


def brute_force_exact(ids, seed, fraction):
    def h(i):
        return int(hashlib.md5(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
    order = sorted(ids, key=lambda i: (h(i), i))
    k = int(fraction * len(ids))
    return set(order[:k])


def test_exact_split_counts_and_matches_brute_force(spark):
    ids = list(range(0, 3001, 3)) + [10 ** 12 + 5, -7]
    df = spark.createDataFrame([(i,) for i in ids], "k bigint")
    got = exact_split(df.repartition(5), "k", 4, 0.6).collect()
    train = {r.k for r in got if r.part == "train"}
    assert len(got) == len(ids)
    assert len(train) == int(0.6 * len(ids))
    assert train == brute_force_exact(ids, 4, 0.6)
    again = {r.k for r in exact_split(df.coalesce(1), "k", 4, 0.6).collect() if r.part == "train"}
    assert again == train


def test_exact_split_edges(spark):
    df = spark.createDataFrame([(1,), (2,)], "k bigint")
    assert {r.part for r in exact_split(df, "k", 0, 0.4).collect()} == {"test"}
    assert {r.part for r in exact_split(df, "k", 0, 1.0).collect()} == {"train"}
