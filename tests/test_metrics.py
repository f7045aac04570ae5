"""Metric operators against brute-force computations on small made-up rows, ties and nulls included."""

from __future__ import annotations

import itertools
import random

from pyspark.sql import functions as F

from heldout.operators.metrics import auc_roc, binary_counts


def brute_auc(rows):
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    if not pos or not neg:
        return None
    total = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    return total / (len(pos) * len(neg))


def test_auc_example(spark):
    df = spark.createDataFrame([(0.1, 0.0), (0.4, 0.0), (0.4, 1.0), (0.8, 1.0)], "score double, label double")
    assert abs(auc_roc(df, "score", "label").first().auc - 0.875) < 1e-12


def test_auc_grouped_with_ties_nulls_and_one_class(spark):
    rnd = random.Random(5)
    rows = []
    for g in ("a", "b"):
        for _ in range(400):
            # A hot score shared by many rows, plus scattered ones.
            s = 0.5 if rnd.random() < 0.35 else round(rnd.gauss(0, 1), 2)
            rows.append((g, s, float(rnd.random() < 0.3 + 0.2 * (s > 0))))
    rows += [("a", None, 1.0), ("b", 0.3, None), ("c", 0.2, 1.0), ("c", 0.9, 1.0)]
    df = spark.createDataFrame(rows, "g string, score double, label double")
    got = {r.g: r for r in auc_roc(df, "score", "label", by=["g"]).collect()}
    for g in ("a", "b"):
        clean = [(s, y) for gg, s, y in rows if gg == g and s is not None and y is not None]
        assert abs(got[g].auc - brute_auc(clean)) < 1e-12
        assert got[g].n_pos == sum(1 for _, y in clean if y == 1)
    assert got["c"].auc is None


def test_binary_counts_sum_to_rows(spark):
    df = spark.createDataFrame([(1.0, 1.0), (1.0, 0.0), (0.0, 0.0), (0.0, 1.0), (0.0, 0.0)], "y double, p double")
    r = binary_counts(df, "y", "p").first()
    assert (r.tp, r.fp, r.fn, r.tn) == (1, 1, 1, 2)
    assert r.tp + r.fp + r.fn + r.tn == r.n
    acc = df.agg(F.avg((F.col("y") == F.col("p")).cast("double"))).first()[0]
    err = df.agg(F.avg((F.col("y") != F.col("p")).cast("double"))).first()[0]
    assert abs(acc + err - 1) < 1e-12
