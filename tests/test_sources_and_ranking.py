"""Text files read as numbered lines, and the chi-square ranking against a plain computation."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from heldout.operators.chisq import chi_square_statistics
from heldout.sources.libsvm import parse_libsvm


def test_chi_square_of_many_classes(spark):
    draw = np.random.default_rng(4)
    x = draw.integers(0, 4, (400, 6)) * (draw.random((400, 6)) < 0.4)
    x[:, 4], x[:, 5] = 2, 0  # constant features
    x[:, 3] = 1 + x[:, 3] % 2  # never zero
    y = draw.integers(0, 40, 400)
    x[:, 0] = np.where(y < 5, y, 0)
    rows = [([j for j in range(6) if r[j]], [float(v) for v in r if v], float(c)) for r, c in zip(x, y)]
    table = spark.createDataFrame([*rows, ([0], [9.0], None)], "indices array<int>, values array<double>, label double")
    found = {r[0]: r[1] for r in chi_square_statistics(spark, table, "indices", "values", "label", 6).collect()}
    for j in range(6):
        observed = np.array([[np.sum((x[:, j] == v) & (y == c)) for c in np.unique(y)] for v in np.unique(x[:, j])])
        expected = observed.sum(axis=1, keepdims=True) * observed.sum(axis=0) / len(y)
        assert np.isclose(found[j + 1], ((observed - expected) ** 2 / expected).sum(), rtol=1e-10, atol=1e-10)


def test_chi_square_counts_entries_once(spark):
    # A repeated row, a stored zero, a missing value, no features, no label, and a class without features.
    rows = [([0, 1], [1.0, 5.0], 1.0), ([0, 1], [1.0, 5.0], 1.0), ([0, 2], [0.0, 3.0], -1.0), ([1], [None], -1.0), ([], [], 2.0),
            (None, None, 1.0), ([2], [3.0], None), ([1, 2], [-5.0, 3.0], 1.0)]
    stats = chi_square_statistics(spark, spark.createDataFrame(rows, "i array<int>, v array<double>, y double"), "i", "v", "y", 4)
    assert stats._jdf.queryExecution().optimizedPlan().toString().count("Generate inline") == 1
    x = np.array([[1, 5, 0], [1, 5, 0], [0, 0, 3], [0, 0, 0], [0, 0, 0], [0, 0, 0], [0, -5, 3]])
    y = np.array([1, 1, -1, -1, 2, 1, 1])
    found = {r[0]: r[1] for r in stats.collect()}
    for j in range(3):
        observed = np.array([[np.sum((x[:, j] == v) & (y == c)) for c in np.unique(y)] for v in np.unique(x[:, j])])
        expected = observed.sum(axis=1, keepdims=True) * observed.sum(axis=0) / len(y)
        assert np.isclose(found[j + 1], ((observed - expected) ** 2 / expected).sum(), rtol=1e-11)
    assert found[4] == 0


def test_infinite_numbers_are_no_libsvm_values(spark):
    lines = {"1 1:2.5 3:1e3": True, "1 1:1e999": False, "-1e999 1:2": False, "1": True, "1 2:1 2:1": False, "x 1:1": False}
    table = spark.createDataFrame([(x,) for x in lines], "line string")
    found = table.select("line", parse_libsvm(F.col("line"), 3)["valid"]).collect()
    assert {r[0]: r[1] for r in found} == lines
