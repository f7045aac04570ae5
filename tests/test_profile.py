"""Exact quantiles, box plots and histograms against NumPy on made-up columns with hot values and nulls."""

from __future__ import annotations

import random

import numpy as np

from heldout.operators.profile import boxplot_stats, column_summary, exact_order_stats, histogram


def test_box_plot_example(spark):
    df = spark.createDataFrame([(float(v),) for v in (1, 2, 3, 4, 5, 100)], "x double")
    r = boxplot_stats(df, ["x"]).first()
    assert (r.q1, r.median, r.q3, r.lower_whisker, r.upper_whisker, r.outliers) == (2.25, 3.5, 4.75, 1.0, 5.0, 1)


def test_exact_quantiles_match_numpy_with_hot_value(spark):
    rnd = random.Random(9)
    rows = []
    for g in ("u", "v"):
        for _ in range(3000):
            rows.append((g, 7.0 if rnd.random() < 0.34 else rnd.random() * 20))
    rows += [("u", None), ("w", 3.0)]
    df = spark.createDataFrame(rows, "g string, x double").where("x is not null")
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.99, 1.0]
    got = {(r.g, r.prob): r.quantile for r in exact_order_stats(df, ["g"], "x", probs).collect()}
    for g in ("u", "v", "w"):
        vals = np.array([x for gg, x in rows if gg == g and x is not None])
        for p in probs:
            assert abs(got[(g, p)] - np.quantile(vals, p)) < 1e-9


def test_histogram_constant_and_closed_last_bin(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, None), (11.0, 5.0)], "a double, b double")
    rows = {(r.column, r.bin): r for r in histogram(df, ["a", "b"], 10).collect()}
    assert sum(rows[("a", b)]["count"] for b in range(1, 11)) == 4
    assert [rows[("a", b)]["count"] for b in range(1, 11)] == [1, 1, 1, 0, 0, 0, 0, 0, 0, 1]
    assert rows[("b", 1)]["count"] == 3 and all(rows[("b", b)]["count"] == 0 for b in range(2, 11))
    assert rows[("b", 4)].bin_lo == rows[("b", 4)].bin_hi == 5.0


def test_column_summary_small_columns(spark):
    df = spark.createDataFrame([(1.0, 0.0), (None, 0.0)], "a double, b double")
    rows = {r.column: r for r in column_summary(df, ["a", "b"]).collect()}
    assert rows["a"].n == 1 and rows["a"].variance is None
    assert rows["b"].nonzeros == 0 and rows["b"].variance == 0.0


def test_histogram_counts_agree_with_its_own_edges(spark):
    values = [8.4 + 0.1 * k for k in range(66)] + [0.1 * k for k in range(84, 150)]
    rows = histogram(spark.createDataFrame([(x,) for x in values], "a double"), ["a"], 10).collect()
    for r in rows:
        inside = [x for x in values if r.bin_lo <= x and (x < r.bin_hi or r.bin == 10)]
        assert r["count"] == len(inside), r
