"""Ad-shot jobs: LIBSVM parsing against a plain Python parser, dense division, chi-square and k-means checks."""

from __future__ import annotations

import math
import re

import duckdb
import numpy as np
from pyspark.sql import functions as F

from heldout.plans import ads
from heldout.sources.libsvm import parse_libsvm

NUM = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def py_parse(line, width=4125):
    text = line[:-1] if line.endswith(" ") else line
    toks = text.split(" ")
    if not NUM.fullmatch(toks[0]):
        return (False, None, None, None)
    idx, val = [], []
    for t in toks[1:]:
        m = re.fullmatch(r"([0-9]{1,9}):(.*)", t)
        if not m or not NUM.fullmatch(m.group(2)):
            return (False, None, None, None)
        idx.append(int(m.group(1)))
        val.append(float(m.group(2)))
    if any(i < 1 or i > width for i in idx) or any(b <= a for a, b in zip(idx, idx[1:])):
        return (False, None, None, None)
    return (True, float(toks[0]), [i - 1 for i in idx], val)


def test_parse_made_up_lines(spark):
    # Made-up LIBSVM lines for the test, including malformed ones.
    lines = ["1 1:0.5 3:2", "+1 2:1e-3 ", "-1", "-1 ", "1 3:1 2:1", "1 1:nan", "1 0:1", "1 4126:1", "x 1:1",
             "1  2:1", "1 2:", "1 2:1 2:3", "-1 4125:-7.25"]
    df = spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "k int, line string")
    got = {r.k: tuple(r.p) for r in df.select("k", parse_libsvm(df.line, 4125).alias("p")).collect()}
    for i, l in enumerate(lines):
        exp = py_parse(l)
        g = got[i]
        assert g[0] == exp[0], l
        if exp[0]:
            assert g[1] == exp[1] and list(g[2]) == exp[2] and list(g[3]) == exp[3], l
        else:
            assert g[1:] == (None, None, None), l


def test_parse_odd_and_long_lines(spark):
    # Made-up LIBSVM lines for the test, including malformed, empty and very long ones.
    features = " ".join(f"{i}:{i / 8}" for i in range(1, 60_001))
    lines = ["", " ", " 1 1:1", "1 1:1  ", "1\t1:1", "1 1:1\n", "1 1:1 \n", "1 1:1:2", "1 :1", "1 1 2:1", "1 +1:1", "1 1.0:1", "1 1:1,5",
             "1 1234567890:1", "1 000000001:1", "1 1:1d", "1 1:0x1", "1 1:.5 2:5. 3:-.5E+2", ". 1:1", "1 1:.", "1e 1:1", "1:1 2:1",
             f"1 {features}", f"1 {features} ", f"1 {features} x", "1 7:" + "1" * 300 + "." + "0" * 50_000]
    df = spark.createDataFrame([*enumerate(lines), (-1, None)], "k int, line string")
    got = {r.k: tuple(r.p) for r in df.select("k", parse_libsvm(df.line, 60_000).alias("p")).collect()}
    assert got == {k: py_parse(line, 60_000) for k, line in enumerate(lines)} | {-1: (False, None, None, None)}


def test_lines_are_checked_once(spark):
    """Each use of the parsed columns would repeat a check that runs in a lambda function."""
    df = spark.createDataFrame([("1 1:2",)], "line string").select(parse_libsvm(F.col("line"), 9).alias("p"))
    plan = df.select("p.*")._jdf.queryExecution().optimizedPlan()
    assert not re.search(r"lambdafunction\([^)]*RLIKE", plan.toString())


def table(data_dir):
    return duckdb.sql(f"SELECT shot_id, libsvm FROM '{data_dir}/ad_shots.parquet'").fetchall()


def test_parse_table_and_dense_division(spark, odd):
    expected = {k: py_parse(l) for k, l in table(odd)}
    got = {r.shot_id: r for r in ads.ad_libsvm_parse(spark, odd).collect()}
    assert set(got) == set(expected)
    for k, e in expected.items():
        assert got[k].valid == e[0]
        if e[0]:
            assert list(got[k].indices) == e[2] and list(got[k].values) == e[3]
    dense = {r.shot_id: r.dense for r in ads.ad_vector_divide(spark, odd).collect()}
    assert set(dense) == {k for k, e in expected.items() if e[0]}
    for k, vec in dense.items():
        ref = np.zeros(4125)
        ref[expected[k][2]] = np.array(expected[k][3]) / 16
        assert list(vec) == list(ref)


def chisq_brute(rows, width):
    labels = sorted({y for y, _ in rows})
    n = len(rows)
    stats = []
    for j in range(width):
        col = [d.get(j, 0.0) for _, d in rows]
        cats = sorted(set(col))
        s = 0.0
        for c in cats:
            r = sum(1 for v in col if v == c)
            for y in labels:
                ny = sum(1 for yy, _ in rows if yy == y)
                o = sum(1 for (yy, _), v in zip(rows, col) if yy == y and v == c)
                e = r * ny / n
                s += (o - e) ** 2 / e
        stats.append(s)
    return stats


def test_chisq_selection_matches_brute_force(spark, sf0001):
    parsed = [py_parse(l) for _, l in table(sf0001)]
    rows = [(p[1], dict(zip(p[2], p[3]))) for p in parsed if p[0]]
    stats = chisq_brute(rows, 4125)
    order = sorted(range(4125), key=lambda j: (-round(stats[j], 6), j))[:30]
    got = sorted(ads.ad_chisq_select(spark, sf0001).collect(), key=lambda r: r["rank"])
    assert [r.feature_index - 1 for r in got] == order
    for r in got:
        assert math.isclose(r.statistic, stats[r.feature_index - 1], rel_tol=1e-9)


def test_kmeans_assign_and_cost_agree(spark, sf001):
    sel = {r.shot_id: np.array(r.selected) for r in ads.ad_scale_divide_select(spark, sf001).collect()}
    ids = sorted(sel)
    centres = np.stack([sel[i] for i in ids[:10]])
    assign = {r.shot_id: r for r in ads.ad_kmeans_assign(spark, sf001).collect()}
    total = 0.0
    for i in ids:
        d = ((centres - sel[i]) ** 2).sum(axis=1)
        assert assign[i].cluster == int(np.argmin(d))
        assert math.isclose(assign[i].distance, math.sqrt(d.min()), rel_tol=1e-9, abs_tol=1e-12)
        total += d.min()
    cost = ads.ad_kmeans_cost(spark, sf001).first()
    assert cost.n_rows == len(ids) and math.isclose(cost.cost, total, rel_tol=1e-9)


def test_libsvm_round_trip(spark, sf001):
    parsed = {r.shot_id: r for r in ads.ad_libsvm_parse(spark, sf001).collect() if r.valid}
    back = {r.shot_id: r for r in ads.ad_libsvm_roundtrip(spark, sf001).collect()}
    assert set(back) == set(parsed)
    for k, r in parsed.items():
        keep = [(i, v) for i, v in zip(r.indices, r["values"]) if v != 0]
        assert back[k].label == r.label
        assert list(zip(back[k].indices, back[k]["values"])) == keep


def test_select_cluster_law(spark, sf001):
    rows = {r.variant: r for r in ads.ad_select_cluster(spark, sf001).collect()}
    assert set(rows) == {"selected", "pca20"}
    assert all(r.test_cost >= 0 and r.n_test > 0 for r in rows.values())


def test_gaps_are_filled_with_zeros(spark):
    from heldout.functions.vectors import sparse_to_dense
    rows = [([0, 2], [8.0, 4.0]), ([], []), ([3], [2.0]), ([0, 1, 2, 3], [2.0, 2.0, 2.0, 2.0])]
    df = spark.createDataFrame(rows, "i array<int>, v array<double>").select(sparse_to_dense(F.col("i"), F.col("v"), 4, 2.0).alias("d"))
    assert [r.d for r in df.collect()] == [[4.0, 0, 2.0, 0], [0.0] * 4, [0, 0, 0, 1.0], [1.0] * 4]


def test_fitted_centres_cost_less_than_fixed_ones(spark, sf001):
    x = np.array([r.selected for r in ads.ad_scale_divide_select(spark, sf001).collect()])
    centres = np.array([r.center for r in sorted(ads.ad_kmeans_fit(spark, sf001).collect())])
    assert centres.shape == (10, 30)
    nearest = ((x[:, None] - centres) ** 2).sum(axis=2)
    assert nearest.min(axis=1).sum() < ads.ad_kmeans_cost(spark, sf001).first().cost
    moved = np.array([x[nearest.argmin(axis=1) == c].mean(axis=0) for c in np.unique(nearest.argmin(axis=1))])
    improved = ((x[:, None] - moved) ** 2).sum(axis=2).min(axis=1).sum()
    assert improved > 0.9 * nearest.min(axis=1).sum()  # another step would hardly help


def test_mixture_keeps_the_mean_and_the_second_moments(spark, sf001):
    """Both hold after every step of expectation maximisation, whatever the starting point."""
    x = np.array([r.selected for r in ads.ad_scale_divide_select(spark, sf001).collect()])
    values, directions = np.linalg.eigh(np.cov(x.T))
    parts = ads.ad_gmm_fit(spark, sf001).collect()
    weights, means = np.array([p.weight for p in parts]), np.array([p.mean for p in parts])
    covariances = np.array([p.covariance for p in parts])
    assert len(parts) == 5 and abs(weights.sum() - 1) < 1e-9
    spread = np.einsum("k,kij->ij", weights, covariances + means[:, :, None] * means[:, None, :])
    centre = weights @ means
    np.testing.assert_allclose(np.sort(np.linalg.eigvalsh(spread - np.outer(centre, centre))) * len(x) / (len(x) - 1), values[-20:],
                               rtol=1e-4, atol=1e-8)
    np.testing.assert_allclose((centre ** 2).sum(), ((x.mean(axis=0) @ directions[:, -20:]) ** 2).sum(), rtol=1e-4)


def test_libsvm_round_trip_stays_sparse(spark, tmp_path):
    # Made-up shots: a stored zero, the last feature, no features, and a broken line.
    lines = [(0, "1 1:0.5 3:0 4125:2"), (7, "-1"), (8, "1 2:x")]
    spark.createDataFrame(lines, "shot_id long, libsvm string").write.parquet(f"{tmp_path}/ad_shots.parquet")
    back = ads.ad_libsvm_roundtrip(spark, str(tmp_path))
    assert "UDF" not in back._jdf.queryExecution().optimizedPlan().toString()  # none that makes vectors dense
    assert sorted(tuple(r) for r in back.collect()) == [(0, 1.0, [0, 4124], [0.5, 2.0]), (7, -1.0, [], [])]
