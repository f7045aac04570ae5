"""Linear wine jobs checked against independent NumPy computations on the same rows."""

from __future__ import annotations

import duckdb
import numpy as np
import pytest

from heldout.plans import wine_linear
from heldout.sources.tables import WINE_MEASUREMENTS

FEATURES = list(WINE_MEASUREMENTS)


def valid_rows(data_dir):
    cond = " AND ".join(f"{c} IS NOT NULL" for c in [*FEATURES, "quality"])
    df = duckdb.sql(f"SELECT {', '.join(FEATURES)}, quality FROM '{data_dir}/wine_samples.parquet' WHERE {cond}").df()
    return df[FEATURES].to_numpy(float), df["quality"].to_numpy(float)


def std_bias(X):
    s = X.std(axis=0, ddof=1)
    Z = np.where(s > 0, X / np.where(s > 0, s, 1), 0.0)
    return np.hstack([Z, np.ones((len(X), 1))])


def minmax(X):
    lo, hi = X.min(0), X.max(0)
    return np.where(hi > lo, (X - lo) / np.where(hi > lo, hi - lo, 1), 0.0)


def descent(A, y, loss, penalty, lam, step, iters):
    w = np.zeros(A.shape[1])
    s = 2 * y - 1
    for t in range(1, iters + 1):
        m = A @ w
        if loss == "hinge":
            r = np.where(s * m < 1, -s, 0.0)
        elif loss == "logistic":
            r = 1 / (1 + np.exp(-m)) - y
        else:
            r = m - y
        g = (r[:, None] * A).mean(0)
        e = step / np.sqrt(t)
        if penalty == "none":
            w = w - e * g
        elif penalty in ("l2", "ridge"):
            w = (1 - e * lam) * w - e * g
        else:
            u = w - e * g
            w = np.sign(u) * np.maximum(0, np.abs(u) - e * lam)
    return w


def weights(df, key_cols=("penalty",)):
    out = {}
    for r in df.collect():
        d = r.asDict()
        out.setdefault(tuple(d[k] for k in key_cols), {})[d["feature"]] = d["weight"]
    return out


@pytest.mark.parametrize("loss,job", [("hinge", wine_linear.wine_svm_gd), ("logistic", wine_linear.wine_logistic_gd)])
def test_classifier_descent_matches_numpy(spark, sf001, loss, job):
    X, q = valid_rows(sf001)
    A, y = std_bias(X), (q >= 6).astype(float)
    got = weights(job(spark, sf001))
    for pen, lam in [("none", 0.0), ("l1", 0.1), ("l2", 0.01)]:
        w = descent(A, y, loss, pen, lam, 1.0, 20)
        np.testing.assert_allclose([got[(pen,)][f] for f in [*FEATURES, "bias"]], w, rtol=1e-9, atol=1e-12)


def test_linear_descent_matches_numpy(spark, sf001):
    X, q = valid_rows(sf001)
    A = std_bias(X)
    got = weights(wine_linear.wine_linear_gd(spark, sf001))
    for pen, lam in [("none", 0.0), ("ridge", 0.01), ("lasso", 0.01)]:
        w = descent(A, q, "squared", pen, lam, 0.5, 20)
        np.testing.assert_allclose([got[(pen,)][f] for f in [*FEATURES, "bias"]], w, rtol=1e-7)


def test_ols_matches_lstsq(spark, sf001):
    X, q = valid_rows(sf001)
    A = np.hstack([X, np.ones((len(X), 1))])
    sol = np.linalg.lstsq(A, q, rcond=None)[0]
    got = weights(wine_linear.wine_ols(spark, sf001), ())[()]
    np.testing.assert_allclose([got[f] for f in [*FEATURES, "intercept"]], sol, rtol=1e-6, atol=1e-9)


def test_ridge_matches_closed_form(spark, sf001):
    X, q = valid_rows(sf001)
    Z = minmax(X)
    Zc, qc = Z - Z.mean(0), q - q.mean()
    w = np.linalg.solve(Zc.T @ Zc + 0.5 * np.eye(Z.shape[1]), Zc.T @ qc)
    b = q.mean() - Z.mean(0) @ w
    got = weights(wine_linear.wine_ridge(spark, sf001), ())[()]
    np.testing.assert_allclose([got[f] for f in [*FEATURES, "intercept"]], [*w, b], rtol=1e-8, atol=1e-10)


def test_lasso_meets_optimality_conditions(spark, sf001):
    X, q = valid_rows(sf001)
    Z = minmax(X)
    got = weights(wine_linear.wine_lasso(spark, sf001), ())[()]
    w = np.array([got[f] for f in FEATURES])
    b = got["intercept"]
    resid = q - b - Z @ w
    grad = -(Z * resid[:, None]).mean(0)
    assert abs(resid.mean()) < 1e-8
    for gj, wj in zip(grad, w):
        if abs(wj) > 1e-9:
            assert abs(gj + 1e-5 * np.sign(wj)) < 1e-7
        else:
            assert abs(gj) <= 1e-5 + 1e-7


def test_logistic_exact_meets_optimality_conditions(spark, sf001):
    X, q = valid_rows(sf001)
    A, y = std_bias(X), (q >= 6).astype(float)
    got = weights(wine_linear.wine_logistic_exact(spark, sf001))
    for pen in ("none", "l2", "l1"):
        w = np.array([got[(pen,)][f] for f in [*FEATURES, "bias"]])
        p = 1 / (1 + np.exp(-(A @ w)))
        g = (A * (p - y)[:, None]).mean(0)
        if pen == "none":
            np.testing.assert_allclose(g, 0, atol=1e-8)
        elif pen == "l2":
            np.testing.assert_allclose(g + 0.01 * w, 0, atol=1e-8)
        else:
            for gj, wj in zip(g, w):
                assert abs(gj + 0.01 * np.sign(wj)) < 1e-8 if wj != 0 else abs(gj) <= 0.01 + 1e-8


def test_logistic_c_meets_optimality_conditions(spark, sf001):
    X, q = valid_rows(sf001)
    Z, y = minmax(X), (q >= 6).astype(float)
    got = weights(wine_linear.wine_logistic_c(spark, sf001))
    for pen in ("l2", "l1"):
        w = np.array([got[(pen,)][f] for f in FEATURES])
        b = got[(pen,)]["intercept"]
        p = 1 / (1 + np.exp(-(Z @ w + b)))
        g = (Z * (p - y)[:, None]).sum(0)
        assert abs((p - y).sum()) < 1e-7
        if pen == "l2":
            np.testing.assert_allclose(g + w, 0, atol=1e-7)
        else:
            for gj, wj in zip(g, w):
                assert abs(gj + np.sign(wj)) < 1e-7 if wj != 0 else abs(gj) <= 1 + 1e-7


def test_intercept_classifiers_beat_majority(spark, sf001):
    _, q = valid_rows(sf001)
    y = (q >= 6).astype(float)
    majority = max(y.mean(), 1 - y.mean())
    rows = wine_linear.wine_sgd_classifiers(spark, sf001).collect()
    assert {(r.loss, r.penalty) for r in rows} == {(a, b) for a in ("hinge", "log") for b in ("l2", "l1", "none")}
    assert all(r.accuracy >= majority - 0.02 for r in rows)


def test_intercept_regressors_near_ols(spark, sf001):
    X, q = valid_rows(sf001)
    Z = minmax(X)
    A = np.hstack([Z, np.ones((len(Z), 1))])
    sol = np.linalg.lstsq(A, q, rcond=None)[0]
    r2_ols = 1 - ((q - A @ sol) ** 2).sum() / ((q - q.mean()) ** 2).sum()
    rows = {r.penalty: r.r2 for r in wine_linear.wine_sgd_regressors(spark, sf001).collect()}
    assert set(rows) == {"l2", "l1", "default"}
    assert all(0.9 * r2_ols <= v <= r2_ols + 1e-12 for v in rows.values())
