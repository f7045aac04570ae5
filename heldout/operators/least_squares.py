"""Least-squares fits from sufficient statistics.

Squared loss depends on the data only through n, the feature means, the
feature covariance, the feature-label covariance and the label variance.
``gram_stats`` computes them in a single Spark pass; every least-squares model
(exact OLS, ridge, lasso, elastic penalties, and even fixed-step gradient
descent on squared loss) is then solved on the driver from these d x d
numbers, so a sweep of models costs one pass over the data, not one per model
or per iteration.

Narrow inputs use Spark's numerically stable ``covar_pop`` aggregates; wide
inputs use one mean pass, then per-partition sums of mean-shifted values
computed with NumPy inside ``mapInPandas`` and added up by ``Summarizer``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heldout.operators.descent import Descent, LinearModel, penalised_update

NARROW = 16


@dataclass
class GramStats:
    """n, means, population covariances: S = cov(x, x), sxy = cov(x, y), syy = var(y)."""

    n: int
    mx: np.ndarray
    my: float
    S: np.ndarray
    sxy: np.ndarray
    syy: float

    @property
    def d(self) -> int:
        return len(self.mx)

    def scaled(self, low: np.ndarray, factor: np.ndarray) -> GramStats:
        """The statistics of ``(x - low) * factor`` and the same y."""
        return GramStats(self.n, (self.mx - low) * factor, self.my, self.S * np.outer(factor, factor),
                         self.sxy * factor, self.syy)

    def raw_xx(self) -> np.ndarray:
        """E[x x^T], the uncentred second moments."""
        return self.S + np.outer(self.mx, self.mx)

    def raw_xy(self) -> np.ndarray:
        return self.sxy + self.mx * self.my


def _moments(x_cols: Sequence[str], y: str) -> list[Column]:
    """Aggregates that ``_from_moments`` reads: count, means, then the covariances of each pair once."""
    cols = [F.col(c).cast("double") for c in [*x_cols, y]]
    return [F.count(F.lit(1)), *map(F.avg, cols), *[F.covar_pop(a, b) for a, b in combinations_with_replacement(cols, 2)]]


def _from_moments(values: Sequence[float | None], d: int) -> GramStats:
    if not values[0]:
        raise ValueError("least squares needs at least one row")
    numbers = np.array([0.0 if v is None else v for v in values[1:]], dtype=float)
    cov = np.zeros((d + 1, d + 1))
    upper = np.triu_indices(d + 1)
    cov[upper] = cov.T[upper] = numbers[d + 1:]
    return GramStats(int(values[0]), numbers[:d], float(numbers[d]), cov[:d, :d], cov[:d, d].copy(), float(cov[d, d]))


def _narrow_stats(df: DataFrame, x_cols: Sequence[str], y: str) -> GramStats:
    return _from_moments(df.agg(*_moments(x_cols, y)).first(), len(x_cols))


def gram_stats_by(df: DataFrame, x_cols: Sequence[str], y: str, by: str) -> dict[object, GramStats]:
    """The statistics of each group of ``by``, a column of few values such as the fold, in one pass."""
    rows = df.groupBy(by).agg(*_moments(x_cols, y)).collect()
    return {row[0]: _from_moments(row[1:], len(x_cols)) for row in rows}


def pooled(parts: Sequence[GramStats]) -> GramStats:
    """The statistics of all rows from those of disjoint parts."""
    n = sum(p.n for p in parts)
    means = np.array([[*p.mx, p.my] for p in parts])
    share = np.array([p.n / n for p in parts])
    mean = share @ means
    cov = sum(w * (np.block([[p.S, p.sxy[:, None]], [p.sxy[None, :], np.array([[p.syy]])]]) + np.outer(m - mean, m - mean))
              for w, p, m in zip(share, parts, means))
    return GramStats(n, mean[:-1], float(mean[-1]), cov[:-1, :-1], cov[:-1, -1].copy(), float(cov[-1, -1]))


def _wide_stats(df: DataFrame, x_cols: Sequence[str], y: str) -> GramStats:
    d = len(x_cols)
    means = df.agg(F.count(F.lit(1)), *[F.avg(F.col(c).cast("double")) for c in [*x_cols, y]]).first()
    n = int(means[0])
    if n == 0:
        raise ValueError("least squares needs at least one row")
    shift = np.array([float(v) for v in means[1:]])
    width = d + 1
    size = width * width

    def partial_sums(batches):
        acc = np.zeros(size + width + 1)
        for pdf in batches:
            z = pdf.to_numpy(dtype=float) - shift
            acc[:size] += (z.T @ z).ravel()
            acc[size:size + width] += z.sum(axis=0)
            acc[-1] += len(z)
        yield pd.DataFrame({"s": [acc.tolist()]})

    cols = [F.col(c).cast("double").alias(f"_c{i}") for i, c in enumerate([*x_cols, y])]
    parts = df.select(*cols).mapInPandas(partial_sums, "s array<double>")
    total = parts.select(Summarizer.sum(array_to_vector("s")).alias("t")).first()["t"].toArray()
    zz = total[:size].reshape(width, width)
    zs = total[size:size + width]
    m = total[-1]
    mean_z = zs / m
    cov = zz / m - np.outer(mean_z, mean_z)
    mu = shift + mean_z
    return GramStats(n, mu[:d], float(mu[d]), cov[:d, :d], cov[:d, d].copy(), float(cov[d, d]))


def gram_stats(df: DataFrame, x_cols: Sequence[str], y: str) -> GramStats:
    """Sufficient statistics of least squares over ``df`` (rows with nulls must be removed first)."""
    if len(x_cols) <= NARROW:
        return _narrow_stats(df, x_cols, y)
    return _wide_stats(df, x_cols, y)


def ols(stats: GramStats, rcond: float = 1e-12) -> LinearModel:
    """Exact least squares with an intercept; raises when the centred design is rank-deficient."""
    S = stats.S
    scale = max(float(np.max(np.abs(np.diag(S)))) if stats.d else 0.0, 1e-300)
    ev = np.linalg.eigvalsh(S / scale) if stats.d else np.array([1.0])
    if stats.d and (ev.min() <= rcond * ev.max() or ev.max() <= 0):
        raise np.linalg.LinAlgError("the design matrix is rank-deficient")
    w = np.linalg.solve(S, stats.sxy) if stats.d else np.zeros(0)
    return LinearModel("ols", w, stats.my - float(stats.mx @ w))


def ridge_sum(stats: GramStats, alpha: float) -> LinearModel:
    """Minimise sum((y - b - w.x)^2) + alpha |w|^2 with an unpenalised intercept."""
    A = stats.n * stats.S + alpha * np.eye(stats.d)
    w = np.linalg.solve(A, stats.n * stats.sxy)
    return LinearModel("ridge", w, stats.my - float(stats.mx @ w))


def elastic_mean(stats: GramStats, l1: float = 0.0, l2: float = 0.0, tol: float = 1e-15,
                 max_sweeps: int = 100000) -> LinearModel:
    """Minimise mean((y - b - w.x)^2)/2 + l1 |w|_1 + l2 |w|^2 / 2, intercept unpenalised.

    Coordinate descent on the covariance matrix (the data enter only through
    it), run until the largest weight change is below ``tol`` relative.
    """
    S, c = stats.S, stats.sxy
    d = stats.d
    w = np.zeros(d)
    diag = np.diag(S) + l2
    for _ in range(max_sweeps):
        biggest = 0.0
        for j in range(d):
            if diag[j] <= 0:
                continue
            rho = c[j] - S[j] @ w + S[j, j] * w[j]
            new = math.copysign(max(abs(rho) - l1, 0.0), rho) / diag[j]
            biggest = max(biggest, abs(new - w[j]))
            w[j] = new
        if biggest <= tol * max(1.0, float(np.max(np.abs(w))) if d else 1.0):
            break
    return LinearModel("elastic", w, stats.my - float(stats.mx @ w))


def descend_on_gram(stats: GramStats, spec: Descent, decay: bool = True, profile_intercept: bool = False) -> LinearModel:
    """Full-batch descent on squared loss, exactly as the per-pass job would run it.

    The step is ``spec.step / sqrt(t)`` when ``decay``, else the constant
    ``spec.step``.  With ``profile_intercept`` the intercept is set to its
    exact optimum for the current weights after every step (b = mean(y) -
    mean(x).w), so the weights descend on the centred covariance.
    """
    if spec.loss != "squared":
        raise ValueError("only squared loss can descend on sufficient statistics")
    if profile_intercept:
        w = np.zeros(stats.d)
        for t in range(1, spec.iterations + 1):
            eta = spec.step / math.sqrt(t) if decay else spec.step
            w = penalised_update(w, stats.S @ w - stats.sxy, eta, spec.penalty, spec.reg)
            if not np.all(np.isfinite(w)):
                raise ArithmeticError(f"descent diverged for {spec.name} at iteration {t}")
        return LinearModel(spec.name, w, stats.my - float(stats.mx @ w))
    xx, xy = stats.raw_xx(), stats.raw_xy()
    w = np.zeros(stats.d)
    b = 0.0
    for t in range(1, spec.iterations + 1):
        eta = spec.step / math.sqrt(t) if decay else spec.step
        g = xx @ w + stats.mx * b - xy
        gb = float(stats.mx @ w) + b - stats.my
        w = penalised_update(w, g, eta, spec.penalty, spec.reg)
        if spec.intercept:
            b = b - eta * gb
        if not (np.all(np.isfinite(w)) and math.isfinite(b)):
            raise ArithmeticError(f"descent diverged for {spec.name} at iteration {t}")
    return LinearModel(spec.name, w, b)
