"""Principal components: one distributed covariance pass, a d x d eigen decomposition on the driver.

The covariance is accumulated per partition with NumPy on mean-shifted Arrow
batches (``mapInPandas``) and summed by ``Summarizer``, so the data never
leaves the executors; only d x d numbers reach the driver, where
``numpy.linalg.eigh`` decomposes the symmetric matrix (robust where an SVD
iteration can fail to converge on singular covariances).  Each direction is
signed so that its entry of largest magnitude is positive.  Projections
``x V`` of the uncentred input are computed batch-wise by a vectorised pandas
UDF.

``fit_pca_blocks`` works on stored matrix blocks.  For wide rows, such as one-hot
features of many categories, it never forms the d x d matrix: a random subspace
a little larger than the wanted one is multiplied by the covariance, pass after
pass, until it holds the strongest directions.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from heldout.operators.blocks import Block, MatrixBlocks


@dataclass
class Projection:
    """Top-k principal directions (d x k, signs normalised), eigenvalues and explained shares."""

    directions: np.ndarray
    eigenvalues: np.ndarray
    explained: np.ndarray
    trace: float

    @property
    def k(self) -> int:
        return self.directions.shape[1]


def covariance(df: DataFrame, array_col: str) -> tuple[int, np.ndarray, np.ndarray]:
    """(n, mean, sample covariance with divisor n - 1) of an array<double> column without nulls."""
    first = df.select(Summarizer.metrics("mean", "count").summary(array_to_vector(F.col(array_col))).alias("s")).first()
    if first is None or first["s"] is None or first["s"]["count"] == 0:
        raise ValueError("covariance needs at least one row")
    mean = np.asarray(first["s"]["mean"].toArray(), dtype=float)
    d = len(mean)

    def partial(batches):
        acc = np.zeros(d * d + d + 1)
        for pdf in batches:
            if len(pdf) == 0:
                continue
            z = np.stack(pdf["v"].to_numpy()).astype(float) - mean
            acc[:d * d] += (z.T @ z).ravel()
            acc[d * d:d * d + d] += z.sum(axis=0)
            acc[-1] += len(z)
        yield pd.DataFrame({"s": [acc.tolist()]})

    parts = df.select(F.col(array_col).alias("v")).mapInPandas(partial, "s array<double>")
    total = parts.select(Summarizer.sum(array_to_vector("s")).alias("t")).first()["t"].toArray()
    n = int(round(total[-1]))
    zs = total[d * d:d * d + d]
    zz = total[:d * d].reshape(d, d)
    mz = zs / n
    cov = (zz - n * np.outer(mz, mz)) / max(n - 1, 1)
    return n, mean + mz, (cov + cov.T) / 2


def _signed(top: np.ndarray) -> np.ndarray:
    """Each direction with its entry of largest magnitude positive."""
    largest = top[np.argmax(np.abs(top), axis=0), np.arange(top.shape[1])]
    return top * np.where(largest < 0, -1.0, 1.0)


def _projection(matrix: np.ndarray, k: int, trace: float, basis: np.ndarray | None = None) -> Projection:
    """The top k eigenvectors of a symmetric matrix, which may be given in terms of a ``basis``."""
    values, vectors = np.linalg.eigh(matrix)
    order = np.argsort(values)[::-1][:k]
    top = vectors[:, order] if basis is None else basis @ vectors[:, order]
    return Projection(_signed(top), values[order], values[order] / trace if trace > 0 else np.zeros(k), trace)


def fit_pca(df: DataFrame, array_col: str, k: int) -> Projection:
    """Top-k principal directions of the array column (rows with nulls must be removed first)."""
    _, _, cov = covariance(df, array_col)
    if k > cov.shape[0]:
        raise ValueError(f"k = {k} exceeds the feature width {cov.shape[0]}")
    return _projection(cov, k, float(np.trace(cov)))


def fit_pca_blocks(blocks: MatrixBlocks, k: int, exact_width: int = 2000, tolerance: float = 1e-9, passes: int = 25,
                   seed: int = 11) -> Projection:
    """Top-k principal directions of the features in ``blocks``.

    Up to ``exact_width`` features the covariance is decomposed as it is.
    Beyond, subspace iteration stops when no variance of a direction changes by
    more than ``tolerance`` of the largest, or after ``passes``; directions of
    nearly equal variance may then still be mixed with each other.
    """
    d = blocks.width
    if k > d:
        raise ValueError(f"k = {k} exceeds the feature width {d}")

    def moments(parts: Iterator[Block]) -> np.ndarray:
        total = np.zeros(2 * d + 1)
        for block in parts:
            total[:d] += block.columns_times(np.ones((len(block.y), 1)))[:, 0]
            total[d:2 * d] += block.squares()
            total[-1] += len(block.y)
        return total

    sums = blocks.sums(2 * d + 1, moments)
    n = sums[-1]
    if not n:
        raise ValueError("covariance needs at least one row")
    mean = sums[:d] / n
    trace = float((sums[d:-1] - n * mean ** 2).clip(0).sum() / max(n - 1, 1))
    if d <= exact_width:
        def products(parts: Iterator[Block]) -> np.ndarray:
            return sum(((x - mean).T @ (x - mean) for block in parts for x, _ in block.dense()), np.zeros((d, d))).ravel()

        cov = blocks.sums(d * d, products).reshape(d, d) / max(n - 1, 1)
        return _projection((cov + cov.T) / 2, k, float(np.trace(cov)))

    basis = np.linalg.qr(np.random.default_rng(seed).normal(size=(d, min(d, 2 * k + 10))))[0]
    known = np.zeros(k)
    for _ in range(passes):
        def times_covariance(parts: Iterator[Block], basis: np.ndarray = basis) -> np.ndarray:
            shift, total = mean @ basis, np.zeros(basis.shape)
            for block in parts:
                scores = block.times(basis) - shift
                total += block.columns_times(scores) - np.outer(mean, scores.sum(axis=0))
            return total.ravel()

        image = blocks.sums(basis.size, times_covariance).reshape(basis.shape) / max(n - 1, 1)
        small = basis.T @ image
        found = _projection((small + small.T) / 2, k, trace, basis)
        if np.abs(found.eigenvalues - known).max() <= tolerance * max(found.eigenvalues[0], 1e-300):
            break
        known, basis = found.eigenvalues, np.linalg.qr(image)[0]
    return found


def project(proj: Projection, df: DataFrame, array_col: str, out_col: str) -> DataFrame:
    """Add ``out_col``: the k projections x V of the (uncentred) array column."""
    v = proj.directions

    @F.pandas_udf(ArrayType(DoubleType()))
    def times_v(x: pd.Series) -> pd.Series:
        if len(x) == 0:
            return pd.Series([], dtype=object)
        return pd.Series(list(np.stack(x.to_numpy()).astype(float) @ v))

    return df.withColumn(out_col, times_v(F.col(array_col)))
