"""Clustering through ``pyspark.ml``: k-means and Gaussian mixtures on array<double> columns."""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import GaussianMixture, KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def fit_kmeans(df: DataFrame, array_col: str, k: int, max_iter: int, seed: int) -> KMeansModel:
    """Euclidean k-means (k-means|| start, ``max_iter`` Lloyd iterations, one pass each)."""
    data = df.select(array_to_vector(F.col(array_col)).alias("_v"))
    return KMeans(featuresCol="_v", k=k, maxIter=max_iter, seed=seed).fit(data)


def fit_gmm(spark: SparkSession, df: DataFrame, array_col: str, k: int, seed: int) -> DataFrame:
    """Gaussian mixture fitted by EM; one row per component with weight, mean and covariance rows."""
    data = df.select(array_to_vector(F.col(array_col)).alias("_v"))
    model = GaussianMixture(featuresCol="_v", k=k, seed=seed).fit(data)
    gauss = model.gaussians
    rows = []
    for i, (w, g) in enumerate(zip(model.weights, gauss)):
        cov = np.asarray(g.cov.toArray())
        rows.append((i, float(w), [float(x) for x in g.mean.toArray()], [[float(x) for x in r] for r in cov]))
    return spark.createDataFrame(rows, "component int, weight double, mean array<double>, covariance array<array<double>>")
