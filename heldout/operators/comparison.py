"""Held-out comparison of any ``pyspark.ml`` estimators on any labelled table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heldout.operators.split import TEST, TRAIN, random_split

# Losses over the test rows, as SQL aggregates of a row's label and prediction.
WRONG_CLASS = "avg(double(label != prediction))"
SQUARED_ERROR = "avg(pow(label - prediction, 2))"


def compare_models(table: DataFrame, keys: Sequence[str], target: Column, features: Column,
                   models: Mapping[str, Estimator], loss: str, seed: int = 11,
                   train_fraction: float = 0.6) -> list[tuple[str, int, int, float | None]]:
    """``(model, n_rows, n_test, loss)`` of each estimator on one shared split of ``table``.

    ``keys`` name a row for the split, ``features`` is an array of doubles, and
    estimators read the columns ``features`` and ``label``.  They only see
    training rows.  Without test rows the loss is null.
    """
    rows = random_split(table, keys, seed, train_fraction).select(
        "part", target.cast("double").alias("label"), array_to_vector(features).alias("features")).persist()
    sizes = dict(rows.groupBy("part").count().collect())
    train, test = rows.where(F.col("part") == TRAIN), rows.where(F.col("part") == TEST)
    losses = {name: model.fit(train).transform(test).agg(F.expr(loss)).first()[0] for name, model in models.items()}
    rows.unpersist()
    return [(name, sum(sizes.values()), sizes.get(TEST, 0), value) for name, value in losses.items()]
