"""Multinomial logistic regression with a fixed class count, through ``pyspark.ml``.

Spark infers the number of classes from the largest label unless the label
column carries nominal metadata; attaching it makes every class 0..k-1 exist
in the model whether or not it occurs in the training rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heldout.operators.assembly import assemble


def with_class_count(label: str, num_classes: int):
    """The label as a double column declared nominal with ``num_classes`` values."""
    meta = {"ml_attr": {"type": "nominal", "num_vals": num_classes, "name": label}}
    return F.col(label).cast("double").alias("_label", metadata=meta)


def fit_multinomial(df: DataFrame, x_cols: Sequence[str], label: str, num_classes: int,
                    max_iter: int = 200) -> LogisticRegressionModel:
    """Fit k-class logistic regression (intercepts, no penalty) on labels 0..k-1; other labels are an error."""
    bad = df.where(~F.col(label).between(0, num_classes - 1) | F.col(label).isNull()).limit(1).count()
    if bad:
        raise ValueError(f"labels must lie in 0..{num_classes - 1}")
    data = assemble(df.select(*x_cols, with_class_count(label, num_classes)), x_cols)
    lr = LogisticRegression(featuresCol="features", labelCol="_label", family="multinomial", maxIter=max_iter)
    return lr.fit(data)


def predict_class(model: LogisticRegressionModel, df: DataFrame, x_cols: Sequence[str]) -> DataFrame:
    """``df`` plus ``predicted``: the class of highest probability, as an int."""
    scored = model.transform(assemble(df, x_cols, "features"))
    return scored.withColumn("predicted", F.col("prediction").cast("int")).drop(
        "features", "rawPrediction", "probability", "prediction")
