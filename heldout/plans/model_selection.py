"""Choosing models: a comparison over several tables, a penalty search, and transfer between channels."""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor, LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heldout.functions.labels import equals_label
from heldout.functions.vectors import sparse_to_dense
from heldout.operators.comparison import SQUARED_ERROR, WRONG_CLASS, compare_models
from heldout.operators.least_squares import GramStats, elastic_mean, gram_stats_by, pooled
from heldout.operators.metrics import auc_roc, error_rate_expr
from heldout.plans.common import wine_valid
from heldout.plans.songs import ERA_YEAR, valid_songs
from heldout.session import RunFolder
from heldout.sources.libsvm import parse_libsvm
from heldout.sources.tables import AD_WIDTH, CENSUS_NUMERIC, WINE_MEASUREMENTS, read_table


def heldout_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """A constant baseline, a linear model and a depth-5 tree on five tasks, by their loss on held-out rows.

    The loss is the share of wrong classes, or the mean squared error for the
    numeric targets.  The baseline is a tree without splits: the most common
    training class, or the training mean.
    """
    classifiers = {"baseline": DecisionTreeClassifier(maxDepth=0), "linear": LogisticRegression(regParam=0.01),
                   "tree": DecisionTreeClassifier(maxDepth=5, minInstancesPerNode=10)}
    regressors = {"baseline": DecisionTreeRegressor(maxDepth=0), "linear": LinearRegression(regParam=0.1),
                  "tree": DecisionTreeRegressor(maxDepth=5, minInstancesPerNode=10)}
    wine, songs = wine_valid(spark, data_dir), valid_songs(spark, data_dir)
    census = read_table(spark, data_dir, "census_records")
    measurements = F.array(*[F.col(c).cast("double") for c in WINE_MEASUREMENTS])
    numbers = F.array(*[F.col(c).cast("double") for c in CENSUS_NUMERIC])
    tasks = {
        "wine_good": (wine, ["sample_id"], F.col("quality") >= 6, measurements, classifiers, WRONG_CLASS),
        "wine_grade": (wine, ["sample_id"], F.col("quality"), measurements, regressors, SQUARED_ERROR),
        "song_era": (songs, ["song_id"], F.col("year") >= ERA_YEAR, F.col("features"), classifiers, WRONG_CLASS),
        "song_year": (songs, ["song_id"], F.col("year"), F.col("features"), regressors, SQUARED_ERROR),
        "census_income": (census, ["person_id"], equals_label("income", " >50K"), numbers, classifiers, WRONG_CLASS),
    }
    results = [(task, *result) for task, arguments in tasks.items() for result in compare_models(*arguments)]
    return spark.createDataFrame(results, "task string, model string, n_rows bigint, n_test bigint, loss double")


def squared_error(stats: GramStats, weights: np.ndarray, intercept: float) -> float:
    """Summed squared error of a linear model over the rows that ``stats`` describes."""
    bias = stats.my - intercept - float(weights @ stats.mx)
    return stats.n * (stats.syy - 2 * float(weights @ stats.sxy) + float(weights @ stats.S @ weights) + bias ** 2)


def wine_penalty_search(spark: SparkSession, data_dir: str, folds: int = 5,
                        penalties: tuple[float, ...] = (0.00001, 0.0001, 0.001, 0.01, 0.1)) -> DataFrame:
    """Cross-validated squared error of the wine grade's lasso for each penalty, the best one marked.

    One pass gathers each fold's sufficient statistics and bounds; scaling, fits
    and errors of all folds and penalties follow from these.  Measurements are
    min-max scaled with the bounds of the training folds.
    """
    rows = wine_valid(spark, data_dir).withColumn("fold", F.pmod("sample_id", F.lit(folds)))
    stats = gram_stats_by(rows, WINE_MEASUREMENTS, "quality", "fold")
    ranges = {row[0]: np.array(row[1:], dtype=float).reshape(-1, 2) for row in rows.groupBy("fold").agg(
        *[f(c) for c in WINE_MEASUREMENTS for f in (F.min, F.max)]).collect()}
    errors = dict.fromkeys(penalties, 0.0)
    for fold, held_out in stats.items():
        others = [k for k in stats if k != fold]
        if not others:
            raise ValueError("cross-validation needs rows in two folds at least")
        low = np.min([ranges[k][:, 0] for k in others], axis=0)
        width = np.max([ranges[k][:, 1] for k in others], axis=0) - low
        factor = np.divide(1.0, width, out=np.zeros_like(width), where=width > 0)
        train, test = pooled([stats[k] for k in others]).scaled(low, factor), held_out.scaled(low, factor)
        for penalty in penalties:
            model = elastic_mean(train, l1=penalty, tol=1e-13)
            errors[penalty] += squared_error(test, model.weights, model.intercept)
    n = sum(s.n for s in stats.values())
    best = min(penalties, key=lambda p: (errors[p], -p)) if n else None
    return spark.createDataFrame([(p, errors[p] / n if n else None, p == best) for p in penalties],
                                 "penalty double, cv_mse double, best boolean")


def ad_channel_transfer(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each channel, how well a commercial detector learnt on all other channels does on its shots.

    Logistic regression over the sparse features, standardised on the training
    channels.  ``test_error`` and ``auc`` are null where the other channels lack
    a class, ``auc`` also where the channel itself does.
    """
    run = RunFolder(spark, "ad_channel_transfer")
    parsed = read_table(spark, data_dir, "ad_shots").select("channel_id", parse_libsvm(F.col("libsvm"), AD_WIDTH).alias("p"))
    dense = parsed.where("p.valid").select("channel_id", (F.col("p.label") > 0).cast("double").alias("label"), array_to_vector(
        sparse_to_dense(F.col("p.indices"), F.col("p.values"), AD_WIDTH)).alias("dense"))
    sparse = VectorAssembler(inputCols=["dense"], outputCol="features").transform(dense)  # keeps the non-zero entries only
    shots = run.table(sparse.drop("dense"), "shots").persist()
    counts = shots.groupBy("channel_id").agg(F.count(F.lit(1)).alias("n_test"),
                                             F.sum("label").cast("long").alias("n_commercial"))
    sizes = {channel: (n, positive) for channel, n, positive in counts.collect()}
    scored = run.sub("scored")
    spark.createDataFrame([], "channel_id int, label double, prediction double, score double").write.parquet(f"{scored}/part=none")
    for channel in sizes:
        n, positive = (sum(size[i] for other, size in sizes.items() if other != channel) for i in (0, 1))
        if 0 < positive < n:
            model = LogisticRegression(regParam=0.1, maxIter=50).fit(shots.where(F.col("channel_id") != channel))
            model.transform(shots.where(F.col("channel_id") == channel)).select(
                "channel_id", "label", "prediction", vector_to_array("rawPrediction")[1].alias("score")
            ).write.parquet(f"{scored}/part={channel}")
    shots.unpersist()
    tested = spark.read.parquet(scored)
    errors = tested.groupBy("channel_id").agg(error_rate_expr(F.col("label"), F.col("prediction")).alias("test_error"))
    areas = auc_roc(tested, "score", "label", by=["channel_id"]).select("channel_id", "auc")
    names = read_table(spark, data_dir, "channels").select("channel_id", "channel_name")
    return (counts.join(names, "channel_id", "left").join(errors, "channel_id", "left").join(areas, "channel_id", "left")
            .select("channel_id", "channel_name", "n_test", "n_commercial", "test_error", "auc"))
