"""Decision trees through ``pyspark.ml``, with a node table read from the saved model.

Spark grows the tree level by level: each level is one distributed pass that
aggregates binned split statistics per node, so the data never leaves the
executors; only the tree (at most 2^(depth+1) - 1 nodes) reaches the driver.
All features are treated as continuous.
"""

from __future__ import annotations

from pyspark.ml.classification import DecisionTreeClassificationModel, DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heldout.session import RunFolder


def _vectors(df: DataFrame, array_col: str) -> DataFrame:
    """``df`` with its features as ML vectors; a column of such vectors, sparse ones too, is taken as it is."""
    if isinstance(df.schema[array_col].dataType, VectorUDT):
        return df.withColumn("_features", F.col(array_col))
    return df.withColumn("_features", array_to_vector(F.col(array_col)))


def fit_tree_classifier(df: DataFrame, array_col: str, label: str, max_depth: int = 5, max_bins: int = 32,
                        seed: int = 11) -> DecisionTreeClassificationModel:
    """Gini tree of a 0/1 label over a feature column of arrays or ML vectors."""
    data = _vectors(df.select(array_col, F.col(label).cast("double").alias("_label")), array_col)
    est = DecisionTreeClassifier(featuresCol="_features", labelCol="_label", impurity="gini",
                                 maxDepth=max_depth, maxBins=max_bins, seed=seed)
    return est.fit(data)


def fit_tree_regressor(df: DataFrame, array_col: str, label: str, max_depth: int = 5, max_bins: int = 32,
                       seed: int = 11) -> DecisionTreeRegressionModel:
    """Variance-impurity regression tree over a feature column of arrays or ML vectors."""
    data = _vectors(df.select(array_col, F.col(label).cast("double").alias("_label")), array_col)
    est = DecisionTreeRegressor(featuresCol="_features", labelCol="_label", impurity="variance",
                                maxDepth=max_depth, maxBins=max_bins, seed=seed)
    return est.fit(data)


def tree_predict(model, df: DataFrame, array_col: str, probability: bool = False) -> DataFrame:
    """``df`` plus ``prediction`` (and ``p1``, the leaf's share of class 1, when ``probability``)."""
    scored = model.setFeaturesCol("_features").setPredictionCol("_prediction").transform(_vectors(df, array_col))
    out = scored.withColumn("prediction", F.col("_prediction"))
    if probability:
        out = out.withColumn("p1", vector_to_array(F.col(model.getProbabilityCol()))[1])
    drop = [c for c in ("_features", "_prediction", "rawPrediction", "probability") if c in out.columns]
    return out.drop(*drop)


def tree_nodes(spark: SparkSession, model, run: RunFolder, name: str = "tree") -> DataFrame:
    """One row per node: node_id (pre-order, root 0), depth, parent_id, 1-based feature, threshold
    (rows with value <= threshold go left), is_leaf, n_rows, n_positive (classifiers) and prediction."""
    path = run.sub(name)
    model.save(path)
    data = spark.read.parquet(f"{path}/data")
    rows = data.select("id", "prediction", "impurityStats", "rawCount", "leftChild", "rightChild",
                       F.col("split.featureIndex").alias("fi"),
                       F.col("split.leftCategoriesOrThreshold").alias("thr")).collect()
    # A depth-limited tree has at most 2^(depth+1) - 1 nodes, so this walk is model-sized.
    by_id = {r["id"]: r for r in rows}
    depth = {0: 0}
    parent = {0: None}
    for nid in sorted(by_id):
        r = by_id[nid]
        for child in (r["leftChild"], r["rightChild"]):
            if child is not None and child >= 0:
                depth[child] = depth[nid] + 1
                parent[child] = nid
    out = []
    for nid in sorted(by_id):
        r = by_id[nid]
        leaf = r["leftChild"] is None or r["leftChild"] < 0
        stats = r["impurityStats"] or []
        n_pos = int(round(stats[1])) if isinstance(model, DecisionTreeClassificationModel) and len(stats) > 1 else None
        out.append((int(nid), int(depth[nid]), parent[nid], None if leaf else int(r["fi"]) + 1,
                    None if leaf else float(r["thr"][0]), bool(leaf), int(r["rawCount"]), n_pos,
                    float(r["prediction"])))
    schema = ("node_id int, depth int, parent_id int, feature int, threshold double, is_leaf boolean, "
              "n_rows bigint, n_positive bigint, prediction double")
    return spark.createDataFrame(out, schema)
