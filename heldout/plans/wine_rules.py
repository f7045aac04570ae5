"""Metrics of fixed alcohol rules over all wine samples.

These jobs exercise the metric operators on a rule whose predictions need no
training: good wine (grade >= 6) is predicted by alcohol >= 10.5, the grade by
floor(alcohol - 4.5) clamped to 3..9, and the grade as a number by
5.85 + 0.45 (alcohol - 10.5).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heldout.functions.labels import threshold_label
from heldout.operators.metrics import (
    accuracy_expr, auc_hard_expr, auc_roc, auc_swapped_expr, binary_counts, error_rate_expr,
    mse_expr, r2_expr)
from heldout.sources.tables import read_table

# Rule constants: alcohol cut for a good wine, grade offset, and the linear grade rule.
GOOD_GRADE = 6
ALCOHOL_CUT = 10.5
GRADE_OFFSET = 4.5
GRADE_MIN, GRADE_MAX = 3, 9
LINEAR_BASE, LINEAR_SLOPE = 5.85, 0.45


def rule_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples with grade and alcohol present, with every rule's label and prediction."""
    wine = read_table(spark, data_dir, "wine_samples").select("quality", "alcohol")
    rows = wine.where(F.col("quality").isNotNull() & F.col("alcohol").isNotNull())
    grade_pred = F.least(F.greatest(F.floor(F.col("alcohol") - F.lit(GRADE_OFFSET)), F.lit(GRADE_MIN)),
                         F.lit(GRADE_MAX)).cast("int")
    return rows.select(
        "quality", "alcohol",
        threshold_label("quality", GOOD_GRADE).alias("label"),
        threshold_label("alcohol", ALCOHOL_CUT).alias("prediction"),
        F.col("quality").alias("actual"),
        grade_pred.alias("predicted"),
        (F.lit(LINEAR_BASE) + F.lit(LINEAR_SLOPE) * (F.col("alcohol") - F.lit(ALCOHOL_CUT))).alias("grade_hat"))


def rule_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """n scored rows, errors and error rate = errors / n (null for no rows)."""
    r = rule_rows(spark, data_dir)
    return r.agg(F.count(F.lit(1)).alias("n"),
                 F.count(F.when(F.col("label") != F.col("prediction"), 1)).alias("errors"),
                 error_rate_expr(F.col("label"), F.col("prediction")).alias("error_rate"))


def rule_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    r = rule_rows(spark, data_dir)
    return r.agg(F.count(F.lit(1)).alias("n"), accuracy_expr(F.col("label"), F.col("prediction")).alias("accuracy"))


def rule_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts per (actual grade, predicted grade), every cell of the 3..9 grid included."""
    r = rule_rows(spark, data_dir)
    counts = r.groupBy("actual", "predicted").agg(F.count(F.lit(1)).alias("count"))
    grades = F.sequence(F.lit(GRADE_MIN), F.lit(GRADE_MAX))
    seen_actual = r.select("actual").distinct()
    grid_actual = seen_actual.unionByName(
        r.sparkSession.range(1).select(F.explode(grades).alias("actual"))).distinct()
    grid = grid_actual.select("actual", F.explode(grades).alias("predicted"))
    return (grid.join(counts, ["actual", "predicted"], "left")
            .select("actual", "predicted", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")))


def rule_multiclass_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Micro-averaged precision of the predicted grade, which equals its accuracy."""
    r = rule_rows(spark, data_dir)
    return r.agg(F.count(F.lit(1)).alias("n"),
                 accuracy_expr(F.col("actual"), F.col("predicted")).alias("precision"))


def alcohol_auc_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC area of alcohol as a score for good wine, ties counting one half."""
    return auc_roc(rule_rows(spark, data_dir), "alcohol", "label")


def rule_auc_hard_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """(TPR + TNR)/2 from hard predictions, and the swapped-argument value (PPV + NPV)/2."""
    c = binary_counts(rule_rows(spark, data_dir), "label", "prediction")
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    return c.select(tp.cast("bigint").alias("tp"), fp.cast("bigint").alias("fp"),
                    fn.cast("bigint").alias("fn"), tn.cast("bigint").alias("tn"),
                    auc_hard_expr(tp, fp, fn, tn).alias("auc_hard"),
                    auc_swapped_expr(tp, fp, fn, tn).alias("auc_swapped"))


def rule_mse(spark: SparkSession, data_dir: str) -> DataFrame:
    r = rule_rows(spark, data_dir)
    return r.agg(F.count(F.lit(1)).alias("n"), mse_expr(F.col("quality").cast("double"), F.col("grade_hat")).alias("mse"))


def rule_r2(spark: SparkSession, data_dir: str) -> DataFrame:
    """1 - RSS/TSS of the linear grade rule; null when TSS is 0."""
    r = rule_rows(spark, data_dir)
    return r.agg(r2_expr(F.col("quality").cast("double"), F.col("grade_hat")).alias("r2"))


def metrics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rule metric in long form (model, variant, metric, value), computed in one pass plus the ROC area."""
    r = rule_rows(spark, data_dir)
    y, p = F.col("label"), F.col("prediction")
    q = F.col("quality").cast("double")
    tp = F.count(F.when((y == 1) & (p == 1), 1))
    fp = F.count(F.when((y == 0) & (p == 1), 1))
    fn = F.count(F.when((y == 1) & (p == 0), 1))
    tn = F.count(F.when((y == 0) & (p == 0), 1))
    wide = r.agg(
        error_rate_expr(y, p).alias("error_rate"),
        accuracy_expr(y, p).alias("accuracy"),
        auc_hard_expr(tp, fp, fn, tn).alias("auc_hard"),
        accuracy_expr(F.col("actual"), F.col("predicted")).alias("precision"),
        mse_expr(q, F.col("grade_hat")).alias("mse"),
        r2_expr(q, F.col("grade_hat")).alias("r2"))
    auc = auc_roc(r, "alcohol", "label").select(F.col("auc").alias("auc_roc"))
    names = ["error_rate", "accuracy", "auc_hard", "auc_roc", "precision", "mse", "r2"]
    both = wide.withColumn("_k", F.lit(0)).join(auc.withColumn("_k", F.lit(0)), "_k").drop("_k")
    return (both.select(*[F.col(n).cast("double").alias(n) for n in names])
            .withColumn("model", F.lit("alcohol_rule")).withColumn("variant", F.lit("all_rows"))
            .unpivot(["model", "variant"], names, "metric", "value"))


_RULE_ROWS_SQL = """
  SELECT quality, alcohol,
         CASE WHEN quality >= 6 THEN 1.0 ELSE 0.0 END AS label,
         CASE WHEN alcohol >= 10.5 THEN 1.0 ELSE 0.0 END AS prediction,
         quality AS actual,
         CAST(least(greatest(floor(alcohol - 4.5), 3), 9) AS INTEGER) AS predicted,
         5.85 + 0.45 * (alcohol - 10.5) AS grade_hat
  FROM wine_samples WHERE quality IS NOT NULL AND alcohol IS NOT NULL"""

# Reference SQL of the rule metrics (DuckDB dialect), used by the tests.
RULE_ERROR_RATE_SQL = f"""
WITH r AS ({_RULE_ROWS_SQL})
SELECT count(*)::BIGINT AS n, count(*) FILTER (WHERE label <> prediction)::BIGINT AS errors,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE label <> prediction))::DOUBLE / count(*) END AS error_rate
FROM r"""

RULE_ACCURACY_SQL = f"""
WITH r AS ({_RULE_ROWS_SQL})
SELECT count(*)::BIGINT AS n, avg(CASE WHEN label = prediction THEN 1.0 ELSE 0.0 END) AS accuracy FROM r"""

RULE_CONFUSION_MATRIX_SQL = f"""
WITH r AS ({_RULE_ROWS_SQL}),
grid AS (SELECT a.actual, p.predicted
         FROM (SELECT DISTINCT actual FROM r UNION SELECT range AS actual FROM range(3, 10)) a,
              (SELECT range AS predicted FROM range(3, 10)) p),
c AS (SELECT actual, predicted, count(*) AS n FROM r GROUP BY ALL)
SELECT grid.actual::INTEGER AS actual, grid.predicted::INTEGER AS predicted, coalesce(c.n, 0)::BIGINT AS count
FROM grid LEFT JOIN c ON grid.actual = c.actual AND grid.predicted = c.predicted"""

RULE_MULTICLASS_PRECISION_SQL = f"""
WITH r AS ({_RULE_ROWS_SQL})
SELECT count(*)::BIGINT AS n, avg(CASE WHEN actual = predicted THEN 1.0 ELSE 0.0 END) AS precision FROM r"""

ALCOHOL_AUC_ROC_SQL = f"""
WITH r AS ({_RULE_ROWS_SQL}),
pos AS (SELECT alcohol FROM r WHERE label = 1), neg AS (SELECT alcohol FROM r WHERE label = 0)
SELECT (SELECT count(*) FROM pos)::BIGINT AS n_pos, (SELECT count(*) FROM neg)::BIGINT AS n_neg,
       (SELECT sum(CASE WHEN pos.alcohol > neg.alcohol THEN 1.0 WHEN pos.alcohol = neg.alcohol THEN 0.5 ELSE 0 END)
        FROM pos, neg) / nullif((SELECT count(*) FROM pos) * (SELECT count(*) FROM neg), 0) AS auc"""

RULE_AUC_HARD_LABELS_SQL = f"""
WITH r AS ({_RULE_ROWS_SQL}),
c AS (SELECT count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
             count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
             count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
             count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn FROM r)
SELECT tp::BIGINT AS tp, fp::BIGINT AS fp, fn::BIGINT AS fn, tn::BIGINT AS tn,
       (tp::DOUBLE / nullif(tp + fn, 0) + tn::DOUBLE / nullif(tn + fp, 0)) / 2 AS auc_hard,
       (tp::DOUBLE / nullif(tp + fp, 0) + tn::DOUBLE / nullif(tn + fn, 0)) / 2 AS auc_swapped
FROM c"""

RULE_MSE_SQL = f"""
WITH r AS ({_RULE_ROWS_SQL})
SELECT count(*)::BIGINT AS n, avg((quality - grade_hat) ^ 2) AS mse FROM r"""

RULE_R2_SQL = f"""
WITH r AS ({_RULE_ROWS_SQL})
SELECT CASE WHEN var_pop(quality) <> 0 THEN 1 - avg((quality - grade_hat) ^ 2) / var_pop(quality) END AS r2 FROM r"""
