"""Linear models of wine on all valid samples: descent weights, exact optima and training fit.

Descent jobs reproduce fixed-step full-batch training (features divided by
their sample standard deviation, a constant bias feature, no intercept).
Exact jobs solve least squares from one pass of sufficient statistics, and
logistic regression with ``pyspark.ml`` to convergence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heldout.operators.descent import Descent, LinearModel, fit_descent, fit_descent_standardized
from heldout.operators.least_squares import descend_on_gram, elastic_mean, gram_stats, ols, ridge_sum
from heldout.operators.newton import fit_logistic_newton_many
from heldout.operators.metrics import accuracy_expr
from heldout.operators.scale import min_max, minmax_expr
from heldout.plans.common import feature_names, std_scaled_columns, wine_good_label, wine_valid, x_names
from heldout.sources.tables import WINE_MEASUREMENTS

# Penalty strengths of the descent sweeps: L2 0.01 and L1 0.1 for classifiers, 0.01 for regressors.
CLASSIFIER_L2, CLASSIFIER_L1 = 0.01, 0.1
REGRESSOR_L2, REGRESSOR_L1 = 0.01, 0.01


def weights_table(spark: SparkSession, rows: list[tuple], columns: list[str]) -> DataFrame:
    """A small DataFrame of fitted weights (model-sized: one row per weight)."""
    schema = ", ".join(f"{c} {'double' if c == 'weight' else 'string'}" for c in columns)
    return spark.createDataFrame(rows, schema)


def _model_rows(prefix: tuple, model: LinearModel, names: list[str], intercept_name: str | None = None):
    rows = [(*prefix, n, float(w)) for n, w in zip(names, model.weights)]
    if intercept_name is not None:
        rows.append((*prefix, intercept_name, float(model.intercept)))
    return rows


def _std_bias_features(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = wine_good_label(wine_valid(spark, data_dir))
    xcols = std_scaled_columns(rows, WINE_MEASUREMENTS, bias=True)
    return rows.select("sample_id", "quality", "label", *xcols)


def _descent_weights(spark: SparkSession, data_dir: str, loss: str) -> DataFrame:
    feats = _std_bias_features(spark, data_dir).persist()
    names = x_names(len(WINE_MEASUREMENTS) + 1)
    specs = [Descent("none", loss, "none", 0.0, 1.0, 20),
             Descent("l1", loss, "l1", CLASSIFIER_L1, 1.0, 20),
             Descent("l2", loss, "l2", CLASSIFIER_L2, 1.0, 20)]
    models = fit_descent(feats, names, "label", specs)
    feats.unpersist()
    fnames = feature_names(WINE_MEASUREMENTS)
    rows = [r for s in specs for r in _model_rows((s.name,), models[s.name], fnames)]
    return weights_table(spark, rows, ["penalty", "feature", "weight"])


def wine_svm_gd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hinge-loss descent weights of good wine: 20 steps of 1/sqrt(t), penalties none, L1 0.1, L2 0.01."""
    return _descent_weights(spark, data_dir, "hinge")


def wine_logistic_gd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic-loss descent weights of good wine: 20 steps of 1/sqrt(t), penalties none, L1 0.1, L2 0.01."""
    return _descent_weights(spark, data_dir, "logistic")


def wine_linear_gd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares descent weights of the grade: 20 steps of 0.5/sqrt(t); plain, ridge and lasso.

    Squared loss is trained from sufficient statistics (one pass); a weight
    that stops being finite is an error.
    """
    feats = _std_bias_features(spark, data_dir)
    names = x_names(len(WINE_MEASUREMENTS) + 1)
    stats = gram_stats(feats, names, "quality")
    specs = [Descent("none", "squared", "none", 0.0, 0.5, 20),
             Descent("ridge", "squared", "l2", REGRESSOR_L2, 0.5, 20),
             Descent("lasso", "squared", "l1", REGRESSOR_L1, 0.5, 20)]
    fnames = feature_names(WINE_MEASUREMENTS)
    rows = [r for s in specs for r in _model_rows((s.name,), descend_on_gram(stats, s), fnames)]
    return weights_table(spark, rows, ["penalty", "feature", "weight"])


def wine_ols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact least squares of the grade on the 11 raw measurements with an intercept."""
    stats = gram_stats(wine_valid(spark, data_dir), list(WINE_MEASUREMENTS), "quality")
    rows = _model_rows((), ols(stats), list(WINE_MEASUREMENTS), "intercept")
    return weights_table(spark, rows, ["feature", "weight"])


def minmax_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid samples with measurements min-max scaled over these rows (0 for a constant column)."""
    rows = wine_good_label(wine_valid(spark, data_dir))
    bounds = min_max(rows, [F.col(c) for c in WINE_MEASUREMENTS])
    return rows.select("sample_id", "quality", "label",
                       *[minmax_expr(F.col(c), lo, hi).alias(c) for c, (lo, hi) in zip(WINE_MEASUREMENTS, bounds)])


def wine_ridge(spark: SparkSession, data_dir: str, alpha: float = 0.5) -> DataFrame:
    """Exact ridge (RSS + 0.5 |w|^2, intercept unpenalised) on min-max scaled measurements."""
    stats = gram_stats(minmax_rows(spark, data_dir), list(WINE_MEASUREMENTS), "quality")
    rows = _model_rows((), ridge_sum(stats, alpha), list(WINE_MEASUREMENTS), "intercept")
    return weights_table(spark, rows, ["feature", "weight"])


def wine_lasso(spark: SparkSession, data_dir: str, alpha: float = 0.00001) -> DataFrame:
    """Lasso (RSS/(2n) + 0.00001 |w|_1, intercept unpenalised) on min-max scaled measurements."""
    stats = gram_stats(minmax_rows(spark, data_dir), list(WINE_MEASUREMENTS), "quality")
    rows = _model_rows((), elastic_mean(stats, l1=alpha), list(WINE_MEASUREMENTS), "intercept")
    return weights_table(spark, rows, ["feature", "weight"])


def wine_logistic_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Converged no-intercept logistic regression on scaled measurements plus a penalised bias feature.

    Objective: mean log-loss plus 0.005 |w|^2 (l2), 0.01 |w|_1 (l1) or nothing (none); solved by
    Newton passes.  Separable classes (no finite optimum without a penalty) make the job fail.
    """
    feats = _std_bias_features(spark, data_dir).persist()
    names = x_names(len(WINE_MEASUREMENTS) + 1)
    fnames = feature_names(WINE_MEASUREMENTS)
    problems = [(p, 0.01 if p == "l1" else 0.0, 0.01 if p == "l2" else 0.0) for p in ("none", "l1", "l2")]
    fitted = fit_logistic_newton_many(feats, names, "label", problems, intercept=False)
    rows = [r for p, _, _ in problems for r in _model_rows((p,), fitted[p], fnames)]
    feats.unpersist()
    return weights_table(spark, rows, ["penalty", "feature", "weight"])


def wine_logistic_c(spark: SparkSession, data_dir: str, c: float = 1.0) -> DataFrame:
    """Logistic regression with inverse penalty C on min-max scaled measurements, intercept unpenalised.

    Summed log-loss + |w|^2/2 (l2) or |w|_1 (l1); as a mean objective the penalty weight is 1/(C n).
    """
    rows_df = minmax_rows(spark, data_dir).persist()
    n = rows_df.count()
    lam = 1.0 / (c * n)
    fitted = fit_logistic_newton_many(rows_df, list(WINE_MEASUREMENTS), "label",
                                      [("l2", 0.0, lam), ("l1", lam, 0.0)], intercept=True)
    rows = [r for p in ("l2", "l1") for r in _model_rows((p,), fitted[p], list(WINE_MEASUREMENTS), "intercept")]
    rows_df.unpersist()
    return weights_table(spark, rows, ["penalty", "feature", "weight"])


# Penalty weight of the intercept classifiers and regressors.
SGD_ALPHA = 0.0001


def intercept_classifier_specs(iterations: int = 30, step: float = 1.0) -> list[Descent]:
    """Hinge and log-loss classifiers with an unpenalised intercept under L2, L1 and no penalty."""
    return [Descent(f"{loss}:{pen}", "hinge" if loss == "hinge" else "logistic", pen,
                    0.0 if pen == "none" else SGD_ALPHA, step, iterations, intercept=True)
            for loss in ("hinge", "log") for pen in ("l2", "l1", "none")]


def wine_sgd_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training accuracy of six intercept classifiers (hinge, log) x (l2, l1, none) on min-max features.

    Each approximately minimises mean loss + 0.0001 penalty in five passes: tasks
    take 30 standardised descent steps on their own rows, then average their weights.
    """
    rows_df = minmax_rows(spark, data_dir).persist()
    specs = intercept_classifier_specs()
    models = fit_descent_standardized(rows_df, list(WINE_MEASUREMENTS), "label", specs, passes=5)
    xs = [F.col(c) for c in WINE_MEASUREMENTS]
    structs = [F.struct(F.lit(s.name.split(":")[0]).alias("loss"), F.lit(s.penalty).alias("penalty"),
                        (models[s.name].margin(xs) > 0).cast("double").alias("prediction")) for s in specs]
    scored = rows_df.select("label", F.inline(F.array(*structs)))
    out = scored.groupBy("loss", "penalty").agg(accuracy_expr(F.col("label"), F.col("prediction")).alias("accuracy"))
    result = spark.createDataFrame(out.collect(), "loss string, penalty string, accuracy double")
    rows_df.unpersist()
    return result


def wine_sgd_regressors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training R^2 of intercept regressors minimising mean squared error/2 + 0.0001 penalty (l2, l1, default=l2)."""
    rows_df = minmax_rows(spark, data_dir)
    stats = gram_stats(rows_df, list(WINE_MEASUREMENTS), "quality")
    models = {"l2": elastic_mean(stats, l2=SGD_ALPHA), "l1": elastic_mean(stats, l1=SGD_ALPHA)}
    models["default"] = models["l2"]
    # R^2 from the same sufficient statistics: RSS/n = var(y) - 2 w.sxy + w S w.
    rows = []
    for name, m in models.items():
        w = m.weights
        rss_n = stats.syy - 2 * float(w @ stats.sxy) + float(w @ stats.S @ w)
        rows.append((name, 1.0 - rss_n / stats.syy if stats.syy > 0 else None))
    return spark.createDataFrame(rows, "penalty string, r2 double")


def descent_ctes(target: str, step: float, models: list[tuple[str, str, str, float]], iterations: int = 20,
                 train_filter: str = "TRUE", centre: bool = False) -> tuple[str, int]:
    """DuckDB CTEs unrolling fixed-step descent, one CTE per step (reference SQL for the tests).

    ``models`` holds (name, loss, penalty kind, lambda); rows ``r`` are the
    valid samples with measurements (minus their mean when ``centre``) divided by
    the standard deviation over the rows passing ``train_filter`` plus a bias, and
    ``w{iterations}`` holds the final weights.  Returns the CTE text and the final step number.
    """
    feats = list(WINE_MEASUREMENTS)
    present = " AND ".join(f"{c} IS NOT NULL" for c in [*feats, "quality"])
    sds = ", ".join(f"stddev_samp({c}) AS s_{c}, {f'avg({c})' if centre else '0.0'} AS m_{c}" for c in feats)
    xs = ", ".join(f"CASE WHEN coalesce(s_{c}, 0) = 0 THEN 0.0 ELSE ({c} - m_{c}) / s_{c} END" for c in feats)
    y = "CASE WHEN quality >= 6 THEN 1.0 ELSE 0.0 END" if target == "good" else "quality::DOUBLE"
    d = len(feats) + 1
    m = "list_dot_product(w.w, r.x)"
    factor = (f"CASE w.loss WHEN 'hinge' THEN (CASE WHEN (2 * y - 1) * {m} < 1 THEN 1 - 2 * y ELSE 0.0 END) "
              f"WHEN 'logistic' THEN 1 / (1 + exp(-{m})) - y ELSE {m} - y END")
    values = ", ".join(f"('{n}', '{loss}', '{k}', {lam!r})" for n, loss, k, lam in models)
    parts = [f"v AS (SELECT *, {train_filter} AS is_train FROM wine_samples WHERE {present})",
             f"s AS (SELECT {sds} FROM v WHERE is_train)",
             f"r AS MATERIALIZED (SELECT sample_id, is_train, [{xs}, 1.0] AS x, {y} AS y FROM v, s)",
             f"w0 AS (SELECT p.name, p.loss, p.kind, p.lam, list_transform(range({d}), lambda i: 0.0) AS w "
             f"FROM (VALUES {values}) p(name, loss, kind, lam))"]
    for t in range(1, iterations + 1):
        e = step / (t ** 0.5)
        grads = ", ".join(f"avg(({factor}) * r.x[{j}])" for j in range(1, d + 1))
        parts.append(f"g{t} AS MATERIALIZED (SELECT w.name, any_value(w.loss) AS loss, any_value(w.kind) AS kind, "
                     f"any_value(w.lam) AS lam, any_value(w.w) AS w, [{grads}] AS g "
                     f"FROM w{t - 1} w, r WHERE r.is_train GROUP BY w.name)")
        update = (f"CASE kind WHEN 'none' THEN list_transform(range(1, {d + 1}), lambda j: w[j] - {e!r} * g[j]) "
                  f"WHEN 'l2' THEN list_transform(range(1, {d + 1}), lambda j: (1 - {e!r} * lam) * w[j] - {e!r} * g[j]) "
                  f"ELSE list_transform(range(1, {d + 1}), lambda j: sign(w[j] - {e!r} * g[j]) * "
                  f"greatest(0.0, abs(w[j] - {e!r} * g[j]) - {e!r} * lam)) END")
        parts.append(f"w{t} AS MATERIALIZED (SELECT name, loss, kind, lam, {update} AS w FROM g{t})")
    return "WITH " + ",\n".join(parts), iterations


def _descent_sql(loss: str, target: str, step: float, penalties: list[tuple[str, str, float]]) -> str:
    ctes, last = descent_ctes(target, step, [(n, loss, k, lam) for n, k, lam in penalties])
    names = ", ".join(f"'{c}'" for c in [*WINE_MEASUREMENTS, "bias"])
    return ctes + f"\nSELECT name AS penalty, unnest([{names}]) AS feature, unnest(w) AS weight FROM w{last}"


# Reference SQL of the descent weights (DuckDB dialect, one CTE per step), used by the tests.
WINE_SVM_GD_SQL = _descent_sql("hinge", "good", 1.0, [("none", "none", 0.0), ("l1", "l1", 0.1), ("l2", "l2", 0.01)])
WINE_LOGISTIC_GD_SQL = _descent_sql("logistic", "good", 1.0,
                                    [("none", "none", 0.0), ("l1", "l1", 0.1), ("l2", "l2", 0.01)])
WINE_LINEAR_GD_SQL = _descent_sql("squared", "quality", 0.5,
                                  [("none", "none", 0.0), ("ridge", "l2", 0.01), ("lasso", "l1", 0.01)])
