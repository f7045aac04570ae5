"""Wine experiments: label good wines, split, scale, fit several linear models, score held-out rows.

Each experiment writes its split assignment and a long metrics report under
its run folder, and returns the report read back from that folder, so the
result does not depend on cached data and the lineage is cut.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heldout.operators.blocks import pack_columns
from heldout.operators.descent import Descent, LinearModel, descend, fit_descent
from heldout.operators.metrics import auc_roc, error_rate_expr
from heldout.operators.split import TEST, TRAIN, random_split
from heldout.plans.common import std_scaled_columns, wine_good_label, wine_valid, x_names
from heldout.plans.experiment import widen, write_report
from heldout.session import RunFolder
from heldout.sources.tables import WINE_MEASUREMENTS


def score_long(df: DataFrame, models: Sequence[tuple[str, str, LinearModel]], xs: Sequence[Column],
               keep: Sequence[str] = ("label",)) -> DataFrame:
    """One row per (input row, model): ``keep`` columns, model, penalty and score (the margin)."""
    structs = [F.struct(F.lit(m).alias("model"), F.lit(p).alias("penalty"), lm.margin(xs).alias("score"))
               for m, p, lm in models]
    return df.select(*keep, F.inline(F.array(*structs)))


def binary_roc_models(train: DataFrame, names: Sequence[str]) -> dict[str, LinearModel]:
    """``model:penalty`` -> hinge and logistic descent with L2 (0.01) and L1 (0.1): 20 steps of 1/sqrt(t)."""
    specs = [Descent(f"{model}:{penalty}", loss, penalty, reg, 1.0, 20)
             for model, loss in (("svm", "hinge"), ("logistic", "logistic"))
             for penalty, reg in (("l2", 0.01), ("l1", 0.1))]
    return fit_descent(train, names, "label", specs)


def wine_binary_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hinge and logistic descent, each with default L2 (0.01) and L1 (0.1) penalties.

    Good wines (grade >= 6) against the rest; a seed-11 hash split of about
    60/40; measurements minus their training mean, divided by their training
    standard deviation, plus a constant 1.0; see ``binary_roc_models``.
    Returns one row per (model, penalty): held-out error (class 1 when the
    margin is > 0), exact ROC area of the margin, and the number of test rows.
    """
    run = RunFolder(spark, "wine_binary_roc")
    rows = random_split(wine_good_label(wine_valid(spark, data_dir)), ["sample_id"], 11, 0.6)
    run.write(rows.select("sample_id", "part"), "split")
    train_raw = rows.where(F.col("part") == TRAIN)
    xcols = std_scaled_columns(train_raw, WINE_MEASUREMENTS, centre=True)
    feats = rows.select("sample_id", "part", "label", *xcols).persist()
    names = x_names(len(xcols))
    fitted = binary_roc_models(feats.where(F.col("part") == TRAIN), names)
    models = [(*name.split(":"), model) for name, model in fitted.items()]
    scored = score_long(feats.where(F.col("part") == TEST), models, [F.col(n) for n in names])
    errors = scored.groupBy("model", "penalty").agg(
        error_rate_expr(F.col("label"), (F.col("score") > 0).cast("double")).alias("test_error"),
        F.count(F.lit(1)).cast("double").alias("n_test"))
    aucs = auc_roc(scored, "score", "label", by=["model", "penalty"]).select("model", "penalty", "auc")
    wide = errors.join(aucs, ["model", "penalty"], "left")
    metrics = ["test_error", "auc", "n_test"]
    report = write_report(spark, run, wide, ["model", "penalty"], metrics)
    feats.unpersist()
    return widen(report, ["model", "penalty"], metrics).withColumn("n_test", F.col("n_test").cast("bigint"))


# Penalty strength of the line-sweep classifiers and regressors.
SWEEP_LAMBDA = 0.01


def wine_line_examples(spark: SparkSession, data_dir: str, run: RunFolder, seed: int) -> DataFrame:
    """Valid wine export lines as examples: the 11 numbers f0..f10, grade, good label and split part.

    Rejected lines and headers are written to the run folder with their
    file and line number, and counted; the split assignment is written too.
    """
    from heldout.plans.wine_lines import wine_line_records
    from heldout.sources.tables import read_table
    recs = wine_line_records(read_table(spark, data_dir, "wine_lines").select("file_name", "line_no", "line"))
    run.quarantine(recs.where(F.col("status") != "ok").select("file_name", "line_no", "line", "status"))
    ok = recs.where(F.col("status") == "ok")
    ex = ok.select("file_name", "line_no", *[F.col("values")[j].alias(f"f{j}") for j in range(11)],
                   F.col("values")[11].alias("grade"))
    ex = ex.withColumn("label", (F.col("grade") >= 6).cast("double"))
    ex = random_split(ex, ["file_name", "line_no"], seed, 0.6)
    run.write(ex.select("file_name", "line_no", "part"), "split")
    return ex


def penalty_sweep_models(train: DataFrame, names: Sequence[str]) -> dict[str, LinearModel]:
    """``model:penalty`` -> nine no-intercept classifiers with no penalty, L1 and L2 (lambda 0.01).

    Hinge and logistic descent take 100 steps of 1/L, L the largest eigenvalue
    of E[x x^T]: with features far from 0, longer ones swing between the
    classes.  The third kind is logistic regression to convergence.
    """
    import numpy as np

    from heldout.operators.least_squares import gram_stats
    from heldout.operators.newton import solve_logistic
    blocks = pack_columns(train, names, "label")
    step = 1.0 / float(np.linalg.eigvalsh(gram_stats(train, names, "label").raw_xx()).max())
    fitted = descend(blocks, [
        Descent(f"{m}:{p}", loss, p, 0.0 if p == "none" else SWEEP_LAMBDA, step, 100, decay=False)
        for m, loss in (("svm_gd", "hinge"), ("logistic_gd", "logistic")) for p in ("none", "l1", "l2")])
    return fitted | solve_logistic(blocks, [
        (f"logistic_exact:{p}", SWEEP_LAMBDA if p == "l1" else 0.0, SWEEP_LAMBDA if p == "l2" else 0.0)
        for p in ("none", "l1", "l2")], intercept=False)


def wine_penalty_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine no-intercept classifiers of good wine from the raw export lines, compared by held-out error.

    Features are divided by their training standard deviation, plus a
    constant 1.0; see ``penalty_sweep_models``.
    """
    run = RunFolder(spark, "wine_penalty_classifiers")
    ex = wine_line_examples(spark, data_dir, run, seed=0)
    fcols = [f"f{j}" for j in range(11)]
    xcols = std_scaled_columns(ex.where(F.col("part") == TRAIN), fcols, bias=True)
    feats = ex.select("part", "label", *xcols).persist()
    names = x_names(len(xcols))
    fitted = penalty_sweep_models(feats.where(F.col("part") == TRAIN), names)
    models = [(*k.split(":"), m) for k, m in fitted.items()]
    scored = score_long(feats.where(F.col("part") == TEST), models, [F.col(n) for n in names])
    wide = scored.groupBy("model", "penalty").agg(
        error_rate_expr(F.col("label"), (F.col("score") > 0).cast("double")).alias("test_error"),
        F.count(F.lit(1)).alias("n_test"))
    report = write_report(spark, run, wide, ["model", "penalty"], ["test_error", "n_test"])
    feats.unpersist()
    return widen(report, ["model", "penalty"], ["test_error", "n_test"]).withColumn(
        "n_test", F.col("n_test").cast("bigint"))


def wine_penalty_regressors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five no-intercept least-squares regressors of the grade from the raw export lines, by held-out MSE.

    Features are divided by their training standard deviation, plus a
    constant 1.0.  Descent runs on the training sufficient statistics with a
    constant step 1/L (L the largest eigenvalue of E[x x^T]), so thousands of
    steps cost no extra pass; a diverging fit is an error.
    """
    import numpy as np

    from heldout.operators.least_squares import descend_on_gram, gram_stats
    run = RunFolder(spark, "wine_penalty_regressors")
    ex = wine_line_examples(spark, data_dir, run, seed=0)
    fcols = [f"f{j}" for j in range(11)]
    xcols = std_scaled_columns(ex.where(F.col("part") == TRAIN), fcols, bias=True)
    feats = ex.select("part", "grade", *xcols)
    names = x_names(len(xcols))
    stats = gram_stats(feats.where(F.col("part") == TRAIN), names, "grade")
    lipschitz = float(np.linalg.eigvalsh(stats.raw_xx()).max())
    step = 1.0 / lipschitz
    iters = 20000
    specs = [Descent("linear_none", "squared", "none", 0.0, step, iters),
             Descent("linear_l1", "squared", "l1", SWEEP_LAMBDA, step, iters),
             Descent("linear_l2", "squared", "l2", SWEEP_LAMBDA, step, iters),
             Descent("ridge", "squared", "l2", SWEEP_LAMBDA, step, iters),
             Descent("lasso", "squared", "l1", SWEEP_LAMBDA, step, iters)]
    fitted = {s.name: descend_on_gram(stats, s, decay=False) for s in specs}
    xs = [F.col(n) for n in names]
    test = feats.where(F.col("part") == TEST)
    scored = test.select("grade", F.inline(F.array(*[
        F.struct(F.lit(k).alias("model"), m.margin(xs).alias("score")) for k, m in fitted.items()])))
    wide = scored.groupBy("model").agg(
        F.avg(F.pow(F.col("grade") - F.col("score"), 2)).alias("test_mse"), F.count(F.lit(1)).alias("n_test"))
    report = write_report(spark, run, wide, ["model"], ["test_mse", "n_test"])
    bad = report.where((F.col("metric") == "test_mse") & (F.col("value").isNull() | F.isnan("value")))
    if bad.count():
        raise ArithmeticError("a regressor produced a non-finite test error")
    return widen(report, ["model"], ["test_mse", "n_test"]).withColumn("n_test", F.col("n_test").cast("bigint"))


def _minmax_split_rows(spark: SparkSession, data_dir: str, run: RunFolder, seed: int = 0):
    """Valid samples, an exact 60/40 split (written), and measurements min-max scaled on training rows."""
    from heldout.operators.scale import min_max, minmax_expr
    from heldout.operators.split import exact_split
    rows = exact_split(wine_good_label(wine_valid(spark, data_dir)), "sample_id", seed, 0.6)
    run.write(rows.select("sample_id", "part"), "split")
    bounds = min_max(rows.where(F.col("part") == TRAIN), [F.col(c) for c in WINE_MEASUREMENTS])
    return rows.select("sample_id", "part", "label", F.col("quality").cast("double").alias("quality"),
                       *[minmax_expr(F.col(c), lo, hi).alias(c) for c, (lo, hi) in zip(WINE_MEASUREMENTS, bounds)])


def scaled_classifier_models(train: DataFrame) -> dict[str, LinearModel]:
    """The nine intercept classifiers of the scaled-features experiment, fitted on ``train``.

    sgd_{hinge,log}_{l2,l1,none}: mean loss + 0.0001 penalty, approximately
    minimised by 30 standardised descent steps; logistic_{l2,l1,default}:
    converged logistic regression with inverse penalty C = 1 (default = l2).
    """
    from heldout.operators.descent import fit_descent_standardized
    from heldout.operators.newton import fit_logistic_newton_many
    from heldout.plans.wine_linear import SGD_ALPHA
    specs = [Descent(f"sgd_{loss}_{pen}", "hinge" if loss == "hinge" else "logistic", pen,
                     0.0 if pen == "none" else SGD_ALPHA, 1.0, 30, intercept=True)
             for loss in ("hinge", "log") for pen in ("l2", "l1", "none")]
    models = dict(fit_descent_standardized(train, list(WINE_MEASUREMENTS), "label", specs))
    n = train.count()
    lam = 1.0 / n
    models.update(fit_logistic_newton_many(train, list(WINE_MEASUREMENTS), "label",
                                           [("logistic_l2", 0.0, lam), ("logistic_l1", lam, 0.0)], intercept=True))
    models["logistic_default"] = models["logistic_l2"]
    return models


def wine_scaled_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and confusion counts of nine intercept classifiers on an exact 60/40 split.

    Measurements are min-max scaled with training-row bounds; see
    ``scaled_classifier_models`` for the models.
    """
    run = RunFolder(spark, "wine_scaled_classifiers")
    rows = _minmax_split_rows(spark, data_dir, run).persist()
    models = scaled_classifier_models(rows.where(F.col("part") == TRAIN))
    xs = [F.col(c) for c in WINE_MEASUREMENTS]
    scored = rows.where(F.col("part") == TEST).select("label", F.inline(F.array(*[
        F.struct(F.lit(k).alias("model"), (m.margin(xs) > 0).cast("double").alias("prediction"))
        for k, m in models.items()])))
    y, p = F.col("label"), F.col("prediction")
    wide = scored.groupBy("model").agg(
        F.avg((y == p).cast("double")).alias("accuracy"),
        F.count(F.when((y == 1) & (p == 1), 1)).alias("tp"), F.count(F.when((y == 0) & (p == 1), 1)).alias("fp"),
        F.count(F.when((y == 1) & (p == 0), 1)).alias("fn"), F.count(F.when((y == 0) & (p == 0), 1)).alias("tn"))
    metrics = ["accuracy", "tp", "fp", "fn", "tn"]
    report = write_report(spark, run, wide, ["model"], metrics)
    rows.unpersist()
    out = widen(report, ["model"], metrics)
    return out.select("model", "accuracy", *[F.col(c).cast("bigint").alias(c) for c in metrics[1:]])


def wine_scaled_regressors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six intercept regressors of the grade on an exact 60/40 split: coefficients, test MSE and R^2.

    ols (exact), sgd_l2 / sgd_l1 / sgd_default (mean squared error / 2 +
    0.0001 penalty, default = l2), ridge (RSS + 0.5 |w|^2) and lasso
    (RSS/(2n) + 0.00001 |w|_1), all solved from one pass of training
    sufficient statistics; scoring is one pass over the test rows.
    """
    from heldout.operators.least_squares import elastic_mean, gram_stats, ols, ridge_sum
    from heldout.plans.wine_linear import SGD_ALPHA
    run = RunFolder(spark, "wine_scaled_regressors")
    rows = _minmax_split_rows(spark, data_dir, run).persist()
    stats = gram_stats(rows.where(F.col("part") == TRAIN), list(WINE_MEASUREMENTS), "quality")
    models = {"ols": ols(stats), "sgd_l2": elastic_mean(stats, l2=SGD_ALPHA),
              "sgd_l1": elastic_mean(stats, l1=SGD_ALPHA), "ridge": ridge_sum(stats, 0.5),
              "lasso": elastic_mean(stats, l1=0.00001)}
    models["sgd_default"] = models["sgd_l2"]
    xs = [F.col(c) for c in WINE_MEASUREMENTS]
    scored = rows.where(F.col("part") == TEST).select("quality", F.inline(F.array(*[
        F.struct(F.lit(k).alias("model"), m.margin(xs).alias("score")) for k, m in models.items()])))
    errs = scored.groupBy("model").agg(
        F.avg(F.pow(F.col("quality") - F.col("score"), 2)).alias("mse"), F.var_pop("quality").alias("_v"))
    errs = errs.select("model", F.col("mse"),
                       F.when(F.col("_v") != 0, F.lit(1.0) - F.col("mse") / F.col("_v")).alias("r2"))
    coef_rows = [(k, "intercept", float(m.intercept)) for k, m in models.items()]
    coef_rows += [(k, f"coef_{c}", float(w)) for k, m in models.items() for c, w in zip(WINE_MEASUREMENTS, m.weights)]
    coefs = spark.createDataFrame(coef_rows, "model string, metric string, value double")
    long_df = errs.unpivot(["model"], ["mse", "r2"], "metric", "value").unionByName(coefs)
    out = spark.read.parquet(run.write(long_df, "metrics"))
    rows.unpersist()
    return out


def wine_multiclass(spark: SparkSession, data_dir: str, seed: int = 11) -> DataFrame:
    """Ten-class logistic model of the raw grade: held-out precision against the majority rate."""
    from heldout.operators.multiclass import fit_multinomial, predict_class
    run = RunFolder(spark, "wine_multiclass")
    rows = wine_valid(spark, data_dir)
    rejected = rows.where((F.col("quality") < 0) | (F.col("quality") > 9))
    run.write(rejected, "rejected")
    rows = random_split(rows.where(F.col("quality").between(0, 9)), ["sample_id"], seed, 0.6)
    run.write(rows.select("sample_id", "part"), "split")
    rows = rows.persist()
    train = rows.where(F.col("part") == TRAIN)
    model = fit_multinomial(train, list(WINE_MEASUREMENTS), "quality", 10)
    test = predict_class(model, rows.where(F.col("part") == TEST), list(WINE_MEASUREMENTS))
    top = train.groupBy("quality").count().orderBy(F.desc("count"), "quality").limit(1).select(
        F.col("quality").alias("_top"))
    wide = (test.withColumn("_k", F.lit(0)).join(top.withColumn("_k", F.lit(0)), "_k")
            .agg(F.avg((F.col("predicted") == F.col("quality")).cast("double")).alias("precision"),
                 F.avg((F.col("quality") == F.col("_top")).cast("double")).alias("majority_rate"),
                 F.count(F.lit(1)).alias("n_test"))
            .withColumn("experiment", F.lit("wine_multiclass")))
    report = write_report(spark, run, wide, ["experiment"], ["precision", "majority_rate", "n_test"])
    rows.unpersist()
    return widen(report, ["experiment"], ["precision", "majority_rate", "n_test"]).select(
        "precision", "majority_rate", F.col("n_test").cast("bigint").alias("n_test"))


def wine_logistic_multinomial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-class logistic model of the grade fitted on all valid samples; the predicted grade of each."""
    from heldout.operators.multiclass import fit_multinomial, predict_class
    rows = RunFolder(spark, "wine_logistic_multinomial").table(
        wine_valid(spark, data_dir).where(F.col("quality").between(0, 9)), "rows")
    model = fit_multinomial(rows, list(WINE_MEASUREMENTS), "quality", 10)
    out = predict_class(model, rows, list(WINE_MEASUREMENTS)).select("sample_id", "predicted")
    return out


def wine_model_leaderboard(spark: SparkSession, data_dir: str, seed: int = 11) -> DataFrame:
    """Every wine classifier of the three experiment families ranked by accuracy on one shared split.

    One seed-11 hash split of about 60/40 is shared by all 22 models; each
    family keeps its own features, fitted on training rows: standard-deviation
    scaling plus a constant for the penalty sweep, the same with centred
    measurements for the binary-ROC models, and min-max bounds for the
    scaled-feature models.  Ranks follow accuracy descending, ties sharing the
    lowest rank.
    """
    from pyspark.sql import Window

    from heldout.operators.scale import min_max, minmax_expr
    run = RunFolder(spark, "wine_model_leaderboard")
    rows = random_split(wine_good_label(wine_valid(spark, data_dir)), ["sample_id"], seed, 0.6)
    run.write(rows.select("sample_id", "part"), "split")
    train_raw = rows.where(F.col("part") == TRAIN)
    bounds = min_max(train_raw, [F.col(c) for c in WINE_MEASUREMENTS])
    feats = rows.select(
        "part", "label", *std_scaled_columns(train_raw, WINE_MEASUREMENTS),
        *std_scaled_columns(train_raw, WINE_MEASUREMENTS, centre=True, prefix="c"),
        *[minmax_expr(F.col(c), lo, hi).alias(c) for c, (lo, hi) in zip(WINE_MEASUREMENTS, bounds)]).persist()
    train = feats.where(F.col("part") == TRAIN)
    width = len(WINE_MEASUREMENTS) + 1
    families = [("wine_penalty_classifiers", penalty_sweep_models(train, x_names(width)), x_names(width)),
                ("wine_binary_roc", binary_roc_models(train, x_names(width, "c")), x_names(width, "c")),
                ("wine_scaled_classifiers", scaled_classifier_models(train), WINE_MEASUREMENTS)]
    scored = feats.where(F.col("part") == TEST).select("label", F.inline(F.array(*[
        F.struct(F.lit(f"{job}/{name.replace(':', '_')}").alias("model"), model.margin([F.col(n) for n in names]).alias("score"))
        for job, models, names in families for name, model in models.items()])))
    acc = scored.groupBy("model").agg(
        F.avg((F.col("label") == (F.col("score") > 0).cast("double")).cast("double")).alias("accuracy"))
    report = write_report(spark, run, acc, ["model"], ["accuracy"])
    feats.unpersist()
    board = widen(report, ["model"], ["accuracy"])
    # The board holds one row per model (22 rows), so a single ordered window is cheap.
    return board.withColumn("rank", F.rank().over(Window.orderBy(F.desc("accuracy"))).cast("int")).orderBy(
        "rank", "model")


def _binary_roc_sql() -> str:
    from heldout.plans.wine_linear import descent_ctes
    train = "('0x' || substr(md5('11:' || sample_id), 1, 8))::BIGINT / 4294967296.0 < 0.6"
    ctes, last = descent_ctes("good", 1.0, [("svm:l2", "hinge", "l2", 0.01), ("svm:l1", "hinge", "l1", 0.1),
                                            ("logistic:l2", "logistic", "l2", 0.01),
                                            ("logistic:l1", "logistic", "l1", 0.1)], 20, train, centre=True)
    return ctes + f""",
sc AS (SELECT split_part(w.name, ':', 1) AS model, split_part(w.name, ':', 2) AS penalty, r.y,
              list_dot_product(w.w, r.x) AS score
       FROM w{last} w, r WHERE NOT r.is_train),
err AS (SELECT model, penalty,
               avg(CASE WHEN (CASE WHEN score > 0 THEN 1.0 ELSE 0.0 END) <> y THEN 1.0 ELSE 0.0 END) AS test_error,
               count(*)::BIGINT AS n_test
        FROM sc GROUP BY ALL),
auc AS (SELECT p.model, p.penalty,
               sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0.0 END) / count(*) AS auc
        FROM sc p JOIN sc n ON p.model = n.model AND p.penalty = n.penalty AND p.y = 1 AND n.y = 0
        GROUP BY ALL)
SELECT err.model, err.penalty, test_error, auc.auc, n_test FROM err LEFT JOIN auc USING (model, penalty)"""


# Reference SQL of the flagship experiment (DuckDB dialect, descent unrolled per step), used by the tests.
WINE_BINARY_ROC_SQL = _binary_roc_sql()
