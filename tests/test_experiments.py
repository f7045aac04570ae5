"""End-to-end experiments: shapes, stated laws and exact optima on the training rows."""

from __future__ import annotations

import hashlib
import math

import duckdb
import numpy as np
import pytest

from heldout.plans import songs, wine_experiments
from heldout.sources.tables import WINE_MEASUREMENTS

FEATURES = list(WINE_MEASUREMENTS)


def wine_rows(data_dir):
    cond = " AND ".join(f"{c} IS NOT NULL" for c in [*FEATURES, "quality"])
    df = duckdb.sql(f"SELECT sample_id, {', '.join(FEATURES)}, quality FROM '{data_dir}/wine_samples.parquet' "
                    f"WHERE {cond}").df()
    return df.sample_id.to_numpy(), df[FEATURES].to_numpy(float), df.quality.to_numpy(float)


def h32(seed, key):
    return int(hashlib.md5(f"{seed}:{key}".encode()).hexdigest()[:8], 16)


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_binary_roc_beats_the_majority_and_ranks_good_wines_first(spark, sf001, size):
    folder = sf001.replace("sf0.01", size)
    rows = wine_experiments.wine_binary_roc(spark, folder).collect()
    assert {(r.model, r.penalty) for r in rows} == {(m, p) for m in ("svm", "logistic") for p in ("l1", "l2")}
    ids, _, q = wine_rows(folder)
    good = np.array([v >= 6 for i, v in zip(ids, q) if h32(11, i) / 2 ** 32 >= 0.6])
    for r in rows:
        assert r.n_test == len(good) and 0 <= r.auc <= 1
        assert r.test_error <= min(good.mean(), 1 - good.mean()) + 2 / math.sqrt(len(good))
        assert r.penalty != "l2" or r.auc >= 0.6


def test_leaderboard_ranks_all_models_on_the_same_rows(spark, sf001):
    board = wine_experiments.wine_model_leaderboard(spark, sf001).collect()
    accuracy = {r.model: r.accuracy for r in board}
    assert len(board) == len(accuracy) == 22
    assert all(r.rank == 1 + sum(a > r.accuracy for a in accuracy.values()) for r in board)
    roc = {f"wine_binary_roc/{r.model}_{r.penalty}": 1 - r.test_error
           for r in wine_experiments.wine_binary_roc(spark, sf001).collect()}  # the same split, so the same models
    assert all(math.isclose(accuracy[name], value) for name, value in roc.items())


def test_scaled_classifiers_counts(spark, sf001):
    ids, _, q = wine_rows(sf001)
    rows = wine_experiments.wine_scaled_classifiers(spark, sf001).collect()
    n = len(ids)
    order = sorted(ids, key=lambda i: (h32(0, i), i))
    test_ids = set(order[int(0.6 * n):])
    y = {i: float(v >= 6) for i, v in zip(ids, q)}
    majority = max(np.mean([y[i] for i in test_ids]), 1 - np.mean([y[i] for i in test_ids]))
    assert len(rows) == 9
    for r in rows:
        assert r.tp + r.fp + r.fn + r.tn == len(test_ids)
        assert math.isclose(r.accuracy, (r.tp + r.tn) / len(test_ids))
        assert r.accuracy >= majority - 0.02


def test_scaled_regressors_exact_on_training_rows(spark, sf001):
    ids, X, q = wine_rows(sf001)
    n = len(ids)
    order = sorted(range(n), key=lambda j: (h32(0, ids[j]), ids[j]))
    train = np.zeros(n, dtype=bool)
    train[order[:int(0.6 * n)]] = True
    lo, hi = X[train].min(0), X[train].max(0)
    Z = np.where(hi > lo, (X - lo) / np.where(hi > lo, hi - lo, 1), 0.0)
    A = np.hstack([Z[train], np.ones((train.sum(), 1))])
    sol = np.linalg.lstsq(A, q[train], rcond=None)[0]
    got = {(r.model, r.metric): r.value for r in wine_experiments.wine_scaled_regressors(spark, sf001).collect()}
    np.testing.assert_allclose([got[("ols", f"coef_{c}")] for c in FEATURES] + [got[("ols", "intercept")]], sol,
                               rtol=1e-7, atol=1e-9)
    pred = Z[~train] @ sol[:-1] + sol[-1]
    mse = ((q[~train] - pred) ** 2).mean()
    assert math.isclose(got[("ols", "mse")], mse, rel_tol=1e-9)
    assert math.isclose(got[("ols", "r2")], 1 - mse / q[~train].var(), rel_tol=1e-9)
    assert all(v <= 1 for (m, k), v in got.items() if k == "r2")


def test_penalty_regressors_do_not_diverge(spark, sf001):
    rows = wine_experiments.wine_penalty_regressors(spark, sf001).collect()
    assert {r.model for r in rows} == {"linear_none", "linear_l1", "linear_l2", "ridge", "lasso"}
    assert all(math.isfinite(r.test_mse) and r.test_mse > 0 for r in rows)


def test_song_ablation_laws(spark, sf001):
    got = {(r.model, r.variant, r.metric): r.value for r in songs.song_year_pca_ablation(spark, sf001).collect()}
    assert len(got) == 12
    for v in ("all", "pca50"):
        for m in ("tree_classifier", "svm"):
            assert 0 <= got[(m, v, "error")] <= 1 and 0 <= got[(m, v, "auc_hard")] <= 1
        assert math.isfinite(got[("linear", v, "mse")])


def test_penalty_classifiers_stay_at_most_slightly_above_the_majority_error(spark, sf001):
    from pyspark.sql import functions as F

    from heldout.session import RunFolder
    rows = wine_experiments.wine_penalty_classifiers(spark, sf001).collect()
    assert len(rows) == 9
    examples = wine_experiments.wine_line_examples(spark, sf001, RunFolder(spark, "test"), seed=0)
    good = examples.where("part = 'test'").agg(F.avg("label")).first()[0]
    assert all(r.test_error <= min(good, 1 - good) + 0.02 for r in rows), (good, rows)


def test_multinomial_probabilities_average_to_the_class_shares(spark):
    """True of every optimum with intercepts; the made-up classes overlap, so that one exists."""
    from pyspark.ml.functions import vector_to_array
    from pyspark.sql import functions as F

    from heldout.operators.assembly import assemble
    from heldout.operators.multiclass import fit_multinomial, predict_class
    draw = np.random.default_rng(4)
    label = draw.integers(0, 3, 1500)
    x = draw.normal(size=(1500, 2)) + np.array([[0, 0], [3, 0], [0, 3]])[label]
    df = spark.createDataFrame([(float(a), float(b), int(c)) for (a, b), c in zip(x, label)], "a double, b double, c int")
    model = fit_multinomial(df, ["a", "b"], "c", 5)
    probabilities = np.array([r[0] for r in model.transform(assemble(df, ["a", "b"])).select(vector_to_array("probability")).collect()])
    np.testing.assert_allclose(probabilities.mean(axis=0), np.bincount(label, minlength=5) / 1500, atol=1e-3)
    assert predict_class(model, df, ["a", "b"]).agg(F.avg((F.col("predicted") == F.col("c")).cast("int"))).first()[0] > 0.85


def test_grade_models_beat_the_most_common_grade(spark, sf001):
    ids, _, q = wine_rows(sf001)
    grades = dict(zip(ids, q))
    rows = wine_experiments.wine_logistic_multinomial(spark, sf001).collect()
    assert sorted(r.sample_id for r in rows) == sorted(ids) and all(0 <= r.predicted <= 9 for r in rows)
    common = max(np.mean(q == g) for g in set(q))
    assert np.mean([grades[r.sample_id] == r.predicted for r in rows]) >= common - 0.02
    held = wine_experiments.wine_multiclass(spark, sf001).collect()[0]
    test = [v for i, v in zip(ids, q) if h32(11, i) / 2 ** 32 >= 0.6]
    assert held.n_test == len(test) and held.precision >= held.majority_rate - 2 / math.sqrt(len(test))


def test_metrics_report_repeats_the_single_metrics(spark, sf001):
    from heldout.plans import wine_rules
    single = {"error_rate": wine_rules.rule_error_rate, "accuracy": wine_rules.rule_accuracy, "auc_hard": wine_rules.rule_auc_hard_labels,
              "auc_roc": wine_rules.alcohol_auc_roc, "precision": wine_rules.rule_multiclass_precision, "mse": wine_rules.rule_mse,
              "r2": wine_rules.rule_r2}
    report = {r.metric: r.value for r in wine_rules.metrics_report(spark, sf001).collect()}
    assert set(report) == set(single)
    for name, job in single.items():
        assert any(isinstance(v, float) and math.isclose(v, report[name]) for v in job(spark, sf001).first()), name
