"""Song jobs: SQL parity for labels and summaries, NumPy checks for scaling and PCA, tree laws, round trip."""

from __future__ import annotations

import hashlib

import duckdb
import numpy as np
import pytest

from heldout.plans import songs
from tests.conftest import compare_with_sql


@pytest.mark.parametrize("job,sql", [(songs.song_label_lexical, songs.SONG_LABEL_LEXICAL_SQL),
                                     (songs.song_label_numeric, songs.SONG_LABEL_NUMERIC_SQL),
                                     (songs.song_column_summary, songs.SONG_COLUMN_SUMMARY_SQL)])
def test_matches_sql(spark, sf001, job, sql):
    compare_with_sql(job(spark, sf001), sf001, sql)


def complete_vectors(data_dir, known_year=False):
    cond = "len(features) = 90 AND list_bool_and(list_transform(features, lambda x: x IS NOT NULL))"
    if known_year:
        cond += " AND year > 0"
    df = duckdb.sql(f"SELECT song_id, year, features FROM '{data_dir}/song_tracks.parquet' WHERE {cond}").df()
    return df.song_id.to_numpy(), df.year.to_numpy(), np.stack(df.features.to_numpy())


def signed_top(C, k):
    ev, V = np.linalg.eigh(C)
    order = np.argsort(ev)[::-1]
    V = V[:, order[:k]]
    idx = np.argmax(np.abs(V), axis=0)
    return V * np.where(V[idx, np.arange(k)] < 0, -1.0, 1.0)


def test_scaling_and_projection_match_numpy(spark, sf001):
    ids, _, X = complete_vectors(sf001)
    Z = X / X.std(axis=0, ddof=1)
    scaled = {r.song_id: np.array(r.scaled) for r in songs.song_standard_scale(spark, sf001).collect()}
    np.testing.assert_allclose(np.stack([scaled[i] for i in ids]), Z, rtol=1e-12, atol=1e-12)
    P = Z @ signed_top(np.cov(Z, rowvar=False), 50)
    pcs = {r.song_id: np.array(r.pcs) for r in songs.song_pca_project(spark, sf001).collect()}
    np.testing.assert_allclose(np.stack([pcs[i] for i in ids]), P, atol=1e-8)


def test_tree_node_table_laws(spark, sf001):
    nodes = {r.node_id: r for r in songs.song_tree_describe(spark, sf001).collect()}
    _, years, _ = complete_vectors(sf001, known_year=True)
    assert nodes[0].n_rows == len(years) and nodes[0].parent_id is None
    assert nodes[0].n_positive == int((years >= 1965).sum())
    for n in nodes.values():
        assert n.depth <= 5
        kids = [c for c in nodes.values() if c.parent_id == n.node_id]
        if n.is_leaf:
            assert not kids and n.feature is None
            assert n.prediction == (1.0 if n.n_positive > n.n_rows / 2 else 0.0)
        else:
            assert len(kids) == 2
            assert sum(k.n_rows for k in kids) == n.n_rows
            assert sum(k.n_positive for k in kids) == n.n_positive
    assert sum(1 for n in nodes.values() if n.is_leaf) <= 32


def test_tree_regressor_leaves_are_means(spark, sf001):
    ids, years, _ = complete_vectors(sf001, known_year=True)
    pred = {r.song_id: r.prediction for r in songs.song_tree_regressor(spark, sf001).collect()}
    p = np.array([pred[i] for i in ids])
    assert len(set(p)) <= 32
    for v in set(p):
        assert abs(years[p == v].mean() - v) < 1e-6
    assert ((years - p) ** 2).mean() <= years.var() + 1e-9


def test_tree_classifier_beats_majority(spark, sf001):
    ids, years, _ = complete_vectors(sf001, known_year=True)
    pred = {r.song_id: r.prediction for r in songs.song_tree_classifier(spark, sf001).collect()}
    y = (years >= 1965).astype(float)
    acc = np.mean([pred[i] == t for i, t in zip(ids, y)])
    assert acc >= max(y.mean(), 1 - y.mean())


def test_csv_round_trip_is_exact(spark, sf001):
    ids, years, X = complete_vectors(sf001)
    back = {r.song_id: r for r in songs.song_csv_roundtrip(spark, sf001).collect()}
    assert set(back) == set(ids)
    for i, y, x in zip(ids, years, X):
        assert back[i].year == y and list(back[i].features) == list(x)


def test_assembled_rows_exclude_invalid(spark, odd):
    rows = songs.song_assemble_labeled(spark, odd).collect()
    assert all(r.label > 0 and len(r.features) == 90 and None not in r.features for r in rows)
    _, years, _ = complete_vectors(odd, known_year=True)
    assert len(rows) == len(years)


def test_projection_is_fitted_on_training_songs(spark, sf001):
    ids, _, x = complete_vectors(sf001, known_year=True)
    share = [int(hashlib.md5(f"11:{i}".encode()).hexdigest()[:8], 16) / 2 ** 32 for i in ids]
    train = np.array(share) < 0.7
    z = x / x[train].std(axis=0, ddof=1)
    expected = z @ signed_top(np.cov(z[train], rowvar=False), 50)
    got = {r.song_id: r for r in songs.song_pca_train_fit(spark, sf001).collect()}
    assert [got[i].part for i in ids] == ["train" if t else "test" for t in train]
    np.testing.assert_allclose(np.stack([got[i].pcs for i in ids]), expected, atol=1e-7)


def test_approximate_quartiles_are_near_values_of_the_right_rank(spark, sf001):
    _, _, x = complete_vectors(sf001)
    rows = songs.song_quantiles_approx(spark, sf001).collect()
    assert sorted(r.position for r in rows) == list(range(1, 91))
    for r in rows:
        column = x[:, r.position - 1]
        for value, share in ((r.q1, 0.25), (r.median, 0.5), (r.q3, 0.75)):
            assert value in column and abs((column <= value).mean() - share) <= 0.01 + 1 / len(x)
