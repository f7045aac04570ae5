"""Whitening against NumPy on small made-up vectors, some of them unusable."""

from __future__ import annotations

import math

import numpy as np
import pytest

from heldout.llm import whitening


@pytest.fixture(scope="module")
def vectors():
    """Made-up vectors of four dimensions, one of which repeats another, with repeated and unusable rows."""
    draw = np.random.default_rng(3)
    x = draw.normal(size=(2500, 4)) @ draw.normal(size=(4, 4))
    x[:, 3] = x[:, 1]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    return [*rows, rows[5], rows[5], (None, [1.0, 2.0, 3.0, 2.0]), (9000, None), (9001, [1.0, None, 2.0, 2.0]),
            (9002, [math.nan, 0.0, 0.0, 0.0]), (9003, [0.0, math.inf, 0.0, 0.0])]


def test_embeddings_are_whitened_exactly(spark, vectors, tmp_path):
    spark.createDataFrame([(i, v, "x", 1) for i, v in vectors], "vec_id long, embedding array<float>, vector string, index int") \
        .repartition(7).write.parquet(str(tmp_path / "embeddings.parquet"))
    got = whitening.whitened_embeddings(spark, str(tmp_path)).toPandas()
    good = [(i, v) for i, v in vectors if v and all(c is not None and math.isfinite(c) for c in v)]
    x = np.floor(np.array([v for _, v in good], "f4").astype("f8") * 64).astype("i8") + 1_000_000
    n, total = len(x), x.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    assert set(got["component"]) == {1, 2, 3} and len(got) == 3 * n and set(got["n"]) == {n}  # the fourth does not vary
    assert (got["identity_error"] < 1e-9).all()
    deviation = {i: int(d) for (i, _), d in zip(good, ((n * x - total) ** 2).sum(axis=1)) if i is not None}
    named = got[got["vec_id"].notna()]
    assert all(deviation[i] == d for i, d in zip(named["vec_id"], named["deviation"]))
    for k, part in named.groupby("component"):
        expected = (x - total / n) @ directions[:, -k] / math.sqrt(values[-k])
        expected = {i: e for (i, _), e in zip(good, expected)}
        ratio = part["whitened"] / part["vec_id"].map(expected)
        assert np.allclose(ratio, ratio.iloc[0], atol=1e-6) and math.isclose(abs(ratio.iloc[0]), 1, abs_tol=1e-9)
        assert np.allclose(part["explained"], values[-k] / values.sum(), rtol=1e-9)


def test_tables_without_variance_or_rows_have_no_components(spark):
    schema = "name string, v array<double>"
    alike = whitening.whiten(spark, spark.createDataFrame([("a", [1.0, 2.0]), ("b", [1.0, 2.0])], schema), "v")
    assert alike.count == 2 and [r.whitened for r in alike.rows.collect()] == [[], []]
    none = whitening.whiten(spark, spark.createDataFrame([], schema), "v")
    assert none.count == 0 and none.rows.count() == 0
