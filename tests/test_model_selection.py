"""Comparison of models, penalty search, transfer between channels, song text files and scoring on a stream."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from heldout.operators.least_squares import gram_stats, gram_stats_by, pooled
from heldout.plans.common import wine_valid
from heldout.plans.model_selection import ad_channel_transfer, heldout_model_comparison, wine_penalty_search
from heldout.plans.song_lines import (
    SONG_YEAR_LEXICAL_VS_NUMERIC_SQL, read_song_files, song_text_import, song_year_lexical_vs_numeric)
from heldout.session import RunFolder
from heldout.sources.tables import WINE_MEASUREMENTS

from .conftest import compare_with_sql, duck


def test_year_text_disagreements(spark, sf001):
    compare_with_sql(song_year_lexical_vs_numeric(spark, sf001), sf001, SONG_YEAR_LEXICAL_VS_NUMERIC_SQL)


def test_song_files_keep_valid_lines_and_count_the_others(spark):
    values = ",".join(["1.5"] * 90)
    good = [f"1987,{values}", f" 1987\t,{values}\r", f"01987.0,{values}", f"0,{values}"]
    bad = ["", f"1987.5,{values}", f"NA,{values}", f"1987,{values},1", f"1987,{values}\r\r", f"99999999999,{values}"]
    run = RunFolder(spark, "song_files_test")
    path = run.write(spark.createDataFrame([(x,) for x in good + bad], "line string"), "text", "text")
    rows = read_song_files(spark, path, run).collect()
    assert sorted(r["year"] for r in rows) == [0, 1987, 1987, 1987]
    assert all(r["features"] == [1.5] * 90 for r in rows)
    assert sorted(r[0] for r in spark.read.parquet(run.sub("quarantine")).collect()) == sorted(bad)
    assert spark.read.parquet(run.sub("quarantine_count")).first()[0] == len(bad)


def test_song_import_takes_whole_lines(spark, sf001):
    whole = duck(sf001).execute(r"""SELECT count(*) FROM song_lines WHERE regexp_full_match(
        line, '\s*[0-9]+(\.0)?(,[ ]*-?[0-9]+(\.[0-9]+)?){90}\r?')""").fetchone()[0]
    assert song_text_import(spark, sf001).count() == whole > 0


def test_pooled_statistics_equal_those_of_all_rows(spark, sf001):
    rows = wine_valid(spark, sf001).withColumn("fold", F.col("sample_id") % 3)
    whole = gram_stats(rows, WINE_MEASUREMENTS, "quality")
    parts = pooled(list(gram_stats_by(rows, WINE_MEASUREMENTS, "quality", "fold").values()))
    assert parts.n == whole.n
    np.testing.assert_allclose(parts.S, whole.S, rtol=1e-9, atol=1e-12)
    np.testing.assert_allclose(parts.sxy, whole.sxy, rtol=1e-9, atol=1e-12)


def test_penalty_search_matches_row_by_row_predictions(spark, sf001):
    data = wine_valid(spark, sf001).toPandas()
    x, y, fold = data[list(WINE_MEASUREMENTS)].to_numpy(float), data["quality"].to_numpy(float), data["sample_id"] % 5
    got = {r["penalty"]: r for r in wine_penalty_search(spark, sf001).collect()}
    for penalty in (0.001, 0.1):
        total = 0.0
        for k in range(5):
            low, high = x[fold != k].min(axis=0), x[fold != k].max(axis=0)
            train, test = (x[fold != k] - low) / (high - low), (x[fold == k] - low) / (high - low)
            mean, target = train.mean(axis=0), y[fold != k]
            centred, w = train - mean, np.zeros(x.shape[1])
            step = len(train) / np.linalg.eigvalsh(centred.T @ centred).max()
            for _ in range(20_000):  # proximal descent, independent of the library's solver
                w = w + step * centred.T @ (target - target.mean() - centred @ w) / len(train)
                w = np.sign(w) * np.maximum(np.abs(w) - step * penalty, 0)
            total += ((y[fold == k] - target.mean() - (test - mean) @ w) ** 2).sum()
        assert got[penalty]["cv_mse"] == pytest.approx(total / len(y), rel=1e-6)
    assert [r["penalty"] for r in got.values() if r["best"]] == [min(got, key=lambda p: (got[p]["cv_mse"], -p))]


def test_models_are_no_worse_than_the_baseline(spark, sf001):
    rows = {(r["task"], r["model"]): r for r in heldout_model_comparison(spark, sf001).collect()}
    assert len(rows) == 15
    for (task, _), row in rows.items():
        if task not in ("wine_grade", "song_year"):
            assert row["loss"] <= rows[task, "baseline"]["loss"] + 2 / row["n_test"] ** 0.5


def test_detectors_carry_over_to_other_channels(spark, sf001):
    rows = ad_channel_transfer(spark, sf001).collect()
    assert rows and all(r["n_commercial"] <= r["n_test"] for r in rows)
    assert all(r["auc"] >= 0.8 for r in rows if r["n_test"] >= 100 and r["auc"] is not None)
