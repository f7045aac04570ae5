"""Models in use: retraining, chosen measurements, the training file, fairness, saved models, missing years and breaks."""

from __future__ import annotations

import glob
import math
from itertools import combinations

import duckdb
import numpy as np
import pytest

from heldout.plans import ads, census_scoring, songs, wine_quality
from heldout.sources.tables import WINE_MEASUREMENTS
from tests.conftest import compare_with_sql, duck

FEATURES = list(WINE_MEASUREMENTS)
PRESENT = " AND ".join(f"{c} IS NOT NULL" for c in [*FEATURES, "quality"])


def wine(folder, order="sample_id"):
    df = duck(folder).execute(f"SELECT *, date_trunc('month', tested_at)::DATE AS m FROM wine_samples WHERE {PRESENT} ORDER BY {order}").df()
    return df, df[FEATURES].to_numpy(float), df.quality.to_numpy(float)


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_each_month_is_tested_on_a_model_of_earlier_ones(spark, sf001, size):
    folder = sf001.replace("sf0.01", size)
    df, x, q = wine(folder)
    got = {r.month: r for r in wine_quality.wine_monthly_backtest(spark, folder).collect()}
    assert sorted(got) == sorted({m.date() for m in df.m})
    for month, row in got.items():
        now, before = (df.m.dt.date == month).to_numpy(), (df.m.dt.date < month).to_numpy()
        assert (row.n_train, row.n_test) == (before.sum(), now.sum())
        if not before.any():
            assert row.mse is None and row.baseline_mse is None
            continue
        low, high = x[before].min(axis=0), x[before].max(axis=0)
        z = np.where(high > low, (x - low) / np.where(high > low, high - low, 1), 0)
        centred = z[before] - z[before].mean(axis=0)
        w = np.linalg.solve(centred.T @ centred + 0.5 * np.eye(11), centred.T @ (q[before] - q[before].mean()))
        predicted = q[before].mean() + (z[now] - z[before].mean(axis=0)) @ w
        assert math.isclose(row.mse, ((q[now] - predicted) ** 2).mean(), rel_tol=1e-6)
        assert math.isclose(row.baseline_mse, ((q[now] - q[before].mean()) ** 2).mean(), rel_tol=1e-9)


def test_subsets_of_measurements_are_the_best_of_their_size(spark, sf001):
    _, x, q = wine(sf001)
    rows = sorted(wine_quality.wine_measurement_subsets(spark, sf001).collect())
    assert [r.k for r in rows] == list(range(12)) and sum(r.chosen for r in rows) == 1
    assert next(r for r in rows if r.chosen).bic == min(r.bic for r in rows)

    def rss(columns):
        a = np.hstack([x[:, columns], np.ones((len(x), 1))])
        a = a / np.abs(a).max(axis=0)
        return ((q - a @ np.linalg.lstsq(a, q, rcond=None)[0]) ** 2).sum()

    for r in rows:
        assert math.isclose(r.rss, rss([FEATURES.index(m) for m in r.measurements]), rel_tol=1e-7)
        assert math.isclose(r.bic, len(x) * math.log(r.rss / len(x)) + (r.k + 1) * math.log(len(x)), rel_tol=1e-9)
    for k in (1, 2, 10):
        assert math.isclose(rows[k].rss, min(rss(list(c)) for c in combinations(range(11), k)), rel_tol=1e-7)
    assert wine_quality.wine_measurement_subsets(spark, sf001).count() == 12


def test_training_file_holds_each_measurement_once(spark, sf001):
    from heldout.session import work_dir
    rows = wine_quality.wine_training_file(spark, sf001).collect()
    _, x, q = wine(sf001)
    keys = {tuple(r)[:12] for r in rows}
    assert len(keys) == len(rows) and {(*map(float, a), float(b)) for a, b in zip(x, q)} <= keys
    decimal = "[+-]?[0-9]+(\\.[0-9]+)?"
    lines = duck(sf001).execute("SELECT rtrim(line, chr(13)) FROM wine_lines WHERE regexp_full_match(line, ?)",
                                [f"({decimal},){{11}}{decimal}\r?"]).fetchall()
    assert sum(r.n_samples for r in rows) == len(x) and sum(r.n_lines for r in rows) == len(lines)
    assert {tuple(float(v) for v in line.split(",")) for line, in lines} <= keys
    assert all(r.quality_binary == (r.quality >= 6) for r in rows)
    newest = max(glob.glob(f"{work_dir(spark)}/heldout/wine_training_file/*/training_csv"))
    written = duckdb.sql(f"SELECT * FROM read_csv('{newest}/part-*.csv', header=true, all_varchar=true)")
    assert written.columns == [*FEATURES, "quality", "quality_binary"]
    assert sorted(tuple(map(float, r)) for r in written.fetchall()) == sorted(tuple(map(float, tuple(r)[:13])) for r in rows)


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_breaks_match_sql(spark, sf001, size):
    folder = sf001.replace("sf0.01", size)
    compare_with_sql(ads.ad_break_log(spark, folder), folder, ads.AD_BREAK_LOG_SQL)


def test_both_attributes_of_the_audit_describe_the_same_people(spark, sf001):
    folder = sf001.replace("sf0.01", "sf0.1")
    rows = census_scoring.census_fairness_audit(spark, folder).collect()
    n, high = duckdb.sql(f"SELECT count(*), count(*) FILTER (income = ' >50K') FROM '{folder}/census_records.parquet'").fetchall()[0]
    for attribute in ("sex", "race"):
        own = [r for r in rows if r.attribute == attribute]
        right = sum((r.true_positive_rate or 0) * r.n_high for r in own)
        wrong = sum((r.false_positive_rate or 0) * (r.n - r.n_high) for r in own)
        assert (sum(r.n for r in own), sum(r.n_high for r in own)) == (n, high)
        assert math.isclose(sum(r.n_predicted for r in own), right + wrong)
        assert right / high > wrong / (n - high) + 0.1


def test_saved_model_ranks_people_it_has_not_seen(spark, sf001):
    folder = sf001.replace("sf0.01", "sf0.1")
    rows = census_scoring.census_saved_model(spark, folder).toPandas().set_index("person_id")
    people = duckdb.sql(f"SELECT * FROM '{folder}/census_records.parquet'").df().set_index("person_id")
    assert len(rows) == len(people) and rows["probability"].between(0, 1).all()
    joined = people.join(rows)
    alike = joined.drop(columns=["income", "part", "predicted"]).fillna("none").groupby(list(people.columns.drop("income")))["probability"]
    assert (alike.max() - alike.min()).max() < 1e-12
    test = joined[joined.part == "test"]
    high = test.income == " >50K"
    order = test.probability.rank()
    assert (order[high].sum() - high.sum() * (high.sum() + 1) / 2) / (high.sum() * (~high).sum()) >= 0.65


def test_missing_years_are_estimated_without_the_songs_own_year(spark, sf001, tmp_path):
    from pyspark.sql import functions as F
    got = {r.song_id: r for r in songs.song_missing_years(spark, sf001).collect()}
    years = dict(duckdb.sql(f"SELECT song_id, year FROM '{sf001}/song_tracks.parquet'").fetchall())
    known = [i for i, r in got.items() if r.known]
    assert all(got[i].known == (years[i] > 0) and got[i].estimate is not None for i in got)
    assert np.mean([(years[i] - got[i].estimate) ** 2 for i in known]) <= np.var([years[i] for i in known]) / 2
    tracks, other = spark.read.parquet(f"{sf001}/song_tracks.parquet"), known[0]
    changed = tracks.withColumn("year", F.when(F.col("song_id") == other, 1930).otherwise(F.col("year")))
    changed.write.parquet(str(tmp_path / "all" / "song_tracks.parquet"))
    again = {r.song_id: r.estimate for r in songs.song_missing_years(spark, str(tmp_path / "all")).collect()}
    assert math.isclose(again[other], got[other].estimate, abs_tol=1e-6)
    assert sum(abs(again[i] - got[i].estimate) > 1e-6 for i in got) > len(got) / 2
    tracks.where(F.col("song_id").isin(known[:2]) | (F.col("year") == 0)).write.parquet(str(tmp_path / "two" / "song_tracks.parquet"))
    few = {r.song_id: r for r in songs.song_missing_years(spark, str(tmp_path / "two")).collect()}
    assert math.isclose(few[known[0]].estimate, years[known[1]]) and all(r.estimate is not None for r in few.values())
