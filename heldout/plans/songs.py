"""Song jobs: era and year labels, timbre profiles, scaling, principal components, trees and an ablation.

A valid song vector holds exactly 90 non-null timbre values; supervised jobs
also need a known release year (year > 0).  Invalid rows are quarantined with
a reason instead of being silently dropped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.ml.functions import array_to_vector

from heldout.functions.labels import lexical_threshold_label, year_era_label
from heldout.operators.blocks import Block, pack_columns
from heldout.operators.least_squares import GramStats, ridge_sum
from heldout.operators.pca import fit_pca, project
from heldout.operators.scale import sample_stds
from heldout.operators.split import TEST, TRAIN, random_split
from heldout.session import RunFolder
from heldout.sources.tables import SONG_WIDTH, read_table

# First release year counted as the modern era.
ERA_YEAR = 1965


def complete_vector(col: str = "features", width: int = SONG_WIDTH) -> Column:
    return (F.size(F.col(col)) == F.lit(width)) & F.forall(F.col(col), lambda x: x.isNotNull())


def songs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "song_tracks")


def complete_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songs whose feature vector holds exactly 90 non-null values (year 0 included)."""
    return songs(spark, data_dir).select("song_id", "year", "features").where(complete_vector())


def valid_songs(spark: SparkSession, data_dir: str, run: RunFolder | None = None) -> DataFrame:
    """Songs with a known year and a complete vector; others go to the quarantine with a reason."""
    s = songs(spark, data_dir).select("song_id", "year", "features")
    reason = (F.when(F.col("year") <= 0, F.lit("unknown year"))
              .when(F.size("features") != SONG_WIDTH, F.lit("wrong width"))
              .when(~F.forall("features", lambda x: x.isNotNull()), F.lit("null element")))
    if run is not None:
        run.quarantine(s.select("song_id", reason.alias("reason")).where(F.col("reason").isNotNull()))
    return s.where((F.col("year") > 0) & complete_vector())


def song_label_lexical(spark: SparkSession, data_dir: str) -> DataFrame:
    """The year as text compared with '1965' in code-point order ('0' gives 0, '999' would give 1)."""
    s = songs(spark, data_dir).select("song_id", F.col("year").cast("string").alias("year_text"))
    return s.select("song_id", "year_text", lexical_threshold_label("year_text", str(ERA_YEAR)).alias("label"))


def song_label_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """1.0 for songs from 1965 on, 0.0 before, null for year 0 (unknown)."""
    return songs(spark, data_dir).select("song_id", "year", year_era_label("year", ERA_YEAR).alias("label"))


def song_assemble_labeled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled songs: year as label, the 90 timbre values as features; invalid rows quarantined."""
    run = RunFolder(spark, "song_assemble_labeled")
    v = valid_songs(spark, data_dir, run)
    return v.select("song_id", F.col("year").cast("double").alias("label"), "features")


def song_column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per timbre position (1-based) of complete songs: mean, sample variance and non-zero count."""
    long_df = complete_songs(spark, data_dir).select(F.posexplode("features").alias("p", "x"))
    return long_df.groupBy((F.col("p") + 1).cast("int").alias("position")).agg(
        F.avg("x").alias("mean"), F.var_samp("x").alias("variance"),
        F.count(F.when(F.col("x") != 0, 1)).alias("nonzeros"))


def song_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of every timbre position of complete songs (values from the data)."""
    long_df = complete_songs(spark, data_dir).select(F.posexplode("features").alias("p", "x"))
    q = F.percentile_approx("x", [0.25, 0.5, 0.75], 10000)
    return long_df.groupBy((F.col("p") + 1).cast("int").alias("position")).agg(q.alias("_q")).select(
        "position", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))


def position_stds(df: DataFrame, col: str = "features", width: int = SONG_WIDTH) -> list[float]:
    return sample_stds(df, [F.col(col)[j] for j in range(width)])


def divide_by(col: str, divisors: list[float]) -> Column:
    """x_j / s_j element-wise, 0.0 where s_j is 0: standard scaling without centring."""
    inv = F.array(*[F.lit(0.0 if s == 0 else 1.0 / s) for s in divisors])
    return F.transform(F.col(col), lambda x, i: x * F.element_at(inv, i + 1))


def song_standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete songs with each position divided by its sample standard deviation (not centred)."""
    s = complete_songs(spark, data_dir)
    stds = position_stds(s)
    return s.select("song_id", divide_by("features", stds).alias("scaled"))


def song_pca_project(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """Standard-scaled complete songs projected on their top 50 principal directions (uncentred x V)."""
    scaled = RunFolder(spark, "song_pca_project").table(song_standard_scale(spark, data_dir), "scaled")
    proj = fit_pca(scaled, "scaled", k)
    out = project(proj, scaled, "scaled", "pcs").select("song_id", "pcs")
    return out


def song_pca_train_fit(spark: SparkSession, data_dir: str, k: int = 50, seed: int = 11) -> DataFrame:
    """Scaling and 50 principal directions fitted on training songs only, applied to every valid song."""
    v = random_split(valid_songs(spark, data_dir), ["song_id"], seed, 0.7)
    train = v.where(F.col("part") == TRAIN)
    stds = position_stds(train)
    scaled = RunFolder(spark, "song_pca_train_fit").table(
        v.select("song_id", "part", divide_by("features", stds).alias("scaled")), "scaled")
    proj = fit_pca(scaled.where(F.col("part") == TRAIN), "scaled", k)
    return project(proj, scaled, "scaled", "pcs").select("song_id", "part", "pcs")


def _era_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    v = valid_songs(spark, data_dir)
    return v.withColumn("era", (F.col("year") >= ERA_YEAR).cast("double"))


def song_missing_years(spark: SparkSession, data_dir: str, folds: int = 10, alpha: float = 1.0) -> DataFrame:
    """The release year of every complete song as its timbre suggests it.

    Songs with a known year are dealt to ``folds`` parts by a hash of their
    number.  One pass gives the means and covariances of each part; a song is
    estimated by ridge regression on all parts but its own, one without a
    known year on all.  ``estimate`` is null if there is no song to learn from.
    """
    complete = complete_songs(spark, data_dir)
    rows = complete.select("song_id", "features", "year", (F.col("year") > 0).alias("known"))
    names = [f"f{j}" for j in range(SONG_WIDTH)]
    size, seed = SONG_WIDTH + 2, 0  # the features, the year and a constant
    while True:
        fold = F.pmod(F.xxhash64(F.lit(seed), "song_id"), F.lit(folds))
        known = rows.where("known").select(*[F.col("features")[j].alias(n) for j, n in enumerate(names)], "year", fold.alias("fold"))

        def moments(parts: Iterator[Block]) -> np.ndarray:
            total = np.zeros((folds, size, size))
            for block in parts:
                values = np.column_stack([block.x, np.ones(len(block.y))])
                for f in range(folds):
                    own = values[block.y == f]
                    total[f] += own.T @ own
            return total.ravel()

        parts = pack_columns(known, [*names, "year"], "fold").sums(folds * size * size, moments).reshape(folds, size, size)
        counts = parts[:, -1, -1]
        if counts.sum() < 2 or (counts > 0).sum() > 1:
            break
        seed += 1  # a few songs, all in one part

    def fit(total: np.ndarray) -> tuple[list[float] | None, float | None]:
        n = total[-1, -1]
        if not n:
            return None, None
        mean = total[-1, :-1] / n
        cov = total[:-1, :-1] / n - np.outer(mean, mean)
        deviation = np.sqrt(np.diag(cov)[:-1].clip(0))
        factor = np.divide(1.0, deviation, out=np.zeros(SONG_WIDTH), where=deviation > 1e-6 * np.abs(mean[:-1]))  # less is rounding
        stats = GramStats(int(n), mean[:-1], mean[-1], cov[:-1, :-1], cov[:-1, -1], cov[-1, -1]).scaled(np.zeros(SONG_WIDTH), factor)
        model = ridge_sum(stats, alpha)
        return (model.weights * factor).tolist(), float(model.intercept)

    models = [fit(parts.sum(axis=0) - parts[f]) if counts.sum() > counts[f] else (None, None) for f in range(folds)]
    table = spark.createDataFrame([(f, *m) for f, m in enumerate([*models, fit(parts.sum(axis=0))])],
                                  "model int, weights array<double>, intercept double")
    terms = F.aggregate(F.zip_with("features", "weights", lambda x, w: x * w), F.lit(0.0), lambda a, b: a + b)
    return (rows.withColumn("model", F.when(F.col("known"), fold).otherwise(folds).cast("int")).join(table, "model")
            .select("song_id", "known", (terms + F.col("intercept")).alias("estimate")))


def song_tree_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth-5 Gini tree telling songs from 1965 on from older ones, fitted and applied on all valid songs."""
    from heldout.operators.trees import fit_tree_classifier, tree_predict
    rows = RunFolder(spark, "song_tree_classifier").table(_era_rows(spark, data_dir), "rows")
    model = fit_tree_classifier(rows, "features", "era")
    return tree_predict(model, rows, "features").select("song_id", "prediction")


def song_tree_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth-5 variance regression tree of the release year, fitted and applied on all valid songs."""
    from heldout.operators.trees import fit_tree_regressor, tree_predict
    rows = RunFolder(spark, "song_tree_regressor").table(valid_songs(spark, data_dir), "rows")
    model = fit_tree_regressor(rows, "features", "year")
    return tree_predict(model, rows, "features").select("song_id", "prediction")


def song_tree_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nodes of the song-era tree: splits, leaves, row and positive counts, predictions."""
    from heldout.operators.trees import fit_tree_classifier, tree_nodes
    run = RunFolder(spark, "song_tree_describe")
    model = fit_tree_classifier(_era_rows(spark, data_dir), "features", "era")
    return tree_nodes(spark, model, run)


def song_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete songs written as headerless numeric CSV (id, year, 90 values) and read back into vectors."""
    from heldout.sources.csv_io import read_numeric_csv, write_numeric_csv
    run = RunFolder(spark, "song_csv_roundtrip")
    s = complete_songs(spark, data_dir)
    path = run.sub("songs_csv")
    write_numeric_csv(s.select("song_id", "year", *[F.col("features")[j].alias(f"f{j + 1}") for j in range(SONG_WIDTH)]),
                      path)
    back = read_numeric_csv(spark, path, [("song_id", "bigint"), ("year", "int")],
                            [f"f{j + 1}" for j in range(SONG_WIDTH)])
    return back.select("song_id", "year", F.array(*[F.col(f"f{j + 1}") for j in range(SONG_WIDTH)]).alias("features"))


def song_year_pca_ablation(spark: SparkSession, data_dir: str, k: int = 50, seed: int = 11) -> DataFrame:
    """Era classifiers and year regressors with and without 50 principal components, on held-out songs.

    Valid songs are split about 70/30 (seed 11); features are divided by
    their training standard deviation (not centred); variant ``pca50``
    projects them on the top 50 training directions, variant ``all`` keeps
    the 90 values.  Models: tree_classifier (Gini, depth 5, 32 bins), svm
    (hinge, L2 0.01, 20 descent steps, plus a bias feature), tree_regressor
    (variance, depth 5, 32 bins) and linear (squared loss, 20 steps of 1/L on
    the training sufficient statistics, the intercept set to its optimum
    after each step).  Returns (model, variant, metric,
    value): error and auc_hard for classifiers, mse for regressors.
    """
    import numpy as np

    from heldout.operators.descent import Descent, fit_descent
    from heldout.operators.least_squares import descend_on_gram, gram_stats
    from heldout.operators.metrics import auc_hard_expr
    from heldout.operators.trees import fit_tree_classifier, fit_tree_regressor
    run = RunFolder(spark, "song_year_pca_ablation")
    rows = random_split(valid_songs(spark, data_dir, run), ["song_id"], seed, 0.7)
    run.write(rows.select("song_id", "part"), "split")
    rows = rows.withColumn("era", (F.col("year") >= ERA_YEAR).cast("double"))
    stds = position_stds(rows.where(F.col("part") == TRAIN))
    scaled = rows.select("song_id", "part", "era", F.col("year").cast("double").alias("year"),
                         divide_by("features", stds).alias("all_x"))
    proj = fit_pca(scaled.where(F.col("part") == TRAIN), "all_x", k)
    feats = project(proj, scaled, "all_x", "pca_x").persist()
    results = []
    for variant, col, width in (("all", "all_x", SONG_WIDTH), ("pca50", "pca_x", k)):
        train = feats.where(F.col("part") == TRAIN)
        tree_c = fit_tree_classifier(train, col, "era")
        tree_r = fit_tree_regressor(train, col, "year")
        names = [f"x{j}" for j in range(width)]
        flat = feats.select("part", "era", "year", *[F.col(col)[j].alias(n) for j, n in enumerate(names)],
                            F.lit(1.0).alias("bias"))
        flat_train = flat.where(F.col("part") == TRAIN).persist()
        svm = fit_descent(flat_train, [*names, "bias"], "era", [Descent("svm", "hinge", "l2", 0.01, 1.0, 20)])["svm"]
        stats = gram_stats(flat_train, names, "year")
        step = 1.0 / float(np.linalg.eigvalsh(stats.S).max())
        linear = descend_on_gram(stats, Descent("linear", "squared", "none", 0.0, step, 20, intercept=True),
                                 decay=False, profile_intercept=True)
        flat_train.unpersist()
        test = feats.where(F.col("part") == TEST).withColumn("_f", array_to_vector(F.col(col)))
        test = tree_c.setFeaturesCol("_f").setPredictionCol("p_tree_c").setProbabilityCol("_pc") \
            .setRawPredictionCol("_rc").transform(test)
        test = tree_r.setFeaturesCol("_f").setPredictionCol("p_tree_r").transform(test)
        xs = [F.col(col)[j] for j in range(width)]
        test = test.select("era", "year", "p_tree_c", "p_tree_r",
                           (svm.margin(xs + [F.lit(1.0)]) > 0).cast("double").alias("p_svm"),
                           linear.margin(xs).alias("p_linear"))
        aggs = [F.count(F.lit(1)).alias("n")]
        for m in ("tree_c", "svm"):
            p, y = F.col(f"p_{m}"), F.col("era")
            tp = F.count(F.when((y == 1) & (p == 1), 1))
            fp = F.count(F.when((y == 0) & (p == 1), 1))
            fn = F.count(F.when((y == 1) & (p == 0), 1))
            tn = F.count(F.when((y == 0) & (p == 0), 1))
            aggs += [F.avg((y != p).cast("double")).alias(f"{m}__error"), auc_hard_expr(tp, fp, fn, tn).alias(f"{m}__auc_hard")]
        for m in ("tree_r", "linear"):
            aggs.append(F.avg(F.pow(F.col("year") - F.col(f"p_{m}"), 2)).alias(f"{m}__mse"))
        wide = test.agg(*aggs)
        names_map = {"tree_c": "tree_classifier", "svm": "svm", "tree_r": "tree_regressor", "linear": "linear"}
        structs = [F.struct(F.lit(names_map[c.split("__")[0]]).alias("model"), F.lit(variant).alias("variant"),
                            F.lit(c.split("__")[1]).alias("metric"), F.col(c).cast("double").alias("value"))
                   for c in wide.columns if "__" in c]
        results.append(wide.select(F.inline(F.array(*structs))))
    long_df = results[0].unionByName(results[1])
    out = spark.read.parquet(run.write(long_df, "metrics"))
    feats.unpersist()
    return out


# Reference SQL of the song label jobs (DuckDB dialect), used by the tests.
SONG_LABEL_LEXICAL_SQL = """
SELECT song_id, CAST(year AS VARCHAR) AS year_text,
       CASE WHEN CAST(year AS VARCHAR) >= '1965' THEN 1.0 ELSE 0.0 END AS label
FROM song_tracks"""

SONG_LABEL_NUMERIC_SQL = """
SELECT song_id, year, CASE WHEN year IS NULL OR year <= 0 THEN NULL WHEN year >= 1965 THEN 1.0 ELSE 0.0 END AS label
FROM song_tracks"""

SONG_COLUMN_SUMMARY_SQL = """
WITH v AS (SELECT features FROM song_tracks
           WHERE len(features) = 90 AND list_bool_and(list_transform(features, lambda x: x IS NOT NULL))),
e AS (SELECT unnest(generate_series(1, 90)) AS position, unnest(features) AS x FROM v)
SELECT position::INTEGER AS position, avg(x) AS mean, var_samp(x) AS variance,
       count(*) FILTER (WHERE x <> 0)::BIGINT AS nonzeros
FROM e GROUP BY position"""

SONG_ASSEMBLE_LABELED_SQL = """
SELECT song_id, year::DOUBLE AS label, features FROM song_tracks
WHERE year > 0 AND len(features) = 90 AND list_bool_and(list_transform(features, lambda x: x IS NOT NULL))"""

SONG_CSV_ROUNDTRIP_SQL = """
SELECT song_id, year, features FROM song_tracks
WHERE len(features) = 90 AND list_bool_and(list_transform(features, lambda x: x IS NOT NULL))"""
