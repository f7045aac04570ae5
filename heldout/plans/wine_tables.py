"""Wine table jobs: labels, labelled examples, splits, scaling, fixed-weight scoring and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heldout.functions.labels import threshold_label
from heldout.operators.profile import (
    boxplot_from_long, boxplot_stats, column_summary, histogram, histogram_from_long, stack_columns)
from heldout.operators.scale import minmax_bounds_table, minmax_expr, min_max
from heldout.operators.split import exact_split
from heldout.plans.common import all_present
from heldout.session import RunFolder
from heldout.sources.tables import WINE_MEASUREMENTS, read_table


def _wine(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "wine_samples")


def wine_label_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sample with its grade and good = 1.0 when grade >= 6 (inclusive), 0.0 below, null for null."""
    return _wine(spark, data_dir).select("sample_id", "quality", threshold_label("quality", 6).alias("good"))


def assemble_labeled(df: DataFrame, id_col: str, label: str, features: list[str],
                     run: RunFolder | None = None) -> DataFrame:
    """Rows whose label and features are all present, as (id, label double, features array<double>).

    A feature list that names the label column is rejected.  When ``run`` is
    given, the count of dropped rows is written under it as ``dropped``.
    """
    if label in features:
        raise ValueError(f"the label column {label!r} cannot also be a feature")
    keep = all_present([label, *features])
    if run is not None:
        run.write(df.agg(F.count(F.when(~keep, 1)).alias("dropped_rows")), "dropped")
    return df.where(keep).select(
        id_col, F.col(label).cast("double").alias("label"),
        F.array(*[F.col(c).cast("double") for c in features]).alias("features"))


def wine_assemble_labeled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled wine examples: grade as label, the 11 measurements as the feature vector."""
    run = RunFolder(spark, "wine_assemble_labeled")
    return assemble_labeled(_wine(spark, data_dir), "sample_id", "quality", list(WINE_MEASUREMENTS), run)


def wine_split_exact(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Exactly floor(0.6 N) samples in training, chosen by a seeded hash permutation."""
    return exact_split(_wine(spark, data_dir).select("sample_id"), "sample_id", seed, 0.6)


def wine_minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every measurement rescaled to 0..1 with its minimum and maximum over the table."""
    wine = _wine(spark, data_dir)
    bounds = min_max(wine, [F.col(c) for c in WINE_MEASUREMENTS])
    return wine.select("sample_id", *[minmax_expr(F.col(c), lo, hi).alias(c)
                                      for c, (lo, hi) in zip(WINE_MEASUREMENTS, bounds)])


# Fixed scoring rule of wine_predict_linear: weights of alcohol, volatile acidity, sulphates and the bias.
RULE_WEIGHTS = {"alcohol": 1.0, "volatile_acidity": -2.0, "sulphates": 1.5}
RULE_BIAS = -10.0


def wine_predict_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every sample with fixed linear weights: margin, logistic probability and class (margin > 0)."""
    score = F.lit(RULE_BIAS)
    for c, w in RULE_WEIGHTS.items():
        score = score + F.lit(w) * F.col(c)
    return (_wine(spark, data_dir)
            .select("sample_id", score.alias("score"))
            .select("sample_id", "score",
                    (F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("score")))).alias("probability"),
                    F.when(F.col("score").isNotNull(), (F.col("score") > 0).cast("double")).alias("prediction")))


def wine_column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per measurement: count, mean, sample variance and non-zero count (nulls ignored)."""
    return column_summary(_wine(spark, data_dir), WINE_MEASUREMENTS)


def wine_boxplot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quartiles, whiskers and outlier counts of every measurement."""
    return boxplot_stats(_wine(spark, data_dir), WINE_MEASUREMENTS)


def wine_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten equal-width bins per measurement between its minimum and maximum, empty bins included."""
    return histogram(_wine(spark, data_dir), WINE_MEASUREMENTS, 10)


def wine_profile_plots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot and histogram numbers of each measurement, raw and min-max scaled over the table.

    Statistics are computed once on raw values; scaled ones are derived by
    scaling the order statistics and whiskers (scaling is monotone), so both
    stages describe the same rows and bin counts agree exactly.
    """
    wine = _wine(spark, data_dir)
    long_df = RunFolder(spark, "wine_profile_plots").table(stack_columns(wine, WINE_MEASUREMENTS), "values")
    box = boxplot_from_long(long_df, ["column"])
    hist = histogram_from_long(long_df, ["column"], bins=10)
    bounds = minmax_bounds_table(wine, list(WINE_MEASUREMENTS))
    rng = F.col("hi") - F.col("lo")

    def scaled(x):
        return F.when(rng == 0, F.lit(0.0)).otherwise((x - F.col("lo")) / rng)

    def q_scaled(name):
        lo_v, hi_v = scaled(F.col(f"{name}_lo")), scaled(F.col(f"{name}_hi"))
        return lo_v + (hi_v - lo_v) * F.col(f"{name}_frac")

    b = box.join(F.broadcast(bounds), "column")
    stats = ["q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers"]
    raw = b.select("column", *[F.col(s).cast("double").alias(s) for s in stats])
    sc = b.select("column", q_scaled("q1").alias("q1"), q_scaled("median").alias("median"),
                  q_scaled("q3").alias("q3"), scaled(F.col("lower_whisker")).alias("lower_whisker"),
                  scaled(F.col("upper_whisker")).alias("upper_whisker"),
                  F.col("outliers").cast("double").alias("outliers"))
    box_long = (raw.unpivot(["column"], stats, "stat", "value").withColumn("stage", F.lit("raw"))
                .unionByName(sc.unpivot(["column"], stats, "stat", "value").withColumn("stage", F.lit("scaled"))))
    bins = hist.select("column", F.format_string("bin_%02d", F.col("bin")).alias("stat"),
                       F.col("count").cast("double").alias("value"))
    bins_long = (bins.withColumn("stage", F.lit("raw"))
                 .unionByName(bins.withColumn("stage", F.lit("scaled"))))
    return box_long.unionByName(bins_long).select("stage", "column", "stat", "value")


def wine_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wine samples written as CSV with a header and read back with the declared schema, unchanged.

    Nulls are empty fields, variety text keeps its case and spaces, timestamps
    carry microseconds and zone; a malformed row fails the read.
    """
    from heldout.sources.csv_io import read_csv, write_csv
    run = RunFolder(spark, "wine_csv_roundtrip")
    wine = _wine(spark, data_dir)
    path = write_csv(wine, run.sub("wine_csv"))
    return read_csv(spark, path, wine.schema)


def wine_variety_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per wine kind (variety trimmed and lower-cased; null kept as its own group) and measurement:
    count, mean, sample variance (null if fewer than two values) and non-zero count."""
    wine = _wine(spark, data_dir).withColumn("variety", F.lower(F.trim(F.col("variety"))))
    long_df = stack_columns(wine, WINE_MEASUREMENTS, keep=["variety"])
    return long_df.groupBy("variety", "column").agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"),
        F.when(F.count("value") >= 2, F.var_samp("value")).alias("variance"),
        F.count(F.when(F.col("value") != 0, 1)).alias("nonzeros"))


_MEAS = ", ".join(WINE_MEASUREMENTS)
_MEAS_PRESENT = " AND ".join(f"{c} IS NOT NULL" for c in (*WINE_MEASUREMENTS, "quality"))

# Reference SQL of the wine table jobs (DuckDB dialect), used by the tests.
WINE_LABEL_THRESHOLD_SQL = """
SELECT sample_id, quality, CASE WHEN quality IS NULL THEN NULL WHEN quality >= 6 THEN 1.0 ELSE 0.0 END AS good
FROM wine_samples"""

WINE_ASSEMBLE_LABELED_SQL = f"""
SELECT sample_id, quality::DOUBLE AS label, [{_MEAS}]::DOUBLE[] AS features
FROM wine_samples WHERE {_MEAS_PRESENT}"""

WINE_MINMAX_SCALE_SQL = "WITH b AS (SELECT " + ", ".join(
    f"min({c}) AS {c}_lo, max({c}) AS {c}_hi" for c in WINE_MEASUREMENTS) + """ FROM wine_samples)
SELECT sample_id, """ + ", ".join(
    f"CASE WHEN {c} IS NULL THEN NULL WHEN {c}_hi = {c}_lo THEN 0.0 ELSE ({c} - {c}_lo) / ({c}_hi - {c}_lo) END AS {c}"
    for c in WINE_MEASUREMENTS) + "\nFROM wine_samples, b"

WINE_PREDICT_LINEAR_SQL = """
WITH s AS (SELECT sample_id, -10.0 + 1.0 * alcohol + -2.0 * volatile_acidity + 1.5 * sulphates AS score
           FROM wine_samples)
SELECT sample_id, score, 1 / (1 + exp(-score)) AS probability,
       CASE WHEN score IS NULL THEN NULL WHEN score > 0 THEN 1.0 ELSE 0.0 END AS prediction
FROM s"""

_LONG_SQL = f"""(UNPIVOT (SELECT {_MEAS} FROM wine_samples) ON {_MEAS} INTO NAME "column" VALUE value)"""

WINE_COLUMN_SUMMARY_SQL = f"""
SELECT "column", count(value)::BIGINT AS n, avg(value) AS mean,
       CASE WHEN count(value) >= 2 THEN var_samp(value) END AS variance,
       count(*) FILTER (WHERE value <> 0)::BIGINT AS nonzeros
FROM {_LONG_SQL} GROUP BY 1"""

WINE_BOXPLOT_STATS_SQL = f"""
WITH v AS (SELECT "column", value::DOUBLE AS value FROM {_LONG_SQL}),
q AS (SELECT "column", quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
             quantile_cont(value, 0.75) AS q3 FROM v GROUP BY "column"),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS hf FROM q)
SELECT f."column", q1, median, q3, min(value) FILTER (WHERE value >= lf) AS lower_whisker,
       max(value) FILTER (WHERE value <= hf) AS upper_whisker,
       count(*) FILTER (WHERE value < lf OR value > hf)::BIGINT AS outliers
FROM f JOIN v USING ("column") GROUP BY f."column", q1, median, q3"""

WINE_HISTOGRAM_SQL = f"""
WITH v AS (SELECT "column", value::DOUBLE AS value FROM {_LONG_SQL}),
r AS (SELECT "column", min(value) AS lo, max(value) AS hi FROM v GROUP BY "column"),
b AS (SELECT v."column", CASE WHEN hi = lo THEN 1
                              ELSE (SELECT count(*) FROM range(0, 10) e(i) WHERE value >= lo + i * ((hi - lo) / 10.0)) END AS bin
      FROM v JOIN r USING ("column")),
c AS (SELECT "column", bin, count(*) AS n FROM b GROUP BY ALL),
g AS (SELECT "column", lo, hi, range AS bin FROM r, range(1, 11))
SELECT g."column", g.bin::INTEGER AS bin,
       CASE WHEN hi = lo THEN lo ELSE lo + (g.bin - 1) * ((hi - lo) / 10.0) END AS bin_lo,
       CASE WHEN hi = lo THEN lo ELSE lo + g.bin * ((hi - lo) / 10.0) END AS bin_hi,
       coalesce(c.n, 0)::BIGINT AS count
FROM g LEFT JOIN c ON g."column" = c."column" AND g.bin = c.bin"""

WINE_SPLIT_EXACT_SQL = """
WITH h AS (SELECT sample_id, ('0x' || substr(md5('0:' || sample_id), 1, 8))::BIGINT AS h FROM wine_samples),
r AS (SELECT sample_id, row_number() OVER (ORDER BY h, sample_id) AS rn, count(*) OVER () AS n FROM h)
SELECT sample_id, CASE WHEN rn <= floor(0.6 * n) THEN 'train' ELSE 'test' END AS part FROM r"""

WINE_CSV_ROUNDTRIP_SQL = f"""
SELECT sample_id, variety, {_MEAS}, quality, tested_at AT TIME ZONE 'UTC' AS tested_at FROM wine_samples"""

WINE_PROFILE_PLOTS_SQL = f"""
WITH v AS (SELECT "column", value::DOUBLE AS value FROM {_LONG_SQL}),
r AS (SELECT "column", min(value) AS lo, max(value) AS hi FROM v GROUP BY "column"),
s AS (SELECT 'raw' AS stage, "column", value FROM v
      UNION ALL
      SELECT 'scaled', v."column", CASE WHEN hi = lo THEN 0.0 ELSE (value - lo) / (hi - lo) END
      FROM v JOIN r USING ("column")),
q AS (SELECT stage, "column", quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
             quantile_cont(value, 0.75) AS q3 FROM s GROUP BY ALL),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS hf FROM q),
box AS (SELECT f.stage, f."column", any_value(q1) AS q1, any_value(median) AS median, any_value(q3) AS q3,
               min(value) FILTER (WHERE value >= lf) AS lower_whisker,
               max(value) FILTER (WHERE value <= hf) AS upper_whisker,
               count(*) FILTER (WHERE value < lf OR value > hf)::DOUBLE AS outliers
        FROM f JOIN s USING (stage, "column") GROUP BY f.stage, f."column"),
b AS (SELECT v."column", CASE WHEN hi = lo THEN 1
                              ELSE (SELECT count(*) FROM range(0, 10) e(i) WHERE value >= lo + i * ((hi - lo) / 10.0)) END AS bin
      FROM v JOIN r USING ("column")),
g AS (SELECT "column", range AS bin FROM r, range(1, 11)),
h AS (SELECT g."column", g.bin, count(b.bin)::DOUBLE AS n FROM g LEFT JOIN b ON g."column" = b."column" AND g.bin = b.bin
      GROUP BY ALL)
SELECT stage, "column", stat, value FROM box
UNPIVOT (value FOR stat IN (q1, median, q3, lower_whisker, upper_whisker, outliers))
UNION ALL
SELECT st.stage, h."column", printf('bin_%02d', h.bin), h.n FROM h, (VALUES ('raw'), ('scaled')) st(stage)"""

WINE_VARIETY_PROFILE_SQL = f"""
SELECT variety, "column", count(value)::BIGINT AS n, avg(value) AS mean,
       CASE WHEN count(value) >= 2 THEN var_samp(value) END AS variance,
       count(*) FILTER (WHERE value <> 0)::BIGINT AS nonzeros
FROM (UNPIVOT (SELECT lower(trim(variety)) AS variety, {_MEAS} FROM wine_samples)
      ON {_MEAS} INTO NAME "column" VALUE value)
GROUP BY ALL"""
