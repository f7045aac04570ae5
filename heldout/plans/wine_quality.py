"""Wine quality models in use: monthly retraining, which measurements are worth taking, and the training file."""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heldout.operators.least_squares import gram_stats, gram_stats_by, pooled, ridge_sum
from heldout.plans.common import all_present, wine_valid
from heldout.plans.wine_lines import wine_line_records
from heldout.session import RunFolder
from heldout.sources.csv_io import write_csv
from heldout.sources.tables import WINE_MEASUREMENTS, read_table


def wine_monthly_backtest(spark: SparkSession, data_dir: str, alpha: float = 0.5) -> DataFrame:
    """Each month's squared error of a ridge model of the grade that was trained on all earlier months.

    One pass gives every month's means, covariances and extremes; training and
    testing need no more.  Measurements are scaled to the training rows' minimum
    and maximum.  ``baseline_mse`` is the error of the mean training grade; both
    errors are null in the first month.
    """
    month = F.trunc(F.to_date(F.to_utc_timestamp("tested_at", F.current_timezone())), "month")
    rows = read_table(spark, data_dir, "wine_samples").where(all_present([*WINE_MEASUREMENTS, "quality"])).select(
        month.alias("month"), *WINE_MEASUREMENTS, "quality")
    stats = gram_stats_by(rows, WINE_MEASUREMENTS, "quality", "month")
    ends = {r[0]: np.array(r[1:], float) for r in rows.groupBy("month").agg(
        *[F.min(c) for c in WINE_MEASUREMENTS], *[F.max(c) for c in WINE_MEASUREMENTS]).collect()}
    out, months, width = [], sorted(stats), len(WINE_MEASUREMENTS)
    for i, now in enumerate(months):
        errors = None, None
        if i:
            train = pooled([stats[m] for m in months[:i]])
            low = np.min([ends[m][:width] for m in months[:i]], axis=0)
            span = np.max([ends[m][width:] for m in months[:i]], axis=0) - low
            factor = np.divide(1.0, span, out=np.zeros(width), where=span > 0)
            model, test = ridge_sum(train.scaled(low, factor), alpha), stats[now].scaled(low, factor)
            w, off = model.weights, test.my - model.intercept - float(test.mx @ model.weights)
            errors = test.syy - 2 * float(w @ test.sxy) + float(w @ test.S @ w) + off ** 2, test.syy + (test.my - train.my) ** 2
        out.append((now, sum(stats[m].n for m in months[:i]), stats[now].n, *errors))
    return spark.createDataFrame(out, "month date, n_train bigint, n_test bigint, mse double, baseline_mse double")


def wine_measurement_subsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each number of measurements, those whose linear model of the grade leaves the smallest squared error.

    One pass gives the covariances; all subsets are solved from them.  ``chosen``
    marks the number with the smallest Bayesian information criterion.
    """
    schema = "k int, measurements array<string>, rss double, bic double, chosen boolean"
    rows = wine_valid(spark, data_dir)
    if rows.isEmpty():
        return spark.createDataFrame([], schema)
    stats = gram_stats(rows, WINE_MEASUREMENTS, "quality")
    deviation = np.sqrt(np.diag(stats.S))
    scaled = stats.scaled(np.zeros(stats.d), np.divide(1.0, deviation, out=np.zeros(stats.d), where=deviation > 0))
    best = []
    for k in range(stats.d + 1):
        subsets = np.array(list(combinations(range(stats.d), k)), int)  # for k = 0, one empty row
        sxy = scaled.sxy[subsets]
        inverse = np.linalg.pinv(scaled.S[subsets[:, :, None], subsets[:, None, :]], rcond=1e-12, hermitian=True) if k else np.zeros((1, 0, 0))
        rss = stats.n * np.maximum(stats.syy - np.einsum("si,sij,sj->s", sxy, inverse, sxy), 0)
        best.append(([WINE_MEASUREMENTS[j] for j in subsets[rss.argmin()]], float(rss.min())))
    bic = [stats.n * np.log(rss / stats.n) + (k + 1) * np.log(stats.n) if stats.n > k + 1 and rss > 1e-9 * best[0][1] else None
           for k, (_, rss) in enumerate(best)]
    least = min((float(b), k) for k, b in enumerate(bic) if b is not None)[1] if any(b is not None for b in bic) else None
    return spark.createDataFrame([(k, names, rss, None if b is None else float(b), k == least)
                                  for k, ((names, rss), b) in enumerate(zip(best, bic))], schema)


def wine_training_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct wine measurement of the lab samples and the raw exports, written as one clean CSV table.

    The CSV has the measurements, the grade and ``quality_binary`` (grade 6 or
    more).  ``n_samples`` and ``n_lines`` count the rows that a measurement stands
    for.  Rows left out are counted by source in ``left_out``.
    """
    run = RunFolder(spark, "wine_training_file")
    samples = read_table(spark, data_dir, "wine_samples").select(*[F.col(c).cast("double").alias(c) for c in [*WINE_MEASUREMENTS, "quality"]])
    records = wine_line_records(read_table(spark, data_dir, "wine_lines").select("file_name", "line_no", "line"))
    names = [*WINE_MEASUREMENTS, "quality"]
    lines = records.select(*[F.when(F.col("status") == "ok", F.get("values", F.lit(j))).alias(c) for j, c in enumerate(names)])
    both = samples.withColumn("source", F.lit("wine_samples")).unionByName(lines.withColumn("source", F.lit("wine_lines")))
    run.write(both.where(~all_present(names)).groupBy("source").count(), "left_out")
    table = run.table(both.where(all_present(names)).groupBy(*names).agg(
        (F.col("quality") >= 6).cast("int").alias("quality_binary"), F.count_if(F.col("source") == "wine_samples").alias("n_samples"),
        F.count_if(F.col("source") == "wine_lines").alias("n_lines")), "measurements")
    write_csv(table.drop("n_samples", "n_lines"), run.sub("training_csv"))
    return table
