"""Held-out metrics as DataFrame aggregations.

All metrics are grouped by optional model columns (``by``) so that one pass
scores every model of an experiment.  The exact ROC area ranks scores by
range partitioning: scores are first collapsed to (score, positives,
negatives), so one shared by a third of all rows is one row; they are dealt to
tasks in ranges and sorted there; each run of sorted scores gives one row with
its own pairs in order; and the negatives of the runs below it complete them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType


def _cols(by: Sequence[str]) -> list[Column]:
    return [F.col(c) for c in by]


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, or null when den is 0 or null."""
    return F.when(den != F.lit(0), num.cast("double") / den.cast("double"))


def binary_counts(df: DataFrame, label: str, prediction: str, by: Sequence[str] = ()) -> DataFrame:
    """tp, fp, fn, tn and n per group for 0/1 labels and predictions."""
    y, p = F.col(label), F.col(prediction)
    return df.groupBy(*_cols(by)).agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when((y == 1) & (p == 1), 1)).alias("tp"),
        F.count(F.when((y == 0) & (p == 1), 1)).alias("fp"),
        F.count(F.when((y == 1) & (p == 0), 1)).alias("fn"),
        F.count(F.when((y == 0) & (p == 0), 1)).alias("tn"),
    )


def auc_hard_expr(tp: Column, fp: Column, fn: Column, tn: Column) -> Column:
    """(TPR + TNR) / 2 from hard predictions; null when either rate is undefined."""
    return (safe_ratio(tp, tp + fn) + safe_ratio(tn, tn + fp)) / F.lit(2.0)


def auc_swapped_expr(tp: Column, fp: Column, fn: Column, tn: Column) -> Column:
    """(PPV + NPV) / 2: the value obtained when label and prediction change places."""
    return (safe_ratio(tp, tp + fp) + safe_ratio(tn, tn + fn)) / F.lit(2.0)


def error_rate_expr(label: Column, prediction: Column) -> Column:
    """Aggregate: share of rows where prediction differs from label (denominator: scored rows)."""
    return F.avg((label != prediction).cast("double"))


def accuracy_expr(label: Column, prediction: Column) -> Column:
    return F.avg((label == prediction).cast("double"))


def mse_expr(label: Column, prediction: Column) -> Column:
    return F.avg(F.pow(label - prediction, F.lit(2.0)))


def r2_expr(label: Column, prediction: Column) -> Column:
    """1 - RSS/TSS with TSS around the mean label; null when TSS is 0 (not the squared correlation)."""
    rss = F.avg(F.pow(label - prediction, F.lit(2.0)))
    tss = F.var_pop(label)
    return F.when(tss != F.lit(0.0), F.lit(1.0) - rss / tss)


def _ordered_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each run of a group's sorted scores: what it holds, and its pairs of a higher positive and a lower negative."""
    for batch in batches:
        if not batch.num_rows:
            continue
        groups = batch["_group"].to_numpy()
        starts = np.flatnonzero(np.diff(groups, prepend=~groups[:1]))
        pos, neg = batch["_pos"].to_numpy().astype(float), batch["_neg"].to_numpy().astype(float)
        below = np.cumsum(neg) - neg
        below -= np.repeat(below[starts], np.diff(starts, append=len(groups)))  # within the run
        sums = [pa.array(np.add.reduceat(x, starts)) for x in (pos, neg, pos * (below + neg / 2))]
        kept = batch.drop_columns(["_group", "_pos", "_neg"])
        yield pa.RecordBatch.from_arrays([*kept.take(pa.array(starts)).columns, *sums], [*kept.schema.names, "_pos", "_neg", "_pairs"])


def auc_roc(df: DataFrame, score: str, label: str, by: Sequence[str] = ()) -> DataFrame:
    """Exact area under the ROC curve per group: P(score+ > score-) + P(tie)/2.

    Returns ``by`` columns plus n_pos, n_neg and auc (null when a class is absent).
    Rows with a null score or label are ignored.
    """
    keys = list(by)
    counts = df.where(F.col(score).isNotNull() & F.col(label).isNotNull()).groupBy(
        *keys, (F.col(score).cast("double") + F.lit(0.0)).alias("_score")).agg(
        F.count(F.when(F.col(label) == 1, 1)).alias("_pos"), F.count(F.when(F.col(label) != 1, 1)).alias("_neg"))
    group = F.xxhash64(*keys) if keys else F.lit(0).cast("bigint")  # tells neighbouring groups apart
    ranges = counts.repartitionByRange(*keys, "_score").sortWithinPartitions(*keys, "_score")
    sums = [StructField(name, DoubleType()) for name in ("_pos", "_neg", "_pairs")]
    runs = ranges.withColumn("_group", group).mapInArrow(
        _ordered_pairs, StructType([*counts.select(*keys, "_score").schema, *sums]))
    lower = Window.partitionBy(*keys).orderBy("_score").rowsBetween(Window.unboundedPreceding, -1)  # a row a run
    total = runs.withColumn("_below", F.coalesce(F.sum("_neg").over(lower), F.lit(0.0))).groupBy(*keys).agg(
        F.sum("_pos").cast("bigint").alias("n_pos"), F.sum("_neg").cast("bigint").alias("n_neg"),
        F.sum(F.col("_pairs") + F.col("_pos") * F.col("_below")).alias("_pairs"))
    return total.select(*keys, "n_pos", "n_neg",
                        F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                               F.col("_pairs") / (F.col("n_pos").cast("double") * F.col("n_neg"))).alias("auc"))


def metrics_report(wide: DataFrame, id_cols: Sequence[str], metric_cols: Sequence[str]) -> DataFrame:
    """Long form ``(id_cols..., metric, value)`` of a wide metrics table; null metrics stay null."""
    return wide.unpivot(list(id_cols), list(metric_cols), "metric", "value")
