"""Pieces shared by the experiment jobs: side outputs and the metrics report round trip."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heldout.operators.metrics import metrics_report
from heldout.session import RunFolder


def write_report(spark: SparkSession, run: RunFolder, wide: DataFrame, id_cols: Sequence[str],
                 metric_cols: Sequence[str]) -> DataFrame:
    """Write the long report ``(ids..., metric, value)`` and return it read back from the run folder.

    Reading the written table back cuts the lineage: callers may release
    cached inputs, and a lost executor cannot force the models to be refit.
    """
    long_df = metrics_report(wide.select(*id_cols, *[F.col(c).cast("double").alias(c) for c in metric_cols]),
                             id_cols, metric_cols)
    return spark.read.parquet(run.write(long_df, "metrics"))


def widen(report: DataFrame, id_cols: Sequence[str], metric_cols: Sequence[str]) -> DataFrame:
    """The report back in wide form, one column per metric (a pivot with known values: no extra pass)."""
    return (report.groupBy(*id_cols).pivot("metric", list(metric_cols)).agg(F.first("value"))
            .select(*id_cols, *metric_cols))
