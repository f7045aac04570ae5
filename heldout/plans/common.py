"""Shared preparation steps of the jobs: valid rows, labels, scaled feature columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heldout.functions.labels import threshold_label
from heldout.functions.vectors import scale_elements
from heldout.operators.scale import sample_stds
from heldout.sources.tables import WINE_MEASUREMENTS, read_table


def all_present(cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def wine_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wine samples whose 11 measurements and quality are all present."""
    wine = read_table(spark, data_dir, "wine_samples")
    return wine.select("sample_id", *WINE_MEASUREMENTS, "quality").where(
        all_present([*WINE_MEASUREMENTS, "quality"]))


def wine_good_label(df: DataFrame) -> DataFrame:
    """Add ``label``: 1.0 for a good wine (grade >= 6), else 0.0."""
    return df.withColumn("label", threshold_label("quality", 6))


def x_names(width: int, prefix: str = "x") -> list[str]:
    return [f"{prefix}{j}" for j in range(width)]


def std_scaled_columns(fit_rows: DataFrame, cols: Sequence[str], bias: bool = True, centre: bool = False,
                       prefix: str = "x") -> list[Column]:
    """Columns divided by their sample standard deviation over ``fit_rows`` (0 where it is 0),
    minus their mean over these rows first when ``centre``; then a constant 1.0 when ``bias``.
    Aliased x0, x1, ..., or with another ``prefix``."""
    stds = sample_stds(fit_rows, [F.col(c) for c in cols])
    values = [F.col(c) for c in cols]
    if centre:
        means = fit_rows.agg(*[F.avg(c) for c in cols]).first()
        values = [v - F.lit(float(m or 0.0)) for v, m in zip(values, means)]
    xs = scale_elements(values, stds)
    if bias:
        xs.append(F.lit(1.0))
    return [x.alias(n) for x, n in zip(xs, x_names(len(xs), prefix))]


def feature_names(cols: Sequence[str], bias: bool = True) -> list[str]:
    return [*cols, "bias"] if bias else list(cols)
