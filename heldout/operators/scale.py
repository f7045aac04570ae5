"""Feature scaling fitted with one aggregation and applied as a projection.

The fitted state is one or two doubles per column, collected to the driver
and inlined as literals, so applying a scaler never shuffles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sample_stds(df: DataFrame, cols: Sequence[Column]) -> list[float]:
    """Sample standard deviation (divisor n - 1) of each column; 0.0 when undefined (n < 2)."""
    if not cols:
        return []
    row = df.agg(*[F.stddev_samp(c) for c in cols]).first()
    return [0.0 if v is None or v != v else float(v) for v in row]


def min_max(df: DataFrame, cols: Sequence[Column]) -> list[tuple[float | None, float | None]]:
    """(min, max) of each column over its non-null values."""
    if not cols:
        return []
    row = df.agg(*[e for c in cols for e in (F.min(c), F.max(c))]).first()
    return [(row[2 * i], row[2 * i + 1]) for i in range(len(cols))]


def minmax_expr(col: Column, lo: float | None, hi: float | None) -> Column:
    """(x - lo) / (hi - lo), or 0.0 for a constant column; null stays null."""
    if lo is None or hi is None:
        return F.lit(None).cast("double")
    if hi == lo:
        return F.when(col.isNotNull(), F.lit(0.0))
    return (col - F.lit(float(lo))) / F.lit(float(hi) - float(lo))


def minmax_bounds_table(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """One row per column: (column, lo, hi) -- the fitted state of a min-max scaler, as a table."""
    row = df.agg(*[e for c in names for e in (F.min(c).cast("double").alias(f"{c}__lo"),
                                               F.max(c).cast("double").alias(f"{c}__hi"))])
    return row.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"{c}__lo").alias("lo"), F.col(f"{c}__hi").alias("hi"))
        for c in names])))
