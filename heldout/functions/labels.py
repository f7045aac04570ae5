"""Label expressions: numeric threshold, lexical threshold and exact string match."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def threshold_label(col: Column | str, threshold: float) -> Column:
    """1.0 when the value is at least ``threshold`` (inclusive), 0.0 below, null for null."""
    c = _c(col)
    return F.when(c.isNull(), F.lit(None).cast("double")).otherwise((c >= F.lit(threshold)).cast("double"))


def lexical_threshold_label(col: Column | str, threshold: str) -> Column:
    """1.0 when the value written as text is >= ``threshold`` in code-point order.

    This reproduces comparing years as strings: '2001' >= '1965' but also
    '999' >= '1965'.  Spark compares UTF-8 bytes, which is code-point order.
    """
    return (_c(col).cast("string") >= F.lit(threshold)).cast("double")


def equals_label(col: Column | str, positive: str) -> Column:
    """1.0 when the value equals ``positive`` exactly (case and spaces matter), else 0.0; null gives 0.0."""
    return _c(col).eqNullSafe(F.lit(positive)).cast("double")


def year_era_label(col: Column | str, first_year: int = 1965) -> Column:
    """1.0 for years >= ``first_year``, 0.0 for known earlier years, null for year 0 (unknown)."""
    c = _c(col)
    return (F.when(c.isNull() | (c <= 0), F.lit(None).cast("double"))
            .otherwise((c >= F.lit(first_year)).cast("double")))
