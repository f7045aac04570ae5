"""Feature assembly for ``pyspark.ml`` estimators: scalar columns into one vector column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame


def assemble(df: DataFrame, x_cols: Sequence[str], out: str = "features") -> DataFrame:
    """Add ``out``: the ``x_cols`` as one vector; a null feature is an error rather than a dropped row."""
    return VectorAssembler(inputCols=list(x_cols), outputCol=out, handleInvalid="error").transform(df)
