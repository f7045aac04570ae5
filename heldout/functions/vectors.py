"""Array-of-double helpers: element access, dot products and scaling inside Column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def dot_literal(xs: Sequence[Column], weights: Sequence[float], intercept: float = 0.0) -> Column:
    """``intercept + sum(w_j * x_j)`` with the weights inlined as literals; zero weights are skipped."""
    expr: Column = F.lit(float(intercept))
    for x, w in zip(xs, weights):
        if w != 0.0:
            expr = expr + x * F.lit(float(w))
    return expr


def scale_elements(xs: Sequence[Column], divisors: Sequence[float]) -> list[Column]:
    """x_j / s_j, or 0.0 where s_j is 0 (a constant column carries no signal)."""
    out = []
    for x, s in zip(xs, divisors):
        out.append(F.lit(0.0) if (s == 0.0 or s != s) else x / F.lit(float(s)))
    return out


def sparse_map(indices: Column, values: Column) -> Column:
    """index -> value map of a sparse row; materialise it once per row (``withColumn``) before lookups."""
    return F.map_from_arrays(indices, values)


def sparse_to_dense(indices: Column, values: Column, width: int, divisor: float = 1.0) -> Column:
    """Dense array of ``width`` values from ascending 0-based ``indices`` and ``values``; absent entries are 0.

    Each value is put behind the zeros that part it from the one before; the
    zeros behind the last value follow alone.
    """
    gaps = F.zip_with(indices, F.concat(F.array(F.lit(-1)), indices),  # the second array is longer by one
                      lambda at, before: F.coalesce(at, F.lit(width)) - before - 1)
    parts = F.zip_with(gaps, values, lambda gap, value: F.when(value.isNull(), F.array_repeat(F.lit(0.0), gap)).otherwise(
        F.concat(F.array_repeat(F.lit(0.0), gap), F.array(value / F.lit(divisor)))))
    return F.flatten(parts)


def sparse_pick(lookup: Column, picks: Sequence[int]) -> list[Column]:
    """Values at the given 0-based indices of a sparse-row map (0.0 where absent), as separate Columns."""
    return [F.coalesce(F.try_element_at(lookup, F.lit(int(j))), F.lit(0.0)) for j in picks]
