"""LIBSVM text: strict parsing into sparse rows, and writing rows back as LIBSVM files.

A line is ``label index:value index:value ...`` with single spaces, 1-based
strictly ascending indices within the declared width and finite values.
Parsing is pure Column expressions (regular expressions and array functions);
a malformed line is flagged, never dropped silently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A finite decimal number, optionally with an exponent (no nan or infinity).
NUMBER = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
# A label, then feature tokens: a 1-based integer index, a colon and a finite number.  One space may follow.
# The tokens match possessively (*+): without steps back, so that lines of any length match in one pass.
LINE_PATTERN = rf"^{NUMBER}(?: [0-9]{{1,9}}:{NUMBER})*+ ?\z"


def parse_libsvm(line: Column, width: int) -> Column:
    """struct(valid, label, indices (0-based), values); label, indices and values are null when invalid.

    The line is checked as a whole and its numbers are taken out as arrays.
    Checking each token in a lambda function instead repeats the check wherever
    its result is used, because Spark does not share work inside lambda functions.
    """
    well_formed = F.coalesce(line.rlike(LINE_PATTERN), F.lit(False))
    label = F.substring_index(line, " ", 1).try_cast("double")
    indices = F.transform(F.regexp_extract_all(line, F.lit(" ([0-9]+):"), F.lit(1)).try_cast("array<int>"), lambda i: i - 1)
    values = F.regexp_extract_all(line, F.lit(":([^ ]+)"), F.lit(1)).try_cast("array<double>")
    in_range = (F.array_min(indices) >= 0) & (F.array_max(indices) < width)
    ascending = indices == F.sort_array(F.array_distinct(indices))
    infinity = float("inf")  # what a number like 1e999 becomes
    finite = (F.array_min(values) > -infinity) & (F.array_max(values) < infinity)
    valid = well_formed & (F.abs(label) < infinity) & ((F.size(indices) == 0) | (in_range & ascending & finite))
    return F.struct(
        valid.alias("valid"),
        F.when(valid, label).alias("label"),
        F.when(valid, indices).alias("indices"),
        F.when(valid, values).alias("values"))


def to_libsvm_line(label: Column, indices: Column, values: Column, extra: list[tuple[int, Column]] = ()) -> Column:
    """``label i:v ...`` with 1-based indices; ``extra`` appends (1-based index, value) pairs after them."""
    pairs = F.transform(F.sequence(F.lit(1), F.size(indices)),
                        lambda k: F.concat((F.element_at(indices, k) + 1).cast("string"), F.lit(":"),
                                           F.element_at(values, k).cast("string")))
    parts = [label.cast("string"), F.when(F.size(indices) > 0, F.array_join(pairs, " "))]
    for i, v in extra:
        parts.append(F.concat(F.lit(f"{i}:"), v.cast("string")))
    return F.concat_ws(" ", *parts)


def write_libsvm_text(df: DataFrame, line: str, path: str) -> str:
    """Write one LIBSVM line per row as a new text folder."""
    df.select(F.col(line).alias("value")).write.mode("errorifexists").text(path)
    return path


def read_libsvm(spark: SparkSession, path: str, width: int) -> DataFrame:
    """Spark's LIBSVM reader with a declared width (no pass to infer it): label and sparse features."""
    return spark.read.format("libsvm").option("numFeatures", str(width)).load(path)
