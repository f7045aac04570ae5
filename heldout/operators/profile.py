"""Column profiles: summaries, exact and approximate quantiles, box-plot numbers and histograms.

Exact quantiles come from a radix selection: the bits of a double, read as a
whole number, sort like the double.  A first pass counts the values of each
group by their upper 16 bits, which tells in which of at most 65,536 counts a
wanted rank lies; the next pass counts the values with those bits by their next
16, and so on until a count holds equal values only, which takes four passes at
most.  Values are never sorted or sent anywhere, so neither a large group nor a
hot value burdens a task.
"""

from __future__ import annotations

import math
import struct
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def stack_columns(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = (),
                  name_col: str = "column", value_col: str = "value") -> DataFrame:
    """Long form: one row per (row, column) with a non-null value, cast to double."""
    structs = [F.struct(F.lit(c).alias(name_col), F.col(c).cast("double").alias(value_col)) for c in cols]
    return (df.select(*keep, F.inline(F.array(*structs)))
            .where(F.col(value_col).isNotNull()))


def column_summary(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column: n non-null, mean, sample variance (null if n < 2) and non-zero count.

    One pass with 4 scalar aggregates per column, then the single result row is
    turned into one row per column.
    """
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"{c}__n"), F.avg(x).alias(f"{c}__mean"),
                 F.var_samp(x).alias(f"{c}__var"), F.count(F.when(x != 0, 1)).alias(f"{c}__nz")]
    wide = df.agg(*aggs)
    structs = [F.struct(F.lit(c).alias("column"), F.col(f"{c}__n").alias("n"), F.col(f"{c}__mean").alias("mean"),
                        F.when(F.col(f"{c}__n") >= 2, F.col(f"{c}__var")).alias("variance"),
                        F.col(f"{c}__nz").alias("nonzeros")) for c in cols]
    return wide.select(F.inline(F.array(*structs)))


def ordered_bits(value: Column) -> Column:
    """A long that sorts as the double ``value`` does; -0.0 counts as 0.0."""
    bits = F.java_method(F.lit("java.lang.Double"), F.lit("doubleToLongBits"), value + F.lit(0.0)).cast("bigint")
    return F.when(bits < 0, bits.bitwiseXOR(F.lit(2 ** 63 - 1))).otherwise(bits)


def _from_ordered_bits(key: int) -> float:
    return struct.unpack("<d", struct.pack("<q", key ^ (2 ** 63 - 1) if key < 0 else key))[0]


def exact_order_stats(long_df: DataFrame, group: Sequence[str], value: str, probs: Sequence[float]) -> DataFrame:
    """Exact quantiles by linear interpolation at 0-based position (n - 1) p.

    Returns ``group`` columns plus prob, n, v_lo, v_hi, frac and quantile =
    v_lo + (v_hi - v_lo) * frac, where v_lo and v_hi are the order statistics
    at floor and ceil of (n - 1) p.  Null values must be filtered beforehand.
    The driver holds two rows per group and quantile.
    """
    g, spark = list(group), long_df.sparkSession
    base = long_df.select(*g, ordered_bits(F.col(value).cast("double")).alias("_key"))
    counts = [F.count(F.lit(1)).alias("_count"), F.min("_key").alias("_min"), F.max("_key").alias("_max")]

    def digits(passes: int) -> Column:
        return F.shiftright("_key", 64 - 16 * passes)

    def before(*keys: str) -> Column:
        """The values of a group that lie below those of a count."""
        window = Window.partitionBy(*keys).orderBy("_next").rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("_count").over(window), F.lit(0)).alias("_before")

    inside = (F.col("_rank") >= F.col("_before")) & (F.col("_rank") < F.col("_before") + F.col("_count"))
    rest = (F.col("_rank") - F.col("_before")).alias("_rank")
    names = [*g, "prob", "_upper", "_n", "_rank", "_next", "_min", "_max"]
    first = base.groupBy(*g, digits(1).alias("_next")).agg(*counts)
    position = (F.col("_n") - 1) * F.col("prob")
    found = (first.select("*", F.sum("_count").over(Window.partitionBy(*g)).alias("_n"), before(*g))
             .select("*", F.explode(F.array(*[F.lit(float(p)) for p in probs])).alias("prob"))
             .select("*", F.explode(F.array(F.lit(False), F.lit(True))).alias("_upper"))
             .withColumn("_rank", F.when(F.col("_upper"), F.ceil(position)).otherwise(F.floor(position)))
             .where(inside).select(*[rest if c == "_rank" else c for c in names]))
    schema, rows, done = found.schema, found.collect(), []
    for passes in (2, 3, 4, 5):
        done += [row for row in rows if row["_min"] == row["_max"]]
        rows = [row for row in rows if row["_min"] != row["_max"]]
        if not rows:
            break
        wanted = spark.createDataFrame(rows, schema).withColumnRenamed("_next", "_known").drop("_min", "_max")
        counted = (base.withColumn("_known", digits(passes - 1)).join(wanted.select(*g, "_known").distinct(), [*g, "_known"])
                   .groupBy(*g, "_known", digits(passes).alias("_next")).agg(*counts))
        rows = (counted.select("*", before(*g, "_known")).join(wanted, [*g, "_known"])
                .where(inside).select(*[rest if c == "_rank" else c for c in names]).collect())
    pairs: dict[tuple, dict[bool, float]] = {}
    for row in done:
        pairs.setdefault((*[row[c] for c in g], row["prob"], row["_n"]), {})[row["_upper"]] = _from_ordered_bits(row["_min"])
    out = []
    for key, ends in pairs.items():
        frac = math.modf((key[-1] - 1) * key[-2])[0]
        low, high = ends[False], ends[True]
        out.append((*key, low, high, frac, low + (high - low) * frac if frac else low))
    types = ", ".join([*[f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields[:len(g)]],
                       "prob double, n bigint, v_lo double, v_hi double, frac double, quantile double"])
    return spark.createDataFrame(out, types)


def quartiles_wide(long_df: DataFrame, group: Sequence[str], value: str = "value") -> DataFrame:
    """Exact q1, median, q3 per group, one row each, plus the order statistics behind them."""
    qs = exact_order_stats(long_df, group, value, [0.25, 0.5, 0.75])
    names = {0.25: "q1", 0.5: "median", 0.75: "q3"}
    aggs = []
    for p, nm in names.items():
        sel = F.col("prob") == F.lit(p)
        aggs += [F.max(F.when(sel, F.col("quantile"))).alias(nm),
                 F.max(F.when(sel, F.col("v_lo"))).alias(f"{nm}_lo"),
                 F.max(F.when(sel, F.col("v_hi"))).alias(f"{nm}_hi"),
                 F.max(F.when(sel, F.col("frac"))).alias(f"{nm}_frac")]
    return qs.groupBy(*group).agg(*aggs)


def boxplot_from_long(long_df: DataFrame, group: Sequence[str], value: str = "value") -> DataFrame:
    """q1, median, q3, whiskers (furthest values within 1.5 IQR of the box) and outlier count."""
    q = quartiles_wide(long_df, group, value)
    fences = q.select(*group, "q1", "median", "q3",
                      *[c for c in q.columns if c.endswith(("_lo", "_hi", "_frac"))],
                      (F.col("q1") - F.lit(1.5) * (F.col("q3") - F.col("q1"))).alias("_lf"),
                      (F.col("q3") + F.lit(1.5) * (F.col("q3") - F.col("q1"))).alias("_hf"))
    v = F.col(value)
    stats = (long_df.join(fences.select(*group, "_lf", "_hf"), list(group))
             .groupBy(*group).agg(
                 F.min(F.when(v >= F.col("_lf"), v)).alias("lower_whisker"),
                 F.max(F.when(v <= F.col("_hf"), v)).alias("upper_whisker"),
                 F.count(F.when((v < F.col("_lf")) | (v > F.col("_hf")), 1)).alias("outliers")))
    return fences.drop("_lf", "_hf").join(stats, list(group))


def boxplot_stats(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Box-plot numbers of each column: one row per column."""
    long_df = stack_columns(df, cols)
    return boxplot_from_long(long_df, ["column"]).select(
        "column", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers")


def histogram_from_long(long_df: DataFrame, group: Sequence[str], value: str = "value",
                        bins: int = 10) -> DataFrame:
    """Equal-width bins between each group's min and max; the last bin is closed.

    Bin b (1-based) covers [lo + (b-1) w, lo + b w) with w = (hi - lo) / bins.
    All bins are returned, empty ones with count 0; a constant group puts every
    value in bin 1 and gives bin_lo = bin_hi = lo for all bins.
    """
    g = list(group)
    v = F.col(value)
    ranges = long_df.groupBy(*g).agg(F.min(v).alias("_lo"), F.max(v).alias("_hi"))
    width = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    near = F.greatest(F.least(F.floor((v - F.col("_lo")) / width).cast("int") + 1, F.lit(bins)), F.lit(1))
    # Rounding can put a value next to an edge one bin off; the edges as returned decide.
    raw_bin = (near - (v < F.col("_lo") + (near - 1) * width).cast("int")
               + ((v >= F.col("_lo") + near * width) & (near < bins)).cast("int"))
    binned = (long_df.join(ranges, g)
              .withColumn("bin", F.when(F.col("_hi") == F.col("_lo"), F.lit(1))
                          .otherwise(F.least(raw_bin, F.lit(bins))))
              .groupBy(*g, "bin").agg(F.count(F.lit(1)).alias("count")))
    grid = ranges.select(*g, "_lo", "_hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    constant = F.col("_hi") == F.col("_lo")
    grid = grid.select(*g, "bin",
                       F.when(constant, F.col("_lo")).otherwise(F.col("_lo") + (F.col("bin") - 1) * width).alias("bin_lo"),
                       F.when(constant, F.col("_lo")).otherwise(F.col("_lo") + F.col("bin") * width).alias("bin_hi"))
    return (grid.join(binned, g + ["bin"], "left")
            .withColumn("count", F.coalesce(F.col("count"), F.lit(0)).cast("bigint")))


def histogram(df: DataFrame, cols: Sequence[str], bins: int = 10) -> DataFrame:
    """Histogram of each column: one row per (column, bin)."""
    return histogram_from_long(stack_columns(df, cols), ["column"], bins=bins).select(
        "column", "bin", "bin_lo", "bin_hi", "count")


def approx_quartiles_from_long(long_df: DataFrame, group: Sequence[str], value: str = "value",
                               accuracy: int = 10000) -> DataFrame:
    """Approximate q1, median, q3 (values taken from the data, rank error about n / accuracy)."""
    q = F.percentile_approx(F.col(value), [0.25, 0.5, 0.75], accuracy)
    return (long_df.groupBy(*group).agg(q.alias("_q"))
            .select(*group, F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                    F.col("_q")[2].alias("q3")))

