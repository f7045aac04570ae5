"""Chi-square feature ranking over sparse rows.

Every distinct value of a feature is a category.  The contingency counts are
built by one aggregation of the non-zero entries per (feature, value, label)
and joined to the class totals; the zero category of each feature follows from
those totals, so absent entries are never materialised.
Pearson's statistic sum((O - E)^2 / E) is then summed per feature: the terms of
all values of a feature are added up before they are shuffled.  A
(feature, value) pair shared by a third of all rows is one aggregated row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Significant digits kept in a statistic.  Features with identical contingency
# structure have equal statistics in exact arithmetic; rounding off the last
# bits of floating-point noise keeps such ties tied, so they are broken by
# feature index as intended rather than by summation order.
SIGNIFICANT = 12


def round_significant(x, digits: int):
    """``x`` rounded to ``digits`` significant decimal digits (0 stays 0)."""
    exponent = F.floor(F.log10(F.abs(x))) - F.lit(digits - 1)
    scale = F.pow(F.lit(10.0), exponent)
    return F.when(x == 0, F.lit(0.0)).otherwise(F.round(x / scale, 0) * scale)


def chi_square_statistics(spark: SparkSession, rows: DataFrame, indices: str, values: str, label: str,
                          width: int) -> DataFrame:
    """(feature_index 1-based, statistic) for every feature 1..width; 0 for a constant feature.

    Rows without a label are not counted.
    """
    rows = rows.where(F.col(label).isNotNull()).select(F.col(label).alias("y"), indices, values)
    totals = rows.groupBy("y").agg(F.count("*").alias("class_rows"))
    n = rows.count()
    entries = rows.select("y", F.inline(F.arrays_zip(F.col(indices).alias("i"), F.col(values).alias("v")))).where("v != 0")
    counts = entries.groupBy("i", "v", "y").agg(F.count("*").alias("seen"))

    # One pass over the values, whose terms are summed per feature and class at once: sum((O - E)^2 / E) with E = hits * share.
    share = F.col("class_rows") / n
    apart = (F.col("seen") - F.col("hits") * share) ** 2 / share
    by_class = (counts.withColumn("hits", F.sum("seen").over(Window.partitionBy("i", "v"))).join(totals, "y")
                .groupBy("i", "y", "class_rows").agg(
                    F.sum(apart / F.col("hits")).alias("of_values"), F.sum("hits").alias("met"), F.sum("seen").alias("seen")))
    # A class that a value never meets has O = 0 and so adds E: the value's rows without its E of the classes that it meets.
    # Whole numbers, because the difference is often exactly 0 and much smaller than its terms.
    unmet = (F.sum("seen") * F.lit(n).cast("decimal(19,0)")
             - F.sum(F.col("met").cast("decimal(19,0)") * F.col("class_rows"))).cast("double") / n
    others = 1 - F.sum("class_rows") / n  # the share of classes that a feature never meets
    # The zero category of a feature is as far from its expectation as all of its other values together.
    zeros = n - F.col("hits")
    of_zero = F.when(zeros > 0, (F.sum(apart) + F.col("hits") ** 2 * others) / zeros).otherwise(0.0)
    per_feature = (by_class.withColumn("hits", F.sum("seen").over(Window.partitionBy("i"))).groupBy("i", "hits")
                   .agg((F.sum("of_values") + unmet + of_zero).alias("sum"))
                   .select((F.col("i") + 1).alias("feature_index"), round_significant(F.col("sum"), SIGNIFICANT).alias("statistic")))
    every = spark.range(1, width + 1).select(F.col("id").cast("int").alias("feature_index"))
    return (every.join(per_feature, "feature_index", "left")
            .select("feature_index", F.coalesce(F.col("statistic"), F.lit(0.0)).alias("statistic")))


def top_features(stats: DataFrame, k: int) -> DataFrame:
    """The k features of largest statistic (ties: smaller index), with rank 1..k; a distributed top-k."""
    top = stats.orderBy(F.desc("statistic"), "feature_index").limit(k)
    # The window runs over the k selected rows only.
    order = Window.orderBy(F.desc("statistic"), "feature_index")
    return top.select("feature_index", "statistic").withColumn("rank", F.row_number().over(order).cast("int"))
