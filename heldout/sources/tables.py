"""Named input tables, one Parquet file each under a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The 11 wine lab measurements, in the order of the wine CSV exports.
WINE_MEASUREMENTS = (
    "fixed_acidity", "volatile_acidity", "citric_acid", "residual_sugar", "chlorides",
    "free_sulfur_dioxide", "total_sulfur_dioxide", "density", "ph", "sulphates", "alcohol",
)

# The eight census category columns, in encoding order.
CENSUS_CATEGORIES = (
    "workclass", "education", "maritalstatus", "occupation", "relationship", "race", "sex", "country",
)

# The six numeric census columns used as model features, in table order.
CENSUS_NUMERIC = ("age", "fnlwgt", "education_num", "capital_gain", "capital_loss", "hours_per_week")

# The usual header line of the wine CSV exports.
WINE_CSV_HEADER = ("fixed acidity,volatile acidity,citric acid,residual sugar,chlorides,"
                   "free sulfur dioxide,total sulfur dioxide,density,pH,sulphates,alcohol,quality")

# Width of the TV ad-shot LIBSVM feature space (1-based indices 1..4125).
AD_WIDTH = 4125

# Width of the song timbre vectors: 12 averages then 78 covariances.
SONG_WIDTH = 90


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one named table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(data_dir, name))
