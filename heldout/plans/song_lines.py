"""Raw song text lines: importing them from files, and what goes wrong when years are compared as text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heldout.functions.labels import lexical_threshold_label, year_era_label
from heldout.functions.numeric import parse_decimal
from heldout.plans.songs import ERA_YEAR
from heldout.session import RunFolder
from heldout.sources.lines import strip_one_cr
from heldout.sources.tables import SONG_WIDTH, read_table

# A song line: a whole number, then the timbre values, with spaces and tabs around any field.
SONG_LINE = (r"^[ \t]*[+-]?[0-9]+(\.0*)?[ \t]*"
             rf"(,[ \t]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)[ \t]*){{{SONG_WIDTH}}}\z")


def read_song_files(spark: SparkSession, path: str, run: RunFolder) -> DataFrame:
    """``year`` and the 90 ``features`` of each valid line of the text files under ``path``.

    Only a line feed ends a line, and one carriage return before it is dropped.
    Years are taken as written, however odd.  All other lines, and those whose
    year exceeds an int, go to the quarantine of ``run``, unchanged and counted.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(F.col("value").alias("line"))
    clean = strip_one_cr(F.col("line"))
    numbers = F.when(clean.rlike(SONG_LINE), F.transform(F.split(clean, ","), lambda x: x.try_cast("double")))
    parsed = lines.select("line", numbers.alias("numbers")).withColumn(
        "year", F.col("numbers")[0].try_cast("int"))
    run.quarantine(parsed.where(F.col("year").isNull()).select("line"))
    return parsed.where(F.col("year").isNotNull()).select("year", F.slice("numbers", 2, SONG_WIDTH).alias("features"))


def song_text_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """The song export written as raw text files and read back as typed rows; bad lines are set aside."""
    run = RunFolder(spark, "song_text_import")
    path = run.write(read_table(spark, data_dir, "song_lines").select("line"), "text", "text")
    return read_song_files(spark, path, run)


def song_year_lexical_vs_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each year text whose era label as text isn't that of its number, and how many songs have it.

    ``numeric`` is null where the text is no number or the year is unknown (0 or less).
    """
    text = F.substring_index("line", ",", 1)
    years = (read_table(spark, data_dir, "song_lines").groupBy(text.alias("year_text"))
             .agg(F.count(F.lit(1)).alias("n_songs")))
    number = parse_decimal(F.regexp_replace("year_text", r"^\s+|\s+\z", ""))
    return years.select("year_text", lexical_threshold_label("year_text", str(ERA_YEAR)).alias("lexical"),
                        year_era_label(number, ERA_YEAR).alias("numeric"), "n_songs").where(
        ~F.col("lexical").eqNullSafe(F.col("numeric")))


# Reference SQL (DuckDB dialect), used by the tests.
SONG_YEAR_LEXICAL_VS_NUMERIC_SQL = r"""
WITH t AS (SELECT split_part(line, ',', 1) AS year_text FROM song_lines),
n AS (SELECT year_text, CASE WHEN year_text >= '1965' THEN 1.0 ELSE 0.0 END AS lexical,
             CASE WHEN regexp_full_match(regexp_replace(year_text, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]*)?')
                  THEN trim(year_text, E' \t\r')::DOUBLE END AS v FROM t)
SELECT year_text, lexical, CASE WHEN v >= 1965 THEN 1.0 WHEN v > 0 THEN 0.0 END AS numeric, count(*)::BIGINT AS n_songs
FROM n GROUP BY ALL HAVING numeric IS NULL OR numeric <> lexical"""
