"""Jobs over raw wine CSV export lines: header removal, field parsing, validation and preview."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heldout.session import RunFolder
from heldout.sources.lines import classify_record, drop_lines_equal_to, first_line, numeric_fields
from heldout.sources.tables import WINE_CSV_HEADER, read_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "wine_lines").select("file_name", "line_no", "line")


def drop_header_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every line equal to the first line (smallest file, then line number), wherever it occurs."""
    lines = _lines(spark, data_dir)
    return drop_lines_equal_to(lines, first_line(lines))


def parse_numeric_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line split on commas (trailing empty fields kept), each field a double or null."""
    fields = numeric_fields(F.col("line"), allow_exponent=True)
    return _lines(spark, data_dir).select(
        "file_name", "line_no", F.size(fields).alias("n_fields"), fields.alias("fields"))


def wine_line_records(lines: DataFrame) -> DataFrame:
    """(file_name, line_no, status, values) for every line; status is header, ok or bad."""
    status, values = classify_record(F.col("line"), WINE_CSV_HEADER, 12)
    return lines.select("file_name", "line_no", "line", status.alias("status"), values.alias("values"))


def wine_lines_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric records of the wine exports: headers dropped, non-conforming lines marked bad and quarantined."""
    recs = wine_line_records(_lines(spark, data_dir))
    RunFolder(spark, "wine_lines_parse").quarantine(
        recs.where(F.col("status") == "bad").select("file_name", "line_no", "line"))
    return recs.where(F.col("status") != "header").select("file_name", "line_no", "status", "values")


def wine_lines_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export file: line, header, valid and rejected counts, CRLF use and the first bad line."""
    recs = wine_line_records(_lines(spark, data_dir))
    st = F.col("status")
    return recs.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(st == "header", 1)).alias("n_header"),
        F.count(F.when(st == "ok", 1)).alias("n_ok"),
        F.count(F.when(st == "bad", 1)).alias("n_bad"),
        F.max(F.col("line").endswith("\r")).alias("has_crlf"),
        F.min(F.when(st == "bad", F.col("line_no"))).alias("first_bad_line"))


def wine_preview_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` raw lines in (file name, line number) order; a distributed top-n, not a sort."""
    return _lines(spark, data_dir).orderBy("file_name", "line_no").limit(n)


_CLEAN = "CASE WHEN suffix(line, chr(13)) THEN line[1:length(line) - 1] ELSE line END"
_DEC = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"
_DEC_EXP = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
_RECORDS_SQL = f"""
  SELECT file_name, line_no, line, clean, fields,
         CASE WHEN clean = '{WINE_CSV_HEADER}' THEN 'header'
              WHEN len(fields) = 12 AND list_bool_and(list_transform(fields, lambda f: regexp_full_match(f, '{_DEC}')))
              THEN 'ok' ELSE 'bad' END AS status
  FROM (SELECT *, string_split(clean, ',') AS fields FROM (SELECT *, {_CLEAN} AS clean FROM wine_lines))"""

# Reference SQL of the wine line jobs (DuckDB dialect), used by the tests.
DROP_HEADER_LINES_SQL = """
SELECT file_name, line_no, line FROM wine_lines
WHERE line IS DISTINCT FROM (SELECT line FROM wine_lines ORDER BY file_name, line_no LIMIT 1)"""

PARSE_NUMERIC_FIELDS_SQL = f"""
SELECT file_name, line_no, len(string_split(line, ','))::INTEGER AS n_fields,
       list_transform(string_split(line, ','),
                      lambda f: CASE WHEN regexp_full_match(f, '{_DEC_EXP}') THEN CAST(f AS DOUBLE) END) AS fields
FROM wine_lines"""

WINE_LINES_PARSE_SQL = f"""
WITH r AS ({_RECORDS_SQL})
SELECT file_name, line_no, status,
       CASE WHEN status = 'ok' THEN list_transform(fields, lambda f: CAST(f AS DOUBLE)) END AS "values"
FROM r WHERE status <> 'header'"""

WINE_LINES_VALIDATION_REPORT_SQL = f"""
WITH r AS ({_RECORDS_SQL})
SELECT file_name, count(*)::BIGINT AS n_lines, count(*) FILTER (WHERE status = 'header')::BIGINT AS n_header,
       count(*) FILTER (WHERE status = 'ok')::BIGINT AS n_ok, count(*) FILTER (WHERE status = 'bad')::BIGINT AS n_bad,
       bool_or(suffix(line, chr(13))) AS has_crlf, min(line_no) FILTER (WHERE status = 'bad') AS first_bad_line
FROM r GROUP BY file_name"""

WINE_PREVIEW_ROWS_SQL = "SELECT file_name, line_no, line FROM wine_lines ORDER BY file_name, line_no LIMIT 5"
