"""The wine table, line and rule jobs agree with reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import pytest

from heldout.plans import wine_lines, wine_rules, wine_tables
from tests.conftest import compare_with_sql

CASES = [
    (wine_tables.wine_label_threshold, wine_tables.WINE_LABEL_THRESHOLD_SQL),
    (wine_tables.wine_assemble_labeled, wine_tables.WINE_ASSEMBLE_LABELED_SQL),
    (wine_tables.wine_minmax_scale, wine_tables.WINE_MINMAX_SCALE_SQL),
    (wine_tables.wine_predict_linear, wine_tables.WINE_PREDICT_LINEAR_SQL),
    (wine_tables.wine_column_summary, wine_tables.WINE_COLUMN_SUMMARY_SQL),
    (wine_tables.wine_boxplot_stats, wine_tables.WINE_BOXPLOT_STATS_SQL),
    (wine_tables.wine_histogram, wine_tables.WINE_HISTOGRAM_SQL),
    (wine_lines.drop_header_lines, wine_lines.DROP_HEADER_LINES_SQL),
    (wine_lines.parse_numeric_fields, wine_lines.PARSE_NUMERIC_FIELDS_SQL),
    (wine_lines.wine_lines_parse, wine_lines.WINE_LINES_PARSE_SQL),
    (wine_lines.wine_lines_validation_report, wine_lines.WINE_LINES_VALIDATION_REPORT_SQL),
    (wine_lines.wine_preview_rows, wine_lines.WINE_PREVIEW_ROWS_SQL),
    (wine_rules.rule_error_rate, wine_rules.RULE_ERROR_RATE_SQL),
    (wine_rules.rule_accuracy, wine_rules.RULE_ACCURACY_SQL),
    (wine_rules.rule_confusion_matrix, wine_rules.RULE_CONFUSION_MATRIX_SQL),
    (wine_rules.rule_multiclass_precision, wine_rules.RULE_MULTICLASS_PRECISION_SQL),
    (wine_rules.alcohol_auc_roc, wine_rules.ALCOHOL_AUC_ROC_SQL),
    (wine_rules.rule_auc_hard_labels, wine_rules.RULE_AUC_HARD_LABELS_SQL),
    (wine_rules.rule_mse, wine_rules.RULE_MSE_SQL),
    (wine_rules.rule_r2, wine_rules.RULE_R2_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, folder):
    from tests.conftest import data_root
    data_dir = f"{data_root()}/{folder}"
    compare_with_sql(job(spark, data_dir), data_dir, sql)


def test_csv_round_trip_is_exact(spark, odd):
    import datetime

    import duckdb
    back = wine_tables.wine_csv_roundtrip(spark, odd)
    cols = back.columns
    got = sorted(tuple(v.replace(tzinfo=datetime.timezone.utc) if isinstance(v, datetime.datetime) else v
                       for v in r) for r in back.collect())
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    exp = sorted(tuple(v.astimezone(datetime.timezone.utc) if isinstance(v, datetime.datetime) else v for v in r)
                 for r in con.execute(f"SELECT {', '.join(cols)} FROM '{odd}/wine_samples.parquet'").fetchall())
    assert got == exp
