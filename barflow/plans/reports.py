"""Jobs over metric report files, as loaded into the reports table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barflow.session import read_table, use_utc
from barflow.sources.reports import latest_report, parse_reports


def reports(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "metric_reports")


def ingest_metric_reports(spark: SparkSession, root: str) -> DataFrame:
    """One typed record per report file, with the defaults for missing keys."""
    return parse_reports(reports(spark, root))


def latest_metric_report(spark: SparkSession, root: str) -> DataFrame:
    """The current metrics as the newest report file states them."""
    return latest_report(reports(spark, root))


# DuckDB statements of what the report jobs return, over a view named
# metric_reports; timestamps are UTC wall-clock times.
_DECIMAL = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
_SPECIAL = r"[+-]?(nan|inf|infinity)"
_TRIM = r"regexp_replace({0}, '^\s+|\s+$', '', 'g')"


def _last(key: str) -> str:
    return f"list_filter(kv, lambda e: e.k = '{key}')[-1].v"


def _double(key: str) -> str:
    v = _last(key)
    return (f"CASE WHEN {v} IS NULL THEN 0.0 WHEN regexp_full_match({v}, '{_DECIMAL}') "
            f"OR regexp_full_match(lower({v}), '{_SPECIAL}') THEN TRY_CAST({v} AS DOUBLE) END")


def _integer(key: str, type_name: str) -> str:
    v = _last(key)
    return (f"CASE WHEN {v} IS NULL THEN CAST(0 AS {type_name}) "
            f"WHEN regexp_full_match({v}, '[+-]?[0-9]+') THEN TRY_CAST({v} AS {type_name}) END")


_PARSED = f"""
WITH r AS (SELECT report_path, timezone('UTC', modified_at) AS modified_at,
                  list_transform(string_split(body, chr(10)),
                                 lambda x: regexp_replace(x, '\\r$', '')) AS lines
           FROM metric_reports),
e AS (SELECT report_path, modified_at,
             list_transform(list_filter(lines, lambda x: contains(x, ':')),
                            lambda x: {{'k': {_TRIM.format("x[1:strpos(x, ':') - 1]")},
                                       'v': {_TRIM.format("x[strpos(x, ':') + 1:]")}}}) AS kv
      FROM r),
f AS (SELECT report_path, modified_at, kv,
             {_TRIM.format("replace(replace(coalesce(" + _last("Feature Importances") + ", ''), '[', ''), ']', '')")} AS fi
      FROM e)
SELECT report_path, modified_at,
       coalesce({_last("Model")}, 'GBTRegressor') AS model,
       {_double("RMSE")} AS rmse, {_double("MAE")} AS mae,
       {_integer("Trees", "INTEGER")} AS trees, {_integer("Batch", "BIGINT")} AS batch,
       CASE WHEN fi = '' OR len(list_filter(string_split(fi, ','), lambda p: NOT (
                 regexp_full_match({_TRIM.format("p")}, '{_DECIMAL}')
                 OR regexp_full_match(lower({_TRIM.format("p")}), '{_SPECIAL}')))) > 0
            THEN [0.0, 0.0, 0.0, 0.0]
            ELSE list_transform(string_split(fi, ','), lambda p: CAST({_TRIM.format("p")} AS DOUBLE)) END
         AS feature_importances
FROM f"""

PARSED_REPORTS_SQL = f"""
SELECT report_path, model, rmse, mae, trees, batch, feature_importances FROM ({_PARSED})"""

NEWEST_REPORT_SQL = f"""
SELECT report_path, modified_at, model, rmse, mae, trees, batch, feature_importances
FROM ({_PARSED}) ORDER BY modified_at DESC, report_path DESC LIMIT 1"""

STREAMED_REPORTS_SQL = f"""
SELECT report_path, modified_at, model, rmse, mae, trees, batch, feature_importances FROM ({_PARSED})"""
