"""Jobs over the training history table of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barflow.operators import history as h
from barflow.session import job_dir, table_path, use_utc


def history(spark: SparkSession, root: str) -> DataFrame:
    """The history table of a data folder, typed; empty if there is none."""
    use_utc(spark)
    return h.scan_history(spark, table_path(root, "model_history"))


def scan_history(spark: SparkSession, root: str) -> DataFrame:
    """Every history record unchanged, copies included."""
    return history(spark, root)


def append_history_idempotent(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Append the records to a new history table twice, as a retry would; read it back.

    The second append adds nothing, so the table holds each record once.
    """
    records = history(spark, root)
    out = out or job_dir(spark, "append_history") + "/history"
    h.append_history(spark, records, out)
    h.append_history(spark, records, out)
    return h.scan_history(spark, out)


def history_count(spark: SparkSession, root: str) -> DataFrame:
    return h.history_count(history(spark, root))


def history_by_run(spark: SparkSession, root: str) -> DataFrame:
    return h.history_by_run(history(spark, root))


def history_batch_intervals(spark: SparkSession, root: str) -> DataFrame:
    return h.batch_intervals(history(spark, root))


def history_error_summary(spark: SparkSession, root: str) -> DataFrame:
    return h.error_summary(spark, history(spark, root))


def approx_error_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return h.approx_error_quantiles(history(spark, root))


def mean_feature_importance(spark: SparkSession, root: str) -> DataFrame:
    return h.mean_importance(history(spark, root))


def segment_legacy_runs(spark: SparkSession, root: str) -> DataFrame:
    return h.segment_legacy(history(spark, root))


def latest_model_per_run(spark: SparkSession, root: str) -> DataFrame:
    return h.latest_per_run(history(spark, root))


def model_retention_plan(spark: SparkSession, root: str, keep: int = 3,
                         out: str | None = None) -> DataFrame:
    """Write the list of versions a retention limit of ``keep`` would delete.

    The plan is written first and is the only input a deletion step may
    act on; this job deletes nothing itself.
    """
    out = out or job_dir(spark, "model_retention_plan") + "/plan"
    h.retention_plan(history(spark, root), keep).write.parquet(out)
    return spark.read.parquet(out)


def feature_importance_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per run, the mean and largest move of importances between consecutive batches."""
    return h.importance_drift(history(spark, root))


def metrics_timeline(spark: SparkSession, root: str) -> DataFrame:
    return h.timeline(history(spark, root))


def metrics_tail(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return h.tail(history(spark, root), n).select(
        "seq", "run_id", "batch", "timestamp", "rmse", "mae", "trees", "feature_importances")


def latest_metrics_record(spark: SparkSession, root: str) -> DataFrame:
    return h.latest_record(history(spark, root))


def rank_feature_importances(spark: SparkSession, root: str) -> DataFrame:
    return h.rank_importances(history(spark, root))


# DuckDB statements of what the history jobs return, over a view named
# model_history; timestamps are given as UTC wall-clock times.
_UTC_HISTORY = """SELECT run_id, batch, rmse, mae, trees, max_depth, feature_importances,
       timezone('UTC', "timestamp") AS "timestamp", model, n_train, n_test, model_path
FROM model_history"""

HISTORY_ROWS_SQL = _UTC_HISTORY

DISTINCT_HISTORY_SQL = f"SELECT DISTINCT * FROM ({_UTC_HISTORY})"

TRAINED_BATCH_COUNT_SQL = f"SELECT count(*)::BIGINT AS n_batches FROM ({DISTINCT_HISTORY_SQL})"

RUN_SUMMARY_SQL = f"""
WITH d AS ({DISTINCT_HISTORY_SQL}),
o AS (SELECT *, lag(batch) OVER (PARTITION BY run_id ORDER BY "timestamp", batch) AS prev FROM d)
SELECT run_id, count(*)::BIGINT AS n_batches,
       first(batch ORDER BY "timestamp", batch) AS first_batch,
       last(batch ORDER BY "timestamp", batch) AS last_batch,
       count(*) FILTER (WHERE batch - prev > 1)::BIGINT AS n_gaps,
       count(*) FILTER (WHERE batch - prev <= 0)::BIGINT AS n_restarts,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts,
       avg(rmse) AS mean_rmse, avg(mae) AS mean_mae
FROM o GROUP BY run_id"""

BATCH_INTERVALS_SQL = f"""
WITH d AS ({DISTINCT_HISTORY_SQL}),
o AS (SELECT run_id, batch, "timestamp",
             lag(batch) OVER w AS pb, lag("timestamp") OVER w AS pt
      FROM d WINDOW w AS (PARTITION BY run_id ORDER BY "timestamp", batch)),
p AS (SELECT run_id, (epoch_us("timestamp") - epoch_us(pt)) / 1e6 AS s FROM o WHERE batch = pb + 1)
SELECT run_id, count(*)::BIGINT AS n_pairs, median(s) AS median_s, avg(s) AS mean_s,
       min(s) AS min_s, max(s) AS max_s
FROM p GROUP BY run_id"""

ERROR_SUMMARY_SQL = f"""
WITH v AS (SELECT CASE WHEN (NOT isfinite(rmse) AND NOT isinf(rmse)) THEN NULL ELSE rmse END AS r,
                  CASE WHEN (NOT isfinite(mae) AND NOT isinf(mae)) THEN NULL ELSE mae END AS m
           FROM ({DISTINCT_HISTORY_SQL}))
SELECT count(*)::BIGINT AS n, avg(r) AS mean_rmse, median(r) AS median_rmse,
       min(r) AS min_rmse, max(r) AS max_rmse, avg(m) AS mean_mae, median(m) AS median_mae,
       min(m) AS min_mae, max(m) AS max_mae
FROM v"""

MEAN_IMPORTANCE_SQL = f"""
WITH d AS (SELECT * FROM ({DISTINCT_HISTORY_SQL}) WHERE feature_importances IS NOT NULL),
e AS (SELECT p, feature_importances[p + 1] AS v FROM d, range(4) t(p)
      WHERE len(feature_importances) > p)
SELECT p::INT AS position, ['open', 'high', 'low', 'volume'][p + 1] AS feature,
       avg(v) AS mean_importance, count(*)::BIGINT AS n_records
FROM e WHERE v IS NOT NULL GROUP BY p"""

LEGACY_SEGMENTS_SQL = f"""
WITH d AS (SELECT "timestamp", batch FROM ({DISTINCT_HISTORY_SQL}) WHERE run_id IS NULL),
o AS (SELECT *, CASE WHEN batch <= lag(batch) OVER (ORDER BY "timestamp", batch) THEN 1 ELSE 0 END AS r
      FROM d)
SELECT "timestamp", batch,
       (1 + sum(r) OVER (ORDER BY "timestamp", batch ROWS UNBOUNDED PRECEDING))::INT AS segment
FROM o"""

LATEST_PER_RUN_SQL = f"""
WITH c AS (SELECT * FROM ({DISTINCT_HISTORY_SQL}) WHERE model_path IS NOT NULL AND run_id IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY "timestamp" DESC, batch DESC) AS rn FROM c)
SELECT run_id, batch, "timestamp", model_path, rmse, mae FROM r WHERE rn = 1"""

RETENTION_PLAN_SQL = f"""
WITH c AS (SELECT * FROM ({DISTINCT_HISTORY_SQL}) WHERE model_path IS NOT NULL AND run_id IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY "timestamp" DESC, batch DESC) AS rn FROM c)
SELECT run_id, batch, model_path FROM r WHERE rn > 3"""

TIMELINE_SQL = f"""
SELECT row_number() OVER (ORDER BY "timestamp", run_id NULLS FIRST, batch)::BIGINT AS seq,
       run_id, batch, "timestamp", rmse, mae
FROM ({DISTINCT_HISTORY_SQL})"""

_NEWEST_FIRST = f"""
SELECT *, row_number() OVER (ORDER BY "timestamp" DESC, run_id DESC NULLS LAST, batch DESC) AS rk
FROM ({DISTINCT_HISTORY_SQL})"""

LAST_TEN_SQL = f"""
SELECT row_number() OVER (ORDER BY "timestamp", run_id NULLS FIRST, batch)::INT AS seq,
       run_id, batch, "timestamp", rmse, mae, trees, feature_importances
FROM ({_NEWEST_FIRST}) WHERE rk <= 10"""

LATEST_RECORD_SQL = f"""
SELECT run_id, batch, rmse, mae, trees, max_depth, feature_importances, "timestamp", model,
       n_train, n_test, model_path
FROM ({_NEWEST_FIRST}) WHERE rk = 1"""

LATEST_IMPORTANCE_RANK_SQL = f"""
WITH l AS (SELECT feature_importances AS f FROM ({_NEWEST_FIRST}) WHERE rk = 1 AND feature_importances IS NOT NULL),
e AS (SELECT p, f[p + 1] AS importance FROM l, range(len(f)) t(p))
SELECT p::INT AS position,
       CASE WHEN p < 4 THEN ['open', 'high', 'low', 'volume'][p + 1] ELSE 'f' || p END AS feature,
       importance, row_number() OVER (ORDER BY importance DESC, p)::INT AS rank
FROM e"""

IMPORTANCE_DRIFT_SQL = f"""
WITH d AS (SELECT * FROM ({DISTINCT_HISTORY_SQL}) WHERE feature_importances IS NOT NULL),
o AS (SELECT run_id, feature_importances AS f,
             lag(feature_importances) OVER (PARTITION BY run_id ORDER BY "timestamp", batch) AS p
      FROM d),
x AS (SELECT run_id, list_sum(list_transform(range(len(f)), lambda i: abs(f[i + 1] - p[i + 1]))) / 2 AS dd
      FROM o WHERE p IS NOT NULL AND len(f) = len(p))
SELECT run_id, count(*)::BIGINT AS n_pairs, avg(dd) AS mean_drift, max(dd) AS max_drift
FROM x GROUP BY run_id"""
