"""Jobs over raw scoring requests that need no saved model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.operators.drift import monthly_drift
from barflow.operators.history import committed_versions, scan_history
from barflow.operators.messages import kept_messages
from barflow.operators.requests import asof_versions, validate_requests
from barflow.plans.messages import KEPT_MESSAGES_SQL
from barflow.schemas import FEATURES, PRICE_FIELDS
from barflow.session import job_dir, read_table, table_path, use_utc


def requests(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "score_requests")


def validate_score_requests(spark: SparkSession, root: str,
                            quarantine: str | None = None) -> DataFrame:
    """Typed requests with the names of their invalid fields.

    Invalid requests are also written to a quarantine table.
    """
    checked = validate_requests(requests(spark, root))
    quarantine = quarantine or job_dir(spark, "validate_score_requests") + "/quarantine"
    checked.where(F.col("error").isNotNull()).write.parquet(quarantine)
    return checked


def model_for_request_time(spark: SparkSession, root: str) -> DataFrame:
    """Each request's model version: the newest committed one when it arrived."""
    reqs = requests(spark, root).select("request_id", "received_at").distinct()
    versions = committed_versions(scan_history(spark, table_path(root, "model_history")))
    return asof_versions(reqs, versions).select("request_id", "received_at", "model_path",
                                                "model_timestamp")


def request_drift_by_month(spark: SparkSession, root: str) -> DataFrame:
    """How far each month's requests lie from the bars that the model learns from.

    A large distance, or many values outside everything learnt, says that the
    model's predictions can no longer be trusted and that it needs new bars.
    """
    asked = validate_requests(requests(spark, root)).withColumn("month", F.trunc("received_at", "month"))
    bars = kept_messages(read_table(spark, root, "bar_messages"))
    for c in PRICE_FIELDS:
        bars = bars.where(F.abs(c) < F.lit(float("inf")))
    return monthly_drift(bars.unpivot([], FEATURES, "feature", "value"),
                         asked.unpivot(["month"], FEATURES, "feature", "value").where("value IS NOT NULL"))


# DuckDB statements of what the request jobs return, over views named
# score_requests and model_history; timestamps are UTC wall-clock times.
VALID_REQUESTS_SQL = r"""
WITH r AS (SELECT DISTINCT * FROM score_requests),
t AS (SELECT request_id, timezone('UTC', received_at) AS received_at,
             regexp_replace(open, '^\s+|\s+$', '', 'g') AS o,
             regexp_replace(high, '^\s+|\s+$', '', 'g') AS h,
             regexp_replace(low, '^\s+|\s+$', '', 'g') AS l,
             regexp_replace(volume, '^\s+|\s+$', '', 'g') AS v FROM r),
n AS (SELECT request_id, received_at,
        CASE WHEN regexp_full_match(o, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              AND isfinite(TRY_CAST(o AS DOUBLE)) THEN TRY_CAST(o AS DOUBLE) END AS open,
        CASE WHEN regexp_full_match(h, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              AND isfinite(TRY_CAST(h AS DOUBLE)) THEN TRY_CAST(h AS DOUBLE) END AS high,
        CASE WHEN regexp_full_match(l, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              AND isfinite(TRY_CAST(l AS DOUBLE)) THEN TRY_CAST(l AS DOUBLE) END AS low,
        CASE WHEN regexp_full_match(v, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              AND isfinite(TRY_CAST(v AS DOUBLE)) THEN TRY_CAST(v AS DOUBLE) END AS volume
      FROM t)
SELECT request_id, received_at, open, high, low, volume,
       NULLIF(concat_ws(',', CASE WHEN open IS NULL THEN 'open' END,
                        CASE WHEN high IS NULL THEN 'high' END,
                        CASE WHEN low IS NULL THEN 'low' END,
                        CASE WHEN volume IS NULL THEN 'volume' END), '') AS error
FROM n"""

MODEL_AT_ARRIVAL_SQL = """
WITH c AS (SELECT DISTINCT * FROM model_history WHERE model_path IS NOT NULL),
v AS (SELECT timezone('UTC', "timestamp") AS model_timestamp, model_path,
             row_number() OVER (PARTITION BY "timestamp" ORDER BY run_id DESC, batch DESC) AS rn
      FROM c),
r AS (SELECT DISTINCT request_id, timezone('UTC', received_at) AS received_at FROM score_requests)
SELECT r.request_id, r.received_at, v.model_path, v.model_timestamp
FROM r ASOF LEFT JOIN (SELECT * FROM v WHERE rn = 1) v ON r.received_at >= v.model_timestamp"""

_FEATURE_NAMES, _FEATURE_VALUES = ", ".join(f"'{c}'" for c in FEATURES), ", ".join(FEATURES)
_FINITE_BAR = " AND ".join(f"isfinite({c})" for c in PRICE_FIELDS)

# Both distributions are followed over all values of either.
REQUEST_DRIFT_SQL = f"""
WITH t AS (SELECT unnest([{_FEATURE_NAMES}]) AS feature, unnest([{_FEATURE_VALUES}]) AS value
           FROM ({KEPT_MESSAGES_SQL}) WHERE {_FINITE_BAR}),
r AS (SELECT date_trunc('month', received_at)::DATE AS month, unnest([{_FEATURE_NAMES}]) AS feature,
             unnest([{_FEATURE_VALUES}]) AS value FROM ({VALID_REQUESTS_SQL})),
tc AS (SELECT feature, value, count(*) AS known FROM t GROUP BY ALL),
rc AS (SELECT month, feature, value, count(*) AS n FROM r WHERE value IS NOT NULL GROUP BY ALL),
x AS (SELECT feature, value FROM tc UNION SELECT feature, value FROM rc),
g AS (SELECT month, feature, value, coalesce(n, 0) AS n, coalesce(known, 0) AS known
      FROM x JOIN (SELECT DISTINCT month, feature FROM rc) USING (feature)
      LEFT JOIN rc USING (month, feature, value) LEFT JOIN tc USING (feature, value)),
s AS (SELECT month, feature, value, n, sum(n) OVER up / sum(n) OVER whole AS share,
             sum(known) OVER up / nullif(sum(known) OVER whole, 0) AS known_share,
             min(CASE WHEN known > 0 THEN value END) OVER whole AS smallest,
             max(CASE WHEN known > 0 THEN value END) OVER whole AS largest
      FROM g WINDOW up AS (PARTITION BY month, feature ORDER BY value), whole AS (PARTITION BY month, feature))
SELECT month, feature, sum(n)::BIGINT AS n_values, max(abs(share - known_share)) AS distance,
       sum(CASE WHEN value < smallest THEN n WHEN smallest IS NOT NULL THEN 0 END) / sum(n) AS share_below,
       sum(CASE WHEN value > largest THEN n WHEN largest IS NOT NULL THEN 0 END) / sum(n) AS share_above
FROM s GROUP BY month, feature"""
