"""Jobs over vendor bar downloads: scan, normalise, encode, publish and upsert.

A download is the trailing week of one instrument's hourly bars as the
vendor returned it.  Downloads overlap; the latest download of an hour wins.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.operators.bars import (daily_from_hourly, download_revisions, encode_bars,
                                    latest_download, normalize_bars)
from barflow.sources.bar_table import upsert_bars, read_bar_table
from barflow.sources.messages import publish_messages
from barflow.session import job_dir, read_table, use_utc

HOT_SYMBOL = "ZNTH-USD"
DEFAULT_PERIOD = "2 years"


def downloads(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "price_downloads")


def default_as_of(df: DataFrame) -> dt.datetime:
    """The moment of the newest download, the data's own "now"."""
    return df.agg(F.max("fetched_at")).first()[0]


def trailing(df: DataFrame, time_col: str, as_of, period: str) -> DataFrame:
    """Rows with ``as_of - period < time <= as_of``; both bounds are literals,
    so the filter reaches the Parquet scan."""
    end = F.lit(as_of).cast("timestamp")
    start = end - F.expr(f"INTERVAL {period}")
    return df.where((F.col(time_col) > start) & (F.col(time_col) <= end))


def scan_bars(spark: SparkSession, root: str, symbol: str = HOT_SYMBOL, as_of=None,
              period: str = DEFAULT_PERIOD) -> DataFrame:
    """One instrument's stored downloads for a trailing calendar period ending at ``as_of``.

    Every download is kept, so an hour may appear several times.  Without
    ``as_of`` the period ends at the newest download of any instrument.
    """
    dl = downloads(spark, root)
    as_of = as_of or default_as_of(dl)
    return trailing(dl.where(F.col("symbol") == symbol), "Datetime", as_of, period)


def normalize_vendor_bars(spark: SparkSession, root: str) -> DataFrame:
    """Every download row in the six-field wire shape, with download id and symbol."""
    return normalize_bars(downloads(spark, root))


def encode_vendor_bars(spark: SparkSession, root: str) -> DataFrame:
    """Every normalised download row as one UTF-8 JSON payload."""
    bars = normalize_bars(downloads(spark, root))
    return encode_bars(bars, keep=["download_id", "date"])


def publish_vendor_bars(spark: SparkSession, root: str, symbol: str = HOT_SYMBOL, as_of=None,
                        period: str = DEFAULT_PERIOD, sink: dict | None = None) -> DataFrame:
    """Publish one instrument's trailing bars as unkeyed JSON messages to its topic.

    Per hour the latest download wins.  Volume is written as an integer and
    null fields are left out.  ``sink`` selects the transport (a Kafka
    cluster, or by default a folder under the shared folder); the job
    returns what it published.
    """
    dl = downloads(spark, root)
    as_of = as_of or default_as_of(dl)
    bars = latest_download(trailing(dl.where(F.col("symbol") == symbol), "Datetime", as_of, period))
    instruments = read_table(spark, root, "instruments").select("symbol", "topic")
    wire = normalize_bars(bars, keep=["symbol"])
    msgs = (encode_bars(wire, keep=["symbol", "date"], integer_volume=True)
            .join(F.broadcast(instruments), "symbol")
            .select("topic", "date", "value"))
    sink = sink or {"format": "parquet", "path": job_dir(spark, "publish_vendor_bars") + "/messages"}
    publish_messages(msgs.select("topic", "value"), sink)
    return msgs.select("topic", "date", F.col("value").cast("string").alias("value"))


def merge_vendor_downloads(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Upsert all downloads into a bar table keyed by instrument and hour, then rerun it.

    The second merge of the same downloads changes nothing.
    """
    table = table or job_dir(spark, "merge_vendor_downloads") + "/bars"
    dl = downloads(spark, root)
    upsert_bars(spark, table, dl)
    upsert_bars(spark, table, dl)
    return read_bar_table(spark, table)


def daily_bars_from_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Daily bars per instrument and UTC day from the merged hourly bars."""
    return daily_from_hourly(latest_download(downloads(spark, root)))


def download_bar_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Instrument hours whose values differ between downloads."""
    return download_revisions(downloads(spark, root))


# DuckDB statements of what the download jobs return, over a view named
# price_downloads; timestamps are UTC wall-clock times.
_UTC_DOWNLOADS = """SELECT download_id, timezone('UTC', fetched_at) AS fetched_at, symbol,
       timezone('UTC', "Datetime") AS "Datetime", "Open", "High", "Low", "Close", "Volume"
FROM price_downloads"""

TRAILING_TWO_YEARS_SQL = f"""
WITH d AS ({_UTC_DOWNLOADS}), a AS (SELECT max(fetched_at) AS m FROM d)
SELECT d.* FROM d, a
WHERE symbol = 'ZNTH-USD' AND "Datetime" > m - INTERVAL 2 YEAR AND "Datetime" <= m"""

WIRE_BARS_SQL = f"""
SELECT download_id, symbol, strftime("Datetime", '%Y-%m-%d %H:%M:%S') AS date,
       "Open" AS open, "High" AS high, "Low" AS low, "Close" AS close,
       CAST("Volume" AS DOUBLE) AS volume
FROM ({_UTC_DOWNLOADS})"""

LATEST_DOWNLOAD_SQL = f"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY symbol, "Datetime"
                                        ORDER BY fetched_at DESC, download_id DESC) AS rn
           FROM ({_UTC_DOWNLOADS}))
SELECT symbol, "Datetime", "Open", "High", "Low", "Close", "Volume", fetched_at, download_id
FROM r WHERE rn = 1"""

DAILY_BARS_SQL = f"""
WITH h AS ({LATEST_DOWNLOAD_SQL}),
u AS (SELECT * FROM h WHERE NOT ((NOT isfinite("Open") AND NOT isinf("Open")) OR (NOT isfinite("High") AND NOT isinf("High")) OR (NOT isfinite("Low") AND NOT isinf("Low")) OR (NOT isfinite("Close") AND NOT isinf("Close"))))
SELECT symbol, CAST("Datetime" AS DATE) AS day, first("Open" ORDER BY "Datetime") AS open,
       max("High") AS high, min("Low") AS low, last("Close" ORDER BY "Datetime") AS close,
       CAST(sum("Volume") AS BIGINT) AS volume, count(*)::BIGINT AS n_hours
FROM u GROUP BY ALL"""

REVISED_HOURS_SQL = f"""
SELECT symbol, "Datetime", count(*)::BIGINT AS n_downloads,
       count(DISTINCT {{'o': "Open", 'h': "High", 'l': "Low", 'c': "Close", 'v': "Volume"}})::BIGINT AS n_versions,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM ({_UTC_DOWNLOADS}) GROUP BY ALL HAVING n_versions > 1"""
