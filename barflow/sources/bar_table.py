"""A stored hourly bar table keyed by (symbol, Datetime), maintained by upsert.

The table stores download rows append-only, partitioned by symbol and
month, and its current state is the latest download per key: the upsert
rule itself is the read.  An upsert appends only the incoming rows the
table does not hold yet (by symbol, Datetime and download id), so a rerun
writes nothing and nothing stored is ever removed or rewritten; reading
the table merges the touched keys with a partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.operators.bars import latest_download
from barflow.operators.history import path_exists

BAR_COLUMNS = ["symbol", "Datetime", "Open", "High", "Low", "Close", "Volume",
               "fetched_at", "download_id"]
KEY = ["symbol", "month", "Datetime", "download_id"]
# Declared, as Spark would read a symbol made of digits as a number.
STORED = ("Datetime timestamp, Open double, High double, Low double, Close double, Volume bigint, "
          "fetched_at timestamp, download_id bigint, symbol string, month string")


def _stored(spark: SparkSession, path: str) -> DataFrame:
    """All download rows of the table; none before the first one is written."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], STORED)
    return spark.read.schema(STORED).parquet(path)


def _month(col: str = "Datetime"):
    return F.date_format(F.col(col), "yyyy-MM")


def read_bar_table(spark: SparkSession, path: str) -> DataFrame:
    """The table's current bars: per (symbol, Datetime) the latest download."""
    return latest_download(_stored(spark, path).select(*BAR_COLUMNS)).select(*BAR_COLUMNS)


def upsert_bars(spark: SparkSession, path: str, downloads: DataFrame) -> int:
    """Merge downloads into the table; the latest fetched_at (then download_id) wins.

    Returns the number of rows appended.  Merging the same downloads again,
    or in another order or grouping, gives the same table.
    """
    incoming = downloads.select(*BAR_COLUMNS).distinct().withColumn("month", _month())
    incoming = incoming.join(_stored(spark, path).select(*KEY), KEY, "left_anti")
    # One writer per (symbol, month) partition keeps the files few; a month
    # bounds what one writer takes even for the hottest instrument.
    fresh = incoming.repartition("symbol", "month").persist()
    try:
        n = fresh.count()
        if n:
            fresh.write.mode("append").partitionBy("symbol", "month").parquet(path)
        return n
    finally:
        fresh.unpersist()
