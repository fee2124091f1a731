"""OHLCV bars: from ticks, from vendor downloads, and between intervals.

Bars are keyed aggregations.  Open and close are ``min_by``/``max_by`` over
an ordering struct, which Spark combines map-side, so a hot instrument's
ticks are reduced to one partial bar per task before the shuffle.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.operators.messages import BAR_TIME_FORMAT

DAY_MICROS = 86_400_000_000
_UNIT_MICROS = {"microsecond": 1, "millisecond": 1_000, "second": 1_000_000,
                "minute": 60_000_000, "hour": 3_600_000_000, "day": DAY_MICROS,
                "week": 7 * DAY_MICROS}


def interval_micros(interval: str) -> int:
    """Length of an interval such as ``"1 hour"`` or ``"15 minutes"`` in microseconds."""
    m = re.fullmatch(r"\s*(\d+)\s*([a-z]+?)s?\s*", interval.lower())
    if not m or m.group(2) not in _UNIT_MICROS:
        raise ValueError(f"unsupported bar interval: {interval!r}")
    micros = int(m.group(1)) * _UNIT_MICROS[m.group(2)]
    if micros <= 0:
        raise ValueError(f"bar interval must be positive: {interval!r}")
    return micros


def interval_start(ts: Column, interval: str) -> Column:
    """UTC start of the interval holding ``ts``, intervals aligned to UTC midnight."""
    step = interval_micros(interval)
    us = F.unix_micros(ts)
    if step <= DAY_MICROS:
        offset = F.pmod(F.pmod(us, F.lit(DAY_MICROS)), F.lit(step))
    else:
        offset = F.pmod(us, F.lit(step))
    return F.timestamp_micros(us - offset)


def distinct_ticks(ticks: DataFrame, cols: list[str]) -> DataFrame:
    """Exact copies of a tick once, over the columns a job uses."""
    return ticks.select(*cols).distinct()


def resample_ticks(ticks: DataFrame, interval: str = "1 hour") -> DataFrame:
    """OHLCV bars per (symbol, bar_start) from raw ticks.

    Exact copies count once; ticks with a null price are ignored; a null
    size adds nothing to volume.  Open and close are the prices of the
    first and last tick by (ts, tick_id).  Intervals without a tick give no row.
    """
    priced = ticks.where(F.col("price").isNotNull())
    uniq = distinct_ticks(priced, ["tick_id", "symbol", "ts", "price", "size"])
    order = F.struct("ts", "tick_id")
    return (uniq.withColumn("bar_start", interval_start(F.col("ts"), interval))
            .groupBy("symbol", "bar_start")
            .agg(F.min_by("price", order).alias("open"), F.max("price").alias("high"),
                 F.min("price").alias("low"), F.max_by("price", order).alias("close"),
                 F.sum("size").alias("volume"), F.count("*").alias("n_ticks")))


def bar_date(ts: Column) -> Column:
    """Bar time as wire text ``yyyy-MM-dd HH:mm:ss`` (the session is in UTC)."""
    return F.date_format(ts, BAR_TIME_FORMAT)


def normalize_bars(downloads: DataFrame, time_col: str = "Datetime",
                   keep: list[str] | None = None) -> DataFrame:
    """Vendor-shaped bars to the six-field wire shape; nothing dropped, NaN kept."""
    keep = list(keep if keep is not None else ["download_id", "symbol"])
    return downloads.select(
        *keep, bar_date(F.col(time_col)).alias("date"),
        F.col("Open").cast("double").alias("open"), F.col("High").cast("double").alias("high"),
        F.col("Low").cast("double").alias("low"), F.col("Close").cast("double").alias("close"),
        F.col("Volume").cast("double").alias("volume"))


def encode_bars(bars: DataFrame, keep: list[str] | None = None,
                integer_volume: bool = False) -> DataFrame:
    """One UTF-8 JSON payload per bar with the keys date, open, high, low, close, volume.

    Null fields are left out.  NaN is written quoted, which the decoder reads
    back as NaN and the cleaning then drops.
    """
    keep = list(keep or [])
    volume = F.col("volume").cast("bigint") if integer_volume else F.col("volume")
    payload = F.to_json(F.struct("date", "open", "high", "low", "close", volume.alias("volume")))
    return bars.select(*keep, payload.cast("binary").alias("value"))


def latest_download(downloads: DataFrame) -> DataFrame:
    """One row per (symbol, Datetime): the latest fetched_at wins, ties the highest download_id.

    Values are taken as they are, NaN and null included, so a later partial
    bar replaces an earlier one.  Any order or grouping of the same
    downloads gives the same result.
    """
    vals = F.struct("Open", "High", "Low", "Close", "Volume", "fetched_at", "download_id")
    return (downloads.groupBy("symbol", "Datetime")
            .agg(F.max_by(vals, F.struct("fetched_at", "download_id")).alias("w"))
            .select("symbol", "Datetime", "w.Open", "w.High", "w.Low", "w.Close", "w.Volume",
                    "w.fetched_at", "w.download_id"))


def daily_from_hourly(hourly: DataFrame) -> DataFrame:
    """Daily bars per symbol and UTC day from hourly bars, hours with a NaN price ignored."""
    used = hourly.where(~(F.isnan("Open") | F.isnan("High") | F.isnan("Low") | F.isnan("Close"))
                        & F.col("Open").isNotNull() & F.col("High").isNotNull()
                        & F.col("Low").isNotNull() & F.col("Close").isNotNull())
    return (used.withColumn("day", F.to_date("Datetime"))
            .groupBy("symbol", "day")
            .agg(F.min_by("Open", "Datetime").alias("open"), F.max("High").alias("high"),
                 F.min("Low").alias("low"), F.max_by("Close", "Datetime").alias("close"),
                 F.sum("Volume").alias("volume"), F.count("*").alias("n_hours")))


def download_revisions(downloads: DataFrame) -> DataFrame:
    """Instrument hours whose values differ between downloads.

    A version is a distinct value tuple with NaN equal to NaN and null equal
    to null, as grouping compares them; two aggregations keyed by the hour
    keep the work spread even for a hot instrument.
    """
    vals = ["Open", "High", "Low", "Close", "Volume"]
    per_version = (downloads.groupBy("symbol", "Datetime", *vals)
                   .agg(F.count("*").alias("n"), F.min("fetched_at").alias("first"),
                        F.max("fetched_at").alias("last")))
    return (per_version.groupBy("symbol", "Datetime")
            .agg(F.sum("n").alias("n_downloads"), F.count("*").alias("n_versions"),
                 F.min("first").alias("first_fetched_at"), F.max("last").alias("last_fetched_at"))
            .where(F.col("n_versions") > 1))
