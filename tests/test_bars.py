"""Bar laws on the tick table and the interval arithmetic."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from barflow.operators.bars import interval_micros, interval_start, resample_ticks


def test_interval_parsing():
    assert interval_micros("1 hour") == 3_600_000_000
    assert interval_micros("15 minutes") == 900_000_000
    with pytest.raises(ValueError):
        interval_micros("1 fortnight")


def test_intervals_align_to_midnight(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 3, 1, 13, 59, 59),)], "ts timestamp")
    got = df.select(interval_start(F.col("ts"), "7 hours").alias("s")).first().s
    assert got == dt.datetime(2025, 3, 1, 7, 0)


def test_tied_timestamps_and_one_tick_bars(spark):
    # Made-up ticks: tied timestamps, a copy, a null size and a null price.
    t = dt.datetime(2025, 1, 1, 10, 30)
    rows = [(2, "X", t, 5.0, 1.0), (1, "X", t, 4.0, None), (3, "X", t, 6.0, 2.0),
            (3, "X", t, 6.0, 2.0), (9, "Y", t, 1.0, 1.0), (8, "Y", t, None, 1.0)]
    df = spark.createDataFrame(rows, "tick_id long, symbol string, ts timestamp, price double, size double")
    out = {r.symbol: r for r in resample_ticks(df).collect()}
    x = out["X"]
    assert (x.open, x.close, x.high, x.low, x.volume, x.n_ticks) == (4.0, 6.0, 6.0, 4.0, 3.0, 3)
    assert (out["Y"].open, out["Y"].n_ticks) == (1.0, 1)


def test_download_merge_and_revisions_on_made_up_rows(spark):
    from barflow.operators.bars import daily_from_hourly, download_revisions, latest_download
    nan = float("nan")
    h = dt.datetime(2025, 1, 1, 5)
    f1, f2 = dt.datetime(2025, 1, 2), dt.datetime(2025, 1, 3)
    # Made-up downloads: a partial hour revised later, a NaN bar, a tie on fetch time.
    rows = [(1, f1, "X", h, 1.0, 2.0, 0.5, 1.5, 10),
            (2, f2, "X", h, 1.0, 2.5, 0.5, 2.0, 20),
            (3, f2, "X", h, 1.0, 2.5, 0.5, 2.0, 20),
            (1, f1, "X", h + dt.timedelta(hours=1), nan, nan, nan, nan, 0),
            (2, f2, "X", h + dt.timedelta(hours=1), nan, nan, nan, nan, 0),
            (1, f1, "X", h + dt.timedelta(hours=2), 3.0, 4.0, 2.0, 3.5, None)]
    df = spark.createDataFrame(rows, "download_id long, fetched_at timestamp, symbol string, "
                               "Datetime timestamp, Open double, High double, Low double, "
                               "Close double, Volume long")
    merged = {r.Datetime: r for r in latest_download(df).collect()}
    assert merged[h].download_id == 3 and merged[h].Close == 2.0
    rev = {r.Datetime: (r.n_downloads, r.n_versions) for r in download_revisions(df).collect()}
    assert rev == {h: (3, 2)}
    day = daily_from_hourly(latest_download(df)).first()
    assert (day.open, day.close, day.high, day.low, day.volume, day.n_hours) == (1.0, 3.5, 4.0, 0.5, 20, 2)


def test_intervals_longer_than_a_day_and_before_1970(spark):
    df = spark.createDataFrame([(dt.datetime(1969, 12, 31, 23, 30),), (dt.datetime(2025, 1, 8, 1),)],
                               "ts timestamp")
    got = [r.s for r in df.select(interval_start(F.col("ts"), "1 hour").alias("s")).collect()]
    assert got == [dt.datetime(1969, 12, 31, 23, 0), dt.datetime(2025, 1, 8, 1)]
    week = df.select(interval_start(F.col("ts"), "1 week").alias("s")).collect()[1].s
    assert week == dt.datetime(2025, 1, 2)
