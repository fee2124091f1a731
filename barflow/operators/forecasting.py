"""What is known about an instrument when a bar ends: the inputs of a price forecast.

Bars are hourly, one per symbol and ``Datetime``.  Missing hours are not
filled: "24 hours back" is a time, not a number of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barflow.operators.sequence import with_running_count

HOUR = 3_600_000_000
DAY_HOURS, WEEK_HOURS = 24, 168
# Bars are dealt out by symbol and block of so many hours, so that a task never holds a
# symbol's whole history.
BLOCK_HOURS = 1344
VALUES = ("Open", "High", "Low", "Close", "Volume")


def finite_bars(bars: DataFrame) -> DataFrame:
    """The bars whose five values are all finite numbers."""
    for c in VALUES:
        value = F.col(c).cast("double")
        bars = bars.where(value.isNotNull() & ~F.isnan(value) & (F.abs(value) < F.lit(float("inf"))))
    return bars


def _change(now: Column, before: Column) -> Column:
    return F.try_divide(now, before) - 1


def with_bar_features(bars: DataFrame) -> DataFrame:
    """Add returns, trend, volatility, range and volume of the past hours, and ``next_close``.

    The past n hours reach from just after n hours before the bar up to the
    bar itself.  Only ``next_close``, the label, looks ahead.  Every block of
    hours also gets the week before it and the hour after it, which its own
    bars look at; these guests are dropped at the end.
    """
    at = F.unix_micros("Datetime")
    block = BLOCK_HOURS * HOUR
    dealt = bars.withColumns({"_at": at, "_home": F.floor(at / block)}).withColumn("_block", F.explode(F.sequence(
        F.floor((F.col("_at") - HOUR) / block), F.floor((F.col("_at") + WEEK_HOURS * HOUR) / block))))
    order = Window.partitionBy("symbol", "_block").orderBy("_at")

    def past(hours: int):
        return order.rangeBetween(1 - hours * HOUR, 0)

    def close_at(hours: int) -> Column:
        return F.max("Close").over(order.rangeBetween(hours * HOUR, hours * HOUR))

    day, week = past(DAY_HOURS), past(WEEK_HOURS)
    return (dealt
            .withColumns({"return_1h": _change(F.col("Close"), close_at(-1)),
                          "return_24h": _change(F.col("Close"), close_at(-DAY_HOURS))})
            .withColumns({"n_bars_24h": F.count("*").over(day), "mean_close_24h": F.avg("Close").over(day),
                          "volatility_24h": F.stddev_samp("return_1h").over(day),
                          "volume_ratio_24h": F.try_divide(F.col("Volume").cast("double"), F.avg("Volume").over(day)),
                          "high_168h": F.max("High").over(week), "low_168h": F.min("Low").over(week),
                          "next_close": close_at(1)})
            .where("_block = _home").drop("_at", "_home", "_block"))


def split_in_time(examples: DataFrame, parts: int = 5) -> DataFrame:
    """Flag each symbol's examples for training, except the latest one in ``parts``.

    Of n examples in order of time the first ``n * (parts - 1) / parts``,
    rounded down, train.
    """
    sizes = examples.groupBy("symbol").agg(F.count("*").alias("_n"))
    placed = with_running_count(examples.withColumn("_one", F.lit(True)), ["symbol"], ["Datetime"], "_one",
                                "Datetime", "_place", bucket_seconds=BLOCK_HOURS * 3600)
    return (placed.join(F.broadcast(sizes), "symbol")
            .withColumn("is_train", F.col("_place") <= F.floor(F.col("_n") * (parts - 1) / parts))
            .drop("_one", "_place", "_n"))
