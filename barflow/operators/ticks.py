"""Checks of single trades, and bars that late trades change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.operators.bars import interval_micros, interval_start
from barflow.operators.stats import grouped_median
from barflow.session import job_dir

INFINITY = float("inf")


def bars_with_late_ticks(ticks: DataFrame, lateness: str = "1 hour", interval: str = "1 hour") -> DataFrame:
    """Bars of all ticks beside the bars of those that came in time, from one aggregation.

    A tick is late when it arrived more than ``lateness`` after its trade.
    Per (symbol, bar_start): ``whole`` and ``streamed``, each with the bar's
    open, high, low, close, volume and n_ticks, and ``n_late``.  ``streamed``
    has n_ticks 0 where every tick was late.
    """
    uniq = ticks.where("price IS NOT NULL").select("tick_id", "symbol", "ts", "price", "size", "received_at").distinct()
    late = F.unix_micros("received_at") - F.unix_micros("ts") > interval_micros(lateness)
    rows = uniq.select("symbol", interval_start(F.col("ts"), interval).alias("bar_start"), "price", "size",
                       late.alias("late"), F.struct("ts", "tick_id").alias("place"))

    def bar(used):
        price, size, place = (F.when(used, F.col(c)) for c in ("price", "size", "place"))
        return F.struct(F.min_by(price, place).alias("open"), F.max(price).alias("high"), F.min(price).alias("low"),
                        F.max_by(price, place).alias("close"), F.sum(size).alias("volume"),
                        F.count_if(used).alias("n_ticks"))

    return rows.groupBy("symbol", "bar_start").agg(
        bar(F.lit(True)).alias("whole"), bar(~F.col("late")).alias("streamed"), F.count_if("late").alias("n_late"))


def late_corrections(bars: DataFrame) -> DataFrame:
    """The whole bars that replace a streamed one or are new, and what changed."""
    is_new = F.col("streamed.n_ticks") == 0
    same = [F.col(f"whole.{c}").eqNullSafe(F.col(f"streamed.{c}")) for c in ("open", "high", "low", "close")]
    return bars.where("n_late > 0").select(
        "symbol", "bar_start", "whole.*", "n_late", is_new.alias("is_new"),
        (is_new | ~(same[0] & same[1] & same[2] & same[3])).alias("prices_changed"))


def is_positive(col: str):
    """A finite number above 0; null counts as none."""
    c = F.col(col)
    return F.coalesce(~F.isnan(c) & (c > 0) & (c < INFINITY), F.lit(False))


def judge_ticks(spark: SparkSession, ticks: DataFrame, factor: float = 3.0) -> DataFrame:
    """Every trade once, with its market price and the reasons to distrust it.

    Reasons are ``price`` and ``size`` for numbers no trade can have, and
    ``outlier`` for a price more than ``factor`` times off the market: the
    median price of the instrument in that month.  A missing size is fine.

    The trades without copies and the medians are stored, so the ticks are
    read and compared with each other once, however often the result is used.
    """
    folder = job_dir(spark, "judge_ticks")
    ticks.distinct().write.parquet(f"{folder}/trades")
    uniq = spark.read.schema(ticks.schema).parquet(f"{folder}/trades").withColumn("month", F.trunc("ts", "month"))
    grouped_median(spark, uniq.where(is_positive("price")), ["symbol", "month"], "price", "market_price") \
        .write.parquet(f"{folder}/medians")
    medians = spark.read.parquet(f"{folder}/medians")
    price, market = F.col("price"), F.col("market_price")
    off = is_positive("price") & ((price > factor * market) | (price < market / factor))
    reasons = F.array_remove(F.array(
        F.when(off, "outlier").otherwise(""), F.when(~is_positive("price"), "price").otherwise(""),
        F.when(F.col("size").isNotNull() & ~is_positive("size"), "size").otherwise("")), "")
    return uniq.join(medians, ["symbol", "month"], "left").select(*ticks.columns, "market_price", reasons.alias("reasons"))
