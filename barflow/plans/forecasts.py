"""Forecasting jobs: the feature table and the next hour's close."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.operators.bars import latest_download
from barflow.operators.forecasting import finite_bars, split_in_time, with_bar_features
from barflow.operators.regression import GBTParams, score, train_gbt
from barflow.operators.training import fit_partitions
from barflow.plans.downloads import LATEST_DOWNLOAD_SQL, downloads
from barflow.plans.training import FIT_THREADS
from barflow.session import job_dir

FEATURE_TABLE = ["symbol", "Datetime", "Close", "return_1h", "return_24h", "n_bars_24h", "mean_close_24h",
                 "volatility_24h", "volume_ratio_24h", "high_168h", "low_168h", "next_close"]
# Inputs of the forecast, all relative, so that a price level never seen before is no obstacle.
INPUTS = {"body": "try_divide(Close, Open) - 1", "return_1h": "return_1h", "return_24h": "return_24h",
          "spread": "try_divide(High - Low, Close)", "trend": "try_divide(Close, mean_close_24h) - 1",
          "volatility": "volatility_24h", "volume_ratio": "volume_ratio_24h"}


def build_bar_features(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the table that a price forecast trains on: one row per merged hourly bar.

    Bars with a value that is no finite number, or a close not above 0, are left out.
    """
    bars = finite_bars(latest_download(downloads(spark, root))).where("Close > 0")
    out = out or job_dir(spark, "build_bar_features") + "/features"
    with_bar_features(bars).select(*FEATURE_TABLE).write.parquet(out)
    return spark.read.parquet(out)


def _errors(forecast: str) -> tuple[Column, Column]:
    """Root mean squared and mean absolute error of a forecast of ``next_close``."""
    error = F.col(forecast) - F.col("next_close")
    return F.sqrt(F.avg(error * error)), F.avg(F.abs(error))


def forecast_next_close(spark: SparkSession, root: str, params: GBTParams = GBTParams(),
                        out: str | None = None) -> DataFrame:
    """Forecast each instrument's next hourly close and test it on the latest fifth.

    Boosted trees per instrument learn the relative change to the next close
    from what is known when a bar ends.  ``out/forecasts`` gets one forecast
    per test bar; the result compares their errors with those of a forecast
    of no change.  Instruments with fewer than two training bars get no
    forecast and null errors.
    """
    out = out or job_dir(spark, "forecast_next_close")
    known = with_bar_features(finite_bars(latest_download(downloads(spark, root)))).where("next_close IS NOT NULL")
    scale = F.when(F.col("Close") != 0, F.abs("Close")).otherwise(1.0)
    split_in_time(known.select("symbol", "Datetime", "Close", "next_close", scale.alias("scale"),
                               *[F.expr(e).alias(f"in_{c}") for c, e in INPUTS.items()])) \
        .withColumn("change", (F.col("next_close") - F.col("Close")) / F.col("scale")) \
        .write.parquet(f"{out}/examples")
    examples = spark.read.parquet(f"{out}/examples")
    # One row per instrument, a short list.
    sizes = examples.groupBy("symbol").agg(F.count_if("is_train").alias("n_train"))
    fitted = [(r["symbol"], r["n_train"]) for r in sizes.where("n_train >= 2").orderBy("symbol").collect()]
    columns = ["symbol", "Datetime", "Close", "next_close"]
    tests = examples.where("NOT is_train")
    tests.join(F.broadcast(sizes.where("n_train < 2")), "symbol", "left_semi") \
        .select(*columns, F.lit(None).cast("double").alias("forecast")).write.parquet(f"{out}/forecasts/fit=0")

    def run(number: int, symbol: str, n_train: int) -> None:
        train = examples.where((F.col("symbol") == symbol) & F.col("is_train")).coalesce(fit_partitions(n_train))
        train = train.persist()
        try:
            model = train_gbt(train, params, [f"in_{c}" for c in INPUTS], "change")
        finally:
            train.unpersist()
        score(model, tests.where(F.col("symbol") == symbol), "predicted_change") \
            .select(*columns, (F.col("Close") + F.col("predicted_change") * F.col("scale")).alias("forecast")) \
            .write.parquet(f"{out}/forecasts/fit={number}")

    with ThreadPoolExecutor(FIT_THREADS) as pool:
        for done in [pool.submit(run, i, *one) for i, one in enumerate(fitted, 1)]:
            done.result()
    (naive_rmse, naive_mae), (rmse, mae) = _errors("Close"), _errors("forecast")
    tested = spark.read.parquet(f"{out}/forecasts").groupBy("symbol").agg(
        F.count("*").alias("n_test"), naive_rmse.alias("naive_rmse"), naive_mae.alias("naive_mae"),
        rmse.alias("rmse"), mae.alias("mae"))
    return sizes.join(tested, "symbol").select("symbol", "n_train", "n_test", "naive_rmse", "naive_mae", "rmse", "mae")


# DuckDB statement of the feature table, over a view named price_downloads.
BAR_FEATURES_SQL = f"""
WITH b AS (SELECT * FROM ({LATEST_DOWNLOAD_SQL})
           WHERE isfinite("Open") AND isfinite("High") AND isfinite("Low") AND isfinite("Close")
             AND isfinite("Volume"::DOUBLE) AND "Close" > 0),
r AS (SELECT b.*, b."Close" / h."Close" - 1 AS return_1h, b."Close" / d."Close" - 1 AS return_24h,
             n."Close" AS next_close
      FROM b LEFT JOIN b h ON h.symbol = b.symbol AND h."Datetime" = b."Datetime" - INTERVAL 1 HOUR
             LEFT JOIN b d ON d.symbol = b.symbol AND d."Datetime" = b."Datetime" - INTERVAL 24 HOUR
             LEFT JOIN b n ON n.symbol = b.symbol AND n."Datetime" = b."Datetime" + INTERVAL 1 HOUR)
SELECT symbol, "Datetime", "Close", return_1h, return_24h, count(*) OVER day AS n_bars_24h,
       avg("Close") OVER day AS mean_close_24h, stddev_samp(return_1h) OVER day AS volatility_24h,
       "Volume" / nullif(avg("Volume") OVER day, 0) AS volume_ratio_24h,
       max("High") OVER week AS high_168h, min("Low") OVER week AS low_168h, next_close
FROM r
WINDOW day AS (PARTITION BY symbol ORDER BY "Datetime"
               RANGE BETWEEN INTERVAL '23:59:59.999999' PRECEDING AND CURRENT ROW),
       week AS (PARTITION BY symbol ORDER BY "Datetime"
                RANGE BETWEEN INTERVAL '167:59:59.999999' PRECEDING AND CURRENT ROW)"""
