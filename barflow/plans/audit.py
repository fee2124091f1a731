"""Jobs that compare the sources of bars with each other and repair what differs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.operators.bars import bar_date, encode_bars, latest_download, resample_ticks
from barflow.operators.history import path_exists
from barflow.operators.messages import kept_messages, latest_bars
from barflow.operators.ticks import bars_with_late_ticks, judge_ticks, late_corrections
from barflow.plans.downloads import LATEST_DOWNLOAD_SQL
from barflow.plans.messages import LATEST_COPY_BARS_SQL
from barflow.plans.ticks import HOURLY_TICK_BARS_SQL
from barflow.schemas import PRICE_FIELDS, RECORD_ID
from barflow.session import job_dir, read_table, use_utc
from barflow.sources.messages import publish_messages
from barflow.sources.versioned_bars import append_bars

VENDOR = {"open": "Open", "high": "High", "low": "Low", "close": "Close", "volume": "Volume"}
HOUR_MICROS = 3_600_000_000


def correct_bars_for_late_ticks(spark: SparkSession, root: str, lateness: str = "1 hour",
                                table: str | None = None) -> DataFrame:
    """Correct the hourly bars of a stream that gave up on late ticks.

    Writes the bars of the punctual ticks to ``table``, as the stream would,
    and appends the corrected bars as newer versions.  The newest versions
    then equal the bars of all ticks, and a rerun appends nothing.  Returns
    the corrections.
    """
    use_utc(spark)
    folder = job_dir(spark, "correct_bars_for_late_ticks")
    bars_with_late_ticks(read_table(spark, root, "ticks"), lateness).write.parquet(f"{folder}/compared")
    bars = spark.read.parquet(f"{folder}/compared")
    table = table or f"{folder}/bars"
    if not path_exists(spark, f"{table}/_SUCCESS"):
        append_bars(spark, table, bars.where("streamed.n_ticks > 0").select("symbol", "bar_start", "streamed.*"))
    corrections = late_corrections(bars)
    append_bars(spark, table, corrections)
    return corrections


def quarantine_bad_ticks(spark: SparkSession, root: str, factor: float = 3.0, out: str | None = None) -> DataFrame:
    """Split the trades into a clean table and a quarantine of impossible or off-market ones.

    One bad print would otherwise set a bar's high or low.  ``out/clean``
    gets the trades as they are, ``out/quarantine`` the others with their
    market price and reasons; each trade is in one of them, once.
    """
    use_utc(spark)
    ticks = read_table(spark, root, "ticks")
    out = out or job_dir(spark, "quarantine_bad_ticks")
    judged = judge_ticks(spark, ticks, factor)
    judged.where("size(reasons) = 0").select(*ticks.columns).write.parquet(f"{out}/clean")
    judged.where("size(reasons) > 0").select("tick_id", "symbol", "ts", "price", "size", "market_price", "reasons") \
        .write.parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def _finite(col: str):
    c = F.col(col).cast("double")
    return F.when(~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))), c)


def vendor_tick_bar_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Per instrument and hour, the vendor's bar minus the bar built from ticks.

    Every bar of either source gives one row; a difference is null where a
    side is missing or not a finite number.
    """
    use_utc(spark)
    vendor = latest_download(read_table(spark, root, "price_downloads")).select(
        "symbol", F.col("Datetime").alias("hour"), *[_finite(v).alias(f"v_{c}") for c, v in VENDOR.items()],
        (F.unix_micros("fetched_at") - F.unix_micros("Datetime") >= HOUR_MICROS).alias("vendor_complete"))
    ticks = resample_ticks(read_table(spark, root, "ticks")).select(
        "symbol", F.col("bar_start").alias("hour"), *[_finite(c).alias(f"t_{c}") for c in VENDOR], "n_ticks")
    diffs = {c: F.col(f"v_{c}") - F.col(f"t_{c}") for c in VENDOR}
    relative = [F.when(F.col(f"t_{c}") > 0, F.abs(diffs[c]) / F.col(f"t_{c}")) for c in VENDOR if c != "volume"]
    return vendor.join(ticks, ["symbol", "hour"], "full").select(
        "symbol", "hour", F.col("vendor_complete").isNotNull().alias("in_vendor"),
        F.col("n_ticks").isNotNull().alias("in_ticks"), "vendor_complete",
        *[d.alias(f"{c}_diff") for c, d in diffs.items()], F.greatest(*relative).alias("max_rel_diff"))


def finished_vendor_bars(downloads: DataFrame) -> DataFrame:
    """The latest download of every finished hour whose five values are numbers."""
    numbers = [F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double")) for c in VENDOR.values()]
    done = F.unix_micros("fetched_at") - F.unix_micros("Datetime") >= HOUR_MICROS
    for known in numbers:
        done = done & known
    return latest_download(downloads.where(done))


def published_records(spark: SparkSession, path: str) -> DataFrame:
    """The messages of a folder that this library published, as broker records.

    Files count as sent when they were written.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], "value binary, topic string, partition int, offset bigint, timestamp timestamp")
    return spark.read.parquet(path).select(
        "value", "topic", F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"),
        F.col("_metadata.file_modification_time").alias("timestamp"))


def publish_missing_bars(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Publish the finished vendor bars that their topic lacks or holds with other values.

    Messages already published to ``path`` by an earlier run count as part
    of the topics, so a rerun publishes nothing.  Returns the published bars
    with the reason: ``missing`` or ``changed``.
    """
    use_utc(spark)
    path = path or job_dir(spark, "publish_missing_bars") + "/messages"
    records = read_table(spark, root, "bar_messages").select(*RECORD_ID, "timestamp", "value")
    held = latest_bars(kept_messages(records.unionByName(published_records(spark, path)), [*RECORD_ID, "timestamp"]))
    wanted = (finished_vendor_bars(read_table(spark, root, "price_downloads"))
              .join(read_table(spark, root, "instruments").select("symbol", "topic"), "symbol")
              .select("symbol", "topic", bar_date(F.col("Datetime")).alias("date"),
                      *[F.col(v).cast("double").alias(c) for c, v in VENDOR.items()]))
    topic_bar = held.select("topic", "date", F.struct(*PRICE_FIELDS).alias("held"))
    reason = F.when(F.col("held").isNull(), "missing").when(F.struct(*PRICE_FIELDS) != F.col("held"), "changed")
    found = wanted.join(topic_bar, ["topic", "date"], "left").withColumn("reason", reason).where("reason IS NOT NULL")
    # Stored first: what is published then can't change the comparison it came from.
    stored = job_dir(spark, "publish_missing_bars") + "/bars"
    found.select("symbol", "topic", "date", *PRICE_FIELDS, "reason").write.parquet(stored)
    bars = spark.read.parquet(stored)
    if not bars.isEmpty():
        publish_messages(encode_bars(bars, ["topic"]), {"format": "parquet", "path": path})
    return bars


# DuckDB statements of what these jobs return; timestamps are UTC wall-clock times.
LATE_CORRECTIONS_SQL = """
WITH t AS (SELECT DISTINCT tick_id, symbol, timezone('UTC', ts) AS ts, price, size,
                  epoch_us(received_at) - epoch_us(ts) > 3600000000 AS late FROM ticks WHERE price IS NOT NULL),
b AS (SELECT symbol, date_trunc('hour', ts) AS bar_start,
             first(price ORDER BY ts, tick_id) AS open, max(price) AS high, min(price) AS low,
             last(price ORDER BY ts, tick_id) AS close, sum(size) AS volume, count(*)::BIGINT AS n_ticks,
             count(*) FILTER (WHERE late)::BIGINT AS n_late,
             first(price ORDER BY ts, tick_id) FILTER (WHERE NOT late) AS o, max(price) FILTER (WHERE NOT late) AS h,
             min(price) FILTER (WHERE NOT late) AS l, last(price ORDER BY ts, tick_id) FILTER (WHERE NOT late) AS c
      FROM t GROUP BY ALL)
SELECT symbol, bar_start, open, high, low, close, volume, n_ticks, n_late, n_late = n_ticks AS is_new,
       o IS DISTINCT FROM open OR h IS DISTINCT FROM high OR l IS DISTINCT FROM low
         OR c IS DISTINCT FROM close AS prices_changed
FROM b WHERE n_late > 0"""

BAD_TICKS_SQL = """
WITH t AS (SELECT DISTINCT tick_id, symbol, timezone('UTC', ts) AS ts, price, size,
                  coalesce(isfinite(price) AND price > 0, false) AS priced FROM ticks),
m AS (SELECT symbol, date_trunc('month', ts) AS month, median(price) AS market_price
      FROM t WHERE priced GROUP BY ALL),
r AS (SELECT tick_id, t.symbol, ts, price, size, market_price, list_filter([
        CASE WHEN priced AND (price > 3 * market_price OR price < market_price / 3) THEN 'outlier' END,
        CASE WHEN NOT priced THEN 'price' END,
        CASE WHEN NOT (isfinite(size) AND size > 0) THEN 'size' END], lambda x: x IS NOT NULL) AS reasons
      FROM t LEFT JOIN m ON t.symbol = m.symbol AND date_trunc('month', ts) = month)
SELECT * FROM r WHERE len(reasons) > 0"""

_DIFFERENCES = ",\n       ".join(
    f'CASE WHEN isfinite(v."{v}"::DOUBLE) AND isfinite(t.{c}) THEN v."{v}"::DOUBLE - t.{c} END AS {c}_diff'
    for c, v in VENDOR.items())

SOURCE_AGREEMENT_SQL = f"""
WITH v AS ({LATEST_DOWNLOAD_SQL}), t AS ({HOURLY_TICK_BARS_SQL}),
d AS (SELECT coalesce(v.symbol, t.symbol) AS symbol, coalesce("Datetime", bar_start) AS hour,
             v.symbol IS NOT NULL AS in_vendor, t.symbol IS NOT NULL AS in_ticks,
             fetched_at >= "Datetime" + INTERVAL 1 HOUR AS vendor_complete,
       {_DIFFERENCES},
             t.open AS t_open, t.high AS t_high, t.low AS t_low, t.close AS t_close
      FROM v FULL JOIN t ON v.symbol = t.symbol AND "Datetime" = bar_start)
SELECT * EXCLUDE (t_open, t_high, t_low, t_close),
       greatest(CASE WHEN t_open > 0 THEN abs(open_diff) / t_open END, CASE WHEN t_high > 0 THEN abs(high_diff) / t_high END,
                CASE WHEN t_low > 0 THEN abs(low_diff) / t_low END,
                CASE WHEN t_close > 0 THEN abs(close_diff) / t_close END) AS max_rel_diff
FROM d"""

_IS_NUMBER = " AND ".join(f'"{v}" IS NOT NULL AND (isfinite("{v}"::DOUBLE) OR isinf("{v}"::DOUBLE))' for v in VENDOR.values())

MISSING_BARS_SQL = f"""
WITH f AS (SELECT symbol, "Datetime", "Open", "High", "Low", "Close", "Volume",
                  row_number() OVER (PARTITION BY symbol, "Datetime" ORDER BY fetched_at DESC, download_id DESC) AS rn
           FROM price_downloads WHERE fetched_at >= "Datetime" + INTERVAL 1 HOUR AND {_IS_NUMBER}),
v AS (SELECT symbol, topic, strftime(timezone('UTC', "Datetime"), '%Y-%m-%d %H:%M:%S') AS date,
             "Open" AS open, "High" AS high, "Low" AS low, "Close" AS close, "Volume"::DOUBLE AS volume
      FROM f JOIN instruments USING (symbol) WHERE rn = 1)
SELECT v.*, CASE WHEN p.topic IS NULL THEN 'missing' ELSE 'changed' END AS reason
FROM v LEFT JOIN ({LATEST_COPY_BARS_SQL}) p USING (topic, date)
WHERE p.topic IS NULL OR v.open <> p.open OR v.high <> p.high OR v.low <> p.low OR v.close <> p.close
   OR v.volume <> p.volume"""
