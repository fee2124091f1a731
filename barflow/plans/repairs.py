"""Jobs that fill holes in the bars from whatever source still has them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.functions.messages import bar_time
from barflow.operators.bars import encode_bars, resample_ticks
from barflow.operators.messages import decode_messages, recovered_bars
from barflow.operators.ticks import judge_ticks
from barflow.plans.audit import BAD_TICKS_SQL, HOUR_MICROS, VENDOR, published_records
from barflow.plans.messages import DECODED_MESSAGES_SQL, DROPPED_MESSAGES_SQL, KEPT_MESSAGES_SQL
from barflow.schemas import PRICE_FIELDS, RECORD_ID
from barflow.session import job_dir, read_table, use_utc
from barflow.sources.messages import publish_messages
from barflow.sources.versioned_bars import append_bars

SOURCES = ["ticks", "message", "vendor"]  # the best one last


def recover_dropped_bars(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Publish again, in proper form, the bars that reached their topic only in misspelt messages.

    Training drops such messages and would never see those hours.  Messages
    already published to ``path`` count as part of the topics, so a rerun
    publishes nothing.  Returns the published bars with the record each came from.
    """
    use_utc(spark)
    path = path or job_dir(spark, "recover_dropped_bars") + "/messages"
    records = read_table(spark, root, "bar_messages").select(*RECORD_ID, "timestamp", "value")
    # Stored first: what is published then can't change the comparison it came from.
    stored = job_dir(spark, "recover_dropped_bars") + "/bars"
    recovered_bars(records.unionByName(published_records(spark, path))).write.parquet(stored)
    bars = spark.read.parquet(stored)
    if not bars.isEmpty():
        publish_messages(encode_bars(bars, ["topic"]), {"format": "parquet", "path": path})
    return bars


def _source(bars: DataFrame, name: str, hour: Column, values: dict[str, str], age: list[Column]) -> DataFrame:
    """Bars of one source in the common shape, those without five finite numbers left out."""
    numbers = [F.col(v).cast("double").alias(c) for c, v in values.items()]
    rank = F.struct(F.lit(SOURCES.index(name)).alias("source"), *[a.alias(f"age{i}") for i, a in enumerate(age)])
    rows = bars.select("symbol", hour.alias("hour"), *numbers, rank.alias("rank"))
    for c in values:
        rows = rows.where(F.abs(c) < F.lit(float("inf")))  # NaN is above infinity
    return rows


def consolidate_bar_history(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """One hourly bar table of all instruments, each hour from the best source that has it.

    Finished vendor bars come first, then published messages, then bars of
    clean ticks.  Bars that are new or differ from their stored version are
    appended to ``table``, so a rerun appends nothing.  Returns the bars.
    """
    use_utc(spark)
    none = F.lit(None).cast("timestamp")
    whole = F.unix_micros("fetched_at") - F.unix_micros("Datetime") >= HOUR_MICROS
    vendor = _source(read_table(spark, root, "price_downloads").where(whole), "vendor", F.col("Datetime"), VENDOR,
                     [F.col("fetched_at"), F.col("download_id").cast("bigint"), F.lit(0).cast("bigint")])
    same = {c: c for c in PRICE_FIELDS}
    decoded = decode_messages(read_table(spark, root, "bar_messages"), [*RECORD_ID, "timestamp"])
    message = _source(decoded.where(F.col("date").endswith(":00:00") & bar_time(F.col("date")).isNotNull())
                      .join(read_table(spark, root, "instruments").select("symbol", "topic"), "topic"),
                      "message", bar_time(F.col("date")), same,
                      [F.col("timestamp"), F.col("partition").cast("bigint"), F.col("offset")])
    clean = judge_ticks(spark, read_table(spark, root, "ticks")).where("size(reasons) = 0")
    ticks = _source(resample_ticks(clean), "ticks", F.col("bar_start"), same,
                    [none, F.lit(0).cast("bigint"), F.lit(0).cast("bigint")])
    # The best source and its latest copy are chosen by one aggregation over all sources.
    best = F.max_by(F.struct(*PRICE_FIELDS, "rank.source"), "rank")
    name = F.element_at(F.array(*[F.lit(s) for s in SOURCES]), F.col("best.source") + 1)
    found = (vendor.unionByName(message).unionByName(ticks).groupBy("symbol", "hour").agg(best.alias("best"))
             .select("symbol", "hour", *[f"best.{c}" for c in PRICE_FIELDS], name.alias("source")))
    folder = job_dir(spark, "consolidate_bar_history")
    found.write.parquet(f"{folder}/found")
    bars = spark.read.parquet(f"{folder}/found")
    append_bars(spark, table or f"{folder}/bars", bars.withColumnRenamed("hour", "bar_start"), [*PRICE_FIELDS, "source"])
    return bars


# DuckDB statements of what these jobs return.
_NUMBER_TEXT = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'"
_TIME_TEXT = "'[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}'"
_ALL_FINITE = " AND ".join(f"coalesce(isfinite({c}), false)" for c in PRICE_FIELDS)
_ONE_OF_EACH = " AND ".join(
    f"len(list_filter(fields, lambda f: lower(f.key) = '{c}')) = 1" for c in ["date", *PRICE_FIELDS])
_FIELD_TEXTS = ", ".join(
    f"trim(list_filter(fields, lambda f: lower(f.key) = '{c}')[1].text) AS {c}_text" for c in PRICE_FIELDS)
_FIELD_NUMBERS = ", ".join(
    f"CASE WHEN regexp_full_match({c}_text, {_NUMBER_TEXT}) THEN TRY_CAST({c}_text AS DOUBLE) END AS {c}"
    for c in PRICE_FIELDS)

RECOVERED_BARS_SQL = f"""
WITH d AS (SELECT d.topic, d."partition", d."offset", m."timestamp", d.value AS t
           FROM ({DROPPED_MESSAGES_SQL}) d JOIN bar_messages m USING (topic, "partition", "offset")),
o AS (SELECT * EXCLUDE (t), CASE WHEN json_type(t) = 'OBJECT' THEN t::JSON
             WHEN json_type(t) = 'ARRAY' AND json_array_length(t) = 1 THEN json_extract(t, '$[0]') END AS object
      FROM d WHERE CASE WHEN json_valid(t) THEN true ELSE false END),
f AS (SELECT topic, "partition", "offset", "timestamp",
             list({{'key': e.key, 'text': e.value ->> '$', 'type': e.type}}) AS fields
      FROM o, json_each(o.object) e WHERE json_type(object) = 'OBJECT' GROUP BY ALL),
x AS (SELECT * EXCLUDE (fields), list_filter(fields, lambda f: lower(f.key) = 'date')[1].text AS date, {_FIELD_TEXTS}
      FROM f WHERE {_ONE_OF_EACH}),
n AS (SELECT topic, date, {_FIELD_NUMBERS}, "partition", "offset", "timestamp" FROM x
      WHERE regexp_full_match(date, {_TIME_TEXT}) AND try_strptime(date, '%Y-%m-%d %H:%M:%S') IS NOT NULL)
SELECT * EXCLUDE ("timestamp") FROM n ANTI JOIN ({KEPT_MESSAGES_SQL}) k USING (topic, date) WHERE {_ALL_FINITE}
QUALIFY row_number() OVER (PARTITION BY topic, date ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) = 1"""

CONSOLIDATED_BARS_SQL = f"""
WITH v AS (SELECT symbol, timezone('UTC', "Datetime") AS hour, "Open" AS open, "High" AS high, "Low" AS low,
                  "Close" AS close, "Volume"::DOUBLE AS volume, 'vendor' AS source, 1 AS place,
                  fetched_at AS age, download_id AS major, 0 AS minor
           FROM price_downloads WHERE fetched_at >= "Datetime" + INTERVAL 1 HOUR),
m AS (SELECT symbol, try_strptime(date, '%Y-%m-%d %H:%M:%S') AS hour, open, high, low, close, volume,
             'message' AS source, 2 AS place, b."timestamp" AS age, b."partition" AS major, b."offset" AS minor
      FROM ({DECODED_MESSAGES_SQL}) d JOIN bar_messages b USING (topic, "partition", "offset")
      JOIN instruments USING (topic) WHERE regexp_full_match(date, {_TIME_TEXT}) AND date LIKE '%:00:00'),
c AS (SELECT DISTINCT tick_id, symbol, timezone('UTC', ts) AS ts, price, size FROM ticks
      WHERE tick_id NOT IN (SELECT tick_id FROM ({BAD_TICKS_SQL}))),
t AS (SELECT symbol, date_trunc('hour', ts) AS hour, first(price ORDER BY ts, tick_id) AS open, max(price) AS high,
             min(price) AS low, last(price ORDER BY ts, tick_id) AS close, sum(size) AS volume, 'ticks' AS source,
             3 AS place, NULL::TIMESTAMPTZ AS age, 0 AS major, 0 AS minor FROM c GROUP BY ALL)
SELECT symbol, hour, open, high, low, close, volume, source
FROM (SELECT * FROM v UNION ALL SELECT * FROM m UNION ALL SELECT * FROM t)
WHERE hour IS NOT NULL AND {_ALL_FINITE}
QUALIFY row_number() OVER (PARTITION BY symbol, hour ORDER BY place, age DESC, major DESC, minor DESC) = 1"""
