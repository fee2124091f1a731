"""Encoding round trips, publishing, history files, upserts and approximations."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from barflow.operators.messages import decode_messages
from barflow.plans import downloads, history, messages
from barflow.sources.bar_table import read_bar_table, upsert_bars
from tests.conftest import data_dir, rows_of_spark


def test_encode_decode_round_trip(spark):
    root = data_dir("odd")
    enc = downloads.encode_vendor_bars(spark, root)
    back = decode_messages(enc.withColumnRenamed("date", "sent_date"), ["download_id", "sent_date"])
    norm = downloads.normalize_vendor_bars(spark, root).drop("symbol")
    got = rows_of_spark(back.withColumnRenamed("sent_date", "d").drop("date")
                        .withColumnRenamed("d", "date").select(*norm.columns))
    assert got == rows_of_spark(norm)


def test_publish_writes_parsable_messages(spark, tmp_path):
    root = data_dir("sf0.01")
    sink = {"format": "parquet", "path": str(tmp_path / "out")}
    pub = downloads.publish_vendor_bars(spark, root, sink=sink)
    stored = spark.read.parquet(str(tmp_path / "out"))
    assert stored.count() == pub.count() and "key" not in stored.columns
    assert pub.select("date").distinct().count() == pub.count()
    parsed = pub.select(F.from_json("value", "map<string,string>").alias("m"))
    six = {"close", "date", "high", "low", "open", "volume"}
    for r in parsed.collect():
        assert set(r.m) <= six and "date" in r.m
    assert pub.where(F.col("value").contains('"volume":') & F.col("value").rlike(r'"volume":[0-9]+\.')).count() == 0


def test_upsert_any_grouping_same_table(spark, tmp_path):
    root = data_dir("odd")
    dl = downloads.downloads(spark, root)
    one = str(tmp_path / "one")
    upsert_bars(spark, one, dl)
    two = str(tmp_path / "two")
    upsert_bars(spark, two, dl.where(F.col("download_id") % 2 == 1))
    upsert_bars(spark, two, dl.where(F.col("download_id") % 2 == 0))
    upsert_bars(spark, two, dl.where(F.col("download_id") % 2 == 1))
    assert rows_of_spark(read_bar_table(spark, one)) == rows_of_spark(read_bar_table(spark, two))


def test_approx_distinct_within_five_percent(spark):
    root = data_dir("sf0.1")
    approx = {r.topic: r.approx_bars for r in messages.approx_distinct_bars_per_topic(spark, root).collect()}
    kept = messages.drop_incomplete_bars(spark, root)
    exact = {r.topic: r.n for r in kept.groupBy("topic").agg(F.countDistinct("date").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.05 * n


def test_report_folder_reader(spark, tmp_path):
    from barflow.sources.reports import parse_reports, read_report_folder
    # Invented report files in a nested folder tree.
    (tmp_path / "a" / "b").mkdir(parents=True)
    (tmp_path / "a" / "b" / "model_metrics.txt").write_text("RMSE: 1.5\r\nBatch: 3\r\n")
    (tmp_path / "a" / "model_metrics.txt").write_text("Model: X\nTrees: 3\n")
    (tmp_path / "a" / "notes.md").write_text("RMSE: 9\n")
    out = {os.path.basename(os.path.dirname(r.report_path)): r
           for r in parse_reports(read_report_folder(spark, str(tmp_path))).collect()}
    assert set(out) == {"a", "b"}
    assert (out["b"].rmse, out["b"].batch, out["b"].model) == (1.5, 3, "GBTRegressor")
    assert (out["a"].model, out["a"].trees, out["a"].rmse) == ("X", 3, 0.0)


def test_kafka_options():
    from barflow.sources.messages import kafka_source_options
    opts = kafka_source_options("broker:9092", ["a", "b"], max_per_trigger=1000, min_partitions=16)
    assert opts == {"kafka.bootstrap.servers": "broker:9092", "subscribe": "a,b",
                    "startingOffsets": "earliest", "maxOffsetsPerTrigger": "1000",
                    "minPartitions": "16"}


def test_scan_bars_with_given_end_and_period(spark):
    from tests.conftest import duck, rows_of_duck
    root = data_dir("sf0.01")
    end = dt.datetime(2025, 12, 15, 0, 0)
    got = downloads.scan_bars(spark, root, symbol="PRYL-USD", as_of=end, period="3 days")
    sql = """
    SELECT download_id, timezone('UTC', fetched_at), symbol, timezone('UTC', "Datetime"),
           "Open", "High", "Low", "Close", "Volume"
    FROM price_downloads
    WHERE symbol = 'PRYL-USD' AND timezone('UTC', "Datetime") > TIMESTAMP '2025-12-12 00:00:00'
      AND timezone('UTC', "Datetime") <= TIMESTAMP '2025-12-15 00:00:00'"""
    want = rows_of_duck(duck(root), sql)
    assert want and rows_of_spark(got) == want


def test_bar_table_keeps_symbols_of_digits_and_starts_empty(spark, tmp_path):
    path = str(tmp_path / "bars")
    rows = spark.sql("SELECT '005930' AS symbol, timestamp'2025-01-01 05:00:00' AS Datetime, 1D AS Open, "
                     "2D AS High, 1D AS Low, 2D AS Close, 5L AS Volume, "
                     "timestamp'2025-01-02 00:00:00' AS fetched_at, 1L AS download_id")
    assert upsert_bars(spark, path, rows.limit(0)) == 0 and read_bar_table(spark, path).count() == 0
    assert upsert_bars(spark, path, rows) == 1 and upsert_bars(spark, path, rows) == 0
    assert read_bar_table(spark, path).first().symbol == "005930"
