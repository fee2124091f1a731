"""Declared schemas of the bar, message, history, report and request data."""

from __future__ import annotations

from pyspark.sql import types as T

# The six fields of a bar on the wire, in message order.
BAR_FIELDS = ["date", "open", "high", "low", "close", "volume"]
PRICE_FIELDS = ["open", "high", "low", "close", "volume"]

# Model inputs in vector order, and the label: the same bar's close.
FEATURES = ["open", "high", "low", "volume"]
LABEL = "close"

# Payload schema of a bar message; every field nullable.
BAR_SCHEMA = T.StructType(
    [T.StructField("date", T.StringType(), True)]
    + [T.StructField(c, T.DoubleType(), True) for c in PRICE_FIELDS])

# Broker record shape, as a Kafka source or a landed table yields it.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
    T.StructField("topic", T.StringType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
    T.StructField("timestampType", T.IntegerType(), True),
])

RECORD_ID = ["topic", "partition", "offset"]

# One record per trained batch.
HISTORY_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType(), True),
    T.StructField("batch", T.LongType(), True),
    T.StructField("rmse", T.DoubleType(), True),
    T.StructField("mae", T.DoubleType(), True),
    T.StructField("trees", T.IntegerType(), True),
    T.StructField("max_depth", T.IntegerType(), True),
    T.StructField("feature_importances", T.ArrayType(T.DoubleType(), True), True),
    T.StructField("timestamp", T.TimestampType(), True),
    T.StructField("model", T.StringType(), True),
    T.StructField("n_train", T.LongType(), True),
    T.StructField("n_test", T.LongType(), True),
    T.StructField("model_path", T.StringType(), True),
])
HISTORY_COLUMNS = [f.name for f in HISTORY_SCHEMA.fields]

TICK_SCHEMA = T.StructType([
    T.StructField("tick_id", T.LongType(), True),
    T.StructField("symbol", T.StringType(), True),
    T.StructField("ts", T.TimestampType(), True),
    T.StructField("price", T.DoubleType(), True),
    T.StructField("size", T.DoubleType(), True),
    T.StructField("venue", T.StringType(), True),
    T.StructField("received_at", T.TimestampType(), True),
])

DOWNLOAD_SCHEMA = T.StructType([
    T.StructField("download_id", T.LongType(), True),
    T.StructField("fetched_at", T.TimestampType(), True),
    T.StructField("symbol", T.StringType(), True),
    T.StructField("Datetime", T.TimestampType(), True),
    T.StructField("Open", T.DoubleType(), True),
    T.StructField("High", T.DoubleType(), True),
    T.StructField("Low", T.DoubleType(), True),
    T.StructField("Close", T.DoubleType(), True),
    T.StructField("Volume", T.LongType(), True),
])

REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType(), True),
    T.StructField("received_at", T.TimestampType(), True),
    T.StructField("open", T.StringType(), True),
    T.StructField("high", T.StringType(), True),
    T.StructField("low", T.StringType(), True),
    T.StructField("volume", T.StringType(), True),
])

REPORT_SCHEMA = T.StructType([
    T.StructField("report_path", T.StringType(), True),
    T.StructField("modified_at", T.TimestampType(), True),
    T.StructField("body", T.StringType(), True),
])
