"""Model refresh in the scoring stream and recovery in the retraining stream."""

from __future__ import annotations

import datetime as dt
import json
import os
import threading
import time

import pytest
from barflow.operators.regression import GBTParams
from barflow.schemas import MESSAGE_SCHEMA
from barflow.sources.messages import read_message_stream
from barflow.streaming.retrain import retrain_stream

BARS = "date string, open double, high double, low double, close double, volume double"


def bars(spark, n=60, shift=0.0):
    """Made-up hourly bars on a rising line."""
    rows = [(f"2025-01-{1 + i // 24:02d} {i % 24:02d}:00:00", 100.0 + i + shift, 101.0 + i + shift,
             99.0 + i + shift, 100.5 + i + shift, 1000.0 + i) for i in range(n)]
    return spark.createDataFrame(rows, BARS)


def record(run, batch, ts, path):
    return (run, batch, 1.0, 1.0, 3, 5, [0.25] * 4, ts, "GBTRegressor", 1, 1, path)


def arriving_bars(spark, folder, files=3):
    """A stream of made-up bar messages, one file of 60 per micro-batch."""
    for i in range(files):
        rows = [(None, bytearray(json.dumps(r.asDict()).encode()), "t", 0, 60 * i + n, dt.datetime(2025, 1, 1), 0)
                for n, r in enumerate(bars(spark, shift=10.0 * i).collect())]
        spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    return read_message_stream(spark, {"format": "parquet", "path": folder, "max_files": 1, "schema": MESSAGE_SCHEMA})


def test_nothing_goes_on_when_the_wait_is_broken_off(spark, tmp_path):
    query = retrain_stream(arriving_bars(spark, str(tmp_path / "in")), str(tmp_path / "store"), "run-i",
                           params=GBTParams(trees=2), trigger={"processingTime": "1 second"})

    class Interrupted:
        """The running stream, but waiting for it is interrupted."""
        def __getattr__(self, name, _query=query.query):
            return getattr(_query, name)

        def awaitTermination(self):
            raise KeyboardInterrupt

    query.query = Interrupted()
    with pytest.raises(KeyboardInterrupt):
        query.awaitTermination()
    assert not query.isActive
