"""Strict number parsing, the keyed split and replay batches."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F
from barflow.operators.features import (batch_readiness, batch_split_counts, with_random_split)


def test_random_split_is_complete_and_disjoint(spark):
    df = spark.range(2000).withColumnRenamed("id", "k")
    out = with_random_split(df)
    assert out.count() == 2000 and out.select("k").distinct().count() == 2000
    share = out.where("is_train").count() / 2000
    assert abs(share - 0.8) < 4 * (0.16 / 2000) ** 0.5
    assert sorted(r.k for r in with_random_split(df).where("is_train").collect()) == \
        sorted(r.k for r in out.where("is_train").collect())


def test_batches_and_readiness(spark):
    dates = (["2025-01-01 00:00:00"] * 3 + ["2025-01-10 23:59:59", "2025-01-11 00:00:00",
              "2024-12-31 23:00:00", "2025-02-05 00:00:00", "soon"])
    df = spark.createDataFrame([(d,) for d in dates], "date string")
    counts = {r.batch: r.n_rows for r in batch_split_counts(df).collect()}
    assert counts == {0: 4, 1: 1, -1: 1, 3: 1}
    status = {r.batch: (r.n_rows, r.status) for r in batch_readiness(batch_split_counts(df)).collect()}
    assert sorted(status) == [-1, 0, 1, 2, 3]
    assert status[2] == (0, "empty")


def test_readiness_boundaries(spark):
    from barflow.operators.features import readiness_status
    rows = [(0, 0), (1, 1), (2, 0), (2, 1)]
    df = spark.createDataFrame(rows, "a long, b long")
    got = [r.s for r in df.select(readiness_status(F.col("a") + F.col("b"), F.col("a"),
                                                   F.col("b")).alias("s")).collect()]
    assert got == ["empty", "too_small", "too_small", "ready"]
