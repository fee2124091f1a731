"""Bucketed ordering helpers and the exact median agree with brute force."""

from __future__ import annotations

import datetime as dt
import random
import statistics

from pyspark.sql import Window
from pyspark.sql import functions as F
from barflow.operators.sequence import with_previous, with_running_count, with_sequence
from barflow.operators.stats import exact_median


def timeline(spark, n=400, groups=("a", "b", None), seed=7):
    """Made-up rows at random times in three groups, one of them null."""
    rnd = random.Random(seed)
    base = dt.datetime(2025, 1, 1)
    rows = [(rnd.choice(groups), base + dt.timedelta(minutes=rnd.randint(0, 60 * 24 * 5)),
             rnd.randint(0, 30)) for _ in range(n)]
    return spark.createDataFrame(rows, "g string, ts timestamp, v long")


def test_previous_matches_global_window(spark):
    df = timeline(spark)
    order = [F.col("ts"), F.col("v")]
    got = with_previous(df, ["g"], order, ["v"], "ts").select("g", "ts", "v", "prev_v")
    want = df.withColumn("prev_v", F.lag("v").over(Window.partitionBy("g").orderBy(*order)))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_running_count_and_sequence(spark):
    df = timeline(spark).withColumn("flag", F.col("v") % 3 == 0).dropDuplicates(["g", "ts", "v"])
    order = [F.col("ts"), F.col("v")]
    got = with_running_count(df, ["g"], order, "flag", "ts", "n").select("g", "ts", "v", "n")
    w = Window.partitionBy("g").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    want = df.withColumn("n", F.sum(F.col("flag").cast("long")).over(w)).select("g", "ts", "v", "n")
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)
    seq = [r.seq for r in with_sequence(df, order, "ts").orderBy("ts", "v").collect()]
    assert seq == list(range(1, df.count() + 1))


def test_exact_median(spark):
    rnd = random.Random(3)
    for n in (1, 2, 7, 1000, 5001):
        vals = [float(rnd.randint(0, 50)) if n > 100 else rnd.random() for _ in range(n)]
        df = spark.createDataFrame([(v,) for v in vals] + [(None,), (float("nan"),)], "x double")
        assert exact_median(df, "x") == statistics.median(vals)
    assert exact_median(spark.createDataFrame([(None,)], "x double"), "x") is None
