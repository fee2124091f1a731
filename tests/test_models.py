"""Fitting, scoring, saving and loading models."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from barflow.operators.regression import (GBTParams, error_metrics,
                                          importances_list, score, train_gbt)

TOPIC = "prices.jura_usd"


def test_tier_model_predicts_tier_means(spark):
    # A depth-5 tree ensemble on one feature with five values predicts each
    # value's training mean once enough trees have been added.
    rows = [(float(t), float(100 * t + (i % 7)), 0.0, 0.0, 0.0) for t in range(5) for i in range(40)]
    df = spark.createDataFrame(rows, "open double, close double, high double, low double, volume double")
    model = train_gbt(df, GBTParams(trees=60, step_size=1.0))
    got = {r.open: r.prediction for r in score(model, df.dropDuplicates(["open"])).collect()}
    means = {r.open: r.m for r in df.groupBy("open").agg(F.avg("close").alias("m")).collect()}
    for k, v in means.items():
        assert abs(got[k] - v) < 1e-6
    imps = importances_list(model)
    assert imps[0] == 1.0 and imps[1:] == [0.0, 0.0, 0.0]


def test_infinite_inputs_score(spark):
    df = spark.createDataFrame([(1.0, 2.0, 0.5, float(i), 1.5 + i) for i in range(20)]
                               + [(1.0, 2.0, 0.5, float("inf"), 30.0)],
                               "open double, high double, low double, volume double, close double")
    model = train_gbt(df, GBTParams(trees=3))
    assert score(model, df).where(F.isnan("prediction")).count() == 0


def test_error_metrics_match_the_evaluator(spark):
    from pyspark.ml.evaluation import RegressionEvaluator
    rows = [(float(i), float(i) + ((i * 7) % 5 - 2) * 0.3) for i in range(50)]
    df = spark.createDataFrame(rows, "label double, prediction double")
    m = error_metrics(df).first()
    for name, v in (("rmse", m.rmse), ("mae", m.mae), ("r2", m.r2)):
        assert abs(RegressionEvaluator(metricName=name).evaluate(df) - v) < 1e-9
