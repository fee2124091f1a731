"""Choosing a regressor by cross-validation."""

from __future__ import annotations

from pyspark.sql import functions as F
from barflow.operators.regression import GBTParams, score
from barflow.operators.selection import candidates, cross_validate, fit_chosen

TOPIC = "prices.jura_usd"
SCHEMA = "open double, high double, low double, volume double, close double, fold int"


def test_errors_are_those_of_models_that_never_saw_the_fold(spark):
    rows = spark.createDataFrame([(float(i), i % 7.0, i % 5.0, 1.0, float(i * i % 50), i % 3) for i in range(60)], SCHEMA)
    kinds = {"linear": candidates()["linear"]}
    got = cross_validate(rows, kinds).first()
    errors = []
    for fold in range(3):
        model = kinds["linear"].fit(rows.where(F.col("fold") != fold))
        errors += [r.prediction - r.close for r in score(model, rows.where(F.col("fold") == fold)).collect()]
    assert got.n_rows == len(errors) == 60 and got.chosen
    assert abs(got.rmse - (sum(e * e for e in errors) / 60) ** 0.5) < 1e-9
    assert abs(got.mae - sum(map(abs, errors)) / 60) < 1e-9


def test_a_line_is_best_explained_by_a_line(spark):
    rows = spark.createDataFrame([(float(i), i % 7.0, i % 5.0, 1.0, 3.0 * i + 2, i % 5) for i in range(100)], SCHEMA)
    kinds = candidates(GBTParams(trees=2))
    compared = cross_validate(rows, kinds)
    assert [r.kind for r in compared.where("chosen").collect()] == ["linear"]
    model = fit_chosen(rows, kinds, compared)
    assert score(model, rows).where("abs(prediction - close) > 1e-6").count() == 0


def test_one_fold_chooses_nothing(spark):
    for n in (0, 3):
        rows = spark.createDataFrame([(1.0, 1.0, 1.0, 1.0, 1.0, 2)] * n, SCHEMA)
        compared = cross_validate(rows, candidates())
        assert {(r.n_rows, r.rmse, r.r2, r.chosen) for r in compared.collect()} == {(n, None, None, False)}
        assert fit_chosen(rows, candidates(), compared) is None
