"""Parsing of 'Key: value' metric reports."""

from __future__ import annotations

import datetime as dt

from barflow.sources.reports import latest_report, parse_reports

# Invented report bodies.
BASE = ("Model: GradientBoosting Regressor\nRMSE: 130.5\nMAE: 108.9\nTrees: 20\nMax Depth: 5\n"
        "Feature Importances: [0.2, 0.75, 0.04, 0.01]\nBatch: 2\n"
        "Timestamp: 2024-01-30T23:00:00.250000")
CASES = {
    "base": BASE,
    "crlf": BASE.replace("\n", "\r\n"),
    "no_colon_line": BASE + "\na free text line without the separator",
    "colon_in_value": BASE.replace("Model: GradientBoosting Regressor", "Model: a:b:c"),
    "repeated": BASE + "\nRMSE: 99.5",
    "no_model": BASE.replace("Model: GradientBoosting Regressor\n", ""),
    "missing_numbers": "Model: X",
    "bad_rmse": BASE.replace("RMSE: 130.5", "RMSE: n/a"),
    "nan_rmse": BASE.replace("RMSE: 130.5", "RMSE: nan"),
    "bad_trees": BASE.replace("Trees: 20", "Trees: 1.2.3"),
    "empty_importances": BASE.replace("[0.2, 0.75, 0.04, 0.01]", "[]"),
    "bad_importance": BASE.replace("[0.2, 0.75, 0.04, 0.01]", "[0.2, x, 0.04, 0.01]"),
    "empty_element": BASE.replace("[0.2, 0.75, 0.04, 0.01]", "[0.2,, 0.04, 0.01]"),
    "padded": BASE.replace("RMSE: 130.5", "   RMSE  :   130.5\t"),
    "empty_value": BASE.replace("MAE: 108.9", "MAE:"),
}


def parsed(spark):
    rows = [(k, dt.datetime(2024, 1, 1, i), v) for i, (k, v) in enumerate(CASES.items())]
    df = spark.createDataFrame(rows, "report_path string, modified_at timestamp, body string")
    return {r.report_path: r for r in parse_reports(df).collect()}, df


def test_report_cases(spark):
    out, _ = parsed(spark)
    b = out["base"]
    assert (b.model, b.rmse, b.mae, b.trees, b.batch) == ("GradientBoosting Regressor", 130.5, 108.9, 20, 2)
    assert b.feature_importances == [0.2, 0.75, 0.04, 0.01]
    assert out["crlf"].asDict() == {**b.asDict(), "report_path": "crlf"}
    assert out["no_colon_line"].rmse == 130.5
    assert out["colon_in_value"].model == "a:b:c"
    assert out["repeated"].rmse == 99.5
    assert out["no_model"].model == "GBTRegressor"
    m = out["missing_numbers"]
    assert (m.rmse, m.mae, m.trees, m.batch, m.feature_importances) == (0.0, 0.0, 0, 0, [0.0] * 4)
    assert out["bad_rmse"].rmse is None
    assert out["nan_rmse"].rmse != out["nan_rmse"].rmse
    assert out["bad_trees"].trees is None
    for k in ("empty_importances", "bad_importance", "empty_element"):
        assert out[k].feature_importances == [0.0] * 4
    assert out["padded"].rmse == 130.5
    assert out["empty_value"].mae is None


def test_latest_report_is_newest_file(spark):
    _, df = parsed(spark)
    r = latest_report(df).first()
    assert r.report_path == list(CASES)[-1]
