"""Recovered and consolidated bars, and request drift, against SQL and their own laws."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from barflow.functions.messages import repaired_bar
from barflow.operators.drift import monthly_drift
from barflow.plans import repairs, requests
from barflow.schemas import PRICE_FIELDS
from barflow.sources.versioned_bars import newest_bars
from tests.conftest import columns_of_duck, data_dir, duck, rows_of_duck, rows_of_spark

WHOLE = '"open": 1, "high": 2.5, "low": 0.5, "close": 2, "volume": 7'


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [
    (repairs.recover_dropped_bars, repairs.RECOVERED_BARS_SQL),
    (repairs.consolidate_bar_history, repairs.CONSOLIDATED_BARS_SQL),
    (requests.request_drift_by_month, requests.REQUEST_DRIFT_SQL)])
def test_jobs_match_sql(spark, folder, job, sql):
    con, found = duck(data_dir(folder)), job(spark, data_dir(folder))
    assert found.columns == columns_of_duck(con, sql)
    rows = rows_of_spark(found)
    assert rows == rows_of_duck(con, sql) and rows


# Payloads made up for this test.
@pytest.mark.parametrize("payload, repaired", [
    ('{"Date": "2025-01-01 00:00:00", ' + WHOLE + "}", True),
    ('[{"date": "2025-01-01 00:00:00", ' + WHOLE + "}]", True),
    ('{"date": "2025-01-01 00:00:00", ' + WHOLE.replace("2.5", '" 2.5 "') + ', "note": [1]}', True),
    ('{"date": "2025-01-01 00:00:00", "DATE": "2025-01-01 00:00:00", ' + WHOLE + "}", False),
    ('{"date": "2025-01-01 00:00:00", "open": 1, ' + WHOLE + "}", False),
    ('{"date": "2025-02-30 00:00:00", ' + WHOLE + "}", False),
    ('{"date": "2025-01-01", ' + WHOLE + "}", False),
    ('{"date": "2025-01-01 00:00:00", ' + WHOLE.replace("2.5", "1e400") + "}", False),
    ('{"date": "2025-01-01 00:00:00", ' + WHOLE.replace("2.5", "NaN") + "}", False),
    ('{"date": "2025-01-01 00:00:00", ' + WHOLE.replace("2.5", "[2.5]") + "}", False),
    ('[{"date": "2025-01-01 00:00:00", ' + WHOLE + "}, {}]", False),
    ('[[{"date": "2025-01-01 00:00:00", ' + WHOLE + "}]]", False),
    ('{"date": "2025-01-01 00:00:00", ' + WHOLE + "}]", False),
    ('[{"date": "2025-01-01 00:00:00", ' + WHOLE + "}],[1", False),
    ("[null]", False), ("[]", False), ("{}", False), ("", False), (None, False)])
def test_only_misspelt_payloads_are_repaired(spark, payload, repaired):
    rows = spark.createDataFrame([(payload,)], "text string")
    bar = rows.select(repaired_bar(F.col("text")).alias("bar")).first().bar
    assert (tuple(bar) if bar else None) == (("2025-01-01 00:00:00", 1.0, 2.5, 0.5, 2.0, 7.0) if repaired else None)


def test_recovered_bars_are_published_once(spark, tmp_path):
    path = str(tmp_path / "messages")
    assert repairs.recover_dropped_bars(spark, data_dir("sf0.01"), path).count() > 0
    assert repairs.recover_dropped_bars(spark, data_dir("sf0.01"), path).count() == 0


def test_consolidated_table_does_not_change_in_a_rerun(spark, tmp_path):
    table, files = str(tmp_path / "bars"), []
    for _ in range(2):
        bars = repairs.consolidate_bar_history(spark, data_dir("sf0.001"), table)
        files.append(sorted(p.name for p in (tmp_path / "bars").glob("*.parquet")))
    stored = newest_bars(spark, table, [*PRICE_FIELDS, "source"]).drop("version")
    assert files[0] == files[1] and rows_of_spark(stored) == rows_of_spark(bars)


def test_drift_of_ties_outliers_and_unknown_features(spark):
    rng, month = np.random.default_rng(5), dt.date(2025, 3, 1)
    learnt, asked = rng.integers(0, 40, 3_000) / 4, np.append(rng.integers(-4, 60, 500) / 4, [1e300, -1e300])
    values = [(month, "open", float(v)) for v in asked] + [(month, "low", 1.0)]
    found = {r.feature: r for r in monthly_drift(
        spark.createDataFrame([("open", float(v)) for v in learnt], "feature string, value double"),
        spark.createDataFrame(values, "month date, feature string, value double")).collect()}
    distance = max(abs((asked <= x).mean() - (learnt <= x).mean()) for x in np.concatenate([learnt, asked]))
    assert found["open"].distance == pytest.approx(distance) and found["open"].n_values == 502
    assert found["open"].share_below == pytest.approx((asked < learnt.min()).mean())
    assert found["open"].share_above == pytest.approx((asked > learnt.max()).mean())
    assert found["low"][2:] == (1, None, None, None)
