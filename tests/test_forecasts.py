"""The feature table and the forecast of the next close."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from barflow.operators.forecasting import BLOCK_HOURS, split_in_time, with_bar_features
from barflow.operators.regression import GBTParams
from barflow.plans import forecasts
from tests.conftest import data_dir, duck, rows_of_duck, rows_of_spark

START = dt.datetime(2025, 3, 1)


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-9)
    return a == b


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_features_match_sql(spark, folder):
    got = rows_of_spark(forecasts.build_bar_features(spark, data_dir(folder)))
    want = rows_of_duck(duck(data_dir(folder)), forecasts.BAR_FEATURES_SQL)
    assert len(got) == len(want) > 0
    by_bar = {r[:2]: r for r in want}
    assert all(all(map(_same, r, by_bar[r[:2]])) for r in got)


def _bars(spark, hours):
    rows = [("A", START + dt.timedelta(hours=h), 10.0 + h % 7, 20.0 + h % 5, 5.0, 11.0 + h % 3, 100 + h) for h in hours]
    return spark.createDataFrame(rows, "symbol string, Datetime timestamp, Open double, High double, Low double, "
                                       "Close double, Volume bigint")


def test_later_bars_change_only_the_label(spark):
    hours = [h for h in range(2 * BLOCK_HOURS) if h % 11]
    cut = BLOCK_HOURS + 50
    whole = {r.Datetime: r for r in with_bar_features(_bars(spark, hours)).drop("next_close").collect()}
    early = with_bar_features(_bars(spark, [h for h in hours if h <= cut])).drop("next_close").collect()
    assert len(whole) == len(hours) and all(whole[r.Datetime] == r for r in early)


def test_the_latest_fifth_is_held_out(spark):
    flags = [r.is_train for r in split_in_time(_bars(spark, range(14))).orderBy("Datetime").collect()]
    assert flags == [True] * 11 + [False] * 3


def test_forecast_beats_no_change(spark, tmp_path):
    root, out = data_dir("sf0.01"), str(tmp_path / "out")
    rows = forecasts.forecast_next_close(spark, root, out=out).collect()
    assert len({r.symbol for r in rows}) == len(rows) > 0
    for r in rows:
        assert r.n_train == 4 * (r.n_train + r.n_test) // 5
        assert (r.rmse is None) == (r.n_train < 2)
        if r.n_train >= 100:
            assert r.mae <= r.rmse <= r.naive_rmse
    written = spark.read.parquet(f"{out}/forecasts")
    assert written.count() == sum(r.n_test for r in rows)


def test_forecast_of_odd_bars(spark):
    rows = forecasts.forecast_next_close(spark, data_dir("odd"), GBTParams(trees=2)).collect()
    assert all(r.n_test > 0 and r.naive_rmse is not None for r in rows)
