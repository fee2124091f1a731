"""Jobs that compare and repair bars, against SQL and their own laws."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from barflow.operators.bars import resample_ticks
from barflow.operators.stats import grouped_median
from barflow.operators.ticks import judge_ticks
from barflow.plans import audit
from barflow.session import job_dir, read_table
from barflow.sources.versioned_bars import KEY, VALUES, newest_bars
from tests.conftest import columns_of_duck, data_dir, duck, rows_of_duck, rows_of_spark


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, sql", [
    (audit.correct_bars_for_late_ticks, audit.LATE_CORRECTIONS_SQL),
    (audit.quarantine_bad_ticks, audit.BAD_TICKS_SQL),
    (audit.vendor_tick_bar_agreement, audit.SOURCE_AGREEMENT_SQL),
    (audit.publish_missing_bars, audit.MISSING_BARS_SQL)])
def test_jobs_match_sql(spark, folder, job, sql):
    con, found = duck(data_dir(folder)), job(spark, data_dir(folder))
    assert found.columns == columns_of_duck(con, sql)
    rows = rows_of_spark(found)
    assert rows == rows_of_duck(con, sql) and rows


def test_corrected_table_equals_the_bars_of_all_ticks(spark, tmp_path):
    table, root, files = str(tmp_path / "bars"), data_dir("sf0.01"), []
    for _ in range(2):  # the second run appends nothing
        audit.correct_bars_for_late_ticks(spark, root, table=table)
        stored = newest_bars(spark, table)
        whole = resample_ticks(read_table(spark, root, "ticks"))
        assert rows_of_spark(stored.select(*KEY, *VALUES)) == rows_of_spark(whole.select(*KEY, *VALUES))
        files.append(sorted(p.name for p in (tmp_path / "bars").glob("*.parquet")))
    assert files[0] == files[1]
    assert spark.read.parquet(table).agg({"version": "max"}).first()[0] == 2


def test_every_tick_is_clean_or_quarantined_once(spark, tmp_path):
    root = data_dir("odd")
    audit.quarantine_bad_ticks(spark, root, out=str(tmp_path / "ticks"))
    ids = [r.tick_id for part in ("clean", "quarantine")
           for r in spark.read.parquet(str(tmp_path / "ticks" / part)).select("tick_id").collect()]
    all_ids = {r.tick_id for r in read_table(spark, root, "ticks").select("tick_id").collect()}
    assert len(ids) == len(all_ids) and set(ids) == all_ids


def test_judged_ticks_are_read_once_and_keep_odd_rows(spark):
    nan, inf, day = float("nan"), float("inf"), dt.datetime(2025, 3, 4, 5)
    # Made-up trades: whole copies, one id with two prices, and missing or impossible values.
    rows = [(1, "A", day, 10.0, 1.0), (1, "A", day, 10.0, 1.0), (2, "A", day, 11.0, None), (2, "A", day, 12.0, 1.0),
            (3, "A", day, 50.0, -1.0), (4, "A", day, None, inf), (5, "A", day, nan, nan), (6, "A", day, -inf, 1.0),
            (7, None, day, 99.0, 1.0), (8, "A", None, 99.0, 0.0), (9, "B", day, 0.0, 1.0), (None, "A", day, 11.0, 1.0)]
    path = job_dir(spark, "odd_ticks")
    spark.createDataFrame(rows, "tick_id long, symbol string, ts timestamp, price double, size double") \
        .write.parquet(path)
    judged = judge_ticks(spark, spark.read.parquet(path))
    assert not any(path in f for f in judged.inputFiles())  # else every use would compare all ticks again
    found = sorted((r.tick_id or 0, repr(r.price), r.market_price, r.reasons) for r in judged.collect())
    assert found == [
        (0, "11.0", 11.0, []), (1, "10.0", 11.0, []), (2, "11.0", 11.0, []), (2, "12.0", 11.0, []),
        (3, "50.0", 11.0, ["outlier", "size"]), (4, "None", 11.0, ["price", "size"]),
        (5, "nan", 11.0, ["price", "size"]), (6, "-inf", 11.0, ["price"]), (7, "99.0", None, []),
        (8, "99.0", None, ["size"]), (9, "0.0", None, ["price"])]


def test_published_bars_are_not_published_again(spark, tmp_path):
    path = str(tmp_path / "messages")
    assert audit.publish_missing_bars(spark, data_dir("sf0.001"), path).count() > 0
    assert audit.publish_missing_bars(spark, data_dir("sf0.001"), path).count() == 0


def test_grouped_medians_of_ties_and_even_groups(spark):
    rng = np.random.default_rng(4)
    groups = {"a": [1.0] * 500 + [2.0] * 500, "b": [3.0], "c": [5.0, 9.0], "d": rng.integers(0, 50, 999).tolist(),
              "e": rng.normal(size=1_000).tolist()}
    rows = spark.createDataFrame([(k, float(v)) for k, vs in groups.items() for v in vs], "k string, v double")
    found = {r.k: r["median"] for r in grouped_median(spark, rows.repartition(7), ["k"], "v").collect()}
    assert found == pytest.approx({k: float(np.median(v)) for k, v in groups.items()})
