"""The command-line runner."""

from __future__ import annotations

import pytest

from barflow.__main__ import JOBS, parse_args, run
from barflow.streaming import __main__ as streams
from tests.conftest import data_dir


def test_arguments():
    a = parse_args(["history_count", "/in", "/out"])
    assert (a.job, a.data, a.out) == ("history_count", "/in", "/out")
    assert parse_args(["--list"]).list
    with pytest.raises(SystemExit):
        parse_args(["history_count"])
    with pytest.raises(SystemExit):
        parse_args(["no_such_job", "/in", "/out"])


def test_run_writes_the_result(spark, tmp_path):
    out = str(tmp_path / "count")
    run(spark, "history_count", data_dir("sf0.01"), out)
    assert spark.read.parquet(out).first().n_batches == JOBS["history_count"](
        spark, data_dir("sf0.01")).first().n_batches


def test_stream_arguments():
    for wrong in (["train", "--store", "s", "--run-id", "r"], ["both", "--store", "s", "--run-id", "r", "--messages", "m"]):
        with pytest.raises(SystemExit):
            streams.parse_args(wrong)
