"""Physical plan properties the jobs rely on at scale."""

from __future__ import annotations

from barflow.plans import downloads, messages
from tests.conftest import data_dir


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))


def test_topic_filter_and_columns_reach_the_scan(spark):
    text = formatted(messages.topic_kept(spark, data_dir("sf0.01")))
    assert "EqualTo(topic,prices.znth_usd)" in text
    assert "ReadSchema: struct<value:binary,topic:string,partition:int,offset:bigint>" in text


def test_symbol_and_time_filters_reach_the_scan(spark):
    text = formatted(downloads.scan_bars(spark, data_dir("sf0.01")))
    assert "EqualTo(symbol,ZNTH-USD)" in text and "LessThanOrEqual(Datetime" in text
