"""A stored bar table that takes corrections without rewriting anything.

Every bar is stored with a version number.  A correction is appended as the
bar's next version, and readers take the newest one.  Appending a bar that
equals the newest version does nothing, so a job may run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.operators.history import path_exists

KEY = ["symbol", "bar_start"]
VALUES = ["open", "high", "low", "close", "volume", "n_ticks"]
TYPES = {"n_ticks": "bigint", "source": "string"}  # of all other values: double


def newest_bars(spark: SparkSession, path: str, values: list[str] = VALUES) -> DataFrame:
    """The newest version of every bar; none before the first one is written."""
    schema = ", ".join(["symbol string", "bar_start timestamp", *[f"{c} {TYPES.get(c, 'double')}" for c in values],
                        "version int"])
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    stored = spark.read.schema(schema).parquet(path)
    return (stored.groupBy(*KEY).agg(F.max_by(F.struct(*values, "version"), "version").alias("bar"))
            .select(*KEY, "bar.*"))


def append_bars(spark: SparkSession, path: str, bars: DataFrame, values: list[str] = VALUES) -> int:
    """Append the bars that are new or differ from their newest version; returns how many."""
    now = newest_bars(spark, path, values).select(*KEY, F.struct(*values).alias("stored"), "version")
    changed = (bars.select(*KEY, F.struct(*values).alias("bar")).join(now, KEY, "left")
               .where(F.col("version").isNull() | ~F.col("bar").eqNullSafe(F.col("stored")))
               .select(*KEY, "bar.*", (F.coalesce("version", F.lit(0)) + 1).alias("version"))).persist()
    try:
        n = changed.count()
        if n:
            changed.write.mode("append").parquet(path)
        return n
    finally:
        changed.unpersist()
