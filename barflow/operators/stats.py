"""Exact ranks of large columns.

The value at a rank is found by narrowing: each pass counts the values in
``BINS`` equal steps between the smallest and the largest one left and goes
on with the step that holds the rank.  The driver receives at most ``BINS``
rows per pass, however many rows the column has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barflow.session import job_dir

BINS = 1_024
LARGEST = 1.7976931348623157e308


def _half(v):
    """Half the value, infinities as the largest numbers, so that differences stay finite."""
    return F.greatest(F.least(v.cast("double"), F.lit(LARGEST)), F.lit(-LARGEST)) / 2


def value_at_rank(values: DataFrame, col: str, rank: int):
    """The non-null value of ``col`` with ``rank`` smaller-or-equal ones before it (0: smallest).

    None when there are not that many values.  NaN is not expected.
    """
    left = values.select(F.col(col).alias("v")).where(F.col("v").isNotNull())
    first = left.agg(F.count("v").alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    if not 0 <= rank < first["n"]:
        return None
    lo, hi = first["lo"], first["hi"]
    while lo != hi:
        span = _half(F.lit(hi)) - _half(F.lit(lo))
        step = F.least(F.floor((_half(F.col("v")) - _half(F.lit(lo))) / span * BINS), F.lit(BINS - 1))
        counts = (left.where(F.col("v").between(lo, hi)).groupBy(step.alias("step"))
                  .agg(F.count("v").alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi"))
                  .orderBy("step").collect())
        for row in counts:
            if rank < row["n"]:
                lo, hi = row["lo"], row["hi"]
                break
            rank -= row["n"]
    return lo


def exact_median(df: DataFrame, col: str) -> float | None:
    """Exact median of the non-null, non-NaN values of ``col``; the mean of the middle two."""
    values = df.select(F.col(col).alias("v")).where(F.col("v").isNotNull() & ~F.isnan("v"))
    n = values.count()
    if n == 0:
        return None
    middle = value_at_rank(values, "v", n // 2)
    return middle if n % 2 else (value_at_rank(values, "v", n // 2 - 1) + middle) / 2.0


def grouped_median(spark: SparkSession, df: DataFrame, keys: list[str], col: str, name: str = "median") -> DataFrame:
    """Exact median of ``col`` for many groups at once, groups of any size.

    Equal values are counted before anything is ordered.  The counts are
    dealt out by ranges of (keys, value), so a large group lies in many
    tasks, and each range finds the middle values that fall into it.  ``col``
    and the keys hold no nulls or NaN.
    """
    counted = df.groupBy(*keys, F.col(col).alias("_value")).agg(F.count("*").alias("_n"))
    path = job_dir(spark, "grouped_median")
    counted.repartitionByRange(*keys, "_value").withColumn("_part", F.spark_partition_id()).write.parquet(path)
    ranges = spark.read.parquet(path)
    group = Window.partitionBy(*keys)
    before = (ranges.groupBy(*keys, "_part").agg(F.sum("_n").alias("_own"))
              .select(*keys, "_part", F.sum("_own").over(group).alias("_total"),
                      (F.sum("_own").over(group.orderBy("_part")) - F.col("_own")).alias("_before")))
    end = F.col("_before") + F.sum("_n").over(Window.partitionBy(*keys, "_part").orderBy("_value"))
    placed = ranges.join(before, [*keys, "_part"]).withColumn("_end", end)
    start = F.col("_end") - F.col("_n")
    low, high = F.expr("(_total - 1) div 2"), F.expr("_total div 2")
    middle = placed.where((start <= high) & (F.col("_end") > low))
    return middle.groupBy(*keys).agg(((F.min("_value") + F.max("_value")) / 2).alias(name))
