"""How far new values have moved away from those a model learnt from."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barflow.session import job_dir


def monthly_drift(learnt: DataFrame, values: DataFrame) -> DataFrame:
    """Per (month, feature), the Kolmogorov-Smirnov distance of its values to the learnt ones.

    ``learnt`` has the columns feature and value, ``values`` also month;
    neither holds nulls or NaN.  Also returns the shares of the month's values
    below and above everything learnt.  Without learnt values of a feature
    these figures are null.

    Equal values are counted first.  The counts are dealt out by ranges of
    (feature, value), so the few features spread over all tasks; what the
    ranges before add up to is carried over in one small row per range.
    """
    counted = (learnt.select(F.lit(None).cast("date").alias("month"), "feature", "value")
               .unionByName(values.select("month", "feature", "value"))
               .groupBy("month", "feature", "value").agg(F.count("*").alias("n")))
    path = job_dir(values.sparkSession, "monthly_drift")
    counted.repartitionByRange("feature", "value").withColumn("part", F.spark_partition_id()).write.parquet(path)
    ranges = values.sparkSession.read.parquet(path).withColumn("known", F.when(F.col("month").isNull(), F.col("n")).otherwise(0))

    def carried(rows: DataFrame, keys: list[str], count: str, name: str) -> DataFrame:
        group = Window.partitionBy(*keys)
        return (rows.groupBy(*keys, "part").agg(F.sum(count).alias("own"))
                .select(*keys, "part", F.sum("own").over(group).alias(f"{name}_total"),
                        (F.sum("own").over(group.orderBy("part")) - F.col("own")).alias(f"{name}_before")))

    here = Window.partitionBy("feature", "part")
    placed = (ranges.withColumn("known_to", F.sum("known").over(here.orderBy("value")))
              .withColumn("known_at", F.sum("known").over(Window.partitionBy("feature", "part", "value")))
              .where("month IS NOT NULL")
              .withColumn("own_to", F.sum("n").over(Window.partitionBy("feature", "part", "month").orderBy("value")))
              .join(carried(ranges, ["feature"], "known", "known"), ["feature", "part"])
              .join(carried(ranges.where("month IS NOT NULL"), ["feature", "month"], "n", "own"),
                    ["feature", "month", "part"]))
    known_to, own_to = F.col("known_before") + F.col("known_to"), F.col("own_before") + F.col("own_to")
    total = F.nullif(F.col("known_total"), F.lit(0))
    # Both shares are steps; between two values of the month only the learnt share moves, one way.
    gap_at = F.abs(own_to / F.col("own_total") - known_to / total)
    gap_below = F.abs((own_to - F.col("n")) / F.col("own_total") - (known_to - F.col("known_at")) / total)
    below = F.when(total.isNotNull(), F.when(known_to == 0, F.col("n")).otherwise(0))
    above = F.when(total.isNotNull(), F.when(known_to - F.col("known_at") == total, F.col("n")).otherwise(0))
    drift = placed.groupBy("month", "feature").agg(
        F.sum("n").alias("n_values"), F.max(F.greatest(gap_at, gap_below)).alias("distance"),
        (F.sum(below) / F.sum("n")).alias("share_below"), (F.sum(above) / F.sum("n")).alias("share_above"))
    # The distance is never below either share; rounding must not make it so.
    return drift.withColumn("distance", F.greatest("distance", "share_below", "share_above"))
