"""Order-dependent steps without a single-task window.

A window ordered over a whole table, or over one huge group, runs in one
task.  These helpers cut the order into coarse time buckets, work inside
each bucket with a bucket-partitioned window, and carry what crosses a
bucket edge through a small per-bucket summary.  The result equals the
global-order computation, while no task holds more than one bucket of one
group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR_SECONDS = 3600


def time_bucket(ts: Column, seconds: int = HOUR_SECONDS) -> Column:
    """Coarse bucket of a timestamp; non-decreasing in time."""
    return F.floor(F.unix_micros(ts) / (seconds * 1_000_000))


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return left.join(right, cond, "left").select(
        left["*"], *[right[c] for c in right.columns if c not in keys])


def with_previous(df: DataFrame, group: list[str], order: list[Column | str],
                  cols: list[str], ts: str, bucket_seconds: int = HOUR_SECONDS,
                  prefix: str = "prev_") -> DataFrame:
    """Add ``prev_<c>``: the value of ``c`` on the row before, in ``order`` within ``group``.

    ``order`` must start with the timestamp ``ts``.  Null group keys form
    one group.  The first row of a group gets nulls.
    """
    b = "_bucket"
    data = df.withColumn(b, time_bucket(F.col(ts), bucket_seconds))
    w_in = Window.partitionBy(*group, b).orderBy(*order)
    local = data.withColumn("_rn", F.row_number().over(w_in))
    for c in cols:
        local = local.withColumn(f"_lag_{c}", F.lag(c).over(w_in))
    order_struct = F.struct(*[F.col(o) if isinstance(o, str) else o for o in order])
    last = (data.groupBy(*group, b)
            .agg(F.max_by(F.struct(*cols), order_struct).alias("_last")))
    w_b = Window.partitionBy(*group).orderBy(b)
    last = last.withColumn("_carry", F.lag("_last").over(w_b)).drop("_last")
    joined = _null_safe_join(local, last, list(group) + [b])
    for c in cols:
        joined = joined.withColumn(
            f"{prefix}{c}", F.when(F.col("_rn") > 1, F.col(f"_lag_{c}"))
            .otherwise(F.col(f"_carry.{c}")))
    return joined.drop(b, "_rn", "_carry", *[f"_lag_{c}" for c in cols])


def with_running_count(df: DataFrame, group: list[str], order: list[Column | str],
                       flag: str, ts: str, name: str,
                       bucket_seconds: int = HOUR_SECONDS) -> DataFrame:
    """Add ``name``: how many rows up to and including this one have ``flag`` true."""
    b = "_bucket"
    data = df.withColumn(b, time_bucket(F.col(ts), bucket_seconds))
    ones = F.when(F.col(flag), 1).otherwise(0)
    w_in = (Window.partitionBy(*group, b).orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = data.withColumn("_local", F.sum(ones).over(w_in))
    per_bucket = data.groupBy(*group, b).agg(F.count_if(F.col(flag)).alias("_n"))
    w_b = (Window.partitionBy(*group).orderBy(b)
           .rowsBetween(Window.unboundedPreceding, -1))
    per_bucket = per_bucket.withColumn("_before", F.coalesce(F.sum("_n").over(w_b), F.lit(0)))
    joined = _null_safe_join(local, per_bucket.drop("_n"), list(group) + [b])
    return joined.withColumn(name, (F.col("_before") + F.col("_local")).cast("bigint")) \
                 .drop(b, "_local", "_before")


def with_sequence(df: DataFrame, order: list[Column | str], ts: str, name: str = "seq",
                  bucket_seconds: int = HOUR_SECONDS) -> DataFrame:
    """Add a 1-based position in the global ``order`` (which starts with ``ts``)."""
    return with_running_count(df.withColumn("_one", F.lit(True)), [], order, "_one", ts,
                              name, bucket_seconds).drop("_one")
