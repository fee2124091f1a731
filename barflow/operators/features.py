"""Training-set preparation: feature vectors, splits, replay batches, readiness."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.functions.split import is_train
from barflow.operators.messages import BAR_TIME_FORMAT
from barflow.schemas import FEATURES, LABEL

# Replay batches count whole days from this instant, ten days per batch.
REPLAY_ORIGIN = "2025-01-01 00:00:00"
REPLAY_DAYS = 10

EMPTY, TOO_SMALL, READY = "empty", "too_small", "ready"


def feature_assembler(cols: list[str] | None = None, output: str = "features") -> VectorAssembler:
    """Packs the feature columns, in order, into one vector.

    Infinite values pass unchanged; null and NaN are kept as NaN rather than
    failing a whole batch, so clean the rows first.
    """
    return VectorAssembler(inputCols=list(cols or FEATURES), outputCol=output,
                           handleInvalid="keep")


def assemble_features(df: DataFrame, cols: list[str] | None = None, label: str = LABEL,
                      keep: list[str] | None = None, as_array: bool = False) -> DataFrame:
    """Rows of ``keep`` columns, a feature vector and the label column."""
    out = feature_assembler(cols).transform(df)
    feats = vector_to_array("features") if as_array else F.col("features")
    return out.select(*(keep or []), feats.alias("features"), F.col(label).alias("label"))


def with_keyed_split(df: DataFrame, key: str = "date", seed: int = 42, share: int = 80,
                     name: str = "is_train") -> DataFrame:
    """Add the seeded hash split of ``key``: stable under retries, copies and layout."""
    return df.withColumn(name, is_train(F.col(key), seed, share))


def split_random(df: DataFrame, weights: tuple[float, float] = (0.8, 0.2),
                 seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """Seeded random split; rows per side depend on the input's partitioning."""
    train, test = df.randomSplit(list(weights), seed=seed)
    return train, test


def with_random_split(df: DataFrame, weights: tuple[float, float] = (0.8, 0.2),
                      seed: int = 42) -> DataFrame:
    """Every row once, flagged by a seeded random split."""
    train, test = split_random(df, weights, seed)
    return (train.withColumn("is_train", F.lit(True))
            .unionByName(test.withColumn("is_train", F.lit(False))))


def replay_batch(date_col: str = "date", origin: str = REPLAY_ORIGIN,
                 days: int = REPLAY_DAYS):
    """Batch id of a bar date: whole days since ``origin``, divided by ``days``, floored.

    Dates that do not parse as ``yyyy-MM-dd HH:mm:ss`` give null.
    """
    t = F.try_to_timestamp(F.col(date_col), F.lit(BAR_TIME_FORMAT))
    step = days * 86_400_000_000
    return F.floor((F.unix_micros(t) - F.unix_micros(F.lit(origin).cast("timestamp"))) / step)


def batch_split_counts(kept: DataFrame, seed: int = 42, share: int = 80) -> DataFrame:
    """Rows, training rows and test rows per replay batch; copies count each time."""
    rows = (kept.select(replay_batch().alias("batch"),
                        is_train(F.col("date"), seed, share).alias("t"))
            .where(F.col("batch").isNotNull()))
    return (rows.groupBy("batch")
            .agg(F.count("*").alias("n_rows"), F.count_if("t").alias("n_train"),
                 F.count_if(~F.col("t")).alias("n_test"))
            .select(F.col("batch").cast("bigint"), "n_rows", "n_train", "n_test"))


def readiness_of(n_rows: int, n_train: int, n_test: int) -> str:
    """The readiness rule on counts already at hand."""
    if n_rows == 0:
        return EMPTY
    if n_train < 2 or n_test < 1:
        return TOO_SMALL
    return READY


def readiness_status(n_rows, n_train, n_test):
    """``empty``, ``too_small`` (fewer than 2 training or no test rows) or ``ready``."""
    return (F.when(n_rows == 0, EMPTY)
            .when((n_train < 2) | (n_test < 1), TOO_SMALL)
            .otherwise(READY))


def batch_readiness(counts: DataFrame) -> DataFrame:
    """Every batch id from the smallest to the largest present, empty ones included."""
    span = counts.agg(F.min("batch").alias("lo"), F.max("batch").alias("hi"))
    ids = span.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi")).alias("batch"))
    full = ids.join(counts, "batch", "left").select(
        "batch", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                   for c in ("n_rows", "n_train", "n_test")])
    return full.withColumn("status", readiness_status(F.col("n_rows"), F.col("n_train"),
                                                       F.col("n_test")))
