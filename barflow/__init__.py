"""barflow: market price bars on Spark.

Builds OHLCV bars from ticks and vendor downloads, moves them as JSON
messages, cleans them, fits and evaluates a gradient-boosted regressor per
batch or micro-batch, keeps versioned models with a queryable training
history, and scores request tables or streams.

Importing the package starts nothing; every job takes a SparkSession.
"""

__all__ = ["schemas", "session"]
