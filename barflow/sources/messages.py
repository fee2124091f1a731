"""Message transports: a Kafka cluster, or a folder of record files.

Both yield and take broker-shaped records (``topic``, ``value`` and for a
source the id columns), so the decoding and training code is the same for
either.  The folder transport stores records as Parquet or JSON files,
one file set per write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.schemas import MESSAGE_SCHEMA


def kafka_source_options(bootstrap: str, topics: list[str] | str,
                         starting: str = "earliest", max_per_trigger: int | None = None,
                         min_partitions: int | None = None) -> dict:
    """Options of a Kafka source subscribed to topics from ``starting`` offsets."""
    opts = {"kafka.bootstrap.servers": bootstrap,
            "subscribe": topics if isinstance(topics, str) else ",".join(topics),
            "startingOffsets": starting}
    if max_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_per_trigger)
    if min_partitions:
        opts["minPartitions"] = str(min_partitions)
    return opts


def read_message_stream(spark: SparkSession, source: dict) -> DataFrame:
    """A stream of broker records.

    ``source`` is ``{"format": "kafka", "options": {...}}`` or
    ``{"format": "parquet", "path": folder, "max_files": n}``; a folder
    stream yields the same columns as Kafka.
    """
    fmt = source.get("format", "parquet")
    if fmt == "kafka":
        return spark.readStream.format("kafka").options(**source["options"]).load()
    reader = spark.readStream.schema(source.get("schema", MESSAGE_SCHEMA))
    if source.get("max_files"):
        reader = reader.option("maxFilesPerTrigger", str(source["max_files"]))
    return reader.format(fmt).load(source["path"])


def publish_messages(messages: DataFrame, sink: dict) -> None:
    """Write records with ``topic`` and ``value`` (and optional ``key``) to a sink.

    Kafka gets unkeyed records unless a ``key`` column is present; the
    writer flushes once when each task ends.  A folder sink stores one
    Parquet or JSON file set per write.
    """
    fmt = sink.get("format", "parquet")
    cols = [c for c in ("key", "topic", "value") if c in messages.columns]
    out = messages.select(*cols)
    if fmt == "kafka":
        out.write.format("kafka").options(**sink["options"]).save()
        return
    if fmt == "json":
        out = out.select(*[F.col(c).cast("string").alias(c) if c != "topic" else F.col(c)
                           for c in cols])
    out.write.mode(sink.get("mode", "append")).format(fmt).save(sink["path"])
