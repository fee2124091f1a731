"""Start the trainer, the scorer, or both as long-running streams.

    python -m barflow.streaming both --store hdfs:///shared/models --run-id live \\
        --kafka broker:9092 --topics prices.znth_usd --requests hdfs:///in/requests --every "30 seconds"

The trainer saves a model version and appends a history record per trained
micro-batch; the scorer uses the newest recorded version.  Started together,
the requests wait until there is a first version.  After a stop the same
command goes on where the streams were: checkpoints, models, history and
scored rows all lie under ``--store``.  Without ``--every`` the streams
end when they have read what is there.
"""

from __future__ import annotations

import argparse
import sys
import time

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from barflow.operators.history import path_exists
from barflow.schemas import REQUEST_SCHEMA
from barflow.session import use_utc
from barflow.sources.messages import kafka_source_options, read_message_stream
from barflow.streaming.retrain import retrain_stream, store_paths
from barflow.streaming.scoring import score_stream


def parse_args(argv: list[str]) -> argparse.Namespace:
    p = argparse.ArgumentParser(prog="barflow.streaming", description="Train and score on streams.")
    p.add_argument("job", choices=["train", "score", "both"])
    p.add_argument("--store", required=True, help="shared folder of models, history, checkpoints and scored rows")
    p.add_argument("--run-id", required=True, help="name of the training run; a restart uses the same one")
    p.add_argument("--kafka", help="bootstrap servers to read bar messages from")
    p.add_argument("--topics", help="topics to read, separated by commas")
    p.add_argument("--messages", help="folder of bar message records, instead of Kafka")
    p.add_argument("--requests", help="folder of scoring requests")
    p.add_argument("--every", help='time between micro-batches, such as "30 seconds"')
    p.add_argument("--max-files", type=int, help="files of a folder in one micro-batch")
    args = p.parse_args(argv)
    if args.job != "score" and not (args.messages or args.kafka and args.topics):
        p.error("training needs --messages, or --kafka with --topics")
    if args.job != "train" and not args.requests:
        p.error("scoring needs --requests")
    return args


def _trigger(args: argparse.Namespace) -> dict:
    return {"processingTime": args.every} if args.every else {"availableNow": True}


def start_trainer(spark: SparkSession, args: argparse.Namespace) -> StreamingQuery:
    source = ({"format": "kafka", "options": kafka_source_options(args.kafka, args.topics)} if args.kafka
              else {"format": "parquet", "path": args.messages, "max_files": args.max_files})
    return retrain_stream(read_message_stream(spark, source), args.store, args.run_id, trigger=_trigger(args))


def start_scorer(spark: SparkSession, args: argparse.Namespace) -> StreamingQuery:
    reader = spark.readStream.schema(REQUEST_SCHEMA)
    if args.max_files:
        reader = reader.option("maxFilesPerTrigger", args.max_files)
    return score_stream(reader.parquet(args.requests), store_paths(args.store, args.run_id)["history"], args.store,
                        f"{args.store}/scored", f"{args.store}/checkpoints/scoring", f"{args.store}/quarantine",
                        _trigger(args))


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Start the streams and wait; when one fails, the other is stopped and the error raised."""
    use_utc(spark)
    streams = [start_trainer(spark, args)] if args.job != "score" else []
    if args.job != "train":
        history = store_paths(args.store, args.run_id)["history"]
        while streams and streams[0].isActive and not path_exists(spark, f"{history}/_SUCCESS"):
            time.sleep(1)
        if streams and not streams[0].isActive:
            streams[0].awaitTermination()  # raises what ended it
        streams.append(start_scorer(spark, args))
    try:
        while any(s.isActive for s in streams) and not any(s.exception() for s in streams):
            time.sleep(0.5)
        for stream in streams:
            if stream.exception():
                raise stream.exception()
    finally:
        for stream in streams:
            stream.stop()


def main(argv: list[str] | None = None) -> int:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    run(SparkSession.builder.appName(f"barflow-{args.job}").getOrCreate(), args)
    return 0


if __name__ == "__main__":
    sys.exit(main())
