"""The retraining stream: fit, evaluate, save and record a model per micro-batch.

Each micro-batch of kept bar records is split by the keyed hash of the bar
date; a batch that is empty or too small writes nothing.  Otherwise the
model is saved as version (run_id, batch id) and only then its history
record is appended, which is the commit: readers find models only through
the history.  A retried batch whose record exists is skipped, and a retry
after a crash between the two writes finds its saved version, evaluates it
and records it, so no version is written twice.

One fit is many short Spark jobs that leave a cluster mostly idle, so the
stream only stores a micro-batch's rows before it takes the next one, and
several batches are fitted at a time.  Storing never waits for a fit: stored
batches queue up, so that there is always a next one to fit.  Their records
are still appended in batch order.  A restart first trains on what was stored
but not recorded.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import CancelledError, Future, ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barflow.functions.split import is_train
from barflow.operators.history import append_record, path_exists, scan_history
from barflow.operators.models import load_model, save_model, version_path
from barflow.operators.messages import kept_messages
from barflow.operators.regression import GBTParams, tree_shape
from barflow.operators.features import READY, readiness_of
from barflow.operators.training import FIT_THREADS, evaluate_saved, fit_and_evaluate, split_counts
from barflow.schemas import HISTORY_SCHEMA
from barflow.streaming.scoring import write_once


def store_paths(root: str, run_id: str) -> dict:
    """Checkpoint, model, history and arrived rows' locations of a run under a store root."""
    return {"checkpoint": f"{root}/checkpoints/{run_id}", "history": f"{root}/history",
            "models": root, "arrived": f"{root}/arrived/{run_id}"}


def already_recorded(spark: SparkSession, history_path: str, run_id: str, batch: int) -> bool:
    if not path_exists(spark, history_path):
        return False
    h = scan_history(spark, history_path)
    return h.where((F.col("run_id") == run_id) & (F.col("batch") == batch)).limit(1).count() > 0


def record_batch(spark: SparkSession, record: dict, history_path: str) -> dict:
    """Append the record of a saved batch, as of now.  Returns the record written."""
    record = record | {"timestamp": dt.datetime.now(dt.timezone.utc)}
    # The batch was checked for an existing record when it started and one
    # stream owns a run, so the record is appended without a second check.
    append_record(spark.createDataFrame([tuple(record.values())], HISTORY_SCHEMA), history_path)
    return record


def train_batch(spark: SparkSession, batch_df: DataFrame, batch_id: int, root: str,
                run_id: str, params: GBTParams = GBTParams(), seed: int = 42,
                share: int = 80, commit: bool = True) -> dict | None:
    """One micro-batch: guard, fit, evaluate, save, record.  Returns the record written.

    Without ``commit`` the record is returned for ``record_batch`` to write.
    """
    paths = store_paths(root, run_id)
    rows = batch_df.withColumn("is_train", is_train(F.col("date"), seed, share)) \
                   .persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # Count first: a batch too small to train writes nothing, so only a
        # ready batch needs the history and store checks.
        counts = split_counts(rows)
        if readiness_of(sum(counts), *counts) != READY:
            return None
        if already_recorded(spark, paths["history"], run_id, batch_id):
            return None
        path = version_path(paths["models"], run_id, batch_id)
        saved = load_model(spark, path) if path_exists(spark, path) else None
        if saved is not None:
            # A retry after the model was saved but before its record was
            # written: evaluate and record the saved version as it is.
            res = evaluate_saved(spark, rows, saved.model, counts=counts)
        else:
            res = fit_and_evaluate(spark, rows, params, keep_model=True, persist=False,
                                   counts=counts)
            if res.model is None:
                return None
            path = save_model(res.model, paths["models"], run_id, batch_id)
        trees, depth = tree_shape(res.model)
        rec = dict(zip(HISTORY_SCHEMA.names, (
            run_id, int(batch_id), res.rmse, res.mae, trees, depth, res.importances, None,
            "GBTRegressor", res.n_train, res.n_test, path)))
        return record_batch(spark, rec, paths["history"]) if commit else rec
    finally:
        rows.unpersist()


class BatchTrainer:
    """Trains on the stored micro-batches of a run, several at a time, and records them in order."""

    def __init__(self, spark: SparkSession, root: str, run_id: str, params: GBTParams):
        self.spark, self.root, self.run_id, self.params = spark, root, run_id, params
        self.arrived = store_paths(root, run_id)["arrived"]
        self.pool = ThreadPoolExecutor(FIT_THREADS)
        # One thread of its own appends the records, so that no fit waits for an earlier one.
        self.recorder = ThreadPoolExecutor(1)
        self.open: list[Future] = []
        self.taken = -1
        self.stopped = False
        self.failed: BaseException | None = None

    def unrecorded(self) -> list[int]:
        """The stored batches after the last recorded one; the others are recorded or too small."""
        stored = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.arrived}/batch=*/_SUCCESS")
        fs = stored.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        ids = [int(found.getPath().getParent().getName().split("=")[1]) for found in fs.globStatus(stored) or []]
        if not ids:
            return []
        history = scan_history(self.spark, store_paths(self.root, self.run_id)["history"])
        last = history.where(F.col("run_id") == self.run_id).agg(F.max("batch")).first()[0]
        return sorted(i for i in ids if last is None or i > last)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        write_once(self.spark, batch_df, f"{self.arrived}/batch={batch_id}")

    def start(self, batch_id: int) -> None:
        """Queue a stored batch for training; raises what an earlier training failed with."""
        if batch_id <= self.taken:
            return
        if self.failed is not None:
            raise self.failed
        self.open = [f for f in self.open if not f.done()]
        self.open.append(self.recorder.submit(self._record, self.pool.submit(self._train, batch_id)))
        self.taken = batch_id

    def _train(self, batch_id: int) -> dict | None:
        if self.failed is not None:
            return None
        rows = self.spark.read.parquet(f"{self.arrived}/batch={batch_id}")
        return train_batch(self.spark, rows, batch_id, self.root, self.run_id, self.params, commit=False)

    def _record(self, fit: Future) -> None:
        # A restart goes on after the last record, so none may follow a batch that failed or was given up.
        if self.failed is not None or self.stopped:
            return
        try:
            record = fit.result()
            if record is not None:
                record_batch(self.spark, record, store_paths(self.root, self.run_id)["history"])
        except CancelledError:
            self.stopped = True
        except BaseException as error:
            self.failed = error

    def finish(self) -> None:
        """Wait until all queued batches are trained on and recorded."""
        self.pool.shutdown()
        self.recorder.shutdown()

    def stop(self) -> None:
        """Finish and record the batches being trained on, and give up the queued ones."""
        self.pool.shutdown(cancel_futures=True)
        self.recorder.shutdown()


class RetrainQuery:
    """A running retraining stream; it is active until all that it took in is trained on."""

    def __init__(self, query: StreamingQuery, trainer: BatchTrainer):
        self.query, self.trainer = query, trainer
        self.id, self.name = query.id, query.name

    @property
    def isActive(self) -> bool:
        return self.query.isActive or not all(f.done() for f in self.trainer.open)

    def exception(self) -> BaseException | None:
        return self.query.exception() or self.trainer.failed

    def awaitTermination(self) -> None:
        """Wait for the stream and its trainings; raises what ended either.

        If the wait is broken off, nothing goes on in the background.
        """
        try:
            self.query.awaitTermination()
            self.trainer.finish()
        except BaseException as ended:
            self.stop()
            raise self.trainer.failed or ended
        if self.trainer.failed is not None:
            raise self.trainer.failed

    def stop(self) -> None:
        """Stop taking in batches and finish those being trained on; a restart trains on the rest."""
        self.query.stop()
        self.trainer.stop()


def retrain_stream(records: DataFrame, root: str, run_id: str, topic: str | None = None,
                   params: GBTParams = GBTParams(), trigger: dict | None = None) -> RetrainQuery:
    """Start the retraining stream over broker records; resumes from the run's checkpoint."""
    if topic is not None:
        records = records.where(F.col("topic") == topic)
    kept = kept_messages(records)
    trainer = BatchTrainer(records.sparkSession, root, run_id, params)
    for batch_id in trainer.unrecorded():
        trainer.start(batch_id)

    def each(batch_df: DataFrame, batch_id: int) -> None:
        trainer.store(batch_df, batch_id)
        trainer.start(batch_id)

    query = (kept.writeStream.foreachBatch(each).queryName(f"retrain-{run_id}")
             .option("checkpointLocation", store_paths(root, run_id)["checkpoint"])
             .trigger(**(trigger or {"availableNow": True})).start())
    return RetrainQuery(query, trainer)
