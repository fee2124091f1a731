"""Keeping the documents that look like good text, by importance resampling.

Two models count hashed words and word pairs: one over a sample of
documents labelled good, one over all documents.  The ratio of a text's
likelihoods under the two says how much more the text looks like good text
than like the average one.  Gumbel noise on the log ratio and a cut at the
k-th largest value draw k documents without replacement by these ratios.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.llm.tables import documents, id_and_text, rows_with_ids, staged
from barflow.llm.words import PUNCTUATED, text_of_word, text_slices, window_hashes, word_hashes
from barflow.operators.stats import value_at_rank
from barflow.session import read_table

BUCKETS = 16_384
# Labelled good documents that the target model is counted over, at most.
TARGET_DOCUMENTS = 20_000
# Pseudo-counts of either model, as a share of its tokens.
SMOOTHING = 0.01
SEED = 7_919


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words and word pairs, and the text each belongs to.

    Punctuation stands as words of its own and case is ignored.
    """
    hashes, bounds = word_hashes(texts, fold_case=True, classes=PUNCTUATED)
    pairs, first = window_hashes(hashes, bounds, 2)
    text = text_of_word(bounds)
    buckets = np.concatenate([hashes, pairs]) % np.uint64(BUCKETS)
    return buckets.astype(np.int64), np.concatenate([text, text[first]])


def gram_counts(docs: DataFrame) -> np.ndarray:
    """Counts per bucket over all documents (row 0) and over those with ``is_target`` (row 1)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, BUCKETS), dtype=np.int64)
        for batch in text_slices(batches):
            buckets, text = _grams(batch.column("text"))
            target = batch.column("is_target").to_numpy(zero_copy_only=False).astype(bool)
            counts[0] += np.bincount(buckets, minlength=BUCKETS)
            counts[1] += np.bincount(buckets[target[text]], minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), *map(pa.array, counts)],
                                         ["bucket", "n_all", "n_target"])

    parts = docs.mapInArrow(run, "bucket bigint, n_all bigint, n_target bigint")
    rows = parts.groupBy("bucket").agg(F.sum("n_all").alias("a"), F.sum("n_target").alias("t")).collect()
    counts = np.zeros((2, BUCKETS))
    for row in rows:
        counts[:, row["bucket"]] = row["a"], row["t"]
    return counts


def log_ratios(counts: np.ndarray) -> np.ndarray:
    """Log of target over average probability per bucket; zero without a target text."""
    if not counts[1].sum():
        return np.zeros(BUCKETS)
    average = counts[0] / counts[0].sum()
    # What the target sample has not shown is taken from the average model.
    target = (counts[1] + SMOOTHING * counts[1].sum() * average) / (1 + SMOOTHING) / counts[1].sum()
    return np.log(np.maximum(target, 1e-300)) - np.log(np.maximum(average, 1e-300))


def weigh_documents(docs: DataFrame, ratios: np.ndarray) -> DataFrame:
    """Per document the log importance weight and the same with Gumbel noise."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            buckets, text = _grams(batch.column("text"))
            weight = np.bincount(text, weights=ratios[buckets], minlength=batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(weight)],
                                             ["doc_id", "log_weight"])

    # The noise follows from the id, so a rerun draws the same documents.
    uniform = (F.pmod(F.xxhash64("doc_id", F.lit(SEED)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return (id_and_text(docs).mapInArrow(run, "doc_id bigint, log_weight double")
            .withColumn("draw_key", F.col("log_weight") - F.log(-F.log(uniform))))


def resample(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: doc_id, log_weight, draw_key and whether it is drawn.

    As many documents are drawn as are good by the labelled ones' share, plus
    two standard errors of that share in favour of keeping; documents with
    the same draw key as the last one are drawn too.  ``labels`` has doc_id and quality (1 good, 0 not, null
    unknown).  Without any labels every document is kept.  Empty and null
    texts weigh 0.
    """
    known = labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.max("quality").alias("quality"))
    totals = known.agg(F.count("*").alias("n"), F.sum("quality").alias("good")).first()
    good = (known.where("quality = 1").orderBy(F.xxhash64("doc_id"), "doc_id").limit(TARGET_DOCUMENTS)
            .select("doc_id", F.lit(True).alias("target")))
    marked = (id_and_text(docs).join(F.broadcast(good), "doc_id", "left")
              .select("text", F.coalesce("target", F.lit(False)).alias("is_target")))
    ratios = log_ratios(gram_counts(marked))
    weighed = staged(spark, weigh_documents(docs, ratios), "document_weights")
    n = max(1, totals["n"])
    bad = (totals["n"] - (totals["good"] or 0)) / n
    drop = int(weighed.count() * max(0.0, bad - 2 * (bad * (1 - bad) / n) ** 0.5))
    cut = value_at_rank(weighed, "draw_key", drop)
    return weighed.withColumn("kept", F.col("draw_key") >= F.lit(cut) if cut is not None else F.lit(True))


def draw_documents(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The drawn documents, with all their columns.

    Rows that share a doc_id stay when one of them is drawn.
    """
    return rows_with_ids(docs, resample(spark, docs, labels).where("kept"))


def resampled_documents(spark: SparkSession, root: str) -> DataFrame:
    """Importance weight and draw of every document of a data folder."""
    return resample(spark, documents(spark, root), read_table(spark, root, "labels"))
