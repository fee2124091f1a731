"""Removing passages that repeat, within a document or across documents.

A passage is any run of ``PASSAGE_WORDS`` words.  Its fingerprint is the
smallest hash of the lines of ``LINE_WORDS`` words in it, so equal passages
have equal fingerprints wherever they stand, and neighbouring ones mostly
share theirs: such a stretch of passages is one row.  Where a fingerprint
always comes with the same stretch, the first document keeps it and the
others repeat all of it.  Where stretches differ, as at the ends of repeated
text, their passages are compared one by one.  All comparisons are of equal
hashes, so every passage finds the first document that has it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.llm.tables import documents, id_and_text, rows_likely_with_ids, staged
from barflow.llm.words import mixed, placed_words, text_bytes, text_slices, window_hashes, word_hashes

LINE_WORDS = 16
PASSAGE_WORDS = 50
# Lines in a passage, and the most passages in a stretch.
LINES = PASSAGE_WORDS - LINE_WORDS + 1
# Lines that cover a passage together.
COVER = (*range(0, LINES, LINE_WORDS), LINES - 1)
_FACTORS = mixed(np.arange(1, len(COVER) + 1, dtype=np.uint64)) | np.uint64(1)


class Passages(NamedTuple):
    """All passages of some texts in order, and the stretches they form."""

    starts: np.ndarray  # first word of each passage
    hashes: np.ndarray
    begins: np.ndarray  # first passage of each stretch, and the end of the last
    fingerprints: np.ndarray
    stretches: np.ndarray  # hash of each stretch


def find_passages(words: np.ndarray, bounds: np.ndarray) -> Passages:
    """The passages of texts given by the hashes and bounds of their words."""
    lines, first = window_hashes(words, bounds, LINE_WORDS)
    smallest, width = lines, 1
    while width < LINES:
        step = min(width, LINES - width)
        smallest = np.minimum(smallest[:max(0, len(smallest) - step)], smallest[step:])
        width += step
    n = max(0, len(lines) - LINES + 1)
    # Lines of one text start at neighbouring words.
    whole = np.flatnonzero(first[LINES - 1:] - first[:n] == LINES - 1)
    total = np.zeros(n, dtype=np.uint64)
    for at, factor in zip(COVER, _FACTORS):
        total += lines[at:at + n] * factor
    starts, hashes, smallest = first[whole], mixed(total[whole]), smallest[whole]
    new = np.ones(len(whole), dtype=bool)
    new[1:] = (smallest[1:] != smallest[:-1]) | (starts[1:] != starts[:-1] + 1)
    new |= (np.arange(len(new)) - np.flatnonzero(new)[np.cumsum(new) - 1]) % LINES == 0
    begins = np.append(np.flatnonzero(new), len(new))
    # The first and the last passage cover a stretch together.
    stretches = mixed(hashes[begins[:-1]] * _FACTORS[0] + hashes[begins[1:] - 1] * _FACTORS[1]
                      + np.diff(begins).astype(np.uint64))
    return Passages(starts, hashes, begins, smallest[begins[:-1]], stretches)


def stretches(docs: DataFrame, with_passages: bool = False) -> DataFrame:
    """Distinct stretches per document with their fingerprints and, if asked for, their passages."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words, bounds = word_hashes(batch.column("text"))
            found = find_passages(words, bounds)
            text = np.searchsorted(bounds, found.starts[found.begins[:-1]], side="right") - 1
            order = np.lexsort((found.stretches, text))
            new = np.ones(len(order), dtype=bool)
            new[1:] = (np.diff(found.stretches[order]) != 0) | (np.diff(text[order]) != 0)
            one = order[new]
            columns = {"doc_id": batch.column("doc_id").take(pa.array(text[one])),
                       "fingerprint": pa.array(found.fingerprints[one].view(np.int64)),
                       "stretch": pa.array(found.stretches[one].view(np.int64))}
            if with_passages:
                columns["passages"] = pa.ListArray.from_arrays(
                    pa.array(found.begins.astype(np.int32)), pa.array(found.hashes.view(np.int64))).take(pa.array(one))
            yield pa.RecordBatch.from_pydict(columns)

    return id_and_text(docs).where("doc_id IS NOT NULL").mapInArrow(
        run, "doc_id bigint, fingerprint bigint, stretch bigint" + ", passages array<bigint>" * with_passages)


def in_earlier_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Per doc_id with any: ``hashes`` of its stretches and passages that a smaller doc_id has too."""
    marks = staged(spark, stretches(docs), "stretches")
    shared = staged(spark, marks.groupBy("fingerprint")
                    .agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"),
                         (F.min("stretch") != F.max("stretch")).alias("varies"))
                    .where("first_id != last_id").select("fingerprint", "first_id", "varies"), "shared_fingerprints")
    same, varied = shared.where("NOT varies"), shared.where("varies")
    whole = (rows_likely_with_ids(marks, same, "fingerprint").join(same, "fingerprint")
             .where("doc_id > first_id").select("doc_id", F.col("stretch").alias("hash")))
    texts = rows_likely_with_ids(id_and_text(docs), rows_likely_with_ids(marks, varied, "fingerprint"))
    passages = staged(spark, rows_likely_with_ids(stretches(texts, with_passages=True), varied, "fingerprint")
                      .select("doc_id", F.explode(F.array_distinct("passages")).alias("hash")), "passages")
    firsts = (passages.groupBy("hash").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
              .where("first_id != last_id").select("hash", "first_id"))
    single = passages.join(firsts, "hash").where("doc_id > first_id").select("doc_id", "hash")
    return whole.union(single).groupBy("doc_id").agg(F.collect_list("hash").alias("hashes"))


def repeated_passages(found: Passages, bounds: np.ndarray, earlier: pa.ListArray) -> np.ndarray:
    """Which passages stand earlier in their text, or are among the text's hashes in ``earlier``."""
    text = np.searchsorted(bounds, found.starts, side="right") - 1
    _, firsts = np.unique(mixed(found.hashes + text.astype(np.uint64) * _FACTORS[0]), return_index=True)
    repeated = np.ones(len(text), dtype=bool)
    repeated[firsts] = False
    ends, known = earlier.offsets.to_numpy(), earlier.values.to_numpy(zero_copy_only=False).view(np.uint64)
    for i in np.flatnonzero(np.diff(ends)):
        a, b = np.searchsorted(text, [i, i + 1])
        c, d = np.searchsorted(found.begins[:-1], [a, b])
        hashes = known[ends[i]:ends[i + 1]]
        repeated[a:b] |= np.isin(found.hashes[a:b], hashes)
        repeated[a:b] |= np.repeat(np.isin(found.stretches[c:d], hashes), np.diff(found.begins[c:d + 1]))
    return repeated


def _runs(starts: np.ndarray) -> list[tuple[int, int]]:
    """Word ranges that the passages with these first words cover, as first word and end."""
    if not len(starts):
        return []
    gaps = np.flatnonzero(np.diff(starts) > PASSAGE_WORDS)
    return list(zip(starts[np.append(0, gaps + 1)].tolist(),
                    (starts[np.append(gaps, len(starts) - 1)] + PASSAGE_WORDS).tolist()))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Per document: doc_id, its text without repeated passages, its words, how many went, and which.

    The document with the smallest doc_id keeps a passage; an exact copy of
    another document loses all its text if it is as long as a passage.  Words
    that repeat in a loop keep its first turn.  Rows that repeat a doc_id keep
    what they share with each other, and rows without a doc_id are left as
    they are.  A null text stays null.  ``runs`` are the word ranges that went.
    """
    earlier = staged(spark, in_earlier_documents(spark, docs), "repeated_passages")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            data, offsets = text_bytes(batch.column("text"))
            words, begins, _ = placed_words(data, offsets)
            bounds = np.searchsorted(begins, offsets)
            found = find_passages(words, bounds)
            starts = found.starts[repeated_passages(found, bounds, batch.column("hashes"))]
            limits = np.searchsorted(starts, bounds)
            texts, runs = batch.column("text").to_pylist(), [[] for _ in range(batch.num_rows)]
            has_id = batch.column("doc_id").is_valid().to_numpy(zero_copy_only=False)
            for i in np.flatnonzero((np.diff(limits) > 0) & has_id):
                runs[i] = _runs(starts[limits[i]:limits[i + 1]] - bounds[i])
                kept, at = [], int(offsets[i])
                places = np.append(begins[bounds[i]:bounds[i + 1]], offsets[i + 1])
                for start, end in runs[i]:
                    kept.append(data[at:int(places[start])].tobytes())
                    at = int(places[end])
                texts[i] = b"".join([*kept, data[at:offsets[i + 1]].tobytes()]).decode("utf-8", "replace")
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(texts, pa.string()), pa.array(np.diff(bounds)),
                 pa.array([sum(b - a for a, b in r) for r in runs], pa.int64()),
                 pa.array([[{"start": a, "end": b} for a, b in r] for r in runs],
                          pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                ["doc_id", "text", "n_words", "n_removed", "runs"])

    # Only documents that may have such passages are shuffled.
    rows = id_and_text(docs)
    none = F.array().cast("array<bigint>")
    joined = (rows_likely_with_ids(rows, earlier).join(earlier, "doc_id", "left")
              .select("doc_id", "text", F.coalesce("hashes", none).alias("hashes")))
    others = rows_likely_with_ids(rows, earlier, others=True).withColumn("hashes", none)
    return joined.union(others).mapInArrow(
        cut, "doc_id bigint, text string, n_words bigint, n_removed bigint, "
             "runs array<struct<start: bigint, end: bigint>>")


def passage_free_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents of a data folder without the passages that repeat earlier text."""
    return drop_repeated_passages(spark, documents(spark, root))
