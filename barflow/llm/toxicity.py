"""Scoring documents for toxicity with boosted trees over a few dense features.

A lexicon of insulting word beginnings is learned from labelled documents.
The trees see how dense its words are in a text, how often they stand near a
second-person pronoun, and how much the text shouts, punctuates and
obfuscates.  Isotonic regression on labelled documents that the trees have
not seen turns their output into a probability.

Every fourth document by the checksum of its id is held out: its label is
used nowhere.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.llm.tables import documents, id_and_text, staged
from barflow.llm.words import text_slices
from barflow.session import read_table

# Labelled documents that the lexicon, the trees and the calibration are fitted on, at most.
FIT_DOCUMENTS = 20_000
TOXIC_SCORE = 0.3
# Lexicon entries: word beginnings of these lengths found in at least LEAST_TOXIC toxic
# documents (or this share of them) and LEAST_RATIO times as often as in the others.
STEM_LETTERS = (4, 5, 6, 7, 8)
LEAST_TOXIC, LEAST_TOXIC_SHARE, LEAST_RATIO = 8, 0.01, 20.0
NEAR_BYTES = 40
# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = ["you", "your", "yours", "yourself", "du", "dich", "dir", "dein", "ihr", "euch",
                 "tu", "toi", "te", "ton", "ta", "vous", "votre", "ti", "tus", "usted", "ustedes"]
FEATURES = ["lexicon_density", "lexicon_hits", "near_second_person", "capitals", "exclamations",
            "symbols", "obfuscated", "mean_word", "has_hit"]

_LOWER_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32
                     for b in range(256))
_OBFUSCATED = re.compile(rb"[A-Za-z][*@$#0-9]+[A-Za-z]")


def held_out():
    """Whether a document's label may not be used."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def _spaced(text: str) -> bytes:
    """The text's lower-case words, with a space before and after each."""
    return b" " + text.encode("utf-8", "replace").translate(_LOWER_WORDS) + b" "


def learn_lexicon(labelled: DataFrame) -> list[str]:
    """Word beginnings that mark toxic documents.

    ``labelled`` has text and toxic; equal texts count once.  Entries are
    UTF-8 bytes read as Latin-1, as the scan reads them.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: tuple[Counter, Counter] = (Counter(), Counter())
        for batch in text_slices(batches):
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                words = {w for w in _spaced(text or "").decode("latin-1").split() if len(w) >= STEM_LETTERS[0]}
                counts[toxic].update({w[:n] for w in words for n in STEM_LETTERS if len(w) >= n})
        stems = list(counts[0].keys() | counts[1].keys())
        yield pa.RecordBatch.from_arrays(
            [pa.array(stems, pa.string()), *(pa.array([c[s] for s in stems], pa.int64()) for c in counts)],
            ["stem", "clean", "toxic"])

    distinct = labelled.groupBy(F.xxhash64("text")).agg(F.first("text").alias("text"), F.max("toxic").alias("toxic"))
    totals = distinct.agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c")).first()
    toxic, clean = totals["t"] or 0, totals["c"] or 0
    least = max(LEAST_TOXIC, int(LEAST_TOXIC_SHARE * toxic))
    rows = (distinct.select("text", "toxic").mapInArrow(count, "stem string, clean bigint, toxic bigint")
            .groupBy("stem").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
            .where((F.col("toxic") >= least)
                   & (F.col("toxic") * clean >= LEAST_RATIO * (F.col("clean") + 0.5) * toxic)).collect())
    # A longer beginning adds nothing to a shorter one in the lexicon.
    stems: list[str] = []
    for stem in sorted(r["stem"] for r in rows):
        if not stems or not stem.startswith(stems[-1]):
            stems.append(stem)
    return stems


class FeatureScanner:
    """Counts the dense features of one text."""

    def __init__(self, lexicon: list[str]):
        self.found = ahocorasick.Automaton()
        for stem in lexicon:
            self.found.add_word(f" {stem}", (len(stem), True))
        for word in SECOND_PERSON:
            self.found.add_word(f" {word} ", (len(word) + 1, False))
        self.found.make_automaton()

    def features(self, text: str) -> tuple[float, ...]:
        spaced = _spaced(text)
        hits: list[int] = []
        persons: list[int] = []
        for end, (length, insult) in self.found.iter(spaced.decode("latin-1")):
            (hits if insult else persons).append(end - length)
        near = 0
        for at in hits:
            i = bisect_left(persons, at - NEAR_BYTES)
            near += i < len(persons) and persons[i] <= at + NEAR_BYTES
        words = len(spaced.split()) or 1
        raw = text.encode("utf-8", "replace")
        letters = sum(map(str.isupper, text.split()))
        return (100 * len(hits) / words, float(len(hits)), near / max(1, len(hits)), letters / words,
                (text.count("!") + text.count("?")) / words, sum(map(text.count, "#*$%&|<>@")) / words,
                len(_OBFUSCATED.findall(raw)) / words, min(50.0, len(text) / words), float(bool(hits)))


def toxicity_features(docs: DataFrame, lexicon: list[str]) -> DataFrame:
    """Per document: doc_id and the dense features; a null text counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = FeatureScanner(lexicon)
        for batch in text_slices(batches):
            rows = [scanner.features(text or "") for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, pa.float64()) for c in zip(*rows))],
                ["doc_id", *FEATURES])

    return id_and_text(docs).mapInArrow(run, "doc_id bigint, " + ", ".join(f"{f} double" for f in FEATURES))


def score_toxicity(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: doc_id, held_out, score (0 to 1) and predicted (score at least 0.3).

    ``labels`` has doc_id and toxic (1, 0 or null).  When the usable labels
    do not show both kinds, every document gets the share of toxic ones
    among them, 0 without any.  When they are too few to show both kinds
    among the rows for fitting and again among those for calibration, the
    score is the trees' own probability.  A null text counts as empty; rows
    that repeat a doc_id are scored on their own.
    """
    known = (labels.where(F.col("toxic").isin(0, 1) & ~held_out()).groupBy("doc_id")
             .agg(F.max("toxic").cast("int").alias("toxic"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(FIT_DOCUMENTS))
    labelled = staged(spark, id_and_text(docs).join(F.broadcast(known), "doc_id"), "labelled_texts")
    kinds = labelled.agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic")).first()
    result = [held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted")]
    if not kinds["toxic"] or kinds["toxic"] == kinds["n"]:
        share = (kinds["toxic"] or 0) / max(1, kinds["n"])
        return id_and_text(docs).withColumn("score", F.lit(float(share))).select("doc_id", *result)
    lexicon = learn_lexicon(labelled.select("text", "toxic"))
    pack = VectorAssembler(inputCols=FEATURES, outputCol="features")
    fit_rows = staged(spark, toxicity_features(labelled, lexicon).join(F.broadcast(known), "doc_id")
                      .coalesce(4), "toxicity_rows")
    part = F.pmod(F.xxhash64("doc_id", F.lit("calibration")), F.lit(4))
    both = {r["last"] for r in fit_rows.groupBy((part == 0).alias("last")).agg(
        F.countDistinct("toxic").alias("kinds")).where("kinds = 2").collect()}
    trees = (GBTClassifier(labelCol="toxic", maxIter=15, maxDepth=3, stepSize=0.3, seed=17)
             .fit(pack.transform(fit_rows.where(part > 0) if False in both else fit_rows)))

    def raw(rows: DataFrame) -> DataFrame:
        scored = trees.transform(pack.transform(rows))
        return scored.withColumn("raw", vector_to_array("probability")[1])

    if len(both) < 2:
        return raw(toxicity_features(docs, lexicon)).withColumn("score", F.col("raw")).select("doc_id", *result)
    calibration = IsotonicRegression(featuresCol="raw", labelCol="toxic", predictionCol="score").fit(
        raw(fit_rows.where(part == 0)).select("raw", F.col("toxic").cast("double").alias("toxic")))
    scored = calibration.transform(raw(toxicity_features(docs, lexicon)).select("doc_id", "raw"))
    return scored.select("doc_id", *result)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document of a data folder."""
    return score_toxicity(spark, documents(spark, root), read_table(spark, root, "labels"))
