"""Document quality from rules that vote, weighted by how far they can be trusted.

Each rule looks at one property of a text and calls the text clean, calls
it junk, or abstains.  Expectation-maximisation estimates from the votes
alone how often each rule is right; a document is kept by the probability
that follows from all its votes, not by passing every rule.  The votes of
all documents reach the driver only as the number of documents per
combination of votes, at most 3 to the number of rules.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.llm.tables import documents, id_and_text, staged
from barflow.llm.words import SPACES, mixed, text_of_word, text_slices, window_hashes, word_hashes

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5
# A document needs at least this probability of being clean.
KEEP_PROBABILITY = 0.5
EM_ROUNDS = 100
# The rules' limits are set so wide that a rule blames no larger share of clean documents.
MOST_FALSE_ALARMS = 0.002

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_marks", "n_upper"]


def _repeated_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Per text: its words, and those inside five-word runs found twice or more in it."""
    hashes, bounds = word_hashes(texts)
    windows, first = window_hashes(hashes, bounds, REPEAT_WINDOW)
    text = text_of_word(bounds)
    own = windows ^ mixed(text[first].astype(np.uint64))
    order = np.argsort(own)
    same = own[order][1:] == own[order][:-1]
    repeated = np.zeros(len(own), dtype=bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    covered = np.zeros(len(hashes), dtype=bool)
    for i in range(REPEAT_WINDOW):
        covered[first[repeated] + i] = True
    return np.diff(bounds), np.bincount(text[covered], minlength=len(texts))


def _repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    if "\n" not in text:
        return 0
    lines = [line for line in text.split("\n") if line.strip(" \t\n\r\x0b\x0c")]
    return len(lines) - len(set(lines))


def text_counts(docs: DataFrame) -> DataFrame:
    """Per document the counts that the rules look at; a null text counts as empty."""
    schema = pa.schema([(name, pa.int64()) for name in ["doc_id", *COUNTS]])
    spaces = SPACES.decode()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            n_words, n_repeat = _repeated_words(batch.column("text"))
            texts = [t or "" for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"),
                pa.array(n_words, pa.int64()),
                pa.array([len(t) - sum(map(t.count, spaces)) for t in texts], pa.int64()),
                pa.array([sum(map(t.count, SYMBOLS)) for t in texts], pa.int64()),
                pa.array([_repeated_lines(t) for t in texts], pa.int64()),
                pa.array(n_repeat, pa.int64()),
                pa.array([t.count("!") + t.count("?") for t in texts], pa.int64()),
                pa.array([sum(map(str.isupper, t.split())) for t in texts], pa.int64()),
            ], schema=schema)

    return id_and_text(docs).mapInArrow(run, ", ".join(f"{name} bigint" for name in schema.names))


def votes() -> dict[str, Column]:
    """The rules: 1 calls a document clean, 0 junk, null abstains.

    Shares of a few words say little, so most rules abstain on short texts.
    """
    words = F.greatest(F.col("n_words"), F.lit(1))

    def rule(share: Column, clean: float, junk: float, least: int = 20) -> Column:
        return (F.when(F.col("n_words") < least, F.lit(None).cast("int"))
                .when(share <= clean, 1).when(share >= junk, 0))

    length = F.col("word_chars") / words
    return {
        "symbols": rule(F.col("n_symbols") / words, 0.02, 0.2),
        "repeated_words": rule(F.col("n_repeat_words") / words, 0.05, 0.3),
        "repeated_lines": rule(F.col("n_dup_lines") * 10 / words, 0.05, 0.5),
        "marks": rule(F.col("n_marks") / words, 0.05, 0.3),
        "capitals": rule(F.col("n_upper") / words, 0.1, 0.4),
        "word_length": rule(F.greatest(length - 10, 3 - length), 0.0, 1.0),
    }


def estimate(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Probability of being clean per vote pattern (rows; -1 abstains).

    Every rule has its own rates of being right on junk and on clean
    documents.  A rule looks for one kind of junk, so it starts out missing
    most junk documents and hardly ever blaming a clean one; the rates are
    re-estimated with the share of clean documents until they settle.
    """
    said, clean = patterns >= 0, patterns == 1
    rates = np.array([[0.3], [0.995]]).repeat(patterns.shape[1], axis=1)
    share = 0.8
    for _ in range(EM_ROUNDS):
        right, wrong = np.log(rates), np.log(1 - rates)
        good = np.log(share) + np.where(said, np.where(clean, right[1], wrong[1]), 0).sum(axis=1)
        bad = np.log(1 - share) + np.where(said, np.where(clean, wrong[0], right[0]), 0).sum(axis=1)
        p = 1 / (1 + np.exp(np.clip(bad - good, -500, 500)))
        w = np.stack([counts * (1 - p), counts * p])
        hits = np.stack([w[0] @ (said & ~clean), w[1] @ clean])
        # One vote's worth of doubt each way keeps all rates inside (0, 1).
        rates = (hits + 1) / (w @ said + 2)
        rates[1] = np.maximum(rates[1], 1 - MOST_FALSE_ALARMS)
        share = (w[1].sum() + 1) / (counts.sum() + 2)
    return p


def judge_quality(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Per document: its counts, the fixed failures, and whether it is kept.

    ``base_failed`` documents (under ten words, or over a fifth of the words
    in repeated runs) are never kept; the others are kept by the
    probability of being clean.  Empty and null texts fail.
    """
    rules = votes()
    counts = staged(spark, text_counts(docs), "text_counts")
    voted = counts.withColumns({f"vote_{name}": F.coalesce(vote, F.lit(-1)) for name, vote in rules.items()})
    names = [f"vote_{name}" for name in rules]
    seen = voted.groupBy(*names).count().collect()
    patterns = np.array([[r[n] for n in names] for r in seen], dtype=np.int64).reshape(len(seen), len(names))
    clean = estimate(patterns, np.array([r["count"] for r in seen], dtype=float)) if seen else []
    known = spark.createDataFrame(
        [(*map(int, pattern), float(p)) for pattern, p in zip(patterns, clean)],
        ", ".join(f"{n} int" for n in names) + ", clean_probability double")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (voted.join(F.broadcast(known), names).withColumn("base_failed", failed)
            .select("doc_id", *COUNTS[:5], "base_failed",
                    (~F.col("base_failed") & (F.col("clean_probability") >= KEEP_PROBABILITY)).alias("kept"),
                    "clean_probability"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality verdict of every document of a data folder."""
    return judge_quality(spark, documents(spark, root))
