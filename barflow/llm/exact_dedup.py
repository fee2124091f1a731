"""Exact deduplication with a separate path for very frequent texts.

Texts are equal when they are identical after every run of white space is
replaced by one space.  The work is done on SHA-256 digests of the
normalised texts.  A frequent-items sketch (Misra-Gries counters, merged
over all tasks) names the digests that may be frequent; one exact count
verifies them.  The verified ones, at most ``HOT_DIGESTS`` rows, are
broadcast, so their copies are resolved where they are read and never meet
in one task.  The other digests are grouped with an ordinary shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barflow.llm.tables import WORD_SPACE, documents, staged, text_or_empty

# Frequent digests kept from the sketch, and counters the sketch works with.
# A digest with more than about one in 4,000 rows is always among them.
HOT_DIGESTS = 1_000
SKETCH_COUNTERS = 10_000
# A digest takes the broadcast path when it holds at least this share of rows.
HOT_SHARE = 1 / 4_000


def text_digest(col: str = "text"):
    """SHA-256 (lower-case hex) of the text with each run of white space as one space."""
    return F.sha2(F.regexp_replace(text_or_empty(col), WORD_SPACE, " "), 256)


def _first_row():
    """The row that stays: smallest doc_id, nulls last, then the first read."""
    return F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_id"))


def label_copies(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Per document: the copy that stays, the size of its group and its digest.

    Returns doc_id, keep_id, group_size, kept and text_sha256, one row per
    input row.  A null text equals the empty text.  Of rows that repeat a
    doc_id with an equal text one is kept; a null doc_id loses to any other,
    so ``keep_id`` is null only where the whole group has none.  An empty
    table gives an empty result.
    """
    rows = staged(spark, docs.select(
        "doc_id", text_digest().alias("text_sha256"),
        F.monotonically_increasing_id().alias("row_id")), "text_digests")
    total = rows.count()
    candidates = (rows.agg(F.expr(f"approx_top_k(text_sha256, {HOT_DIGESTS}, {SKETCH_COUNTERS})")
                           .alias("top"))
                  .select(F.explode("top").alias("top")).select(F.col("top.item").alias("text_sha256")))
    hot = (rows.join(F.broadcast(candidates), "text_sha256", "left_semi")
           .groupBy("text_sha256")
           .agg(F.count("*").alias("group_size"), _first_row().alias("first"))
           .where(F.col("group_size") >= total * HOT_SHARE))
    marked = rows.join(F.broadcast(hot), "text_sha256", "left")
    same_text = Window.partitionBy("text_sha256")
    rest = (marked.where(F.col("first").isNull())
            .withColumn("group_size", F.count("*").over(same_text))
            .withColumn("first", _first_row().over(same_text)))
    return (marked.where(F.col("first").isNotNull()).unionByName(rest)
            .select("doc_id", F.col("first.doc_id").alias("keep_id"), "group_size",
                    (F.col("row_id") == F.col("first.row_id")).alias("kept"), "text_sha256"))


def drop_copies(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents without exact copies: one row of each group of equal texts stays."""
    # One text column names the row: the survivor's digest and id together.
    key = F.concat_ws(":", "text_sha256", F.col("doc_id").cast("string"))
    survivors = label_copies(spark, docs).where("kept").select(key.alias("key"))
    named = docs.select(F.struct(*docs.columns).alias("document"), "doc_id",
                        text_digest().alias("text_sha256"))
    once = Window.partitionBy("key").orderBy("key")
    return (named.select("document", key.alias("key")).join(survivors, "key", "left_semi")
            .withColumn("copy", F.row_number().over(once)).where("copy = 1").select("document.*"))


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Exact-copy labels of every document of a data folder."""
    return label_copies(spark, documents(spark, root))


EXACT_COPIES_SQL = r"""
WITH d AS (
  SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
  FROM documents)
SELECT doc_id, min(doc_id) OVER g AS keep_id, count(*) OVER g AS group_size,
       doc_id = min(doc_id) OVER g AS kept, text_sha256
FROM d WINDOW g AS (PARTITION BY text_sha256)
"""
