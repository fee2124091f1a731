"""Reading the corpus tables and staging results between steps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.session import job_dir, read_table

# A run of the white space that separates words.
WORD_SPACE = r"[\x20\x09-\x0D]+"
# A word: a run of anything else.
WORD = r"[^\x20\x09-\x0D]+"
# Bits of the bitmap that marks a set of documents.
ID_BITS = 1 << 24


def documents(spark: SparkSession, root: str) -> DataFrame:
    """The documents table of a data folder."""
    return read_table(spark, root, "documents")


def text_or_empty(col: str = "text") -> Column:
    """The text column with nulls read as the empty text."""
    return F.coalesce(F.col(col), F.lit(""))


def word_count(col: str = "text") -> Column:
    """Words of a text: runs of characters other than ASCII white space."""
    return F.regexp_count(text_or_empty(col), F.lit(WORD)).cast("bigint")


def id_and_text(docs: DataFrame) -> DataFrame:
    """Only the id and the text, in the types that Arrow functions expect."""
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"),
                       F.col("text").cast("string").alias("text"))


def rows_with_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose doc_id is in ``ids``; a null there stands for rows without an id."""
    wanted = ids.select(F.col("doc_id").alias("_wanted_id")).distinct()
    return docs.join(wanted, F.col("doc_id").eqNullSafe(F.col("_wanted_id")), "left_semi")


def rows_likely_with_ids(rows: DataFrame, ids: DataFrame, column: str = "doc_id",
                         others: bool = False) -> DataFrame:
    """All rows whose id in ``column`` is in ``ids``, and few others; or, with ``others``, the rest.

    The ids are marked in a bitmap of ``ID_BITS`` bits, which is broadcast:
    its size is fixed, and most other rows are dropped where they are read
    instead of being shuffled.  An exact join is left to the caller.
    """
    place = F.pmod(F.xxhash64(column), F.lit(ID_BITS)).alias("place")
    words = (ids.select(place).groupBy(F.expr("shiftright(place, 6)").alias("_word"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(place & 63 AS int)))").alias("_marks")))
    marked = rows.select("*", place.alias("_place"))
    if others:
        return marked.join(F.broadcast(words), F.expr(
            "shiftright(_place, 6) = _word AND getbit(_marks, cast(_place & 63 AS int)) = 1"),
            "left_anti").select(*rows.columns)
    return (marked.join(F.broadcast(words), F.expr("shiftright(_place, 6)") == F.col("_word"))
            .where("getbit(_marks, cast(_place & 63 AS int)) = 1").select(*rows.columns))


def staged(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once under the cluster's shared folder and read it back.

    Later steps then read the stored rows instead of repeating the work, and
    a lost executor costs nothing that was already written.
    """
    path = job_dir(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
