"""Cutting a corpus into shards of nearly equal bytes.

Equal texts stay together: every text belongs to one of ``UNITS`` ordered
units by its hash, and a unit is never cut.  The smallest shard capacity
that fits the ordered unit sizes into the wanted number of shards is found
by binary search with a greedy check, and the shards are cut there.  Only
the unit sizes, at most ``UNITS`` numbers whatever the corpus holds, reach
the driver; assigning and numbering the documents stays in Spark.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barflow.llm.tables import documents, staged, text_or_empty

UNITS = 65_536
# Documents of a shard are numbered in this many blocks side by side.
BLOCKS = 4_096


def _cuts(ends: list[int], capacity: int, shards: int) -> list[int] | None:
    """Greedy cut positions for a capacity; None when more shards are needed.

    ``ends`` holds the running total after each unit.  Each shard takes as
    many further units as fit.
    """
    cuts, done = [], 0
    for _ in range(shards):
        at = bisect_right(ends, done + capacity)
        cuts.append(at)
        if at == len(ends):
            return cuts + [at] * (shards - len(cuts))
        done = ends[at - 1] if at else 0
    return None


def contiguous_cuts(sizes: list[int], shards: int) -> list[int]:
    """End positions of ``shards`` runs of ``sizes`` whose largest total is smallest."""
    ends = list(accumulate(sizes))
    if not ends:
        return [0] * shards
    low, high = max(max(sizes), -(-ends[-1] // shards)), ends[-1]
    while low < high:
        middle = (low + high) // 2
        if _cuts(ends, middle, shards) is None:
            low = middle + 1
        else:
            high = middle
    return _cuts(ends, low, shards)


def assign_shards(spark: SparkSession, docs: DataFrame, shards: int = 8) -> DataFrame:
    """Per document: its size, text checksum, shard and place in the shard.

    A document's size is the bytes of its UTF-8 text plus one (a null text
    has none).  Shards hold nearly equal bytes; documents with equal texts
    share a shard, so a text with more than a shard's share of all bytes
    makes its shard that much larger.  ``slot`` numbers the documents of a
    shard from 0 without gaps; rows that repeat a doc_id get slots of their
    own.  An empty table gives an empty result.
    """
    rows = staged(spark, docs.select(
        "doc_id", (F.octet_length(text_or_empty()) + 1).cast("bigint").alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.pmod(F.xxhash64(text_or_empty()), F.lit(UNITS)).alias("unit")), "document_sizes")
    units = [(r["unit"], r["size"]) for r in
             rows.groupBy("unit").agg(F.sum("size").alias("size")).orderBy("unit").collect()]
    ends = contiguous_cuts([size for _, size in units], shards)
    firsts = [units[at][0] for at in ends[:-1] if at < len(units)]
    shard = F.lit(0)
    for first in firsts:
        shard = shard + (F.col("unit") >= first).cast("int")
    placed = rows.withColumn("shard", shard).withColumn(
        "block", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(BLOCKS)))
    before = (placed.groupBy("shard", "block").agg(F.count("*").alias("n"))
              .select("shard", "block", (F.sum("n").over(
                  Window.partitionBy("shard").orderBy("block")) - F.col("n")).alias("before")))
    in_block = Window.partitionBy("shard", "block").orderBy("doc_id", "text_crc32")
    return (placed.withColumn("place", F.row_number().over(in_block))
            .join(F.broadcast(before), ["shard", "block"])
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                    (F.col("before") + F.col("place") - 1).alias("slot"),
                    F.lit(None).cast("int").alias("grown_shard")))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document of a data folder in one of eight shards of nearly equal bytes."""
    return assign_shards(spark, documents(spark, root), shards=8)
