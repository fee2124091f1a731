"""Mixing sources to target weights, with exact shares per output shard.

Every source gets a target number of words by its weight; no source is
repeated more than a set number of times, and what it cannot take is shared
out again among the others.  The words to draw are counted in blocks.  A
splitting tree hands the blocks to the output shards: each half of the
shards gets a multivariate-hypergeometric draw of all sources' blocks, and
so on down to single shards, so that every shard is a fair sample of the
whole mix and the blocks of all shards add up to the sources' quotas.

The documents of a source stand in a random order; a block is a run of
words in that order, so disjoint runs of blocks are disjoint random samples
of documents.  A source that is drawn more than once starts over in the
same order.  Only one row per source reaches the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barflow.llm.tables import documents, staged, word_count

# Weights of the sources in code-point order (null last), repeating.
WEIGHTS = (5, 2, 1)
# The mix holds this multiple of all words, and no document more than MAX_REPEATS times.
MIX_SHARE = 1.5
MAX_REPEATS = 2
# A document that is more than one in so many words of its source may be cut to reach the target.
CUT_PART = 100
# Blocks in the whole mix, and output shards that share them.
BLOCKS = 16_384
OUTPUT_SHARDS = 16
# Pieces in which the documents of all sources are put in order side by side.
ORDER_BUCKETS = 16_384
SEED = 20_250_101


def target_sizes(sizes: list[int], weights: list[float], share: float = MIX_SHARE,
                 most: float = MAX_REPEATS) -> list[float]:
    """Share ``share`` times all sizes out by weight, none above ``most`` times its size."""
    targets, left = [0.0] * len(sizes), share * sum(sizes)
    active = [i for i, size in enumerate(sizes) if size]
    while active:
        unit = left / sum(weights[i] for i in active)
        full = [i for i in active if unit * weights[i] > most * sizes[i]]
        for i in full or active:
            targets[i] = float(most * sizes[i] if full else unit * weights[i])
            left -= targets[i]
        active = [i for i in active if i not in full] if full else []
    return targets


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Blocks of each source (columns) for each output shard (rows)."""
    if shards == 1:
        return quotas[None, :]
    half = shards // 2
    first = rng.multivariate_hypergeometric(
        quotas, round(int(quotas.sum()) * half / shards), method="marginals")
    return np.vstack([split_quotas(first, half, rng),
                      split_quotas(quotas - first, shards - half, rng)])


def mix_plan(spark: SparkSession, sized: DataFrame, shards: int = OUTPUT_SHARDS) -> DataFrame:
    """One row per source: size, target, words to draw, and its blocks' shard ends."""
    found = {r["source"]: r["words"] for r in
             sized.groupBy("source").agg(F.sum("size").alias("words")).collect()}
    names = sorted(n for n in found if n is not None) + [None] * (None in found)
    sizes = [int(found[n]) for n in names]
    targets = target_sizes(sizes, [WEIGHTS[i % len(WEIGHTS)] for i in range(len(names))])
    words = [round(t) for t in targets]
    block = max(1, -(-sum(words) // BLOCKS))
    quotas = np.array([-(-w // block) for w in words], dtype=np.int64)
    ends = (split_quotas(quotas, shards, np.random.default_rng(SEED)).cumsum(axis=0)
            if len(names) else np.zeros((shards, 0), dtype=np.int64))
    total = max(1, sum(sizes))
    rows = [(name, i, sizes[i], targets[i], words[i], block, 1 + ORDER_BUCKETS * sizes[i] // total,
             [int(e) for e in ends[:, i]]) for i, name in enumerate(names)]
    return spark.createDataFrame(
        rows, "source string, source_no int, source_size bigint, target double, draw bigint, "
              "block_words bigint, buckets bigint, shard_ends array<bigint>")


def with_draws(spark: SparkSession, sized: DataFrame, cut: bool = True) -> DataFrame:
    """Add each document's place in its source and the words the mix takes of it.

    ``sized`` has doc_id, source and size; its other columns are kept.  Adds
    source_size, target, taken, and ``copies``: per time the document is
    drawn, its output shard and the number of words taken.  The last document
    drawn of a source is taken whole or not at all, whichever comes nearer to
    the target, unless it is a large part of its source: then only some of
    its words count, or all or none of them without ``cut``.
    """
    plan = mix_plan(spark, sized).withColumnRenamed("source", "_source")
    rows = (sized.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("_order", F.xxhash64("doc_id", F.lit(SEED)))
            .withColumn("_bucket", F.pmod(F.shiftright("_order", 20), F.col("buckets"))))
    before = (rows.groupBy("source_no", "_bucket").agg(F.sum("size").alias("n"))
              .select("source_no", "_bucket", (F.sum("n").over(
                  Window.partitionBy("source_no").orderBy("_bucket")) - F.col("n")).alias("_before")))
    in_bucket = (Window.partitionBy("source_no", "_bucket").orderBy("_order", "doc_id", "size")
                 .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    # At most ORDER_BUCKETS rows and one per source.
    placed = (rows.withColumn("_upto", F.sum("size").over(in_bucket))
              .join(F.broadcast(before), ["source_no", "_bucket"])
              .withColumn("_start", F.col("_before") + F.col("_upto") - F.col("size")))

    def copy(turn: int):
        start = F.col("_start") + turn * F.col("source_size")
        left = F.greatest(F.lit(0), F.least("size", F.col("draw") - start))
        nearer = F.when(2 * left >= F.col("size"), F.col("size")).otherwise(0)
        words = F.when(F.lit(cut) & (F.col("size") * CUT_PART > F.col("source_size")), left).otherwise(nearer)
        shard = F.size(F.filter("shard_ends", lambda end: end <= F.floor(start / F.col("block_words"))))
        return F.struct(shard.alias("shard"), words.cast("bigint").alias("words"))

    return (placed.withColumn("copies", F.array(*[copy(t) for t in range(MAX_REPEATS)]))
            .withColumn("taken", F.aggregate("copies", F.lit(0).cast("bigint"),
                                             lambda total, c: total + c["words"]))
            .select(*sized.columns, "source_size", "target", "taken", "copies"))


def mixed_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The mix itself: documents repeated or left out as drawn, in shuffled order.

    Returns the columns of ``docs``.  A document drawn twice stands there
    twice, and always with its whole text.
    Documents without words have nothing to draw and are left out.  Every
    partition, and so every file written, holds rows of one output shard in
    shuffled order; a shard has as many partitions as its share of Spark's
    shuffle partitions, rounded up, and they follow each other.
    """
    sized = docs.select("doc_id", "source", word_count().alias("size"),
                        F.struct(*docs.columns).alias("document"))
    copies = (with_draws(spark, sized, cut=False).select("*", F.posexplode("copies").alias("turn", "copy"))
              .where("copy.words > 0")
              .withColumn("place", F.xxhash64("doc_id", "document.text", "turn", F.lit(SEED))))
    parts = -(-int(spark.conf.get("spark.sql.shuffle.partitions")) // OUTPUT_SHARDS)
    part = F.col("copy.shard") * parts + F.pmod("place", F.lit(parts))
    return (copies.select("document", "place", part.cast("int").alias("part"))
            .repartitionById(OUTPUT_SHARDS * parts, "part").sortWithinPartitions("place")
            .select("document.*"))


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """Per document of a data folder: its size, its source's size and target, words taken.

    ``copies`` has the output shard and the words taken for each time it is drawn.
    A null text has no words.  Null sources count as one source, the last.
    Rows that repeat a doc_id are drawn on their own.
    """
    sized = staged(spark, documents(spark, root).select("doc_id", "source", word_count().alias("size")),
                   "document_words")
    return with_draws(spark, sized).select("doc_id", "size", "source_size", "target", "taken",
                                           F.filter("copies", lambda c: c["words"] > 0).alias("copies"))
