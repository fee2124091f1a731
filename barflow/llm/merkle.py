"""A hash manifest of a corpus that proves single documents.

Every document is a leaf, the hash of its fields.  The leaves of a source,
in order of their ids, are hashed in runs of ``FANOUT``; so are the results,
until one hash per source is left.  The hashes of the sources are joined in
the same way into the root of the corpus.  A document's proof holds the
other hashes of each run on its way up.

The base-16 digits of a leaf's rank name its place in the tree.  Grouping
the lowest digit away turns a run into one struct that holds its children.
Three digits are grouped away per block, so a block holds at most 4,096
leaves however large its source is; its hash is a leaf of the next, much
smaller tree.  Exploding the nested structs again gives the proofs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barflow.llm.tables import staged

FANOUT = 16
# Levels that are nested in one block.
LEVELS = 3
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def field_code(value: Column) -> Column:
    """A value as its byte count, a colon and its text; ``-`` for null."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf_hash(**changed: Column) -> Column:
    """The hash of a document's fields, of which some may be given as other columns."""
    return F.sha2(F.concat(*[field_code(changed.get(f, F.col(f))) for f in FIELDS]), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(proof, leaf, lambda node, run: F.sha2(F.concat(run["before"], node, run["after"]), 256))


def proof_hash(proof: Column) -> Column:
    """One hash for all hashes of a proof, from the lowest run to the highest and left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda run: F.concat(run["before"], run["after"])), ""), 256)


def _ranked(spark: SparkSession, rows: DataFrame, order: list[Column]) -> DataFrame:
    """``rows`` with their ``rank`` in their ``tree``, from 0, and the ``total`` of the tree.

    Rows are dealt out by ranges of the order, so a tree of any size is
    numbered by many tasks.
    """
    order = [F.col("tree"), *order]
    parts = staged(spark, rows.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "ranked_rows")
    tree = Window.partitionBy("tree")
    before = (parts.groupBy("tree", "part").agg(F.count("*").alias("own"))
              .select("tree", "part", F.sum("own").over(tree).alias("total"),
                      (F.sum("own").over(tree.orderBy("part")) - F.col("own")).alias("before")))
    place = F.row_number().over(Window.partitionBy("tree", "part").orderBy(*order[1:]))
    return (parts.withColumn("place", place).join(before, ["tree", "part"])
            .withColumn("rank", F.col("before") + F.col("place") - 1)
            .select(*rows.columns, "rank", "total"))


def _blocks(nodes: DataFrame) -> DataFrame:
    """Nest nodes (tree, rank, total, hash, item) in blocks.

    A block is a node of the next tree: its ``rank`` and ``total`` count
    blocks.  ``item`` holds its nested children, ``nodes`` the old total.
    """
    size = FANOUT ** LEVELS
    digits = [F.expr(f"cast(shiftright(rank, {4 * i}) & {FANOUT - 1} AS int) AS digit_{i}") for i in range(LEVELS)]
    # All levels group inside the partitions that this one exchange makes.
    rows = nodes.select("tree", F.expr(f"rank div {size}").alias("block"), *digits, "total", "hash", "item") \
        .repartition("tree", "block")
    for level in range(LEVELS):
        higher = ["tree", "block", *[f"digit_{i}" for i in range(level + 1, LEVELS)]]
        run = F.array_sort(F.collect_list(F.struct(F.col(f"digit_{level}").alias("digit"), "hash", "item")))
        rows = rows.groupBy(*higher).agg(F.first("total").alias("total"), run.alias("item")).withColumn(
            "hash", F.when(_is_hashed("total", level), F.sha2(F.array_join("item.hash", ""), 256))
            .otherwise(F.col("item")[0]["hash"]))
    return rows.select("tree", F.col("block").alias("rank"), F.expr(f"(total + {size - 1}) div {size}").alias("total"),
                       "hash", "item", F.col("total").alias("nodes"))


def _is_hashed(total: str, level: int) -> Column:
    """Whether more than one node is left below a level: only then are its runs hashed."""
    return F.col(total) > FANOUT ** level


def _opened(blocks: DataFrame) -> DataFrame:
    """The nodes nested in ``blocks``, with their ``path`` up: that of the block and the runs inside it."""
    rows = blocks.select("tree", "rank", "nodes", "item", "path", "top")
    for level in reversed(range(LEVELS)):
        rows = rows.select("tree", "rank", "nodes", "path", "top", F.col("item.hash").alias("hashes"),
                           F.posexplode("item").alias("at", "node"))
        run = F.struct(F.array_join(F.slice("hashes", F.lit(1), F.col("at")), "").alias("before"),
                       F.array_join(F.slice("hashes", F.col("at") + 2, F.lit(FANOUT)), "").alias("after"))
        rows = rows.select("tree", (F.col("rank") * FANOUT + F.col("node.digit")).alias("rank"), "nodes",
                           F.when(_is_hashed("nodes", level), F.concat(F.array(run), "path"))
                           .otherwise(F.col("path")).alias("path"), "top", F.col("node.item").alias("item"))
    return rows.drop("nodes")


def _paths(spark: SparkSession, blocks: DataFrame) -> DataFrame:
    """Per block its path to the top of its tree, and the hash there."""
    if blocks.where("total > 1").isEmpty():
        no_runs = F.array().cast("array<struct<before: string, after: string>>")
        return blocks.select("tree", "rank", no_runs.alias("path"), F.col("hash").alias("top"))
    upper = staged(spark, _blocks(blocks.withColumn("item", F.lit(0))), "manifest_blocks")
    return _opened(upper.join(_paths(spark, upper), ["tree", "rank"])).drop("item")


def corpus_proofs(spark: SparkSession, leaves: DataFrame) -> DataFrame:
    """Per leaf its proof and the roots of its source and of the corpus.

    ``leaves`` has doc_id, source and leaf; further columns stay.  The
    result adds ``proof`` (runs of hashes before and after the leaf's
    branch, lowest run first), ``subroot`` and ``root``.  Rows that repeat a
    doc_id are leaves of their own, in order of their hashes; null ids and
    the null source come first.  An empty table gives an empty result.
    """
    # Null sorts before every source, the empty one included.
    tree = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    nodes = leaves.select(tree.alias("tree"), F.col("leaf").alias("hash"), F.struct(*leaves.columns).alias("item"))
    blocks = staged(spark, _blocks(_ranked(spark, nodes, [F.col("item.doc_id"), F.col("hash")])), "manifest_blocks")
    paths = staged(spark, _paths(spark, blocks), "manifest_paths")

    sources = paths.where("rank = 0").select(F.lit("").alias("tree"), F.col("top").alias("hash"),
                                             F.col("tree").alias("item"))
    joined = staged(spark, _blocks(_ranked(spark, sources, [F.col("item")])), "manifest_blocks")
    above = (_opened(joined.join(_paths(spark, joined), ["tree", "rank"]))
             .select(F.col("item").alias("tree"), F.col("path").alias("above"), F.col("top").alias("root")))
    whole = paths.join(above, "tree").select("tree", "rank", F.concat("path", "above").alias("path"),
                                             F.struct(F.col("top").alias("subroot"), "root").alias("top"))
    return _opened(blocks.join(whole, ["tree", "rank"])).select("item.*", F.col("path").alias("proof"), "top.*")


def verified_documents(spark: SparkSession, docs: DataFrame, received: str = "received_text") -> DataFrame:
    """Check texts that were received against the manifest of ``docs``.

    ``received`` names the column with the received text.  Per document: its
    leaf, the roots, the hash of its proof, the root that follows from the
    received text, and whether that is the root of the corpus.
    """
    leaves = docs.select("doc_id", "source", leaf_hash().alias("leaf"),
                         leaf_hash(text=F.col(received)).alias("received_leaf"))
    return (corpus_proofs(spark, leaves)
            .select("doc_id", "leaf", "subroot", "root", proof_hash(F.col("proof")).alias("proof_sha256"),
                    folded(F.col("received_leaf"), F.col("proof")).alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
