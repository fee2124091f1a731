"""Near-duplicate documents: an exact similarity join on five-word shingles.

Two documents link when their sets of shingles have a Jaccard similarity of
at least 0.75.  Documents with equal sets are one node.

- Rare-first prefixes: the shingles of a node are ordered from rare to
  frequent, and two linked nodes must share one among the first quarter of
  each.  Only these prefixes are shuffled.
- Length, positional and suffix filters drop pairs that share a prefix
  shingle but cannot reach the similarity.
- Every node is first compared with one node of its size, and one of the next
  smaller size, for each of its prefix shingles: the one with the fewest rarer
  shingles.  Among near copies that is the one least changed, to which most
  others link if they link to any.  What that joins needs no further pairs
  among itself, so a large group of near copies costs few comparisons per copy.
  Pairs left over between different components are then compared, each at most
  once, until none is left that could join two components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barflow.llm.components import connected_components
from barflow.llm.tables import documents, id_and_text, rows_likely_with_ids, rows_with_ids, staged
from barflow.llm.words import mixed, text_slices, window_hashes, word_hashes

SHINGLE_WORDS = 5
# Similarity as a ratio of whole numbers, so that the limit itself is exact.
SHARED, UNION = 75, 100
# Counters of the shingle frequencies; shingles far above a counter's average are frequent.
FREQUENCY_BUCKETS = 1 << 20
# The counters are added up in so many slices, each in a task of its own.
FREQUENCY_SLICES = 64
# Classes of shingles in the suffix filter; larger sets have more shingles per class.
MOST_CLASSES = 1 << 15


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The set of shingle hashes of every text, sorted.

    A text with fewer words than a shingle has one shingle of all its words;
    one without words has none.
    """
    hashes, bounds = word_hashes(texts, fold_case=True)
    windows, first = window_hashes(hashes, bounds, SHINGLE_WORDS)
    ends = np.searchsorted(first, bounds)
    sets = []
    for i in range(len(texts)):
        words = bounds[i + 1] - bounds[i]
        if 0 < words < SHINGLE_WORDS:
            whole, _ = window_hashes(hashes[bounds[i]:bounds[i + 1]], np.array([0, words]), int(words))
            sets.append(mixed(whole + np.uint64(words)))
        else:
            sets.append(np.unique(windows[ends[i]:ends[i + 1]]))
    return sets


def set_hash(shingles: np.ndarray) -> int:
    """One number for a whole set, as a signed 64-bit value."""
    return int(mixed(shingles + np.uint64(1)).sum(dtype=np.uint64).astype(np.int64))


def set_profile(shingles: np.ndarray) -> bytes:
    """Bits that tell whether an odd number of shingles falls into each class.

    There are about four classes per shingle, a power of two, and at most ``MOST_CLASSES``.
    """
    classes = min(MOST_CLASSES, max(64, 1 << (4 * len(shingles)).bit_length()))
    counts = np.bincount((shingles % np.uint64(classes)).astype(np.int64), minlength=classes)
    return np.packbits((counts & 1).astype(np.uint8), bitorder="little").tobytes()


def profile_distances(a: list[bytes], b: list[bytes]) -> np.ndarray:
    """Per pair of profiles the classes that differ: at most the shingles that only one set has."""
    apart = np.zeros(len(a), dtype=np.int64)
    widths = np.array([(len(x), len(y)) for x, y in zip(a, b)], dtype=np.int64).reshape(-1, 2)
    for shape in np.unique(widths, axis=0):
        rows = np.flatnonzero((widths == shape).all(axis=1))
        x, y = (np.frombuffer(b"".join(side[i] for i in rows), dtype=np.uint8).reshape(len(rows), -1)
                for side in (a, b))
        # Classes of the finer profile that are one class of the other are added up.
        x, y = (np.bitwise_xor.reduce(p.reshape(len(rows), -1, shape.min()), axis=1) for p in (x, y))
        apart[rows] = np.bitwise_count(x ^ y).sum(axis=1, dtype=np.int64)
    return apart


def least_overlap(sizes):
    """Smallest number of shared shingles with which two sets of ``sizes`` in sum link."""
    return -(-(SHARED * sizes) // (SHARED + UNION))


def prefix_length(size: int) -> int:
    """Linked sets share a shingle among this many of the first ones of each."""
    return size - -(-SHARED * size // UNION) + 1


def describe_sets(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per document its set's size, node and profile; and per task the shingles' frequencies."""
    def summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(FREQUENCY_BUCKETS, dtype=np.int64)
        for batch in text_slices(batches):
            sets = shingle_sets(batch.column("text"))
            counts += np.bincount((np.concatenate(sets) % np.uint64(FREQUENCY_BUCKETS)).astype(np.int64),
                                  minlength=FREQUENCY_BUCKETS)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(map(len, sets), pa.int64()),
                 pa.array(map(set_hash, sets), pa.int64()), pa.array(map(set_profile, sets), pa.binary())],
                ["doc_id", "n_shingles", "node", "profile"])
        # The last rows of a task hold slices of its shingle frequencies instead.
        slices = [part.astype("<i8").tobytes() for part in np.split(counts, FREQUENCY_SLICES)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(FREQUENCY_SLICES), pa.int64()), pa.array([-1] * FREQUENCY_SLICES, pa.int64()),
             pa.nulls(FREQUENCY_SLICES, pa.int64()), pa.array(slices, pa.binary())],
            ["doc_id", "n_shingles", "node", "profile"])

    rows = staged(docs.sparkSession, id_and_text(docs).mapInArrow(
        summaries, "doc_id bigint, n_shingles bigint, node bigint, profile binary"), "shingle_sets")
    return (rows.where("n_shingles >= 0"),
            rows.where("n_shingles < 0").select(F.col("doc_id").alias("slice"), F.col("profile").alias("counts")))


def frequency_levels(counted: DataFrame, shingles: int) -> np.ndarray:
    """Per counter, how far above the average its shingles are: 0 to 255 in eighths of a doubling.

    ``counted`` has the counts of every task by slice, ``shingles`` is their sum.
    """
    average = max(1.0, shingles / FREQUENCY_BUCKETS)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                sums[part] = sums.get(part, 0) + np.frombuffer(counts.as_buffer(), dtype="<i8")
        levels = [np.clip(np.floor(8 * np.log2(np.maximum(c, 1) / average)), 0, 255).astype(np.uint8).tobytes()
                  for c in sums.values()]
        yield pa.RecordBatch.from_arrays([pa.array(sums, pa.int64()), pa.array(levels, pa.binary())],
                                         ["slice", "levels"])

    # The driver receives a byte per counter.
    rated = (counted.repartition(FREQUENCY_SLICES, "slice").mapInArrow(rate, "slice bigint, levels binary")
             .orderBy("slice").collect())
    return np.frombuffer(b"".join(r["levels"] for r in rated), dtype=np.uint8)


def prefixes(docs: DataFrame, levels: np.ndarray) -> DataFrame:
    """The prefix shingles of every node, in rare-first order.

    ``place`` is the shingle's position in the order.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in text_slices(batches):
            columns: list[list[np.ndarray]] = [[], [], [], []]
            for shingles in shingle_sets(batch.column("text")):
                node = set_hash(shingles)
                if not len(shingles) or node in seen:
                    continue
                seen.add(node)
                level = levels[(shingles % np.uint64(FREQUENCY_BUCKETS)).astype(np.int64)]
                order = np.sort(level.astype(np.uint64) << np.uint64(56) | shingles >> np.uint64(8))
                first = order[:prefix_length(len(shingles))].astype(np.int64)
                for column, values in zip(columns, (
                        first, np.arange(len(first), dtype=np.int32), np.full(len(first), node),
                        np.full(len(first), len(shingles), dtype=np.int32))):
                    column.append(values)
            if columns[0]:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in columns],
                                                 ["shingle", "place", "node", "size"])

    # A node's rows lie side by side and end alike, so they compress well when shuffled.
    return id_and_text(docs).mapInArrow(run, "shingle bigint, place int, node bigint, size int")


def may_link(a: str, b: str) -> Column:
    """Whether one shingle can be the first that two linked nodes share.

    Their other shared shingles then come after it in both, and what is left
    of the shorter rest must be enough.  Every link has such a shingle, in
    both prefixes, so a pair is found once or a few times, not once for each
    shingle that it shares.
    """
    size_a, size_b = F.col(f"{a}.size"), F.col(f"{b}.size")
    place_a, place_b = F.col(f"{a}.place"), F.col(f"{b}.place")
    needed = F.ceil(SHARED * (size_a + size_b) / (SHARED + UNION))
    length = UNION * F.least(size_a, size_b) >= SHARED * F.greatest(size_a, size_b)
    position = F.least(size_a - place_a, size_b - place_b) >= needed
    return length & position


def _within_suffix(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The pairs whose profiles are not already too far apart.

    Linked sets have few shingles that only one of them has, and every class
    in which their profiles differ has one.
    """
    kept = pairs.columns

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size_a").to_numpy() + batch.column("size_b").to_numpy()
            apart = profile_distances(batch.column("profile_a").to_pylist(), batch.column("profile_b").to_pylist())
            yield batch.select(kept).filter(pa.array(apart <= sizes - 2 * least_overlap(sizes)))

    def side(name: str) -> DataFrame:
        return nodes.select(F.col("node").alias(name), F.col("n_shingles").alias(f"size_{name}"),
                            F.col("profile").alias(f"profile_{name}"))

    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .select(*kept, "size_a", "size_b", "profile_a", "profile_b")
            .mapInArrow(near, ", ".join(f"{c} bigint" for c in kept)))


def candidate_pairs(spark: SparkSession, pairs: DataFrame, docs: DataFrame,
                    members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of ``pairs``, nodes a and b, that pass the suffix filter, and their nodes' texts."""
    # Most documents are in no pair; their profiles are dropped where they are read, not shuffled.
    # Spark would move a semi join ahead of that.
    likely = rows_likely_with_ids(members, _nodes_of(pairs), "node")
    known = staged(spark, likely.join(_nodes_of(pairs), "node").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("n_shingles"),
        F.max("profile").alias("profile")), "compared_nodes")
    near = staged(spark, _within_suffix(pairs, known), "compared_pairs")
    chosen = known.join(_nodes_of(near), "node", "left_semi").select("doc_id")

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            nodes = pa.array(map(set_hash, shingle_sets(batch.column("text"))), pa.int64())
            yield pa.RecordBatch.from_arrays([nodes, batch.column("text")], ["node", "text"])

    # Rows that repeat a doc_id may bring a node's text more than once.
    return near, staged(spark, rows_likely_with_ids(id_and_text(docs), chosen)
                        .mapInArrow(texts, "node bigint, text string"), "compared_texts")


def verified_links(spark: SparkSession, pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs of nodes (a, b) whose whole sets reach the similarity.

    Texts travel instead of sets: they take half the room.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text_a"):
            linked = []
            for x, y in zip(shingle_sets(batch.column("text_a")), shingle_sets(batch.column("text_b"))):
                shared = len(x) + len(y) - len(np.union1d(x, y))
                linked.append(UNION * shared >= SHARED * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    pairs = pairs.select("a", "b")
    needed = rows_likely_with_ids(texts, _nodes_of(pairs), "node")
    both = (pairs.join(needed.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
            .join(needed.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")
            .select("a", "b", "text_a", "text_b"))
    return staged(spark, both.mapInArrow(compare, "a bigint, b bigint").distinct(), "near_links")


def remaining_links(spark: SparkSession, pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The links among ``pairs`` (a, b, root_a, root_b) that their components need.

    Every component is compared with one other first, by one pair, then by
    ever more of the pairs between components that are still apart; pairs
    inside one component can't change anything and are dropped.
    """
    found, most = [], 1
    between = Window.partitionBy(F.greatest("root_a", "root_b")).orderBy(F.least("root_a", "root_b"), "a", "b")
    while True:
        apart = staged(spark, pairs.where("root_a != root_b").withColumn("turn", F.row_number().over(between)),
                       "open_pairs")
        if apart.isEmpty():
            return reduce(DataFrame.unionByName, found, apart.select("a", "b"))
        now, pairs = apart.where(F.col("turn") <= most), apart.where(F.col("turn") > most).drop("turn")
        found.append(verified_links(spark, now, texts))
        pairs = _with_joined_roots(spark, pairs, now.join(found[-1], ["a", "b"], "left_semi"))
        most *= 16


def _with_joined_roots(spark: SparkSession, pairs: DataFrame, linked: DataFrame) -> DataFrame:
    """``pairs`` with one root for most of the components that the ``linked`` pairs join.

    Every root follows its smallest neighbour, and that one's, so equal
    roots are connected; roots further apart stay apart until later.
    """
    ends = linked.select(F.col("root_a").alias("root"), F.col("root_b").alias("near"))
    ends = ends.unionByName(ends.select(F.col("near").alias("root"), F.col("root").alias("near")))
    step = ends.groupBy("root").agg(F.least("root", F.min("near")).alias("near"))
    onward = step.select(F.col("root").alias("near"), F.col("near").alias("further"))
    joined = staged(spark, step.join(onward, "near").select("root", "further"), "joined_roots")
    for side in ("root_a", "root_b"):
        pairs = (pairs.join(joined.withColumnRenamed("root", side), side, "left")
                 .withColumn(side, F.coalesce("further", side)).drop("further"))
    return pairs


def _nodes_of(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()


def near_duplicates(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Per document: n_shingles and component_id, the smallest doc_id it is linked with.

    Documents without words link with nothing.  Rows that repeat a doc_id
    are documents of their own with that id; a null doc_id never names a
    component unless all its documents have none.
    """
    members, frequencies = describe_sets(docs)
    shingles = members.agg(F.sum("n_shingles")).first()[0] or 0
    same = Window.partitionBy("shingle")
    by_size = same.orderBy("band")
    shared = staged(spark, (
        # Shuffled as plain columns: what is computed from them would take room on disk.
        prefixes(docs, frequency_levels(frequencies, shingles)).repartition("shingle")
        # Sets that can link are in the same band of sizes or in neighbouring ones.
        .select("shingle", F.struct("place", "size", "node").alias("entry"),
                F.floor(F.log("size") / math.log(UNION / SHARED)).cast("int").alias("band"))
        .withColumns({"hub": F.min("entry").over(by_size.rangeBetween(0, 0)),
                      "below": F.min("entry").over(by_size.rangeBetween(-1, -1)),
                      "last": F.max("entry.node").over(same), "first": F.min("entry.node").over(same)})
        .where("first != last")
        .select("shingle", "entry", *[F.when(may_link("entry", hub), F.col(f"{hub}.node")).alias(hub)
                                      for hub in ("hub", "below")])), "shared_shingles")
    hubs = staged(spark, shared.select(F.col("entry.node").alias("node"), F.explode(F.array("hub", "below")).alias("hub"))
                  .where("node != hub")
                  .select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b")).distinct(),
                  "hub_pairs")
    links = verified_links(spark, *candidate_pairs(spark, hubs, docs, members))
    # Two rounds place nearly all nodes; what they leave apart is only compared more often.
    star = connected_components(spark, links, rounds=2)
    roots = star.groupBy("node").agg(F.min("root").alias("root"))
    # Only shingles that still stand in more than one component can add a link between components.
    rooted = (shared.select("shingle", "entry", F.col("entry.node").alias("node")).join(roots, "node", "left")
              .withColumn("root", F.coalesce("root", "node"))
              .withColumns({"low": F.min("root").over(same), "high": F.max("root").over(same)})
              .where("low != high").select("shingle", "entry", "node", "root").distinct())
    # Nodes with the same open shingle before this one share that one first.
    before = F.lag("shingle").over(Window.partitionBy("node").orderBy("entry.place"))
    entries = staged(spark, rooted.select("shingle", "entry", "root", before.alias("before")), "open_shingles")
    left, right = (entries.select("shingle", F.col("root").alias(f"root_{side}"), F.col("entry").alias(entry),
                                  F.col("before").alias(f"before_{side}")) for side, entry in (("a", "x"), ("b", "y")))
    rest = (left.join(right, (left["shingle"] == right["shingle"]) & (F.col("x.node") < F.col("y.node"))
                      & (F.col("root_a") != F.col("root_b")) & may_link("x", "y")
                      & ~F.coalesce(F.col("before_a") == F.col("before_b"), F.lit(False)))
            .select(F.col("x.node").alias("a"), F.col("y.node").alias("b"), "root_a", "root_b").distinct()
            .join(hubs, ["a", "b"], "left_anti"))
    pairs, texts = candidate_pairs(spark, staged(spark, rest, "open_pairs"), docs, members)
    links = star.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(
        remaining_links(spark, pairs, texts))
    return _with_components(members, connected_components(spark, links))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents without near duplicates: of each component the smallest doc_id stays."""
    named = near_duplicates(spark, docs)
    return rows_with_ids(docs, named.where(F.col("doc_id").eqNullSafe(F.col("component_id"))))


def _with_components(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Name every document's component by its smallest doc_id."""
    placed = members.drop("profile").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    names = placed.where("n_shingles > 0").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    alone = placed.where("n_shingles = 0").withColumn("component_id", F.col("doc_id"))
    return (placed.where("n_shingles > 0").join(names, "root")
            .select("doc_id", "n_shingles", "component_id")
            .unionByName(alone.select("doc_id", "n_shingles", "component_id")))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate component of every document of a data folder."""
    return near_duplicates(spark, documents(spark, root))
