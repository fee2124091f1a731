"""Byte-level BPE: texts to token ids and back.

A vocabulary is a table of byte strings and their ranks.  A text is first
cut into pre-tokens by ``SPLIT``; the bytes of each are then merged by rank.
Where a pre-token ends depends only on the text after its start, so two runs
over the same text that share one boundary share all later ones.

Texts of more than ``CHUNK`` characters therefore don't have to be read from
the start: overlapping chunks are pre-tokenised side by side, neighbours are
cut at the first boundary that both found, and the pieces in between are
encoded on their own.  A chunk that shares no boundary with the one before
it, such as one inside a very long word, joins that one's piece.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barflow.llm.tables import documents, staged, text_or_empty
from barflow.llm.words import text_slices

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Characters of a chunk, and those after it in which it must meet the next one.
CHUNK, OVERLAP = 1 << 16, 1 << 10


def rank_file(name: str = "byte_bpe_multi_50k.tiktoken") -> str:
    """A file of ranks in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_ranks(path: str) -> dict[bytes, int]:
    """The ranks of a file with lines of a base64 token and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class TextEncoder:
    """Token ids of single texts as little-endian unsigned 32-bit numbers.

    ``special`` tokens are found in a text before anything else.
    """

    def __init__(self, ranks: dict[bytes, int], special: dict[str, int] | None = None):
        self.special = special or {}
        self.bpe = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks,
                                     special_tokens=self.special)

    def encode(self, text: str) -> bytes:
        try:
            ids = self.bpe.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # a run of white space that is too long for the library's splitter
            ids = [i for part in self._parts(text) for i in part]
        return np.asarray(ids, dtype="<u4").tobytes()

    def _parts(self, text: str) -> Iterator[list[int]]:
        names = "|".join(map(regex.escape, self.special)) or r"(?!)"
        for part in regex.split(f"({names})", text):
            if part in self.special:
                yield [self.special[part]]
            else:
                yield from (self.bpe._encode_single_piece(m[0]) for m in regex.finditer(SPLIT, part))


@lru_cache(maxsize=1)
def _encoder(ranks: frozenset) -> TextEncoder:
    """The worker's encoder; tasks that follow use it again."""
    return TextEncoder(dict(ranks))


def boundaries(text: str, at_end: bool) -> np.ndarray:
    """Where pre-tokens end after a character that isn't white space.

    Only there both sides are split as in the whole text.  The end of
    ``text`` counts only if it is the end of the document.
    """
    ends = [m.end() for m in regex.finditer(SPLIT, text) if not m[0][-1].isspace()]
    return np.array([e for e in ends if at_end or e < len(text)], dtype=np.int32)


def _chunks(docs: DataFrame, size: int, overlap: int) -> DataFrame:
    """Overlapping chunks (row, chunk, text) with the boundaries in the overlaps at both ends."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            for row, text in zip(batch.column("row").to_pylist(), batch.column("text").to_pylist()):
                for chunk, at in enumerate(range(0, len(text), size)):
                    own = text[at:at + size + overlap]
                    ends = boundaries(own, at + len(own) == len(text))
                    head, tail = ends[ends < overlap], ends[ends >= size] - size
                    yield pa.RecordBatch.from_pylist(
                        [{"row": row, "chunk": chunk, "text": own, "head": head, "tail": tail}],
                        schema=schema)

    schema = pa.schema([("row", pa.int64()), ("chunk", pa.int32()), ("text", pa.string()),
                        ("head", pa.list_(pa.int32())), ("tail", pa.list_(pa.int32()))])
    return docs.select("row", "text").mapInArrow(
        run, "row bigint, chunk int, text string, head array<int>, tail array<int>")


def _pieces(chunks: DataFrame, size: int) -> DataFrame:
    """Long texts as pieces (row, piece, text) that can be encoded on their own."""
    along = Window.partitionBy("row").orderBy("chunk")
    met = F.array_min(F.array_intersect(F.lag("tail").over(along), "head"))
    cuts = (chunks.select("row", "chunk", F.when(F.col("chunk") == 0, 0).otherwise(met).alias("cut"))
            .select("row", "chunk", "cut", F.count("cut").over(along).alias("piece"),
                    F.coalesce(F.lead("cut").over(along), F.lit(0)).alias("beyond")))
    first = F.coalesce("cut", F.lit(0))
    own = F.substring("text", first + 1, F.lit(size) + F.col("beyond") - first)
    return (chunks.select("row", "chunk", "text").join(cuts, ["row", "chunk"])
            .select("row", "piece", F.struct("chunk", own.alias("text")).alias("part"))
            .groupBy("row", "piece").agg(F.array_sort(F.collect_list("part")).alias("parts"))
            .select("row", "piece", F.array_join("parts.text", "").alias("text")))


def _with_ids(texts: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``ids`` in place of the last column, ``text``."""
    table, kept = frozenset(ranks.items()), texts.columns[:-1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(table)
        for batch in text_slices(batches):
            ids = pa.array([encoder.encode(t.as_py()) for t in batch.column("text")], pa.binary())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), ids], [*kept, "ids"])

    return texts.mapInArrow(run, ", ".join(f"{c} bigint" for c in kept) + ", ids binary")


def encode_documents(spark: SparkSession, docs: DataFrame, ranks: dict[bytes, int],
                     chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """Per document: doc_id and ``ids``, its whole text's ids as little-endian unsigned 32-bit numbers.

    A null text is an empty one and has no ids.  Every row gives one row,
    also where doc_id is null or repeated; an empty table gives none.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text_or_empty().alias("text"))
    is_long = F.char_length("text") > chunk
    short = _with_ids(texts.where(~is_long), ranks)
    long = staged(spark, texts.where(is_long).withColumn("row", F.monotonically_increasing_id()), "long_texts")
    pieces = _with_ids(_pieces(staged(spark, _chunks(long, chunk, overlap), "text_chunks"), chunk), ranks)
    whole = pieces.groupBy("row").agg(F.expr("listagg(ids) WITHIN GROUP (ORDER BY piece)").alias("ids"))
    return short.unionByName(long.select("row", "doc_id").join(whole, "row").select("doc_id", "ids"))


def decode_ids(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``encoded`` (doc_id, ids) with ``decoded``, the bytes of all its tokens in a row."""
    table = sorted(ranks, key=ranks.get)
    if [ranks[token] for token in table] != list(range(len(table))):
        raise ValueError("the ranks of a vocabulary must count up from 0")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "ids"):
            texts = [b"".join(map(table.__getitem__, np.frombuffer(i.as_buffer(), dtype="<u4").tolist()))
                     for i in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())],
                                             [*batch.schema.names, "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id bigint, ids binary, decoded binary")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Every document of a data folder encoded and decoded again: token count and digests of both."""
    ranks = read_ranks(rank_file())
    coded = decode_ids(encode_documents(spark, documents(spark, root), ranks), ranks)
    return coded.select("doc_id", F.expr("cast(octet_length(ids) / 4 AS bigint)").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
