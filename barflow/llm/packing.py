"""Packing tokenised documents into training sequences.

A document is the token ids of its text and one end-of-text id.  It is cut
into pieces of at most one sequence; the pieces are dealt at random into
groups of a few thousand, and each group is packed on its own by first-fit
decreasing.  A tournament tree over the free room of the open sequences
finds the first one that a piece fits into in logarithmic time.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.llm.byte_bpe import TextEncoder
from barflow.llm.tables import documents, id_and_text, staged
from barflow.llm.words import text_slices

SEQUENCE_TOKENS = 2_048
END_OF_TEXT = 1
# Pieces packed together; larger groups waste less room and take longer.
GROUP_PIECES = 2_048

PIECE = ("doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
         "ids binary")


@lru_cache(maxsize=1)
def _encoder(vocabulary: str) -> TextEncoder:
    """The worker's encoder for a tokenizer file; tasks that follow use it again."""
    return TextEncoder(*read_tokenizer(vocabulary))


def read_tokenizer(text: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """Ranks and added tokens of a byte-level BPE tokenizer in its JSON form.

    Its tokens write each byte as one printable character: Latin-1's own
    where that is printable, else one of those from U+0100 on.
    """
    tokenizer = json.loads(text)
    if tokenizer["pre_tokenizer"]["type"] != "ByteLevel" or tokenizer["pre_tokenizer"]["add_prefix_space"]:
        raise ValueError("not a byte-level tokenizer that takes texts as they are")
    printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    others = sorted(set(range(256)) - set(printable))
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    vocabulary = tokenizer["model"]["vocab"]
    merged = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in tokenizer["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError("the tokenizer merges in another order than that of its ids")
    added = {t["content"]: t["id"] for t in tokenizer["added_tokens"]}
    ranks = {bytes(map(byte_of.__getitem__, token)): i
             for token, i in vocabulary.items() if token not in added}
    return ranks, added


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def largest_id(tokenizer: str) -> int:
    """The largest id of a tokenizer file."""
    with open(tokenizer, encoding="utf-8") as f:
        ranks, added = read_tokenizer(f.read())
    return max(*ranks.values(), *added.values())


def token_pieces(docs: DataFrame, tokenizer: str, sequence: int = SEQUENCE_TOKENS,
                 id_type: str | None = None) -> DataFrame:
    """Tokenise documents and cut each into pieces of at most ``sequence`` ids.

    ``ids`` holds a piece's ids as numbers of ``id_type``, or null without one.
    """
    with open(tokenizer, encoding="utf-8") as f:
        vocabulary = f.read()
    schema = pa.schema([(name, pa.binary() if name == "ids" else pa.int64())
                        for name in ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids")])
    end = np.array([END_OF_TEXT], dtype="<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(vocabulary)
        for batch in text_slices(batches):
            rows: list[list] = [[] for _ in schema]
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.encode(text.as_py() or "") + end
                for at in range(0, len(ids), 4 * sequence):
                    piece = ids[at:at + 4 * sequence]
                    kept = np.frombuffer(piece, dtype="<u4").astype(id_type).tobytes() if id_type else None
                    for column, value in zip(rows, (doc_id, at // 4, len(piece) // 4, zlib.crc32(piece),
                                                    len(ids) // 4, kept)):
                        column.append(value)
            yield pa.RecordBatch.from_arrays([pa.array(c, type=f.type) for c, f in zip(rows, schema)],
                                             schema=schema)

    return id_and_text(docs).mapInArrow(run, PIECE)


def first_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """First-fit the lengths in the order given: bin and offset of each.

    ``room`` is a tournament tree: a leaf is a bin's free room, an inner
    node the larger room of its two children.
    """
    leaves = 1 << max(0, len(lengths) - 1).bit_length()
    room = [capacity] * (2 * leaves)
    bins, offsets = [], []
    for length in lengths:
        node = 1
        while node < leaves:
            node *= 2
            if room[node] < length:
                node += 1
        bins.append(node - leaves)
        offsets.append(capacity - room[node])
        room[node] -= length
        while node > 1:
            node //= 2
            larger = max(room[2 * node], room[2 * node + 1])
            if room[node] == larger:
                break
            room[node] = larger
    return bins, offsets


def pack_documents(spark: SparkSession, docs: DataFrame, tokenizer: str,
                   sequence: int = SEQUENCE_TOKENS, keep_ids: bool = False) -> DataFrame:
    """Pack all documents into sequences of at most ``sequence`` tokens.

    One row per piece: doc_id, start (ids of the document before it),
    length, ids_crc32, doc_tokens, sequence_id and offset in the sequence,
    plus ``ids``, little-endian unsigned 32-bit numbers, with ``keep_ids``.  A null or empty text is one end-of-text
    id; repeated rows are packed as documents of their own.
    """
    # On their way to their group, ids take two bytes each where the vocabulary allows it.
    id_type = ("<u2" if largest_id(tokenizer) < 1 << 16 else "<u4") if keep_ids else None
    pieces = staged(spark, token_pieces(docs, tokenizer, sequence, id_type), "token_pieces")
    groups = max(1, pieces.count() // GROUP_PIECES)
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"] + ["ids"] * keep_ids
    dealt = pieces.select(*columns, F.pmod(
        F.xxhash64("doc_id", "start", "ids_crc32", F.monotonically_increasing_id()),
        F.lit(groups)).alias("pack_group"))

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "doc_id", "start"], ascending=[False, True, True])
        bins, offsets = first_fit(rows["length"].tolist(), sequence)
        # A group never holds 2**32 pieces, so ids of different groups differ.
        rows["sequence_id"] = (int(rows["pack_group"].iloc[0]) << 32) + np.array(bins, dtype=np.int64)
        rows["offset"] = np.array(offsets, dtype=np.int64)
        if keep_ids:
            rows["ids"] = [np.frombuffer(i, dtype=id_type).astype("<u4").tobytes() for i in rows["ids"]]
        return rows.drop(columns="pack_group")

    schema = ("doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
              + "ids binary, " * keep_ids + "sequence_id bigint, offset bigint")
    return dealt.groupBy("pack_group").applyInPandas(pack, schema)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents of a data folder packed into sequences of 2,048 tokens."""
    return pack_documents(spark, documents(spark, root), tokenizer_path())
