"""Merkle manifest, byte-level BPE and spelling variants against plain Python, on rows made up here."""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from barflow.llm import byte_bpe, merkle, spelling

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, hash string, rank int"


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def coded(value) -> str:
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def leaf_of(row, text=None) -> str:
    return sha(*map(coded, (row[0], row[3], row[2], row[4], text or row[1])))


def tree_of(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root over the leaves, and per leaf the hashes before and after it in each run."""
    level, paths = [(h, [i]) for i, h in enumerate(leaves)], [[] for _ in leaves]
    while len(level) > 1:
        runs = [level[i:i + 16] for i in range(0, len(level), 16)]
        for run in runs:
            for at, (_, below) in enumerate(run):
                sides = tuple("".join(h for h, _ in part) for part in (run[:at], run[at + 1:]))
                for leaf in below:
                    paths[leaf].append(sides)
        level = [(sha(*(h for h, _ in run)), [leaf for _, below in run for leaf in below]) for run in runs]
    return level[0][0], paths


@pytest.mark.parametrize("levels", [1, 3])
def test_manifest_equals_a_plain_tree(spark, monkeypatch, levels):
    # Blocks of one level need several rounds of blocks for the same tree.
    monkeypatch.setattr(merkle, "LEVELS", levels)
    rows = [(i, f"Text {i}", "en", "large", 7, "x", 1) for i in range(300)]
    rows += [(1000 + i, None if i == 3 else "É" * i, None, f"s{i % 17}", None, "x", 1) for i in range(40)]
    rows += [(None, "no id", "en", None, 5, "x", 1), (2000, "", "de", None, 0, "x", 1), (2001, "one", "de", "", 3, "x", 1)]
    rows += [rows[5]]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5).withColumn(
        "received_text", F.when(F.col("doc_id") == 7, "text 7").otherwise(F.col("text")))
    sources = sorted({r[3] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    subroots, paths = {}, []
    for source in sources:
        own = sorted((r for r in rows if r[3] == source), key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(r)))
        subroots[source], proofs = tree_of([leaf_of(r) for r in own])
        paths += [(r, p) for r, p in zip(own, proofs)]
    root, above = tree_of([subroots[s] for s in sources])
    wanted = sorted((str(r[0]), leaf_of(r), subroots[r[3]], root,
                     sha(*(a + b for a, b in p + above[sources.index(r[3])])), r[0] != 7) for r, p in paths)
    found = merkle.verified_documents(spark, docs).collect()
    assert sorted((str(r.doc_id), r.leaf, r.subroot, r.root, r.proof_sha256, r.verified) for r in found) == wanted
    assert all((r.folded_root == root) == r.verified for r in found)


def test_manifest_of_an_empty_table_is_empty(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert merkle.verified_documents(spark, docs, "text").count() == 0


def test_ids_equal_the_library_and_decode_to_the_text(spark):
    ranks = byte_bpe.read_ranks(byte_bpe.rank_file())
    rng = np.random.default_rng(3)
    alphabet = np.array(list("ab 'st\n\t 1é。漢.! ") + ["🙂", "'ll", "  ", "\x1c"])
    texts = ["".join(rng.choice(alphabet, n)) for n in (0, 1, 63, 64, 65, 500, 3000)]
    texts += ["w" * 700, "word " * 90, " " * 300 + "x", "''s" * 100, None, "", "a <|endoftext|> b", "same", "same"]
    docs = spark.createDataFrame([(i, t, i, "k") for i, t in enumerate(texts)] + [(None, "no id", 1, "k")],
                                 "doc_id bigint, text string, row bigint, ids string")
    # Chunks far smaller than usual, so that most texts here are cut and joined again.
    coded = byte_bpe.decode_ids(byte_bpe.encode_documents(spark, docs, ranks, chunk=64, overlap=16), ranks)
    rows = {r.doc_id: r for r in coded.collect()}
    assert len(rows) == len(texts) + 1
    encoder = byte_bpe.TextEncoder(ranks).bpe
    for i, text in enumerate(texts):
        assert np.frombuffer(rows[i].ids, dtype="<u4").tolist() == encoder.encode_ordinary(text or ""), text
        assert bytes(rows[i].decoded) == (text or "").encode()


def test_white_space_beyond_the_splitter_is_encoded():
    encoder = byte_bpe.TextEncoder(byte_bpe.read_ranks(byte_bpe.rank_file()), {"<|end|>": 50256})
    gap = encoder.encode(" " * 2_000_000 + "x<|end|>")
    one = encoder.bpe.encode_ordinary
    assert np.frombuffer(gap, dtype="<u4").tolist()[-2:] == [*one(" x"), 50256]


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_near_words_and_forms_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    words = {"".join(rng.choice(list("abé"), rng.integers(4, 7))): int(5 ** rng.integers(1, 7)) for _ in range(400)}
    frame = spark.createDataFrame(list(words.items()), "word string, n bigint")
    forms, counts = {}, {}
    for w, n in words.items():
        others = sorted((-m, v) for v, m in words.items() if near(w, v))
        counts[w] = len(others)
        forms[w] = others[0][1] if others and -others[0][0] >= 5 * n else None
    rows = spelling.spelling_variants(spark, frame).collect()
    assert len(rows) == len(words) and any(forms[forms[w]] for w in words if forms[w])
    for r in rows:
        root = r.word
        while forms[root]:
            root = forms[root]
        assert (r.form, r.root, r.n, r.n_near, r.form_n) == (
            forms[r.word], root, words[r.word], counts[r.word], words.get(forms[r.word]))


def test_words_are_whole_runs_of_letters(spark):
    texts = ["Straße STRAßE straße, straße1straße", "É" * 6 + " " + "é" * 6, "short words only", None, "", "ab" * 40_000]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts * 2)], "doc_id bigint, text string, n int")
    found = {r.word: r.n for r in spelling.word_counts(docs, count=2).collect()}
    assert found == Counter({"straße": 10, "É" * 6: 2, "é" * 6: 2, "ab" * 40_000: 2})
    assert spelling.corpus_variants(spark, docs.limit(0)).count() == 0
