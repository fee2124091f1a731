"""Corpus operators on small rows made up here, odd ones included."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from barflow.llm import (exact_dedup, licenses, line_dedup, mixing, near_duplicates, packing, quality_rules,
                         resampling, sharding, toxicity)
from barflow.llm.words import word_hashes
from tests.conftest import columns_of_duck, data_dir, duck, rows_of_duck, rows_of_spark

PASSAGE = " ".join(f"p{i}" + "." * (i % 9 == 8) for i in range(70))
LONG = " ".join(f"w{i % 5000}" for i in range(60_000))
# Made-up texts: repeats, spacing variants, near copies, null, empty, very long.
TEXTS = [
    "The cat sat on the mat and looked at the dog.", "The  cat sat\non the mat and looked at the dog.",
    None, "", " ", LONG, "x", "x", "Some start here. " + PASSAGE + " And one end.",
    "Quite another start. " + PASSAGE + " With more words after it.",
    " ".join(f"n{i}" for i in range(100)), " ".join(f"n{i}" for i in range(99)) + " changed",
    "You are an IDIOT!! " * 12, "All rights reserved. CC-BY 4.0", "a\n\n b   c \t d<|endoftext|>é",
]
# Columns that no operator uses, with names that operators might use themselves.
ROWS = [(i, t, f"s{i % 3}" if i % 4 else None, 7, "k", "r") for i, t in enumerate(TEXTS)]
SCHEMA = "doc_id bigint, text string, source string, size int, key string, copies string"


@pytest.fixture(scope="module")
def docs(spark):
    # One row stands twice, one has no id.
    return spark.createDataFrame(ROWS + [ROWS[0], (None, "no id here", None, None, None, None)], SCHEMA)


def test_exact_copies_match_sql(spark):
    con = duck(data_dir("odd"))
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{data_dir('odd')}/documents.parquet'")
    found = exact_dedup.exact_copies(spark, data_dir("odd"))
    assert found.columns == columns_of_duck(con, exact_dedup.EXACT_COPIES_SQL)
    assert rows_of_spark(found) == rows_of_duck(con, exact_dedup.EXACT_COPIES_SQL)


def test_one_copy_stays(spark, docs):
    kept = exact_dedup.drop_copies(spark, docs)
    assert kept.columns == docs.columns
    ids = sorted(-1 if r.doc_id is None else r.doc_id for r in kept.collect())
    assert ids == [-1, 0, 2, 4, 5, 6, 8, 9, 10, 11, 12, 13, 14]


def test_shards_are_smallest_possible_and_numbered(spark, docs):
    sizes = [5, 1, 9, 2, 2, 7, 3]
    ends = sharding.contiguous_cuts(sizes, 3)
    assert max(sum(sizes[a:b]) for a, b in zip([0, *ends], ends)) == 12
    rows = sharding.assign_shards(spark, docs, 4).collect()
    assert len(rows) == len(TEXTS) + 2
    for shard in {r.shard for r in rows}:
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_mix_reaches_targets(spark, docs):
    assert mixing.target_sizes([10, 10, 10], [5, 2, 1]) == pytest.approx([20, 50 / 3, 25 / 3])
    parts = mixing.split_quotas(np.array([100, 7, 0]), 6, np.random.default_rng(1))
    assert parts.sum(axis=0).tolist() == [100, 7, 0] and set(parts.sum(axis=1)) <= {17, 18}
    sized = docs.select("doc_id", "source", F.regexp_count("text", F.lit(r"\S+")).cast("bigint").alias("size")) \
        .fillna(0, ["size"])
    rows = mixing.with_draws(spark, sized).collect()
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1
        assert all(r.taken <= 2 * r.size for r in own)
    mixed = mixing.mixed_documents(spark, docs)
    assert mixed.columns == docs.columns
    found = mixed.collect()
    assert {r.text for r in found} <= {*TEXTS, "no id here"}
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        words = sum(len(r.text.split()) for r in found if r.source == source)
        assert 2 * abs(words - own[0].target) <= max(r.size for r in own) + 1


def test_last_document_drawn_is_whole_unless_it_is_a_large_part(spark):
    sized = spark.range(301).selectExpr("id AS doc_id", "'many' AS source", "7L AS size")
    rows = mixing.with_draws(spark, sized).collect()
    assert all(r.taken in (7, 14) for r in rows)
    assert abs(sum(r.taken for r in rows) - rows[0].target) <= 4
    few = mixing.with_draws(spark, sized.limit(3)).collect()
    assert sum(r.taken for r in few) == round(few[0].target)


def test_partitions_of_the_mix_follow_the_output_shards(spark):
    root = data_dir("sf0.01")
    planned, written = Counter(), Counter()
    assert all(sum(c.words for c in r.copies) == r.taken for r in mixing.document_mix(spark, root).collect())
    docs = spark.read.parquet(f"{root}/documents.parquet")
    sized = docs.select("doc_id", "source", mixing.word_count().alias("size"))
    for row in mixing.with_draws(spark, sized, cut=False).collect():
        for copy in filter(lambda c: c.words, row.copies):
            planned[copy.shard] += copy.words
    mix = mixing.mixed_documents(spark, docs)
    parts = mix.rdd.getNumPartitions() // mixing.OUTPUT_SHARDS
    for row in mix.select(F.spark_partition_id().alias("part"), mixing.word_count().alias("n")).collect():
        written[row.part // parts] += row.n
    assert written == planned and len(planned) == mixing.OUTPUT_SHARDS


def test_packed_pieces_give_the_texts_back(spark, docs):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(packing.tokenizer_path())
    rows = packing.pack_documents(spark, docs, packing.tokenizer_path(), keep_ids=True).collect()
    for i, text in enumerate(TEXTS[1:], start=1):
        pieces = sorted((r.start, r.ids) for r in rows if r.doc_id == i)
        ids = np.frombuffer(b"".join(bytes(p) for _, p in pieces), dtype="<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
    for sequence in {r.sequence_id for r in rows}:
        at = 0
        for r in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 2048


def _links(rows):
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    names = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    names[a] = names[b] = min(names[a], names[b])
    return {i: (len(sets[i]), names[i]) for i in sets}


def test_near_duplicates_match_brute_force(spark, docs):
    rows = near_duplicates.near_duplicates(spark, docs.where("doc_id IS NOT NULL")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == _links(enumerate(TEXTS))


def test_repeated_passage_goes_from_the_later_document(spark, docs):
    rows = {r.doc_id: r for r in line_dedup.drop_repeated_passages(spark, docs).collect()}
    assert rows[8].n_removed == 0 and rows[8].text == TEXTS[8]
    assert rows[9].n_removed == 70 and rows[9].text == "Quite another start. With more words after it."


def test_shortest_passages_without_sentence_ends_are_found(spark):
    texts = []
    for i in range(60):
        passage = " ".join(f"p{i}x{k}" for k in range(50))
        texts += [f"{side}{i} {passage} {i}{side}" for side in ("left", "right")]
    rows = line_dedup.drop_repeated_passages(
        spark, spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    assert [r.n_removed for r in sorted(rows)] == [0, 50] * 60


def test_short_sentences_in_another_order_stay(spark):
    parts = [" ".join(f"s{i}x{k}" for k in range(16)) for i in range(4)]
    texts = [" apart ".join(parts), " ".join(reversed(parts))]
    rows = line_dedup.drop_repeated_passages(
        spark, spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    assert [r.text for r in sorted(rows)] == texts


def test_every_passage_finds_the_first_document_that_has_it(spark):
    # Made-up words with many short and long repeats, in texts and across them.
    rng = np.random.default_rng(3)
    parts = [[f"s{i}x{k}" for k in range(n)] for i, n in enumerate(rng.integers(5, 70, 40))]
    texts = [[w for i in rng.integers(0, 40, rng.integers(1, 12)) for w in parts[i]] for _ in range(150)]
    # The first text has one sentence of a passage; the last two share all of it, one of them twice.
    passage = [f"q{k}" for k in range(52)]
    texts += [passage[a:a + 16] + [f"r{a}"] for a in range(0, 37)]
    texts += [["b", *passage, "c"], ["d", *passage, "e", *passage, "f"], ["loop"] * 200]
    seen, expected = set(), []
    for words in texts:
        covered = set()
        for i in range(len(words) - 49):
            if (run := tuple(words[i:i + 50])) in seen:
                covered.update(range(i, i + 50))
            seen.add(run)
        expected.append([w for i, w in enumerate(words) if i not in covered])
    rows = line_dedup.drop_repeated_passages(spark, spark.createDataFrame(
        [(i, " ".join(words)) for i, words in enumerate(texts)], "doc_id bigint, text string")).collect()
    assert [r.text.split() for r in sorted(rows)] == expected
    assert expected[-2] == ["d", "e", "f"] and expected[-1] == ["loop"]


def test_licences(spark, docs):
    rows = {r.doc_id: r for r in licenses.scan_licenses(docs).collect()}
    found = rows[13]
    assert (found.n_words, found.n_base, found.first_word, found.last_word) == (7, 2, 0, 3)
    assert found.base_labels == "cc-by,reserved" and found.score == 1.0
    assert rows[2].n_words == 0 and rows[2].first_word is None
    assert licenses.evaluate_expression("MIT OR (GPL-3.0 AND BSD-3-Clause)") == \
        (["mit", "gpl-3.0", "bsd-3-clause"], 0.1)
    assert licenses.evaluate_expression("(MIT") is None


def test_quality_counts_and_verdict(spark, docs):
    rows = {r.doc_id: r for r in quality_rules.judge_quality(spark, docs).collect()}
    words = TEXTS[12].split()
    windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    covered = {i + k for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for k in range(5)}
    assert (rows[12].n_words, rows[12].n_repeat_words) == (len(words), len(covered))
    assert rows[12].base_failed and not rows[12].kept and not rows[3].kept and rows[10].kept


def test_held_out_toxicity_and_resampling(spark):
    root = data_dir("sf0.01")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    rows = toxicity.document_toxicity(spark, root).where("held_out").join(labels, "doc_id").collect()
    caught = [r.toxic for r in rows if r.predicted]
    assert sum(caught) >= 0.6 * sum(r.toxic for r in rows) and sum(caught) >= 0.9 * len(caught)
    rows = resampling.resampled_documents(spark, root).join(labels, "doc_id").collect()
    good = [r.kept for r in rows if r.quality == 1]
    assert sum(good) >= 0.98 * len(good)
    assert sum(r.kept for r in rows if r.quality == 0) <= 0.2 * sum(r.quality == 0 for r in rows)


def test_toxicity_learns_from_few_labels(spark, docs):
    few = spark.createDataFrame([(12, 1, 1), (10, 1, 0)], "doc_id bigint, quality int, toxic int")
    assert not {10, 12} & {r.doc_id for r in docs.select("doc_id").where(toxicity.held_out()).collect()}
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(spark, docs, few).collect()}
    assert len(scores) == len(TEXTS) + 1 and all(0 <= s <= 1 for s in scores.values())


def test_empty_tables(spark, docs):
    none, labels = docs.limit(0), spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    for result in (exact_dedup.label_copies(spark, none), sharding.assign_shards(spark, none),
                   mixing.mixed_documents(spark, none), licenses.scan_licenses(none),
                   packing.pack_documents(spark, none, packing.tokenizer_path()),
                   near_duplicates.near_duplicates(spark, none), line_dedup.drop_repeated_passages(spark, none),
                   quality_rules.judge_quality(spark, none), resampling.resample(spark, none, labels),
                   toxicity.score_toxicity(spark, none, labels)):
        assert result.count() == 0


def test_words_hash_alike_in_any_text():
    hashes, bounds = word_hashes(pa.array(["a b\tc", None, "é c  A b"]), fold_case=True)
    assert bounds.tolist() == [0, 3, 3, 7]
    assert hashes[2] == hashes[4] and hashes[0] == hashes[5] and len(set(hashes.tolist())) == 4


def test_many_near_copies_cost_few_pairs(spark, monkeypatch):
    # 1,000 made-up copies of one text, most too far from one another to link, all of them different.
    rng, base = np.random.default_rng(2), [f"b{i}" for i in range(300)]
    texts = []
    for i in range(1_000):
        words = list(base)
        for at in rng.choice(300, rng.integers(1, 25), replace=False):
            words[at] = f"x{i}-{at}"
        texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    pairs, staged = [], near_duplicates.staged

    def counted(session, rows, job):
        table = staged(session, rows, job)
        if job in ("hub_pairs", "open_pairs"):
            pairs.append(table.count())
        return table

    monkeypatch.setattr(near_duplicates, "staged", counted)
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(spark, docs).collect()}
    sets = near_duplicates.shingle_sets(pa.array(texts))
    wanted = list(range(1_000))
    for i in range(1_000):
        for j in range(i):
            if wanted[i] != wanted[j]:
                shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 100 * shared >= 75 * (len(sets[i]) + len(sets[j]) - shared):
                    old, new = max(wanted[i], wanted[j]), min(wanted[i], wanted[j])
                    wanted = [new if root == old else root for root in wanted]
    assert [found[i] for i in range(1_000)] == wanted
    assert 2 < len(set(wanted)) < 900 and sum(pairs) < 20_000


def test_profiles_never_overstate_how_far_sets_are_apart():
    rng = np.random.default_rng(5)
    for size in (1, 40, 900, 30_000):
        a = np.unique(rng.integers(0, 1 << 63, size, dtype=np.uint64))
        b = np.unique(np.append(a[size // 5:], rng.integers(0, 1 << 63, size // 2, dtype=np.uint64)))
        profiles = [near_duplicates.set_profile(x) for x in (a, b)]
        far, same = near_duplicates.profile_distances(profiles, [profiles[1], profiles[1]])
        assert same == 0 and far <= len(np.setxor1d(a, b))


def test_near_duplicates_shuffle_only_plain_columns_of_shingles(spark, docs, monkeypatch, capsys):
    plans, staged = {}, near_duplicates.staged

    def explained(session, df, name):
        df.explain()
        plans[name] = capsys.readouterr().out
        return staged(session, df, name)

    monkeypatch.setattr(near_duplicates, "staged", explained)
    near_duplicates.near_duplicates(spark, docs)
    _, shuffled = plans["shared_shingles"].split("Exchange hashpartitioning(shingle")
    assert "MapInArrow" in shuffled and "struct(" not in shuffled


def test_documents_in_no_pair_are_not_shuffled_to_find_near_duplicates(spark, monkeypatch, capsys):
    members = spark.createDataFrame([(1, 9, 10, b"a"), (2, 9, 10, b"a"), (None, 9, 11, b"b"), (4, 9, 12, b"c")],
                                    "doc_id long, n_shingles long, node long, profile binary")
    found = {}

    def explained(session, df, name):
        df.explain()
        found[name] = capsys.readouterr().out, df.collect()
        return df

    monkeypatch.setattr(near_duplicates, "staged", explained)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as if the pairs were many
    try:
        near_duplicates.candidate_pairs(spark, spark.createDataFrame([(10, 11)], "a long, b long"),
                                        spark.createDataFrame([], "doc_id long, text string"), members)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    plan, nodes = found["compared_nodes"]
    assert "_marks" in plan.split("Exchange hashpartitioning(node")[1]
    assert sorted(map(tuple, nodes)) == [(10, 1, 9, b"a"), (11, None, 9, b"b")]
