"""Decoding, cleaning and auditing of bar messages on hand-built records."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from barflow.functions.messages import is_json_object, parse_bar
from barflow.operators.messages import (approx_distinct_bars, decode_messages, duplicate_report,
                                        drop_incomplete, kept_messages, latest_bars,
                                        quarantine_messages, sanity_violations)
from barflow.schemas import MESSAGE_SCHEMA

GOOD = '{"date": "2024-01-01 00:00:00", "open": 1.0, "high": 2.0, "low": 0.5, "close": 1.5, "volume": 10.0}'

# Invented payloads, one per case of dirty input, with the expected outcome.
CASES = [
    (GOOD, "kept"),
    (GOOD.replace("10.0", "45000000000"), "kept"),
    (GOOD.replace("10.0", "0"), "kept"),
    (GOOD.replace("10.0", "-1"), "kept"),
    (GOOD.replace("10.0", "Infinity"), "kept"),
    (GOOD[:-1] + ', "marketcap": "été 測試"}', "kept"),
    (GOOD.replace('"2024-01-01 00:00:00"', '"soon"'), "kept"),
    (GOOD.replace('"2024-01-01 00:00:00"', "17"), "kept"),
    ('{\n  "volume": 10,\n  "close": 1.5,\n  "low": 0.5,\n  "high": 2.0,\n  "open": 1.0,\n'
     '  "date": "2024-01-01 00:00:00"\n}', "kept"),
    (GOOD.replace("10.0", "null"), "missing"),
    (GOOD.replace(', "volume": 10.0', ""), "missing"),
    (GOOD.replace('"volume"', '"Volume"'), "missing"),
    (GOOD.replace("10.0", "NaN"), "nan"),
    (GOOD.replace("10.0", '"NaN"'), "nan"),
    (GOOD.replace("10.0", '"10"'), "missing"),
    (GOOD.replace("10.0", "true"), "missing"),
    (GOOD.replace('"2024-01-01 00:00:00"', "null"), "missing"),
    (GOOD[:-1], "unparseable"),
    (GOOD[:40], "unparseable"),
    ("[" + GOOD + "]", "unparseable"),
    (GOOD + "]", "unparseable"),
    (GOOD + "] and more", "unparseable"),
    (GOOD + "],[1", "unparseable"),
    (GOOD + "," + GOOD, "unparseable"),
    ("", "unparseable"),
    (None, "unparseable"),
]


def records(spark, payloads, topic="t"):
    ts = dt.datetime(2024, 1, 2)
    rows = [(None, None if p is None else bytearray(p.encode()), topic, 0, i, ts, 0)
            for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def test_decode_keeps_every_record_and_types_fields(spark):
    recs = records(spark, [c[0] for c in CASES])
    out = {r.offset: r for r in decode_messages(recs).collect()}
    assert len(out) == len(CASES)
    assert out[0].volume == 10.0 and out[0].date == "2024-01-01 00:00:00"
    assert out[1].volume == 45e9
    assert out[4].volume == float("inf")
    assert out[7].date == "17"
    assert out[8].open == 1.0
    assert out[14].volume is None and out[14].open == 1.0
    for i in (17, 18, 19, 20, 21):
        assert all(out[i][c] is None for c in ("date", "open", "high", "low", "close", "volume"))


def test_keep_rule_matches_each_case(spark):
    recs = records(spark, [c[0] for c in CASES])
    kept = {r.offset for r in kept_messages(recs).collect()}
    assert kept == {i for i, c in enumerate(CASES) if c[1] == "kept"}


def test_quarantine_reasons_and_counts(spark):
    recs = records(spark, [c[0] for c in CASES])
    q = {r.offset: r for r in quarantine_messages(recs).collect()}
    assert {i: r.reason for i, r in q.items()} == {
        i: c[1] for i, c in enumerate(CASES) if c[1] != "kept"}
    assert q[len(CASES) - 1].value is None and q[len(CASES) - 2].value == ""
    assert len(q) + kept_messages(recs).count() == len(CASES)


def test_invalid_utf8_becomes_replacement_character(spark):
    # Deliberately broken UTF-8, made up for the test.
    raw = bytearray(b'{"date": "\xe6\xb8')
    df = spark.createDataFrame([(None, raw, "t", 0, 0, dt.datetime(2024, 1, 1), 0)], MESSAGE_SCHEMA)
    assert quarantine_messages(df).first().value == '{"date": "�'


def test_one_parse_in_the_plan(spark):
    recs = records(spark, [GOOD])
    plan = kept_messages(recs)._jdf.queryExecution().executedPlan().toString()
    # Once for every payload; the other three only for dates that may not be text.
    assert plan.count("from_json") == 4


def test_duplicates_latest_copy_and_conflicts(spark):
    a = GOOD
    b = GOOD.replace("1.5", "1.6")
    c = GOOD.replace("2024-01-01 00:00:00", "2024-01-01 01:00:00")
    rows = [(None, bytearray(p.encode()), "t", part, off, dt.datetime(2024, 1, d), 0)
            for p, part, off, d in [(a, 0, 0, 1), (b, 1, 0, 3), (a, 0, 1, 3), (c, 0, 2, 1)]]
    recs = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    kept = kept_messages(recs, ["topic", "partition", "offset", "timestamp", "date"])
    rep = duplicate_report(kept).first()
    assert (rep.n_kept, rep.n_bars, rep.n_copies, rep.n_conflicts) == (4, 2, 2, 1)
    bars = {r.date: r for r in latest_bars(kept).collect()}
    # Same broker time: the higher partition wins.
    assert bars["2024-01-01 00:00:00"].close == 1.6 and bars["2024-01-01 00:00:00"].n_copies == 3
    assert approx_distinct_bars(kept).first().approx_bars == 2


def test_sanity_reasons(spark):
    bad = [GOOD.replace('"2024-01-01 00:00:00"', '"soon"'),
           GOOD.replace("10.0", "Infinity"),
           GOOD.replace("10.0", "-1"),
           GOOD.replace('"high": 2.0', '"high": 0.1'),
           GOOD.replace('"2024-01-01 00:00:00"', '"2024-02-30 00:00:00"').replace("10.0", "-Infinity"),
           GOOD]
    out = {r.offset: r.reasons for r in sanity_violations(kept_messages(records(spark, bad))).collect()}
    assert out == {0: ["bad_date"], 1: ["infinite"], 2: ["negative"], 3: ["range"],
                   4: ["bad_date", "infinite", "negative"]}


def test_drop_incomplete_on_decoded_rows(spark):
    df = spark.createDataFrame(
        [("d", 1.0, 2.0, 0.5, 1.5, 1.0), ("d", float("nan"), 2.0, 0.5, 1.5, 1.0),
         (None, 1.0, 2.0, 0.5, 1.5, 1.0), ("d", 1.0, 2.0, 0.5, 1.5, None)],
        "date string, open double, high double, low double, close double, volume double")
    assert drop_incomplete(df).count() == 1
    assert drop_incomplete(df.where(F.lit(False))).count() == 0


def test_date_text_compares_exactly(spark):
    # Made-up copies whose date texts differ only in case or spacing.
    base = GOOD
    variants = [base, base.replace("2024-01-01 00:00:00", "2024-01-01  00:00:00"),
                base.replace("2024-01-01 00:00:00", "2024-01-01 00:00:00 ")]
    kept = kept_messages(records(spark, variants + [base]), ["topic"])
    rep = duplicate_report(kept).first()
    assert (rep.n_kept, rep.n_bars, rep.n_copies) == (4, 3, 1)


def test_only_one_plain_object_with_a_text_date_is_a_bar(spark):
    # Payloads made up for the test.
    rest = '"open": 1, "high": 1, "low": 1, "close": 1, "volume": 1}'
    good = '{"date": "true", ' + rest
    payloads = [good, '{"date": true, ' + rest, '{"date": {"a": 1}, ' + rest, '{"date": [1], ' + rest,
                good + " tail", good + good, good + "," + good]
    df = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "i int, t string")
    rows = df.select("i", parse_bar(F.col("t")).alias("b"), is_json_object(F.col("t")).alias("one")).collect()
    rows = {r.i: r for r in rows}
    assert rows[0].b.date == "true"
    assert all(rows[i].b.date is None and rows[i].b.open == 1 and rows[i].one for i in (1, 2, 3))
    assert all(rows[i].b is None and not rows[i].one for i in (4, 5, 6))


def test_numeric_dates_keep_their_text(spark):
    texts = ["17.50", "1e3", "-0.0", "12345678901234567890123"]
    recs = records(spark, [GOOD.replace('"2024-01-01 00:00:00"', t) for t in texts])
    assert [r.date for r in decode_messages(recs).orderBy("offset").collect()] == texts
