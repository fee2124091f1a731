"""Jobs over broker records of the bar topics.

Each job reads the records table of a data folder, decodes the JSON
payloads once, and either audits the records or prepares training rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.operators.features import (assemble_features, batch_readiness,
                                        batch_split_counts, with_keyed_split,
                                        with_random_split)
from barflow.operators.messages import (approx_distinct_bars, decode_messages,
                                        duplicate_report, kept_messages, latest_bars,
                                        quarantine_messages, sanity_violations)
from barflow.schemas import RECORD_ID
from barflow.session import job_dir, read_table, use_utc

HOT_TOPIC = "prices.znth_usd"


def records(spark: SparkSession, root: str) -> DataFrame:
    """The broker records table of a data folder."""
    use_utc(spark)
    return read_table(spark, root, "bar_messages")


def topic_kept(spark: SparkSession, root: str, topic: str = HOT_TOPIC,
               keep: list[str] | None = None) -> DataFrame:
    """Kept records of one topic; the topic filter reaches the Parquet scan."""
    recs = records(spark, root)
    if topic is not None:
        recs = recs.where(F.col("topic") == topic)
    return kept_messages(recs, keep)


def decode_bar_messages(spark: SparkSession, root: str) -> DataFrame:
    """Every record's payload as the six typed bar fields, nothing filtered."""
    return decode_messages(records(spark, root))


def drop_incomplete_bars(spark: SparkSession, root: str) -> DataFrame:
    """Decoded records whose six fields are present and whose numbers are not NaN."""
    return kept_messages(records(spark, root))


def quarantine_bad_messages(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write every dropped record with its reason to a dead-letter table and read it back."""
    out = out or job_dir(spark, "quarantine_bad_messages") + "/quarantine"
    quarantine_messages(records(spark, root)).write.parquet(out)
    return spark.read.parquet(out)


def duplicate_message_report(spark: SparkSession, root: str) -> DataFrame:
    """Per topic: how often producers resent bars and how many copies disagree."""
    return duplicate_report(kept_messages(records(spark, root), ["topic"]))


def clean_bars_from_messages(spark: SparkSession, root: str) -> DataFrame:
    """One bar per topic and date text; the copy with the latest broker time wins."""
    return latest_bars(kept_messages(records(spark, root), RECORD_ID + ["timestamp"]))


def bar_sanity_violations(spark: SparkSession, root: str) -> DataFrame:
    """Kept records that pass the completeness rule but make no sense as a bar."""
    return sanity_violations(kept_messages(records(spark, root)))


def approx_distinct_bars_per_topic(spark: SparkSession, root: str) -> DataFrame:
    """Per topic, a cheap estimate of the distinct bars the kept records cover."""
    return approx_distinct_bars(kept_messages(records(spark, root), ["topic"]))


def assemble_bar_features(spark: SparkSession, root: str) -> DataFrame:
    """Kept records as [open, high, low, volume] feature arrays and the close label."""
    return assemble_features(kept_messages(records(spark, root)), keep=RECORD_ID, as_array=True)


def split_train_test_keyed(spark: SparkSession, root: str, seed: int = 42,
                           share: int = 80) -> DataFrame:
    """Kept records flagged by the seeded hash split of their bar date."""
    kept = kept_messages(records(spark, root))
    return with_keyed_split(kept, "date", seed, share).select(*RECORD_ID, "date", "is_train")


def split_train_test_random(spark: SparkSession, root: str, topic: str = HOT_TOPIC,
                            seed: int = 42, weights: tuple[float, float] = (0.8, 0.2)) -> DataFrame:
    """One topic's kept records flagged by a seeded random split."""
    kept = topic_kept(spark, root, topic).select(*RECORD_ID)
    return with_random_split(kept, weights, seed)


def micro_batch_split_counts(spark: SparkSession, root: str, topic: str = HOT_TOPIC,
                             seed: int = 42, share: int = 80) -> DataFrame:
    """Rows, training rows and test rows per ten-day replay batch of a topic."""
    return batch_split_counts(topic_kept(spark, root, topic, ["topic"]), seed, share)


def batch_readiness_report(spark: SparkSession, root: str, topic: str = HOT_TOPIC) -> DataFrame:
    """Per replay batch of a topic: empty, too small to train on, or ready."""
    return batch_readiness(micro_batch_split_counts(spark, root, topic))


# DuckDB statements of what the message jobs return, over a view named
# bar_messages.  A payload is one JSON object, or all six fields are null;
# a number field is a JSON number, or one of the quoted spellings of NaN
# and infinity the parser accepts, else null.
_SPECIAL_NUMBERS = "('NaN', 'Infinity', '+Infinity', '-Infinity', 'INF', '+INF', '-INF')"


def _number_sql(field: str) -> str:
    path = f"'$.{field}'"
    return (f"CASE WHEN json_type(s, {path}) IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') "
            f"THEN CAST(json_extract(s, {path}) AS DOUBLE) "
            f"WHEN json_type(s, {path}) = 'VARCHAR' AND json_extract_string(s, {path}) IN "
            f"{_SPECIAL_NUMBERS} THEN CAST(replace(replace(json_extract_string(s, {path}), 'INF', "
            f"'Infinity'), '+', '') AS DOUBLE) END AS {field}")


# The payload text when it is one JSON object, else null.
_OBJECT_TEXT = ("CASE WHEN json_valid({0}) THEN CASE WHEN json_type({0}) = 'OBJECT' THEN {0} END END")

DECODED_MESSAGES_SQL = f"""
WITH r AS (SELECT topic, "partition", "offset", decode(value) AS t FROM bar_messages),
p AS (SELECT *, {_OBJECT_TEXT.format("t")} AS s FROM r)
SELECT topic, "partition", "offset",
       CASE WHEN json_type(s, '$.date') <> 'NULL' THEN json_extract_string(s, '$.date') END AS date,
       {_number_sql("open")}, {_number_sql("high")}, {_number_sql("low")},
       {_number_sql("close")}, {_number_sql("volume")}
FROM p"""

_IS_NAN = "(NOT isfinite({0}) AND NOT isinf({0}))"
_COMPLETE = " AND ".join(
    ["date IS NOT NULL"] + [f"{c} IS NOT NULL AND NOT {_IS_NAN.format(c)}"
                            for c in ("open", "high", "low", "close", "volume")])

KEPT_MESSAGES_SQL = f"SELECT * FROM ({DECODED_MESSAGES_SQL}) WHERE {_COMPLETE}"

DROPPED_MESSAGES_SQL = f"""
WITH d AS ({DECODED_MESSAGES_SQL}),
r AS (SELECT topic, "partition", "offset", decode(value) AS value,
             {_OBJECT_TEXT.format("decode(value)")} IS NOT NULL AS obj
      FROM bar_messages)
SELECT d.topic, d."partition", d."offset", r.value,
       CASE WHEN NOT r.obj THEN 'unparseable'
            WHEN date IS NULL OR open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL
                 OR volume IS NULL THEN 'missing'
            ELSE 'nan' END AS reason
FROM d JOIN r USING (topic, "partition", "offset")
WHERE NOT coalesce({_COMPLETE}, false)"""

RESEND_REPORT_SQL = f"""
WITH b AS (SELECT topic, date, count(*) AS n,
                  count(DISTINCT {{'o': open, 'h': high, 'l': low, 'c': close, 'v': volume}}) AS k
           FROM ({KEPT_MESSAGES_SQL}) GROUP BY ALL)
SELECT topic, sum(n)::BIGINT AS n_kept, count(*)::BIGINT AS n_bars,
       (sum(n) - count(*))::BIGINT AS n_copies, count(*) FILTER (WHERE k > 1)::BIGINT AS n_conflicts
FROM b GROUP BY topic"""

LATEST_COPY_BARS_SQL = f"""
WITH k AS (SELECT k.*, m."timestamp" FROM ({KEPT_MESSAGES_SQL}) k
           JOIN bar_messages m USING (topic, "partition", "offset")),
r AS (SELECT *, row_number() OVER (PARTITION BY topic, date
                                   ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS rn,
             count(*) OVER (PARTITION BY topic, date) AS n_copies FROM k)
SELECT topic, date, open, high, low, close, volume, n_copies::BIGINT AS n_copies FROM r WHERE rn = 1"""

NONSENSE_BARS_SQL = f"""
WITH k AS ({KEPT_MESSAGES_SQL}),
f AS (SELECT topic, "partition", "offset", list_filter([
        CASE WHEN try_strptime(date, '%Y-%m-%d %H:%M:%S') IS NULL THEN 'bad_date' END,
        CASE WHEN isinf(open) OR isinf(high) OR isinf(low) OR isinf(close) OR isinf(volume)
             THEN 'infinite' END,
        CASE WHEN open < 0 OR high < 0 OR low < 0 OR close < 0 OR volume < 0 THEN 'negative' END,
        CASE WHEN high < low OR high < open OR high < close OR low > open OR low > close
             THEN 'range' END], lambda x: x IS NOT NULL) AS reasons FROM k)
SELECT * FROM f WHERE len(reasons) > 0"""

FEATURE_ROWS_SQL = f"""
SELECT topic, "partition", "offset", [open, high, low, volume] AS features, close AS label
FROM ({KEPT_MESSAGES_SQL})"""

HASH_SPLIT_SQL = f"""
SELECT topic, "partition", "offset", date,
       CAST(('0x' || substr(md5('42|' || date), 1, 8)) AS BIGINT) % 100 < 80 AS is_train
FROM ({KEPT_MESSAGES_SQL})"""

_HOT_BATCHES = f"""
SELECT floor((epoch_us(try_strptime(date, '%Y-%m-%d %H:%M:%S')) - epoch_us(TIMESTAMP '2025-01-01'))
             / 864000000000)::BIGINT AS batch,
       CAST(('0x' || substr(md5('42|' || date), 1, 8)) AS BIGINT) % 100 < 80 AS t
FROM ({KEPT_MESSAGES_SQL}) WHERE topic = 'prices.znth_usd'
  AND try_strptime(date, '%Y-%m-%d %H:%M:%S') IS NOT NULL"""

REPLAY_BATCH_COUNTS_SQL = f"""
SELECT batch, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE t)::BIGINT AS n_train,
       count(*) FILTER (WHERE NOT t)::BIGINT AS n_test
FROM ({_HOT_BATCHES}) GROUP BY batch"""

REPLAY_READINESS_SQL = f"""
WITH c AS ({REPLAY_BATCH_COUNTS_SQL}),
ids AS (SELECT unnest(range(min(batch), max(batch) + 1)) AS batch FROM c HAVING count(*) > 0),
f AS (SELECT ids.batch, coalesce(n_rows, 0)::BIGINT AS n_rows, coalesce(n_train, 0)::BIGINT AS n_train,
             coalesce(n_test, 0)::BIGINT AS n_test FROM ids LEFT JOIN c USING (batch))
SELECT *, CASE WHEN n_rows = 0 THEN 'empty' WHEN n_train < 2 OR n_test < 1 THEN 'too_small'
               ELSE 'ready' END AS status
FROM f"""

LANDED_RECORDS_SQL = """
SELECT topic, "partition", "offset", timezone('UTC', "timestamp") AS "timestamp", decode(value) AS value
FROM bar_messages"""
