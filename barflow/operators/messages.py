"""Decoding, cleaning and auditing of bar messages.

A bar message is one broker record whose ``value`` holds a UTF-8 JSON
object with the six bar fields.  Decoding parses the payload once with the
fixed bar schema; cleaning keeps a record when all six fields are present
and no number is NaN.  Everything here is a projection, a filter or a keyed
aggregation, so it works the same on a batch table and on a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.functions.messages import (BAR_TIME_FORMAT, has_missing_field, is_complete, is_json_object,
                                        parse_bar, payload_text, repaired_bar)
from barflow.schemas import BAR_FIELDS, PRICE_FIELDS, RECORD_ID

BAD_DATE, INFINITE, NEGATIVE, RANGE = "bad_date", "infinite", "negative", "range"


def decode_messages(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Parse each record's payload into the six typed bar fields, no filter.

    ``keep`` lists the record columns carried along (default: the record id).
    ``inline(array(...))`` flattens the parsed struct with a single parse, so a
    later filter on the fields does not re-parse the payload per field.
    """
    keep = list(RECORD_ID if keep is None else keep)
    parsed = parse_bar(F.col("value").cast("string"))
    return records.select(*keep, F.inline(F.array(parsed)))


def drop_incomplete(decoded: DataFrame) -> DataFrame:
    """Keep rows whose six bar fields are present and whose numbers are not NaN.

    Infinity, zero, negative numbers and nonsense date text pass; copies of a
    bar at different offsets all stay.
    """
    return decoded.where(is_complete())


def kept_messages(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Decode and clean in one step."""
    return drop_incomplete(decode_messages(records, keep))


def quarantine_messages(records: DataFrame) -> DataFrame:
    """Every record the cleaning drops, with its text and the reason.

    Reasons: ``unparseable`` (the payload is not one JSON object), else
    ``missing`` (a field is null), else ``nan``.
    """
    decoded = decode_messages(records, RECORD_ID + ["value"])
    dropped = decoded.where(~is_complete())
    text = payload_text("value")
    reason = (F.when(~is_json_object(F.col("value").cast("string")), "unparseable")
              .when(has_missing_field(), "missing")
              .otherwise("nan"))
    return dropped.select(*RECORD_ID, text.alias("value"), reason.alias("reason"))


def _prices() -> Column:
    return F.struct(*[F.col(c) for c in PRICE_FIELDS])


def duplicate_report(kept: DataFrame) -> DataFrame:
    """Per topic: kept records, distinct bars, resent copies and conflicting bars.

    The first aggregation is keyed by (topic, date), so a hot topic still
    spreads over its dates; a bar conflicts when its copies' smallest and
    largest value tuples differ, which needs no distinct aggregation.
    """
    per_bar = (kept.groupBy("topic", "date")
               .agg(F.count("*").alias("n"),
                    (F.min(_prices()) != F.max(_prices())).alias("conflict")))
    return (per_bar.groupBy("topic")
            .agg(F.sum("n").alias("n_kept"), F.count("*").alias("n_bars"),
                 F.count_if("conflict").alias("n_conflicts"))
            .select("topic", "n_kept", "n_bars",
                    (F.col("n_kept") - F.col("n_bars")).alias("n_copies"), "n_conflicts"))


def latest_bars(kept: DataFrame) -> DataFrame:
    """One bar per (topic, date text): the copy with the latest broker time wins.

    Ties go to the higher partition, then the higher offset.  ``max_by`` is
    a partial aggregate, so copies are combined before the shuffle.
    """
    order = F.struct("timestamp", "partition", "offset")
    return (kept.groupBy("topic", "date")
            .agg(F.max_by(_prices(), order).alias("bar"), F.count("*").alias("n_copies"))
            .select("topic", "date", *[F.col(f"bar.{c}").alias(c) for c in PRICE_FIELDS],
                    "n_copies"))


def recovered_bars(records: DataFrame) -> DataFrame:
    """The bars that only dropped records hold, per (topic, date text).

    A record counts when its payload is misspelt but whole.  The latest by
    broker time wins, ties as in ``latest_bars``.  Kept and repaired records
    meet in one aggregation, which also tells where an intact bar exists.
    """
    decoded = decode_messages(records, [*RECORD_ID, "timestamp", "value"])
    intact = is_complete()
    bar = F.when(intact, F.struct(*BAR_FIELDS)).otherwise(repaired_bar(F.col("value").cast("string")))
    found = decoded.select(*RECORD_ID, "timestamp", intact.alias("intact"), bar.alias("bar")).where("bar IS NOT NULL")
    latest = F.max_by(F.struct("bar", "partition", "offset"), F.struct("timestamp", "partition", "offset"))
    return (found.groupBy("topic", F.col("bar.date").alias("date"))
            .agg(latest.alias("latest"), F.max("intact").alias("intact")).where("NOT intact")
            .select("topic", "date", *[f"latest.bar.{c}" for c in PRICE_FIELDS], "latest.partition", "latest.offset"))


def sanity_reasons() -> Column:
    """Sorted names of the ways a complete bar makes no sense, possibly empty."""
    o, h, lo, c, v = (F.col(x) for x in PRICE_FIELDS)
    nums = [o, h, lo, c, v]
    infinite = None
    negative = None
    for x in nums:
        inf_x = F.abs(x) == F.lit(float("inf"))
        neg_x = x < 0
        infinite = inf_x if infinite is None else infinite | inf_x
        negative = neg_x if negative is None else negative | neg_x
    bad_range = (h < lo) | (h < o) | (h < c) | (lo > o) | (lo > c)
    bad_date = F.try_to_timestamp(F.col("date"), F.lit(BAR_TIME_FORMAT)).isNull()
    return F.array_compact(F.array(
        F.when(bad_date, F.lit(BAD_DATE)), F.when(infinite, F.lit(INFINITE)),
        F.when(negative, F.lit(NEGATIVE)), F.when(bad_range, F.lit(RANGE))))


def sanity_violations(kept: DataFrame) -> DataFrame:
    """Kept records whose values pass the completeness rule but are no bar."""
    return (kept.select(*RECORD_ID, sanity_reasons().alias("reasons"))
            .where(F.size("reasons") > 0))


def approx_distinct_bars(kept: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per topic, a HyperLogLog++ estimate of the distinct bar dates."""
    return kept.groupBy("topic").agg(
        F.approx_count_distinct("date", rsd).cast("bigint").alias("approx_bars"))


__all__ = ["BAR_FIELDS", "decode_messages", "drop_incomplete", "kept_messages",
           "quarantine_messages", "duplicate_report", "latest_bars", "recovered_bars",
           "sanity_violations", "sanity_reasons", "approx_distinct_bars"]
