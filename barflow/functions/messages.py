"""Column expressions for bar message payloads."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barflow.functions.numbers import finite_double
from barflow.schemas import BAR_SCHEMA, PRICE_FIELDS

# Marks the end of a payload; no producer writes it.
END_MARK = "end of payload 7f3b9c52e1d84a06"

BAR_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def payload_text(value: Column | str = "value") -> Column:
    """The payload bytes as UTF-8 text, invalid sequences as U+FFFD."""
    return F.make_valid_utf8(F.col(value).cast("string") if isinstance(value, str)
                             else value.cast("string"))


def parse_bar(text: Column) -> Column:
    """Parse a payload into the six bar fields with the fixed schema.

    A payload that is not one JSON object, or has text after it, yields
    nulls in every field.  Key names match case-sensitively and extra keys
    are ignored.  A number field holding a quoted number or a boolean is
    null; bare or quoted NaN is NaN; Infinity is infinity; a numeric date
    keeps its text, and a date that is a boolean, an object or an array is
    null.
    """
    found = F.from_json(_with_end_mark(text), T.ArrayType(BAR_SCHEMA))
    bars = F.filter(F.array(found), lambda b: (F.size(b) == 2) & (F.get(b, F.lit(1))["date"] == END_MARK))
    return F.get(F.transform(bars, lambda b: b[0].withField(
        "date", F.when(_is_plain(b[0]["date"], text), _as_written(b[0]["date"], text)))), F.lit(0))


def _with_end_mark(text: Column) -> Column:
    """The payload and a known object as the elements of one array.

    The parser stops where the array ends.  Only if the payload is one value
    is it followed by that object alone.
    """
    return F.concat(F.lit("["), text, F.lit(',{"date":"' + END_MARK + '"}]'))


def _as_written(date: Column, text: Column) -> Column:
    """A numeric date as the payload spells it: the parser turns 17.50 into 17.5."""
    written = F.regexp_extract(text, r'"date"\s*:\s*(-?[0-9][-+.0-9eE]*)', 1)
    same = written.try_cast("double") == date.try_cast("double")
    return F.when(date.rlike(r"^-?[0-9][-+.0-9eE]*$") & same, written).otherwise(date)


def _is_plain(date: Column, text: Column) -> Column:
    """Whether a date's text was a string or a number in the payload."""
    # Only texts that could be another kind of value are parsed a second time.
    return (F.when(date.isin("true", "false"), F.from_json(text, "date boolean")["date"].isNull())
            .when(date.startswith("{"), F.from_json(text, "date map<string,string>")["date"].isNull())
            .when(date.startswith("["), F.from_json(text, "date array<string>")["date"].isNull())
            .otherwise(F.lit(True)))


def is_json_object(text: Column) -> Column:
    """True when the payload is exactly one JSON object."""
    found = F.from_json(_with_end_mark(text), "array<map<string,string>>")
    return F.coalesce((F.size(found) == 2) & F.get(found, F.lit(0)).isNotNull()
                      & (F.get(found, F.lit(1))["date"] == END_MARK), F.lit(False))


def is_complete(prefix: str = "") -> Column:
    """All six fields present and no number NaN: the rule for keeping a bar."""
    cond = F.col(f"{prefix}date").isNotNull()
    for c in PRICE_FIELDS:
        col = F.col(f"{prefix}{c}")
        cond = cond & col.isNotNull() & ~F.isnan(col)
    return cond


def has_missing_field() -> Column:
    """Any of the six fields null."""
    cond = F.col("date").isNull()
    for c in PRICE_FIELDS:
        cond = cond | F.col(c).isNull()
    return cond


def bar_time(date: Column) -> Column:
    """The time that a bar's date text names, null unless it is ``yyyy-MM-dd HH:mm:ss``."""
    written = date.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$")
    return F.when(written, F.try_to_timestamp(date, F.lit(BAR_TIME_FORMAT)))


def repaired_bar(text: Column) -> Column:
    """The bar of a payload that a producer misspelt but did not damage, else null.

    Key names may differ in ASCII case, numbers may be quoted, and the object
    may be the only element of an array.  Each of the six fields must be there
    once, the date a valid time and the numbers finite.
    """
    plain = F.from_json(_with_end_mark(text), "array<map<string,string>>")
    listed = F.from_json(F.concat(F.lit("["), text, F.lit(',[{"date":"' + END_MARK + '"}]]')),
                         "array<array<map<string,string>>>")
    is_listed = ((F.size(listed) == 2) & (F.size(F.get(listed, F.lit(0))) == 1)
                 & (F.get(F.get(listed, F.lit(1)), F.lit(0))["date"] == END_MARK))
    found = (F.when(is_json_object(text), F.get(plain, F.lit(0)))
             .when(is_listed, F.get(F.get(listed, F.lit(0)), F.lit(0))))

    def field(entries: Column, name: str) -> Column:
        same = F.filter(entries, lambda e: F.translate(e["key"], ascii_uppercase, ascii_lowercase) == name)
        return F.when(F.size(same) == 1, F.get(same, F.lit(0))["value"])

    def bar(entries: Column) -> Column:
        date = field(entries, "date")
        return F.struct(F.when(bar_time(date).isNotNull(), date).alias("date"),
                        *[finite_double(field(entries, c)).alias(c) for c in PRICE_FIELDS])

    # Lambda variables keep the parsed entries, so they are not parsed again per field.
    bars = F.transform(F.array(F.map_entries(found)), bar)
    whole = F.filter(bars, lambda b: F.forall(
        F.array(b["date"].isNotNull(), *[b[c].isNotNull() for c in PRICE_FIELDS]), lambda known: known))
    return F.get(whole, F.lit(0))
