"""Parsing of ``Key: value`` metric report text into a typed record.

Lines split at LF with a trailing CR dropped; a line without a colon is
ignored; key and value are the trimmed text before and after the first
colon; a repeated key takes its last value.  Defaults: a missing ``Model``
reads ``GBTRegressor``, a missing number 0, missing or damaged
importances four zeros.  A number that does not parse is null, so one bad
file cannot fail a whole load.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from barflow.functions.numbers import decimal_or_special, integer_of, strip_space

DEFAULT_MODEL = "GBTRegressor"
# Keys of the report lines, as the trainer writes them.
MODEL_KEY, RMSE_KEY, MAE_KEY, TREES_KEY, BATCH_KEY, IMPORTANCES_KEY = (
    "Model", "RMSE", "MAE", "Trees", "Batch", "Feature Importances")
N_FEATURES = 4


def report_entries(body: Column) -> Column:
    """The report's (k, v) pairs in line order, lines without a colon left out."""
    lines = F.transform(F.split(body, "\n"), lambda x: F.regexp_replace(x, "\r$", ""))
    with_colon = F.filter(lines, lambda x: x.contains(":"))
    return F.transform(with_colon, lambda x: F.struct(
        strip_space(F.substring_index(x, ":", 1)).alias("k"),
        strip_space(F.substr(x, F.instr(x, ":") + 1)).alias("v")))


def last_value(entries: Column, key: str) -> Column:
    """The value of the last line with ``key``, null if there is none."""
    matches = F.filter(entries, lambda e: e["k"] == F.lit(key))
    return F.try_element_at(matches, F.lit(-1))["v"]


def importances_of(text: Column) -> Column:
    """Brackets removed, split at commas, each part a double; any bad part or none gives zeros."""
    zeros = F.array_repeat(F.lit(0.0), N_FEATURES)
    inner = strip_space(F.translate(F.coalesce(text, F.lit("")), "[]", ""))
    parts = F.transform(F.split(inner, ","), lambda p: decimal_or_special(p))
    bad = F.exists(parts, lambda p: p.isNull())
    return F.when((inner == "") | bad, zeros).otherwise(parts)


def parse_report(body: Column) -> Column:
    """Struct of model, rmse, mae, trees, batch and feature_importances."""
    e = report_entries(body)

    def number(key: str, parse) -> Column:
        v = last_value(e, key)
        return F.when(v.isNull(), F.lit(0).cast(parse[1])).otherwise(parse[0](v))

    rmse = number(RMSE_KEY, (decimal_or_special, "double"))
    mae = number(MAE_KEY, (decimal_or_special, "double"))
    trees = number(TREES_KEY, (lambda v: integer_of(v, "int"), "int"))
    batch = number(BATCH_KEY, (lambda v: integer_of(v, "bigint"), "bigint"))
    return F.struct(
        F.coalesce(last_value(e, MODEL_KEY), F.lit(DEFAULT_MODEL)).alias("model"),
        rmse.alias("rmse"), mae.alias("mae"), trees.alias("trees"), batch.alias("batch"),
        importances_of(last_value(e, IMPORTANCES_KEY)).alias("feature_importances"))


REPORT_FIELDS = ["model", "rmse", "mae", "trees", "batch", "feature_importances"]
