"""Spelling variants: words that differ by one character, and the form each most likely stands for.

A word is marked with an end sign, and all rotations of it are sorted.  Words
that differ by one replaced character share a rotation up to its last
character, which is the differing one; a word that lacks the character is
that shared part itself.  So one scan over groups of equal beginnings finds
all neighbours, and a group never holds more words than the alphabet has
letters, and one.  Each member of a group needs only the most frequent
other member, so no pairs are written.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barflow.llm.tables import staged, text_or_empty

LETTERS = "A-Za-zÀ-ÿ"
LEAST_LETTERS, LEAST_COUNT = 6, 5
# A form is at least this many times as frequent as its variant.
FORM_RATIO = 5
END = "$"


def word_counts(docs: DataFrame, letters: int = LEAST_LETTERS, count: int = LEAST_COUNT) -> DataFrame:
    """The words of all texts with at least ``letters`` letters and ``count`` occurrences ``n``.

    A word is an unbroken run of letters with A-Z in lower case.  Null texts have none.
    """
    runs = F.regexp_extract_all(text_or_empty(), F.lit(f"[{LETTERS}]{{{letters},}}"), F.lit(0))
    counted = docs.select(F.explode(runs).alias("run")).groupBy("run").agg(F.count("*").alias("n"))
    word = F.translate("run", string.ascii_uppercase, string.ascii_lowercase)
    return counted.groupBy(word.alias("word")).agg(F.sum("n").alias("n")).where(F.col("n") >= count)


def _rotations(words: DataFrame) -> DataFrame:
    """Per word and place: the rotation that starts there, and the one without the letter before it.

    ``first`` is false where that letter follows an equal one: leaving out
    either gives the same shorter word, which counts once.
    """
    after = F.expr("substring(word, at + 1)")
    left_out = F.expr("substring(word, at, 1)")
    whole = F.struct(F.concat(after, F.lit(END), F.expr("left(word, at)")).alias("key"),
                     F.lit(True).alias("whole"), F.lit(False).alias("first"))
    skipped = F.struct(F.concat(after, F.lit(END), F.expr("left(word, at - 1)")).alias("key"),
                       F.lit(False).alias("whole"),
                       ((F.col("at") == 1) | (left_out != F.expr("substring(word, at - 1, 1)"))).alias("first"))
    return (words.select("word", "n", F.explode(F.sequence(F.lit(0), F.char_length("word"))).alias("at"))
            .select("word", "n", F.explode(F.when(F.col("at") == 0, F.array(whole))
                                           .otherwise(F.array(whole, skipped))).alias("rotation"))
            .select("word", "n", "rotation.*"))


def near_words(words: DataFrame) -> DataFrame:
    """Per word (word, n): ``n_near``, its near words, and ``best``, the most frequent one (of ties the first)."""
    group = Window.partitionBy("key")
    ranked = group.orderBy(F.desc("n"), "word")
    other = F.struct((-F.col("n")).alias("minus_n"), "word")
    members = (_rotations(words)
               .withColumns({"place": F.row_number().over(ranked), "second": F.lead(other).over(ranked),
                             "top": F.first(other).over(ranked),
                             "shorter": F.count_if("whole").over(group),
                             "longer": F.count_if("first").over(group),
                             "alike": F.count_if(~F.col("whole")).over(group)})
               .where("shorter + alike > 1"))
    near = F.when(F.col("whole"), F.col("longer")).otherwise(
        F.col("alike") - 1 + F.when(F.col("first"), F.col("shorter")).otherwise(0))
    found = members.select("word", "n", near.alias("n_near"),
                           F.when(F.col("place") == 1, F.col("second")).otherwise(F.col("top")).alias("best"))
    alone = words.select("word", "n", F.lit(0).cast("bigint").alias("n_near"),
                         F.lit(None).cast(found.schema["best"].dataType).alias("best"))
    return (found.unionByName(alone).groupBy("word", "n")
            .agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best"))
            .select("word", "n", "n_near", F.col("best.word").alias("best"), (-F.col("best.minus_n")).alias("best_n")))


def spelling_variants(spark: SparkSession, words: DataFrame) -> DataFrame:
    """Per word (word, n): its form, the form that this leads to in the end, and its near words.

    The form of a word is its most frequent near word, if that is at least
    ``FORM_RATIO`` times as frequent.  ``root`` follows forms to the last;
    a word without a form is its own root.  ``words`` holds each word once;
    an empty table gives an empty result.
    """
    is_form = F.col("best_n") >= FORM_RATIO * F.col("n")
    found = staged(spark, near_words(words).select(
        "word", F.when(is_form, F.col("best")).alias("form"), "n", "n_near",
        F.when(is_form, F.col("best_n")).alias("form_n")), "near_words")
    roots = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    most = found.agg(F.max("n")).first()[0] or 1
    # Counts grow along the forms, which bounds their number; each pass doubles the steps taken.
    for _ in range(math.ceil(math.log2(max(1.0, math.log(most, FORM_RATIO)))) + 1):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = staged(spark, roots.join(onward, "root", "left")
                       .select("word", F.coalesce("further", "root").alias("root")), "word_roots")
    return (found.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))


def corpus_variants(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Spelling variants among the words of all texts."""
    return spelling_variants(spark, staged(spark, word_counts(docs), "word_counts"))
