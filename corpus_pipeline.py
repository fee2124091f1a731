"""From raw documents to packed training sequences, in five stages.

``run`` applies the stages in order; each reads what the one before it
wrote, so a stopped run loses at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barflow.llm.exact_dedup import drop_copies
from barflow.llm.mixing import mixed_documents
from barflow.llm.near_duplicates import drop_near_duplicates
from barflow.llm.packing import pack_documents, tokenizer_path
from barflow.llm.resampling import draw_documents
from barflow.llm.tables import documents, staged
from barflow.session import read_table


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that look like text labelled good; the others go."""
    return draw_documents(spark, docs, read_table(spark, sf_dir, "labels"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with equal texts."""
    return drop_copies(spark, docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(spark, docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents repeated or left out so that sources reach their weights."""
    return mixed_documents(spark, docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, packed into training sequences."""
    return pack_documents(spark, docs, tokenizer_path(), keep_ids=True)


STAGES = [
    ("quality classifier", keep_good_text),
    ("exact dedup", keep_one_copy),
    ("near duplicates", keep_one_near_copy),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data folder; returns the packed pieces."""
    docs = documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = staged(spark, stage(spark, docs, sf_dir), "corpus_pipeline")
    return docs
