"""Metric report files: a folder of text files, or a table of loaded files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.functions.reports import REPORT_FIELDS, parse_report


def read_report_folder(spark: SparkSession, path: str, pattern: str = "*.txt") -> DataFrame:
    """Each report file whole, with its path and modification time."""
    df = (spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", pattern)
          .text(path, wholetext=True))
    return df.select(F.col("_metadata.file_path").alias("report_path"),
                     F.col("_metadata.file_modification_time").alias("modified_at"),
                     F.col("value").alias("body"))


def parse_reports(reports: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One typed record per report: the kept columns and the parsed fields."""
    keep = list(keep if keep is not None else ["report_path"])
    return reports.select(*keep, parse_report(F.col("body")).alias("r")).select(
        *keep, *[F.col(f"r.{c}").alias(c) for c in REPORT_FIELDS])


def latest_report(reports: DataFrame) -> DataFrame:
    """The newest report (greatest modified_at, ties the greatest path), parsed."""
    newest = reports.orderBy(F.desc("modified_at"), F.desc("report_path")).limit(1)
    return parse_reports(newest, ["report_path", "modified_at"])
