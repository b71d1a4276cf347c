"""Load the landed tables by name from a folder of Parquet files.

Every job reads ``{data_dir}/{table}.parquet`` and selects only the columns it
needs, so Parquet column pruning and filter pushdown apply.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

ATTEMPT_SOURCE_COLUMNS = [
    "learner_id", "name", "study_date", "study_time", "subject",
    "questions", "correct", "rate", "note",
]
ATTEMPT_COLUMNS = ["source_file", "line_no", *ATTEMPT_SOURCE_COLUMNS, "received_at"]

ATTEMPTS_SCHEMA = (
    "source_file string, line_no long, learner_id string, name string, "
    "study_date string, study_time string, subject string, questions string, "
    "correct string, rate string, note string, received_at timestamp_ntz"
)


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table."""
    return spark.read.parquet(table_path(data_dir, name))


def attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed drill attempts: one row per data line of an export file."""
    return load(spark, data_dir, "drill_attempts")


def excluded_learners(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "excluded_learners")


def report_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "report_weeks")


def feedback_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "feedback_templates")


def export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "export_files")
