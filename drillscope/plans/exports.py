"""From a folder of raw CSV exports to results, without a landed table in between.

``export_files`` has one row per file (file_id, path, modified_at, content), as
``sources.folders.read_export_tree`` gives it for a folder on disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drillscope.operators import daily as daily_ops
from drillscope.operators.identity import modal_id_by_name
from drillscope.plans import pipelines
from drillscope.session import materialize
from drillscope.sinks.writers import write_flat_csv
from drillscope.sources import exports
from drillscope.sources.folders import read_daily_csv
from drillscope.sources.selection import summary_skip_reason


def publish_daily_csv(export_files: DataFrame, folder: str) -> DataFrame:
    """Write the ID-keyed daily facts of all readable exports as CSV with a byte-order mark; returns the files' manifest."""
    parsed = materialize(exports.parse_exports(export_files))
    write_flat_csv(daily_ops.daily_by_id(exports.ingest_exports(export_files, parsed)), folder)
    return exports.ingest_manifest(export_files, parsed)


def daily_by_published_name(spark: SparkSession, folder: str) -> DataFrame:
    """Published daily facts with one ID per name: the one on most of the name's rows, the smallest of equals."""
    daily = read_daily_csv(spark, folder)
    ids = modal_id_by_name(daily).select("name", F.col("modal_id").alias("learner_id"))
    return daily.drop("learner_id").join(ids, "name")


def feedback_from_exports(spark: SparkSession, export_files: DataFrame, excluded: DataFrame, folder: str) -> DataFrame:
    """Every learner's feedback from raw exports, by way of the daily CSV that it publishes in ``folder``."""
    publish_daily_csv(export_files, folder)
    return pipelines.learner_feedback(daily_by_published_name(spark, folder), excluded)


def summary_file_report(export_files: DataFrame, parsed: DataFrame) -> DataFrame:
    """The manifest with the reason why the summary skips a file (``skipped``), null for the files that it reads."""
    manifest = exports.ingest_manifest(export_files, parsed)
    return manifest.withColumn("skipped", summary_skip_reason(exports.landed_path(), F.col("encoding"), F.col("status"), F.col("header")))


def summary_attempts(export_files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The attempts of the exports that the summary reads, and the report of all files."""
    parsed = materialize(exports.parse_exports(export_files))
    report = summary_file_report(export_files, parsed)
    read = export_files.join(report.where("skipped is null"), "file_id", "left_semi")
    return exports.landed_rows(read, parsed), report
