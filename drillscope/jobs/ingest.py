"""Landing queries over raw export files: manifest, parsed rows, merge into the landed table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drillscope.operators import summary as summary_ops
from drillscope.plans import exports as export_plans
from drillscope.plans import pipelines
from drillscope.session import checkpoint_root, materialize
from drillscope.sinks.writers import delete_folder
from drillscope.sources import exports, tables


def ingest_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One status row per raw export file."""
    return exports.ingest_manifest(tables.export_files(spark, data_dir))


def ingest_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt rows parsed from every readable raw export file."""
    return exports.ingest_exports(tables.export_files(spark, data_dir))


def merge_new_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed attempts after upserting the new batch of export files by path."""
    return exports.merge_new_exports(tables.attempts(spark, data_dir), tables.export_files(spark, data_dir))


def feedback_from_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every learner's feedback from the raw export files, by way of the published daily CSV."""
    folder = f"{checkpoint_root(spark).rstrip('/')}/daily-{uuid.uuid4().hex}"
    found = materialize(export_plans.feedback_from_exports(spark, tables.export_files(spark, data_dir), tables.excluded_learners(spark, data_dir), folder))
    delete_folder(spark, folder)  # written above
    return found


def summary_from_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary row per learner from the raw export files that the summary job reads."""
    attempts, _ = export_plans.summary_attempts(tables.export_files(spark, data_dir))
    rows = summary_ops.summary_rows(attempts, tables.excluded_learners(spark, data_dir))
    return summary_ops.learner_summary(summary_ops.learner_cells(rows))


def summary_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the summary job's three published tables, counted without building them.

    One pass groups the cleaned rows by name and subject: named groups with a subject are
    the detail's rows, distinct names the summary's.
    """
    rows = pipelines.learner_summary_rows(tables.attempts(spark, data_dir), tables.excluded_learners(spark, data_dir))
    names = (rows.groupBy("name", "subject").agg(F.count(F.lit(1)).alias("rows"))
             .groupBy("name").agg(F.sum("rows").alias("all_rows"), F.count("subject").alias("detail")))
    counts = {"summary": F.count("name"), "detail": F.sum(F.when(F.col("name").isNotNull(), F.col("detail"))),
              "all_rows": F.sum("all_rows")}
    row = names.agg(*[F.coalesce(n, F.lit(0)).alias(table) for table, n in counts.items()])
    entries = [F.struct(F.lit(table).alias("table_name"), F.col(table).alias("n_rows")) for table in counts]
    return row.select(F.explode(F.array(*entries)).alias("t")).select("t.*")


def _summary_bundle_sql() -> str:
    from drillscope.jobs import summary

    return summary._SUMMARY_BASE + """
SELECT 'summary' AS table_name, (SELECT count(*) FROM summary) AS n_rows
UNION ALL SELECT 'detail', (SELECT count(*) FROM ns WHERE subject IS NOT NULL)
UNION ALL SELECT 'all_rows', (SELECT count(*) FROM summary_rows)"""


# DuckDB SQL stating the expected rows, over the landed tables registered as views.
SUMMARY_BUNDLE_SQL = _summary_bundle_sql()
