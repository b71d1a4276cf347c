"""Data-quality and landing queries over the raw attempt rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drillscope.functions.dates import parse_date_lenient
from drillscope.functions.numbers import number_or_zero, rate_raw
from drillscope.jobs import sqlparts as _sql
from drillscope.operators import cleaning
from drillscope.operators.weekly import study_hour, week_dates, week_monday
from drillscope.sources import tables
from drillscope.sources.selection import file_selection
from drillscope.sources.tables import ATTEMPT_SOURCE_COLUMNS


def dedupe_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct attempt with its number of copies and first landing time."""
    d = cleaning.dedupe_attempts(tables.attempts(spark, data_dir), keep_provenance=False)
    return d.select(*ATTEMPT_SOURCE_COLUMNS, "copies", "first_received")


def export_file_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which landed files each of the four batch jobs reads."""
    return file_selection(tables.attempts(spark, data_dir))


def file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: unusable dates, junk counts, null keys, impossible scores."""
    return cleaning.file_quality(tables.attempts(spark, data_dir))


def subject_label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subject labels that differ only by surrounding whitespace."""
    return cleaning.subject_label_variants(tables.attempts(spark, data_dir))


def duplicate_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file, lines also landed from another file or twice from itself."""
    return cleaning.duplicate_sources(tables.attempts(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that landed after the Sunday ending their study week, per report week."""
    a = tables.attempts(spark, data_dir).select(
        "source_file", "received_at", parse_date_lenient("study_date").alias("study_date"))
    a = a.where(F.col("study_date").isNotNull())
    week_end = F.date_add(week_monday(F.col("study_date")), 7).cast("timestamp_ntz")
    late = a.withColumn("_end", week_end).where(F.col("received_at") >= F.col("_end"))
    late = late.withColumn("_days", F.floor(
        F.timestamp_diff("SECOND", F.col("_end"), F.col("received_at")) / 86400).cast("long"))
    return (late.join(week_dates(tables.report_weeks(spark, data_dir)), "study_date", "inner")
            .groupBy("week_id")
            .agg(F.count(F.lit(1)).alias("late_rows"), F.count_distinct("source_file").alias("late_files"),
                 F.max("_days").alias("max_days_late")))


def study_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempts, sums and pooled rate per subject and hour of day (distinct attempts)."""
    d = cleaning.dedupe_attempts(tables.attempts(spark, data_dir), keep_provenance=False)
    rows = d.select("subject", study_hour(F.col("study_time")).alias("hour"),
                    number_or_zero("questions").alias("q"), number_or_zero("correct").alias("c"))
    g = (rows.where(F.col("subject").isNotNull() & F.col("hour").isNotNull())
         .groupBy("subject", "hour")
         .agg(F.count(F.lit(1)).alias("attempts"), F.sum("q").alias("questions"), F.sum("c").alias("correct")))
    return g.withColumn("rate", rate_raw("correct", "questions"))


# DuckDB SQL stating the expected rows, over the landed tables registered as views.
DEDUPE_ATTEMPTS_SQL = f"""SELECT {_sql.SOURCE_COLS}, count(*) AS copies, min(received_at) AS first_received
FROM drill_attempts GROUP BY ALL"""

FILE_QUALITY_SQL = f"""SELECT source_file, count(*) AS n_rows,
  count(*) FILTER (WHERE study_date IS NOT NULL AND {_sql.lenient_date('study_date')} IS NULL) AS bad_date,
  count(*) FILTER (WHERE study_date IS NULL) AS null_date,
  count(*) FILTER (WHERE name IS NULL) AS null_name,
  count(*) FILTER (WHERE learner_id IS NULL) AS null_id,
  count(*) FILTER (WHERE subject IS NULL) AS null_subject,
  count(*) FILTER (WHERE (questions IS NOT NULL AND NOT regexp_matches({_sql.strip('questions')},
                          '^[+-]?[0-9]+(\\.[0-9]+)?$'))
                      OR (correct IS NOT NULL AND NOT regexp_matches({_sql.strip('correct')},
                          '^[+-]?[0-9]+(\\.[0-9]+)?$'))) AS junk_count,
  count(*) FILTER (WHERE {_sql.num('correct')} > {_sql.num('questions')}) AS over_correct,
  count(*) FILTER (WHERE {_sql.num('questions')} = 0) AS zero_questions
FROM drill_attempts GROUP BY source_file"""

STUDY_HOUR_PROFILE_SQL = f"""WITH d AS (SELECT DISTINCT {_sql.SOURCE_COLS} FROM drill_attempts),
h AS (SELECT subject, CASE WHEN regexp_matches(study_time, '^([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?$')
                 THEN CAST(split_part(study_time, ':', 1) AS INTEGER) END AS hour,
             {_sql.num('questions')} AS q, {_sql.num('correct')} AS c FROM d)
SELECT subject, hour, count(*) AS attempts, sum(q) AS questions, sum(c) AS correct,
       {_sql.rate_raw('sum(c)', 'sum(q)')} AS rate
FROM h WHERE subject IS NOT NULL AND hour IS NOT NULL GROUP BY ALL"""

LATE_ARRIVALS_SQL = f"""WITH a AS (SELECT source_file, received_at, {_sql.lenient_date('study_date')} AS d
                                   FROM drill_attempts),
l AS (SELECT *, CAST(d - CAST((dayofweek(d) + 6) % 7 AS INTEGER) + 7 AS TIMESTAMP) AS week_end FROM a
      WHERE d IS NOT NULL),
late AS (SELECT *, CAST(floor(epoch(received_at - week_end) / 86400) AS BIGINT) AS days FROM l
         WHERE received_at >= week_end)
SELECT w.week_id, count(*) AS late_rows, count(DISTINCT late.source_file) AS late_files,
       max(days) AS max_days_late
FROM late JOIN report_weeks w ON late.d BETWEEN w.start_date AND w.start_date + 6
GROUP BY w.week_id"""

EXPORT_FILE_SELECTION_SQL = f"""SELECT source_file, {_sql.FILE_NAME} AS file_name, {_sql.IN_SUBFOLDER} AS in_subfolder,
  {_sql.BY_NAME} AS by_name, true AS by_id, {_sql.ORGANIZE_RULE} AS organize, {_sql.SUMMARY_RULE} AS summary,
  count(*) AS n_rows
FROM drill_attempts GROUP BY source_file"""

SUBJECT_LABEL_VARIANTS_SQL = f"""SELECT {_sql.strip('subject')} AS canonical, list_sort(list(DISTINCT subject)) AS variants,
  count(*) AS n_rows
FROM drill_attempts WHERE subject IS NOT NULL GROUP BY 1 HAVING count(DISTINCT subject) >= 2"""

DUPLICATE_SOURCES_SQL = f"""WITH pf AS (
  SELECT {_sql.SOURCE_COLS}, source_file, count(*) AS n FROM drill_attempts GROUP BY ALL
), nf AS (
  SELECT *, count(*) OVER (PARTITION BY {_sql.SOURCE_COLS}) AS n_files FROM pf
)
SELECT source_file, sum(n) AS n_rows, sum(CASE WHEN n_files > 1 THEN n ELSE 0 END) AS dup_in_other,
  sum(n - 1) AS dup_in_self, contains({_sql.FILE_NAME}, 'コピー') AS is_copy
FROM nf GROUP BY source_file"""
