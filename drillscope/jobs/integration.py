"""Integration queries: the name-keyed and ID-keyed daily facts and their views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drillscope.jobs import sqlparts as _sql
from drillscope.operators import daily as daily_ops
from drillscope.operators.ordering import with_positions
from drillscope.plans import pipelines
from drillscope.sources import tables


def integrate_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name-keyed daily facts: per squashed name, date and subject, with modal ID."""
    return pipelines.integrate_by_name(tables.attempts(spark, data_dir))


def integrate_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """ID-keyed daily facts: per ID prefix, date and subject, with preferred name."""
    return pipelines.integrate_by_id(tables.attempts(spark, data_dir))


def learner_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ID-keyed learner: sums and integer rate, numbered weakest first."""
    totals = daily_ops.learner_totals(integrate_by_id(spark, data_dir))
    ranked = with_positions(totals, [F.col("rate").asc(), F.col("learner_id").asc(), F.col("name").asc()])
    return ranked.select("pos", "learner_id", "name", "questions", "correct", "rate")


def sort_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The name-keyed daily facts in published order with positions."""
    daily = integrate_by_name(spark, data_dir)
    ranked = with_positions(daily, [F.col("learner_id").asc_nulls_last(), F.col("study_date").asc(),
                                    F.col("subject").asc(), F.col("name").asc()])
    return ranked.select("pos", *daily_ops.DAILY_BY_NAME_COLUMNS)


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct IDs, names, dates and subjects of the name-keyed daily facts."""
    return daily_ops.dataset_profile(integrate_by_name(spark, data_dir))


def organize_learners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per unified ID, raw name and subject: summed questions and correct answers."""
    return pipelines.organize_learners(tables.attempts(spark, data_dir))


def per_learner_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """One entry per unified ID of the per-learner export, with row counts."""
    split = pipelines.per_learner_split(pipelines.organize_rows(tables.attempts(spark, data_dir), ["subject"]))
    return split.select("learner_id", "file_key", "n_rows", "subjects", "names")


def first_name_per_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The name used in each per-learner file name, from the ID's first landed row."""
    split = pipelines.per_learner_split(pipelines.organize_rows(tables.attempts(spark, data_dir), ["subject"]))
    return split.select("learner_id", "name", "file_key", "n_rows")


# DuckDB SQL stating the expected rows, over the landed tables registered as views.

INTEGRATE_BY_NAME_SQL = f"WITH {_sql.DAILY_BY_NAME_CTE}\nSELECT * FROM daily_by_name"

INTEGRATE_BY_ID_SQL = f"WITH {_sql.DAILY_BY_ID_CTE}\nSELECT * FROM daily_by_id"

LEARNER_TOTALS_SQL = f"""WITH {_sql.DAILY_BY_ID_CTE},
t AS (SELECT learner_id, name, sum(questions) AS questions, sum(correct) AS correct
      FROM daily_by_id GROUP BY ALL)
SELECT row_number() OVER (ORDER BY {_sql.rate_int('correct', 'questions')}, learner_id, name) AS pos,
       learner_id, name, questions, correct, {_sql.rate_int('correct', 'questions')} AS rate
FROM t"""

ORGANIZE_LEARNERS_SQL = f"""WITH d AS (
  SELECT DISTINCT {_sql.SOURCE_COLS} FROM drill_attempts WHERE {_sql.ORGANIZE_RULE}
), v AS (
  SELECT name, learner_id, count(*) AS n FROM d WHERE name IS NOT NULL AND learner_id IS NOT NULL GROUP BY ALL
), m AS (
  SELECT name, learner_id FROM (SELECT *, row_number() OVER (PARTITION BY name ORDER BY n DESC, learner_id) rn FROM v)
  WHERE rn = 1
)
SELECT m.learner_id, d.name, d.subject, sum({_sql.num('d.questions')}) AS questions,
       sum({_sql.num('d.correct')}) AS correct
FROM d JOIN m USING (name) WHERE d.subject IS NOT NULL GROUP BY ALL"""

DATASET_PROFILE_SQL = f"""WITH {_sql.DAILY_BY_NAME_CTE}
SELECT count(*) AS n_rows, count(DISTINCT learner_id) AS n_ids, count(DISTINCT name) AS n_names,
       count(DISTINCT study_date) AS n_dates, count(DISTINCT subject) AS n_subjects,
       list_sort(list(DISTINCT subject)) AS subjects
FROM daily_by_name"""

SORT_DAILY_SQL = f"""WITH {_sql.DAILY_BY_NAME_CTE}
SELECT row_number() OVER (ORDER BY learner_id NULLS LAST, study_date, subject, name) AS pos, *
FROM daily_by_name"""

_ORGANIZE_BASE = f"""WITH d AS (
  SELECT {_sql.SOURCE_COLS}, min(received_at) AS first_received,
         arg_min(source_file, (received_at, source_file, line_no)) AS sf,
         arg_min(line_no, (received_at, source_file, line_no)) AS ln
  FROM drill_attempts WHERE {_sql.ORGANIZE_RULE} GROUP BY ALL
), v AS (SELECT name, learner_id, count(*) AS n FROM d WHERE name IS NOT NULL AND learner_id IS NOT NULL GROUP BY ALL),
m AS (SELECT name, arg_min(learner_id, (-n, learner_id)) AS uid FROM v GROUP BY name),
u AS (SELECT d.*, m.uid FROM d JOIN m USING (name)),
g AS (SELECT uid AS learner_id, arg_min(name, (first_received, sf, ln)) AS name, count(*) AS n_rows,
             count(DISTINCT subject) AS subjects, list_sort(list(DISTINCT name)) AS names
      FROM u GROUP BY uid)"""

FIRST_NAME_PER_ID_SQL = _ORGANIZE_BASE + """
SELECT learner_id, name, replace(replace(name, ' ', '_'), '　', '_') || '_' || replace(learner_id, ' ', '') AS file_key,
       n_rows FROM g"""

PER_LEARNER_SPLIT_SQL = _ORGANIZE_BASE + """
SELECT learner_id, replace(replace(name, ' ', '_'), '　', '_') || '_' || replace(learner_id, ' ', '') AS file_key,
       n_rows, subjects, names FROM g"""
