"""Matrix queries: learner x cell-key grids in long form, and the bundles that publish them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drillscope.jobs import sqlparts as _sql
from drillscope.operators import matrices
from drillscope.plans import pipelines
from drillscope.sources import tables


def _daily_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return pipelines.integrate_by_name(tables.attempts(spark, data_dir))


def matrix_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed questions per learner and (date, subject); empty cells 0."""
    return matrices.matrix_from_daily(_daily_by_name(spark, data_dir), "questions", 0.0)


def matrix_correct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed correct answers per learner and (date, subject); empty cells 0."""
    return matrices.matrix_from_daily(_daily_by_name(spark, data_dir), "correct", 0.0)


def matrix_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean daily one-decimal rate per learner and (date, subject); empty or undefined cells 0."""
    return matrices.matrix_from_daily(_daily_by_name(spark, data_dir), "rate", 0.0, agg="avg")


def matrix_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """ID-keyed matrix of questions, correct and integer rate; empty cells blank."""
    return matrices.matrix_daily(pipelines.integrate_by_id(tables.attempts(spark, data_dir)))


def matrix_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per unified ID and raw name: questions and correct per subject; missing subjects blank."""
    return matrices.matrix_subject(pipelines.organize_learners(tables.attempts(spark, data_dir)))


def integration_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts of the name-keyed integration's four published tables."""
    daily = _daily_by_name(spark, data_dir)
    stats = daily.agg(
        F.count(F.lit(1)).alias("detail_rows"),
        F.count_distinct(F.when(F.col("learner_id").isNotNull(), F.struct("learner_id", "name"))).alias("m_rows"),
        F.count_distinct(F.when(F.col("learner_id").isNotNull(), F.struct("study_date", "subject"))).alias("m_cols"),
    )
    detail = stats.select(F.lit("detail").alias("table_name"), F.col("detail_rows").alias("n_rows"),
                          F.lit(7).cast("long").alias("n_columns"))
    parts = [detail] + [stats.select(F.lit(t).alias("table_name"), F.col("m_rows").alias("n_rows"),
                                     (F.col("m_cols") + 2).cast("long").alias("n_columns"))
                        for t in ("questions", "correct", "rate")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# DuckDB SQL stating the expected rows, over the landed tables registered as views.
def _grid_sql(value: str, agg: str = "sum") -> str:
    return f"""WITH {_sql.DAILY_BY_NAME_CTE},
c AS (SELECT learner_id, name, study_date, subject, {agg}({value}) AS v FROM daily_by_name
      WHERE learner_id IS NOT NULL GROUP BY ALL),
r AS (SELECT DISTINCT learner_id, name FROM c),
k AS (SELECT DISTINCT study_date, subject FROM c)
SELECT r.learner_id, r.name, k.study_date, k.subject, coalesce(c.v, 0.0) AS value
FROM r CROSS JOIN k LEFT JOIN c USING (learner_id, name, study_date, subject)"""


MATRIX_QUESTIONS_SQL = _grid_sql("questions")
MATRIX_CORRECT_SQL = _grid_sql("correct")
MATRIX_RATE_SQL = _grid_sql("rate", "avg")

MATRIX_DAILY_SQL = f"""WITH {_sql.DAILY_BY_ID_CTE},
r AS (SELECT DISTINCT learner_id, name FROM daily_by_id),
k AS (SELECT DISTINCT study_date, subject FROM daily_by_id),
m AS (SELECT * FROM (VALUES ('問'), ('正'), ('率')) t(measure))
SELECT r.learner_id, r.name, k.study_date, k.subject, m.measure,
       CASE m.measure WHEN '問' THEN d.questions WHEN '正' THEN d.correct ELSE CAST(d.rate AS DOUBLE) END AS value
FROM r CROSS JOIN k CROSS JOIN m LEFT JOIN daily_by_id d USING (learner_id, name, study_date, subject)"""

MATRIX_SUBJECT_SQL = f"""WITH d AS (
  SELECT DISTINCT {_sql.SOURCE_COLS} FROM drill_attempts WHERE {_sql.ORGANIZE_RULE}
), v AS (
  SELECT name, learner_id, count(*) AS n FROM d WHERE name IS NOT NULL AND learner_id IS NOT NULL GROUP BY ALL
), m AS (SELECT name, arg_min(learner_id, (-n, learner_id)) AS learner_id FROM v GROUP BY name),
t AS (SELECT m.learner_id, d.name, d.subject, sum({_sql.num('d.questions')}) AS questions,
             sum({_sql.num('d.correct')}) AS correct
      FROM d JOIN m USING (name) WHERE d.subject IS NOT NULL GROUP BY ALL),
r AS (SELECT DISTINCT learner_id, name FROM t),
k AS (SELECT DISTINCT subject FROM t),
ms AS (SELECT * FROM (VALUES ('questions'), ('correct')) x(measure))
SELECT r.learner_id, r.name, k.subject, ms.measure,
       CASE ms.measure WHEN 'questions' THEN t.questions ELSE t.correct END AS value
FROM r CROSS JOIN k CROSS JOIN ms LEFT JOIN t USING (learner_id, name, subject)"""

INTEGRATION_BUNDLE_SQL = f"""WITH {_sql.DAILY_BY_NAME_CTE},
s AS (SELECT count(*) AS detail_rows,
             (SELECT count(*) FROM (SELECT DISTINCT learner_id, name FROM daily_by_name
                                    WHERE learner_id IS NOT NULL)) AS m_rows,
             (SELECT count(*) FROM (SELECT DISTINCT study_date, subject FROM daily_by_name
                                    WHERE learner_id IS NOT NULL)) AS m_cols
      FROM daily_by_name)
SELECT 'detail' AS table_name, detail_rows AS n_rows, CAST(7 AS BIGINT) AS n_columns FROM s
UNION ALL SELECT 'questions', m_rows, m_cols + 2 FROM s
UNION ALL SELECT 'correct', m_rows, m_cols + 2 FROM s
UNION ALL SELECT 'rate', m_rows, m_cols + 2 FROM s"""
