"""Feedback queries: cohort comparison, profiles, ranked subjects, comments, tips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from drillscope.functions.keys import report_file_name
from drillscope.functions.labels import GRADE_LABELS, grade_class, volume_tier
from drillscope.functions.numbers import format_one_decimal, format_signed_one_decimal
from drillscope.jobs import sqlparts as _sql
from drillscope.operators import cohort as cohort_ops
from drillscope.operators import feedback as feedback_ops
from drillscope.plans import pipelines
from drillscope.sources import tables


def _feedback_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    daily = pipelines.integrate_by_name(tables.attempts(spark, data_dir))
    return cohort_ops.feedback_rows(daily, tables.excluded_learners(spark, data_dir))


def _compared(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort_ops.compare_to_cohort(_feedback_rows(spark, data_dir))


def _profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return feedback_ops.with_feedback_codes(cohort_ops.learner_profiles(_compared(spark, data_dir)))


def cohort_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled correct rate per subject over all non-excluded learners."""
    return cohort_ops.cohort_rates(_feedback_rows(spark, data_dir)).select(
        "subject", "questions", "correct", "cohort_rate", F.col("learners").cast("long"))


def compare_to_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per learner and subject: score, cohort rate, gap, weak and strong flags."""
    return _compared(spark, data_dir).drop("learner_id")


def learner_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One nested record per learner, subjects ordered for feedback."""
    return cohort_ops.learner_profiles(_compared(spark, data_dir)).select(
        "name", "learner_id", "questions", "correct", "accuracy", "grade", "scores", "n_weak")


def learner_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per learner: totals, accuracy, grade, weak/strong subjects, outcome codes."""
    daily = pipelines.integrate_by_name(tables.attempts(spark, data_dir))
    return pipelines.learner_feedback(daily, tables.excluded_learners(spark, data_dir))


def weekly_feedback_run(spark: SparkSession, data_dir: str, week_ids: list[int] | None = None) -> DataFrame:
    """Each report week's feedback from that week's filtered exports alone."""
    return pipelines.weekly_feedback_run(tables.attempts(spark, data_dir),
                                         tables.excluded_learners(spark, data_dir),
                                         tables.report_weeks(spark, data_dir), week_ids)


def weak_subjects_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each learner's weak subjects, worst gap first."""
    return cohort_ops.ranked_subjects(_compared(spark, data_dir), "weak")


def strong_subjects_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each learner's strong subjects, largest gap first."""
    return cohort_ops.ranked_subjects(_compared(spark, data_dir), "strong")


def subject_highlights(spark: SparkSession, data_dir: str) -> DataFrame:
    """First three strong and weak subjects per learner, with a placeholder."""
    return feedback_ops.subject_highlights(cohort_ops.learner_profiles(_compared(spark, data_dir)))


def subjects_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each learner's subjects by descending score, tagged strong, weak or none."""
    c = _compared(spark, data_dir)
    w = Window.partitionBy("name").orderBy(F.col("score").desc(), F.col("first_date").asc(), F.col("subject").asc())
    tag = F.when(F.col("strong"), F.lit("strong")).when(F.col("weak"), F.lit("weak")).otherwise(F.lit("none"))
    return c.select(
        "name", F.row_number().over(w).cast("long").alias("pos"), "subject", tag.alias("tag"),
        F.concat(format_one_decimal("score"), F.lit("%")).alias("score_text"),
        format_signed_one_decimal("gap").alias("gap_text"),
    )


def strict_comment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strict teacher's comment lines with codes and filled text."""
    return feedback_ops.comment_lines(_profiles(spark, data_dir), tables.feedback_templates(spark, data_dir),
                                      "strict_codes", "line_no")


def warm_comment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The encouraging teacher's three comment lines."""
    return feedback_ops.comment_lines(_profiles(spark, data_dir), tables.feedback_templates(spark, data_dir),
                                      "warm_codes", "line_no")


def study_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to three study tips per learner in priority order."""
    return feedback_ops.comment_lines(_profiles(spark, data_dir), tables.feedback_templates(spark, data_dir),
                                      "advice_codes", "pos")


def report_file_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each learner's report file name and how many learners share it."""
    fb = learner_feedback(spark, data_dir).select("name", "learner_id")
    named = fb.withColumn("file_name", report_file_name("learner_id", "name"))
    return named.withColumn("collision", F.count(F.lit(1)).over(Window.partitionBy("file_name")).cast("long"))


def learner_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade band and volume tier counts across feedback learners."""
    p = cohort_ops.learner_profiles(_compared(spark, data_dir))
    counts = p.groupBy(
        F.col("grade"), F.concat(F.lit("tier"), volume_tier("correct").cast("string")).alias("tier")
    ).agg(F.count(F.lit(1)).alias("n"))
    grades = counts.groupBy(F.col("grade").alias("label")).agg(F.sum("n").alias("learners")) \
        .withColumn("kind", F.lit("grade"))
    tiers = counts.groupBy(F.col("tier").alias("label")).agg(F.sum("n").alias("learners")) \
        .withColumn("kind", F.lit("volume"))
    labels = spark.createDataFrame(
        [("grade", g) for g, _, _ in GRADE_LABELS] + [("volume", f"tier{i}") for i in range(1, 5)],
        "kind string, label string")
    out = labels.join(F.broadcast(grades.unionByName(tiers)), ["kind", "label"], "left")
    css = F.when(F.col("kind") == "grade", grade_class("label")).otherwise(F.lit(""))
    return out.select("kind", "label", css.alias("css"),
                      F.coalesce(F.col("learners"), F.lit(0)).cast("long").alias("learners"))


def at_risk_learners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learners graded critical or with three or more weak subjects."""
    p = cohort_ops.learner_profiles(_compared(spark, data_dir))
    worst = F.try_element_at(F.col("weak"), F.lit(1))
    return p.where((F.col("grade") == GRADE_LABELS[-1][0]) | (F.col("n_weak") >= 3)).select(
        "name", "learner_id", "accuracy", "grade", "n_weak",
        worst["subject"].alias("worst_subject"), worst["gap"].alias("worst_gap"))


# DuckDB SQL stating the expected rows, over the landed tables registered as views.
_COMPARED_BASE = f"""WITH {_sql.DAILY_BY_NAME_CTE},
fr AS (SELECT * FROM daily_by_name
       WHERE name NOT IN (SELECT name FROM excluded_learners WHERE name IS NOT NULL)),
cohort AS (SELECT subject, sum(questions) AS questions, sum(correct) AS correct,
                  {_sql.rate_raw('sum(correct)', 'sum(questions)')} AS cohort_rate,
                  count(DISTINCT name) AS learners FROM fr GROUP BY subject),
per AS (SELECT name, subject, sum(questions) AS questions, sum(correct) AS correct,
               min(study_date) AS first_date, min(learner_id) AS learner_id FROM fr GROUP BY ALL),
cmp AS (SELECT p.name, p.subject, p.questions, p.correct, {_sql.rate_raw('p.correct', 'p.questions')} AS score,
               c.cohort_rate, {_sql.rate_raw('p.correct', 'p.questions')} - c.cohort_rate AS gap,
               p.first_date, p.learner_id
        FROM per p JOIN cohort c USING (subject)),
prof AS (SELECT name, min(learner_id) AS learner_id, sum(questions) AS questions, sum(correct) AS correct,
                {_sql.rate_raw('sum(correct)', 'sum(questions)')} AS accuracy,
                coalesce(list(subject ORDER BY gap, first_date, subject) FILTER (WHERE gap <= -10), []) AS weak,
                coalesce(list(subject ORDER BY gap DESC, first_date, subject) FILTER (WHERE gap >= 5), [])
                  AS strong
         FROM cmp GROUP BY name)"""

COHORT_RATES_SQL = _COMPARED_BASE + "\nSELECT subject, questions, correct, cohort_rate, learners FROM cohort"

COMPARE_TO_COHORT_SQL = _COMPARED_BASE + """
SELECT name, subject, questions, correct, score, cohort_rate, gap, gap <= -10 AS weak, gap >= 5 AS strong,
       first_date FROM cmp"""

LEARNER_FEEDBACK_SQL = _COMPARED_BASE + """
SELECT name, learner_id, questions, correct, accuracy,
  CASE WHEN accuracy >= 70 THEN '優秀' WHEN accuracy >= 50 THEN '良好' WHEN accuracy >= 35 THEN '要注意'
       ELSE '要改善' END AS grade,
  weak AS weak_subjects, strong AS strong_subjects,
  list_filter([
    CASE WHEN correct >= 180 THEN 'strict_volume_1' WHEN correct >= 120 THEN 'strict_volume_2'
         WHEN correct >= 60 THEN 'strict_volume_3' ELSE 'strict_volume_4' END,
    CASE WHEN accuracy >= 70 THEN 'strict_accuracy_1' WHEN accuracy >= 50 AND len(weak) > 0 THEN 'strict_accuracy_2'
         WHEN accuracy >= 50 THEN 'strict_accuracy_3' WHEN accuracy >= 35 THEN 'strict_accuracy_4'
         ELSE 'strict_accuracy_5' END,
    CASE WHEN len(weak) > 0 THEN 'strict_advice' END], lambda x: x IS NOT NULL) AS strict_codes,
  [CASE WHEN correct >= 180 THEN 'warm_volume_1' WHEN correct >= 120 THEN 'warm_volume_2'
        WHEN correct >= 60 THEN 'warm_volume_3' ELSE 'warm_volume_4' END,
   CASE WHEN len(strong) > 0 THEN 'warm_accuracy_1' WHEN accuracy >= 50 THEN 'warm_accuracy_2'
        ELSE 'warm_accuracy_3' END,
   CASE WHEN len(weak) > 0 THEN 'warm_advice_1' ELSE 'warm_advice_2' END] AS warm_codes,
  list_filter([CASE WHEN accuracy < 50 THEN 'advice_basics' END, CASE WHEN len(weak) > 0 THEN 'advice_review' END,
               CASE WHEN len(strong) > 0 THEN 'advice_strengths' END, 'advice_habit'],
              lambda x: x IS NOT NULL)[1:3] AS advice_codes
FROM prof"""

WEAK_SUBJECTS_RANKED_SQL = _COMPARED_BASE + """
SELECT name, row_number() OVER (PARTITION BY name ORDER BY gap, first_date, subject) AS pos, subject, score, gap
FROM cmp WHERE gap <= -10"""

STRONG_SUBJECTS_RANKED_SQL = _COMPARED_BASE + """
SELECT name, row_number() OVER (PARTITION BY name ORDER BY gap DESC, first_date, subject) AS pos, subject,
       score, gap
FROM cmp WHERE gap >= 5"""

AT_RISK_LEARNERS_SQL = _COMPARED_BASE + """,
w1 AS (SELECT name, subject, gap FROM (
         SELECT *, row_number() OVER (PARTITION BY name ORDER BY gap, first_date, subject) AS rn
         FROM cmp WHERE gap <= -10) WHERE rn = 1)
SELECT p.name, p.learner_id, p.accuracy,
  CASE WHEN p.accuracy >= 70 THEN '優秀' WHEN p.accuracy >= 50 THEN '良好' WHEN p.accuracy >= 35 THEN '要注意'
       ELSE '要改善' END AS grade,
  CAST(len(p.weak) AS BIGINT) AS n_weak, w1.subject AS worst_subject, w1.gap AS worst_gap
FROM prof p LEFT JOIN w1 USING (name)
WHERE p.accuracy < 35 OR len(p.weak) >= 3"""

_PROFILE_TEXT_BASE = _COMPARED_BASE + """,
w1 AS (SELECT name, subject, score, gap FROM (
         SELECT *, row_number() OVER (PARTITION BY name ORDER BY gap, first_date, subject) AS rn
         FROM cmp WHERE gap <= -10) WHERE rn = 1),
s1 AS (SELECT name, subject, score FROM (
         SELECT *, row_number() OVER (PARTITION BY name ORDER BY gap DESC, first_date, subject) AS rn
         FROM cmp WHERE gap >= 5) WHERE rn = 1),
pv AS (SELECT p.*, CAST(CAST(p.correct AS BIGINT) AS VARCHAR) AS v_correct, printf('%.1f', p.accuracy) AS v_acc,
              array_to_string(p.weak, ', ') AS v_weak, w1.subject AS w_subject, printf('%.1f', w1.score) AS w_score,
              printf('%.1f', abs(w1.gap)) AS w_gap, s1.subject AS s_subject, printf('%.1f', s1.score) AS s_score,
              CASE WHEN p.correct >= 180 THEN '1' WHEN p.correct >= 120 THEN '2' WHEN p.correct >= 60 THEN '3'
                   ELSE '4' END AS tier
       FROM prof p LEFT JOIN w1 USING (name) LEFT JOIN s1 USING (name)),
t AS (SELECT code, text FROM feedback_templates)"""


def _fill_sql(text: str, subject: str, score: str) -> str:
    return (f"replace(replace(replace(replace(replace(replace({text}, '{{correct}}', coalesce(v_correct, '')), "
            f"'{{accuracy}}', coalesce(v_acc, '')), '{{weak_list}}', coalesce(v_weak, '')), "
            f"'{{subject}}', coalesce({subject}, '')), '{{score}}', coalesce({score}, '')), "
            f"'{{gap}}', coalesce(w_gap, ''))")


STRICT_COMMENT_SQL = _PROFILE_TEXT_BASE + f""",
c AS (
  SELECT name, 1 AS line_no, 'strict_volume_' || tier AS code, pv.* FROM pv
  UNION ALL
  SELECT name, 2, CASE WHEN accuracy >= 70 THEN 'strict_accuracy_1'
                       WHEN accuracy >= 50 AND len(weak) > 0 THEN 'strict_accuracy_2'
                       WHEN accuracy >= 50 THEN 'strict_accuracy_3' WHEN accuracy >= 35 THEN 'strict_accuracy_4'
                       ELSE 'strict_accuracy_5' END, pv.* FROM pv
  UNION ALL
  SELECT name, 3, 'strict_advice', pv.* FROM pv WHERE len(weak) > 0
)
SELECT c.name, CAST(c.line_no AS BIGINT) AS line_no, c.code, {_fill_sql('t.text', 'w_subject', 'w_score')} AS text
FROM c LEFT JOIN t USING (code)"""

WARM_COMMENT_SQL = _PROFILE_TEXT_BASE + f""",
c AS (
  SELECT name, 1 AS line_no, 'warm_volume_' || tier AS code, pv.* FROM pv
  UNION ALL
  SELECT name, 2, CASE WHEN len(strong) > 0 THEN 'warm_accuracy_1' WHEN accuracy >= 50 THEN 'warm_accuracy_2'
                       ELSE 'warm_accuracy_3' END, pv.* FROM pv
  UNION ALL
  SELECT name, 3, CASE WHEN len(weak) > 0 THEN 'warm_advice_1' ELSE 'warm_advice_2' END, pv.* FROM pv
)
SELECT c.name, CAST(c.line_no AS BIGINT) AS line_no, c.code,
  CASE WHEN c.code = 'warm_accuracy_1' THEN {_fill_sql('t.text', 's_subject', 's_score')}
       ELSE {_fill_sql('t.text', 'w_subject', 'w_score')} END AS text
FROM c LEFT JOIN t USING (code)"""

STUDY_ADVICE_SQL = _PROFILE_TEXT_BASE + f""",
cand AS (
  SELECT name, 1 AS k, 'advice_basics' AS code, pv.* FROM pv WHERE accuracy < 50
  UNION ALL SELECT name, 2, 'advice_review', pv.* FROM pv WHERE len(weak) > 0
  UNION ALL SELECT name, 3, 'advice_strengths', pv.* FROM pv WHERE len(strong) > 0
  UNION ALL SELECT name, 4, 'advice_habit', pv.* FROM pv
),
c AS (SELECT *, row_number() OVER (PARTITION BY name ORDER BY k) AS pos FROM cand)
SELECT c.name, CAST(c.pos AS BIGINT) AS pos, c.code, {_fill_sql('t.text', 'w_subject', 'w_score')} AS text
FROM c LEFT JOIN t USING (code) WHERE c.pos <= 3"""

SUBJECT_HIGHLIGHTS_SQL = _COMPARED_BASE + """
SELECT name, CASE WHEN len(strong) > 0 THEN strong[1:3] ELSE ['該当なし'] END AS strong_top,
       CASE WHEN len(weak) > 0 THEN weak[1:3] ELSE ['該当なし'] END AS weak_top
FROM prof"""

SUBJECTS_BY_SCORE_SQL = _COMPARED_BASE + """
SELECT name, row_number() OVER (PARTITION BY name ORDER BY score DESC, first_date, subject) AS pos, subject,
  CASE WHEN gap >= 5 THEN 'strong' WHEN gap <= -10 THEN 'weak' ELSE 'none' END AS tag,
  printf('%.1f', score) || '%' AS score_text,
  CASE WHEN gap >= 0 THEN '+' ELSE '' END || printf('%.1f', gap) AS gap_text
FROM cmp"""

REPORT_FILE_NAMES_SQL = _COMPARED_BASE + """,
f AS (SELECT name, learner_id,
             translate(coalesce(learner_id, '') || '_' || replace(name, ' ', '_') || '.html', '/\\', '__')
               AS file_name FROM prof)
SELECT name, learner_id, file_name, count(*) OVER (PARTITION BY file_name) AS collision FROM f"""

LEARNER_GRADES_SQL = _COMPARED_BASE + """,
g AS (SELECT CASE WHEN accuracy >= 70 THEN '優秀' WHEN accuracy >= 50 THEN '良好' WHEN accuracy >= 35 THEN '要注意'
                  ELSE '要改善' END AS grade,
             'tier' || CASE WHEN correct >= 180 THEN '1' WHEN correct >= 120 THEN '2' WHEN correct >= 60 THEN '3'
                            ELSE '4' END AS tier FROM prof),
labels AS (SELECT * FROM (VALUES ('grade', '優秀', 'evaluation-excellent'), ('grade', '良好', 'evaluation-good'),
                                 ('grade', '要注意', 'evaluation-warning'), ('grade', '要改善', 'evaluation-critical'),
                                 ('volume', 'tier1', ''), ('volume', 'tier2', ''), ('volume', 'tier3', ''),
                                 ('volume', 'tier4', '')) v(kind, label, css))
SELECT l.kind, l.label, l.css,
  CASE WHEN l.kind = 'grade' THEN (SELECT count(*) FROM g WHERE g.grade = l.label)
       ELSE (SELECT count(*) FROM g WHERE g.tier = l.label) END AS learners
FROM labels l"""

LEARNER_PROFILES_SQL = _COMPARED_BASE + """,
sc AS (SELECT name, list(struct_pack(subject := subject, score := score, cohort_rate := cohort_rate, gap := gap,
                                     questions := questions, correct := correct, first_date := first_date)
                         ORDER BY first_date, subject) AS scores
       FROM cmp GROUP BY name)
SELECT p.name, p.learner_id, p.questions, p.correct, p.accuracy,
  CASE WHEN p.accuracy >= 70 THEN '優秀' WHEN p.accuracy >= 50 THEN '良好' WHEN p.accuracy >= 35 THEN '要注意'
       ELSE '要改善' END AS grade, sc.scores, CAST(len(p.weak) AS BIGINT) AS n_weak
FROM prof p JOIN sc USING (name)"""
