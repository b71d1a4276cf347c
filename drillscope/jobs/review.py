"""Practice habits, late corrections and disagreements between the batch jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drillscope.functions.dates import parse_date_lenient
from drillscope.functions.labels import grade
from drillscope.functions.numbers import number_or_zero, rate_raw
from drillscope.functions.text import id_prefix, name_collapse, name_squash
from drillscope.jobs import sqlparts as _sql
from drillscope.jobs.identity import identity_components
from drillscope.jobs.integration import integrate_by_id, integrate_by_name
from drillscope.operators.cleaning import dedupe_attempts
from drillscope.operators.summary import learner_summary
from drillscope.operators.weekly import assign_weeks, study_second
from drillscope.plans import pipelines
from drillscope.sources import tables
from drillscope.sources.tables import ATTEMPT_SOURCE_COLUMNS

#: Practice from this second of the day on is late.
LATE_FROM = 18 * 3600


def _timed_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct attempts with an ID and a clock time, counts coerced."""
    rows = dedupe_attempts(tables.attempts(spark, data_dir), keep_provenance=False)
    return rows.select(id_prefix("learner_id").alias("learner_id"), "subject", parse_date_lenient("study_date").alias("study_date"),
                       study_second(F.col("study_time")).alias("at"), number_or_zero("questions").alias("questions"),
                       number_or_zero("correct").alias("correct")).where("learner_id is not null and at is not null")


def _rate(correct: str, questions: str):
    """Unrounded percentage, null without questions."""
    return F.when(F.col(questions) != 0, F.col(correct) / F.col(questions) * 100)


def time_of_day_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per learner, the rate of attempts before and from 18:00 on, to see whether late practice pays off."""
    late = F.col("at") >= LATE_FROM
    sums = [agg for side, here in (("early", ~late), ("late", late)) for agg in (
        F.count_if(here).alias(f"{side}_attempts"),
        F.sum(F.when(here, F.col("questions")).otherwise(0.0)).alias(f"{side}_questions"),
        F.sum(F.when(here, F.col("correct")).otherwise(0.0)).alias(f"{side}_correct"))]
    per = _timed_attempts(spark, data_dir).groupBy("learner_id").agg(*sums)
    per = per.withColumns({f"{s}_rate": _rate(f"{s}_correct", f"{s}_questions") for s in ("early", "late")})
    return per.select("learner_id", "early_attempts", "early_questions", "early_rate", "late_attempts", "late_questions",
                      "late_rate", (F.col("late_rate") - F.col("early_rate")).alias("difference"))


def repeat_attempt_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per learner and subject, how much better the later attempts of a day are than its first.

    Attempts are summed per clock time first, so a day's group is small however often it was practised.
    """
    day = ["learner_id", "subject", "study_date"]
    rows = _timed_attempts(spark, data_dir).where("subject is not null and study_date is not null and questions > 0")
    times = rows.groupBy(*day, "at").agg(F.sum("questions").alias("questions"), F.sum("correct").alias("correct"))
    days = times.groupBy(*day).agg(F.min(F.struct("at", "questions", "correct")).alias("first"), F.count("*").alias("times"),
                                   F.sum("questions").alias("questions"), F.sum("correct").alias("correct")).where("times > 1")
    rates = days.select("learner_id", "subject", (F.col("first.correct") / F.col("first.questions") * 100).alias("first_rate"),
                        ((F.col("correct") - F.col("first.correct")) / (F.col("questions") - F.col("first.questions")) * 100)
                        .alias("repeat_rate"))
    gains = rates.groupBy("learner_id", "subject").agg(F.count("*").alias("days"), F.avg("first_rate").alias("first_rate"),
                                                       F.avg("repeat_rate").alias("repeat_rate"))
    return gains.withColumn("gain", F.col("repeat_rate") - F.col("first_rate"))


def feedback_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learners whose figures for a report week changed after its hand-over, because files landed late.

    The hand-over comes at the end of the Sunday that follows the week's start.
    """
    weeks = tables.report_weeks(spark, data_dir)
    rows = tables.attempts(spark, data_dir).withColumn("learner_id", id_prefix("learner_id"))
    rows = rows.groupBy(*ATTEMPT_SOURCE_COLUMNS).agg(F.min("received_at").alias("landed"))
    rows = rows.where("learner_id is not null and subject is not null").select(
        "learner_id", parse_date_lenient("study_date").alias("study_date"), "landed",
        number_or_zero("questions").alias("questions"), number_or_zero("correct").alias("correct"))
    start = F.col("start_date")
    sunday = F.date_add(start, 8 - F.when(F.dayofweek(start) == 1, 8).otherwise(F.dayofweek(start)))
    ends = weeks.select("week_id", F.date_add(sunday, 1).cast("timestamp_ntz").alias("end"))
    in_time = F.col("landed") < F.col("end")
    sums = [F.sum(c).alias(f"{c}_now") for c in ("questions", "correct")]
    sums += [F.sum(F.when(in_time, F.col(c)).otherwise(0.0)).alias(f"{c}_then") for c in ("questions", "correct")]
    found = (assign_weeks(rows, weeks).join(ends, "week_id").groupBy("week_id", "learner_id")
             .agg(*sums, F.count_if(in_time).alias("landed_then"))
             .where("questions_now <> questions_then or correct_now <> correct_then"))
    known = F.col("landed_then") > 0
    found = found.withColumns({"accuracy_then": F.when(known, rate_raw("correct_then", "questions_then")),
                               "accuracy_now": rate_raw("correct_now", "questions_now")})
    found = found.withColumns({"grade_then": F.when(known, grade("accuracy_then")), "grade_now": grade("accuracy_now")})
    return found.select("week_id", "learner_id", "questions_then", "correct_then", "accuracy_then", "grade_then",
                        "questions_now", "correct_now", "accuracy_now", "grade_now",
                        (~F.col("grade_then").eqNullSafe(F.col("grade_now"))).alias("grade_changed"))


def exclusion_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Excluded learners whose rows still reach the summary or the feedback under another spelling."""
    listed = tables.excluded_learners(spark, data_dir).select("name").distinct()
    nodes = identity_components(spark, data_dir).where("node_kind = 'name'").select(F.col("node").alias("squashed"), "component")
    spellings = tables.attempts(spark, data_dir).where("name is not null").groupBy("name").count()
    spellings = spellings.select(name_squash("name").alias("squashed"), name_collapse("name").alias("collapsed"), "count")
    for form in ("squashed", "collapsed"):
        entries = listed.select(F.col("name").alias(form), F.lit(True).alias(f"{form}_listed"))
        spellings = spellings.join(entries, form, "left")
    passes = F.col("collapsed_listed").isNull()
    per = spellings.join(nodes, "squashed").groupBy("component").agg(
        F.sum("count").alias("n_rows"), F.sum(F.when(passes, F.col("count"))).alias("in_summary"),
        F.sum(F.when(F.col("squashed_listed").isNull(), F.col("count"))).alias("in_feedback"),
        F.array_sort(F.collect_set(F.when(passes, F.col("collapsed")))).alias("spellings"))
    found = listed.withColumn("squashed", name_squash("name")).join(nodes, "squashed", "left").join(per, "component", "left")
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_rows", "in_summary", "in_feedback")]
    return found.select("name", *counts, F.coalesce("spellings", F.array().cast("array<string>")).alias("spellings"))


def report_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The questions and rate that each of the four batch jobs reports for a learner, side by side."""
    nodes = identity_components(spark, data_dir)
    organized, summarised = pipelines.organize_and_summary_cells(tables.attempts(spark, data_dir), tables.excluded_learners(spark, data_dir))
    outputs = {"by_name": (integrate_by_name(spark, data_dir), "name"), "by_id": (integrate_by_id(spark, data_dir), "id"),
               "organized": (pipelines.organize_totals(organized), "name"), "summary": (learner_summary(summarised), "name")}
    rows = None
    for job, (output, kind) in outputs.items():
        node = F.col("learner_id") if kind == "id" else name_squash("name")
        part = output.groupBy(node.alias("node")).agg(F.sum("questions").alias("questions"), F.sum("correct").alias("correct"))
        part = part.select(F.lit(kind).alias("node_kind"), "node", F.lit(job).alias("job"), "questions", "correct")
        rows = part if rows is None else rows.unionByName(part)
    sums = [F.sum(F.when(F.col("job") == job, F.col(c)).otherwise(0.0)).alias(f"{c}_{job}") for job in outputs for c in ("questions", "correct")]
    per = rows.join(nodes, ["node_kind", "node"]).groupBy("component").agg(*sums)
    columns = [c for job in outputs for c in (F.col(f"questions_{job}"), _rate(f"correct_{job}", f"questions_{job}").alias(f"rate_{job}"))]
    questions = [F.col(f"questions_{job}") for job in outputs]
    return per.select("component", *columns, (F.greatest(*questions) - F.least(*questions)).alias("spread"))


# DuckDB SQL stating the expected rows, over the landed tables registered as views.
_TIMED = f"""WITH t AS (
  SELECT substr(learner_id, 1, 6) AS learner_id, subject, {_sql.lenient_date('study_date')} AS d,
         {_sql.num('questions')} AS q, {_sql.num('correct')} AS c,
         CAST(split_part(study_time, ':', 1) AS INT) * 3600 + CAST(split_part(study_time, ':', 2) AS INT) * 60
           + coalesce(TRY_CAST(split_part(study_time, ':', 3) AS INT), 0) AS clock
  FROM (SELECT DISTINCT {_sql.SOURCE_COLS} FROM drill_attempts)
  WHERE learner_id IS NOT NULL
    AND regexp_matches(study_time, '^(([01]?[0-9]|2[0-3]):[0-5][0-9]|([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])$')
)"""

TIME_OF_DAY_EFFECT_SQL = _TIMED + """, s AS (
  SELECT learner_id, clock >= 64800 AS late, count(*) AS n, sum(q) AS q, sum(c) / nullif(sum(q), 0) * 100 AS r FROM t GROUP BY ALL
)
SELECT learner_id, coalesce(e.n, 0), coalesce(e.q, 0.0), e.r, coalesce(l.n, 0), coalesce(l.q, 0.0), l.r, l.r - e.r
FROM (SELECT * FROM s WHERE NOT late) e FULL JOIN (SELECT * FROM s WHERE late) l USING (learner_id)"""

REPEAT_ATTEMPT_GAIN_SQL = _TIMED + """, f AS (
  SELECT *, clock = min(clock) OVER (PARTITION BY learner_id, subject, d) AS first FROM t
  WHERE subject IS NOT NULL AND d IS NOT NULL AND q > 0
), r AS (
  SELECT learner_id, subject, d, sum(c) FILTER (WHERE first) / sum(q) FILTER (WHERE first) * 100 AS a,
         sum(c) FILTER (WHERE NOT first) / sum(q) FILTER (WHERE NOT first) * 100 AS b
  FROM f GROUP BY ALL HAVING count(*) FILTER (WHERE NOT first) > 0
)
SELECT learner_id, subject, count(*), avg(a), avg(b), avg(b) - avg(a) FROM r GROUP BY ALL"""
