"""Week-by-week queries over the ID-keyed daily facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from drillscope.functions.numbers import rate_raw
from drillscope.jobs import sqlparts as _sql
from drillscope.operators import ability, weekly
from drillscope.operators.forecast import forecast_rates
from drillscope.plans import pipelines
from drillscope.sources import tables


def _weekly_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    daily = pipelines.integrate_by_id(tables.attempts(spark, data_dir))
    return weekly.assign_weeks(daily, tables.report_weeks(spark, data_dir))


def weekly_subject_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per report week and subject: learners, days, sums and pooled rate."""
    d = _weekly_daily(spark, data_dir)
    return (d.groupBy("week_id", "subject")
            .agg(F.count_distinct("learner_id").alias("learners"), F.count_distinct("study_date").alias("days"),
                 F.sum("questions").alias("questions"), F.sum("correct").alias("correct"))
            .withColumn("rate", rate_raw("correct", "questions")))


def learner_weekly_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per learner and week: volume, rate, change from the previous active week, running total."""
    wk = weekly.week_rates(_weekly_daily(spark, data_dir), ["learner_id", "week_id"])
    w = Window.partitionBy("learner_id").orderBy("week_id")
    return wk.select(
        "learner_id", "week_id", "questions", "correct", "rate",
        F.lag("week_id").over(w).alias("prev_week_id"),
        (F.col("rate") - F.lag("rate").over(w)).alias("rate_change"),
        F.sum("questions").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("cum_questions"),
    )


#: First report week that is forecast; earlier weeks are learned from.
FIRST_FORECAST_WEEK = 40


def weekly_rate_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each learner's rate in the last report weeks, forecast from earlier weeks, beside the actual one."""
    found = forecast_rates(learner_weekly_progress(spark, data_dir), FIRST_FORECAST_WEEK)
    return found.select("learner_id", "week_id", "predicted", "actual")


def difficulty_adjusted_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each learner's rate, and the rate to expect if everybody practised the same subjects."""
    return ability.difficulty_adjusted_rates(ability.subject_totals(pipelines.integrate_by_id(tables.attempts(spark, data_dir))))[0]


def learning_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per learner and subject active in two or more weeks: first and latest week rates."""
    wk = weekly.week_rates(_weekly_daily(spark, data_dir), ["learner_id", "subject", "week_id"])
    g = wk.groupBy("learner_id", "subject").agg(
        F.count(F.lit(1)).alias("weeks"),
        F.min(F.struct("week_id", "rate")).alias("_first"),
        F.max(F.struct("week_id", "rate")).alias("_last"),
    ).where(F.col("weeks") >= 2)
    return g.select("learner_id", "subject", "weeks",
                    F.col("_first.week_id").alias("first_week"), F.col("_last.week_id").alias("last_week"),
                    F.col("_first.rate").alias("first_rate"), F.col("_last.rate").alias("last_rate"),
                    (F.col("_last.rate") - F.col("_first.rate")).alias("gain"))


def learner_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per learner: active days and weeks, first and last date, longest weekday run."""
    daily = pipelines.integrate_by_id(tables.attempts(spark, data_dir))
    dates = daily.select("learner_id", "study_date").distinct()
    base = dates.groupBy("learner_id").agg(
        F.count(F.lit(1)).alias("active_days"),
        F.count_distinct(weekly.week_monday(F.col("study_date"))).alias("active_weeks"),
        F.min("study_date").alias("first_date"), F.max("study_date").alias("last_date"))
    runs = weekly.longest_weekday_run(dates, "learner_id")
    out = base.join(runs, "learner_id", "left")
    return out.select("learner_id", "active_days", "active_weeks", "first_date", "last_date",
                      F.coalesce(F.col("longest_run"), F.lit(0)).cast("long").alias("longest_run"))


def subject_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per learner: subjects attempted, the observed subjects never attempted, coverage."""
    daily = pipelines.integrate_by_id(tables.attempts(spark, data_dir))
    per = daily.groupBy("learner_id").agg(F.collect_set("subject").alias("_mine"))
    universe = daily.agg(F.collect_set("subject")).scalar()
    return per.select("learner_id", F.size("_mine").cast("long").alias("attempted"),
                      F.sort_array(F.array_except(universe, "_mine")).alias("missing"),
                      (F.size("_mine") / F.greatest(F.size(universe), F.lit(1))).alias("coverage"))


# DuckDB SQL stating the expected rows, over the landed tables registered as views.
_WEEKLY_BASE = f"""WITH {_sql.DAILY_BY_ID_CTE},
wd AS (SELECT d.*, w.week_id FROM daily_by_id d
       JOIN report_weeks w ON d.study_date BETWEEN w.start_date AND w.start_date + 6)"""

WEEKLY_SUBJECT_RATES_SQL = _WEEKLY_BASE + f"""
SELECT week_id, subject, count(DISTINCT learner_id) AS learners, count(DISTINCT study_date) AS days,
       sum(questions) AS questions, sum(correct) AS correct,
       {_sql.rate_raw('sum(correct)', 'sum(questions)')} AS rate
FROM wd GROUP BY ALL"""

LEARNER_WEEKLY_PROGRESS_SQL = _WEEKLY_BASE + f""",
w AS (SELECT learner_id, week_id, sum(questions) AS questions, sum(correct) AS correct,
             {_sql.rate_raw('sum(correct)', 'sum(questions)')} AS rate FROM wd GROUP BY ALL)
SELECT learner_id, week_id, questions, correct, rate,
       lag(week_id) OVER (PARTITION BY learner_id ORDER BY week_id) AS prev_week_id,
       rate - lag(rate) OVER (PARTITION BY learner_id ORDER BY week_id) AS rate_change,
       sum(questions) OVER (PARTITION BY learner_id ORDER BY week_id) AS cum_questions
FROM w"""

LEARNING_GAIN_SQL = _WEEKLY_BASE + f""",
w AS (SELECT learner_id, subject, week_id, {_sql.rate_raw('sum(correct)', 'sum(questions)')} AS rate
      FROM wd GROUP BY ALL)
SELECT learner_id, subject, count(*) AS weeks, min(week_id) AS first_week, max(week_id) AS last_week,
       arg_min(rate, week_id) AS first_rate, arg_max(rate, week_id) AS last_rate,
       arg_max(rate, week_id) - arg_min(rate, week_id) AS gain
FROM w GROUP BY ALL HAVING count(*) >= 2"""

SUBJECT_COVERAGE_SQL = f"""WITH {_sql.DAILY_BY_ID_CTE},
u AS (SELECT list_sort(list(DISTINCT subject)) AS al FROM daily_by_id),
p AS (SELECT learner_id, list(DISTINCT subject) AS mine FROM daily_by_id GROUP BY learner_id)
SELECT learner_id, CAST(len(mine) AS BIGINT) AS attempted,
       list_sort(list_filter(u.al, lambda s: NOT list_contains(mine, s))) AS missing,
       len(mine) / len(u.al) AS coverage
FROM p, u"""

LEARNER_ACTIVITY_SQL = f"""WITH {_sql.DAILY_BY_ID_CTE},
d AS (SELECT DISTINCT learner_id, study_date FROM daily_by_id),
wk AS (SELECT learner_id, (study_date - DATE '1970-01-05') AS n FROM d),
ix AS (SELECT learner_id, (n // 7) * 5 + (n % 7) AS ix FROM wk WHERE n % 7 < 5),
isl AS (SELECT learner_id, ix - row_number() OVER (PARTITION BY learner_id ORDER BY ix) AS grp FROM ix),
runs AS (SELECT learner_id, max(c) AS longest_run FROM (SELECT learner_id, grp, count(*) AS c FROM isl GROUP BY ALL)
         GROUP BY learner_id),
base AS (SELECT learner_id, count(*) AS active_days, count(DISTINCT date_trunc('week', study_date)) AS active_weeks,
                min(study_date) AS first_date, max(study_date) AS last_date FROM d GROUP BY learner_id)
SELECT b.learner_id, b.active_days, b.active_weeks, b.first_date, b.last_date,
       coalesce(r.longest_run, 0) AS longest_run
FROM base b LEFT JOIN runs r USING (learner_id)"""
