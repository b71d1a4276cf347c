"""Engagement and difficulty trends, and an audit of hand-copied export files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from drillscope.functions.numbers import rate_raw
from drillscope.functions.text import file_name_of
from drillscope.jobs import sqlparts as _sql
from drillscope.jobs.weekly import _weekly_daily
from drillscope.sources import tables
from drillscope.sources.selection import COPY_MARKER, is_copy
from drillscope.sources.tables import ATTEMPT_SOURCE_COLUMNS

# Suffix that hand copies carry before '.csv': 'NAME - コピー.csv'.
COPY_SUFFIX = f" - {COPY_MARKER}"


def learner_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ID-keyed learner: longest run of consecutive active report weeks and the current run.

    The current run is the run that reaches the latest report week with any
    activity in the data (0 when the learner was not active that week), so
    learners who stopped practising stand out.
    """
    weeks = _weekly_daily(spark, data_dir).select("learner_id", "week_id").distinct()
    latest = weeks.agg(F.max("week_id")).first()[0]
    w = Window.partitionBy("learner_id").orderBy("week_id")
    runs = (weeks.withColumn("grp", F.col("week_id") - F.row_number().over(w))
            .groupBy("learner_id", "grp")
            .agg(F.count(F.lit(1)).alias("run"), F.max("week_id").alias("last_week")))
    return runs.groupBy("learner_id").agg(
        F.max("run").cast("long").alias("longest_run"),
        F.coalesce(F.max(F.when(F.col("last_week") == F.lit(latest), F.col("run"))), F.lit(0))
        .cast("long").alias("current_run"),
        F.max("last_week").alias("last_active_week"),
    )


def subject_difficulty_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per subject and report week: pooled rate against the subject's whole-year pooled rate."""
    d = _weekly_daily(spark, data_dir)
    weekly = (d.groupBy("subject", "week_id")
              .agg(F.sum("questions").alias("questions"), F.sum("correct").alias("correct"))
              .withColumn("rate", rate_raw("correct", "questions")))
    year = (d.groupBy("subject")
            .agg(F.sum("questions").alias("_q"), F.sum("correct").alias("_c"))
            .select("subject", rate_raw("_c", "_q").alias("year_rate")))
    out = weekly.join(year, "subject", "inner")
    return out.select("subject", "week_id", "questions", "correct", "rate", "year_rate",
                      (F.col("rate") - F.col("year_rate")).alias("difference"))


def _original() -> Column:
    """The path of the file that a hand copy was made from."""
    return F.regexp_replace("source_file", f"{COPY_SUFFIX}( \\([0-9]+\\))?(\\.csv)$", "$2")


def copy_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hand-copied file: its original, its lines, and how many of them the original also holds.

    The original is the same path without ' - コピー' or ' - コピー (2)' before '.csv'.
    A line that the copy repeats must be repeated as often in the original.
    Lines are compared over the nine source columns (nulls equal); a copy is
    safe to drop when every line is matched and the original landed. Only the
    lines of copies and their originals are compared.
    """
    a = tables.attempts(spark, data_dir)
    pairs = a.select("source_file").distinct().where(is_copy("source_file")).select("source_file", _original().alias("original"))
    compared = pairs.where("original <> source_file").select(F.explode(F.array("source_file", "original")).alias("source_file"))
    per_file = a.join(compared, "source_file", "left_semi").groupBy("source_file", *ATTEMPT_SOURCE_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    copies = per_file.where(is_copy("source_file")).withColumn(
        "original", _original()).where("original <> source_file")
    originals = per_file.select(F.col("source_file").alias("o_original"),
                                *[F.col(c).alias(f"o_{c}") for c in ATTEMPT_SOURCE_COLUMNS],
                                F.col("n").alias("o_n"))
    cond = [F.col("original") == F.col("o_original")] + \
        [F.col(c).eqNullSafe(F.col(f"o_{c}")) for c in ATTEMPT_SOURCE_COLUMNS]
    matched = copies.join(originals, cond, "left").select(
        "source_file", "original", "n", F.least("n", F.coalesce("o_n", F.lit(0))).alias("matched"))
    landed = a.select(F.col("source_file").alias("original")).distinct().withColumn("original_landed", F.lit(True))
    g = matched.groupBy("source_file", "original").agg(
        F.sum("n").cast("long").alias("lines"),
        F.sum("matched").cast("long").alias("matched_lines"))
    out = g.join(landed, "original", "left")
    return out.select("source_file", file_name_of("original").alias("original_name"), "original",
                      F.coalesce("original_landed", F.lit(False)).alias("original_landed"), "lines",
                      "matched_lines",
                      (F.coalesce("original_landed", F.lit(False)) & (F.col("matched_lines") == F.col("lines")))
                      .alias("safe_to_drop"))


# DuckDB SQL stating the expected rows, over the landed tables registered as views.
SUBJECT_DIFFICULTY_TREND_SQL = f"""WITH {_sql.DAILY_BY_ID_CTE},
wd AS (SELECT d.*, w.week_id FROM daily_by_id d
       JOIN report_weeks w ON d.study_date BETWEEN w.start_date AND w.start_date + 6),
wk AS (SELECT subject, week_id, sum(questions) AS questions, sum(correct) AS correct FROM wd GROUP BY ALL),
yr AS (SELECT subject, {_sql.rate_raw('sum(correct)', 'sum(questions)')} AS year_rate FROM wd GROUP BY subject)
SELECT wk.subject, wk.week_id, wk.questions, wk.correct, {_sql.rate_raw('wk.correct', 'wk.questions')} AS rate,
       yr.year_rate, {_sql.rate_raw('wk.correct', 'wk.questions')} - yr.year_rate AS difference
FROM wk JOIN yr USING (subject)"""

COPY_FILE_AUDIT_SQL = f"""WITH pf AS (
  SELECT source_file, {_sql.SOURCE_COLS}, count(*) AS n FROM drill_attempts GROUP BY ALL
), c AS (
  SELECT *, regexp_replace(source_file, ' - コピー( \\([0-9]+\\))?(\\.csv)$', '\\2') AS original FROM pf
  WHERE contains({_sql.FILE_NAME}, 'コピー')
), m AS (
  SELECT c.source_file, c.original, c.n,
         (SELECT coalesce(sum(o.n), 0) FROM pf o WHERE o.source_file = c.original
                 AND o.learner_id IS NOT DISTINCT FROM c.learner_id AND o.name IS NOT DISTINCT FROM c.name
                 AND o.study_date IS NOT DISTINCT FROM c.study_date AND o.study_time IS NOT DISTINCT FROM c.study_time
                 AND o.subject IS NOT DISTINCT FROM c.subject AND o.questions IS NOT DISTINCT FROM c.questions
                 AND o.correct IS NOT DISTINCT FROM c.correct AND o.rate IS NOT DISTINCT FROM c.rate
                 AND o.note IS NOT DISTINCT FROM c.note) AS found
  FROM c
), g AS (SELECT source_file, original, sum(n) AS lines, sum(least(n, found)) AS matched_lines
         FROM m GROUP BY ALL)
SELECT g.source_file, regexp_extract(g.original, '[^/]*$') AS original_name, g.original,
       g.original IN (SELECT source_file FROM drill_attempts) AS original_landed, g.lines, g.matched_lines,
       (g.original IN (SELECT source_file FROM drill_attempts)) AND g.matched_lines = g.lines AS safe_to_drop
FROM g"""
