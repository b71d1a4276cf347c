"""The five batch pipelines, as functions of DataFrames.

Scans and sinks stay outside: any table with the landed-attempts schema can
be passed in, and the results can be written with ``drillscope.sinks``.

- integrate_by_name: name-keyed daily facts from the filtered exports
- integrate_by_id: ID-keyed daily facts from every export, plus totals
- organize_learners: dedupe, unify each raw name's ID, per-subject totals
- learner_summary: per-learner summary with subject extremes and period
- learner_feedback: cohort comparison, grades and feedback outcome codes
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drillscope.functions.dates import parse_date_fixed
from drillscope.functions.numbers import number_or_zero
from drillscope.operators import cohort as cohort_ops
from drillscope.operators import daily as daily_ops
from drillscope.operators import feedback as feedback_ops
from drillscope.operators import summary as summary_ops
from drillscope.operators.cleaning import dedupe_attempts, exclude_by_name, with_collapsed_name
from drillscope.operators.identity import first_by_order, modal_id_by_name, unify_id_by_name
from drillscope.session import materialize
from drillscope.sources.selection import RULES, select_files

FEEDBACK_COLUMNS = [
    "name", "learner_id", "questions", "correct", "accuracy", "grade",
    "weak_subjects", "strong_subjects", "strict_codes", "warm_codes", "advice_codes",
]


def integrate_by_name(attempts: DataFrame, by: list[str] | None = None, validate: bool = True) -> DataFrame:
    """Name-keyed daily facts over the subject-filtered exports (copies included)."""
    return daily_ops.daily_by_name(select_files(attempts, "by_name"), by=by, validate=validate)


def integrate_by_id(attempts: DataFrame, by: list[str] | None = None) -> DataFrame:
    """ID-keyed daily facts over every landed file."""
    return daily_ops.daily_by_id(select_files(attempts, "by_id"), by=by)


def organize_rows(attempts: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Deduplicated week-folder rows with each raw name's modal ID as learner_id.

    Keeps the source columns, the first copy's landing position and the raw ID as
    ``typed_id``. With ``columns``, rows alike in name, raw ID and those columns become
    one, which counts them in ``attempts`` and has the landing position of their first.
    The result is stored before the ID election, as both the votes and the result read it.
    """
    deduped = dedupe_attempts(select_files(attempts, "organize"), keep_provenance=True)
    if columns is None:
        deduped = materialize(deduped)
        modal = modal_id_by_name(deduped, "name")
    else:
        first = F.min(F.struct("received_at", "source_file", "line_no")).alias("first")
        groups = deduped.groupBy("name", "learner_id", *columns).agg(F.count(F.lit(1)).alias("attempts"), first)
        deduped = materialize(groups.select("name", "learner_id", *columns, "attempts", "first.*"))
        modal = summary_ops.learner_modal_ids(deduped).withColumnRenamed("learner_id", "modal_id")
    return unify_id_by_name(deduped.withColumn("typed_id", F.col("learner_id")), modal, "name")


def organize_learners(attempts: DataFrame) -> DataFrame:
    """Per (unified ID, raw name, subject): summed questions and correct answers.

    The rows are read and deduplicated once, into one small table per (name, typed ID,
    subject); the ID election and the totals both come from it.
    """
    deduped = dedupe_attempts(select_files(attempts, "organize"), keep_provenance=False)
    cells = materialize(deduped.where(F.col("name").isNotNull())
                        .groupBy("name", "learner_id", "subject")
                        .agg(F.sum(number_or_zero("questions")).alias("questions"),
                             F.sum(number_or_zero("correct")).alias("correct"), F.count(F.lit(1)).alias("attempts")))
    return organize_totals(cells)


def organize_totals(cells: DataFrame) -> DataFrame:
    """The rows of ``organize_learners`` from sums and attempts per (name, typed ID, subject)."""
    totals = (cells.where(F.col("subject").isNotNull()).groupBy("name", "subject")
              .agg(F.sum("questions").alias("questions"), F.sum("correct").alias("correct")))
    out = totals.join(summary_ops.learner_modal_ids(cells), "name")
    return out.select("learner_id", "name", "subject", "questions", "correct")


def organize_and_summary_cells(attempts: DataFrame, excluded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The small tables that ``organize_totals`` and ``operators.summary.learner_summary`` read, from one pass.

    Finding the distinct attempts is most of the work of both jobs. They read different files,
    so each attempt keeps a flag for either job that reads a copy of it.
    """
    jobs = ("organize", "summary")
    rows = dedupe_attempts(attempts.withColumns({job: RULES[job]("source_file") for job in jobs}), keep_provenance=False, flags=jobs)
    rows = rows.where(F.col("name").isNotNull()).select(
        "name", "learner_id", "subject", *jobs, number_or_zero("questions").alias("questions"),
        number_or_zero("correct").alias("correct"), parse_date_fixed("study_date").alias("date"))
    stored = materialize(rows.groupBy("name", "learner_id", "subject", *jobs).agg(
        F.sum("questions").alias("questions"), F.sum("correct").alias("correct"), F.count(F.lit(1)).alias("attempts"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date")))
    organized, summarised = (stored.where(job).drop(*jobs) for job in jobs)
    return organized, exclude_by_name(with_collapsed_name(summarised), excluded)


def per_learner_split(rows: DataFrame) -> DataFrame:
    """What the per-learner export writes: one entry per unified ID.

    ``file_key`` is the name on the ID's first row in landing order with
    spaces made underscores, then '_' and the ID without ASCII spaces. Takes
    the rows of ``organize_rows``, grouped or not.
    """
    from drillscope.functions.keys import learner_file_key

    order = [F.col("received_at"), F.col("source_file"), F.col("line_no")]
    g = (rows.where(F.col("learner_id").isNotNull())
         .groupBy("learner_id")
         .agg(first_by_order("name", order).alias("name"),
              (F.sum("attempts") if "attempts" in rows.columns else F.count(F.lit(1))).alias("n_rows"),
              F.count_distinct("subject").alias("subjects"),
              F.array_sort(F.collect_set("name")).alias("names")))
    return g.withColumn("file_key", learner_file_key("learner_id", "name"))


def learner_summary_rows(attempts: DataFrame, excluded: DataFrame, keep_provenance: bool = False) -> DataFrame:
    """The summary job's cleaned rows (see ``operators.summary.summary_rows``)."""
    return summary_ops.summary_rows(select_files(attempts, "summary"), excluded, keep_provenance)


def learner_summary(attempts: DataFrame, excluded: DataFrame) -> DataFrame:
    """Per-learner summary: totals, rate, subject extremes, study period, attempts."""
    return summary_ops.learner_summary(summary_ops.learner_cells(learner_summary_rows(attempts, excluded)))


def learner_feedback_profiles(daily: DataFrame, excluded: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Profiles with outcome codes, from name-keyed daily facts."""
    rows = cohort_ops.feedback_rows(daily, excluded)
    compared = cohort_ops.compare_to_cohort(rows, by=by)
    profiles = cohort_ops.learner_profiles(compared, by=by)
    return feedback_ops.with_subject_lists(feedback_ops.with_feedback_codes(profiles))


def learner_feedback(daily: DataFrame, excluded: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Per learner: totals, accuracy, grade, weak/strong subjects and outcome codes."""
    by = list(by or [])
    return learner_feedback_profiles(daily, excluded, by).select(*by, *FEEDBACK_COLUMNS)


def weekly_feedback_run(attempts: DataFrame, excluded: DataFrame, weeks: DataFrame,
                        week_ids: list[int] | None = None, validate: bool = True) -> DataFrame:
    """Feedback per report week: each week's exports integrated and compared on their own.

    Rows count for a week when their source file lies in the week's folder.
    All weeks (or the listed ones) run in one pass, keyed by ``week_id``.
    An unparsable date in a week's exports fails the run, naming the week.
    """
    from drillscope.sources.selection import by_name_rule

    w = weeks.select("week_id", "folder", F.col("label").alias("period"))
    if week_ids is not None:
        w = w.where(F.col("week_id").isin(list(week_ids)))
    rows = attempts.where(by_name_rule("source_file")).withColumn(
        "folder", F.substring_index("source_file", "/", 1))
    rows = rows.join(w, "folder", "inner").drop("folder")
    daily = daily_ops.daily_by_name(rows, by=["week_id", "period"], validate=validate)
    fb = learner_feedback(daily, excluded, by=["week_id", "period"])
    return fb.select("week_id", "period", *FEEDBACK_COLUMNS)
