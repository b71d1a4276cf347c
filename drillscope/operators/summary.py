"""The learner summary job: per cleaned name, totals, rates and subject extremes.

Rows are deduplicated over the nine source columns, names collapsed (trimmed,
inner whitespace runs turned into one space) and the exclusion list applied.
Everything per learner is derived from one (name, subject) aggregation, so
the heavy input is shuffled once for dedupe and once for that aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drillscope.functions.dates import format_date, parse_date_fixed
from drillscope.functions.numbers import number_or_zero, rate_one_decimal
from drillscope.operators.cleaning import dedupe_attempts, exclude_by_name
from drillscope.functions.text import name_collapse
from drillscope.session import materialize

MIN_ELIGIBLE_QUESTIONS = 10
NO_SUBJECT = "N/A"
PERIOD_SEPARATOR = "〜"

SUMMARY_COLUMNS = [
    "name", "learner_id", "questions", "correct", "rate", "n_subjects",
    "weakest_subject", "weakest_rate", "strongest_subject", "strongest_rate",
    "period", "n_attempts",
]


def summary_rows(selected: DataFrame, excluded: DataFrame, keep_provenance: bool = False) -> DataFrame:
    """Deduplicated rows with collapsed names, after exclusion (null names kept).

    Keeps the raw text columns and the coerced counts; with
    ``keep_provenance`` also the landing position of the first copy.
    """
    deduped = dedupe_attempts(selected, keep_provenance=keep_provenance)
    cleaned = deduped.withColumn("name", name_collapse("name"))
    kept = exclude_by_name(cleaned, excluded, "name")
    return kept.withColumns({
        "q": number_or_zero("questions"),
        "c": number_or_zero("correct"),
        "date": parse_date_fixed("study_date"),
    })


def learner_cells(rows: DataFrame, unnamed: bool = False) -> DataFrame:
    """One checkpointed pass: per (name, typed ID, subject) sums, rows and date range.

    Null IDs and null subjects stay as their own groups, with ``unnamed`` also
    null names. The learner summary, the subject tables and the ID election
    are all read from this table.
    """
    cells = ((rows if unnamed else rows.where(F.col("name").isNotNull()))
             .groupBy("name", "learner_id", "subject")
             .agg(F.sum("q").alias("questions"), F.sum("c").alias("correct"),
                  F.count(F.lit(1)).alias("attempts"),
                  F.min("date").alias("first_date"), F.max("date").alias("last_date")))
    return materialize(cells)


def learner_subject_aggregate(cells: DataFrame) -> DataFrame:
    """Per (name, subject) including a null-subject group: sums, rows, date range."""
    return cells.groupBy("name", "subject").agg(
        F.sum("questions").alias("questions"), F.sum("correct").alias("correct"),
        F.sum("attempts").alias("attempts"),
        F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"))


def learner_modal_ids(cells: DataFrame) -> DataFrame:
    """Each name's most frequent typed ID (ties to the smallest), null if none."""
    votes = (cells.where(F.col("learner_id").isNotNull())
             .groupBy("name", "learner_id").agg(F.sum("attempts").alias("_votes")))
    best = F.min(F.struct((-F.col("_votes")).alias("nv"), F.col("learner_id").alias("v")))
    return votes.groupBy("name").agg(best["v"].alias("learner_id"))


def learner_subject_stats(cells: DataFrame) -> DataFrame:
    """Per (name, subject), both non-null: sums, attempts, rate, eligibility, modal ID."""
    agg = learner_subject_aggregate(cells)
    stats = agg.where(F.col("subject").isNotNull()).select(
        "name", "subject", "questions", "correct", F.col("attempts").cast("long").alias("attempts"),
        rate_one_decimal("correct", "questions").alias("rate"),
        (F.col("questions") >= MIN_ELIGIBLE_QUESTIONS).alias("eligible"),
    )
    out = stats.join(learner_modal_ids(cells), "name", "left")
    return out.select("name", "learner_id", "subject", "questions", "correct", "attempts", "rate", "eligible")


def learner_summary(cells: DataFrame) -> DataFrame:
    """One row per cleaned name with the twelve summary columns."""
    agg = learner_subject_aggregate(cells)
    subj_rate = rate_one_decimal("correct", "questions")
    eligible = F.col("subject").isNotNull() & (F.col("questions") >= MIN_ELIGIBLE_QUESTIONS)
    weakest = F.min(F.when(eligible, F.struct(subj_rate.alias("r"), F.col("subject").alias("s"))))
    strongest = F.min(F.when(eligible, F.struct((-subj_rate).alias("r"), F.col("subject").alias("s"))))
    per_name = agg.groupBy("name").agg(
        F.sum("questions").alias("questions"),
        F.sum("correct").alias("correct"),
        F.count("subject").alias("n_subjects"),
        weakest.alias("_weak"),
        strongest.alias("_strong"),
        F.min("first_date").alias("_first"),
        F.max("last_date").alias("_last"),
        F.sum("attempts").alias("n_attempts"),
    )
    period = F.when(
        F.col("_first").isNotNull(),
        F.concat(format_date("_first", "month_day"), F.lit(PERIOD_SEPARATOR), format_date("_last", "month_day")),
    ).otherwise(F.lit(f"N/A{PERIOD_SEPARATOR}N/A"))
    out = per_name.select(
        "name", "questions", "correct",
        rate_one_decimal("correct", "questions", on_zero=0.0).alias("rate"),
        F.col("n_subjects").cast("long").alias("n_subjects"),
        F.coalesce(F.col("_weak.s"), F.lit(NO_SUBJECT)).alias("weakest_subject"),
        F.coalesce(F.col("_weak.r"), F.lit(0.0)).alias("weakest_rate"),
        F.coalesce(F.col("_strong.s"), F.lit(NO_SUBJECT)).alias("strongest_subject"),
        F.coalesce(-F.col("_strong.r"), F.lit(0.0)).alias("strongest_rate"),
        period.alias("period"),
        F.col("n_attempts").cast("long").alias("n_attempts"),
    )
    return out.join(learner_modal_ids(cells), "name", "left").select(*SUMMARY_COLUMNS)


def subject_overview(cells: DataFrame) -> DataFrame:
    """Per non-null subject over ``learner_cells``: sums, distinct learners, rate.

    Rows with a null name count in the sums but not among the learners.
    """
    per = (cells.where(F.col("subject").isNotNull())
           .groupBy("subject", "name").agg(F.sum("questions").alias("q"), F.sum("correct").alias("c")))
    return (per.groupBy("subject")
            .agg(F.sum("q").alias("questions"), F.sum("c").alias("correct"), F.count("name").alias("learners"))
            .withColumn("rate", rate_one_decimal("correct", "questions")))


def cohort_stats(summary: DataFrame) -> DataFrame:
    """Mean, exact median and extremes of the learners' rounded rates.

    Spark's median keeps one count per distinct value, and one-decimal rates have few.
    """
    return summary.agg(
        F.count("rate").alias("learners"),
        F.avg("rate").alias("mean"),
        F.median("rate").alias("median"),
        F.max("rate").alias("max_rate"),
        F.min("rate").alias("min_rate"),
    )


def cohort_extremes(summary: DataFrame) -> DataFrame:
    """Best and worst learner by rounded rate; ties to the smallest name."""
    best = F.min(F.struct((-F.col("rate")).alias("r"), F.col("name").alias("n")))
    worst = F.min(F.struct(F.col("rate").alias("r"), F.col("name").alias("n")))
    return summary.agg(best.alias("_b"), worst.alias("_w")).select(
        F.col("_b.n").alias("best_name"), (-F.col("_b.r")).alias("best_rate"),
        F.col("_w.n").alias("worst_name"), F.col("_w.r").alias("worst_rate"),
    )


def stage_counts(selected: DataFrame, excluded: DataFrame) -> DataFrame:
    """Row counts through the summary job's cleaning stages, in one pass: counts per name, then over the names."""
    deduped = dedupe_attempts(selected, keep_provenance=False)
    names = deduped.groupBy(name_collapse("name").alias("name")).agg(
        F.sum("copies").alias("read"), F.count(F.lit(1)).alias("rows"))
    listed = excluded.where("name is not null").select("name", F.lit(True).alias("listed")).distinct()
    kept = F.col("listed").isNull()
    stages = {
        "read": F.sum("read"),
        "deduplicated": F.sum("rows"),
        "after_exclusion": F.sum(F.when(kept, F.col("rows"))),
        "null_name": F.sum(F.when(F.col("name").isNull(), F.col("rows"))),
        "learners": F.count_if(kept & F.col("name").isNotNull()),
    }
    counts = names.join(listed, "name", "left").agg(*[F.coalesce(n, F.lit(0)).alias(stage) for stage, n in stages.items()])
    return counts.select(F.explode(F.array(*[F.struct(F.lit(s).alias("stage"), F.col(s).alias("n")) for s in stages])).alias("s")).select("s.*")


def all_rows_order() -> list:
    """The published order of the cleaned rows: name, date, time, landing position.

    Names and dates sort with nulls last; the remaining source columns complete
    the order where a landing position repeats. Takes the dates that
    ``summary_rows`` has parsed: a sort works out an expression at every comparison.
    """
    tie_break = ["study_date", "learner_id", "subject", "questions", "correct", "rate", "note"]
    return [F.col("name").asc_nulls_last(), F.col("date").asc_nulls_last(),
            F.col("study_time").asc_nulls_last(), F.col("source_file").asc(), F.col("line_no").asc(),
            *[F.col(c).asc_nulls_last() for c in tie_break]]
