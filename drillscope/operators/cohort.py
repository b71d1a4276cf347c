"""Cohort comparison: each learner's subject scores against the pooled cohort rate.

The cohort baseline is one row per subject (bounded by the subject list), so
its join to the per-(learner, subject) scores is a broadcast of a tiny table
that adaptive execution picks from runtime sizes. Per-learner lists of
subjects are built with ``collect_list`` over already aggregated
(learner, subject) rows, so each list is bounded by the number of subjects.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drillscope.functions.labels import grade
from drillscope.functions.numbers import rate_raw
from drillscope.operators.cleaning import exclude_by_name

WEAK_GAP = -10.0
STRONG_GAP = 5.0

SCORE_FIELDS = ["subject", "score", "cohort_rate", "gap", "questions", "correct", "first_date"]


def feedback_rows(daily: DataFrame, excluded: DataFrame) -> DataFrame:
    """Name-keyed daily facts minus rows whose name is on the exclusion list."""
    return exclude_by_name(daily, excluded, "name")


def cohort_rates(rows: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Pooled unrounded rate per subject over all (non-excluded) learners."""
    by = list(by or [])
    return (rows.groupBy(*by, "subject")
            .agg(F.sum("questions").alias("questions"), F.sum("correct").alias("correct"),
                 F.count_distinct("name").alias("learners"))
            .withColumn("cohort_rate", rate_raw("correct", "questions"))
            .select(*by, "subject", "questions", "correct", "cohort_rate", "learners"))


def compare_to_cohort(rows: DataFrame, by: list[str] | None = None,
                      weak_gap: float = WEAK_GAP, strong_gap: float = STRONG_GAP) -> DataFrame:
    """Per (learner, subject): raw score, cohort rate, gap and weak/strong flags.

    Flags use the unrounded double gap. ``learner_id`` is carried along (all
    daily rows of a name share it).
    """
    by = list(by or [])
    per = (rows.groupBy(*by, "name", "subject")
           .agg(F.sum("questions").alias("questions"), F.sum("correct").alias("correct"),
                F.min("study_date").alias("first_date"), F.min("learner_id").alias("learner_id")))
    cohort = cohort_rates(rows, by).select(*by, "subject", "cohort_rate")
    out = per.join(cohort, [*by, "subject"], "inner")
    score = rate_raw("correct", "questions")
    out = out.withColumn("score", score).withColumn("gap", F.col("score") - F.col("cohort_rate"))
    return out.select(*by, "name", "learner_id", "subject", "questions", "correct", "score", "cohort_rate", "gap",
                      (F.col("gap") <= weak_gap).alias("weak"), (F.col("gap") >= strong_gap).alias("strong"),
                      "first_date")


def _sorted_subjects(scores: Column, flag: str, key) -> Column:
    picked = F.filter(scores, lambda s: s[flag])
    keyed = F.transform(picked, lambda s: F.struct(key(s).alias("k"), s["first_date"].alias("d"),
                                                   s["subject"].alias("subject"), s.alias("s")))
    return F.transform(F.array_sort(keyed), lambda e: e["s"])


def learner_profiles(compared: DataFrame, by: list[str] | None = None) -> DataFrame:
    """One nested record per learner with totals, accuracy, grade and ordered scores.

    Adds ``weak`` (weak scores by ascending gap) and ``strong`` (strong scores
    by descending gap), ties broken by earliest date, then subject.
    """
    by = list(by or [])
    entry = F.struct(F.col("first_date").alias("_d"), F.col("subject").alias("_s"),
                     *[F.col(f) for f in SCORE_FIELDS], F.col("weak"), F.col("strong"))
    g = compared.groupBy(*by, "name").agg(
        F.min("learner_id").alias("learner_id"),
        F.sum("questions").alias("questions"),
        F.sum("correct").alias("correct"),
        F.array_sort(F.collect_list(entry)).alias("_entries"),
    )
    full = F.transform("_entries", lambda e: F.struct(*[e[f].alias(f) for f in [*SCORE_FIELDS, "weak", "strong"]]))
    g = g.withColumn("_full", full)
    g = g.withColumns({
        "accuracy": rate_raw("correct", "questions"),
        "weak": _sorted_subjects(F.col("_full"), "weak", lambda s: s["gap"]),
        "strong": _sorted_subjects(F.col("_full"), "strong", lambda s: -s["gap"]),
        "scores": F.transform("_full", lambda e: F.struct(*[e[f].alias(f) for f in SCORE_FIELDS])),
    })
    g = g.withColumn("grade", grade("accuracy")).withColumn("n_weak", F.size("weak").cast("long"))
    return g.select(*by, "name", "learner_id", "questions", "correct", "accuracy", "grade", "scores", "n_weak",
                    "weak", "strong")


def ranked_subjects(compared: DataFrame, flag: str, by: list[str] | None = None) -> DataFrame:
    """Weak subjects worst gap first, or strong subjects best gap first, with positions."""
    by = list(by or [])
    gap_order = F.col("gap").asc() if flag == "weak" else F.col("gap").desc()
    w = Window.partitionBy(*by, "name").orderBy(gap_order, F.col("first_date").asc(), F.col("subject").asc())
    return (compared.where(F.col(flag))
            .withColumn("pos", F.row_number().over(w).cast("long"))
            .select(*by, "name", "pos", "subject", "score", "gap"))
