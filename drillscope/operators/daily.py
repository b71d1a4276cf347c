"""Daily facts: one row per learner, study date and subject.

Two keyings exist. The name-keyed facts squash each name (all whitespace and
underscores deleted) and label it with its modal ID; the ID-keyed facts cut
each ID to its six-character prefix and label it with the prefix's preferred
name. Both aggregate first and attach the identity afterwards, so the join
sees at most one row per learner, day and subject - a learner holding a third
of all attempts still yields only a few thousand daily rows.

Every function takes optional leading grouping keys ``by`` (for example a
report week) so the same plan computes many independent runs in one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drillscope.functions.dates import parse_date_lenient, parse_date_strict
from drillscope.functions.numbers import number_or_zero, rate_int, rate_one_decimal
from drillscope.functions.text import has_kanji, id_prefix, name_compact, name_squash
from drillscope.session import materialize

DAILY_BY_NAME_COLUMNS = ["learner_id", "name", "study_date", "subject", "questions", "correct", "rate"]
DAILY_BY_ID_COLUMNS = DAILY_BY_NAME_COLUMNS


class UnparsableDateError(ValueError):
    """Raised when the strict date rule meets text it cannot read."""


def name_day_cells(rows: DataFrame, by: list[str] | None = None) -> DataFrame:
    """One pass over the rows: per (name, typed ID, date, subject) sums, rows and bad dates.

    Names are squashed, dates parsed strictly, counts coerced. Null keys stay
    as their own groups, so both the ID votes (over all rows) and the daily
    sums (rows with name, date and subject) derive from this one aggregation,
    and ``bad_dates`` counts every non-null date text that did not parse.
    """
    by = list(by or [])
    prepared = rows.select(
        *by,
        name_squash("name").alias("name"),
        "learner_id",
        parse_date_strict("study_date").alias("study_date"),
        "subject",
        number_or_zero("questions").alias("questions"),
        number_or_zero("correct").alias("correct"),
        F.col("study_date").isNotNull().alias("_dated"),
    )
    return prepared.groupBy(*by, "name", "learner_id", "study_date", "subject").agg(
        F.sum("questions").alias("questions"), F.sum("correct").alias("correct"),
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("_dated") & F.col("study_date").isNull()).alias("bad_dates"),
    )


def check_no_bad_dates(cells: DataFrame, by: list[str]) -> None:
    """Fail the run when some non-null date text is not a valid yyyy/M/d date, naming the run's keys ``by``."""
    bad = cells.where(F.col("bad_dates") > 0).select("name", *by).orderBy(*by, "name").first()
    if bad:
        where = "".join(f", {k} {bad[k]!r}" for k in by)
        raise UnparsableDateError(f"unparsable study_date on rows of learner {bad['name']!r}{where}")


def daily_by_name(rows: DataFrame, by: list[str] | None = None, validate: bool = True) -> DataFrame:
    """Name-keyed daily facts (sums, one-decimal rate, modal ID).

    ``rows`` are landed attempt rows already restricted to the files this job
    reads. Names are squashed; dates must be strict yyyy/M/d; counts are
    coerced. The single pre-aggregation is checkpointed and both the ID
    election and the daily sums are read from it.

    When ``validate``, a non-null date text that does not parse fails the run
    before anything is returned.
    """
    by = list(by or [])
    cells = materialize(name_day_cells(rows, by))
    if validate:
        check_no_bad_dates(cells, by)
    votes = (cells.where(F.col("name").isNotNull() & F.col("learner_id").isNotNull())
             .groupBy(*by, "name", "learner_id").agg(F.sum("n_rows").alias("_votes")))
    best = F.min(F.struct((-F.col("_votes")).alias("nv"), F.col("learner_id").alias("v")))
    modal = votes.groupBy(*by, "name").agg(best["v"].alias("learner_id"))
    daily = (cells
             .where(F.col("name").isNotNull() & F.col("study_date").isNotNull() & F.col("subject").isNotNull())
             .groupBy(*by, "name", "study_date", "subject")
             .agg(F.sum("questions").alias("questions"), F.sum("correct").alias("correct")))
    labelled = daily.join(modal, [*by, "name"], "left")
    return labelled.select(*by, "learner_id", "name", "study_date", "subject", "questions", "correct",
                           rate_one_decimal("correct", "questions").alias("rate"))


def id_day_cells(rows: DataFrame, by: list[str] | None = None, prefix_len: int = 6) -> DataFrame:
    """One pass: per (ID prefix, compacted name, lenient date, subject) sums and rows."""
    by = list(by or [])
    prepared = rows.where(F.col("learner_id").isNotNull()).select(
        *by,
        id_prefix("learner_id", prefix_len).alias("learner_id"),
        name_compact("name").alias("cname"),
        parse_date_lenient("study_date").alias("study_date"),
        "subject",
        number_or_zero("questions").alias("questions"),
        number_or_zero("correct").alias("correct"),
    )
    return prepared.groupBy(*by, "learner_id", "cname", "study_date", "subject").agg(
        F.sum("questions").alias("questions"), F.sum("correct").alias("correct"),
        F.count(F.lit(1)).alias("n_rows"))


def daily_by_id(rows: DataFrame, by: list[str] | None = None, prefix_len: int = 6) -> DataFrame:
    """ID-keyed daily facts (sums, integer rate, preferred kanji name).

    Dates are read leniently (slash or dash, optional time); unreadable dates,
    null IDs and null subjects leave the row out. Prefixes without any name
    are left out. Name votes and daily sums come from one checkpointed
    pre-aggregation.
    """
    by = list(by or [])
    cells = materialize(id_day_cells(rows, by, prefix_len))
    votes = (cells.where(F.col("cname").isNotNull())
             .groupBy(*by, "learner_id", "cname").agg(F.sum("n_rows").alias("votes")))
    rank = F.struct(F.when(has_kanji("cname"), F.lit(0)).otherwise(F.lit(1)).alias("k"),
                    (-F.col("votes")).alias("nv"), F.col("cname").alias("n"))
    names = votes.groupBy(*by, "learner_id").agg(F.min(rank)["n"].alias("name"))
    daily = (cells.where(F.col("study_date").isNotNull() & F.col("subject").isNotNull())
             .groupBy(*by, "learner_id", "study_date", "subject")
             .agg(F.sum("questions").alias("questions"), F.sum("correct").alias("correct")))
    labelled = daily.join(names, [*by, "learner_id"], "inner")
    return labelled.select(*by, "learner_id", "name", "study_date", "subject", "questions", "correct",
                           rate_int("correct", "questions").alias("rate"))


def learner_totals(daily: DataFrame) -> DataFrame:
    """Per ID-keyed learner: sums and integer rate."""
    t = daily.groupBy("learner_id", "name").agg(F.sum("questions").alias("questions"),
                                                 F.sum("correct").alias("correct"))
    return t.withColumn("rate", rate_int("correct", "questions"))


def dataset_profile(daily: DataFrame) -> DataFrame:
    """One row: distinct IDs, names, dates and subjects of the daily facts."""
    return daily.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("learner_id").alias("n_ids"),
        F.count_distinct("name").alias("n_names"),
        F.count_distinct("study_date").alias("n_dates"),
        F.count_distinct("subject").alias("n_subjects"),
        F.array_sort(F.collect_set("subject")).alias("subjects"),
    )
