"""Dedupe, exclusion and data-quality operators over landed attempt rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from drillscope.functions.dates import parse_date_lenient
from drillscope.functions.numbers import is_junk, number_or_zero
from drillscope.functions.text import name_collapse, strip_whitespace
from drillscope.sources.selection import is_copy
from drillscope.sources.tables import ATTEMPT_SOURCE_COLUMNS


def dedupe_attempts(df: DataFrame, keep_provenance: bool = True, flags: tuple[str, ...] = ()) -> DataFrame:
    """One row per distinct attempt over the nine source columns (nulls equal).

    Most attempts landed once, so combining copies before the shuffle would hold
    nearly every row of an input split in memory. The rows are dealt out by
    attempt first, and each task then groups a small part. Adds ``copies`` and ``first_received``; with ``keep_provenance``
    also the landing position of the first copy (earliest received_at, then
    smallest source_file, then line_no). A boolean column among ``flags`` is
    true if it is true for any copy.
    """
    aggs = [F.count(F.lit(1)).alias("copies"), F.min("received_at").alias("first_received"),
            *[F.bool_or(f).alias(f) for f in flags]]
    if keep_provenance:
        aggs.append(F.min(F.struct("received_at", "source_file", "line_no")).alias("_first"))
    keys = [F.col(c) for c in ATTEMPT_SOURCE_COLUMNS]
    if keep_provenance:  # Spark sorts for this minimum, and most rows already differ in a leading hash
        keys.insert(0, F.xxhash64(*ATTEMPT_SOURCE_COLUMNS).alias("_hash"))
    out = df.repartition(*ATTEMPT_SOURCE_COLUMNS).groupBy(*keys).agg(*aggs)
    if keep_provenance:
        out = out.select(*ATTEMPT_SOURCE_COLUMNS, "copies", "first_received", *flags,
                         F.col("_first.source_file").alias("source_file"),
                         F.col("_first.line_no").alias("line_no"),
                         F.col("_first.received_at").alias("received_at"))
    return out


def exclude_by_name(df: DataFrame, excluded: DataFrame, name_col: str = "name") -> DataFrame:
    """Drop rows whose (already cleaned) name equals a listed name exactly.

    The list itself is not cleaned. Rows with a null name never match and
    stay. Spark broadcasts the list while its size in bytes allows that.

    An anti join would be moved ahead of a grouping of ``df``, where each
    name is cleaned once more on every row.
    """
    names = excluded.select(F.col("name").alias("_xname")).where(F.col("_xname").isNotNull()).distinct()
    return df.join(names, F.col(name_col) == F.col("_xname"), "left").where(F.col("_xname").isNull()).drop("_xname")


def with_collapsed_name(df: DataFrame) -> DataFrame:
    return df.withColumn("name", name_collapse("name"))


def file_quality(df: DataFrame) -> DataFrame:
    """Per landed file: unusable dates, junk counts, null keys, impossible scores."""
    q = number_or_zero("questions")
    c = number_or_zero("correct")
    return df.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("study_date").isNotNull() & parse_date_lenient("study_date").isNull()).alias("bad_date"),
        F.count_if(F.col("study_date").isNull()).alias("null_date"),
        F.count_if(F.col("name").isNull()).alias("null_name"),
        F.count_if(F.col("learner_id").isNull()).alias("null_id"),
        F.count_if(F.col("subject").isNull()).alias("null_subject"),
        F.count_if(is_junk("questions") | is_junk("correct")).alias("junk_count"),
        F.count_if(c > q).alias("over_correct"),
        F.count_if(q == 0).alias("zero_questions"),
    )


def duplicate_sources(df: DataFrame) -> DataFrame:
    """Per landed file: its lines, lines also landed from another file, repeats within itself.

    Pre-aggregates to one row per (attempt, file) before the window, so a
    window group holds one row per file that carries the attempt. Both steps use
    one shuffle by attempt, which leaves each task a small part to group.
    """
    per_file = df.repartition(*ATTEMPT_SOURCE_COLUMNS).groupBy(*ATTEMPT_SOURCE_COLUMNS, "source_file").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy(*ATTEMPT_SOURCE_COLUMNS)
    tagged = per_file.withColumn("n_files", F.count(F.lit(1)).over(w))
    return tagged.groupBy("source_file").agg(
        F.sum("n").cast("long").alias("n_rows"),
        F.sum(F.when(F.col("n_files") > 1, F.col("n")).otherwise(0)).cast("long").alias("dup_in_other"),
        F.sum(F.col("n") - 1).cast("long").alias("dup_in_self"),
    ).withColumn("is_copy", is_copy("source_file"))


def subject_label_variants(df: DataFrame) -> DataFrame:
    """Subject labels that differ only by surrounding whitespace."""
    raw = (df.where(F.col("subject").isNotNull())
           .groupBy("subject").agg(F.count(F.lit(1)).alias("n")))
    g = (raw.groupBy(strip_whitespace("subject").alias("canonical"))
         .agg(F.array_sort(F.collect_list("subject")).alias("variants"), F.sum("n").alias("n_rows")))
    return g.where(F.size("variants") >= 2).select("canonical", "variants", F.col("n_rows").cast("long"))
