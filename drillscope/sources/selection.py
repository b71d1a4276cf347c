"""Which landed export files each job reads.

The exports land as ``FOLDER/FILE.csv`` (week folders named yyyyMMdd-MMdd) and
``FOLDER/student_data/NAME_ID.csv`` (per-learner re-exports). Hand copies
carry 'コピー' ("copy") in their file name. The four batch jobs disagree on
which of these they read; the rules are expressed as column predicates on
``source_file`` so they prune rows before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drillscope.functions.text import file_name_of

# File-name glob of the subject-filtered exports: *学習記録_フィルター済み_*.csv
FILTERED_EXPORT_REGEX = r"^.*学習記録_フィルター済み_.*\.csv$"
COPY_MARKER = "コピー"
SUBFOLDER = "student_data"


def in_subfolder(path: Column | str = "source_file") -> Column:
    p = F.col(path) if isinstance(path, str) else path
    return F.concat(F.lit("/"), p).contains(f"/{SUBFOLDER}/")


def is_copy(path: Column | str = "source_file") -> Column:
    return file_name_of(path).contains(COPY_MARKER)


def by_name_rule(path: Column | str = "source_file") -> Column:
    """Filtered exports, copies included (the name-keyed integration)."""
    return file_name_of(path).rlike(FILTERED_EXPORT_REGEX)


def by_id_rule(path: Column | str = "source_file") -> Column:
    """Every file at any depth (the ID-keyed integration)."""
    return F.lit(True)


def organize_rule(path: Column | str = "source_file") -> Column:
    """Files directly in a week folder, not in student_data/."""
    return ~in_subfolder(path)


def summary_rule(path: Column | str = "source_file") -> Column:
    """Week-folder files without 'コピー' in the name, plus all of student_data/."""
    return in_subfolder(path) | ~is_copy(path)


def summary_skip_reason(path: Column, encoding: Column, status: Column, header: Column) -> Column:
    """Why the summary job leaves out an export, or null if it reads it.

    It reads ``FOLDER/FILE.csv`` without 'コピー' in the file name and all ``FOLDER/student_data/FILE.csv``,
    if they are UTF-8, well formed and have a name and a subject column. ``path`` begins with FOLDER.
    """
    parts = F.split(path, "/")
    own = F.size(parts) == 2
    return (F.when(~(own | ((F.size(parts) == 3) & (F.get(parts, F.lit(1)) == SUBFOLDER))), "other folder")
            .when(own & is_copy(path), "copy")
            .when(status == "empty", "empty")
            .when(~encoding.startswith("utf-8"), "not UTF-8")
            .when(status == "bad_row", "line with more fields than the header")
            .when(~(F.array_contains(header, "氏名") & F.array_contains(header, "分野")), "no name or subject column"))


RULES = {
    "by_name": by_name_rule,
    "by_id": by_id_rule,
    "organize": organize_rule,
    "summary": summary_rule,
}


def select_files(attempts: DataFrame, rule: str) -> DataFrame:
    """Keep the attempt rows whose source file the named job reads."""
    return attempts.where(RULES[rule]("source_file"))


def file_selection(attempts: DataFrame) -> DataFrame:
    """One row per landed file with the read decision of each job."""
    files = attempts.groupBy("source_file").agg(F.count(F.lit(1)).alias("n_rows"))
    return files.select(
        "source_file",
        file_name_of("source_file").alias("file_name"),
        in_subfolder().alias("in_subfolder"),
        by_name_rule().alias("by_name"),
        by_id_rule().alias("by_id"),
        organize_rule().alias("organize"),
        summary_rule().alias("summary"),
        "n_rows",
    )
