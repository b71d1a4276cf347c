"""Learner-by-column matrices (the pivot sheets), in long form first.

A matrix has one row per learner and one column per observed cell key (a (date, subject)
pair or a subject). Columns are numbered in order and stored in blocks. Only the cells that
exist are shuffled: each learner's cells are put in order, and each also stands for the gap
since the one before. The gaps are filled last, from the block of columns in which they lie,
so the full grid is written but never shuffled.

The wide form - one physical column per cell key - is produced for publishing by ``pivot``
over the existing cells, with the explicit, sorted list of keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drillscope.operators.ordering import with_positions
from drillscope.session import materialize


#: Columns that are stored together.
BLOCK = 1024


def numbered_columns(cells: DataFrame, col_keys: list[str]) -> DataFrame:
    """The distinct column keys with their number from 0 (``at``), in order."""
    numbered = with_positions(cells.select(*col_keys).distinct(), [F.col(k).asc() for k in col_keys], "at")
    return numbered.withColumn("at", F.col("at") - 1)


def grid_long(cells: DataFrame, row_keys: list[str], col_keys: list[str],
              measures: dict[str, str], fill: Column | None) -> DataFrame:
    """Full grid of ``cells`` (one row per row key, column key) in long form.

    ``measures`` maps a measure label to a value column of ``cells``. With a
    single measure the output has ``value``; with several, ``measure`` and
    ``value``. Missing cells get ``fill`` (null when ``fill`` is None).
    """
    cells = materialize(cells.select(*row_keys, *col_keys, F.array(*[F.col(c).cast("double") for c in measures.values()]).alias("values")))
    columns = materialize(numbered_columns(cells, col_keys))
    count = columns.count()
    blocks = (columns.groupBy(F.floor(F.col("at") / BLOCK).alias("block"))
              .agg(F.array_sort(F.collect_list(F.struct("at", *col_keys))).alias("columns")))
    placed = cells.join(columns, col_keys).select(*row_keys, "at", "values")
    row = Window.partitionBy(*row_keys).orderBy("at")
    after = F.lead("at").over(row)
    # From each cell to the next one; a learner's first cell also stands for the columns before it.
    stretches = placed.select(*row_keys, "at", "values", F.when(F.row_number().over(row) == 1, F.lit(0)).otherwise(F.col("at")).alias("low"),
                              (F.coalesce(after, F.lit(count)) - 1).alias("high"))
    first, last = F.floor(F.col("low") / BLOCK), F.floor(F.col("high") / BLOCK)
    pieces = stretches.withColumn("block", F.explode(F.sequence(first, last))).join(blocks, "block")
    start = F.greatest(F.col("low") - F.col("block") * BLOCK, F.lit(0))
    length = F.least(F.col("high") - F.col("block") * BLOCK + 1, F.lit(BLOCK)) - start
    missing = F.array(*[fill if fill is not None else F.lit(None).cast("double")] * len(measures))
    values = F.when(F.col("column.at") == F.col("at"), F.transform("values", lambda v: F.coalesce(v, fill)) if fill is not None else F.col("values")).otherwise(missing)
    grid = (pieces.select(*row_keys, "at", "values", F.explode(F.slice("columns", (start + 1).cast("int"), length.cast("int"))).alias("column"))
            .select(*row_keys, *[F.col(f"column.{k}") for k in col_keys], values.alias("values")))
    out_cols = [*row_keys, *col_keys]
    if len(measures) == 1:
        return grid.select(*out_cols, F.col("values")[0].alias("value"))
    return grid.select(*out_cols, F.inline(F.array(*[F.struct(F.lit(m).alias("measure"), F.col("values")[i].alias("value")) for i, m in enumerate(measures)])))


def cells_long(cells: DataFrame, row_keys: list[str], col_keys: list[str], measures: dict[str, str], fill: Column | None) -> DataFrame:
    """Only the cells that exist, in the same form as ``grid_long``; enough for the wide form."""
    filled = [F.col(c).cast("double") if fill is None else F.coalesce(F.col(c).cast("double"), fill) for c in measures.values()]
    if len(measures) == 1:
        return cells.select(*row_keys, *col_keys, filled[0].alias("value"))
    return cells.select(*row_keys, *col_keys, F.inline(F.array(*[F.struct(F.lit(m).alias("measure"), v.alias("value")) for m, v in zip(measures, filled)])))


def matrix_from_daily(daily: DataFrame, value: str, fill: float | None = 0.0, agg: str = "sum", form=grid_long) -> DataFrame:
    """Name-keyed learner x (date, subject) matrix of one measure, long form."""
    cells = daily.where(F.col("learner_id").isNotNull())
    fn = {"sum": F.sum, "avg": F.avg}[agg]
    cells = cells.groupBy("learner_id", "name", "study_date", "subject").agg(fn(value).alias("_v"))
    return form(cells, ["learner_id", "name"], ["study_date", "subject"], {"value": "_v"},
                None if fill is None else F.lit(fill).cast("double"))


DAILY_MEASURES = {"問": "questions", "正": "correct", "率": "rate"}
SUBJECT_MEASURES = {"questions": "questions", "correct": "correct"}


def matrix_daily(daily_by_id: DataFrame, form=grid_long) -> DataFrame:
    """ID-keyed matrix with questions, correct and integer rate per (date, subject)."""
    return form(daily_by_id, ["learner_id", "name"], ["study_date", "subject"], DAILY_MEASURES, None)


def matrix_subject(totals: DataFrame, form=grid_long) -> DataFrame:
    """Per (unified ID, raw name): questions and correct per subject."""
    return form(totals, ["learner_id", "name"], ["subject"], SUBJECT_MEASURES, None)


def column_labels(long: DataFrame, col_keys: list[str], label: Column) -> list[str]:
    """The sorted distinct column labels of a long matrix (pivot values).

    Only the column keys reach the driver; their number is the matrix width,
    bounded by the report period times the subject list.
    """
    keys = long.select(*col_keys, label.alias("_label")).distinct().orderBy(*col_keys)
    return [r["_label"] for r in keys.collect()]


def to_wide(long: DataFrame, row_keys: list[str], col_keys: list[str], label: Column,
            measure_order: list[str] | None = None, measure_major: bool = False, fill: float | None = None) -> DataFrame:
    """Publishable wide matrix: one column per label, in column-key order.

    ``long`` needs only the cells that exist; the others get ``fill``.

    With ``measure_order`` each label gets one column per measure, named
    ``{label}_{measure}``: key-major (all measures of a key together) or,
    with ``measure_major``, all columns of the first measure first.
    """
    labels = column_labels(long, col_keys, label)
    if measure_order:
        tagged = long.withColumn("_label", F.concat_ws("_", label, F.col("measure")))
        if measure_major:
            names = [f"{lbl}_{m}" for m in measure_order for lbl in labels]
        else:
            names = [f"{lbl}_{m}" for lbl in labels for m in measure_order]
    else:
        tagged = long.withColumn("_label", label)
        names = labels
    wide = tagged.groupBy(*row_keys).pivot("_label", names).agg(F.first("value"))
    wide = wide.select(*row_keys, *[F.col(f"`{n}`") for n in names])
    return wide if fill is None else wide.fillna(fill)


def date_subject_label() -> Column:
    """Wide column label of a (date, subject) cell: 'yyyy-MM-dd_subject'."""
    return F.concat_ws("_", F.date_format("study_date", "yyyy-MM-dd"), F.col("subject"))
