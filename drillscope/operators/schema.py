"""Column conformance for attempt tables from different export layouts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drillscope.functions.numbers import number_or_zero
from drillscope.sources.exports import HEADER_COLUMNS


def conform_columns(df: DataFrame, mapping: dict[str, str] | None = None) -> DataFrame:
    """Rename export headers to column names and add absent columns as null text.

    The default mapping is the export header set; the result has the nine
    attempt columns in their standard order, plus any other columns after them.
    """
    mapping = mapping or HEADER_COLUMNS
    renamed = df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns})
    wanted = list(mapping.values())
    missing = {c: F.lit(None).cast("string") for c in wanted if c not in renamed.columns}
    out = renamed.withColumns(missing) if missing else renamed
    rest = [c for c in out.columns if c not in wanted]
    return out.select(*wanted, *rest)


def ensure_measures(df: DataFrame, cols: tuple[str, ...] = ("questions", "correct")) -> DataFrame:
    """Coerce each measure to a number (junk and blanks 0); an absent measure column becomes 0."""
    return df.withColumns({c: number_or_zero(c) if c in df.columns else F.lit(0.0) for c in cols})


def require_columns(df: DataFrame, cols: tuple[str, ...]) -> DataFrame:
    """Refuse a table that lacks any of ``cols`` (checked while building the plan)."""
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"missing columns: {missing}")
    return df


def union_batches(frames: list[DataFrame]) -> DataFrame:
    """UNION ALL by column name; columns absent from a batch become null."""
    if not frames:
        raise ValueError("no batches to union")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
