"""File keys and report file names derived from learner IDs and names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def learner_file_key(learner_id: Column | str, name: Column | str) -> Column:
    """Per-learner CSV key: name with ASCII and ideographic spaces as '_', '_', ID without spaces."""
    n = F.translate(_col(name), " 　", "__")
    return F.concat(n, F.lit("_"), F.replace(_col(learner_id), F.lit(" "), F.lit("")))


def report_file_name(learner_id: Column | str, name: Column | str) -> Column:
    """Feedback report name: ID, '_', name with ASCII spaces as '_', '.html'; path-safe."""
    raw = F.concat(F.coalesce(_col(learner_id), F.lit("")), F.lit("_"),
                   F.replace(_col(name), F.lit(" "), F.lit("_")), F.lit(".html"))
    return F.translate(raw, "/\\", "__")
