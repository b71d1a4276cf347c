"""Grades, their style classes and correct-answer volume tiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Grade labels, best to worst, with the accuracy floor of each band and the
# CSS class the HTML report gives it.
GRADE_LABELS = [
    ("優秀", 70.0, "evaluation-excellent"),
    ("良好", 50.0, "evaluation-good"),
    ("要注意", 35.0, "evaluation-warning"),
    ("要改善", None, "evaluation-critical"),
]

# Correct-answer floors of volume tiers 1..3; anything lower is tier 4.
VOLUME_TIERS = [180, 120, 60]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def grade(accuracy: Column | str) -> Column:
    """Grade band of an unrounded accuracy percentage."""
    a = _col(accuracy)
    expr = None
    for label, floor, _ in GRADE_LABELS:
        if floor is None:
            expr = expr.otherwise(F.lit(label))
        elif expr is None:
            expr = F.when(a >= floor, F.lit(label))
        else:
            expr = expr.when(a >= floor, F.lit(label))
    return expr


def grade_class(g: Column | str) -> Column:
    """CSS class of a grade label; '' for anything else."""
    pairs = []
    for label, _, css in GRADE_LABELS:
        pairs += [F.lit(label), F.lit(css)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), _col(g)), F.lit(""))


def volume_tier(correct: Column | str) -> Column:
    """1..4: total correct answers at least 180, 120, 60, or fewer."""
    c = _col(correct)
    return (F.when(c >= VOLUME_TIERS[0], F.lit(1))
            .when(c >= VOLUME_TIERS[1], F.lit(2))
            .when(c >= VOLUME_TIERS[2], F.lit(3))
            .otherwise(F.lit(4)))
