"""Column expressions shared by every job."""

from drillscope.functions.text import (
    WHITESPACE,
    has_kanji,
    id_prefix,
    name_collapse,
    name_compact,
    name_squash,
    strip_whitespace,
    file_name_of,
)
from drillscope.functions.numbers import (
    format_count,
    format_one_decimal,
    format_signed_one_decimal,
    is_junk,
    number_or_zero,
    rate_int,
    rate_one_decimal,
    rate_raw,
    run_stamp,
)
from drillscope.functions.dates import (
    parse_date_fixed,
    parse_date_lenient,
    parse_date_strict,
    format_date,
)
from drillscope.functions.labels import (
    GRADE_LABELS,
    grade,
    grade_class,
    volume_tier,
)

__all__ = [
    "WHITESPACE",
    "has_kanji",
    "id_prefix",
    "name_collapse",
    "name_compact",
    "name_squash",
    "strip_whitespace",
    "file_name_of",
    "format_count",
    "format_one_decimal",
    "format_signed_one_decimal",
    "is_junk",
    "number_or_zero",
    "rate_int",
    "rate_one_decimal",
    "rate_raw",
    "run_stamp",
    "parse_date_fixed",
    "parse_date_lenient",
    "parse_date_strict",
    "format_date",
    "GRADE_LABELS",
    "grade",
    "grade_class",
    "volume_tier",
]
