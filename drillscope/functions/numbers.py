"""Count coercion, rate arithmetic and number formatting.

Rates are always ratios of sums, computed in double in the order
``correct / questions * 100`` so that threshold comparisons see the same
floating-point value everywhere (11/20 against 13/20 is -9.999999999999993,
which is *not* ten points below).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from drillscope.functions.text import WHITESPACE

# A plain decimal number (optional sign, ASCII digits, optional fraction),
# possibly surrounded by whitespace; group 1 is the number.
PLAIN_NUMBER = rf"^[{WHITESPACE}]*([+-]?[0-9]+(\.[0-9]+)?)[{WHITESPACE}]*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def number_or_zero(c: Column | str) -> Column:
    """Parse a count typed as text; junk, blanks and null count as 0.0.

    '10', ' 7', '10.0' and '-3' parse; 'abc', '1,0', '10問', 'NaN', '' and
    full-width digits do not.
    """
    return F.coalesce(F.regexp_extract(_col(c), PLAIN_NUMBER, 1).try_cast("double"), F.lit(0.0))


def is_junk(c: Column | str) -> Column:
    """True for non-null text that is not a plain number."""
    c = _col(c)
    return c.isNotNull() & ~c.rlike(PLAIN_NUMBER)


def rate_raw(correct: Column | str, questions: Column | str) -> Column:
    """correct / questions * 100 in double; 0.0 when questions is 0."""
    c, q = _col(correct).cast("double"), _col(questions).cast("double")
    return F.when(q != 0, c / q * F.lit(100.0)).otherwise(F.lit(0.0))


def rate_one_decimal(correct: Column | str, questions: Column | str,
                     on_zero: Column | float | None = None) -> Column:
    """Rate rounded to one decimal, half to even on the scaled value.

    ``rint(x * 10) / 10`` reproduces NumPy-style rounding (1/16 -> 6.2,
    17/2000 -> 0.8); Spark's ``round`` and ``bround`` do not. ``on_zero`` is
    the value for zero questions (null by default).
    """
    q = _col(questions).cast("double")
    zero = on_zero if isinstance(on_zero, Column) else F.lit(on_zero).cast("double")
    return F.when(q != 0, F.rint(rate_raw(correct, questions) * 10) / 10).otherwise(zero)


def rate_int(correct: Column | str, questions: Column | str) -> Column:
    """Rate rounded half to even to an integer; 0 for zero questions."""
    return F.rint(rate_raw(correct, questions)).cast("long")


def format_one_decimal(c: Column | str) -> Column:
    """Exactly one decimal, correctly rounded from the exact double.

    ``format_number`` rounds the binary value half to even, which matches
    Python's '%.1f' (17/2000*100 -> '0.9', 3/2000*100 -> '0.1'); the grouping
    commas it adds are removed.
    """
    return F.regexp_replace(F.format_number(_col(c), 1), ",", "")


def format_signed_one_decimal(c: Column | str) -> Column:
    """One decimal with a leading '+' when the value is >= 0."""
    c = _col(c)
    return F.concat(F.when(c >= 0, F.lit("+")).otherwise(F.lit("")), format_one_decimal(c))


def format_count(c: Column | str) -> Column:
    """A count with thousands separators and no decimals ('12,345')."""
    return F.format_number(_col(c).cast("double"), 0)


def run_stamp(as_of: str | None = None, pattern: str = "yyyy-MM-dd") -> Column:
    """The run date (or time) for output names and report headers; now when ``as_of`` is None."""
    ts = F.current_timestamp() if as_of is None else F.to_timestamp(F.lit(as_of))
    return F.date_format(ts, pattern)
