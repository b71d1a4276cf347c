"""Study-date parsing and display.

Dates are typed by hand or by several export tools: '2025/5/3', '2025/05/03',
'2025-05-03', '2025/05/03 10:15' and junk ('不明', '2026/02/30'). Every parse
first checks the text's shape with a regex, then lets Spark validate the
calendar date, so junk becomes null instead of an error. A cast to date does
that, as it is much cheaper on every landed row than a parser with a pattern.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STRICT_SHAPE = r"^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})\z"
# Slash or dash (used consistently), optionally followed by ' H:mm' or ' H:mm:ss'.
_TIME = r"( ([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?)?"
LENIENT_SHAPE = (
    rf"^([0-9]{{4}})/([0-9]{{1,2}})/([0-9]{{1,2}}){_TIME}\z"
    rf"|^([0-9]{{4}})-([0-9]{{1,2}})-([0-9]{{1,2}}){_TIME}\z"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _date(c: Column) -> Column:
    """The date of checked text, null if the calendar has no such day."""
    return F.replace(c, F.lit("/"), F.lit("-")).try_cast("date")


def parse_date_strict(c: Column | str) -> Column:
    """A valid calendar date written yyyy/M/d (padding optional), else null.

    The shape check rejects anything but digits and slashes; the cast
    accepts padded and unpadded fields and rejects impossible dates such
    as 2026/02/30.
    """
    c = _col(c)
    return F.when(c.rlike(STRICT_SHAPE), _date(c))


def parse_date_fixed(c: Column | str) -> Column:
    """The fixed slash format of the summary job; the same rule as strict."""
    return parse_date_strict(c)


def parse_date_lenient(c: Column | str) -> Column:
    """Also accepts '-' separators and a trailing time; keeps the date part."""
    c = _col(c)
    return F.when(c.rlike(LENIENT_SHAPE), _date(F.substring_index(c, " ", 1)))


DATE_STYLES = {
    "padded": "yyyy/MM/dd",
    "unpadded": "yyyy/M/d",
    "month_day": "MM/dd",
}


def format_date(c: Column | str, style: str) -> Column:
    """Display a date as 'padded' (2025/05/03), 'unpadded' (2025/5/3) or 'month_day' (05/03)."""
    return F.date_format(_col(c), DATE_STYLES[style])
