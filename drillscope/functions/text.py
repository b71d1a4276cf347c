"""Name and ID cleaning expressions.

Learner names arrive with every kind of spacing: ASCII spaces, the ideographic
space U+3000, no-break spaces, tabs, underscores. Java's ``\\s`` and Spark's
``trim`` miss most of these, so the whitespace class below is spelled out: it
is exactly the set of characters Python's ``str.isspace`` accepts (29 code
points), written as a Java regex character-class body and as plain characters.

These expressions run on every landed row. Single characters are deleted with
``translate``, which takes less than half the time of a regex.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character for which Python's str.isspace() is true.
WHITESPACE = (
    r"\t\n\x0B\f\r\x1C-\x1F \x85\xA0\u1680\u2000-\u200A"
    r"\u2028\u2029\u202F\u205F\u3000"
)

WHITESPACE_CHARACTERS = (
    "\t\n\x0B\f\r\x1C\x1D\x1E\x1F \x85\xA0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200A"
    "\u2028\u2029\u202F\u205F\u3000"
)

# CJK unified ideographs U+4E00..U+9FAF: the "contains kanji" test.
KANJI_CLASS = r"[\u4E00-\u9FAF]"

# Underscore and full-width underscore, deleted together with whitespace.
UNDERSCORES = "_＿"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def name_squash(c: Column | str) -> Column:
    """Delete all whitespace and both underscores ('試験 一郎' -> '試験一郎')."""
    return F.translate(_col(c), WHITESPACE_CHARACTERS + UNDERSCORES, "")


def name_compact(c: Column | str) -> Column:
    """Delete all whitespace, keep underscores."""
    return F.translate(_col(c), WHITESPACE_CHARACTERS, "")


def strip_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing whitespace (Python ``str.strip()``)."""
    return F.regexp_replace(_col(c), f"^[{WHITESPACE}]+|[{WHITESPACE}]+$", "")


def name_collapse(c: Column | str) -> Column:
    """Trim, then turn every inner whitespace run into one ASCII space.

    Spaced and unspaced spellings stay distinct: '試験 一郎' and '試験一郎'
    are different names under this rule. Every run, outer ones included,
    first becomes a single ASCII space, which ``trim`` then removes at the
    ends: one regex pass per value.
    """
    return F.trim(F.regexp_replace(_col(c), f"[{WHITESPACE}]+", " "))


def has_kanji(c: Column | str) -> Column:
    """True when some character lies in U+4E00..U+9FAF (null for null)."""
    return _col(c).rlike(KANJI_CLASS)


def id_prefix(c: Column | str, n: int = 6) -> Column:
    """First ``n`` characters of the typed learner ID (a person's IDs share it)."""
    return F.substring(_col(c), 1, n)


def file_name_of(c: Column | str) -> Column:
    """Text after the last '/' of a path."""
    return F.substring_index(_col(c), "/", -1)
