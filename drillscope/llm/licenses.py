"""Find licence notices in texts by ordered signature rules.

A text counts as its lower-case words, so punctuation and line breaks don't matter. Each rule is a
regular expression over these words; it runs only where all its keywords occur. Rules stand in the
order of their priority: a place that lies within a place found by an earlier rule is dropped, so
"GNU Lesser General Public License" doesn't also count as the General Public License.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from drillscope.llm.texts import byte_slices

#: Text bytes looked at together; a longer text is still looked at whole.
BLOCK = 1 << 22

_V = "(?: version| v)?"
_CC = "(?:cc|creative commons(?: license)?)"
_NC, _SA, _ND = "(?:nc|non ?commercial)", "(?:sa|share ?alike)", "(?:nd|no ?deriv(?:ative)?s?(?: works)?)"

#: How licences are called: label, a word that each such name holds, names. More exact names stand first.
NAMES = [
    ("agpl-3", "affero", f"(?:gnu )?affero general public license{_V} 3"),
    ("agpl", "affero", "(?:gnu )?affero general public license"),
    ("agpl-3", "agpl", f"(?:gnu )?agpl{_V} ?3"),
    ("agpl-3", "agplv3", "agplv3"),
    ("lgpl-2.1", "lesser", f"(?:gnu )?lesser general public license{_V} 2 1"),
    ("lgpl-3", "lesser", f"(?:gnu )?lesser general public license{_V} 3"),
    ("lgpl", "lesser", "(?:gnu )?lesser general public license"),
    ("lgpl-2", "library", f"(?:gnu )?library general public license(?:{_V} 2)?"),
    ("lgpl-2.1", "lgpl", f"(?:gnu )?lgpl{_V} ?2 1"),
    ("lgpl-3", "lgpl", f"(?:gnu )?lgpl{_V} ?3"),
    ("lgpl-3", "lgplv3", "lgplv3"),
    ("gpl-1", "general", f"(?:gnu )?general public license{_V} 1"),
    ("gpl-2", "general", f"(?:gnu )?general public license{_V} 2"),
    ("gpl-3", "general", f"(?:gnu )?general public license{_V} 3"),
    ("gpl", "general", "gnu general public license"),
    ("gpl-2", "gpl", f"(?:gnu )?gpl{_V} ?2"),
    ("gpl-3", "gpl", f"(?:gnu )?gpl{_V} ?3"),
    ("gpl-2", "gplv2", "gplv2"),
    ("gpl-3", "gplv3", "gplv3"),
    ("gfdl", "documentation", "(?:gnu )?free documentation license"),
    ("gfdl", "gfdl", "gfdl"),
    ("apache-1.1", "apache", f"apache(?: software)?(?: license)?{_V} 1 1"),
    ("apache-2", "apache", f"apache(?: software)?(?: license)?{_V} 2(?: 0)?"),
    ("apache", "apache", "apache(?: software)? license"),
    ("mit-0", "mit", "mit (?:0|no attribution)"),
    ("mit", "mit", "mit"),
    ("mit", "expat", "expat"),
    ("x11", "x11", "x11"),
    ("isc", "isc", "isc"),
    ("bsd-0", "bsd", "(?:0bsd|(?:0|zero) clause bsd|bsd 0 clause)"),
    ("bsd-2", "bsd", "(?:(?:2|two) clause bsd|bsd (?:2|two) clause|simplified bsd|freebsd)"),
    ("bsd-3", "bsd", "(?:(?:3|three) clause bsd|bsd (?:3|three) clause|new bsd|modified bsd|revised bsd)"),
    ("bsd-4", "bsd", "(?:(?:4|four) clause bsd|bsd (?:4|four) clause|original bsd)"),
    ("bsd", "bsd", "bsd"),
    ("mpl-1.1", "mozilla", f"mozilla public license{_V} 1 1"),
    ("mpl-2", "mozilla", f"mozilla public license{_V} 2(?: 0)?"),
    ("mpl-2", "mpl", f"mpl{_V} 2(?: 0)?"),
    ("mpl", "mozilla", "mozilla public license"),
    ("epl-1", "eclipse", f"eclipse public license{_V} 1(?: 0)?"),
    ("epl-2", "eclipse", f"eclipse public license{_V} 2(?: 0)?"),
    ("epl", "epl", f"epl(?:{_V} [12] 0)?"),
    ("eupl", "european", f"european union public licen[cs]e(?:{_V} 1 [12])?"),
    ("eupl", "eupl", f"eupl(?:{_V} 1 [12])?"),
    ("cddl", "cddl", f"cddl(?:{_V} 1 [01])?"),
    ("cddl", "distribution", f"common development and distribution license(?:{_V} 1 [01])?"),
    ("cpl", "common", f"common public license(?:{_V} 1 0)?"),
    ("artistic-1", "artistic", f"artistic license{_V} 1(?: 0)?"),
    ("artistic-2", "artistic", f"artistic license{_V} 2(?: 0)?"),
    ("artistic", "artistic", "artistic"),
    ("boost-1", "boost", f"boost software(?: license)?(?:{_V} 1 0)?"),
    ("boost-1", "bsl", "bsl 1 0"),
    ("busl-1.1", "business", f"business source license(?:{_V} 1 1)?"),
    ("sspl-1", "server", f"server side public license(?:{_V} 1)?"),
    ("elastic-2", "elastic", f"elastic license(?:{_V} 2(?: 0)?)?"),
    ("zlib", "zlib", "zlib(?: libpng)?"),
    ("libpng", "libpng", "libpng"),
    ("unlicense", "unlicense", "unlicense"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("python-2", "python", "(?:python software foundation|python|psf)(?: license)?(?: version)? 2"),
    ("psf", "psf", "psf"),
    ("postgresql", "postgresql", "postgresql"),
    ("openssl", "openssl", "openssl"),
    ("php-3", "php", "php(?: license)?(?: version)? 3(?: 01)?"),
    ("ofl-1.1", "sil", "sil open font license(?: version)?(?: 1 1)?"),
    ("ofl-1.1", "ofl", "ofl 1 1"),
    ("ms-pl", "microsoft", "microsoft public license"),
    ("ms-rl", "microsoft", "microsoft reciprocal license"),
    ("odbl-1", "database", "open (?:data commons open )?database license"),
    ("odc-by-1", "commons", "open data commons attribution license"),
    ("pddl-1", "dedication", "public domain dedication and license"),
    *((label, keyword, f"{_CC} {name}")
      for label, name in (
          ("cc-by-nc-sa", f"(?:by|attribution) {_NC} {_SA}"), ("cc-by-nc-nd", f"(?:by|attribution) {_NC} {_ND}"),
          ("cc-by-nc", f"(?:by|attribution) {_NC}"), ("cc-by-sa", f"(?:by|attribution) {_SA}"), ("cc-by-nd", f"(?:by|attribution) {_ND}"),
          ("cc-by", "(?:by|attribution)"), ("cc0", "(?:0|zero)"))
      for keyword in ("cc", "creative")),
    ("cc0", "cc0", "cc0"),
]

#: How a name is used, with a word that each such phrase holds and how sure it makes a notice.
PHRASES = [
    ("spdx", 1.0, "spdx license identifier {}"),
    ("under", 0.9, "(?:(?:licensed|released|distributed|published|available|provided|covered|shared|redistributed?|use[ds]?)(?: [a-z]+)? )?"
                   "under (?:the |an? )?(?:terms (?:and conditions )?of )?(?:the |an? )?{}(?: license)?"),
    ("license", 0.7, "(?:the )?{}(?: [0-9]+)*(?: unported| international| software)? license"),
    ("license", 0.7, "license(?:s|d)? (?:is |as |type )?(?:the )?{}"),
]

#: Words from the licences themselves and from notices that name none: label, a word that they hold, how sure they are, words.
WORDING = [
    ("mit", "hereby", 1.0, "permission is hereby granted free of charge to any person obtaining a copy"),
    ("isc", "fee", 1.0, "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("bsd", "redistribution", 1.0, "redistribution and use in source and binary forms with or without modification are permitted"),
    ("gpl", "redistribute", 0.9, "this (?:program|library|file) is free software you can redistribute it and or modify it"),
    ("unlicense", "unencumbered", 1.0, "this is free and unencumbered software released into the public domain"),
    ("zlib", "altered", 0.9, "altered source versions must be plainly marked as such"),
    ("boost-1", "organization", 0.9, "permission is hereby granted free of charge to any person or organization obtaining a copy"),
    ("public-domain", "domain", 0.7, "(?:released|placed|dedicated) (?:in|into|to) the public domain"),
    ("proprietary", "confidential", 0.6, "proprietary and confidential"),
    ("all-rights-reserved", "reserved", 0.5, "all rights reserved"),
]

#: How sure a phrase that was asked for makes a notice.
PHRASE_WEIGHT = 0.8

_WORDS = bytes(c + 32 if 65 <= c < 91 else c if 48 <= c < 58 or 97 <= c < 123 or c > 127 else 32 for c in range(256))


@dataclass(frozen=True)
class Rule:
    """A signature: the label it gives, the words without which it can't match, and how sure it is."""

    label: str
    keywords: frozenset[bytes]
    weight: float
    pattern: re.Pattern


def _rule(label: str, keywords: tuple[str, ...], weight: float, pattern: str) -> Rule:
    return Rule(label, frozenset(k.encode() for k in keywords), weight, re.compile(f"(?<![^ ]){pattern}(?![^ ])".encode()))


@lru_cache(1)
def signature_rules() -> list[Rule]:
    """All rules in the order of their priority: whole phrases before names, exact names before general ones."""
    rules = [_rule(label, (keyword,), weight, words) for label, keyword, weight, words in WORDING]
    for word, weight, phrase in PHRASES:
        rules += [_rule(label, (keyword, word), weight, phrase.format(f"(?:{name})")) for label, keyword, name in NAMES]
    # Some names say that they are a licence.
    rules += [_rule(label, (keyword, "license"), 0.7, name) for label, keyword, name in NAMES if re.search(r" license(?!\)\?)", name)]
    return rules


@lru_cache(8)
def _phrase_rules(phrases: tuple[tuple[str, str], ...]) -> list[Rule]:
    return [_rule(label, tuple(phrase.split()), PHRASE_WEIGHT, re.escape(phrase)) for phrase, label in phrases]


class _Places:
    """Places found so far; tells whether one of them contains another place."""

    def __init__(self):
        self.places: list[tuple[int, int]] = []
        self.reach: list[int] = []

    def contain(self, start: int, end: int) -> bool:
        before = bisect_right(self.places, (start, 1 << 62))
        return before > 0 and self.reach[before - 1] >= end

    def add(self, places: list[tuple[int, int]]) -> None:
        self.places = sorted(self.places + places)
        self.reach = list(accumulate((end for _, end in self.places), max))


def _notices(text: bytes | None, phrases: tuple[tuple[str, str], ...]) -> dict:
    words = (text or b"").translate(_WORDS).split()
    known, line = set(words), b" ".join(words)
    found: list[tuple[int, int, Rule, bool]] = []
    seen = _Places()
    for rule in _phrase_rules(phrases):  # asked for, so no other place hides these
        if rule.keywords <= known:
            found += [(*m.span(), rule, True) for m in rule.pattern.finditer(line)]
    seen.add([f[:2] for f in found])
    line = line.replace(b"licence", b"license")
    if b"license" in line:
        known.add(b"license")
    for rule in signature_rules():
        if rule.keywords <= known:
            places = [m.span() for m in rule.pattern.finditer(line) if not seen.contain(*m.span())]
            if places:
                found += [(*place, rule, False) for place in places]
                seen.add(places)
    notices, at, number = [], 0, 0
    for start, end, rule, asked in sorted(found, key=lambda f: (f[:2], f[2].label)):
        number += line.count(b" ", at, start)
        at = start
        notices.append({"label": rule.label, "start": number, "length": line.count(b" ", start, end) + 1, "weight": rule.weight, "asked": asked})
    return {"words": len(words), "notices": notices}


def license_notices(text: Column, phrases: dict[str, str] | None = None) -> Column:
    """The licence notices of a text: ``words``, their number, and ``notices`` (label, start, length, weight, asked).

    ``start`` is the number of the first word, from 0, and ``weight`` tells from 0 to 1 how sure the
    notice is. ``phrases`` maps lower-case phrases to labels; all their places are reported, marked
    ``asked``, whatever else is found there. A null or empty text has no words and no notices.
    """
    asked = tuple((phrases or {}).items())
    kind = pa.struct([("words", pa.int64()), ("notices", pa.list_(pa.struct([
        ("label", pa.string()), ("start", pa.int64()), ("length", pa.int64()), ("weight", pa.float64()), ("asked", pa.bool_())])))])

    def find(texts: pa.Array) -> pa.Array:
        parts = [pa.array([_notices(t, asked) for t in part.cast(pa.binary()).to_pylist()], kind) for part in byte_slices(texts, BLOCK)]
        return pa.concat_arrays(parts) if parts else pa.array([], kind)

    return F.arrow_udf(find, "struct<words: long, notices: array<struct<label: string, start: long, length: long, weight: double, asked: boolean>>>")(text)
