"""Conversation repair, periodic runs and licence notices against plain re-computations; all rows are made up for the tests."""

from __future__ import annotations

import random
from functools import cache

import numpy as np
from pyspark.sql import functions as F

from drillscope.llm.conversations import cheapest_edits, repair_conversations
from drillscope.llm.licenses import license_notices, signature_rules
from drillscope.llm.periodic import periodic_runs, word_runs

TURNS = "conv_id long, turn long, role string, text string, conv string, place string"  # two columns clash with names of the result


def best_edits(turns: str) -> tuple[int, str]:
    """The cheapest edits by trying all of them; "x" must go, upper case is cut off."""
    @cache
    def rest(i: int, last: str, inserted: int) -> tuple[int, str]:
        options = [(0, "")] if i == len(turns) and last in ("", "a") else []
        role = "a" if last == "u" else "u"
        if inserted < 2:
            options.append((2, "I", rest(i, role, inserted + 1)))
        if i < len(turns):
            options.append((3, "D", rest(i + 1, last, 0)))
            turn, cut = turns[i].lower(), turns[i].isupper()
            if turn != "x":
                options.append((cut, "K", rest(i + 1, role, 0)) if turn == role else (2 + cut, "R", rest(i + 1, role, 0)))
            if turn == "s" and not last:
                options.append((cut, "K", rest(i + 1, "s", 0)))
        return min((o if len(o) == 2 else (o[0] + o[2][0], o[1] + o[2][1]) for o in options), default=(1 << 30, ""))

    return rest(0, "", 0)


def test_edits_are_the_cheapest_and_first_of_their_kind():
    chosen = random.Random(3)
    for _ in range(150):
        turns = "".join(chosen.choice("suauauaUAxo") for _ in range(chosen.choice([1, 2, 5, 8, 9, 17, 26])))
        assert cheapest_edits(turns) == best_edits(turns)[1]


def test_conversations_alternate_even_across_partitions(spark):
    chosen = random.Random(4)
    role = {"s": "system", "u": "user", "a": "assistant", "o": "tool"}
    signs = {conv: "".join(chosen.choice("suuaaaUAxo") for _ in range(n)) for conv, n in ((1, 3), (2, 150), (3, 1), (4, 60), (5, 2))}
    rows = [(conv, i, role.get(s.lower(), "user"), " \n" if s == "x" else f"Turn {i}{'' if s.isupper() else '?'} ", "c", "p")
            for conv, own in signs.items() for i, s in enumerate(own)]
    chosen.shuffle(rows)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        turns, report = repair_conversations(spark.createDataFrame(rows, TURNS))
        assert turns.where("conv = 2").select(F.shiftright("place", 33)).distinct().count() > 1
        got = {r.conv: r for r in report.collect()}
        repaired = turns.orderBy("conv", "place").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    for conv, own in signs.items():
        assert (got[conv].cost, got[conv].audit) == best_edits(own)
        assert (got[conv].gaps, got[conv].blank, got[conv].truncated) == (0, own.count("x"), sum(map(str.isupper, own)))
        roles = [{"s": "system", "u": "user", "a": "assistant", "o": "tool"}[s.lower() if s != "x" else "u"] for s in own]
        assert got[conv].illegal == sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
        kept = "".join(r.role[0] for r in repaired if r.conv == conv and r.edit != "D").removeprefix("s")
        assert kept == "ua" * (len(kept) // 2)
        assert [r.turn for r in repaired if r.conv == conv and r.edit != "I"] == list(range(len(own)))


def test_odd_turns_have_a_defined_result(spark):
    rows = [(1, None, "user", "Hi."), (1, 2, "user", "Hi."), (1, 2, "assistant", "Yes."), (1, 2, "assistant", "Yes."), (1, 5, None, None),
            (None, 1, "user", "a"), (None, 2, "assistant", "b.")]
    turns, report = repair_conversations(spark.createDataFrame([(*r, None, None) for r in rows], TURNS))
    got = {r.conv: tuple(r)[1:] for r in report.collect()}
    assert got == {1: (2, 1, 2, 0, 2, 9, "KKDDD"), None: (0, 0, 0, 1, 0, 1, "KK")}
    assert turns.count() == len(rows)
    turns, report = repair_conversations(spark.createDataFrame([], TURNS))
    assert (turns.count(), report.count()) == (0, 0)


def runs_of(words: list) -> list[tuple[int, int, int]]:
    """All periodic runs by trying every period at every place."""
    found = []
    for q in range(1, len(words) // 4 + 1):
        same = [a == b for a, b in zip(words, words[q:])] + [False]
        start = 0
        for i, equal in enumerate(same):
            if not equal:
                n = i - start + q
                if n >= max(6, 4 * q) and not any(words[start:start + n - d] == words[start + d:start + n] for d in range(1, q)):
                    found.append((start, n, q))
                start = i + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_match_every_period_at_every_place(spark):
    chosen = random.Random(5)
    texts = [None, "", " \t\n", "a a a a a", "a a a a a a", "é b É b é b É b é b É b é b É b é b"]
    for _ in range(300):
        words = [chosen.choice("abc") if chosen.random() < 0.7 else str(chosen.randrange(9)) for _ in range(chosen.randrange(70))]
        at, period = chosen.randrange(len(words) + 1), chosen.randrange(1, 12)
        texts.append(" ".join(words[:at] + words[at:at + period] * chosen.randrange(1, 8) + words[at + period // 2:]))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    for row in docs.select("text", periodic_runs(F.col("text")).alias("found")).collect():
        words = (row.text or "").split()
        want = runs_of(words)
        assert [tuple(r) for r in row.found.runs] == want
        gone = {i for start, n, q in want for i in range(start + q, start + n)}
        assert row.found.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)
    assert docs.where("false").select(periodic_runs(F.col("text"))).count() == 0


def test_long_periods_are_found():
    words = np.random.default_rng(6).integers(0, 3, 5000).astype(np.uint64)
    assert (17, 4 * 5000 + 80, 5000) in word_runs(np.concatenate([np.full(17, 9, np.uint64), *[words] * 4, words[:80], np.full(4, 8, np.uint64)]))


def test_notices_name_their_license_once(spark):
    texts = {
        "Released under the MIT License.": [("mit", 0, 5, False), ("mit", 1, 4, True)],
        "under the MIT licence": [("mit", 0, 4, False)],
        "SPDX-License-Identifier: BSD-3-Clause": [("bsd-3", 0, 6, False)],
        "x\nthe GNU Lesser General Public License, version 2.1": [("lgpl-2.1", 2, 8, False)],
        "Licensed under CC BY-NC-SA 4.0.": [("cc-by-nc-sa", 0, 6, False)],
        "er fährt mit der Bahn unter dem Berg": [], "": [], None: [],
    }
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, notices string")
    got = {r.text: r.found for r in docs.select("text", license_notices(F.col("text"), {"under the mit license": "mit"}).alias("found")).collect()}
    assert {t: [(n.label, n.start, n.length, n.asked) for n in f.notices] for t, f in got.items()} == texts
    assert got["er fährt mit der Bahn unter dem Berg"].words == 8
    assert docs.where("false").select(license_notices(F.col("text"))).count() == 0


def test_a_notice_in_a_long_text_is_placed_by_word(spark):
    text = "word " * 50_000 + "Apache License, Version 2.0 " * 3000
    got = spark.createDataFrame([(text,)], "text string").select(license_notices(F.col("text"), {"apache license version 2": "apache-2"}).alias("f")).first().f
    assert [n.start for n in got.notices if n.asked] == [50_000 + 5 * i for i in range(3000)]
    assert len(signature_rules()) > 200
