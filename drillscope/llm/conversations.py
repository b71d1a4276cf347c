"""Repair conversations so that the roles alternate: an optional system turn, then user and assistant in pairs.

Blank, repeated and cut-off turns are found first. Then the cheapest edits are sought that give a
legal order of roles: keep a turn (free), give it the role of user or assistant (2), delete it (3) or
insert an empty turn (2). Blank and repeated turns must go; a cut-off turn that stays costs 1. Edits
are written as initials, and of equally cheap ones the first in ASCII order is taken.

Turns are aligned with each feasible length of the alternating string of roles by the Wagner-Fischer
method, within the Ukkonen band that the cheapest alignment so far leaves. This is done for blocks of
turns, once for each role that may come before and after a block, and the blocks' tables are joined.
So a conversation of any length is repaired exactly, also when it spans partitions: then a table of
fixed size for each partition's first and last conversation passes through the driver program.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drillscope.session import materialize

#: Turns aligned at a time.
BLOCK = 8
#: Rows handed on at a time.
ROWS = 4096
#: A turn that must go.
GONE = "x"
#: What an edit costs.
COSTS = {"D": 3, "I": 2, "K": 0, "R": 2}
#: Edits that complete a conversation, by the initial of its last role; "." is its end.
CLOSING = {("", "."): (0, ""), ("a", "."): (0, ""), ("u", "."): (2, "I"), ("s", "."): (4, "II")}

_SPACE = " \t\n\x0b\x0c\r"

Ways = dict[tuple[str, str], tuple]


def _shift(by: int) -> int:
    """The least cost of ending up with ``by`` turns more."""
    return by * COSTS["I"] if by > 0 else -by * COSTS["D"]


def _match(turn: str, role: str) -> tuple[str, int] | None:
    """The edit that makes a turn fit a role; upper-case turns are cut off."""
    if turn == GONE or (role == "s" and turn.lower() != "s"):
        return None
    edit = "K" if turn.lower() == role else "R"
    return edit, COSTS[edit] + turn.isupper()


def align(turns: str, roles: str, most: int | float) -> tuple[int, str] | None:
    """The cost and initials of the cheapest edits that turn ``turns`` into ``roles``, or None if they cost over ``most``.

    Nothing is inserted after the last turn.
    """
    n, goal = len(turns), len(roles)
    band = [d for d in range(-n, goal + 1) if _shift(d) + _shift(goal - n - d) <= most]
    if not band:
        return None
    left: dict[tuple[int, int], tuple[int, str, tuple[int, int]]] = {(n, goal): (0, "", (n, goal))}
    for i in range(n - 1, -1, -1):
        for j in range(min(goal, i + band[-1]), max(0, i + band[0]) - 1, -1):
            steps = [("D", COSTS["D"], (i + 1, j))]
            if j < goal:
                if roles[j] != "s":
                    steps.append(("I", COSTS["I"], (i, j + 1)))
                if match := _match(turns[i], roles[j]):
                    steps.append((*match, (i + 1, j + 1)))
            ways = [(left[to][0] + cost, edit, to) for edit, cost, to in steps if to in left]
            if ways:
                left[i, j] = min(ways)
    if (0, 0) not in left or left[0, 0][0] > most:
        return None
    at, audit = (0, 0), ""
    while at != (n, goal):
        _, edit, at = left[at]
        audit += edit
    return left[0, 0][0], audit


def _alternating(before: str, length: int) -> str:
    return ("au" if before == "u" else "ua") * (length // 2) + ("a" if before == "u" else "u") * (length % 2)


@lru_cache(1 << 16)
def block_ways(turns: str, before: str) -> Ways:
    """(cost, edits) of a block after a turn with the role ``before``, for each role at its end; "" stands for the conversation's start."""
    best: Ways = {}
    strings = [_alternating(before, n) for n in range(2 * len(turns) + 1)]
    if not before:
        strings += ["s" + s for s in strings[:-1]]
    for roles in sorted(strings, key=lambda s: _shift(len(s) - len(turns))):
        way = before, roles[-1:] or before
        found = align(turns, roles, best.get(way, (float("inf"),))[0])
        if found and found < best.get(way, (float("inf"),)):
            best[way] = found
    return best


def join_ways(first: Ways, second: Ways) -> tuple[Ways, dict[tuple[str, str], str]]:
    """Two parts in a row as one: (cost, rank of the edits) for each pair of outer roles, and the role between the parts.

    Edits of one part never begin with other edits of the same part, so they are compared part by part.
    """
    best: dict[tuple[str, str], tuple] = {}
    for (before, middle), (cost, edits) in first.items():
        for (role, after), (more, rest) in second.items():
            if role == middle:
                way = cost + more, edits, rest, middle
                best[before, after] = min(best.get((before, after), way), way)
    rank = {edits: i for i, edits in enumerate(sorted({way[1:3] for way in best.values()}))}
    return {k: (way[0], rank[way[1:3]]) for k, way in best.items()}, {k: way[3] for k, way in best.items()}


def _blocks(turns: str, before: tuple[str, ...] = ("", "s", "u", "a")) -> list[Ways]:
    """The ways through each block of turns; only the given roles stand before the first."""
    return [{k: v for b in (before if i == 0 else ("", "s", "u", "a")) for k, v in block_ways(turns[i:i + BLOCK], b).items()}
            for i in range(0, len(turns), BLOCK)]


def cheapest_edits(turns: str, before: str = "", after: Ways = CLOSING) -> str:
    """The edits of turns that follow a role and precede ``after``, with those that close the conversation if it ends here."""
    blocks, between = _blocks(turns, (before,)), []
    rest = after
    for ways in reversed(blocks):
        rest, middle = join_ways(ways, rest)
        between.append(middle)
    audit = ""
    for ways, middle in zip(blocks, reversed(between)):
        to = middle[before, "."]
        audit += ways[before, to][1]
        before = to
    return audit + (CLOSING[before, "."][1] if after == CLOSING else "")


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, list[tuple]]]:
    """((partition, conversation), [(turn, role, fault, text), ...]) in order, each copy of a turn on its own."""
    rows = chain.from_iterable(zip(*(c.to_pylist() for c in b.columns)) for b in batches)
    for key, own in groupby(rows, itemgetter(0, 1)):
        turns = []
        for _, _, turn, role, fault, copies, *text in own:
            turns.append((turn, role, fault, *text))
            turns.extend([(turn, role, "blank" if fault == "blank" else "duplicate", *text)] * (copies - 1))
        yield key, turns


def _signs(turns: list[tuple]) -> str:
    """One letter for each turn: its role's initial, in upper case if it is cut off."""
    signs = []
    for _, role, fault, *_ in turns:
        sign = role[:1] if role[:1] in ("s", "u", "a") else "o"
        signs.append(GONE if fault in ("blank", "duplicate") else sign.upper() if fault else sign)
    return "".join(signs)


_ENDS = pa.schema([("part", pa.int32()), ("conv", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("ways", pa.list_(pa.struct(
    [("before", pa.string()), ("after", pa.string()), ("cost", pa.int64()), ("rank", pa.int64())])))])


def _partition_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the first and the last conversation of a partition cost, for each role before and after."""
    ends: list[tuple] = []
    for key, turns in _conversations(batches):
        ends = [*ends[:1], (key, turns)]
    for (part, conv), turns in ends:
        ways, *others = reversed(_blocks(_signs(turns)))
        # Ranks instead of edits, so that the table's size is fixed.
        rank = {edits: i for i, edits in enumerate(sorted({edits for _, edits in ways.values()}))}
        ways = {k: (cost, rank[edits]) for k, (cost, edits) in ways.items()}
        for block in others:
            ways, _ = join_ways(block, ways)
        row = part, conv, *turns[-1][:2], [{"before": b, "after": a, "cost": c, "rank": r} for (b, a), (c, r) in ways.items()]
        yield pa.record_batch([pa.array([x], t) for x, t in zip(row, _ENDS.types)], schema=_ENDS)


def _crossings(ends: list) -> dict[tuple, tuple]:
    """For the parts of conversations that span partitions: the role before, what comes after, and the turn and role before."""
    found = {}
    for conv, parts in groupby(ends, itemgetter("conv")):
        parts = [(p, {(w.before, w.after): (w.cost, w.rank) for w in p.ways}) for p in parts]
        if len(parts) == 1:
            continue
        rests, between = [CLOSING], []
        for _, ways in reversed(parts):
            rest, middle = join_ways(ways, rests[-1])
            rests.append(rest)
            between.append(middle)
        before, previous = "", (None, None)
        for i, (part, _) in enumerate(parts):
            found[part.part, conv] = before, rests[len(parts) - 1 - i], previous
            before, previous = between[len(parts) - 1 - i][before, "."], (part.turn, part.role)
    return found


def _repaired(turns: list[tuple], audit: str, before: str) -> Iterator[tuple]:
    """(turn, role, text, edit) of every turn, deleted and inserted ones included."""
    left = iter(turns)
    for edit in audit:
        turn, role, _, text = (None, None, None, "") if edit == "I" else next(left)
        if edit in "IR":
            role = "assistant" if before == "u" else "user"
        if edit != "D":
            before = role[:1]
        yield turn, role, text, edit


def _repair(crossings: dict[tuple, tuple]):
    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            at = 0
            for (part, conv), turns in _conversations(batches):
                before, after, _ = crossings.get((part, conv), ("", CLOSING, None))
                for row in _repaired(turns, cheapest_edits(_signs(turns), before, after), before):
                    yield conv, (part << 33) + at, *row
                    at += 1

        found = rows()
        while block := list(islice(found, ROWS)):
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*block), (pa.int64(), pa.int64(), pa.int64(), *[pa.string()] * 3))],
                                  ["conv", "place", "turn", "role", "text", "edit"])

    return repair


def _report(crossings: dict[tuple, tuple]):
    legal = {("s", "u"), ("u", "a"), ("a", "u")}

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for (part, conv), turns in _conversations(batches):
                before, after, (turn, role) = crossings.get((part, conv), ("", CLOSING, (None, None)))
                signs = _signs(turns)
                audit = cheapest_edits(signs, before, after)
                kept = [s for s, edit in zip(signs, audit.replace("I", "")) if edit != "D"]
                known = [t[0] for t in turns if t[0] is not None]
                roles = [t[1][:1] for t in turns]
                if role is not None:
                    roles.insert(0, role[:1])
                faults = [t[2] for t in turns]
                yield (conv, part, min(known, default=None), max(known, default=None), len(set(known) - {turn}),
                       faults.count("blank"), faults.count("duplicate"), faults.count("truncated"),
                       sum(pair not in legal for pair in zip(roles, roles[1:])), sum(map(COSTS.get, audit)) + sum(map(str.isupper, kept)), audit)

        found = rows()
        while block := list(islice(found, ROWS)):
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*block), (*[pa.int64()] * 10, pa.string()))],
                                  ["conv", "part", "low", "high", "turns", "blank", "duplicate", "truncated", "illegal", "cost", "audit"])

    return report


def repair_conversations(conversations: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """The turns with their edits, and a report for each conversation.

    The first table holds (conv, place, turn, role, text, edit) for every turn, deleted (``D``) and
    inserted (``I``) ones included, in the order of ``place``; without the deleted ones it is the
    repaired conversation. The second holds conv, gaps (missing turn numbers), blank, duplicate,
    truncated and illegal (pairs of neighbours), cost and audit (the edits' initials).

    Turns are taken in the order of turn number (null first), role and text. A null role or text
    counts as empty, an empty text is blank, repeated rows are duplicates, and rows without an id are
    one conversation. An empty table gives empty tables; other columns are ignored.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((role_col, "role"), (text_col, "text")))
    turns = (conversations.select(F.col(id_col).cast("long").alias("conv"), F.col(turn_col).cast("long").alias("turn"), role, text)
             .groupBy("conv", "turn", "role", "text").agg(F.count("*").alias("copies"))
             .withColumn("same", F.md5(F.concat_ws("\0", F.coalesce(F.col("conv").cast("string"), F.lit("-")), F.length("role").cast("string"), "role", "text"))))
    first = turns.groupBy("same").agg(F.min(F.struct("turn")).alias("first"), F.count("*").alias("times")).where("times > 1")
    trimmed = F.rtrim("text", F.lit(_SPACE))
    fault = (F.when(trimmed == "", "blank")
             .when(F.col("first").isNotNull() & ~F.col("first.turn").eqNullSafe(F.col("turn")), "duplicate")
             .when(~F.right(trimmed, F.lit(1)).isin(".", "!", "?"), "truncated"))
    stored = materialize(turns.join(first, "same", "left").withColumn("fault", fault).orderBy("conv", "turn", "role", "text")
                         .select(F.spark_partition_id().alias("part"), "conv", "turn", "role", "fault", "copies", "text"))
    thin = stored.drop("text")
    ends = thin.mapInArrow(_partition_ends, "part int, conv long, turn long, role string, ways array<struct<before: string, after: string, cost: long, rank: long>>")
    # At most two rows for each partition.
    crossings = _crossings(sorted(ends.collect(), key=itemgetter("part")))
    pieces = thin.mapInArrow(_report(crossings), "conv long, part long, low long, high long, turns long, blank long, duplicate long, truncated long, "
                                                 "illegal long, cost long, audit string")
    sums = [F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated", "illegal", "cost")]
    report = pieces.groupBy("conv").agg(
        F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("turns"), F.lit(0)).alias("gaps"), *sums,
        F.array_join(F.array_sort(F.collect_list(F.struct("part", "audit")))["audit"], "").alias("audit"))
    return stored.mapInArrow(_repair(crossings), "conv long, place long, turn long, role string, text string, edit string"), report
