"""Find words that repeat periodically within a text, and collapse them to one period.

A run is a stretch of words whose words at a distance of ``period`` are equal, with that smallest
period, at least four periods and six words long, and not extendable.

Seeds are word sequences that recur in the same text. A run overlaps itself, moved by its period, in
at least three periods, so for periods from p to 2p - 1 sequences of 3p words are indexed. They are no
shorter than the period, so the next occurrence of a sequence in a run lies exactly one period on and
no other pairs need be looked at. Each pair lies on a diagonal, its lag, and is extended both ways; a
table of how far each lag is covered keeps a run from being extended again.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from drillscope.llm.texts import byte_slices, row_ids, word_hashes

#: Periods and words that a run must have.
PERIODS, WORDS = 4, 6
#: Text bytes looked at together; a longer text is still looked at whole.
BLOCK = 1 << 22

_MIX = np.uint64(0x9E3779B97F4A7C15)


def _next_same(places: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The places whose key recurs; and those with a later place of the same key, with the next such place."""
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    again = np.zeros(len(keys), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    places, keys = places[again], keys[again]
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    return places, places[order[:-1][same]], places[order[1:][same]]


def _extent(words: np.ndarray, at: int, lag: int) -> tuple[int, int]:
    """The longest stretch around ``at`` in which words equal those ``lag`` further on; its steps double."""
    end, step = at, 16
    while True:
        part = words[end:end + step]
        other = words[end + lag:end + lag + step]
        differ = np.flatnonzero(part[:len(other)] != other)
        end += int(differ[0]) if len(differ) else len(other)
        if len(differ) or len(other) < step:
            break
        step *= 2
    start, step = at, 16
    while start:
        low = max(0, start - step)
        differ = np.flatnonzero(words[low:start] != words[low + lag:start + lag])
        if len(differ):
            return low + int(differ[-1]) + 1, end
        start, step = low, step * 2
    return start, end


def word_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs (start, length, period) of an array of unsigned word numbers, in order.

    Texts can be looked at together if no two of them share a number.
    """
    runs = []
    places = np.arange(len(words))
    hashes, width = words, 1
    period = 1
    while len(places) and PERIODS * period <= len(words):
        size = max(WORDS, PERIODS * period) - period
        while width < size:  # a sequence twice as long, or as long as needed
            step = min(width, size - width)
            hashes = (hashes[:-step] ^ (hashes[:-step] >> np.uint64(29))) * _MIX + hashes[step:]
            width += step
        places = places[places < len(hashes)]
        # A longer sequence recurs only where this one does.
        places, first, second = _next_same(places, hashes[places])
        lags = second - first
        near = (lags >= period) & (lags < 2 * period)
        seeds, lags = first[near], lags[near]
        order = np.argsort(seeds)
        seeds, lags = seeds[order], lags[order]
        covered: dict[int, int] = {}
        # A seed right after one of the same lag lies in the same stretch.
        fresh = np.concatenate([[True], (seeds[1:] != seeds[:-1] + 1) | (lags[1:] != lags[:-1])])[:len(seeds)]
        for at, lag in zip(seeds[fresh].tolist(), lags[fresh].tolist()):
            if at < covered.get(lag, 0):
                continue
            start, end = _extent(words, at, lag)
            covered[lag] = end
            if end + lag - start >= max(WORDS, PERIODS * lag):
                runs.append((start, end + lag - start, lag))
        period *= 2
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _found(texts: pa.Array) -> list[dict]:
    words, ends = word_hashes(texts, fold=False)
    # The same word gets another number in each text.
    runs: list[list[dict]] = [[] for _ in range(len(texts))]
    for start, length, period in word_runs(words ^ (row_ids(ends).astype(np.uint64) * _MIX)):
        row = int(np.searchsorted(ends, start, "right")) - 1
        runs[row].append({"start": start - int(ends[row]), "length": length, "period": period})
    out = []
    for text, found in zip(texts.cast(pa.binary()).to_pylist(), runs):
        own = (text or b"").split()
        if found:
            kept = np.ones(len(own), bool)
            for run in found:
                kept[run["start"] + run["period"]:run["start"] + run["length"]] = False
            own = [own[i] for i in np.flatnonzero(kept).tolist()]
        out.append({"runs": found, "collapsed": b" ".join(own).decode("utf-8", "replace")})
    return out


def periodic_runs(text: Column) -> Column:
    """The runs of a text, and the text without their repeats: ``runs`` (start, length, period) in order, and ``collapsed``.

    Words are separated by ASCII white space and numbered from 0; ``collapsed`` holds the words
    that no run has after its first period, with a space between them. A null or empty text has no
    runs and an empty ``collapsed``. Each text is looked at as a whole and alone, so repeated rows get equal results.
    """
    kind = pa.struct([("runs", pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")]))), ("collapsed", pa.string())])

    def find(texts: pa.Array) -> pa.Array:
        parts = [pa.array(_found(part), kind) for part in byte_slices(texts, BLOCK)]
        return pa.concat_arrays(parts) if parts else pa.array([], kind)

    return F.arrow_udf(find, "struct<runs: array<struct<start: long, length: long, period: long>>, collapsed: string>")(text)
