"""Benchmark items that documents give away, also with their passages reordered.

Word sequences that a document shares with an item (seeds) point to the pairs worth
comparing. These are compared by greedy string tiling: the longest common run of words
that nothing covers yet is marked, again and again, down to the seeds' length. An item
is given away when such tiles cover enough of its words, in whatever order.

Seeds of items and documents meet in a join. A filter of fixed size, made from the items'
seeds, keeps most of the documents' other sequences out of it; it may let some through,
but none of the items' own is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drillscope.llm.texts import byte_slices, tidy, word_hashes
from drillscope.operators.joins import spread_join
from drillscope.session import materialize

#: Bits of a seed that the filter looks at; it has two to this power places.
FILTER_BITS = 22
#: Text bytes looked at together.
BLOCK = 1 << 22
_BASE = np.uint64(0x9E3779B97F4A7C15)


def _rolling(words: np.ndarray, length: int) -> np.ndarray:
    """Karp-Rabin hashes of all windows of ``length`` words."""
    out = np.zeros(max(0, len(words) - length + 1), np.uint64)
    for i in range(length):
        out = out * _BASE + words[i:i + len(out)]
    return out


def _common_runs(text: np.ndarray, item: np.ndarray, open_text: np.ndarray, open_item: np.ndarray, length: int) -> list[tuple[int, int, int]]:
    """(words, start in the text, start in the item) of common runs of open words that can't be extended."""
    where: dict[int, list[int]] = {}
    for j, h in enumerate(_rolling(item, length).tolist()):
        where.setdefault(h, []).append(j)
    found = []
    windows = _rolling(text, length)
    for i in np.flatnonzero(np.isin(windows, np.fromiter(where, np.uint64, len(where)))).tolist():
        for j in where[int(windows[i])]:
            if i and j and text[i - 1] == item[j - 1] and open_text[i - 1] and open_item[j - 1]:
                continue  # part of a run found before
            most = min(len(text) - i, len(item) - j)
            same = (text[i:i + most] == item[j:j + most]) & open_text[i:i + most] & open_item[j:j + most]
            n = most if same.all() else int(same.argmin())
            if n >= length:
                found.append((n, i, j))
    return sorted(found, key=lambda run: (-run[0], run[1:]))


def greedy_tiles(text: np.ndarray, item: np.ndarray, shortest: int) -> list[tuple[int, int, int]]:
    """Tiles (words, start in the text, start in the item): longest first, none overlaps another in text or item."""
    open_text, open_item = np.ones(len(text), bool), np.ones(len(item), bool)
    tiles, length = [], max(shortest, min(len(text), len(item)))
    while True:
        marked = False
        for n, i, j in _common_runs(text, item, open_text, open_item, length):
            if not (open_text[i:i + n].all() and open_item[j:j + n].all()):
                break  # what is left of this run may still be the longest
            open_text[i:i + n] = open_item[j:j + n] = False
            tiles.append((n, i, j))
            marked = True
        if not marked:
            if length == shortest:
                return tiles
            length = max(shortest, length // 2)


def _hashed_items(seed: int):
    """The words of each item and its seeds, as hashes."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, offsets = word_hashes(batch.column("text"))
            own = [words[a:b] for a, b in zip(offsets[:-1], offsets[1:])]
            yield pa.record_batch([batch.column("item"), batch.column("key"), pa.array([w.view(np.int64) for w in own], pa.list_(pa.int64())),
                                   pa.array([np.unique(_rolling(w, seed).view(np.int64)) for w in own], pa.list_(pa.int64()))], ["item", "key", "words", "seeds"])

    return hashed


def _shared_runs(places: np.ndarray, seed: int):
    """The stretches of each document in which every ``seed`` words pass the filter, with their words and seeds."""
    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hint = np.zeros(1 << FILTER_BITS, bool)
        hint[places] = True
        for batch in batches:
            at = 0
            for texts in byte_slices(batch.column("text"), BLOCK):
                docs = batch.column("doc").slice(at, len(texts))
                at += len(texts)
                words, offsets = word_hashes(texts)
                windows = _rolling(words, seed)
                hits = np.flatnonzero(hint[windows >> np.uint64(64 - FILTER_BITS)])
                row = np.searchsorted(offsets, hits, "right") - 1
                inside = hits + seed <= offsets[row + 1]
                hits, row = hits[inside], row[inside]
                new = np.flatnonzero(np.concatenate([[True], (np.diff(hits) != 1) | (np.diff(row) != 0)])[:len(hits)])
                ends = np.append(new[1:], len(hits)) - 1
                spans = list(zip(hits[new].tolist(), hits[ends[:len(new)]].tolist()))
                yield pa.record_batch([docs.take(pa.array(row[new])), pa.array(hits[new] - offsets[row[new]]),
                                       pa.array([words[a:b + seed].view(np.int64) for a, b in spans], pa.list_(pa.int64())),
                                       pa.array([windows[a:b + 1].view(np.int64) for a, b in spans], pa.list_(pa.int64()))], ["doc", "start", "words", "seeds"])

    return shared


def _coverage(seed: int):
    """The share of an item's words that tiles cover in a document's stretches."""
    def coverage(runs: pa.Array, items: pa.Array) -> pa.Array:
        found = []
        for own, item in zip(runs, items):
            # A word of no item stands between the stretches.
            text = np.concatenate([x for r in own.as_py() for x in (np.array(r["words"], np.int64), np.zeros(1, np.int64))]).view(np.uint64)
            words = item.values.to_numpy().view(np.uint64)
            found.append(sum(n for n, _, _ in greedy_tiles(text, words, seed)) / len(words))
        return pa.array(found, pa.float64())

    return F.arrow_udf(coverage, "double")


def find_leaks(docs: DataFrame, benchmark: DataFrame, seed: int = 5, coverage: float = 0.8, id_col: str = "doc_id", text_col: str = "text",
               item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """(doc, item, coverage) for every document and benchmark item of which it gives away the share ``coverage`` of words.

    Null texts count as empty. Items of fewer than ``seed`` words are too short to tell, and neither
    they nor items or documents without an id are looked at. Items that share an id but not their text are
    listed each; repeated rows count once. An empty table gives an empty result.
    """
    items = benchmark.select(F.col(item_id_col).cast("long").alias("item"), F.col(item_text_col).alias("text")).dropna().distinct()
    items = materialize(items.withColumn("key", F.xxhash64("item", "text"))
                        .mapInArrow(_hashed_items(seed), "item long, key long, words array<long>, seeds array<long>").where("size(seeds) > 0"))
    seeds = items.select("key", F.size("words").alias("length"), F.explode("seeds").alias("seed"))
    # One number for each place of the filter at most.
    places = seeds.select(F.shiftrightunsigned("seed", 64 - FILTER_BITS).alias("place")).distinct().toArrow().column("place").to_numpy()
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text")).where("doc is not null")
    runs = materialize(texts.mapInArrow(tidy(_shared_runs(places, seed)), "doc long, start long, words array<long>, seeds array<long>"))
    hits = runs.select("doc", F.posexplode("seeds").alias("nth", "seed"), "start").select("doc", "seed", (F.col("start") + F.col("nth")).alias("at")).distinct()
    pairs = (hits.join(seeds, "seed").groupBy("doc", "key", "length").agg(F.count("*").alias("hits"))
             .where(F.col("hits") * seed >= F.col("length") * coverage))  # tiles lie within the hits
    stretches = runs.select("doc", "start", "words").distinct().groupBy("doc").agg(F.array_sort(F.collect_list(F.struct("start", "words"))).alias("runs"))
    compared = spread_join(pairs.join(stretches, "doc"), items.select("key", "item", "words"), ["key"], "doc", "inner")
    return compared.select("doc", "item", _coverage(seed)("runs", "words").alias("coverage")).where(F.col("coverage") >= coverage)
