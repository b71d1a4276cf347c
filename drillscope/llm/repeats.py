"""Find and cut text that already occurred earlier in the corpus, to the byte.

A byte is repeated when a string of ``length`` bytes that covers it also starts
earlier: in a document with a smaller id, or earlier in the same document.

One suffix array of a whole corpus fits on no machine, and most strings occur
once. So the suffixes are dealt into buckets that can be sorted apart: a string's
bucket is the smallest hash among its 24-byte substrings, which equal strings
share. Neighbouring strings mostly share it too, so a *run* of them is one row.

1. Every document gives its runs as (bucket, document, position). Only buckets
   with several runs can hold a repeat.
2. The texts of those runs are dealt by bucket and sorted by deep-shallow suffix
   sorting; of equal strings all but the first are repeats. A bucket that very many
   runs share is split by whole strings instead.
3. The repeated spans go back to their documents.

Rows without an id take no part and keep their text; null texts count as empty.
Repeated rows are one document: they get equal results. An id must name one text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drillscope.llm.suffixes import deep_shallow_sort
from drillscope.llm.texts import byte_slices, return_memory, tidy, utf8_buffer

#: Bytes of the substrings whose smallest hash names a bucket.
GRAM = 24
#: A bucket of more runs than this is split by whole strings.
LARGE = 50_000
#: Bytes of run texts that one task sorts at a time.
SORTED_BYTES = 1 << 20
#: Bytes of documents whose repeats are settled together before runs are sent.
LOCAL_BYTES = 1 << 18
#: Text bytes hashed at a time.
BLOCK = 1 << 17
#: Bits of a run's length; its position takes the bits above.
RUN_BITS = 20

_BYTE = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_MIX = np.uint64(0xD6E8FEB86659FD93)


def _doubled(values: np.ndarray, size: int, join) -> np.ndarray:
    """``join`` over every window of ``size`` values, from windows of doubling width."""
    width = 1
    while width * 2 <= size:
        values = join(values[:-width], values[width:])
        width *= 2
    return values if width == size else join(values[:width - size], values[size - width:])


def _runs(text: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """(bucket, row, position in the row, strings) of all runs of a batch of texts.

    A run ends where the bucket changes or its substring is passed, so no string occurs twice in a run.
    """
    found = []
    for at in range(0, len(text) - length + 1, BLOCK):
        grams = _doubled(_BYTE[text[at:at + BLOCK + length - 1]], GRAM, lambda a, b: a * _MIX + (b ^ (b >> np.uint64(29))))
        grams = (grams ^ (grams >> np.uint64(32))) * _MIX
        bucket = _doubled(grams, length - GRAM + 1, np.minimum)
        first = np.concatenate([[True], (bucket[1:] != bucket[:-1]) | (grams[:len(bucket) - 1] == bucket[:-1])])
        first[offsets[np.searchsorted(offsets, at):np.searchsorted(offsets, at + len(bucket))] - at] = True
        start = np.flatnonzero(first)
        row = np.searchsorted(offsets, start + at, "right") - 1
        end = np.minimum(np.append(start[1:], len(bucket)) + at, offsets[row + 1] - length + 1)
        n = end - start - at  # strings end within their row
        ok = n > 0
        found.append((bucket[start[ok]], row[ok], (start + at - offsets[row])[ok], n[ok]))
    return tuple(map(np.concatenate, zip(*found))) if found else (np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3)


def _find_runs(length: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc = batch.column("doc").to_numpy(zero_copy_only=False)
            bucket, row, start, n = _runs(*utf8_buffer(batch.column("text")), length)
            # 48 bits keep buckets apart well enough, and chance meetings only cost time.
            yield pa.record_batch({"bucket": (bucket >> np.uint64(16)).view(np.int64), "doc": doc[row], "at": start << RUN_BITS | n})

    return find


def _repeated(text: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Which of the strings of ``length`` bytes at ``starts`` equal an earlier one of them."""
    order, group = deep_shallow_sort(text, starts, length)
    repeated = np.ones(len(starts), bool)
    if len(starts):
        repeated[np.minimum.reduceat(order, np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]])))] = False
    return repeated


def _strings(n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The run of every string, and the string's number within it."""
    run = np.repeat(np.arange(len(n)), n)
    return run, np.arange(len(run)) - np.repeat(np.cumsum(n) - n, n)


def _cut_runs(length: int):
    """Texts of the runs in shared buckets; those of large buckets string by string.

    What repeats within a few documents is settled at once, by the same sorting as later for whole
    buckets: a run all of whose strings occur earlier there goes on without its text. So a text that
    many documents share is rarely sent.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in byte_slices(batch.column("text"), LOCAL_BYTES):
                yield own_runs(batch.slice(at, len(texts)))
                at += len(texts)

    def own_runs(batch: pa.RecordBatch) -> pa.RecordBatch:
        text, offsets = utf8_buffer(batch.column("text"))
        lists = batch.column("runs")
        runs = lists.flatten()
        row = np.repeat(np.arange(len(batch)), lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
        at, bucket, large = (runs.field(i).to_numpy(zero_copy_only=False) for i in range(3))
        doc = batch.column("doc").fill_null(0).to_numpy()  # rows without an id have no runs
        start, n = at >> RUN_BITS, at & ((1 << RUN_BITS) - 1)
        ok = start + n + length - 1 <= (offsets[1:] - offsets[:-1])[row]
        order = np.flatnonzero(ok)
        order = order[np.lexsort((start[order], doc[row[order]]))]
        if len(order):  # a repeated row is not a repeat of its text
            order = order[np.concatenate([[True], (doc[row[order[1:]]] != doc[row[order[:-1]]]) | (start[order[1:]] != start[order[:-1]])])]
        row, start, n, bucket, large = (x[order] for x in (row, start, n, bucket, large))
        # Equal strings share a bucket, so runs that are alone in theirs repeat nothing here.
        _, own, met = np.unique(bucket, return_inverse=True, return_counts=True)
        several = np.flatnonzero(met[own] > 1)
        run, nth = _strings(n[several])
        first = ~_repeated(text, (offsets[row] + start)[several][run] + nth, length)
        new = np.ones(len(n), bool)
        new[several] = np.bincount(run[first], minlength=len(several)) > 0
        if len(row):  # neighbouring runs that are known to repeat go on as one
            on = np.concatenate([[False], ~new[1:] & ~new[:-1] & (row[1:] == row[:-1]) & (start[1:] == start[:-1] + n[:-1])])
            head = np.flatnonzero(~on)
            n = np.add.reduceat(n, head)
            row, start, bucket, large, new = (x[head] for x in (row, start, bucket, large, new))
        split = new & large.astype(bool)
        if split.any():
            run, nth = _strings(n[split])
            own = np.flatnonzero(split)[run]
            one = start[own] + nth
            single = ~_repeated(text, offsets[row[own]] + one, length)
            keep = ~split
            row, start, new, n, bucket = (np.concatenate([a[keep], b]) for a, b in (
                (row, row[own]), (start, one), (new, single), (n, np.ones(len(own), np.int64)),
                (bucket, _string_hashes(text, offsets[row[own]] + one, length))))
        data = text.tobytes()  # pyarrow never frees the slices of a memoryview that it is given
        first = offsets[row] + start
        return pa.record_batch({
            "bucket": np.where(new, bucket, row), "doc": doc[row], "start": start, "n": n,
            "string": pa.array([data[s:e] if ok else None for s, e, ok in zip(first.tolist(), (first + n + length - 1).tolist(), new.tolist())], pa.binary())})

    return cut


def _string_hashes(text: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Hashes of the whole strings of ``length`` bytes at ``starts``."""
    out = np.zeros(len(starts), np.uint64)
    for i in range(length):
        out = (out ^ (out >> np.uint64(31))) * _MIX + _BYTE[text[starts + i]]
    return out.view(np.int64)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    held, size = [], 0
    for batch in batches:
        for i in range(0, len(batch), 20_000):
            part = batch.slice(i, 20_000)
            held.append(part)
            size += part.column("string").nbytes
            if size >= SORTED_BYTES:
                yield pa.Table.from_batches(held).combine_chunks()
                held, size = [], 0
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def _find_repeats(length: int):
    """Repeated spans, from runs in the order of bucket, document and position.

    A bucket may span several chunks: its runs that hold a first occurrence stay for
    the next chunk, where they stand before all later ones.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for chunk in _chunks(batches):
            n_held = len(held) if held else 0
            chunk = pa.concat_tables([held, chunk]).combine_chunks() if held else chunk
            bucket, doc, start, n = (chunk.column(c).to_numpy() for c in ("bucket", "doc", "start", "n"))
            text, offsets = utf8_buffer(chunk.column("string"))
            known = offsets[1:] == offsets[:-1]
            again = np.concatenate([[False], (doc[1:] == doc[:-1]) & (start[1:] == start[:-1]) & (bucket[1:] == bucket[:-1])]) & ~known
            row = np.repeat(np.arange(len(chunk)), np.where(known | again, 0, n))
            nth = np.arange(len(row)) - np.searchsorted(row, row)
            repeated = _repeated(text, offsets[row] + nth, length)
            firsts = np.zeros(len(chunk), bool)
            firsts[row[~repeated]] = True
            held = chunk.filter(pa.array(firsts & (bucket == bucket[-1])))
            # neighbouring repeated strings of a run make one span
            hit = np.flatnonzero(repeated & (row >= n_held))
            new = np.concatenate([[True], (hit[1:] != hit[:-1] + 1) | (row[hit[1:]] != row[hit[:-1]])]) if len(hit) else hit.astype(bool)
            last = np.append(new[1:], True) if len(hit) else new
            a, b = hit[new], hit[last]
            whole = np.flatnonzero(known)
            yield pa.record_batch({
                "doc": np.concatenate([doc[row[a]], doc[whole]]),
                "start": np.concatenate([start[row[a]] + nth[a], start[whole]]),
                "end": np.concatenate([start[row[b]] + nth[b], start[whole] + n[whole] - 1]) + length})

    return find


def with_repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 100) -> DataFrame:
    """Every row as (doc, text, others, spans).

    ``others`` is a struct of the remaining columns, if there are any. ``spans`` lists the
    (start, end) byte ranges of the text to cut, in any order and perhaps overlapping, or is null.
    """
    others = [F.struct(*rest).alias("others")] if (rest := [c for c in docs.columns if c not in (id_col, text_col)]) else []
    docs = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"), *others)
    found = docs.where("doc is not null").select("doc", "text").mapInArrow(tidy(_find_runs(length)), "bucket long, doc long, at long")
    shared = (found.withColumn("runs", F.count("*").over(Window.partitionBy("bucket"))).where("runs > 1")
              .groupBy("doc").agg(F.collect_set(F.struct("at", "bucket", (F.col("runs") > LARGE).alias("large"))).alias("runs")))
    # Both joins deal out the same columns of ``docs``, so Spark shuffles the texts once.
    spans = (docs.join(shared, "doc", "left").mapInArrow(tidy(_cut_runs(length)), "bucket long, doc long, start long, n long, string binary")
             .repartition("bucket").sortWithinPartitions("bucket", "doc", "start")
             .mapInArrow(tidy(_find_repeats(length)), "doc long, start long, end long")
             .groupBy("doc").agg(F.collect_list(F.struct("start", "end")).alias("spans")))
    return docs.join(spans, "doc", "left")


def _merged(spans: list[dict] | None) -> list[tuple[int, int]]:
    """Sorted, maximal spans."""
    out: list[tuple[int, int]] = []
    for s, e in sorted((x["start"], x["end"]) for x in spans or ()):
        if out and s <= out[-1][1]:
            out[-1] = (out[-1][0], max(e, out[-1][1]))
        else:
            out.append((s, e))
    return out


def cut_spans(text: Column, spans: Column) -> Column:
    """What is left of a text without some byte spans, as a struct: ``removed`` bytes, maximal ``spans``, ``kept`` (binary)."""
    kind = pa.struct([("removed", pa.int64()), ("spans", pa.int64()), ("kept", pa.binary())])

    def part(texts: pa.Array, spans: pa.Array) -> pa.Array:
        data, offsets = utf8_buffer(texts)
        rows = []
        for a, b, cuts in zip(offsets[:-1].tolist(), offsets[1:].tolist(), spans.to_pylist()):
            own, cuts = data[a:b].tobytes(), _merged(cuts)
            at = [0, *(x for span in cuts for x in span), b - a]
            kept = b"".join(own[s:e] for s, e in zip(at[::2], at[1::2]))
            rows.append({"removed": b - a - len(kept), "spans": len(cuts), "kept": kept})
        return pa.array(rows, kind)

    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        parts, at = [], 0
        for some in byte_slices(texts, SORTED_BYTES):
            parts.append(part(some, spans.slice(at, len(some))))
            at += len(some)
        return_memory()
        return pa.concat_arrays(parts) if parts else pa.array([], kind)

    return F.arrow_udf(cut, "struct<removed: long, spans: long, kept: binary>")(text, spans)


def text_without_spans(text: Column, spans: Column) -> Column:
    """What is left of a text without some byte spans, as a string without characters that a cut has split."""
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        parts, at = [], 0
        for some in byte_slices(texts, SORTED_BYTES):
            rows = []
            for own, cuts in zip(some.cast(pa.binary()).to_pylist(), spans.slice(at, len(some)).to_pylist()):
                ends = [0, *(x for span in _merged(cuts) for x in span), len(own or b"")]
                rows.append(None if own is None else b"".join(own[s:e] for s, e in zip(ends[::2], ends[1::2])).decode("utf-8", "ignore"))
            parts.append(pa.array(rows, pa.string()))
            at += len(some)
        return_memory()
        return pa.concat_arrays(parts) if parts else pa.array([], pa.string())

    return F.arrow_udf(cut, "string")(text, spans)
