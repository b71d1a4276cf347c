"""Pack tokenized documents into training sequences of equal length.

Shortest-pack-first histogram packing: only the number of pieces of each length
matters, so packing works on a table of at most ``size`` counts, however many
pieces there are. Lengths are placed longest first, each into the fullest-open
(shortest) packs that still have room; packs with the same content are one pattern
with a count. Then every piece finds its place by its rank among the pieces of its
length.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drillscope.llm.ranks import with_rank
from drillscope.llm.tokens import encoding, token_blocks


def token_pieces(docs: DataFrame, tokenizer: str, size: int = 1024, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc, start, length, doc_tokens, ids): the tokens of every row, closed by ``end_id``, in pieces of ``size`` and a rest.

    ``ids`` holds little-endian unsigned 32-bit numbers. A null or empty text is one piece with the end id.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc = batch.column("doc")
            for rows, ids, offsets in token_blocks(batch.column("text"), tokenizer, end_id):
                total = np.diff(offsets)
                pieces = -(-total // size)
                row = np.repeat(np.arange(len(total)), pieces)
                start = (np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * size
                ends = np.append(offsets[row] + start, len(ids)).astype(np.int64)
                binary = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(row), [None, pa.py_buffer(ends * 4), pa.py_buffer(ids.astype("<u4"))])
                yield pa.record_batch([doc[rows].take(pa.array(row)), pa.array(start), pa.array(np.diff(ends)), pa.array(total[row]), binary.cast(pa.binary())],
                                      names=["doc", "start", "length", "doc_tokens", "ids"])

    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    return texts.mapInArrow(encoding(cut), "doc long, start long, length long, doc_tokens long, ids binary")


def packing_patterns(counts: dict[int, int], size: int) -> list[tuple[tuple[int, ...], int]]:
    """(lengths, packs) of a packing that holds ``counts[length]`` pieces of each length."""
    room: dict[int, dict[tuple[int, ...], int]] = defaultdict(dict)
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            space = max((s for s, packs in room.items() if packs and s >= length), default=size)
            packs = room[space] if room.get(space) else {(): left}
            pattern, there = next(iter(packs.items()))
            used = min(there, left)
            packs[pattern] = there - used
            if not packs[pattern]:
                del packs[pattern]
            longer = room[space - length]
            longer[(*pattern, length)] = longer.get((*pattern, length), 0) + used
            left -= used
    return [(pattern, n) for packs in room.values() for pattern, n in packs.items()]


def _places(patterns: list[tuple[tuple[int, ...], int]]) -> Iterator[tuple[int, int, int, int, int]]:
    """(length, first rank, last rank, sequence of the first, offset) for each place in each pattern."""
    taken: dict[int, int] = defaultdict(int)
    sequence = 0
    for pattern, packs in patterns:
        offset = 0
        for length in pattern:
            yield length, taken[length], taken[length] + packs - 1, sequence, offset
            taken[length] += packs
            offset += length
        sequence += packs


def pack(pieces: DataFrame, size: int = 1024, length_col: str = "length", keys: tuple[str, ...] = ("doc", "start")) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``size`` tokens.

    Sequences and the offsets in them have no gaps. ``keys`` fix the order in which pieces of
    one length are placed; equal keys are placed in any order. The pieces are read twice, so give a
    stored or checkpointed table. An empty table stays empty.
    """
    counts = {r[0]: r[1] for r in pieces.groupBy(length_col).count().collect()}  # at most ``size`` rows
    places = pieces.sparkSession.createDataFrame(
        list(_places(packing_patterns(counts, size))), f"{length_col} long, first long, last long, sequence long, offset long")
    ranked = with_rank(pieces, length_col, list(keys), "rank")
    return (ranked.join(places, length_col).where("rank between first and last")
            .withColumn("sequence_id", F.col("sequence") + F.col("rank") - F.col("first"))
            .drop("rank", "first", "last", "sequence"))
