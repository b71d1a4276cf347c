"""Near copies of documents by SimHash fingerprints.

Fingerprints that differ in at most ``distance`` bits are linked. Cut into
``distance // 2 + 1`` segments, two such fingerprints have a segment that differs
in one bit at most. So every fingerprint is listed under each segment as it is and
under its variants with one bit struck out; linked fingerprints meet under one of
these keys, and their whole fingerprints are compared there. Equal fingerprints
count once. A key that many fingerprints share is compared in pairs of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from drillscope.llm.links import components, spanning_edges
from drillscope.llm.texts import tidy, utf8_buffer
from drillscope.operators.joins import spread_join
from drillscope.session import materialize

#: Fingerprints of a block, of which one task compares two at a time.
BLOCK = 512
#: Shingles hashed at a time, and rows compared at a time.
SHINGLES, ROWS = 1 << 16, 1 << 18


def fingerprint(text: bytes, words: int = 4, seed: int = 42) -> int:
    """The 64-bit SimHash of a UTF-8 text over shingles of so many words, each counted as often as it occurs.

    Words are separated by ASCII white space and A-Z are lower-cased. A shorter text is one
    shingle; without any word the fingerprint is zero.
    """
    parts = text.lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(parts) - words + 1)
    spans = list(zip(starts[:n].tolist(), ends[min(words, len(parts)) - 1:].tolist()))
    ones, digest = np.zeros(64, np.int64), xxhash.xxh64_intdigest
    for i in range(0, n, SHINGLES):
        hashes = np.array([digest(joined[s:e], seed) for s, e in spans[i:i + SHINGLES]], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > n, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 4) -> DataFrame:
    """(doc, fingerprint) for every row, the fingerprint as a signed long; null texts count as empty."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, offsets = utf8_buffer(batch.column("text"))
            data = memoryview(text)
            marks = [fingerprint(bytes(data[a:b]), words) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
            yield pa.record_batch([batch.column("doc"), pa.array(np.array(marks, np.uint64).view(np.int64))], names=["doc", "fingerprint"])

    return docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text")).mapInArrow(tidy(hashed), "doc long, fingerprint long")


def variant_keys(fingerprint: str, distance: int) -> F.Column:
    """All keys of a fingerprint: (segment and struck bit, the segment's other bits)."""
    count = distance // 2 + 1
    edges = [64 * i // count for i in range(count + 1)]
    keys = []
    for low, high in zip(edges, edges[1:]):
        ones = (1 << high) - (1 << low)
        for bit in (None, *range(low, high)):
            mask = ones & ~(1 << bit) if bit is not None else ones
            keys.append(F.struct(F.lit(-1 - low if bit is None else bit).alias("bit"),
                                 F.col(fingerprint).bitwiseAND(F.lit(mask - (1 << 64) if mask >> 63 else mask)).alias("rest")))
    return F.array(*keys)


def _compare(distance: int):
    """Links among rows that are sorted by key and block pair; of those with a struck bit, that bit must differ."""
    def links(key: np.ndarray, bit: np.ndarray, mark: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        a, b = [], []
        at, step = np.arange(len(mark)), 1
        while len(at):
            at = at[at + step < len(mark)]
            at = at[key[at] == key[at + step]]
            differ = mark[at] ^ mark[at + step]
            struck = np.where(bit[at] < 0, 1, (differ >> np.maximum(bit[at], 0).astype(np.uint64)) & np.uint64(1))
            near = at[(np.bitwise_count(differ) <= distance) & (struck == 1)]
            a.append(mark[near])
            b.append(mark[near + step])
            step += 1
        return spanning_edges(np.concatenate(a), np.concatenate(b)) if a else (mark[:0], mark[:0])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def flush(last: bool) -> tuple[pa.RecordBatch, list[pa.RecordBatch]]:
            rows = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            columns = [rows.column(c).to_numpy() for c in ("bit", "rest", "i", "j")]
            key = np.concatenate([[0], np.cumsum(np.any([c[1:] != c[:-1] for c in columns], axis=0))])
            n = len(key) if last else np.searchsorted(key, key[-1])  # the last key may go on
            a, b = links(key[:n], columns[0][:n], rows.column("fingerprint").to_numpy().view(np.uint64)[:n])
            return pa.record_batch({"a": a.view(np.int64), "b": b.view(np.int64)}), [rows.slice(n)]

        for batch in batches:
            if len(batch):
                held.append(batch)
                size += len(batch)
            if size >= ROWS:
                out, held = flush(False)
                size = len(held[0])
                yield out
        if size:
            yield flush(True)[0]

    return compare


def fingerprint_links(marks: DataFrame, distance: int = 4) -> DataFrame:
    """Edges (a, b) that connect all distinct fingerprints within ``distance`` bits of each other."""
    rows = (marks.select("fingerprint", F.explode(variant_keys("fingerprint", distance)).alias("key")).select("fingerprint", "key.*")
            .withColumn("n", F.count("*").over(Window.partitionBy("bit", "rest"))).where("n > 1")
            .withColumn("blocks", F.ceil(F.col("n") / BLOCK)))
    pairs = (rows.withColumn("own", F.pmod(F.xxhash64("fingerprint"), "blocks")).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .select("bit", "rest", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "fingerprint"))
    keys = ["bit", "rest", "i", "j"]
    return pairs.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(tidy(_compare(distance)), "a long, b long")


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 4, distance: int = 4) -> DataFrame:
    """(doc, fingerprint, component) for every row.

    ``component`` is the smallest id that links reach from the row, its own included.
    Rows without an id are compared too but name no component; it is null where no row
    reached has an id. Repeated rows are near copies of each other. An empty table gives an empty result.
    """
    marked = materialize(fingerprints(docs, id_col, text_col, words))
    marks = marked.groupBy("fingerprint").agg(F.min("doc").alias("first"))
    linked = components(fingerprint_links(marks, distance)).withColumnRenamed("node", "fingerprint")
    named = marks.join(linked, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = named.groupBy("component").agg(F.min("first").alias("smallest"))
    # Many fingerprints may share a component, and many documents a fingerprint.
    by_mark = spread_join(named, smallest, ["component"], "fingerprint", "inner").select("fingerprint", F.col("smallest").alias("component"))
    return spread_join(marked, by_mark, ["fingerprint"], "doc", "inner").select("doc", "fingerprint", "component")


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 4, distance: int = 4) -> DataFrame:
    """The rows of ``docs`` with the smallest id of their near copies; rows without an id all stay. Of repeated rows one stays."""
    kept = near_copies(docs, id_col, text_col, words, distance).where("doc = component").select(F.col("doc").alias(id_col))
    named = docs.where(F.col(id_col).isNotNull()).join(kept, id_col, "left_semi").dropDuplicates([id_col])
    return named.unionByName(docs.where(F.col(id_col).isNull()))
