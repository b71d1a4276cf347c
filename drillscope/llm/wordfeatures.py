"""Hashed words, word pairs and word beginnings of texts as sparse feature vectors."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drillscope.llm.texts import tidy, word_hashes

#: Feature numbers have so many bits.
BITS = 20
#: Texts whose words are hashed at a time.
ROWS = 256

_ODD = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class WordFeatures:
    """Which features a model sees: single words always, ``pairs`` of neighbouring words, and the first ``prefix`` bytes of each word.

    A word that follows itself is one feature for all words. An occurrence has the value
    1 / sqrt(words of the text), and a feature's value is the sum over its occurrences.
    """

    pairs: bool = False
    prefix: int | None = None

    def blocks(self, column: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
        """(rows, feature of each occurrence, its row, its value), some rows at a time."""
        for at in range(0, len(column), ROWS):
            texts = column.slice(at, ROWS)
            words, offsets = word_hashes(texts)
            count = np.diff(offsets)
            row = np.repeat(np.arange(len(count)), count)
            ids, rows = [words], [row]
            if self.pairs:
                first = np.flatnonzero(row[1:] == row[:-1])
                pair = np.where(words[first] == words[first + 1], _ODD, words[first] * _ODD + words[first + 1])
                ids.append(pair ^ (pair >> np.uint64(32)))
                rows.append(row[first])
            if self.prefix:
                ids.append(word_hashes(texts, self.prefix)[0] ^ _ODD)
                rows.append(row)
            rows = np.concatenate(rows)
            yield slice(at, at + len(count)), (np.concatenate(ids) & np.uint64((1 << BITS) - 1)).astype(np.int64), rows, 1 / np.sqrt(np.maximum(count, 1))[rows]

    def dot(self, column: pa.Array, weights: np.ndarray) -> np.ndarray:
        """The dot product of each text's features with ``weights``; 0 for texts without words."""
        out = np.zeros(len(column))
        for rows, ids, row, values in self.blocks(column):
            out[rows] = np.bincount(row, weights[ids] * values, rows.stop - rows.start)
        return out

    def sparse(self, texts: DataFrame) -> DataFrame:
        """(label, ids, values) from (label, text), each feature of a text once, as packed 32-bit integers and floats."""
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows, ids, row, values in self.blocks(batch.column("text")):
                    keys = row << BITS | ids
                    order = np.argsort(keys)
                    keys = keys[order]
                    new = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)])
                    sums = (np.add.reduceat(values[order], new) if len(new) else values).astype("<f4")
                    bounds = np.searchsorted(keys[new], np.arange(rows.stop - rows.start + 1) << BITS).tolist()
                    ids = (keys[new] & ((1 << BITS) - 1)).astype("<i4")
                    spans = list(zip(bounds, bounds[1:]))
                    yield pa.record_batch([batch.column("label")[rows], pa.array([ids[a:b].tobytes() for a, b in spans], pa.binary()),
                                           pa.array([sums[a:b].tobytes() for a, b in spans], pa.binary())], names=["label", "ids", "values"])

        return texts.mapInArrow(tidy(count), "label int, ids binary, values binary")


@dataclass
class Example:
    label: int
    ids: np.ndarray
    values: np.ndarray


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, features: WordFeatures, rows: int,
                    id_col: str = "doc_id", text_col: str = "text") -> list[Example]:
    """The features of at most ``rows`` labelled texts, chosen by a hash of their id, in a fixed random order.

    Labels that are null or have no id are left out. No text comes to the driver.
    """
    chosen = (labels.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("int").alias("label")).dropna()
              .orderBy(F.xxhash64("id", F.lit("sample")), "label").limit(rows))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")
    found = features.sparse(texts.select("label", "text")).toArrow()
    examples = [Example(k, np.frombuffer(i, "<i4"), np.frombuffer(v, "<f4")) for k, i, v in zip(*(c.to_pylist() for c in found.columns))]
    examples.sort(key=lambda e: (len(e.ids), e.ids.tobytes(), e.label))  # tasks end in any order
    return [examples[i] for i in np.random.default_rng(0).permutation(len(examples))]


class RegularisedLeader:
    """Weights learned by follow-the-regularised-leader: a rate for each feature, and exact zeros for weak ones."""

    def __init__(self, rate: float = 1.0, l1: float = 0.3, l2: float = 1.0):
        self.rate, self.l1, self.l2 = rate, l1, l2
        self.sums, self.squares = np.zeros(1 << BITS), np.zeros(1 << BITS)

    def weights(self, ids: np.ndarray | slice) -> np.ndarray:
        sums = self.sums[ids]
        kept = np.sign(sums) * np.maximum(np.abs(sums) - self.l1, 0)
        return -kept / ((1 + np.sqrt(self.squares[ids])) / self.rate + self.l2)

    def learn(self, ids: np.ndarray, gradient: np.ndarray, weights: np.ndarray) -> None:
        """Take in a gradient that was found with ``weights``."""
        before = self.squares[ids]
        after = before + gradient * gradient
        self.sums[ids] += gradient - (np.sqrt(after) - np.sqrt(before)) / self.rate * weights
        self.squares[ids] = after


def sigmoid(x: np.ndarray | float) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))
