"""Severity of toxic texts by cumulative-link ordinal regression.

Grades are ordered: 0 is clean, higher grades are worse. One weight for each word
serves all grades; they differ only in their thresholds. The severity of a text is the
expected grade, the sum over the thresholds of the probability to lie above.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drillscope.llm.wordfeatures import BITS, Example, RegularisedLeader, WordFeatures, labelled_sample, sigmoid

FEATURES = WordFeatures(prefix=5)
#: A feature speaks for toxicity when it is in so many toxic examples and they outnumber the clean ones so many times.
EVIDENCE, LIFT = 5, 3


def severity_grades(examples: list[Example]) -> np.ndarray:
    """Grades 0, 1 and 2 from labels that only tell toxic (1) from clean (0).

    Toxic examples are split at the median of how much of them is made of features that
    speak for toxicity.
    """
    toxic, clean = np.zeros(1 << BITS), np.zeros(1 << BITS)
    for e in examples:
        (toxic if e.label else clean)[e.ids] += 1
    tells = (toxic >= EVIDENCE) & (toxic > LIFT * clean)
    labels = np.array([e.label for e in examples], int)
    amount = np.array([e.values @ tells[e.ids] for e in examples])
    middle = np.median(amount[labels == 1]) if labels.any() else 0
    return labels + ((labels == 1) & (amount > middle))


def fit_severity(examples: list[Example], grades: np.ndarray, passes: int = 6) -> tuple[np.ndarray, np.ndarray]:
    """(weights, rising thresholds), learned one example at a time."""
    model = RegularisedLeader(rate=3.0, l1=0.5)
    top = max(1, int(grades.max(initial=1)))
    thresholds, squares, gaps = np.arange(1.0, top + 1), np.ones(top), np.arange(top) * 1e-3
    for example, grade in list(zip(examples, grades.tolist())) * passes:
        weights = model.weights(example.ids)
        above = np.concatenate([[1.0], sigmoid(weights @ example.values - thresholds), [0.0]])
        lower, upper = above[grade], above[grade + 1]  # the grade has the probability between them
        model.learn(example.ids, (lower + upper - 1) * example.values, weights)
        slope = np.zeros(top + 2)
        slope[grade], slope[grade + 1] = lower * (1 - lower), -upper * (1 - upper)
        slope = slope[1:-1] / max(lower - upper, 1e-6)
        squares += slope * slope
        thresholds = np.maximum.accumulate(thresholds - slope / np.sqrt(squares) - gaps) + gaps
    return model.weights(slice(None)).astype(np.float32), thresholds


def severity(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", sample: int = 12_000, threshold: float = 0.5,
                   id_col: str = "doc_id", text_col: str = "text") -> Column:
    """A column for ``docs``: ``severity`` (0 to 2) and ``toxic`` (a grade above 0 has at least the probability ``threshold``).

    The model is fitted on ``sample`` rows of ``labels`` at most. Null texts count as empty.
    """
    examples = labelled_sample(docs, labels, label_col, FEATURES, sample, id_col, text_col)
    weights, thresholds = fit_severity(examples, severity_grades(examples))

    def judge(texts: pa.Array) -> pa.Array:
        above = sigmoid(FEATURES.dot(texts, weights)[:, None] - thresholds)
        return pa.StructArray.from_arrays([pa.array(above.sum(1)), pa.array(above[:, 0] >= threshold)], ["severity", "toxic"])

    return F.arrow_udf(judge, "struct<severity: double, toxic: boolean>")(F.col(text_col))
