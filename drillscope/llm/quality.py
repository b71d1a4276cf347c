"""A quality classifier: logistic regression on hashed words and word pairs."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drillscope.llm.wordfeatures import Example, RegularisedLeader, WordFeatures, labelled_sample, sigmoid

FEATURES = WordFeatures(pairs=True)


def fit_quality(examples: list[Example], passes: int = 4) -> tuple[np.ndarray, float]:
    """(weights, bias), learned one example at a time; without examples all scores are 0.5."""
    model, bias, squares = RegularisedLeader(), 0.0, 1.0
    for example in examples * passes:
        weights = model.weights(example.ids)
        error = float(sigmoid(weights @ example.values + bias)) - example.label
        model.learn(example.ids, error * example.values, weights)
        squares += error * error
        bias -= error / squares ** 0.5
    return model.weights(slice(None)).astype(np.float32), bias


def score_quality(docs: DataFrame, labels: DataFrame, label_col: str = "quality", sample: int = 12_000,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc, score) for every row: how likely its whole text has label 1.

    The model is fitted on ``sample`` rows of ``labels`` at most. Null texts count as empty; texts
    without words get the score of the bias alone. Repeated rows get equal scores.
    """
    weights, bias = fit_quality(labelled_sample(docs, labels, label_col, FEATURES, sample, id_col, text_col))

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(sigmoid(FEATURES.dot(texts, weights) + bias))

    return docs.select(F.col(id_col).alias("doc"), F.arrow_udf(score, "double")(F.col(text_col)).alias("score"))
