"""Learner ability and subject difficulty, estimated together, and rates adjusted for difficulty.

A learner with ability ``a`` answers a question of a subject with difficulty ``d``
correctly with probability 1 / (1 + exp(d - a)). The fit maximises the likelihood of all
answers minus half the sum of the squared abilities and difficulties, which has one solution.

For given difficulties every learner's ability can be found apart from all others, so only the
difficulties, one number per subject, pass through the driver program: each round the tasks solve
for their learners and add up the slope and curvature of what remains, and one Newton step follows.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drillscope.session import materialize

#: Largest step of a difficulty at which the fit has converged.
TOLERANCE = 1e-9

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _answers(batch: pa.RecordBatch, subjects: int) -> tuple[np.ndarray, np.ndarray]:
    """Questions and correct answers as arrays of learners x subjects."""
    rows = np.repeat(np.arange(len(batch)), batch.column("scores").value_lengths())
    scores = batch.column("scores").flatten()
    questions, correct = np.zeros((2, len(batch), subjects))
    at = rows, scores.field("number").to_numpy(zero_copy_only=False)
    questions[at], correct[at] = (scores.field(c).to_numpy(zero_copy_only=False) for c in ("questions", "correct"))
    return questions, correct


def abilities(questions: np.ndarray, correct: np.ndarray, difficulty: np.ndarray) -> np.ndarray:
    """Each learner's best ability for the given difficulties: Newton steps, kept within bounds that close in."""
    high = np.abs(difficulty).max(initial=0) + np.log1p(questions.sum(1)) + 1
    low, a = -high, np.zeros(len(questions))
    for _ in range(100):
        p = 1 / (1 + np.exp(difficulty - a[:, None]))
        slope = (correct - questions * p).sum(1) - a
        low, high = np.where(slope > 0, a, low), np.where(slope > 0, high, a)
        step = a + slope / ((questions * p * (1 - p)).sum(1) + 1)
        step = np.where((step >= low) & (step <= high), step, (low + high) / 2)
        done, a = np.abs(step - a).max(initial=0) < 1e-12, step
        if done:
            break
    return a


def _sums(difficulty: np.ndarray):
    """Per task: the value of the fit and its slope and curvature in the difficulties, abilities following along."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = len(difficulty)
        total = np.zeros(1 + n + n * n)
        for batch in batches:
            questions, correct = _answers(batch, n)
            a = abilities(questions, correct, difficulty)
            x = a[:, None] - difficulty
            p = 1 / (1 + np.exp(-x))
            weight = questions * p * (1 - p)
            value = (correct * x - questions * np.logaddexp(0, x)).sum() - (a * a).sum() / 2
            curve = (weight / (weight.sum(1, keepdims=True) + 1)).T @ weight - np.diag(weight.sum(0))
            total += np.concatenate([[value], (questions * p - correct).sum(0), curve.ravel()])
        yield pa.record_batch({"at": np.arange(len(total)), "total": total})

    return add


def fit_difficulty(learners: DataFrame, subjects: int) -> np.ndarray:
    """The difficulty of each subject by its number; ``learners`` holds ``scores`` (number, questions, correct)."""
    def at(difficulty: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        sums = learners.mapInArrow(_sums(difficulty), "at long, total double").groupBy("at").agg(F.sum("total").alias("total")).orderBy("at").collect()
        total = np.array([r.total for r in sums]) if sums else np.zeros(1 + subjects + subjects**2)
        return (total[0] - (difficulty**2).sum() / 2, total[1:1 + subjects] - difficulty, total[1 + subjects:].reshape(subjects, subjects) - np.eye(subjects))

    difficulty = np.zeros(subjects)
    value, slope, curve = at(difficulty)
    while subjects:
        step = -np.linalg.solve(curve, slope)
        if np.abs(step).max() < TOLERANCE:
            break
        new = at(difficulty + step)
        while new[0] < value - 1e-9 * abs(value):  # a step too far
            step /= 2
            new = at(difficulty + step)
        difficulty, (value, slope, curve) = difficulty + step, new
    return difficulty


def _adjusted(difficulty: np.ndarray, share: np.ndarray):
    def adjust(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            questions, correct = _answers(batch, len(difficulty))
            a = abilities(questions, correct, difficulty)
            rate = 100 / (1 + np.exp(difficulty - a[:, None])) @ share
            yield pa.record_batch({"learner_id": batch.column("learner_id"), "questions": questions.sum(1),
                                   "rate": correct.sum(1) / questions.sum(1) * 100, "adjusted_rate": rate})

    return adjust


def subject_totals(daily: DataFrame) -> DataFrame:
    """Summed questions and correct answers per learner and subject of ID-keyed daily facts."""
    return daily.groupBy("learner_id", "subject").agg(F.sum("questions").alias("questions"), F.sum("correct").alias("correct"))


def difficulty_adjusted_rates(totals: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(learner_id, questions, rate, adjusted_rate) of every learner, and (subject, questions, difficulty) of every subject.

    ``totals`` has summed ``questions`` and ``correct`` per ``learner_id`` and ``subject``; pairs
    without questions are left out, and correct answers are taken to lie between 0 and the questions.
    ``adjusted_rate`` is the rate to expect if the learner practised all subjects in the cohort's proportions.
    """
    spark = totals.sparkSession
    sums = materialize(totals.where("questions > 0").withColumn("correct", F.greatest(F.lit(0.0), F.least("correct", "questions"))))
    subjects = sums.groupBy("subject").agg(F.sum("questions").alias("questions")).orderBy("subject").collect()  # one row per subject
    numbers = spark.createDataFrame([(s.subject, i) for i, s in enumerate(subjects)], "subject string, number int")
    learners = materialize(sums.join(F.broadcast(numbers), "subject").groupBy("learner_id")
                           .agg(F.collect_list(F.struct("number", "questions", "correct")).alias("scores")))
    difficulty = fit_difficulty(learners, len(subjects))
    share = np.array([s.questions for s in subjects])
    rates = learners.mapInArrow(_adjusted(difficulty, share / share.sum()), "learner_id string, questions double, rate double, adjusted_rate double")
    return rates, spark.createDataFrame([(s.subject, s.questions, float(d)) for s, d in zip(subjects, difficulty)],
                                        "subject string, questions double, difficulty double")
