"""Forecast learners' weekly rates from their earlier weeks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drillscope.session import materialize

#: Questions at the cohort's rate that are added to a learner's own before the rate is taken.
PRIOR_QUESTIONS = 20.0


def _past(progress: DataFrame, cohort_rate: Column) -> DataFrame:
    """Each active week with what was known before it: the previous rate and the rate of all earlier weeks."""
    week = Window.partitionBy("learner_id").orderBy("week_id")
    before = week.rowsBetween(Window.unboundedPreceding, -1)
    questions, correct = F.sum("questions").over(before), F.sum("correct").over(before)
    return progress.select("learner_id", "week_id", F.col("rate").alias("actual"), F.lag("rate").over(week).alias("previous"),
                           ((correct * 100 + cohort_rate * PRIOR_QUESTIONS) / (questions + PRIOR_QUESTIONS)).alias("usual")).where("previous is not null")


def forecast_rates(progress: DataFrame, first_week: int) -> DataFrame:
    """(learner_id, week_id, predicted, actual, previous) for every active week from ``first_week`` on that has an earlier one.

    ``progress`` has ``questions``, ``correct`` and ``rate`` per ``learner_id`` and ``week_id``. The forecast
    weighs the learner's previous rate and usual rate; the weights fit the weeks before ``first_week`` best, in
    the least-squares sense, and come from sums over them. A forecast reads nothing from its own week or later ones.
    """
    progress = materialize(progress.select("learner_id", "week_id", "questions", "correct", "rate"))
    early = progress.where(F.col("week_id") < first_week)
    cohort_rate = F.lit(early.agg((F.sum("correct") / F.nullif(F.sum("questions"), F.lit(0)) * 100).alias("rate")).first().rate or 0.0)
    terms = [F.lit(1.0), F.col("previous"), F.col("usual")]
    pairs = [F.coalesce(F.sum(a * b), F.lit(0.0)) for a in terms for b in [*terms, F.col("actual")]]
    sums = np.array(_past(early, cohort_rate).agg(*[p.alias(str(i)) for i, p in enumerate(pairs)]).first(), float).reshape(3, 4)
    # Without earlier weeks to learn from, the usual rate is the forecast.
    weights = np.linalg.lstsq(sums[:, :3], sums[:, 3])[0] if sums.any() else np.array([0.0, 0.0, 1.0])
    predicted = sum((t * float(w) for t, w in zip(terms, weights)), F.lit(0.0))
    return _past(progress, cohort_rate).where(F.col("week_id") >= first_week).select(
        "learner_id", "week_id", F.greatest(F.lit(0.0), F.least(F.lit(100.0), predicted)).alias("predicted"), "actual", "previous")


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """One row: the forecasts' mean error, and that of taking the previous rate instead."""
    return forecasts.agg(F.count("*").alias("forecasts"), F.avg(F.abs(F.col("predicted") - F.col("actual"))).alias("mean_error"),
                         F.avg(F.abs(F.col("previous") - F.col("actual"))).alias("mean_error_of_previous"))
