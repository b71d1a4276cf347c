"""The joint fit of ability and difficulty, and the forecast of weekly rates; all rows are made up for the tests."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from drillscope.jobs import weekly
from drillscope.operators.ability import difficulty_adjusted_rates
from drillscope.operators.forecast import forecast_errors, forecast_rates

TOTALS = "learner_id string, subject string, questions double, correct double"


def climbed(questions: np.ndarray, correct: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same optimum by plain Newton steps over all abilities and difficulties at once."""
    n, k = questions.shape
    x = np.zeros(n + k)
    for _ in range(60):
        p = 1 / (1 + np.exp(x[n:] - x[:n, None]))
        rest, weight = correct - questions * p, questions * p * (1 - p)
        slope = np.concatenate([rest.sum(1), -rest.sum(0)]) - x
        curve = np.block([[np.diag(weight.sum(1)), -weight], [-weight.T, np.diag(weight.sum(0))]]) + np.eye(n + k)
        x = x + np.linalg.solve(curve, slope)
    return x[:n], x[n:]


def test_rates_adjusted_for_difficulty_match_a_direct_fit(spark):
    chosen = np.random.default_rng(1)
    questions = chosen.integers(0, 60, (40, 5)).astype(float)
    questions[:, 0] += 1
    correct = chosen.binomial(questions.astype(int), 0.6).astype(float)
    correct[0], correct[1] = questions[0], 0
    rows = [(f"P{i}", f"S{s}", float(questions[i, s]), float(correct[i, s])) for i in range(40) for s in range(5)]
    rows += [("P99", "S1", 0.0, 5.0), ("P98", "S9", -3.0, 0.0)]
    rows[0] = (*rows[0][:3], rows[0][2] + 7)  # more correct answers than questions
    rates, subjects = difficulty_adjusted_rates(spark.createDataFrame(rows, TOTALS))
    a, d = climbed(questions, correct)
    want = 100 / (1 + np.exp(d - a[:, None])) @ (questions.sum(0) / questions.sum())
    got = {r.learner_id: r for r in rates.collect()}
    assert set(got) == {f"P{i}" for i in range(40)}
    np.testing.assert_allclose([got[f"P{i}"].adjusted_rate for i in range(40)], want, rtol=1e-6)
    np.testing.assert_allclose([got[f"P{i}"].rate for i in range(40)], correct.sum(1) / questions.sum(1) * 100)
    np.testing.assert_allclose([r.difficulty for r in subjects.orderBy("subject").collect()], d, atol=1e-6)
    assert difficulty_adjusted_rates(spark.createDataFrame([], TOTALS))[0].count() == 0


def test_forecasts_beat_the_previous_rate(spark, sf_medium):
    found = forecast_rates(weekly.learner_weekly_progress(spark, sf_medium), weekly.FIRST_FORECAST_WEEK)
    errors = forecast_errors(found).first()
    assert errors.forecasts > 0 and errors.mean_error < errors.mean_error_of_previous
    assert found.where("predicted not between 0 and 100 or week_id < 40").count() == 0


def test_a_week_changes_only_later_forecasts(spark, sf_medium):
    progress = weekly.learner_weekly_progress(spark, sf_medium).select("learner_id", "week_id", "questions", "correct", "rate")
    changed = progress.withColumn("correct", F.when(F.col("week_id") == 44, 0.0).otherwise(F.col("correct"))).withColumn(
        "rate", F.when(F.col("week_id") == 44, 0.0).otherwise(F.col("rate")))
    before, after = ({(r.learner_id, r.week_id): r.predicted for r in forecast_rates(p, 40).collect()} for p in (progress, changed))
    assert before.keys() == after.keys()
    assert {week for (learner, week), p in before.items() if after[learner, week] != p} >= {45}
    assert all(after[k] == p for k, p in before.items() if k[1] <= 44)


def test_without_earlier_weeks_the_forecast_still_stands(spark):
    rows = [("P1", 41, 10.0, 5.0, 50.0), ("P1", 43, 10.0, 9.0, 90.0), ("P2", 40, 1.0, 1.0, 100.0)]
    table = spark.createDataFrame(rows, "learner_id string, week_id long, questions double, correct double, rate double")
    assert [(r.learner_id, r.week_id, r.actual) for r in forecast_rates(table, 40).collect()] == [("P1", 43, 90.0)]
