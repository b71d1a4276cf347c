"""Habits, restatements, leaks and reconciliation: expected rows by SQL, by hand and by their own totals."""

from __future__ import annotations

import datetime

import pytest

from drillscope.jobs import review
from drillscope.sources.tables import ATTEMPTS_SCHEMA
from tests.compare import assert_same
from tests.conftest import duck


@pytest.mark.parametrize("job,sql", [(review.time_of_day_effect, review.TIME_OF_DAY_EFFECT_SQL),
                                     (review.repeat_attempt_gain, review.REPEAT_ATTEMPT_GAIN_SQL)], ids=["time_of_day", "repeat"])
def test_matches_expected_sql(spark, sf_medium, odd_dir, job, sql):
    for folder in (sf_medium, odd_dir):
        assert_same(job(spark, folder), duck(folder), sql)


@pytest.fixture(scope="module")
def made_up(spark, tmp_path_factory) -> str:
    """Made-up attempts of one learner whose file for the first week came partly too late."""
    folder = str(tmp_path_factory.mktemp("tables"))
    in_time, late = datetime.datetime(2025, 4, 13, 23, 59, 59), datetime.datetime(2025, 4, 14)

    def row(line, name, questions, correct, landed, time="9:05"):
        return ("w/a.csv", line, "ABC123xx", name, "2025/4/8", time, "代数", questions, correct, None, None, landed)

    rows = [row(1, "山田 太郎", "10", "8", in_time), row(2, "山田 太郎", "10", "8", late),
            row(3, "山田太郎", "10", "2", late, "10:00"), row(4, "山田太郎", "5", "x", late, "18:00:00")]
    spark.createDataFrame(rows, ATTEMPTS_SCHEMA).write.parquet(f"{folder}/drill_attempts.parquet")
    week = [(1, "w", datetime.date(2025, 4, 7), datetime.date(2025, 4, 11), "4/7")]
    spark.createDataFrame(week, "week_id long, folder string, start_date date, end_date date, label string").write.parquet(f"{folder}/report_weeks.parquet")
    spark.createDataFrame([("山田太郎",), ("知らない人",)], "name string").write.parquet(f"{folder}/excluded_learners.parquet")
    return folder


def test_restatements_compare_with_the_hand_over(spark, made_up):
    found = [tuple(r) for r in review.feedback_restatements(spark, made_up).collect()]
    assert found == [(1, "ABC123", 10.0, 8.0, 80.0, "優秀", 25.0, 10.0, 40.0, "要注意", True)]


def test_repeats_and_evenings_by_hand(spark, made_up):
    assert [tuple(r) for r in review.repeat_attempt_gain(spark, made_up).collect()] == [
        ("ABC123", "代数", 1, 80.0, pytest.approx(2 / 15 * 100), pytest.approx(2 / 15 * 100 - 80))]
    assert [tuple(r) for r in review.time_of_day_effect(spark, made_up).collect()] == [
        ("ABC123", 2, 20.0, 50.0, 1, 5.0, 0.0, -50.0)]


def test_leaks_name_the_other_spelling(spark, made_up):
    found = sorted(tuple(r) for r in review.exclusion_leaks(spark, made_up).collect())
    assert found == [("山田太郎", 4, 2, 0, ["山田 太郎"]), ("知らない人", 0, 0, 0, [])]
