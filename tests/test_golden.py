"""Eight invented rows through all five pipelines, checked against hand-derived results.

All names and IDs here are made up for the test. Row 2 repeats row 1; row 3
has a second ID and an ideographic space; rows 5-7 are one ID under two
spellings with the kanji spelling in the minority; rows 4 and 6 are rounding
ties; row 8 has no questions.
"""

from __future__ import annotations

import datetime

import pytest

from drillscope.operators import daily as daily_ops
from drillscope.operators import summary as summary_ops
from drillscope.plans import pipelines
from drillscope.sources.tables import ATTEMPTS_SCHEMA

FILE = "20260209-0213/解剖学_学習記録_フィルター済み_1.csv"
ROWS = [
    ("P900011", "試験 一郎", "2026/2/9", "09:00", "解剖", "10", "8"),
    ("P900011", "試験 一郎", "2026/2/9", "09:00", "解剖", "10", "8"),
    ("P900012", "試験　一郎", "2026/2/9", "10:00", "解剖", "6", "1"),
    ("P900011", "試験 一郎", "2026/2/10", "09:00", "生理", "16", "1"),
    ("P900021", "しけん はなこ", "2026/2/9", "09:00", "解剖", "20", "18"),
    ("P900021", "しけん はなこ", "2026/2/10", "09:00", "生理", "8", "5"),
    ("P900021", "試験 花子", "2026/2/11", "09:00", "生理", "4", "4"),
    ("P900031", "見本 三郎", "2026/2/9", "09:00", "解剖", "0", "0"),
]


@pytest.fixture(scope="module")
def attempts(spark):
    ts = datetime.datetime(2026, 2, 14, 9, 0)
    data = [(FILE, i + 1, lid, name, d, t, s, q, c, None, None, ts)
            for i, (lid, name, d, t, s, q, c) in enumerate(ROWS)]
    return spark.createDataFrame(data, ATTEMPTS_SCHEMA)


@pytest.fixture(scope="module")
def no_exclusions(spark):
    return spark.createDataFrame([], "name string, added_on date")


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_integrate_by_name(attempts):
    got = _rows(pipelines.integrate_by_name(attempts),
                ["learner_id", "name", "study_date", "subject", "questions", "correct", "rate"])
    d = datetime.date
    assert got == sorted([
        ("P900011", "試験一郎", d(2026, 2, 9), "解剖", 26.0, 17.0, 65.4),
        ("P900011", "試験一郎", d(2026, 2, 10), "生理", 16.0, 1.0, 6.2),
        ("P900021", "しけんはなこ", d(2026, 2, 9), "解剖", 20.0, 18.0, 90.0),
        ("P900021", "しけんはなこ", d(2026, 2, 10), "生理", 8.0, 5.0, 62.5),
        ("P900021", "試験花子", d(2026, 2, 11), "生理", 4.0, 4.0, 100.0),
        ("P900031", "見本三郎", d(2026, 2, 9), "解剖", 0.0, 0.0, None),
    ])


def test_integrate_by_id_and_totals(attempts):
    daily = pipelines.integrate_by_id(attempts)
    got = _rows(daily, ["learner_id", "name", "study_date", "rate"])
    assert [(r[0], r[1], r[3]) for r in got] == [
        ("P90001", "試験一郎", 65), ("P90001", "試験一郎", 6), ("P90002", "試験花子", 90),
        ("P90002", "試験花子", 62), ("P90002", "試験花子", 100), ("P90003", "見本三郎", 0)]
    totals = daily_ops.learner_totals(daily).orderBy("rate", "learner_id").collect()
    assert [(r["learner_id"], r["rate"]) for r in totals] == [("P90003", 0), ("P90001", 43), ("P90002", 84)]


def test_organize_learners(attempts):
    got = _rows(pipelines.organize_learners(attempts), ["learner_id", "name", "subject", "questions", "correct"])
    assert got == sorted([
        ("P900011", "試験 一郎", "生理", 16.0, 1.0), ("P900011", "試験 一郎", "解剖", 10.0, 8.0),
        ("P900012", "試験　一郎", "解剖", 6.0, 1.0),
        ("P900021", "しけん はなこ", "生理", 8.0, 5.0), ("P900021", "しけん はなこ", "解剖", 20.0, 18.0),
        ("P900021", "試験 花子", "生理", 4.0, 4.0), ("P900031", "見本 三郎", "解剖", 0.0, 0.0)])
    split = pipelines.per_learner_split(pipelines.organize_rows(attempts)).collect()
    assert len(split) == 4


def test_learner_summary_and_stats(attempts, no_exclusions):
    s = pipelines.learner_summary(attempts, no_exclusions)
    got = {r["name"]: r for r in s.collect()}
    assert set(got) == {"しけん はなこ", "見本 三郎", "試験 一郎", "試験 花子"}
    a = got["試験 一郎"]
    assert (a["learner_id"], a["questions"], a["correct"], a["rate"], a["n_subjects"]) == ("P900011", 32.0, 10.0, 31.2, 2)
    assert (a["weakest_subject"], a["weakest_rate"], a["strongest_subject"], a["strongest_rate"]) == \
        ("生理", 6.2, "解剖", 56.2)
    assert (a["period"], a["n_attempts"]) == ("02/09〜02/10", 3)
    b = got["見本 三郎"]
    assert (b["rate"], b["weakest_subject"], b["weakest_rate"], b["period"]) == (0.0, "N/A", 0.0, "02/09〜02/09")
    h = got["しけん はなこ"]
    assert (h["rate"], h["weakest_subject"], h["strongest_subject"], h["weakest_rate"]) == (82.1, "解剖", "解剖", 90.0)
    stats = summary_ops.cohort_stats(s).first()
    assert stats["learners"] == 4
    assert stats["mean"] == pytest.approx(53.325)
    assert stats["median"] == pytest.approx(56.65)


def test_learner_feedback(attempts, no_exclusions):
    fb = {r["name"]: r for r in pipelines.learner_feedback(pipelines.integrate_by_name(attempts), no_exclusions)
          .collect()}
    ichiro = fb["試験一郎"]
    assert round(ichiro["accuracy"], 1) == 42.9 and ichiro["grade"] == "要注意"
    assert ichiro["weak_subjects"] == ["生理", "解剖"] and ichiro["strong_subjects"] == []
    assert ichiro["advice_codes"] == ["advice_basics", "advice_review", "advice_habit"]
    hanako = fb["しけんはなこ"]
    assert hanako["grade"] == "優秀" and hanako["strong_subjects"] == ["生理", "解剖"]
    assert hanako["advice_codes"] == ["advice_strengths", "advice_habit"]
    assert fb["試験花子"]["strong_subjects"] == ["生理"]
    saburo = fb["見本三郎"]
    assert saburo["grade"] == "要改善" and saburo["weak_subjects"] == ["解剖"]
    assert saburo["advice_codes"] == ["advice_basics", "advice_review", "advice_habit"]
