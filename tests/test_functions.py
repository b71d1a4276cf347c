"""Scalar functions: boundary values, rounding rules and cleaning laws."""

from __future__ import annotations

import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from drillscope import functions as fx

# Every character Python's str.isspace accepts.
PY_WHITESPACE = "".join(chr(i) for i in range(0x110000) if chr(i).isspace())


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("o")).first()["o"]


def test_whitespace_class_is_python_isspace(spark):
    assert len(PY_WHITESPACE) == 29
    assert _one(spark, fx.name_compact, "a" + PY_WHITESPACE + "b") == "ab"
    assert _one(spark, fx.name_compact, "a​b") == "a​b"


@pytest.mark.parametrize("raw,squashed,compacted,collapsed", [
    ("試験 一郎", "試験一郎", "試験一郎", "試験 一郎"),
    (" 試験　　一郎\t", "試験一郎", "試験一郎", "試験 一郎"),
    ("試験_一郎", "試験一郎", "試験_一郎", "試験_一郎"),
    ("試験＿一郎\xa0", "試験一郎", "試験＿一郎", "試験＿一郎"),
])
def test_name_forms(spark, raw, squashed, compacted, collapsed):
    assert _one(spark, fx.name_squash, raw) == squashed
    assert _one(spark, fx.name_compact, raw) == compacted
    assert _one(spark, fx.name_collapse, raw) == collapsed


def test_has_kanji_range(spark):
    assert _one(spark, fx.has_kanji, "試験") is True
    assert _one(spark, fx.has_kanji, "々") is False
    assert _one(spark, fx.has_kanji, "﨑") is False
    assert _one(spark, fx.has_kanji, "しけん") is False


@pytest.mark.parametrize("text,value,junk", [
    ("10", 10.0, False), (" 7", 7.0, False), ("10.0", 10.0, False), ("-3", -3.0, False), ("+4", 4.0, False),
    ("abc", 0.0, True), ("-", 0.0, True), ("なし", 0.0, True), ("10問", 0.0, True), ("NaN", 0.0, True),
    ("1,0", 0.0, True), ("", 0.0, True), ("１０", 0.0, True), (".5", 0.0, True), (None, 0.0, False),
])
def test_number_or_zero(spark, text, value, junk):
    assert _one(spark, fx.number_or_zero, text) == value
    assert _one(spark, fx.is_junk, text) is junk


@pytest.mark.parametrize("c,q,one,integer,display", [
    (1, 16, 6.2, 6, "6.2"), (17, 2000, 0.8, 1, "0.9"), (3, 2000, 0.2, 0, "0.1"), (5, 8, 62.5, 62, "62.5"),
    (0, 0, None, 0, "0.0"), (3, 0, None, 0, "0.0"),
])
def test_rates(spark, c, q, one, integer, display):
    df = spark.createDataFrame([(float(c), float(q))], "c double, q double")
    r = df.select(fx.rate_one_decimal("c", "q").alias("one"), fx.rate_int("c", "q").alias("i"),
                  fx.format_one_decimal(fx.rate_raw("c", "q")).alias("d")).first()
    assert (r["one"], r["i"], r["d"]) == (one, integer, display)
    assert display == "%.1f" % (c / q * 100 if q else 0.0)


def test_format_matches_python_on_many_ratios(spark):
    pairs = [(float(c), float(q)) for q in range(1, 60) for c in range(0, q + 1)]
    df = spark.createDataFrame(pairs, "c double, q double")
    got = df.select("c", "q", fx.format_one_decimal(fx.rate_raw("c", "q")).alias("d"),
                    fx.rate_one_decimal("c", "q").alias("one")).collect()
    for r in got:
        x = r["c"] / r["q"] * 100
        assert r["d"] == "%.1f" % x
        assert r["one"] == float(round(x * 10)) / 10


@pytest.mark.parametrize("acc,label", [(70, "優秀"), (69.96, "良好"), (50, "良好"), (35, "要注意"), (34.99, "要改善")])
def test_grade_bands(spark, acc, label):
    assert _one(spark, fx.grade, float(acc), "v double") == label


@pytest.mark.parametrize("correct,tier", [(180, 1), (179, 2), (120, 2), (119, 3), (60, 3), (59, 4)])
def test_volume_tiers(spark, correct, tier):
    assert _one(spark, fx.volume_tier, float(correct), "v double") == tier


def test_weak_and_strong_thresholds_use_unrounded_doubles():
    assert (11 / 20 * 100 - 13 / 20 * 100) > -10
    assert (11 / 20 * 100 - 1 / 2 * 100) >= 5
    assert not (57 / 100 * 100 - 52 / 100 * 100) >= 5


@pytest.mark.parametrize("text,strict,lenient", [
    ("2026/2/9", datetime.date(2026, 2, 9), datetime.date(2026, 2, 9)),
    ("2026/02/09", datetime.date(2026, 2, 9), datetime.date(2026, 2, 9)),
    ("2026-02-09", None, datetime.date(2026, 2, 9)),
    ("2026/02/09 8:05", None, datetime.date(2026, 2, 9)),
    ("2026/02/09 08:05:10", None, datetime.date(2026, 2, 9)),
    ("2026/02/30", None, None), ("不明", None, None), ("20260209", None, None), ("2026.02.9", None, None),
])
def test_dates(spark, text, strict, lenient):
    assert _one(spark, fx.parse_date_strict, text) == strict
    assert _one(spark, fx.parse_date_lenient, text) == lenient


@settings(max_examples=25, deadline=None)
@given(st.text(alphabet=st.sampled_from(list("試験一郎しけん _＿\t　\xa0 abc")), max_size=12))
def test_cleaning_laws(spark, s):
    df = spark.createDataFrame([(s,)], "v string")
    r = df.select(fx.name_squash("v").alias("sq"), fx.name_compact("v").alias("co"),
                  fx.name_collapse("v").alias("cl"),
                  fx.name_squash(fx.name_compact("v")).alias("sq_co"),
                  fx.name_squash(fx.name_squash("v")).alias("sq2"),
                  fx.name_collapse(fx.name_collapse("v")).alias("cl2"),
                  fx.name_compact(fx.name_compact("v")).alias("co2")).first()
    assert r["sq"] == r["sq_co"] == r["sq2"]
    assert r["cl"] == r["cl2"] and r["co"] == r["co2"]
    assert r["cl"] == " ".join(s.split())
    assert r["co"] == "".join(s.split())


def test_count_format_and_run_stamp(spark):
    df = spark.createDataFrame([(12345.0,)], "v double")
    r = df.select(fx.format_count("v").alias("c"), fx.run_stamp("2026-03-14 10:30:00", "yyyyMMdd").alias("d"),
                  fx.run_stamp(None).alias("now")).first()
    assert (r["c"], r["d"]) == ("12,345", "20260314")
    assert len(r["now"]) == 10


def test_dates_parse_as_with_a_pattern(spark):
    # Every shape of the year, month and day, valid or not, with and without a time.
    days = [f"{y}/{m}/{d}" for y in ("0000", "0001", "1582", "1900", "2024", "2025", "9999") for m in ("0", "00", "1", "02", "2", "10", "12", "13")
            for d in ("0", "1", "05", "10", "15", "28", "29", "30", "31", "32")]
    df = spark.createDataFrame([(d,) for d in days], "d string")
    want = F.try_to_date("d", "yyyy/M/d")
    forms = {"strict": fx.parse_date_strict("d"), "slash": fx.parse_date_lenient("d"), "dash": fx.parse_date_lenient(F.replace("d", F.lit("/"), F.lit("-"))),
             "timed": fx.parse_date_lenient(F.concat("d", F.lit(" 9:05")))}
    assert df.where(want.isNotNull()).count() > 200
    assert [form for form, date in forms.items() if df.where(~want.eqNullSafe(date)).count()] == []
