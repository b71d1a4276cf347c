"""Results made straight from raw exports, and files merged in place. Learners, files and rows are made up for the tests."""

from __future__ import annotations

import csv
import datetime
import glob
import io
import os

import pytest

from drillscope.jobs import ingest
from drillscope.plans import exports as export_plans
from drillscope.plans import publish
from drillscope.sinks import landed
from drillscope.sinks.files import unique_file_names, write_csv_files, write_text_files
from drillscope.sinks.writers import write_flat_csv
from drillscope.sources.folders import read_daily_csv

HEADER = ["学籍番号", "氏名", "日付", "時刻", "分野", "問題数", "正答数", "正答率(%)"]
AT = datetime.datetime(2026, 2, 14, 12, 0)
FILES = "file_id long, path string, modified_at timestamp_ntz, content binary"


def export(rows: list[tuple], encoding: str = "utf-8", header: list[str] = HEADER) -> bytearray:
    out = io.StringIO()
    csv.writer(out).writerows([header, *rows])
    return bytearray(out.getvalue().encode(encoding))


def attempt(learner: str, name: str, subject: str, questions: int, correct: int, day: str = "2026/2/9") -> tuple:
    return learner, name, day, "09:00", subject, questions, correct, ""


def test_daily_csv_reads_back_unchanged(spark, tmp_path):
    day = datetime.date(2026, 2, 9)
    texts = [' padded ', 'says "hi", ok', "two\r\nlines", "back\\slash", "", " ", "0012", "#1", '"', "\ttab", None]
    rows = [(t, t, day, t, 10.0, 8.0, 80.0) for t in texts]
    daily = spark.createDataFrame(rows, "learner_id string, name string, study_date date, subject string, questions double, correct double, rate double")
    write_flat_csv(daily.repartition(3), str(tmp_path / "daily"))
    assert sorted(map(repr, map(tuple, read_daily_csv(spark, str(tmp_path / "daily")).collect()))) == sorted(map(repr, rows))


def test_feedback_passes_through_the_published_csv(spark, tmp_path):
    odd = ' 解剖, "学" '
    files = [(1, "exports/w1/a.csv", AT, export([attempt("P90001", "試験 一郎", odd, 40, 10), attempt("P90002", "見本 花子", odd, 40, 36)])),
             (2, "exports/old/2025/b.csv", AT, export([attempt("P90003", "見本　花子", "薬理学", 20, 18, "2026/2/10")] * 2, "cp932")),
             (3, "exports/w1/c.csv", AT, bytearray()), (4, "exports/w1/d.csv", AT, export([("P90001", "除外 太郎", "x") * 5]))]
    excluded = spark.createDataFrame([("試験 一郎",), ("除外太郎",)], "name string")
    found = export_plans.feedback_from_exports(spark, spark.createDataFrame(files, FILES), excluded, str(tmp_path / "daily"))
    got = {r.name: r for r in found.collect()}
    # The list's entry with a space matches no published name; two IDs with one name are one learner.
    assert set(got) == {"試験一郎", "見本花子"}
    assert (got["見本花子"].learner_id, got["見本花子"].questions, got["見本花子"].correct) == ("P90002", 80.0, 72.0)
    assert got["試験一郎"].weak_subjects == [odd] and got["見本花子"].strong_subjects == [odd]
    with open(glob.glob(str(tmp_path / "daily/part-*.csv"))[0], "rb") as f:
        assert f.read(3) == b"\xef\xbb\xbf"


def test_summary_reads_only_its_own_files(spark):
    row = attempt("P90001", "試験  一郎", "解剖学", 20, 10)
    files = {"exports/w1/a.csv": export([row]), "exports/w1/a - コピー.csv": export([attempt("P90001", "試験 一郎", "薬理学", 9, 9)]),
             "exports/w1/student_data/a - コピー.csv": export([row, attempt("P90001", "試験 一郎", "看護学", 20, 20)]),
             "exports/w1/more/b.csv": export([attempt("P90002", "見本 花子", "解剖学", 5, 5)]), "exports/c.csv": export([attempt("P90002", "見本 花子", "解剖学", 5, 5)]),
             "exports/w1/d.csv": export([attempt("P90003", "髙橋 次郎", "解剖学", 5, 5)], "cp932"), "exports/w1/e.csv": bytearray(),
             "exports/w1/f.csv": export([("P90004", "見本 花子")], header=["学籍番号", "氏名"]), "exports/w1/g.csv": export([(*row, "more")])}
    table = spark.createDataFrame([(i, path, AT, content) for i, (path, content) in enumerate(files.items())], FILES)
    attempts, report = export_plans.summary_attempts(table)
    reasons = [r.skipped for r in report.orderBy("file_id").collect()]
    assert reasons == [None, "copy", None, "other folder", "other folder", "not UTF-8", "empty", "no name or subject column", "line with more fields than the header"]
    assert sorted((r.source_file, r.subject) for r in attempts.collect()) == [
        ("w1/a.csv", "解剖学"), ("w1/student_data/a - コピー.csv", "看護学"), ("w1/student_data/a - コピー.csv", "解剖学")]


def test_a_second_copy_of_each_file_changes_no_summary(spark, sf_small, tmp_path):
    once = sorted(map(repr, ingest.summary_from_exports(spark, sf_small).collect()))
    files = spark.read.parquet(f"{sf_small}/export_files.parquet")
    copies = files.selectExpr("file_id + 1000000 as file_id", "replace(path, '.csv', '_2.csv') as path", "modified_at", "content")
    (tmp_path / "data").mkdir()
    files.unionByName(copies).write.parquet(str(tmp_path / "data/export_files.parquet"))
    spark.read.parquet(f"{sf_small}/excluded_learners.parquet").write.parquet(str(tmp_path / "data/excluded_learners.parquet"))
    assert once and sorted(map(repr, ingest.summary_from_exports(spark, str(tmp_path / "data")).collect())) == once


def test_one_run_from_a_folder_to_reports(spark, sf_small, tmp_path):
    root = tmp_path / "exports"
    (root / "20260209-0213/student_data").mkdir(parents=True)
    (root / "20260209-0213/a.csv").write_bytes(export([attempt("P90001", "試験 一郎", "解剖学", 20, 10), attempt("P90002", "見本 花子", "解剖学", 20, 19)]))
    (root / "20260209-0213/b.csv").write_bytes(b"")
    reports = publish.publish_feedback_from_exports(spark, str(root), sf_small, str(tmp_path / "feedback"), "2026年2月", "2026-02-14")
    assert sorted(r.file_name for r in reports.collect()) == ["P90001_試験一郎.html", "P90002_見本花子.html"] == sorted(
        f for f in os.listdir(tmp_path / "feedback/html") if f.endswith(".html"))
    files = publish.publish_summary_from_exports(spark, str(root), sf_small, str(tmp_path / "summary"), "2026年2月")
    assert {r.path: r.skipped for r in files.collect()} == {"20260209-0213/a.csv": None, "20260209-0213/b.csv": "empty"}
    assert "| 試験 一郎 | P90001 | 20 | 10 | 50.0 |" in (tmp_path / "summary/report/summary.md").read_text()


def test_merge_touches_only_changed_files(spark, tmp_path):
    table = str(tmp_path / "attempts")
    batch = [(i, f"exports/w1/{i}.csv", AT, export([attempt("P90001", "試験 一郎", "解剖学", i, 0)])) for i in range(12)]
    landed.create_landed(landed.read_landed(spark, table), table)
    landed.merge_landed(spark, table, spark.createDataFrame(batch, FILES))
    _, before = landed.current_version(spark, table)
    changed = [(7, "exports/w1/7.csv", AT, export([])), (8, "exports/w1/8.csv", AT, bytearray()), batch[3]]
    manifest = landed.merge_landed(spark, table, spark.createDataFrame(changed, FILES))
    number, after = landed.current_version(spark, table)
    assert number == 3 and sum(before[b] != after[b] for b in before) == 1
    assert [r.file_id for r in manifest.where("merged").collect()] == [7]
    assert sorted(r.source_file for r in landed.read_landed(spark, table).collect()) == sorted(f"w1/{i}.csv" for i in range(12) if i != 7)


def test_a_late_merge_does_not_replace_a_newer_version(spark, tmp_path):
    table = str(tmp_path / "attempts")
    landed.create_landed(landed.read_landed(spark, table), table)
    with pytest.raises(landed.StaleVersionError):
        landed._make_current(spark, table, 1, {})
    assert len(landed.current_version(spark, table)[1]) == landed.BUCKETS


def test_learners_with_one_file_name_get_two_files(spark, tmp_path):
    docs = spark.createDataFrame([("P1_a.html", "a/b", "one"), ("P1_a.html", "a\\b", "two"), ("P2", "c", "three")], "file_name string, name string, line string")
    write_text_files(unique_file_names(docs, ["name"]), str(tmp_path / "html"))
    assert {p.name: p.read_text() for p in (tmp_path / "html").iterdir() if not p.name.startswith(("_", "."))} == {
        "P1_a.html": "one\n", "P1_a (2).html": "two\n", "P2": "three\n"}
    with pytest.raises(FileExistsError):
        write_text_files(docs, str(tmp_path / "html"))


def test_csv_per_learner_keeps_values_and_order(spark, tmp_path):
    rows = [("k", i, v) for i, v in enumerate([" x ", 'a,"b"', None, "", "P1"])]
    write_csv_files(spark.createDataFrame(rows, "file_key string, line_no long, note string"), str(tmp_path / "csv"), ["note", "line_no"], ["line_no"])
    with open(tmp_path / "csv/k.csv", encoding="utf-8-sig", newline="") as f:
        assert list(csv.reader(f)) == [["note", "line_no"], *[[v or "", str(i)] for _, i, v in rows]]
