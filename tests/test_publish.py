"""Publishing runs write readable outputs into fresh folders."""

from __future__ import annotations

import os
import tempfile

from drillscope.jobs import ingest
from drillscope.plans import publish
from drillscope.sinks import landed


def _fresh() -> str:
    return tempfile.mkdtemp(prefix="drillscope-out-")


def test_integration_by_name_writes_bom_csv_and_bundle(spark, sf_small):
    out = _fresh()
    profile = publish.publish_integration_by_name(spark, sf_small, out)
    assert profile["n_rows"] > 0
    parts = [f for f in os.listdir(f"{out}/daily_csv") if f.endswith(".csv")]
    with open(os.path.join(out, "daily_csv", parts[0]), "rb") as fh:
        assert fh.read(3) == b"\xef\xbb\xbf"
    for t in ("detail", "questions", "correct", "rate"):
        assert spark.read.parquet(f"{out}/bundle/{t}").count() > 0
    wide = spark.read.parquet(f"{out}/bundle/questions")
    assert wide.columns[:2] == ["learner_id", "name"]
    assert wide.columns[2:] == sorted(wide.columns[2:])


def test_integration_by_name_fails_before_writing_on_bad_date(spark, odd_dir):
    out = _fresh()
    try:
        publish.publish_integration_by_name(spark, odd_dir, out)
        raised = False
    except ValueError:
        raised = True
    assert raised
    assert not os.path.exists(f"{out}/daily_csv")


def test_integration_by_id_names_outputs_with_run_date(spark, sf_small):
    out = _fresh()
    publish.publish_integration_by_id(spark, sf_small, out, run_date="2026-03-14")
    assert os.path.isdir(f"{out}/daily_by_id_20260314")
    m = spark.read.parquet(f"{out}/bundle_20260314/matrix")
    assert m.columns[2].endswith("_問") and m.columns[3].endswith("_正") and m.columns[4].endswith("_率")


def test_organize_writes_one_named_csv_per_learner(spark, sf_small):
    from drillscope.jobs import integration

    out = _fresh()
    publish.publish_organize(spark, sf_small, out)
    files = sorted(f for f in os.listdir(f"{out}/student_data") if f.endswith(".csv"))
    keys = sorted(r["file_key"] + ".csv" for r in integration.per_learner_split(spark, sf_small).collect())
    assert files == keys
    text = open(os.path.join(out, "student_data", files[0]), encoding="utf-8-sig").read()
    assert text.startswith("learner_id_typed,")
    counts = {r["file_key"] + ".csv": r["n_rows"] for r in integration.per_learner_split(spark, sf_small).collect()}
    assert counts == {r["file_name"]: r["lines"] for r in spark.read.parquet(f"{out}/student_data/_files").collect()}


def test_organize_writes_one_folder_per_learner(spark, sf_small):
    out = _fresh()
    publish.publish_organize(spark, sf_small, out, named_files=False)
    dirs = [d for d in os.listdir(f"{out}/student_data") if d.startswith("file_key=")]
    assert dirs
    for d in dirs:
        files = [f for f in os.listdir(f"{out}/student_data/{d}") if f.endswith(".csv")]
        assert len(files) == 1
    m = spark.read.parquet(f"{out}/subject_matrix/subject_matrix")
    measures = [c.rsplit("_", 1)[1] for c in m.columns[2:]]
    assert measures == sorted(measures, key=lambda x: x != "questions")


def test_summary_bundle_and_markdown(spark, sf_small):
    out = _fresh()
    publish.publish_summary(spark, sf_small, out, period="2025/04/07-2026/03/13", run_time="2026-03-14 12:00")
    for t in ("summary", "detail", "all_rows"):
        assert spark.read.parquet(f"{out}/summary_bundle/{t}").count() > 0
    assert [f for f in os.listdir(f"{out}/report") if f.endswith(".md")] == ["summary.md"]
    text = open(f"{out}/report/summary.md", encoding="utf-8").read()
    learners = spark.read.parquet(f"{out}/summary_bundle/summary").count()
    assert text.startswith("# ") and f"{learners}名" in text and "2026-03-14 12:00" in text
    heads = [line for line in text.splitlines() if line.startswith("## ")]
    assert len(heads) == 5 and text.index("## 学習者一覧") < text.index("## 分野別")


def test_feedback_reports(spark, sf_small):
    out = _fresh()
    listing = publish.publish_feedback(spark, sf_small, out, period="テスト期間", as_of="2026-03-14")
    rows = listing.collect()
    assert rows and all(r["file_name"].endswith(".html") for r in rows)
    written = sorted(f for f in os.listdir(f"{out}/html") if f.endswith(".html"))
    assert written == sorted(r["file_name"] for r in rows)
    doc = spark.read.parquet(f"{out}/reports").first()["html"]
    assert doc.startswith("<!DOCTYPE html>") and "テスト期間" in doc


def test_exports_are_merged_in_place(spark, sf_small):
    table = _fresh() + "/attempts"
    manifest = publish.publish_merged_exports(spark, sf_small, table)
    want = sorted(map(repr, ingest.merge_new_exports(spark, sf_small).collect()))
    assert sorted(map(repr, landed.read_landed(spark, table).collect())) == want
    assert manifest.where("merged").count() == manifest.where("status = 'loaded'").count() == landed.landed_files(spark, table).count()
    version = landed.current_version(spark, table)
    again = publish.publish_merged_exports(spark, sf_small, table)
    assert landed.current_version(spark, table) == version and again.where("merged").count() == 0
    assert sorted(map(repr, landed.read_landed(spark, table).collect())) == want


def test_weekly_feedback_reports(spark, sf_small):
    out = _fresh()
    listing = publish.publish_weekly_feedback(spark, sf_small, out, week_id=10, as_of="2026-03-14")
    assert os.path.isdir(f"{out}/week_10/daily_csv")
    docs = spark.read.parquet(f"{out}/week_10/reports").collect()
    assert len(docs) == listing.count()
    assert all("年" in d["html"] for d in docs)


def test_bundle_is_all_or_nothing(spark):
    from pyspark.sql import functions as F

    from drillscope.sinks.writers import publish_bundle

    out = _fresh() + "/bundle"
    good = spark.range(5)
    bad = spark.range(5).select(F.when(F.col("id") == 3, F.raise_error(F.lit("made-up failure")))
                                .otherwise(F.col("id")).alias("id"))
    try:
        publish_bundle({"good": good, "bad": bad}, out)
        raised = False
    except Exception:
        raised = True
    assert raised and not os.path.exists(out)
    assert not [f for f in os.listdir(os.path.dirname(out)) if f.startswith(".staging")]
    publish_bundle({"good": good}, out)
    assert spark.read.parquet(f"{out}/good").count() == 5
    try:
        publish_bundle({"good": good}, out)
        exists_error = False
    except FileExistsError:
        exists_error = True
    assert exists_error


def test_csv_text_survives_other_readers(spark, tmp_path):
    import csv
    import glob

    from drillscope.sinks.writers import write_flat_csv

    # Made up for the test.
    texts = ['he said "hi", ok', " padded ", "two\nlines", "a,b"]
    write_flat_csv(spark.createDataFrame([(t,) for t in texts], "note string").coalesce(1), str(tmp_path / "out"))
    with open(glob.glob(str(tmp_path / "out/part-*.csv"))[0], encoding="utf-8-sig", newline="") as f:
        assert [r[0] for r in csv.reader(f)][1:] == texts
