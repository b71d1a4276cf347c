"""Export folders read from disk, published daily CSVs read back, schema helpers."""

from __future__ import annotations

import os
import tempfile

from drillscope.operators import schema
from drillscope.plans import pipelines
from drillscope.plans.exports import summary_file_report
from drillscope.sinks.writers import write_flat_csv
from drillscope.sources import exports, folders, tables

HEADER = "学籍番号,氏名,日付,時刻,分野,問題数,正答数,正答率(%)"
# An invented learner, made up for the test.
ROW = "P90001,試験 一郎,2026/2/9,09:00,解剖学,10,8,80.0"


def _write(path: str, text: str, encoding: str = "utf-8") -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(text.replace("\n", "\r\n").encode(encoding))


def test_folder_rules_and_parsing(spark):
    root = tempfile.mkdtemp(prefix="drillscope-exports-")
    week = f"{root}/20260209-0213"
    _write(f"{week}/解剖学_学習記録_フィルター済み_1.csv", f"{HEADER}\n{ROW}\n")
    _write(f"{week}/解剖学_学習記録_フィルター済み_1 - コピー.csv", f"{HEADER}\n{ROW}\n")
    _write(f"{week}/学習記録_2.csv", f"{HEADER}\n{ROW}\n{ROW}\n", encoding="cp932")
    _write(f"{week}/student_data/試験_一郎_P90001 - コピー.csv", f"{HEADER}\n{ROW}\n")
    _write(f"{root}/archive/2025/old/学習記録_3.csv", f"{HEADER}\n{ROW}\n")
    everything = folders.read_export_folder(spark, root)
    assert everything.count() == 5
    only_top = folders.read_export_folder(spark, week, recursive=False)
    assert only_top.count() == 3
    assert folders.filtered_exports(only_top).count() == 2
    tree = folders.read_export_tree(spark, root)
    skipped = {r["path"]: r["skipped"] for r in summary_file_report(tree, exports.parse_exports(tree)).collect()}
    assert skipped == {
        "20260209-0213/解剖学_学習記録_フィルター済み_1.csv": None, "20260209-0213/解剖学_学習記録_フィルター済み_1 - コピー.csv": "copy",
        "20260209-0213/学習記録_2.csv": "not UTF-8", "20260209-0213/student_data/試験_一郎_P90001 - コピー.csv": None,
        "archive/2025/old/学習記録_3.csv": "other folder"}
    rows = exports.ingest_exports(everything).collect()
    assert len(rows) == 6 and {r["name"] for r in rows} == {"試験 一郎"}
    manifest = {os.path.basename(r["path"]): r["encoding"] for r in exports.ingest_manifest(everything).collect()}
    assert manifest["学習記録_2.csv"] == "cp932"


def test_daily_csv_round_trip(spark, sf_small):
    out = tempfile.mkdtemp(prefix="drillscope-daily-") + "/daily"
    daily = pipelines.integrate_by_name(tables.attempts(spark, sf_small))
    write_flat_csv(daily, out)
    back = folders.read_daily_csv(spark, out)
    assert back.columns == daily.columns
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, daily.collect()))


def test_schema_helpers(spark):
    a = spark.createDataFrame([("P1", "x", "10", None)], "`学籍番号` string, `氏名` string, `問題数` string, `備考` string")
    c = schema.conform_columns(a)
    assert c.columns[:9] == list(exports.HEADER_COLUMNS.values())
    m = schema.ensure_measures(c.drop("correct")).first()
    assert (m["questions"], m["correct"]) == (10.0, 0.0)
    b = spark.createDataFrame([("P2",)], "learner_id string")
    u = schema.union_batches([c.select("learner_id", "name"), b])
    assert sorted((r["learner_id"], r["name"]) for r in u.collect()) == [("P1", "x"), ("P2", None)]
    try:
        schema.require_columns(b, ("learner_id", "name"))
        raised = False
    except ValueError:
        raised = True
    assert raised
