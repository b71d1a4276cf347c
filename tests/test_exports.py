"""Raw export parsing: encodings, header layouts, RFC 4180 quoting, skipped files."""

from __future__ import annotations

import datetime

from drillscope.sources import exports

HEADER = "学籍番号,氏名,日付,時刻,分野,問題数,正答数,正答率(%)"


def _file(lines: list[str], encoding: str = "utf-8", bom: bool = False) -> bytes:
    body = "\r\n".join(lines) + "\r\n"
    data = body.encode(encoding)
    return (b"\xef\xbb\xbf" + data) if bom else data


# Every learner name and ID below is made up for the tests.
ROW = "P90001,試験 一郎,2026/2/9,09:00,解剖学,10,8,80.0"


def test_utf8_with_bom_gives_clean_header():
    enc, header, status, data = exports.parse_export(_file([HEADER, ROW], bom=True))
    assert enc == "utf-8-bom" and header[0] == "学籍番号" and status == "loaded" and len(data) == 1


def test_cp932_is_decoded():
    enc, header, status, data = exports.parse_export(_file([HEADER, "P90002,髙橋 ①子,2026/2/9,09:00,解剖学,10,8,80.0"],
                                                          encoding="cp932"))
    assert enc == "cp932" and data[0][1] == "髙橋 ①子"


def test_empty_and_excess_fields():
    assert exports.parse_export(b"")[0:3] == ("empty", [], "empty")
    enc, header, status, data = exports.parse_export(_file([HEADER, ROW, ROW + ",extra"]))
    assert status == "bad_row"


def test_quoted_fields_keep_commas_newlines_and_spaces():
    text = _file([HEADER + ",備考", ROW + ',"a, b\r\nc"', 'P90003, 見本 三郎 ,2026/2/9,09:00,解剖学,,,,'])
    enc, header, status, data = exports.parse_export(text)
    assert status == "loaded" and len(data) == 2
    assert data[0][8] == "a, b\r\nc"
    assert data[1][1] == " 見本 三郎 "


def test_spark_ingest_aligns_columns_by_header(spark):
    reordered = "氏名,学籍番号,分野,日付,時刻,正答数,問題数,正答率(%)"
    files = [
        (1, "exports/w1/a.csv", _file([HEADER, ROW])),
        (2, "exports/w1/b - コピー.csv", _file([reordered, "試験 一郎,P90001,解剖学,2026/2/9,09:00,8,10,80.0"])),
        (3, "exports/w1/c.csv", b""),
        (4, "exports/w1/student_data/d.csv", _file(["学籍番号,氏名,日付,時刻,問題数,正答数,正答率(%)",
                                                    "P90001,試験 一郎,2026/2/9,09:00,10,8,"])),
        (5, "exports/w1/e.csv", _file([HEADER, ROW, ROW + ",x"])),
    ]
    ts = datetime.datetime(2026, 2, 14, 12, 0)
    df = spark.createDataFrame([(i, p, ts, bytearray(c)) for i, p, c in files],
                               "file_id long, path string, modified_at timestamp_ntz, content binary")
    rows = {r["file_id"]: r for r in exports.ingest_exports(df).collect()}
    assert set(rows) == {1, 2, 4}
    assert rows[1].asDict() == rows[2].asDict() | {"file_id": 1}
    assert rows[4]["subject"] is None and rows[4]["rate"] is None and rows[4]["questions"] == "10"
    gated = {r["file_id"] for r in exports.ingest_exports(df, required_headers=exports.SUMMARY_HEADERS).collect()}
    assert gated == {1, 2}
    man = {r["file_id"]: r for r in exports.ingest_manifest(df).collect()}
    assert man[3]["status"] == "empty" and man[3]["header"] == [] and man[3]["n_lines"] == 0
    assert man[5]["status"] == "bad_row"
    assert man[2]["is_copy"] and not man[1]["is_copy"]
    assert man[1]["has_subject"] and not man[4]["has_subject"]


def test_merge_replaces_whole_files_and_is_repeatable(spark):
    ts = datetime.datetime(2026, 2, 14, 12, 0)
    landed = spark.createDataFrame(
        [("w1/a.csv", 1, "P90001", "旧", None, None, None, None, None, None, None, ts),
         ("w1/a.csv", 2, "P90001", "旧", None, None, None, None, None, None, None, ts),
         ("w1/z.csv", 1, "P90009", "残", None, None, None, None, None, None, None, ts)],
        "source_file string, line_no long, learner_id string, name string, study_date string, study_time string, "
        "subject string, questions string, correct string, rate string, note string, received_at timestamp_ntz")
    batch = spark.createDataFrame([(1, "exports/w1/a.csv", ts, bytearray(_file([HEADER, ROW]))),
                                   (2, "exports/w1/z.csv", ts, bytearray(b""))],
                                  "file_id long, path string, modified_at timestamp_ntz, content binary")
    once = exports.merge_new_exports(landed, batch)
    got = sorted((r["source_file"], r["line_no"], r["name"]) for r in once.collect())
    assert got == [("w1/a.csv", 1, "試験 一郎"), ("w1/z.csv", 1, "残")]
    twice = exports.merge_new_exports(once, batch)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_ingest_matches_pandas_reading_each_file(spark, sf_small):
    import io

    import pandas as pd
    import pyarrow.parquet as pq

    from drillscope.jobs import ingest

    got = {}
    for r in ingest.ingest_exports(spark, sf_small).collect():
        got[(r["file_id"], r["line_no"])] = tuple(r[c] for c in exports.HEADER_COLUMNS.values())
    manifest = {r["file_id"]: r for r in ingest.ingest_manifest(spark, sf_small).collect()}
    want = {}
    for f in pq.read_table(f"{sf_small}/export_files.parquet").to_pylist():
        raw = f["content"]
        if manifest[f["file_id"]]["status"] != "loaded":
            continue
        try:
            text = raw.decode("utf-8-sig")
        except UnicodeDecodeError:
            text = raw.decode("cp932")
        frame = pd.read_csv(io.StringIO(text), dtype=str, keep_default_na=False)
        assert len(frame) == manifest[f["file_id"]]["n_lines"]
        for i, rec in enumerate(frame.to_dict("records"), start=1):
            want[(f["file_id"], i)] = tuple((rec.get(h) or None) for h in exports.HEADER_COLUMNS)
    assert got == want


def test_unparsable_export_is_reported_and_others_load():
    # Made up for the test: a stray quotation mark opens a field that never ends, and a NUL-free long field.
    long_field = _file([HEADER + ",備考", ROW + ',"' + "x" * 200_000 + '"'])
    assert exports.parse_export(long_field)[2] == "loaded"
    assert exports.parse_export(b"\x81\xff\xff")[:3] == ("cp932", [], "bad_row")


def test_header_only_file_clears_its_old_rows(spark):
    at = datetime.datetime(2026, 2, 14, 12, 0)
    columns = ", ".join(f"{c} string" for c in exports.ATTEMPT_SOURCE_COLUMNS)
    # Learners and rows are made up for the test.
    old = [("w1/a.csv", 1, *["x"] * 9, at), ("w1/b.csv", 1, *["y"] * 9, at)]
    attempts = spark.createDataFrame(old, f"source_file string, line_no long, {columns}, received_at timestamp_ntz")
    files = spark.createDataFrame([(1, "w1/a.csv", at, bytearray(_file([HEADER]))), (2, "w1/b.csv", at, bytearray(b""))],
                                  "file_id long, path string, modified_at timestamp_ntz, content binary")
    assert [r.source_file for r in exports.merge_new_exports(attempts, files).collect()] == ["w1/b.csv"]
