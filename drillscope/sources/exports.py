"""Parse raw CSV export files held as bytes (the export_files table).

Each file is decoded as UTF-8 (a leading byte-order mark removed) or, when it
is not valid UTF-8, as cp932, then split into records by the RFC 4180 rules.
Columns are matched by header text, so reordered headers, missing columns
and an extra remarks column all line up.

Decoding and CSV splitting run once per file inside ``mapInArrow``: a file is
the natural unit of work, and only one is held at a time. Each gives one 'file'
row (encoding, header, status, line count) and a 'line' row per data record;
everything after that - manifest flags, filtering of skipped files, the merge
into the landed table - is ordinary DataFrame work. A caller that needs both
kinds of rows stores the parse first, so that no file is parsed twice.
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drillscope.session import materialize
from drillscope.sources.selection import is_copy
from drillscope.sources.tables import ATTEMPT_COLUMNS, ATTEMPT_SOURCE_COLUMNS

# Export header text -> column name (the nine columns of a drill export).
HEADER_COLUMNS = {
    "学籍番号": "learner_id",
    "氏名": "name",
    "日付": "study_date",
    "時刻": "study_time",
    "分野": "subject",
    "問題数": "questions",
    "正答数": "correct",
    "正答率(%)": "rate",
    "備考": "note",
}
# A file can feed the summary job only when its header has both of these.
SUBJECT_HEADER = "分野"
NAME_HEADER = "氏名"
SUMMARY_HEADERS = (NAME_HEADER, SUBJECT_HEADER)

PARSED_SCHEMA = (
    "file_id long, kind string, encoding string, header array<string>, status string, "
    "n_lines long, line_no long, "
    + ", ".join(f"{c} string" for c in ATTEMPT_SOURCE_COLUMNS)
)
_PARSED_TYPES = {"file_id": pa.int64(), "kind": pa.string(), "encoding": pa.string(), "header": pa.list_(pa.string()), "status": pa.string(),
                 "n_lines": pa.int64(), "line_no": pa.int64(), **dict.fromkeys(ATTEMPT_SOURCE_COLUMNS, pa.string())}
# Lines handed on at a time.
LINES = 10_000
# So many paths are sent to every task; for more, the landed rows are shuffled by path.
FEW_PATHS = 100_000
# Folder under which a batch of exports lies; landed paths begin below it.
EXPORTS_FOLDER = "exports/"

UTF8_BOM = b"\xef\xbb\xbf"

# The per-file parser travels to the executors by value, so Python workers
# need nothing installed beyond PySpark and PyArrow.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def decode_export(content: bytes) -> tuple[str, str | None]:
    """(encoding label, text) of a file; text is None when it cannot be decoded."""
    if len(content) == 0:
        return "empty", ""
    label = "utf-8-bom" if content.startswith(UTF8_BOM) else "utf-8"
    try:
        return label, content.decode("utf-8-sig")
    except UnicodeDecodeError:
        pass
    try:
        return "cp932", content.decode("cp932")
    except UnicodeDecodeError:
        return "cp932", None


def parse_export(content: bytes) -> tuple[str, list[str], str, list[list[str]]]:
    """(encoding, header fields, status, data records) of one export file."""
    encoding, text = decode_export(content)
    if encoding == "empty":
        return encoding, [], "empty", []
    if text is None:
        return encoding, [], "bad_row", []
    csv.field_size_limit(sys.maxsize)
    try:
        records = [r for r in csv.reader(io.StringIO(text, newline="")) if r]
    except csv.Error:  # reported like any other file that can't be loaded
        return encoding, [], "bad_row", []
    if not records:
        return encoding, [], "empty", []
    header, data = records[0], records[1:]
    status = "bad_row" if any(len(r) > len(header) for r in data) else "loaded"
    return encoding, header, status, data


def _rows(n: int, **columns) -> pa.RecordBatch:
    """``n`` rows of the parse; other columns are null, and single values are repeated."""
    arrays = []
    for name, kind in _PARSED_TYPES.items():
        value = columns.get(name)
        arrays.append(pa.array(value if isinstance(value, list) else [value] * n, kind))
    return pa.record_batch(arrays, names=list(_PARSED_TYPES))


def _parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file_id, content in zip(batch.column("file_id").to_pylist(), batch.column("content")):
            encoding, header, status, data = parse_export(content.as_py() or b"")
            yield _rows(1, file_id=file_id, kind="file", encoding=encoding, header=[header], status=status, n_lines=len(data))
            if status != "loaded":
                continue
            positions = {HEADER_COLUMNS[h]: i for i, h in enumerate(header) if h in HEADER_COLUMNS}
            for at in range(0, len(data), LINES):
                part = data[at:at + LINES]
                fields = {c: [r[i] or None if i < len(r) else None for r in part] for c, i in positions.items()}
                yield _rows(len(part), file_id=file_id, kind="line", encoding=encoding, line_no=list(range(at + 1, at + len(part) + 1)), **fields)


def parse_exports(export_files: DataFrame) -> DataFrame:
    """The per-file and per-line rows of every export file (see module docs)."""
    return export_files.select("file_id", "content").mapInArrow(_parse_files, PARSED_SCHEMA)


def ingest_manifest(export_files: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """One status row per export file: encoding, header, load status, data lines, flags."""
    parsed = parsed if parsed is not None else parse_exports(export_files)
    files = parsed.where(F.col("kind") == "file").select("file_id", "encoding", "header", "status", "n_lines")
    meta = export_files.select("file_id", "path")
    out = meta.join(files, "file_id", "inner")
    has_subject = F.array_contains("header", SUBJECT_HEADER) & F.array_contains("header", NAME_HEADER)
    return out.select("file_id", "path", "encoding", "header", "status", "n_lines",
                      has_subject.alias("has_subject"), is_copy("path").alias("is_copy"))


def ingest_exports(export_files: DataFrame, parsed: DataFrame | None = None,
                   required_headers: tuple[str, ...] = ()) -> DataFrame:
    """One row per data line of every readable export, the nine columns as text.

    With ``required_headers`` only files whose header holds all of them are
    read (the summary job reads a file only when it has both the name and
    the subject header).
    """
    parsed = parsed if parsed is not None else parse_exports(export_files)
    lines = parsed.where(F.col("kind") == "line")
    if required_headers:
        ok = F.lit(True)
        for h in required_headers:
            ok = ok & F.array_contains("header", h)
        gated = parsed.where((F.col("kind") == "file") & ok).select("file_id")
        lines = lines.join(gated, "file_id", "left_semi")
    return lines.select("file_id", "line_no", *ATTEMPT_SOURCE_COLUMNS)


def landed_path(path: Column | str = "path") -> Column:
    """An export's path as the landed table has it: without the leading folder of the batch."""
    return F.regexp_replace(path, f"^{EXPORTS_FOLDER}", "")


def landed_rows(export_files: DataFrame, parsed: DataFrame) -> DataFrame:
    """The lines of every readable export in the shape of the landed attempts."""
    meta = export_files.select("file_id", landed_path().alias("source_file"), F.col("modified_at").alias("received_at"))
    return ingest_exports(export_files, parsed).join(meta, "file_id").select(*ATTEMPT_COLUMNS)


def merge_new_exports(attempts: DataFrame, export_files: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """Landed attempts with every loaded export file's rows replaced by its new parse.

    A file path that landed before is replaced wholly, also by a file without
    data lines; files that fail to parse change nothing. Rerunning the same batch gives the same table.

    Most files of a batch are new, however large it is. The few that landed before are found by path
    alone, so that the landed rows need not be shuffled to leave theirs out.
    """
    parsed = parsed if parsed is not None else materialize(parse_exports(export_files))
    loaded = parsed.where((F.col("kind") == "file") & (F.col("status") == "loaded")).select("file_id")
    paths = export_files.select("file_id", landed_path().alias("source_file")).join(loaded, "file_id", "left_semi")
    replaced = materialize(attempts.select("source_file").distinct().join(paths, "source_file", "left_semi"))
    if replaced.count() <= FEW_PATHS:
        replaced = F.broadcast(replaced)
    old = attempts.join(replaced, "source_file", "left_anti").select(*ATTEMPT_COLUMNS)
    return old.unionByName(landed_rows(export_files, parsed))
