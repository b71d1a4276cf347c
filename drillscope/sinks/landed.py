"""The landed attempts as a table into which new exports are merged in place.

Rows lie in buckets by source file. A merge writes new folders for the buckets of the
files that changed and nothing else; then a small marker file, which names every bucket's
folder, makes the new version current in one step. A reader or a failed merge therefore
always finds a whole version. Each bucket also lists its files with a checksum, so a batch
that was merged before changes nothing. Folders of older versions stay until someone
removes them.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drillscope.session import materialize
from drillscope.sinks.writers import _fs
from drillscope.sources import exports
from drillscope.sources.tables import ATTEMPT_COLUMNS, ATTEMPTS_SCHEMA

#: Parts in which a table is replaced.
BUCKETS = 64
FILES_SCHEMA = "source_file string, checksum string, received_at timestamp_ntz, version string"


class StaleVersionError(RuntimeError):
    """Another merge has made a new version current in the meantime; nothing was changed."""


def _markers(spark: SparkSession, path: str) -> list[str]:
    fs, folder, _ = _fs(spark, f"{path}/versions")
    names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
    return sorted(n for n in names if n.endswith(".json") and not n.startswith("."))


def current_version(spark: SparkSession, path: str) -> tuple[int, dict[str, str]]:
    """The number of the current version (0: none) and the folder of each bucket that holds rows or files."""
    markers = _markers(spark, path)
    if not markers:
        return 0, {}
    text = "".join(r.value for r in spark.read.text(f"{path}/versions/{markers[-1]}").collect())
    return int(markers[-1].removesuffix(".json")), json.loads(text)


def _make_current(spark: SparkSession, path: str, number: int, buckets: dict[str, str]) -> None:
    fs, marker, jvm = _fs(spark, f"{path}/versions/{number:08d}.json")
    staged = jvm.org.apache.hadoop.fs.Path(marker.getParent(), f".{uuid.uuid4().hex}")
    out = fs.create(staged)
    out.write(bytearray(json.dumps(buckets).encode()))
    out.close()
    if fs.exists(marker) or not fs.rename(staged, marker):
        fs.delete(staged, False)
        raise StaleVersionError(path)


def _read(spark: SparkSession, path: str, kind: str, schema: str, buckets: dict[str, str]) -> DataFrame:
    fs, _, jvm = _fs(spark, path)
    folders = [f"{path}/{kind}/{version}/bucket={bucket}" for bucket, version in buckets.items()]
    folders = [f for f in folders if fs.exists(jvm.org.apache.hadoop.fs.Path(f))]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def read_landed(spark: SparkSession, path: str) -> DataFrame:
    """The landed attempts of the current version."""
    return _read(spark, path, "rows", ATTEMPTS_SCHEMA, current_version(spark, path)[1])


def landed_files(spark: SparkSession, path: str) -> DataFrame:
    """The merged files of the current version: their checksum, when they were received and the merge that brought them."""
    return _read(spark, path, "files", FILES_SCHEMA, current_version(spark, path)[1])


def _with_bucket(rows: DataFrame) -> DataFrame:
    return rows.withColumn("bucket", F.pmod(F.xxhash64("source_file"), F.lit(BUCKETS)))


def _write(rows: DataFrame, folder: str) -> None:
    # Rebalancing splits a large bucket over several tasks and gives small ones to one.
    _with_bucket(rows).hint("rebalance", "bucket").write.partitionBy("bucket").parquet(folder)


def create_landed(attempts: DataFrame, path: str) -> None:
    """Start a table with attempts that have landed before; ``path`` must not hold one."""
    spark = attempts.sparkSession
    if current_version(spark, path)[0]:
        raise FileExistsError(path)
    version = uuid.uuid4().hex
    _write(attempts.select(*ATTEMPT_COLUMNS), f"{path}/rows/{version}")
    _make_current(spark, path, 1, {str(b): version for b in range(BUCKETS)})


def merge_landed(spark: SparkSession, path: str, export_files: DataFrame) -> DataFrame:
    """Merge a batch of raw exports into the table and return the batch's manifest.

    A file replaces all rows of an earlier load of its path; unreadable files change nothing. The
    manifest tells of each file whether it was merged (``merged``) and is also stored with the table.
    """
    parsed = materialize(exports.parse_exports(export_files))
    manifest = exports.ingest_manifest(export_files, parsed)
    number, buckets = current_version(spark, path)
    version = uuid.uuid4().hex
    batch = export_files.select("file_id", exports.landed_path().alias("source_file"), F.sha2("content", 256).alias("checksum"),
                                F.col("modified_at").alias("received_at"))
    loaded = batch.join(manifest.where("status = 'loaded'").select("file_id"), "file_id", "left_semi")
    known = landed_files(spark, path).drop("version")
    changed = materialize(_with_bucket(loaded.join(known, known.columns, "left_anti")))
    touched = {str(r.bucket): version for r in changed.select("bucket").distinct().collect()}  # at most BUCKETS
    if touched:
        before = {b: v for b, v in buckets.items() if b in touched}
        paths = changed.select("source_file")
        rows = _read(spark, path, "rows", ATTEMPTS_SCHEMA, before).join(paths, "source_file", "left_anti").select(*ATTEMPT_COLUMNS)
        _write(rows.unionByName(exports.landed_rows(export_files.join(changed, "file_id", "left_semi"), parsed)), f"{path}/rows/{version}")
        files = _read(spark, path, "files", FILES_SCHEMA, before).join(paths, "source_file", "left_anti")
        _write(files.unionByName(changed.select("source_file", "checksum", "received_at", F.lit(version).alias("version"))), f"{path}/files/{version}")
    merged = manifest.join(changed.select("file_id", F.lit(True).alias("merged")), "file_id", "left").fillna(False, "merged")
    merged.write.parquet(f"{path}/manifests/{version}")
    if touched:
        _make_current(spark, path, number + 1, buckets | touched)
    return spark.read.parquet(f"{path}/manifests/{version}")
