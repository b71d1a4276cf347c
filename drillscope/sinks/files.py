"""One text file per key, written in place by the tasks that hold its lines.

Each task writes its files one after the other, line by line, so neither a long
file nor a large number of files has to fit in memory or pass through the driver
program. A file appears under its final name once it is whole; a task that runs
again writes the same files again. The listing, stored last, marks the folder as
complete.
"""

from __future__ import annotations

import sys
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drillscope.sinks.writers import BOM, CSV_OPTIONS, _fs, qualified

#: Where a folder lists its files; the folder is complete once this exists.
LISTING = "_files"

# The writer travels to the executors by value, as the export parser does.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _file_system(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder.replace("file:/", "file:///", 1) if not folder.startswith("file://") else folder)


def _write(folder: str, header: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, root = _file_system(folder)
        name, out, lines = None, None, 0
        staged = f"{root}/.{uuid.uuid4().hex}"

        def close() -> pa.RecordBatch:
            size = out.tell()
            out.close()
            place.move(staged, f"{root}/{name}")
            return pa.record_batch({"file_name": [name], "lines": pa.array([lines], pa.int64()), "bytes": pa.array([size], pa.int64())})

        try:
            for batch in batches:
                for key, line in zip(batch.column("file_name").to_pylist(), batch.column("line").to_pylist()):
                    if key != name:
                        if out:
                            yield close()
                        name, out, lines = key, place.open_output_stream(staged), 0
                        out.write(header.encode())
                    out.write(f"{line}\n".encode())
                    lines += 1
            if out:
                yield close()
                out = None
        finally:
            if out and not out.closed:  # this task made the file and has failed
                out.close()
                place.delete_file(staged)

    return write


def write_text_files(lines: DataFrame, path: str, order: list[str | Column] | None = None, header: str = "") -> DataFrame:
    """Write (file_name, line) rows as files under ``path``, a new folder; returns (file_name, lines, bytes).

    Lines follow ``order`` within a file and ``header`` stands before them. Executors must reach ``path``.
    """
    spark = lines.sparkSession
    place, target, _ = _fs(spark, path)
    if place.exists(target):
        raise FileExistsError(path)
    place.mkdirs(target)
    keys = {f"_{i}": F.col(c) if isinstance(c, str) else c for i, c in enumerate(order or [])}
    sorted_lines = lines.withColumns(keys).repartition("file_name").sortWithinPartitions("file_name", *keys) if keys else (
        lines.repartition("file_name").sortWithinPartitions("file_name"))
    written = sorted_lines.select("file_name", "line").mapInArrow(_write(qualified(spark, path), header), "file_name string, lines long, bytes long")
    written.write.parquet(f"{path}/{LISTING}")
    return spark.read.parquet(f"{path}/{LISTING}")


def unique_file_names(docs: DataFrame, order: list[str]) -> DataFrame:
    """Number the names that several rows share, so that each row gets a file of its own: ``a.html``, ``a (2).html``."""
    # A name holds an ID and a learner's name, so only a few rows share one.
    n = F.row_number().over(Window.partitionBy("file_name").orderBy(*order))
    return docs.withColumn("file_name", F.when(n > 1, F.regexp_replace("file_name", r"(?s)^(.*?)(\.[^.]*)?$", F.concat(F.lit("$1 ("), n.cast("string"), F.lit(")$2"))))
                           .otherwise(F.col("file_name")))


def write_csv_files(rows: DataFrame, path: str, columns: list[str], order: list[str], key: str = "file_key") -> DataFrame:
    """One headed CSV with a byte-order mark per value of ``key``, named ``{value}.csv``, values as landed."""
    options = {k: v for k, v in CSV_OPTIONS.items() if k not in ("header", "encoding")}
    lines = rows.select(F.concat(F.translate(key, "/\\", "__"), F.lit(".csv")).alias("file_name"), F.to_csv(F.struct(*columns), options).alias("line"), *order)
    return write_text_files(lines, path, order, header=BOM + ",".join(columns) + "\n")
