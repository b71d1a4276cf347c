"""Writers for the published outputs.

All writers go through Spark's file commit protocol, so a failed job leaves
no committed output. ``publish_bundle`` adds all-or-nothing publishing of
several tables: everything is written under a staging folder which is
renamed into place only after every table has been written.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BOM = "﻿"

CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    # A quotation mark within a field is doubled, as other readers expect.
    "escape": '"',
    # Keep padded values exactly as landed.
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy/MM/dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}


def _stringify_dates(df: DataFrame, date_format: str | None) -> DataFrame:
    if not date_format:
        return df
    return df.select(*[F.date_format(f.name, date_format).alias(f.name) if f.dataType.typeName() == "date"
                       else F.col(f"`{f.name}`") for f in df.schema.fields])


def write_flat_csv(df: DataFrame, path: str, bom: bool = True, date_format: str | None = None,
                   mode: str = "errorifexists") -> None:
    """Headed UTF-8 CSV; with ``bom`` the header starts with U+FEFF.

    Dates can be rendered with a pattern (for example 'yyyy/M/d'). Spark
    writes a folder of part files.
    """
    out = _stringify_dates(df, date_format)
    if bom:
        first = out.columns[0]
        out = out.withColumnRenamed(first, BOM + first)
    out.write.mode(mode).options(**CSV_OPTIONS).csv(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def qualified(spark: SparkSession, path: str) -> str:
    """A path with its file system, as Spark writes it in file listings."""
    fs, p, _ = _fs(spark, path)
    return fs.makeQualified(p).toString()


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller has made itself in this run."""
    fs, p, _ = _fs(spark, path)
    fs.delete(p, True)


def publish_bundle(tables: dict[str, DataFrame], path: str, fmt: str = "parquet") -> str:
    """Write several tables so that they appear together or not at all.

    Each table goes to ``{staging}/{name}``; when all writes have succeeded
    the staging folder is renamed to ``path``, which must not exist yet.
    Returns ``path``.
    """
    if not tables:
        raise ValueError("nothing to publish")
    spark = next(iter(tables.values())).sparkSession
    fs, target, jvm = _fs(spark, path)
    if fs.exists(target):
        raise FileExistsError(path)
    staging = jvm.org.apache.hadoop.fs.Path(target.getParent(), f".staging-{target.getName()}-{uuid.uuid4().hex}")
    try:
        for name, df in tables.items():
            dest = staging.toString() + "/" + name
            if fmt == "csv":
                write_flat_csv(df, dest)
            else:
                df.write.format(fmt).save(dest)
        if not fs.rename(staging, target):
            raise OSError(f"could not publish {path}")
    except Exception:
        # The staging folder was created by this call; nothing of it is kept.
        if fs.exists(staging):
            fs.delete(staging, True)
        raise
    return path


def write_per_learner(rows: DataFrame, path: str, key: str = "file_key", mode: str = "errorifexists") -> None:
    """One CSV per learner key: ``{path}/{key}={value}/part-*.csv`` with all columns.

    Rows are hash-partitioned by the key so each learner's rows are written
    by one task into one file; the key column itself is kept inside the file
    as ``learner_file``.
    """
    out = rows.withColumn("learner_file", F.col(key))
    (out.repartition(key).sortWithinPartitions(key)
     .write.mode(mode).partitionBy(key).options(**CSV_OPTIONS).csv(path))


def write_documents(docs: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Store one document per row as a (file_name, content) Parquet table; returns the listing."""
    docs.select("file_name", "html").write.mode(mode).parquet(path)
    spark = docs.sparkSession
    return spark.read.parquet(path).select("file_name", F.length("html").alias("chars"))
