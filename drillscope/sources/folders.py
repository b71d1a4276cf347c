"""Export files read straight from a folder tree, and published daily CSVs read back.

``read_export_folder`` lists CSV exports with Spark's ``binaryFile`` source
(glob filter, optional recursion, several roots) and returns the same shape
as the export_files table, so ``sources.exports`` parses, tolerates and
reports them exactly as it does a landed batch. Spark skips files whose
names start with '_' or '.', as it does for every file source.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drillscope.sinks.writers import CSV_OPTIONS, qualified
from drillscope.sources.selection import FILTERED_EXPORT_REGEX
from drillscope.functions.text import file_name_of

EXPORT_GLOB = "*.csv"
# File-name glob of the subject-filtered exports.
FILTERED_EXPORT_GLOB = "*学習記録_フィルター済み_*.csv"

DAILY_SCHEMA = ("learner_id string, name string, study_date date, subject string, questions double, "
                "correct double, rate double")


def read_export_folder(spark: SparkSession, roots: str | list[str], pattern: str = EXPORT_GLOB,
                       recursive: bool = True) -> DataFrame:
    """(file_id, path, modified_at, content) for every matching file under ``roots``.

    ``file_id`` is a 64-bit hash of the path, stable across runs.
    """
    paths = [roots] if isinstance(roots, str) else list(roots)
    files = (spark.read.format("binaryFile")
             .option("pathGlobFilter", pattern)
             .option("recursiveFileLookup", str(recursive).lower())
             .load(paths))
    # Spark lists empty files but doesn't read them; they are still to be reported.
    listed = spark.createDataFrame([(unquote(f).replace("file:///", "file:/", 1),) for f in files.inputFiles()], "path string")
    empty = listed.join(files.select("path"), "path", "left_anti").withColumn("content", F.lit(b""))
    files = files.unionByName(empty, allowMissingColumns=True)
    return files.select(F.xxhash64("path").alias("file_id"), F.col("path"),
                        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"), "content")


def read_export_tree(spark: SparkSession, root: str) -> DataFrame:
    """Every CSV export under ``root``, at any depth, with paths that begin below it, as the landed table has them."""
    start = len(qualified(spark, root)) + 2
    return read_export_folder(spark, root).withColumn("path", F.substring("path", start, 1 << 30))


def filtered_exports(files: DataFrame) -> DataFrame:
    """Only the subject-filtered exports (the name-keyed integration's input)."""
    return files.where(file_name_of(F.col("path")).rlike(FILTERED_EXPORT_REGEX))


def read_daily_csv(spark: SparkSession, path: str) -> DataFrame:
    """Published daily facts as they were before they were written: text with outer spaces, quotes and line breaks.

    A field may hold a line break, so each part file is read as a whole by one task. Null is an
    empty field; an empty text stands in quotes.
    """
    return spark.read.schema(DAILY_SCHEMA).options(**CSV_OPTIONS, multiLine="true", nullValue="\0").csv(path)
