"""From raw documents to packed training sequences: ``run(spark, data_dir)``.

Each stage gets what its predecessor kept. Toxic documents go, one document stays of each
group of near copies, text that already occurred goes, documents that give away benchmark
items go, and the rest is packed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drillscope.llm.contamination import find_leaks
from drillscope.llm.packing import pack, token_pieces
from drillscope.llm.queries import tokenizer_file
from drillscope.llm.repeats import text_without_spans, with_repeated_spans
from drillscope.llm.simhash import drop_near_copies
from drillscope.llm.toxicity import severity
from drillscope.session import checkpoint_root, materialize
from drillscope.sinks.writers import delete_folder
from drillscope.sources.tables import load


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the severity model, fitted on ``labels``, does not find toxic."""
    return docs.where(~severity(docs, load(spark, data_dir, "labels"))["toxic"])


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_copies(docs, words=4, distance=4)


def without_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without text of 100 bytes or more that occurred before; ``n_chars`` follows the text."""
    found = with_repeated_spans(docs, length=100)
    text = F.when(F.col("spans").isNull(), F.col("text")).otherwise(text_without_spans(F.col("text"), F.col("spans")))
    found = found.withColumn("text", text).select(F.col("doc").alias("doc_id"), "text", "others.*")
    return found.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that give away no item of ``benchmark``; those without an id stay."""
    return docs.join(find_leaks(docs, load(spark, data_dir, "benchmark")).select(F.col("doc").alias("doc_id")), "doc_id", "left_anti").select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 1024 tokens."""
    pieces = token_pieces(docs, tokenizer_file("byte_bpe_50k.json"), 1024, end_id=0)
    placed = pack(materialize(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")), 1024)
    return placed.withColumnRenamed("doc", "doc_id")


STAGES = [
    ("toxicity", without_toxic),
    ("near copies", without_near_copies),
    ("repeated text", without_repeats),
    ("benchmark", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; what a stage keeps is stored in the shared checkpoint folder for the next."""
    folder = f"{checkpoint_root(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = load(spark, data_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
        if i:
            delete_folder(spark, f"{folder}/{i - 1}")  # written above and read for the last time
    return docs
