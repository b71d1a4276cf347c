"""Each operator over its whole table, as tables of ids and checksums: ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drillscope.llm.contamination import find_leaks
from drillscope.llm.licenses import license_notices
from drillscope.llm.packing import pack, token_pieces
from drillscope.llm.quality import score_quality
from drillscope.llm.repeats import cut_spans, with_repeated_spans
from drillscope.llm.sharding import shard_documents
from drillscope.llm.simhash import near_copies
from drillscope.llm.tokenfiles import delete_folder, read_token_files, scratch_folder, write_token_files
from drillscope.llm.toxicity import severity
from drillscope.llm.urls import judge_urls, url_rules
from drillscope.llm.vectors import near_vectors
from drillscope.session import checkpoint_root, materialize
from drillscope.sources.tables import load


def repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats earlier text of 100 bytes or more, and what is left of it."""
    docs = with_repeated_spans(load(spark, data_dir, "documents").select("doc_id", "text"), length=100)
    cut = docs.select("doc", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), cut_spans(F.col("text"), F.col("spans")).alias("cut"))
    return cut.select(F.col("doc").alias("doc_id"), "n_bytes", F.col("cut.removed").alias("n_removed"), F.col("cut.spans").alias("n_spans"),
                      F.sha2("cut.kept", 256).alias("kept_sha256"))


def simhash_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of every document and the near copies it belongs with."""
    found = near_copies(load(spark, data_dir, "documents"), words=4, distance=4)
    return found.select(F.col("doc").alias("doc_id"), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                        F.col("component").alias("component_id"))


def embedding_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many vectors of its label each embedding is linked with at a cosine of 0.98, and which one of each group to keep."""
    found = near_vectors(load(spark, data_dir, "embeddings"), threshold=0.98)
    return found.select(F.col("vec").alias("vec_id"), F.col("links").alias("n_links"), F.col("component").alias("component_id"), "kept")


#: Sites to keep or leave out; the longest rule that fits decides.
SITE_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages the site rules allow or block, and by which rule."""
    return judge_urls(load(spark, data_dir, "pages"), url_rules(spark, SITE_RULES)).withColumnRenamed("id", "page_id")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in eight shards, and where it would lie in nine."""
    placed = shard_documents(load(spark, data_dir, "documents"), 8)
    return placed.select(F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def tokenizer_file(name: str) -> str:
    """A tokenizer's path in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1024 tokens."""
    pieces = token_pieces(load(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), 1024, end_id=0)
    packed = pack(materialize(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")), 1024)
    return packed.select(F.col("doc").alias("doc_id"), "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to Arrow token files, read the files back, and check-sum what each holds of every document."""
    folder = scratch_folder(checkpoint_root(spark))
    files = write_token_files(load(spark, data_dir, "documents"), folder, tokenizer_file("word_bpe_49k.json"), end_id=1)
    found = materialize(read_token_files(files, folder).select(F.col("doc").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32")))
    delete_folder(folder)
    return found


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold most of a benchmark item, with the share of the item's words they hold."""
    leaks = find_leaks(load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark"))
    return leaks.select(F.col("doc").alias("doc_id"), F.col("item").alias("item_id"), "coverage")


def document_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic every document is: the expected grade from 0 (clean) to 2, and the verdict."""
    docs = load(spark, data_dir, "documents")
    return docs.select("doc_id", severity(docs, load(spark, data_dir, "labels")).alias("found")).select("doc_id", "found.severity", "found.toxic")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document, from a model that never saw a third of the labels."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    scored = score_quality(load(spark, data_dir, "documents"), load(spark, data_dir, "labels").where(~held_out))
    return (scored.withColumnRenamed("doc", "doc_id").withColumn("held_out", held_out)
            .select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))


#: Licence phrases that every report lists, with the labels they stand for.
LICENSE_PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that every document names, and how often and where it uses one of the listed phrases."""
    found = load(spark, data_dir, "documents").select("doc_id", license_notices(F.col("text"), LICENSE_PHRASES).alias("found"))
    notices = F.col("found.notices")
    asked = F.filter(notices, lambda n: n["asked"])
    labels = [F.array_join(F.array_sort(F.array_distinct(part["label"])), ",") for part in (asked, notices)]
    return found.select("doc_id", F.col("found.words").alias("n_words"), F.size(asked).cast("long").alias("n_base"),
                        F.array_min(asked["start"]).alias("first_word"), F.array_max(asked["start"]).alias("last_word"),
                        labels[0].alias("base_labels"), labels[1].alias("labels"), F.coalesce(F.array_max(notices["weight"]), F.lit(0.0)).alias("score"))
