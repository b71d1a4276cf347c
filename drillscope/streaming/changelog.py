"""Exactly-once upserts of streaming aggregates into a changelog table.

A stateful streaming aggregation in update mode emits, per micro-batch, the
new absolute values of every key that changed. ``foreachBatch`` writes them
to ``{table}/_batch={id}``, overwriting that folder: when a batch is replayed
after a failure it rewrites the same values, so nothing is counted twice.
The current table is the row with the highest batch id per key - a grouped
``max`` over the changelog that Spark runs in parallel per key. ``compact``
rewrites the current state as one batch to keep the log short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

BATCH_COL = "_batch"

#: The state of a new query lies on disk, and a batch stores only what it changed. Spark's default
#: store copies a partition's whole state in memory for every batch.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def changelog_writer(table_dir: str):
    """A foreachBatch function appending one micro-batch of updated keys."""
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn(BATCH_COL, F.lit(batch_id).cast("long"))
         .write.mode("overwrite").parquet(f"{table_dir}/{BATCH_COL}={batch_id}"))
    return write


def run_upserts(aggregated: DataFrame, table_dir: str, checkpoint_dir: str, name: str,
                available_now: bool = True) -> StreamingQuery:
    """Start the aggregation, upserting every micro-batch into ``table_dir``.

    With ``available_now`` the query processes what has landed and stops;
    started again with the same checkpoint it resumes where it stopped.
    """
    writer = (aggregated.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint_dir)
              .queryName(name)
              .foreachBatch(changelog_writer(table_dir)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    conf = aggregated.sparkSession.conf
    before = {k: conf.get(k, None) for k in STATE_STORE}
    try:  # a query keeps the settings that it started with
        for k, v in STATE_STORE.items():
            conf.set(k, v)
        return writer.start()
    finally:
        for k, v in before.items():
            conf.unset(k) if v is None else conf.set(k, v)


def current(spark: SparkSession, table_dir: str, keys: list[str], schema: str | None = None) -> DataFrame:
    """The latest value per key across the changelog."""
    log = spark.read.schema(schema).parquet(table_dir) if schema else spark.read.parquet(table_dir)
    values = [c for c in log.columns if c not in keys and c != BATCH_COL]
    latest = F.max(F.struct(F.col(BATCH_COL).alias("_b"), *[F.col(c) for c in values])).alias("_l")
    return log.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_l.{c}").alias(c) for c in values])


def compact(spark: SparkSession, table_dir: str, keys: list[str], out_dir: str) -> None:
    """Write the current state of a changelog as a single batch into ``out_dir``."""
    cur = current(spark, table_dir, keys).withColumn(BATCH_COL, F.lit(0).cast("long"))
    cur.write.mode("errorifexists").parquet(f"{out_dir}/{BATCH_COL}=0")
