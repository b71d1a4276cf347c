"""Streaming jobs: exactly-once upserts across restarts and replays, on small built inputs."""

from __future__ import annotations

import datetime
import os
import tempfile

from pyspark.sql import functions as F

from drillscope.sources.tables import ATTEMPTS_SCHEMA
from drillscope.streaming import changelog


def _rows(day: int, n: int, learner: str = "P900011", subject: str = "解剖", file: str = "w1/a.csv"):
    # Invented learners and files, made up for the test.
    ts = datetime.datetime(2026, 2, day, 12, 0)
    return [(file, i + 1, learner, "試験 一郎", f"2026/2/{day}", "09:00", subject, "10", "7", None, None, ts)
            for i in range(n)]


def _land(spark, folder: str, name: str, rows) -> None:
    spark.createDataFrame(rows, ATTEMPTS_SCHEMA).coalesce(1).write.parquet(f"{folder}/{name}")


def test_replayed_batch_overwrites_its_own_folder(spark):
    base = tempfile.mkdtemp(prefix="drillscope-changelog-")
    write = changelog.changelog_writer(f"{base}/t")
    batch = spark.createDataFrame([("a", 1.0), ("b", 2.0)], "k string, v double")
    write(batch, 0)
    write(batch.withColumn("v", F.col("v") + 1), 1)
    write(batch.withColumn("v", F.col("v") + 1), 1)  # the same batch replayed after a failure
    cur = {r["k"]: r["v"] for r in changelog.current(spark, f"{base}/t", ["k"]).collect()}
    assert cur == {"a": 2.0, "b": 3.0}
    assert sorted(os.listdir(f"{base}/t")) == ["_batch=0", "_batch=1"]


def test_compaction_keeps_the_current_state(spark):
    base = tempfile.mkdtemp(prefix="drillscope-compact-")
    write = changelog.changelog_writer(f"{base}/log")
    write(spark.createDataFrame([("a", 1.0), ("b", 2.0)], "k string, v double"), 0)
    write(spark.createDataFrame([("a", 5.0)], "k string, v double"), 1)
    changelog.compact(spark, f"{base}/log", ["k"], f"{base}/compacted")
    before = sorted(map(tuple, changelog.current(spark, f"{base}/log", ["k"]).collect()))
    after = sorted(map(tuple, changelog.current(spark, f"{base}/compacted", ["k"]).collect()))
    assert before == after == [("a", 5.0), ("b", 2.0)]
