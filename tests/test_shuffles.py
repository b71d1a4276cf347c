"""How the landed attempts reach the steps that group and sort them."""

from __future__ import annotations

import datetime
import re

import pytest

from drillscope.jobs import ingest, review, trends
from drillscope.operators import summary as summary_ops
from drillscope.plans import pipelines
from drillscope.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _before_shuffle(plan: str) -> str:
    """The steps between each scan of the attempts and the shuffle above it."""
    lines, steps = plan.splitlines(), []
    for at in (i for i, line in enumerate(lines) if "FileScan" in line and "drill_attempts" in line):
        while at >= 0 and "Exchange" not in lines[at]:
            steps.append(lines[at])
            at -= 1
    assert steps
    return "\n".join(steps)


def test_published_order_sorts_by_parsed_dates(spark, sf_small):
    rows = pipelines.learner_summary_rows(tables.attempts(spark, sf_small), tables.excluded_learners(spark, sf_small), keep_provenance=True)
    assert re.search(r"Sort \[name#\d+ ASC NULLS LAST, date#\d+ ASC NULLS LAST", _plan(rows.orderBy(*summary_ops.all_rows_order())))


def test_split_reads_one_row_per_name_id_and_subject(spark):
    # Learners and files made up for the test.
    at = datetime.datetime(2026, 2, 9, 12)
    rows = [("w1/a.csv", i, "P900011", name, "2026/2/9", f"09:0{i}", subject, "10", "7", None, None, at)
            for i, (name, subject) in enumerate([("試験 二郎", "解剖"), ("試験 二郎", "解剖"), ("試験 一郎", "解剖"), ("試験 一郎", None)])]
    attempts = spark.createDataFrame(rows, tables.ATTEMPTS_SCHEMA)
    groups = pipelines.organize_rows(attempts, ["subject"])
    assert sorted(r["attempts"] for r in groups.collect()) == [1, 1, 2]
    split = pipelines.per_learner_split(groups).collect()
    assert split == pipelines.per_learner_split(pipelines.organize_rows(attempts)).collect()
    assert [(r["name"], r["n_rows"], r["subjects"]) for r in split] == [("試験 二郎", 4, 1)]


def test_copy_audit_compares_only_copies_and_originals(spark, sf_small):
    assert "LeftSemi" in _plan(trends.copy_file_audit(spark, sf_small))


def test_merge_leaves_landed_rows_where_they_are(spark, sf_small):
    # A batch with too many paths for Spark to broadcast them by itself.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(ingest.merge_new_exports(spark, sf_small))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    scan = [i for i, line in enumerate(plan.splitlines()) if "FileScan" in line and "drill_attempts" in line]
    assert len(scan) == 1 and "BroadcastHashJoin" in plan.splitlines()[scan[0] - 1]


def test_reconciliation_finds_distinct_attempts_once(spark, sf_small, monkeypatch):
    # Two of its four jobs need them, and grouping all attempts is most of their work.
    calls = []
    for module in (pipelines, summary_ops):
        monkeypatch.setattr(module, "dedupe_attempts", lambda *args, own=module.dedupe_attempts, **kw: calls.append(1) or own(*args, **kw))
    assert review.report_reconciliation(spark, sf_small).count() and len(calls) == 1
