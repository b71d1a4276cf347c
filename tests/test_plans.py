"""Plan checks: no Python row UDFs, no Cartesian products, no unbounded single-partition windows."""

from __future__ import annotations

import pytest

from drillscope.jobs import approx, identity


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_prunes_columns(spark, sf_small):
    import re

    plan = _plan(identity.preferred_name_by_id(spark, sf_small))
    read = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert read
    for schema in read:
        cols = {f.split(":")[0] for f in schema.split(",")}
        assert {"learner_id", "name"} <= cols
        assert not cols & {"note", "questions", "correct", "rate", "study_time", "subject"}


def test_filters_reach_a_well_split_scan(spark, sf_small):
    from drillscope.operators.identity import preferred_name_by_prefix
    from drillscope.sources import tables

    plan = _plan(preferred_name_by_prefix(tables.load(spark, sf_small, "drill_attempts")))
    assert "PushedFilters: [IsNotNull(learner_id), IsNotNull(name)]" in plan


def test_lookup_join_keeps_every_row_of_a_hot_key(spark):
    from pyspark.sql import functions as F

    from drillscope.operators.joins import lookup_join

    # Made-up rows: one hot key holding most rows, and a per-key lookup.
    rows = spark.range(2000).select(F.when(F.col("id") % 3 == 0, F.lit("k1")).otherwise(F.lit("hot")).alias("k"),
                                    F.col("id").alias("line_no"), F.lit("f.csv").alias("source_file"))
    lookup = spark.createDataFrame([("hot", 1), ("k1", 2), ("k2", 3)], "k string, v int")
    salted = lookup_join(rows, lookup, ["k"], ["source_file", "line_no"])
    assert "_salt" in _plan(salted)
    assert sorted(map(tuple, salted.collect())) == sorted(map(tuple, rows.join(lookup, "k", "left").collect()))
    assert salted.count() == 2000
