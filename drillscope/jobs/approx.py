"""Approximate cohort statistics for dashboards at scale."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drillscope.functions.text import id_prefix
from drillscope.jobs.feedback import _compared
from drillscope.jobs.weekly import _weekly_daily
from drillscope.session import materialize
from drillscope.sources import tables

QUANTILES = [0.1, 0.25, 0.5, 0.75, 0.9]
# HyperLogLog++ relative standard deviation for distinct learner counts.
DISTINCT_RSD = 0.01
# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
HEAVY_SHARE = 0.01


def approx_distinct_learners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct learners per report week and subject (HyperLogLog++)."""
    d = _weekly_daily(spark, data_dir)
    return d.groupBy("week_id", "subject").agg(
        F.approx_count_distinct("learner_id", DISTINCT_RSD).alias("learners_approx"),
        F.count(F.lit(1)).alias("n_rows"))


def approx_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate percentiles of learners' subject scores (Greenwald-Khanna sketches)."""
    c = _compared(spark, data_dir).where(F.col("questions") > 0)
    g = c.groupBy("subject").agg(
        F.count(F.lit(1)).alias("learners"),
        F.percentile_approx("score", QUANTILES, QUANTILE_ACCURACY).alias("_q"))
    return g.select("subject", "learners", *[F.col("_q")[i].alias(f"p{int(q * 100)}") for i, q in enumerate(QUANTILES)])


def approx_heavy_learners(spark: SparkSession, data_dir: str, min_share: float = HEAVY_SHARE) -> DataFrame:
    """ID prefixes holding at least ``min_share`` of the rows with an ID.

    Counted with map-side combined aggregation in one pass over the rows, so
    the counts are exact; only the per-prefix totals are shuffled.
    """
    rows = tables.attempts(spark, data_dir).where(F.col("learner_id").isNotNull()) \
        .select(id_prefix("learner_id").alias("id_prefix"))
    counts = materialize(rows.groupBy("id_prefix").agg(F.count(F.lit(1)).alias("est_rows")))
    total = counts.agg(F.sum("est_rows")).first()[0] or 0
    out = counts.withColumn("share", F.col("est_rows") / F.lit(max(total, 1)))
    return out.where(F.col("share") >= min_share).select("id_prefix", "est_rows", "share")
