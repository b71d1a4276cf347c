"""Identity resolution: learners have several IDs and several name spellings.

All elections are two-level aggregations: first count votes per (key, value)
with map-side partial aggregation - a learner holding a large share of the
rows collapses to a handful of vote rows before any shuffle - then pick the
winner per key with ``min`` over a struct, which gives a total order and a
deterministic tie rule without sorting groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drillscope.functions.text import has_kanji, id_prefix, name_compact, name_squash


def identity_votes(df: DataFrame, name_col: str = "name", id_col: str = "learner_id") -> DataFrame:
    """Rows per (name, ID) pair; nulls form their own groups. Votes are rows."""
    return df.groupBy(name_col, id_col).agg(F.count(F.lit(1)).alias("votes"))


def modal_value(df: DataFrame, key: str, value: str, out: str = "modal_id",
                extra_keys: list[str] | None = None) -> DataFrame:
    """Most frequent non-null ``value`` per non-null ``key``; ties to the smallest.

    Returns ``key``, ``out`` (null when the key never has a value), ``n_values``
    (distinct non-null values) and ``top_votes``.
    """
    keys = [*(extra_keys or []), key]
    votes = (df.where(F.col(key).isNotNull())
             .groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_votes")))
    best = F.min(F.when(F.col(value).isNotNull(),
                        F.struct((-F.col("_votes")).alias("nv"), F.col(value).alias("v"))))
    return (votes.groupBy(*keys)
            .agg(best.alias("_best"), F.count(value).alias("n_values"))
            .select(*keys, F.col("_best.v").alias(out), "n_values",
                    (-F.col("_best.nv")).alias("top_votes")))


def modal_id_by_name(df: DataFrame, name_col: str = "name", extra_keys: list[str] | None = None) -> DataFrame:
    """Each name's representative ID: the ID on most rows, smallest on ties."""
    m = modal_value(df, name_col, "learner_id", "modal_id", extra_keys)
    return m.withColumnRenamed("n_values", "n_ids")


def unify_id_by_name(df: DataFrame, modal: DataFrame, name_col: str = "name",
                     extra_keys: list[str] | None = None,
                     salt_cols: tuple[str, ...] = ("source_file", "line_no")) -> DataFrame:
    """Replace every row's ID with its name's modal ID (null names get null).

    A row-level join, salted (see ``joins.lookup_join``), so a hot name never
    lands in one task.
    """
    from drillscope.operators.joins import lookup_join

    keys = [*(extra_keys or []), name_col]
    m = modal.select(*keys, F.col("modal_id").alias("_modal"))
    out = lookup_join(df, m, keys, list(salt_cols), "left")
    return out.withColumn("learner_id", F.col("_modal")).drop("_modal")


def preferred_name_by_prefix(df: DataFrame, prefix_len: int = 6,
                             extra_keys: list[str] | None = None) -> DataFrame:
    """Per six-character ID prefix, the name to show.

    Names are compacted (all whitespace deleted). Among names containing kanji
    the one on most rows wins; failing that, the one on most rows; ties go to
    the smallest name. One kanji vote beats any number of other votes.
    """
    keys = [*(extra_keys or []), "id_prefix"]
    rows = (df.where(F.col("learner_id").isNotNull() & F.col("name").isNotNull())
            .select(*(extra_keys or []), id_prefix("learner_id", prefix_len).alias("id_prefix"),
                    name_compact("name").alias("cname")))
    votes = rows.groupBy(*keys, "cname").agg(F.count(F.lit(1)).alias("votes"))
    kanji = has_kanji("cname")
    rank = F.struct(F.when(kanji, F.lit(0)).otherwise(F.lit(1)).alias("k"),
                    (-F.col("votes")).alias("nv"), F.col("cname").alias("n"))
    return (votes.groupBy(*keys)
            .agg(F.min(rank).alias("_best"), F.count(F.lit(1)).alias("n_names"),
                 F.max(kanji).alias("has_kanji"))
            .select(*keys, F.col("_best.n").alias("preferred"), "n_names", "has_kanji"))


def identity_conflicts(df: DataFrame) -> DataFrame:
    """Squashed names with several ID prefixes, and prefixes with several names."""
    pairs = (df.where(F.col("name").isNotNull() & F.col("learner_id").isNotNull())
             .select(name_squash("name").alias("sname"), id_prefix("learner_id").alias("pfx"))
             .groupBy("sname", "pfx").agg(F.count(F.lit(1)).alias("n")))

    def side(kind: str, key: str, member: str) -> DataFrame:
        g = pairs.groupBy(key).agg(F.array_sort(F.collect_set(member)).alias("members"),
                                   F.sum("n").alias("n_rows"))
        return g.where(F.size("members") >= 2).select(
            F.lit(kind).alias("kind"), F.col(key).alias("conflict_key"), "members", "n_rows")

    return side("name", "sname", "pfx").unionByName(side("id", "pfx", "sname"))


def prefix_merges(df: DataFrame, prefix_len: int = 6) -> DataFrame:
    """Full IDs (trimmed) that share a six-character prefix."""
    from drillscope.functions.text import strip_whitespace

    ids = (df.where(F.col("learner_id").isNotNull())
           .select(strip_whitespace("learner_id").alias("tid"))
           .groupBy("tid").agg(F.count(F.lit(1)).alias("n")))
    g = (ids.groupBy(id_prefix("tid", prefix_len).alias("id_prefix"))
         .agg(F.array_sort(F.collect_list("tid")).alias("ids"), F.sum("n").alias("n_rows")))
    return g.where(F.size("ids") >= 2).select("id_prefix", "ids", F.col("n_rows").cast("long"))


def first_by_order(value: str, order: list[Column]) -> Column:
    """Aggregate: ``value`` on the first row in ``order`` (a total order)."""
    return F.min(F.struct(*order, F.col(value).alias("_v")))["_v"]
