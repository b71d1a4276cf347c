"""Identity and text-form queries: name forms, votes, elections, relabelling, conflicts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drillscope.functions.dates import format_date, parse_date_lenient, parse_date_strict
from drillscope.functions.numbers import (format_one_decimal, is_junk, number_or_zero, rate_int,
                                          rate_one_decimal, rate_raw)
from drillscope.functions.text import has_kanji, id_prefix, name_collapse, name_compact, name_squash
from drillscope.jobs import sqlparts as _sql
from drillscope.operators import graph
from drillscope.operators import identity as ident
from drillscope.operators.joins import lookup_join
from drillscope.session import materialize
from drillscope.sources import tables

NAME_FORMS = {"raw": lambda c: F.col(c), "squashed": name_squash, "collapsed": name_collapse}


def name_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw name with its squashed, compacted and collapsed forms."""
    names = (tables.attempts(spark, data_dir).where(F.col("name").isNotNull())
             .groupBy("name").agg(F.count(F.lit(1)).alias("n_rows")))
    return names.select("name", name_squash("name").alias("squashed"), name_compact("name").alias("compacted"),
                        name_collapse("name").alias("collapsed"), has_kanji("name").alias("has_kanji"), "n_rows")


def parse_study_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct date text with its strict and lenient parses and display forms."""
    texts = (tables.attempts(spark, data_dir).where(F.col("study_date").isNotNull())
             .groupBy("study_date").agg(F.count(F.lit(1)).alias("n_rows")))
    strict = parse_date_strict("study_date")
    lenient = parse_date_lenient("study_date")
    return texts.select(
        "study_date", strict.alias("strict"), lenient.alias("lenient"), strict.isNotNull().alias("valid_strict"),
        format_date(strict, "padded").alias("padded"), format_date(lenient, "unpadded").alias("unpadded"),
        format_date(strict, "month_day").alias("month_day"), "n_rows")


def coerce_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct questions/correct text and the count it stands for."""
    pairs = tables.attempts(spark, data_dir).groupBy("questions", "correct").agg(F.count(F.lit(1)).alias("n"))
    texts = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("text")) for m in ("questions", "correct")])
    both = pairs.select(F.explode(texts).alias("t"), "n").groupBy("t.measure", "t.text").agg(F.sum("n").alias("n_rows"))
    return both.select("measure", "text", number_or_zero("text").alias("value"), is_junk("text").alias("is_junk"),
                       "n_rows")


def rate_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct (correct, questions) pair with its raw, rounded and displayed rates."""
    a = tables.attempts(spark, data_dir)
    pairs = (a.select(number_or_zero("correct").alias("correct"), number_or_zero("questions").alias("questions"))
             .groupBy("correct", "questions").agg(F.count(F.lit(1)).alias("n_rows")))
    return pairs.select("correct", "questions", rate_raw("correct", "questions").alias("raw"),
                        rate_one_decimal("correct", "questions").alias("one_decimal"),
                        rate_int("correct", "questions").alias("integer"),
                        format_one_decimal(rate_raw("correct", "questions")).alias("display"), "n_rows")


def identity_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows pairing each squashed name with each typed ID."""
    a = tables.attempts(spark, data_dir).select(name_squash("name").alias("name"), "learner_id")
    return ident.identity_votes(a)


def modal_id_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Representative ID of each raw, squashed and collapsed name."""
    pairs = (tables.attempts(spark, data_dir).where(F.col("name").isNotNull())
             .groupBy("name", "learner_id").agg(F.count(F.lit(1)).alias("votes")))
    forms = F.array(*[F.struct(F.lit(form).alias("form"), fn("name").alias("name")) for form, fn in NAME_FORMS.items()])
    votes = (pairs.select(F.explode(forms).alias("f"), "learner_id", "votes")
             .groupBy("f.form", "f.name", "learner_id").agg(F.sum("votes").alias("votes")))
    best = F.min(F.when(F.col("learner_id").isNotNull(), F.struct((-F.col("votes")).alias("votes"), "learner_id")))
    return (votes.groupBy("form", "name").agg(best.alias("best"), F.count("learner_id").alias("n_ids"))
            .select("form", "name", F.col("best.learner_id").alias("modal_id"), "n_ids", (-F.col("best.votes")).alias("top_votes")))


def preferred_name_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ID prefix, the name to show (kanji spellings first)."""
    return ident.preferred_name_by_prefix(tables.attempts(spark, data_dir)).select(
        "id_prefix", "preferred", F.col("n_names").cast("long"), "has_kanji")


def unify_id_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row relabelled with its squashed name's modal ID."""
    a = tables.attempts(spark, data_dir).select(
        "source_file", "line_no", "received_at", name_squash("name").alias("name"), "learner_id")
    modal = ident.modal_id_by_name(a, "name")
    return ident.unify_id_by_name(a, modal, "name").select(
        "source_file", "line_no", "received_at", "name", "learner_id")


def unify_name_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row with an ID relabelled with its prefix and the prefix's preferred name."""
    a = tables.attempts(spark, data_dir)
    names = ident.preferred_name_by_prefix(a).select(F.col("id_prefix").alias("learner_id"),
                                                     F.col("preferred").alias("name"))
    rows = a.where(F.col("learner_id").isNotNull()).select(
        "source_file", "line_no", "received_at", id_prefix("learner_id").alias("learner_id"))
    out = lookup_join(rows, names, ["learner_id"], ["source_file", "line_no"], "left")
    return out.select("source_file", "line_no", "received_at", "learner_id", "name")


def identity_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names with several ID prefixes and prefixes with several names."""
    return ident.identity_conflicts(tables.attempts(spark, data_dir))


def prefix_merges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct full IDs merged under one six-character prefix."""
    return ident.prefix_merges(tables.attempts(spark, data_dir))


def identity_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learners resolved transitively across names and ID prefixes."""
    rows = tables.attempts(spark, data_dir).select(name_squash("name").alias("sname"),
                                                   id_prefix("learner_id").alias("pfx"))
    return graph.identity_components(materialize(rows.distinct()))  # nodes and edges are read from these few pairs


# DuckDB SQL stating the expected rows, over the landed tables registered as views.
NAME_FORMS_SQL = f"""SELECT name, {_sql.squash('name')} AS squashed, {_sql.compact('name')} AS compacted,
  {_sql.collapse('name')} AS collapsed, regexp_matches(name, '[\\x{{4E00}}-\\x{{9FAF}}]') AS has_kanji,
  count(*) AS n_rows
FROM drill_attempts WHERE name IS NOT NULL GROUP BY name"""

IDENTITY_VOTES_SQL = f"""SELECT {_sql.squash('name')} AS name, learner_id, count(*) AS votes
FROM drill_attempts GROUP BY ALL"""

PREFERRED_NAME_BY_ID_SQL = f"""WITH v AS (
  SELECT substr(learner_id, 1, 6) AS id_prefix, {_sql.compact('name')} AS cname, count(*) AS n
  FROM drill_attempts WHERE learner_id IS NOT NULL AND name IS NOT NULL GROUP BY ALL
), k AS (SELECT *, regexp_matches(cname, '[\\x{{4E00}}-\\x{{9FAF}}]') AS kj FROM v)
SELECT id_prefix, arg_min(cname, (CASE WHEN kj THEN 0 ELSE 1 END, -n, cname)) AS preferred,
       count(*) AS n_names, bool_or(kj) AS has_kanji
FROM k GROUP BY id_prefix"""

PREFIX_MERGES_SQL = f"""WITH t AS (SELECT {_sql.strip('learner_id')} AS tid FROM drill_attempts
                                   WHERE learner_id IS NOT NULL)
SELECT substr(tid, 1, 6) AS id_prefix, list_sort(list(DISTINCT tid)) AS ids, count(*) AS n_rows
FROM t GROUP BY 1 HAVING count(DISTINCT tid) >= 2"""

PARSE_STUDY_DATES_SQL = f"""SELECT study_date, {_sql.strict_date('study_date')} AS strict,
  {_sql.lenient_date('study_date')} AS lenient, {_sql.strict_date('study_date')} IS NOT NULL AS valid_strict,
  strftime({_sql.strict_date('study_date')}, '%Y/%m/%d') AS padded,
  CAST(year({_sql.lenient_date('study_date')}) AS VARCHAR) || '/' || CAST(month({_sql.lenient_date('study_date')}) AS VARCHAR)
    || '/' || CAST(day({_sql.lenient_date('study_date')}) AS VARCHAR) AS unpadded,
  strftime({_sql.strict_date('study_date')}, '%m/%d') AS month_day, count(*) AS n_rows
FROM drill_attempts WHERE study_date IS NOT NULL GROUP BY study_date"""

COERCE_MEASURES_SQL = f"""SELECT 'questions' AS measure, questions AS text, {_sql.num('questions')} AS value,
  questions IS NOT NULL AND NOT coalesce(regexp_matches({_sql.strip('questions')}, '^[+-]?[0-9]+(\\.[0-9]+)?$'), false)
    AS is_junk, count(*) AS n_rows
FROM drill_attempts GROUP BY questions
UNION ALL
SELECT 'correct', correct, {_sql.num('correct')},
  correct IS NOT NULL AND NOT coalesce(regexp_matches({_sql.strip('correct')}, '^[+-]?[0-9]+(\\.[0-9]+)?$'), false),
  count(*)
FROM drill_attempts GROUP BY correct"""

RATE_FORMS_SQL = f"""WITH p AS (SELECT {_sql.num('correct')} AS correct, {_sql.num('questions')} AS questions
                                FROM drill_attempts)
SELECT correct, questions, {_sql.rate_raw('correct', 'questions')} AS raw,
  {_sql.rate_1dp('correct', 'questions')} AS one_decimal, {_sql.rate_int('correct', 'questions')} AS integer,
  printf('%.1f', {_sql.rate_raw('correct', 'questions')}) AS display, count(*) AS n_rows
FROM p GROUP BY correct, questions"""

MODAL_ID_BY_NAME_SQL = f"""WITH f AS (
  SELECT 'raw' AS form, name, learner_id FROM drill_attempts
  UNION ALL SELECT 'squashed', {_sql.squash('name')}, learner_id FROM drill_attempts
  UNION ALL SELECT 'collapsed', {_sql.collapse('name')}, learner_id FROM drill_attempts
), v AS (SELECT form, name, learner_id, count(*) AS n FROM f WHERE name IS NOT NULL GROUP BY ALL)
SELECT form, name, arg_min(learner_id, (-n, learner_id)) FILTER (WHERE learner_id IS NOT NULL) AS modal_id,
  count(learner_id) AS n_ids, max(n) FILTER (WHERE learner_id IS NOT NULL) AS top_votes
FROM v GROUP BY form, name"""

UNIFY_ID_BY_NAME_SQL = f"""WITH r AS (SELECT source_file, line_no, received_at, {_sql.squash('name')} AS name, learner_id
                                     FROM drill_attempts),
v AS (SELECT name, learner_id, count(*) AS n FROM r WHERE name IS NOT NULL AND learner_id IS NOT NULL GROUP BY ALL),
m AS (SELECT name, arg_min(learner_id, (-n, learner_id)) AS modal FROM v GROUP BY name)
SELECT r.source_file, r.line_no, r.received_at, r.name, m.modal AS learner_id FROM r LEFT JOIN m USING (name)"""

UNIFY_NAME_BY_ID_SQL = PREFERRED_NAME_BY_ID_SQL.replace("SELECT id_prefix, arg_min", "SELECT id_prefix AS pfx, arg_min", 1)
UNIFY_NAME_BY_ID_SQL = f"""WITH p AS ({UNIFY_NAME_BY_ID_SQL})
SELECT a.source_file, a.line_no, a.received_at, substr(a.learner_id, 1, 6) AS learner_id, p.preferred AS name
FROM drill_attempts a LEFT JOIN p ON p.pfx = substr(a.learner_id, 1, 6) WHERE a.learner_id IS NOT NULL"""

IDENTITY_CONFLICTS_SQL = f"""WITH p AS (SELECT {_sql.squash('name')} AS sname, substr(learner_id, 1, 6) AS pfx
                                      FROM drill_attempts WHERE name IS NOT NULL AND learner_id IS NOT NULL)
SELECT 'name' AS kind, sname AS conflict_key, list_sort(list(DISTINCT pfx)) AS members, count(*) AS n_rows
FROM p GROUP BY sname HAVING count(DISTINCT pfx) >= 2
UNION ALL
SELECT 'id', pfx, list_sort(list(DISTINCT sname)), count(*) FROM p GROUP BY pfx HAVING count(DISTINCT sname) >= 2"""
