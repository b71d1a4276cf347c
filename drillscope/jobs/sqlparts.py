"""Shared fragments of the DuckDB SQL that states expected results for the tests.

DuckDB's RE2 regexes spell code points as \\x{...}; the whitespace class is
the same 29 characters as ``drillscope.functions.text.WHITESPACE``.
"""

WS = r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def squash(c: str) -> str:
    return f"regexp_replace({c}, '({WS}|_|＿)+', '', 'g')"


def compact(c: str) -> str:
    return f"regexp_replace({c}, '{WS}+', '', 'g')"


def strip(c: str) -> str:
    return f"regexp_replace({c}, '^{WS}+|{WS}+$', '', 'g')"


def collapse(c: str) -> str:
    return f"regexp_replace({strip(c)}, '{WS}+', ' ', 'g')"


def num(c: str) -> str:
    t = strip(c)
    return (f"(CASE WHEN regexp_matches({t}, '^[+-]?[0-9]+(\\.[0-9]+)?$') "
            f"THEN CAST({t} AS DOUBLE) ELSE 0.0 END)")


def strict_date(c: str) -> str:
    return (f"(CASE WHEN regexp_matches({c}, '^[0-9]{{4}}/[0-9]{{1,2}}/[0-9]{{1,2}}$') "
            f"THEN CAST(try_strptime({c}, '%Y/%m/%d') AS DATE) END)")


def lenient_date(c: str) -> str:
    t = "( ([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?)?"
    d = f"regexp_extract({c}, '^([0-9]{{4}})[/-]([0-9]{{1,2}})[/-]([0-9]{{1,2}})', 0)"
    return (f"(CASE WHEN regexp_matches({c}, '^[0-9]{{4}}/[0-9]{{1,2}}/[0-9]{{1,2}}{t}$') "
            f"OR regexp_matches({c}, '^[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}{t}$') "
            f"THEN CAST(try_strptime(replace({d}, '-', '/'), '%Y/%m/%d') AS DATE) END)")


def rate_raw(c: str, q: str) -> str:
    return f"(CASE WHEN {q} <> 0 THEN {c} / {q} * 100 ELSE 0.0 END)"


def rate_1dp(c: str, q: str, zero: str = "NULL") -> str:
    return f"(CASE WHEN {q} <> 0 THEN round_even(({c} / {q} * 100) * 10, 0) / 10 ELSE {zero} END)"


def rate_int(c: str, q: str) -> str:
    return f"CAST(round_even({rate_raw(c, q)}, 0) AS BIGINT)"


FILE_NAME = "regexp_extract(source_file, '[^/]*$')"
BY_NAME = f"regexp_matches({FILE_NAME}, '^.*学習記録_フィルター済み_.*\\.csv$')"
IN_SUBFOLDER = "contains('/' || source_file, '/student_data/')"
SUMMARY_RULE = f"({IN_SUBFOLDER} OR NOT contains({FILE_NAME}, 'コピー'))"
ORGANIZE_RULE = f"(NOT {IN_SUBFOLDER})"
SOURCE_COLS = "learner_id, name, study_date, study_time, subject, questions, correct, rate, note"

# Name-keyed daily facts (a CTE body named daily_by_name).
DAILY_BY_NAME_CTE = f"""
prep_n AS (
  SELECT {squash('name')} AS name, learner_id, {strict_date('study_date')} AS study_date, subject,
         {num('questions')} AS questions, {num('correct')} AS correct
  FROM drill_attempts WHERE {BY_NAME}
),
votes_n AS (
  SELECT name, learner_id, count(*) AS v FROM prep_n
  WHERE name IS NOT NULL AND learner_id IS NOT NULL GROUP BY ALL
),
modal_n AS (
  SELECT name, learner_id FROM (
    SELECT *, row_number() OVER (PARTITION BY name ORDER BY v DESC, learner_id) AS rn FROM votes_n
  ) WHERE rn = 1
),
agg_n AS (
  SELECT name, study_date, subject, sum(questions) AS questions, sum(correct) AS correct
  FROM prep_n WHERE name IS NOT NULL AND study_date IS NOT NULL AND subject IS NOT NULL GROUP BY ALL
),
daily_by_name AS (
  SELECT m.learner_id, a.name, a.study_date, a.subject, a.questions, a.correct,
         {rate_1dp('a.correct', 'a.questions')} AS rate
  FROM agg_n a LEFT JOIN modal_n m USING (name)
)"""

# ID-keyed daily facts (a CTE body named daily_by_id).
DAILY_BY_ID_CTE = f"""
prep_i AS (
  SELECT substr(learner_id, 1, 6) AS learner_id, {lenient_date('study_date')} AS study_date, subject,
         {num('questions')} AS questions, {num('correct')} AS correct
  FROM drill_attempts
),
nvotes_i AS (
  SELECT substr(learner_id, 1, 6) AS pfx, {compact('name')} AS cname, count(*) AS v
  FROM drill_attempts WHERE learner_id IS NOT NULL AND name IS NOT NULL GROUP BY ALL
),
names_i AS (
  SELECT pfx, cname FROM (
    SELECT *, row_number() OVER (PARTITION BY pfx ORDER BY
      CASE WHEN regexp_matches(cname, '[\\x{{4E00}}-\\x{{9FAF}}]') THEN 0 ELSE 1 END, v DESC, cname) AS rn
    FROM nvotes_i
  ) WHERE rn = 1
),
daily_by_id AS (
  SELECT a.learner_id, n.cname AS name, a.study_date, a.subject, a.questions, a.correct,
         {rate_int('a.correct', 'a.questions')} AS rate
  FROM (SELECT learner_id, study_date, subject, sum(questions) AS questions, sum(correct) AS correct
        FROM prep_i WHERE learner_id IS NOT NULL AND study_date IS NOT NULL AND subject IS NOT NULL
        GROUP BY ALL) a
  JOIN names_i n ON n.pfx = a.learner_id
)"""

# Summary-job rows after dedupe, name collapse and exclusion (CTE summary_rows).
SUMMARY_ROWS_CTE = f"""
dedup_s AS (
  SELECT DISTINCT {SOURCE_COLS} FROM drill_attempts WHERE {SUMMARY_RULE}
),
summary_rows AS (
  SELECT {collapse('name')} AS name, learner_id, study_date, study_time, subject,
         {num('questions')} AS q, {num('correct')} AS c, {strict_date('study_date')} AS d
  FROM dedup_s
  WHERE {collapse('name')} IS NULL
     OR {collapse('name')} NOT IN (SELECT name FROM excluded_learners WHERE name IS NOT NULL)
)"""
