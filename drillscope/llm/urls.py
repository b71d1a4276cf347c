"""Allow and block lists for URLs, with an index that spares most regular expressions.

A rule reads ``HOST/PATH``. It fits the host and all its subdomains where the URL's
path starts with the rule's; ``*`` stands for any characters. Of several rules that
fit, the longest decides.

Every URL is cut into tokens (runs of letters and digits). A rule is listed under that
of its complete literal tokens which the fewest URLs hold, so a URL meets only the rules
listed under its own tokens, and only for those does a regular expression run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def url_rules(spark: SparkSession, rules: dict[str, str]) -> DataFrame:
    """A table of (rule, verdict) from a short list."""
    return spark.range(1).select(F.inline(F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(v).alias("verdict")) for r, v in rules.items()))))


def _tokens(text: Column) -> Column:
    """The tokens of a URL or rule; the empty one, which all URLs have, lists rules without any."""
    return F.array_distinct(F.concat(F.split(text, "[^A-Za-z0-9]+"), F.array(F.lit(""))))


def _indexed(rules: DataFrame, tokens: DataFrame) -> DataFrame:
    """(token, rule, verdict, pattern): each rule under its rarest literal token."""
    rule = F.col("rule")
    # A token at the rule's end or beside a star may go on in the URL.
    complete = F.regexp_replace(F.regexp_replace(rule, r"[A-Za-z0-9]*\*[A-Za-z0-9]*", "/"), "[A-Za-z0-9]+$", "")
    quoted = F.regexp_replace(F.regexp_replace(rule, r"([^A-Za-z0-9*/])", r"\\$1"), r"\*", ".*")
    listed = (rules.where(rule.isNotNull()).select("rule", "verdict", F.concat(F.lit(r"(?s)^(?:[^/]*\.)?"), quoted).alias("pattern"), F.explode(_tokens(complete)).alias("token")))
    seen = tokens.join(listed.select("token").distinct(), "token").groupBy("token").agg(F.count("*").alias("urls"))
    return (listed.join(seen, "token", "left").groupBy("rule", "verdict", "pattern")
            .agg(F.min_by("token", F.struct(F.col("token") == "", F.coalesce("urls", F.lit(0)), "token")).alias("token")))


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url", default: str = "allow") -> DataFrame:
    """(id, host, path, rule, verdict) for every row; ``rule`` is null and the verdict ``default`` where no rule fits.

    Each different host and path is judged once. Null URLs and those without ``://`` have an
    empty host and path. Repeated rows get equal results.
    """
    parts = pages.select(F.col(id_col).alias("id"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    site = F.concat("host", "path")
    tokens = parts.select("host", "path").distinct().select("host", "path", F.explode(_tokens(site)).alias("token"))
    fits = (tokens.join(_indexed(rules, tokens), "token").where(F.regexp_like(site, F.col("pattern")))
            .groupBy("host", "path").agg(F.max(F.struct(F.length("rule").alias("length"), "rule", "verdict")).alias("best")))
    return parts.join(fits, ["host", "path"], "left").select(
        "id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
