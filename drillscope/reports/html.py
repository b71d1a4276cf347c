"""Per-learner HTML feedback reports, rendered as one string column.

The page holds the report period, the learner's name, four tiles
(questions, correct answers, accuracy, grade), every subject by score with
its strong/weak tag and gap, both teachers' comments, the study tips and the
creation date. Everything is built from Spark string expressions; each
learner's document is independent, so rendering runs in parallel per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drillscope.functions.keys import report_file_name
from drillscope.functions.labels import grade_class
from drillscope.functions.numbers import format_count, format_one_decimal, format_signed_one_decimal

DEFAULT_STYLESHEET = (
    "body{font-family:sans-serif;margin:24px;color:#222}"
    ".tiles{display:flex;gap:12px}.tile{border:1px solid #ccc;border-radius:6px;padding:8px 12px}"
    ".evaluation-excellent{color:#1b7f3b}.evaluation-good{color:#1f5fa8}"
    ".evaluation-warning{color:#b36b00}.evaluation-critical{color:#b3261e}"
    ".strong{color:#1b7f3b}.weak{color:#b3261e}"
)

TAG_LABELS = {"strong": "得意", "weak": "苦手", "none": ""}


def escape_html(c: Column) -> Column:
    """Escape &, <, >, double and single quotes."""
    for a, b in [("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#39;")]:
        c = F.replace(c, F.lit(a), F.lit(b))
    return c


def _lines(texts: Column) -> Column:
    return F.array_join(F.transform(texts, lambda t: escape_html(t)), "<br>")


def render_learner_html(fb: DataFrame, period: Column, as_of: Column,
                        stylesheet: str = DEFAULT_STYLESHEET) -> DataFrame:
    """Add ``file_name`` and ``html`` to feedback rows.

    ``fb`` needs profile columns (name, learner_id, questions, correct,
    accuracy, grade, scores, weak, strong) and the comment texts
    (strict_texts, warm_texts, advice_texts).
    """
    def subject_item(s: Column) -> Column:
        tag = (F.when(s["gap"] >= 5, F.lit("strong")).when(s["gap"] <= -10, F.lit("weak")).otherwise(F.lit("none")))
        return F.concat(
            F.lit("<li class=\""), tag, F.lit("\">"), escape_html(s["subject"]), F.lit(" "),
            format_one_decimal(s["score"]), F.lit("% ("), format_signed_one_decimal(s["gap"]), F.lit(")"),
            F.when(tag == "strong", F.lit(" " + TAG_LABELS["strong"]))
            .when(tag == "weak", F.lit(" " + TAG_LABELS["weak"])).otherwise(F.lit("")),
            F.lit("</li>"))

    by_score = F.transform(
        F.array_sort(F.transform("scores", lambda s: F.struct((-s["score"]).alias("k"), s["first_date"].alias("d"),
                                                               s["subject"].alias("n"), s.alias("s")))),
        lambda e: subject_item(e["s"]))
    tips = F.array_join(F.transform("advice_texts", lambda t: F.concat(F.lit("<li>"), escape_html(t), F.lit("</li>"))),
                        "")
    html = F.concat(
        F.lit("<!DOCTYPE html><html lang=\"ja\"><head><meta charset=\"utf-8\"><title>"),
        escape_html(F.col("name")), F.lit("</title><style>"), F.lit(stylesheet), F.lit("</style></head><body>"),
        F.lit("<header><p class=\"period\">"), escape_html(period), F.lit("</p><h1>"), escape_html(F.col("name")),
        F.lit("</h1></header><section class=\"tiles\">"),
        F.lit("<div class=\"tile\">問題数 "), format_count("questions"), F.lit("</div>"),
        F.lit("<div class=\"tile\">正答数 "), format_count("correct"), F.lit("</div>"),
        F.lit("<div class=\"tile\">正答率 "), format_one_decimal("accuracy"), F.lit("%</div>"),
        F.lit("<div class=\"tile "), grade_class("grade"), F.lit("\">評価 "), escape_html(F.col("grade")),
        F.lit("</div></section><section><h2>分野別</h2><ul>"), F.array_join(by_score, ""), F.lit("</ul></section>"),
        F.lit("<section><h2>コメント1</h2><p>"), _lines(F.col("strict_texts")), F.lit("</p></section>"),
        F.lit("<section><h2>コメント2</h2><p>"), _lines(F.col("warm_texts")), F.lit("</p></section>"),
        F.lit("<section><h2>学習アドバイス</h2><ul>"), tips, F.lit("</ul></section>"),
        F.lit("<footer>"), escape_html(as_of), F.lit("</footer></body></html>"),
    )
    return fb.withColumns({"file_name": report_file_name("learner_id", "name"), "html": html})
