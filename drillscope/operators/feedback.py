"""Rule-based feedback: outcome codes of two teachers and study tips.

A strict teacher and an encouraging ("warm") teacher each comment on three
aspects of a learner profile; a tips list adds up to three study tips. Each
rule yields a stable outcome code; the wording lives in a replaceable
template table (code, teacher, text) with placeholders {correct},
{accuracy}, {weak_list}, {subject}, {score} and {gap}. The first matching
branch wins and all thresholds use unrounded values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drillscope.functions.labels import volume_tier
from drillscope.functions.numbers import format_one_decimal

MAX_TIPS = 3


def _codes(prefix: str, tier: Column) -> Column:
    return F.concat(F.lit(prefix), tier.cast("string"))


def with_feedback_codes(profiles: DataFrame) -> DataFrame:
    """Add strict_codes, warm_codes and advice_codes arrays to learner profiles."""
    acc = F.col("accuracy")
    has_weak = F.size("weak") > 0
    has_strong = F.size("strong") > 0
    tier = volume_tier("correct")
    strict_acc = (F.when(acc >= 70, F.lit("strict_accuracy_1"))
                  .when((acc >= 50) & has_weak, F.lit("strict_accuracy_2"))
                  .when(acc >= 50, F.lit("strict_accuracy_3"))
                  .when(acc >= 35, F.lit("strict_accuracy_4"))
                  .otherwise(F.lit("strict_accuracy_5")))
    strict = F.array_compact(F.array(_codes("strict_volume_", tier), strict_acc,
                                     F.when(has_weak, F.lit("strict_advice"))))
    warm_acc = (F.when(has_strong, F.lit("warm_accuracy_1"))
                .when(acc >= 50, F.lit("warm_accuracy_2"))
                .otherwise(F.lit("warm_accuracy_3")))
    warm_adv = F.when(has_weak, F.lit("warm_advice_1")).otherwise(F.lit("warm_advice_2"))
    warm = F.array(_codes("warm_volume_", tier), warm_acc, warm_adv)
    tips = F.slice(F.array_compact(F.array(
        F.when(acc < 50, F.lit("advice_basics")),
        F.when(has_weak, F.lit("advice_review")),
        F.when(has_strong, F.lit("advice_strengths")),
        F.lit("advice_habit"),
    )), 1, MAX_TIPS)
    return profiles.withColumns({"strict_codes": strict, "warm_codes": warm, "advice_codes": tips})


def _subject_names(arr: str) -> Column:
    return F.transform(F.col(arr), lambda s: s["subject"])


def with_subject_lists(profiles: DataFrame) -> DataFrame:
    """weak_subjects / strong_subjects as plain subject-name arrays."""
    return profiles.withColumns({"weak_subjects": _subject_names("weak"),
                                 "strong_subjects": _subject_names("strong")})


def _fill(text: Column, values: dict[str, Column]) -> Column:
    for key, value in values.items():
        text = F.replace(text, F.lit("{" + key + "}"), F.coalesce(value, F.lit("")))
    return text


def _placeholders(p: str = "") -> dict[str, Column]:
    """Placeholder values of one profile row (columns of ``with_feedback_codes``)."""
    worst = F.try_element_at(F.col("weak"), F.lit(1))
    best = F.try_element_at(F.col("strong"), F.lit(1))
    return {
        "correct": F.col("correct").cast("long").cast("string"),
        "accuracy": format_one_decimal("accuracy"),
        "weak_list": F.array_join(_subject_names("weak"), ", "),
        "worst_subject": worst["subject"], "worst_score": format_one_decimal(worst["score"]),
        "worst_gap": format_one_decimal(F.abs(worst["gap"])),
        "best_subject": best["subject"], "best_score": format_one_decimal(best["score"]),
    }


def comment_lines(profiles: DataFrame, templates: DataFrame, codes_col: str,
                  pos_col: str = "line_no", by: list[str] | None = None) -> DataFrame:
    """One row per (learner, line) with the outcome code and filled template text.

    The subject, score and gap placeholders refer to the worst weak subject for
    the strict advice, review tip and warm advice, and to the best strong
    subject for the warm accuracy line.
    """
    by = list(by or [])
    p = _placeholders()
    rows = profiles.select(*by, "name", F.posexplode(codes_col).alias("_pos", "code"),
                           *[v.alias(f"_{k}") for k, v in p.items()])
    rows = rows.join(templates.select("code", F.col("text").alias("_tmpl")), "code", "left")
    uses_best = F.col("code") == F.lit("warm_accuracy_1")
    values = {
        "correct": F.col("_correct"),
        "accuracy": F.col("_accuracy"),
        "weak_list": F.col("_weak_list"),
        "subject": F.when(uses_best, F.col("_best_subject")).otherwise(F.col("_worst_subject")),
        "score": F.when(uses_best, F.col("_best_score")).otherwise(F.col("_worst_score")),
        "gap": F.col("_worst_gap"),
    }
    return rows.select(*by, "name", (F.col("_pos") + 1).cast("long").alias(pos_col), "code",
                       _fill(F.col("_tmpl"), values).alias("text"))


def subject_highlights(profiles: DataFrame, k: int = 3, placeholder: str = "該当なし") -> DataFrame:
    """First k strong and first k weak subjects; an empty list shows a placeholder."""
    def top(arr: str) -> Column:
        names = F.slice(_subject_names(arr), 1, k)
        return F.when(F.size(names) > 0, names).otherwise(F.array(F.lit(placeholder)))

    return profiles.select("name", top("strong").alias("strong_top"), top("weak").alias("weak_top"))


def template_map(templates: DataFrame) -> Column:
    """The template table as a literal map column (code -> text).

    The table is fixed configuration with a row for each rule outcome, so the
    map is a constant inside every expression.
    """
    rows = templates.select("code", "text").collect()
    pairs = []
    for r in rows:
        pairs += [F.lit(r["code"]), F.lit(r["text"])]
    if not pairs:
        return F.create_map().cast("map<string,string>")
    return F.create_map(*pairs)


def with_comment_texts(profiles: DataFrame, templates: Column) -> DataFrame:
    """Add strict_texts, warm_texts and advice_texts (filled templates) to coded profiles."""
    p = _placeholders()

    def texts(codes: str) -> Column:
        def fill(code: Column) -> Column:
            uses_best = code == F.lit("warm_accuracy_1")
            values = {
                "correct": p["correct"], "accuracy": p["accuracy"], "weak_list": p["weak_list"],
                "subject": F.when(uses_best, p["best_subject"]).otherwise(p["worst_subject"]),
                "score": F.when(uses_best, p["best_score"]).otherwise(p["worst_score"]),
                "gap": p["worst_gap"],
            }
            return _fill(F.coalesce(F.element_at(templates, code), F.lit("")), values)
        return F.transform(F.col(codes), fill)

    return profiles.withColumns({"strict_texts": texts("strict_codes"), "warm_texts": texts("warm_codes"),
                                 "advice_texts": texts("advice_codes")})
