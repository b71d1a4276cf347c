"""Calendar operators: report-week assignment, lateness, activity runs, hours of day.

Report weeks are a small fixed table. Assigning a date to its week is done as
an equi-join on the date: each week is expanded to its seven dates (a table
of 7 x weeks rows), never as a range join against every row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drillscope.functions.numbers import rate_raw

# 1970-01-05 was a Monday: day numbers counted from it give ISO weekdays.
_MONDAY_EPOCH = "1970-01-05"


def week_dates(weeks: DataFrame) -> DataFrame:
    """(week_id, study_date) for every date from a week's start_date to start_date + 6."""
    return weeks.select("week_id", F.explode(F.sequence("start_date", F.date_add("start_date", 6))).alias("study_date"))


def assign_weeks(df: DataFrame, weeks: DataFrame, date_col: str = "study_date") -> DataFrame:
    """Attach week_id to rows whose date falls in a report week; others are left out."""
    return df.join(week_dates(weeks).withColumnRenamed("study_date", date_col), date_col, "inner")


def day_number(d: Column) -> Column:
    return F.datediff(d, F.lit(_MONDAY_EPOCH).cast("date"))


def week_monday(d: Column) -> Column:
    """The Monday starting the ISO week of a date."""
    return F.date_sub(d, F.pmod(day_number(d), F.lit(7)).cast("int"))


def weekday_index(d: Column) -> Column:
    """Consecutive numbering of Monday-to-Friday dates (null on weekends).

    Friday and the next Monday get consecutive numbers, so runs of active
    weekdays are runs of consecutive integers.
    """
    n = day_number(d)
    dow = F.pmod(n, F.lit(7))
    return F.when(dow < 5, F.floor(n / 7) * 5 + dow)


def longest_weekday_run(dates: DataFrame, key: str) -> DataFrame:
    """Per key, the most consecutive active weekdays (gaps-and-islands)."""
    wk = dates.select(key, weekday_index(F.col("study_date")).alias("ix")).where(F.col("ix").isNotNull()).distinct()
    w = Window.partitionBy(key).orderBy("ix")
    islands = wk.withColumn("grp", F.col("ix") - F.row_number().over(w))
    runs = islands.groupBy(key, "grp").agg(F.count(F.lit(1)).alias("run"))
    return runs.groupBy(key).agg(F.max("run").alias("longest_run"))


def week_rates(daily: DataFrame, keys: list[str]) -> DataFrame:
    """Sums and unrounded pooled rate per the given keys."""
    return (daily.groupBy(*keys)
            .agg(F.sum("questions").alias("questions"), F.sum("correct").alias("correct"))
            .withColumn("rate", rate_raw("correct", "questions")))


HOUR_SHAPE = r"^(([01]?[0-9]|2[0-3]):[0-5][0-9]|([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])\z"


def study_hour(c: Column) -> Column:
    """Hour of day of an 'H:mm', 'HH:mm' or 'HH:mm:ss' time text, else null."""
    return F.when(c.rlike(HOUR_SHAPE), F.split(c, ":").getItem(0).cast("int"))


def study_second(c: Column) -> Column:
    """Second of the day of such a time text, else null."""
    part = F.split(c, ":")
    second = F.coalesce(F.get(part, F.lit(2)).cast("int"), F.lit(0))
    return F.when(c.rlike(HOUR_SHAPE), part[0].cast("int") * 3600 + part[1].cast("int") * 60 + second)
