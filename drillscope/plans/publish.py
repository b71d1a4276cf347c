"""Publishing runs: compute a job's outputs and write them with the sinks.

Each function reads the landed tables from ``data_dir``, validates what must
be valid before anything is written, and writes under ``out_dir``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drillscope.operators import cohort as cohort_ops
from drillscope.operators import daily as daily_ops
from drillscope.operators import feedback as feedback_ops
from drillscope.operators import matrices
from drillscope.operators import summary as summary_ops
from drillscope.operators.ability import difficulty_adjusted_rates, subject_totals
from drillscope.operators.joins import lookup_join
from drillscope.operators.ordering import ranked_top, with_positions
from drillscope.plans import exports as export_plans
from drillscope.plans import pipelines
from drillscope.reports.html import render_learner_html
from drillscope.reports.markdown import render_summary_markdown, report_lines
from drillscope.session import materialize
from drillscope.sinks import files, landed, writers
from drillscope.sources import tables
from drillscope.sources.folders import read_export_tree


#: Learners in the report's rankings.
TOP_K = 10


def _today(as_of: str | None) -> str:
    return as_of or _dt.date.today().isoformat()


def publish_integration_by_name(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Flat daily facts (BOM CSV, sorted) plus a bundle of detail and three wide matrices.

    An unparsable date fails the run before anything is written. Returns the
    dataset profile (distinct IDs, dates, subjects).
    """
    daily = pipelines.integrate_by_name(tables.attempts(spark, data_dir))
    daily = materialize(daily)
    ordered = daily.orderBy(F.col("learner_id").asc_nulls_last(), "study_date", "subject", "name")
    writers.write_flat_csv(ordered, f"{out_dir}/daily_csv")
    label = matrices.date_subject_label()
    bundle = {"detail": ordered}
    for name, value, agg in [("questions", "questions", "sum"), ("correct", "correct", "sum"),
                             ("rate", "rate", "avg")]:
        long = matrices.matrix_from_daily(daily, value, 0.0, agg, matrices.cells_long)
        bundle[name] = matrices.to_wide(long, ["learner_id", "name"], ["study_date", "subject"], label, fill=0.0)
    writers.publish_bundle(bundle, f"{out_dir}/bundle")
    return daily_ops.dataset_profile(daily).first().asDict()


def publish_integration_by_id(spark: SparkSession, data_dir: str, out_dir: str,
                              run_date: str | None = None) -> None:
    """Flat daily facts (BOM CSV, dates yyyy/M/d, run date in the name), matrix and totals."""
    stamp = _today(run_date).replace("-", "")
    daily = pipelines.integrate_by_id(tables.attempts(spark, data_dir))
    writers.write_flat_csv(daily.orderBy("learner_id", "study_date", "subject"),
                           f"{out_dir}/daily_by_id_{stamp}", date_format="yyyy/M/d")
    long = matrices.matrix_daily(daily, matrices.cells_long)
    wide = matrices.to_wide(long, ["learner_id", "name"], ["study_date", "subject"],
                            matrices.date_subject_label(), list(matrices.DAILY_MEASURES))
    totals = with_positions(daily_ops.learner_totals(daily), [F.col("rate").asc(), F.col("learner_id").asc()])
    writers.publish_bundle({"matrix": wide, "detail": daily, "totals": totals}, f"{out_dir}/bundle_{stamp}")


def publish_organize(spark: SparkSession, data_dir: str, out_dir: str, named_files: bool = True) -> None:
    """Per-learner CSVs of deduplicated rows, and the wide subject matrix.

    With ``named_files`` each learner's rows land in ``student_data/{file_key}.csv``;
    otherwise in one partition folder per learner. Refuses to split when the
    landed table lacks the name or ID column.
    """
    attempts = tables.attempts(spark, data_dir)
    missing = {"name", "learner_id"} - set(attempts.columns)
    if missing:
        raise ValueError(f"cannot split per learner without columns {sorted(missing)}")
    rows = pipelines.organize_rows(attempts)
    split = pipelines.per_learner_split(rows).select("learner_id", "file_key")
    columns = ["learner_id_typed", "learner_id", "name", "study_date", "study_time", "subject", "questions", "correct", "rate", "note"]
    order = ["received_at", "source_file", "line_no"]
    out = lookup_join(rows, split, ["learner_id"], ["source_file", "line_no"], "inner").withColumnRenamed("typed_id", "learner_id_typed")
    if named_files:
        files.write_csv_files(out, f"{out_dir}/student_data", columns, order)
    else:
        writers.write_per_learner(out.select("file_key", *columns), f"{out_dir}/student_data")
    long = matrices.matrix_subject(pipelines.organize_learners(attempts), matrices.cells_long)
    wide = matrices.to_wide(long, ["learner_id", "name"], ["subject"], F.col("subject"),
                            list(matrices.SUBJECT_MEASURES), measure_major=True)
    writers.publish_bundle({"subject_matrix": wide}, f"{out_dir}/subject_matrix")


def cohort_report(cells: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The table lines of the cohort report, and the learner summary behind them, from ``learner_cells`` with unnamed rows."""
    learners = materialize(summary_ops.learner_summary(cells.where("name is not null")))
    subjects = with_positions(summary_ops.subject_overview(cells), [F.col("rate").asc_nulls_last(), F.col("subject").asc()])
    lines = report_lines(learners, summary_ops.cohort_stats(learners), summary_ops.cohort_extremes(learners),
                         ranked_top(learners, [F.col("rate").desc(), F.col("name").asc()], TOP_K),
                         ranked_top(learners, [F.col("rate").asc(), F.col("name").asc()], TOP_K), subjects)
    return lines, learners


def write_summary(rows: DataFrame, out_dir: str, period: str = "", run_time: str | None = None) -> None:
    """Publish cleaned summary rows: learner summary, learner-subject detail and all rows together, and one Markdown report."""
    rows = materialize(rows)
    cells = summary_ops.learner_cells(rows, unnamed=True)
    lines, learners = cohort_report(cells)
    columns = ["name", "learner_id", "study_date", "study_time", "subject"]
    all_rows = with_positions(rows, summary_ops.all_rows_order(), keep=columns).select("pos", *columns)
    writers.publish_bundle({"summary": learners.orderBy("name"), "detail": summary_ops.learner_subject_stats(cells.where("name is not null")),
                            "all_rows": all_rows.orderBy("pos")}, f"{out_dir}/summary_bundle")
    run_time = run_time or _dt.datetime.now().strftime("%Y-%m-%d %H:%M")
    document = render_summary_markdown(lines, period, learners.count(), cells.agg(F.sum("attempts")).first()[0] or 0, run_time)
    files.write_text_files(document.withColumn("file_name", F.lit("summary.md")), f"{out_dir}/report", ["section", "line_no"])


def publish_summary(spark: SparkSession, data_dir: str, out_dir: str, period: str = "", run_time: str | None = None) -> None:
    """Publish the summary of the landed attempts (see ``write_summary``)."""
    write_summary(pipelines.learner_summary_rows(tables.attempts(spark, data_dir), tables.excluded_learners(spark, data_dir), keep_provenance=True),
                  out_dir, period, run_time)


def publish_summary_from_exports(spark: SparkSession, exports_dir: str, data_dir: str, out_dir: str, period: str = "",
                                 run_time: str | None = None) -> DataFrame:
    """Publish the summary of a folder of raw exports; returns each file with the reason if it was skipped.

    ``data_dir`` holds the exclusion list.
    """
    attempts, report = export_plans.summary_attempts(read_export_tree(spark, exports_dir))
    report.write.parquet(f"{out_dir}/files")
    write_summary(summary_ops.summary_rows(attempts, tables.excluded_learners(spark, data_dir), keep_provenance=True), out_dir, period, run_time)
    return spark.read.parquet(f"{out_dir}/files")


def feedback_documents(daily: DataFrame, excluded: DataFrame, templates: DataFrame, period: str, as_of: str | None = None) -> DataFrame:
    """(file_name, html, name) per learner of the daily facts."""
    compared = cohort_ops.compare_to_cohort(cohort_ops.feedback_rows(daily, excluded))
    profiles = feedback_ops.with_feedback_codes(cohort_ops.learner_profiles(compared))
    texts = feedback_ops.with_comment_texts(profiles, feedback_ops.template_map(templates))
    return render_learner_html(texts, F.lit(period), F.lit(_today(as_of))).select("file_name", "html", "name")


def write_feedback(docs: DataFrame, out_dir: str, html_files: bool = True) -> DataFrame:
    """Store reports as the table ``reports`` and as one HTML file each under ``html``; returns the list of reports.

    Learners whose file names collide get numbered ones. Without ``html_files`` only the table is written.
    """
    listing = writers.write_documents(files.unique_file_names(docs, ["name"]), f"{out_dir}/reports")
    if html_files:
        stored = docs.sparkSession.read.parquet(f"{out_dir}/reports")
        files.write_text_files(stored.select("file_name", F.col("html").alias("line")), f"{out_dir}/html")
    return listing


def publish_feedback(spark: SparkSession, data_dir: str, out_dir: str, period: str, as_of: str | None = None, html_files: bool = True) -> DataFrame:
    """Write one HTML report per learner of the landed attempts; returns the list of reports written."""
    daily = pipelines.integrate_by_name(tables.attempts(spark, data_dir))
    docs = feedback_documents(daily, tables.excluded_learners(spark, data_dir), tables.feedback_templates(spark, data_dir), period, as_of)
    return write_feedback(docs, out_dir, html_files)


def publish_feedback_from_exports(spark: SparkSession, exports_dir: str, data_dir: str, out_dir: str, period: str,
                                  as_of: str | None = None) -> DataFrame:
    """From a folder of raw exports to one HTML report per learner, by way of the daily CSV published under ``daily_csv``.

    ``data_dir`` holds the exclusion list and the feedback templates. Unreadable exports are left
    out and reported in the table ``files``. Returns the list of reports written.
    """
    manifest = export_plans.publish_daily_csv(read_export_tree(spark, exports_dir), f"{out_dir}/daily_csv")
    manifest.write.parquet(f"{out_dir}/files")
    docs = feedback_documents(export_plans.daily_by_published_name(spark, f"{out_dir}/daily_csv"), tables.excluded_learners(spark, data_dir),
                              tables.feedback_templates(spark, data_dir), period, as_of)
    return write_feedback(docs, out_dir)


def publish_merged_exports(spark: SparkSession, data_dir: str, table_dir: str) -> DataFrame:
    """Merge a new batch of raw exports into the landed table at ``table_dir``, in place; returns the batch's manifest.

    The first run starts the table with the attempts in ``data_dir``.
    """
    if not landed.current_version(spark, table_dir)[0]:
        landed.create_landed(tables.attempts(spark, data_dir), table_dir)
    return landed.merge_landed(spark, table_dir, tables.export_files(spark, data_dir))


def publish_adjusted_rates(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Learners' rates adjusted for subject difficulty, and each subject's difficulty, published together."""
    rates, subjects = difficulty_adjusted_rates(subject_totals(pipelines.integrate_by_id(tables.attempts(spark, data_dir))))
    writers.publish_bundle({"rates": rates, "difficulty": subjects}, f"{out_dir}/adjusted_rates")


def publish_weekly_feedback(spark: SparkSession, data_dir: str, out_dir: str, week_id: int, as_of: str | None = None,
                            html_files: bool = True) -> DataFrame:
    """One report week: its daily facts (BOM CSV) and one HTML report per learner.

    Only rows whose source file lies in the week's folder count; the week's
    label is the report period. Returns the list of reports written.
    """
    weeks = tables.report_weeks(spark, data_dir).where(F.col("week_id") == week_id).collect()
    if not weeks:
        raise ValueError(f"unknown report week {week_id}")
    week = weeks[0]
    attempts = tables.attempts(spark, data_dir).where(F.col("source_file").startswith(week["folder"] + "/"))
    daily = pipelines.integrate_by_name(attempts)
    writers.write_flat_csv(daily.orderBy(F.col("learner_id").asc_nulls_last(), "study_date", "subject", "name"),
                           f"{out_dir}/week_{week_id}/daily_csv")
    docs = feedback_documents(daily, tables.excluded_learners(spark, data_dir), tables.feedback_templates(spark, data_dir), week["label"], as_of)
    return write_feedback(docs, f"{out_dir}/week_{week_id}", html_files)
