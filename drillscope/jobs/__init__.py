"""Published queries: each function takes (spark, data_dir) and returns a DataFrame.

``data_dir`` is a folder of landed Parquet tables (drill_attempts,
excluded_learners, report_weeks, feedback_templates, export_files).
"""
