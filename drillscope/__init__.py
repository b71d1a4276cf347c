"""drillscope: Spark-native analytics for practice-quiz (drill) logs.

The package turns landed CSV exports of drill attempts into daily facts,
per-learner summaries, cohort comparisons, pivot matrices, rankings and
rule-based feedback, all as DataFrame -> DataFrame operators built on Spark's
own expressions.

Layout
------
functions/  column expressions: name cleaning, number and date parsing, rates
sources/    table loading, file-selection rules and the raw export parser
operators/  identity resolution, dedupe, aggregates, cohort comparison, pivots
plans/      the end-to-end jobs composed from the operators
streaming/  incremental (Structured Streaming) versions of the landing jobs
sinks/      writers for flat CSV, bundles, per-learner files and documents
reports/    HTML feedback and Markdown cohort report rendering
jobs/       one function per published query, taking (spark, data_dir)
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
