"""Command line: run one query over a folder of landed tables.

    python -m drillscope list
    python -m drillscope run learner_summary /data/drill --show 20
    python -m drillscope run learner_feedback /data/drill --out /out/feedback --format parquet
    python -m drillscope publish summary /data/drill /out/summary --period 2025年度
    python -m drillscope publish feedback_from_exports /data/drill /out/feedback --exports /data/exports --period 2026年3月
"""

from __future__ import annotations

import argparse
import inspect
import sys

from drillscope.jobs import (approx, feedback, identity, ingest, integration, matrices, quality, review, summary, trends,
                             weekly)
from drillscope.plans import publish

MODULES = [integration, summary, feedback, identity, quality, weekly, approx, matrices, ingest, trends, review]

PUBLISHERS = {
    "integration_by_name": lambda s, a: publish.publish_integration_by_name(s, a.data_dir, a.out_dir),
    "integration_by_id": lambda s, a: publish.publish_integration_by_id(s, a.data_dir, a.out_dir, a.as_of),
    "organize": lambda s, a: publish.publish_organize(s, a.data_dir, a.out_dir),
    "summary": lambda s, a: publish.publish_summary(s, a.data_dir, a.out_dir, a.period, a.as_of),
    "summary_from_exports": lambda s, a: publish.publish_summary_from_exports(s, a.exports, a.data_dir, a.out_dir, a.period, a.as_of),
    "feedback_from_exports": lambda s, a: publish.publish_feedback_from_exports(s, a.exports, a.data_dir, a.out_dir, a.period, a.as_of),
    "feedback": lambda s, a: publish.publish_feedback(s, a.data_dir, a.out_dir, a.period, a.as_of),
    "weekly_feedback": lambda s, a: publish.publish_weekly_feedback(s, a.data_dir, a.out_dir, a.week_id, a.as_of),
    "adjusted_rates": lambda s, a: publish.publish_adjusted_rates(s, a.data_dir, a.out_dir),
    "merge_exports": lambda s, a: publish.publish_merged_exports(s, a.data_dir, a.out_dir),
}


def available_jobs() -> dict:
    """Every public (spark, data_dir) query function of the jobs modules, by name."""
    jobs = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="drillscope", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the available queries")
    run = sub.add_parser("run", help="run one query")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("--out", help="write the result here instead of showing it")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    run.add_argument("--show", type=int, default=20)
    pub = sub.add_parser("publish", help="compute and write a job's published outputs")
    pub.add_argument("what", choices=sorted(PUBLISHERS))
    pub.add_argument("data_dir")
    pub.add_argument("out_dir")
    pub.add_argument("--period", default="")
    pub.add_argument("--exports", help="folder of raw CSV exports, for the outputs made from one")
    pub.add_argument("--as-of", dest="as_of")
    pub.add_argument("--week-id", dest="week_id", type=int, default=1)
    for p in (run, pub):
        p.add_argument("--master", default=None, help="Spark master (default: the environment's)")
    args = parser.parse_args(argv)

    jobs = available_jobs()
    if args.command == "list":
        for name in sorted(jobs):
            doc = (inspect.getdoc(jobs[name]) or "").splitlines()
            print(f"{name:28s} {doc[0] if doc else ''}")
        return 0

    from pyspark.sql import SparkSession

    from drillscope.session import RECOMMENDED_CONF

    builder = SparkSession.builder.appName(f"drillscope-{args.command}")
    if args.master:
        builder = builder.master(args.master)
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    if args.command == "publish":
        PUBLISHERS[args.what](spark, args)
        return 0
    if args.job not in jobs:
        print(f"unknown query {args.job!r}; try 'list'", file=sys.stderr)
        return 2
    df = jobs[args.job](spark, args.data_dir)
    if args.out:
        df.write.format(args.format).option("header", "true").save(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
