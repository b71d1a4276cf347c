"""Queries without expected-result SQL, checked against brute-force computations in Python."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from drillscope.jobs import approx, feedback, identity, trends
from drillscope.plans import pipelines
from drillscope.sources import tables

WS = "".join(chr(i) for i in range(0x110000) if chr(i).isspace())


def _squash(s):
    return None if s is None else "".join(ch for ch in s if ch not in WS and ch not in "_＿")


def _attempts(data_dir):
    return pq.read_table(f"{data_dir}/drill_attempts.parquet").to_pylist()


def test_identity_components_match_union_find(spark, sf_small):
    rows = _attempts(sf_small)
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in rows:
        n, i = _squash(r["name"]), (r["learner_id"][:6] if r["learner_id"] is not None else None)
        if n is not None:
            find(("name", n))
        if i is not None:
            find(("id", i))
        if n is not None and i is not None:
            a, b = find(("name", n)), find(("id", i))
            if a != b:
                parent[a] = b
    groups = defaultdict(list)
    for node in list(parent):
        groups[find(node)].append(node)
    want = {}
    for members in groups.values():
        ids = sorted(v for k, v in members if k == "id")
        label = ids[0] if ids else "name:" + sorted(v for k, v in members if k == "name")[0]
        for k, v in members:
            want[(k, v)] = label
    got = {(r["node_kind"], r["node"]): r["component"] for r in identity.identity_components(spark, sf_small).collect()}
    assert got == want


def test_approx_distinct_learners_within_bounds(spark, sf_medium):
    approx_rows = approx.approx_distinct_learners(spark, sf_medium).collect()
    daily = pipelines.integrate_by_id(tables.attempts(spark, sf_medium))
    from drillscope.operators.weekly import assign_weeks

    exact = {(r["week_id"], r["subject"]): r["n"] for r in assign_weeks(daily, tables.report_weeks(spark, sf_medium))
             .groupBy("week_id", "subject").agg(F.count_distinct("learner_id").alias("n")).collect()}
    assert len(approx_rows) == len(exact)
    for r in approx_rows:
        e = exact[(r["week_id"], r["subject"])]
        assert abs(r["learners_approx"] - e) <= (1 if e < 20 else 0.05 * e)


def test_approx_rate_quantiles_rank_bounds(spark, sf_medium):
    scores = defaultdict(list)
    for r in feedback._compared(spark, sf_medium).where("questions > 0").collect():
        scores[r["subject"]].append(r["score"])
    for r in approx.approx_rate_quantiles(spark, sf_medium).collect():
        vals = sorted(scores[r["subject"]])
        n = len(vals)
        assert r["learners"] == n
        for q in (0.1, 0.25, 0.5, 0.75, 0.9):
            v = r[f"p{int(q * 100)}"]
            assert v in vals
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_approx_heavy_learners(spark, sf_medium):
    counts = Counter(r["learner_id"][:6] for r in _attempts(sf_medium) if r["learner_id"] is not None)
    total = sum(counts.values())
    got = {r["id_prefix"]: r for r in approx.approx_heavy_learners(spark, sf_medium).collect()}
    for k, n in counts.items():
        if n / total >= 0.01:
            assert k in got and abs(got[k]["est_rows"] - n) <= 0.001 * total
    assert all(counts[k] / total >= 0.005 for k in got)
    assert "P00000" in got


def test_weekly_run_equals_single_week_run(spark, sf_medium):
    weeks = tables.report_weeks(spark, sf_medium)
    attempts = tables.attempts(spark, sf_medium)
    excluded = tables.excluded_learners(spark, sf_medium)
    all_weeks = pipelines.weekly_feedback_run(attempts, excluded, weeks)
    busiest = (attempts.select(F.substring_index("source_file", "/", 1).alias("folder"))
               .groupBy("folder").count().orderBy(F.desc("count"), "folder").first()["folder"])
    week = weeks.where(F.col("folder") == busiest).first()
    alone = pipelines.learner_feedback(
        pipelines.integrate_by_name(attempts.where(F.col("source_file").startswith(week["folder"] + "/"))), excluded)
    got = sorted(tuple(r)[2:] for r in all_weeks.where(F.col("week_id") == week["week_id"]).collect())
    want = sorted(tuple(r) for r in alone.collect())
    assert got == want and len(got) > 0


def test_learner_streaks_match_python_runs(spark, sf_medium):
    from drillscope.jobs.weekly import _weekly_daily

    weeks = defaultdict(set)
    for r in _weekly_daily(spark, sf_medium).select("learner_id", "week_id").distinct().collect():
        weeks[r["learner_id"]].add(r["week_id"])
    latest = max(w for ws in weeks.values() for w in ws)
    got = {r["learner_id"]: r for r in trends.learner_streaks(spark, sf_medium).collect()}
    assert set(got) == set(weeks)
    for learner, ws in weeks.items():
        longest = run = 0
        prev = None
        for w in sorted(ws):
            run = run + 1 if prev is not None and w == prev + 1 else 1
            longest = max(longest, run)
            prev = w
        current = 0
        w = latest
        while w in ws:
            current += 1
            w -= 1
        assert (got[learner]["longest_run"], got[learner]["current_run"]) == (longest, current)


def test_components_on_a_long_chain(spark):
    from drillscope.operators.graph import identity_components

    # A made-up chain name0 - id0 - name1 - id1 - ... of 40 links, plus one isolated name.
    pairs = [(f"n{i:03d}", f"P{i:05d}") for i in range(40)] + [(f"n{i + 1:03d}", f"P{i:05d}") for i in range(39)]
    pairs.append(("lonely", None))
    rows = spark.createDataFrame(pairs, "sname string, pfx string")
    got = {(r["node_kind"], r["node"]): r["component"] for r in identity_components(rows).collect()}
    assert got[("name", "lonely")] == "name:lonely"
    assert {v for k, v in got.items() if k[1] != "lonely"} == {"P00000"}
