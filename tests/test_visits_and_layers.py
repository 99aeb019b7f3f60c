"""Visits, stalled jobs, layer reconciliation and workspace health against plain sequential versions."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from lakeops.plans import audit, reports
from lakeops.sources import tables


@pytest.fixture(params=["sf_small", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_visits_equal_a_sequential_scan(spark, folder):
    events, expected = defaultdict(list), []
    for r in reports.silver(spark, folder).filter("event_ts is not null").select(
            "user_id", F.unix_micros("event_ts").alias("at"), "event_type", "amount").collect():
        events[r["user_id"]].append((r["at"], r["event_type"] == "purchase", r["amount"]))
    for user, own in events.items():
        own.sort()
        for n, (at, bought, amount) in enumerate(own):
            if n == 0 or at - own[n - 1][0] > 1_800_000_000:
                expected.append([user, at, at, 0, 0, 0.0])
            visit = expected[-1]
            visit[2:] = at, visit[3] + 1, visit[4] + bought, round(visit[5] + (amount if bought else 0), 6)
    got = [[*r[:5], round(r[5], 6)] for r in reports.user_sessions(spark, folder).select(
        "user_id", F.unix_micros("session_start"), F.unix_micros("session_end"), "events", "purchases", "purchase_amount").collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr) and got


def test_stalled_jobs_equal_a_sequential_scan(spark, folder):
    runs, starts = tables.job_runs(spark, folder), defaultdict(dict)
    now = reports.runs_end_instant(runs).timestamp() * 1e6
    for r in runs.filter("start_time is not null").select("job_id", "run_id", F.unix_micros("start_time").alias("at")).collect():
        known = starts[r["job_id"]]
        known[r["run_id"]] = min(r["at"], known.get(r["run_id"], r["at"]))
    expected = {}
    for job, own in starts.items():
        at = sorted(own.values())
        gaps = sorted(b - a for a, b in zip(at, at[1:]))
        if job is not None and len(at) >= 10 and now - at[-1] > 3 * gaps[(len(gaps) - 1) // 2]:
            expected[job] = (len(at), at[-1])
    got = reports.stalled_jobs(spark, folder).select("job_id", "runs", F.unix_micros("last_start")).collect()
    assert {r[0]: (r[1], r[2]) for r in got} == expected


def test_health_covers_every_workspace(spark, folder):
    got = audit.workspace_health_report(spark, folder)
    assert got.count() == tables.workspaces(spark, folder).count()
    assert got.filter("untagged_dbus is null or finished_runs < failed_runs or exit_code is null").count() == 0


def test_events_are_not_sorted_before_they_are_dealt_by_id(spark, sf_tiny):
    """A part of a file can hold many more events than a partition of the shuffle, and a sort keeps all of them in memory."""
    plan = reports.user_sessions(spark, sf_tiny)._jdf.queryExecution().executedPlan().toString()
    source = plan.split("REPARTITION_BY_COL")[1].splitlines()[1:4]
    assert any("Scan parquet" in line for line in source) and not any("Sort" in line or "Window" in line for line in source), source
