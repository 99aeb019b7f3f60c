"""Edge rows made up for the tests: look-back bounds, ties at the limit, null tag maps, short runs."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from lakeops.operators import jobs as J
from lakeops.sources.tables import JOB_RUNS_SCHEMA

AS_OF = dt.date(2024, 11, 1)
T = dt.datetime(2024, 10, 20, tzinfo=dt.timezone.utc)


def usage_row(rid, day, qty, user="alice", cluster="c1", tags=None, usage_type="COMPUTE", ws=1):
    return (rid, ws, "STD_JOBS_COMPUTE", usage_type, "DBU", T, T, day, qty,
            {"cluster_id": cluster, "job_id": None, "user_name": user, "custom_tags": tags})


def test_whole_minute_durations(spark):
    def run(rid, seconds):
        end = None if seconds is None else T + dt.timedelta(seconds=seconds)
        return (1, 7, "job", rid, "TERMINATED", "FAILED", T, end, "boom", "c1")
    runs = spark.createDataFrame([run(1, 59), run(2, 80), run(3, -80), run(4, None)], JOB_RUNS_SCHEMA)
    got = {r["run_id"]: r["duration_minutes"] for r in J.job_failures(runs, AS_OF, 30).collect()}
    assert got == {1: 0, 2: 1, 3: -1, 4: None}


def test_current_run_prefers_finished_then_running(spark):
    def row(state, result, hours):
        return (1, 7, "job", 1, state, result, T + dt.timedelta(hours=hours), None, None, None)
    runs = spark.createDataFrame([row("PENDING", None, 3), row("RUNNING", None, 2), row("PENDING", None, 1)],
                                 JOB_RUNS_SCHEMA)
    assert J.current_runs(runs).first()["run_state"] == "RUNNING"
    finished = spark.createDataFrame([row("TERMINATED", "SUCCESS", 0)], JOB_RUNS_SCHEMA)
    assert J.current_runs(runs.unionByName(finished)).first()["result_state"] == "SUCCESS"


def test_signature_masks_ids_and_quotes(spark):
    df = spark.createDataFrame([("  Table `db`.`t_42` not found in 'x y'  after 12 tries\nstack line 3",)],
                               "m string")
    assert df.select(J.error_signature(F.col("m"))).first()[0] == "Table ?.? not found in ? after # tries"


def test_nearest_rank_on_a_hot_key(spark):
    import math
    import random
    rng = random.Random(5)
    rows = [(1, float(rng.randint(0, 500))) for _ in range(5000)] + [(2, float(v)) for v in range(7)] + [(3, None)]
    df = spark.createDataFrame(rows, "k long, v double").repartition(16)
    got = {r["k"]: r for r in J.nearest_rank(df, "k", "v", {"p50": 0.5, "p95": 0.95, "p1": 0.01}).collect()}
    for k in (1, 2):
        values = sorted(v for kk, v in rows if kk == k)
        for name, q in (("p50", 0.5), ("p95", 0.95), ("p1", 0.01)):
            assert got[k][name] == values[max(1, math.ceil(q * len(values))) - 1]
    assert 3 not in got


def test_ranks_of_short_and_negative_times(spark):
    """A busy job: all values lie under a minute, many are equal, and some runs end before they start."""
    import math
    import random
    rng = random.Random(6)
    values = [rng.choice([0.25, 0.0, -0.5, rng.random(), -rng.random() * 40, rng.random() * 1e-4]) for _ in range(6000)]
    df = spark.createDataFrame([(None, v) for v in values], "k long, v double").repartition(16).fillna(1, "k")
    asked = {"low": 0.0001, "p10": 0.1, "p50": 0.5, "p77": 0.77, "top": 1.0}
    (got,) = J.nearest_rank(df, "k", "v", asked).collect()
    for name, q in asked.items():
        assert got[name] == sorted(values)[max(1, math.ceil(q * len(values))) - 1]


def test_concurrency_of_a_busy_day_matches_a_sweep(spark):
    """Runs that touch, cross minutes and cross midnight; ends come before starts at the same instant."""
    import random
    rng = random.Random(8)
    rows = []
    for i in range(3000):
        start = T + dt.timedelta(hours=23, seconds=rng.randint(0, 7200))
        rows.append((1, 1, "j", i, "TERMINATED", "SUCCESS", start, start + dt.timedelta(seconds=rng.choice([0, 1, 30, 60, 900])), None, None))
    got = {r["day"]: r["peak"] for r in J.concurrency_peak(spark.createDataFrame(rows, JOB_RUNS_SCHEMA)).collect()}
    midnight = T + dt.timedelta(days=1)
    for day, lo, hi in ((T.date(), T, midnight), (midnight.date(), midnight, midnight + dt.timedelta(days=1))):
        changes = sorted(c for r in rows if r[6] < r[7] and r[6] < hi and r[7] > lo for c in ((max(r[6], lo), 1), (min(r[7], hi), -1)))
        running = peak = 0
        for _, delta in changes:
            running += delta
            peak = max(peak, running)
        assert got[day] == peak


def test_streaks_split_across_slices_match_a_sequential_scan(spark):
    import random
    rng = random.Random(11)
    rows, states = [], {}
    for job, n in ((1, 3000), (2, 40), (3, 1)):
        seq = [rng.random() < (0.7 if job == 1 else 0.3) for _ in range(n)]
        states[job] = seq
        for i, failed in enumerate(seq):
            rows.append((1, job, "j", job * 100000 + i, "TERMINATED", "FAILED" if failed else "SUCCESS",
                         T + dt.timedelta(minutes=i), T + dt.timedelta(minutes=i, seconds=30), None, None))
    runs = spark.createDataFrame(rows, JOB_RUNS_SCHEMA).repartition(7)
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        got = {r["job_id"]: (r["longest_streak"], r["current_streak"]) for r in J.failure_streaks(runs).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    for job, seq in states.items():
        best = cur = 0
        for failed in seq:
            cur = cur + 1 if failed else 0
            best = max(best, cur)
        assert got[job] == (best, cur)
