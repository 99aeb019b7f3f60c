"""Jobs that fail together and changes of level, against plain versions on made-up rows and over the tables."""

from __future__ import annotations

import datetime as dt
import random
from itertools import combinations
from math import log
from statistics import median

import pytest
from pyspark.sql import functions as F

from lakeops.operators import patterns
from lakeops.operators.medallion import gold_from_silver
from lakeops.plans import reports
from tests.conftest import assert_same_rows, duck_over


def test_groups_of_any_size_equal_brute_force(spark):
    """Some jobs fail in waves, one hour fails nearly all, and one job fails most of the time."""
    r = random.Random(11)
    hours = {j: {h for h in range(40) if r.random() < 0.12} | ({3, 9, 17} if j < 5 else set()) | ({20} if j % 9 else set()) for j in range(30)}
    hours[29] = set(range(40))
    rows = [(j, "FAILED", h) for j, own in hours.items() for h in own for _ in range(2)] + [(50, "SUCCESS", 3), (51, None, 3)]
    runs = spark.createDataFrame(rows, "job_id long, result_state string, h long").withColumn("start_time", F.timestamp_seconds(F.col("h") * 3600 + 59)) \
        .withColumn("end_time", F.lit(None).cast("timestamp"))
    expected, level = {}, [(j,) for j in hours]
    while level:
        level = [(*g, j) for g in level for j in hours if j > g[-1]]
        kept = []
        for g in level:
            together, most = len(set.intersection(*(hours[j] for j in g))), max(len(hours[j]) for j in g)
            if together >= 2 and together * 4 >= most:
                expected[g] = (together, together / most)
                kept.append(g)
        level = kept
    got = {tuple(x["jobs"]): (x["hours_together"], x["lowest_share"]) for x in patterns.co_failing(runs, 2, 0.25).collect()}
    assert got == expected and max(map(len, got)) >= 4
    assert patterns.co_failing(runs.limit(0)).count() == 0


def test_pairs_over_the_tables(spark, sf_small):
    folder = sf_small.replace("sf0.01", "sf0.1")
    got = reports.co_failing_jobs(spark, folder).filter(F.size("jobs") == 2)
    assert got.count() > 0
    assert_same_rows(got, duck_over(folder).sql(patterns.CO_FAILING_PAIRS_SQL))


def best_cuts(days, least):
    """Every way to cut the series, judged by the definition."""
    n = len(days)
    price = log(n) * sum(abs(a - b) for a, b in zip(days, days[1:])) / (n - 1)
    ways = []
    for k in range(n // least):
        for cuts in combinations(range(least, n), k):
            edges = [0, *cuts, n]
            if all(b - a >= least for a, b in zip(edges, edges[1:])):
                ways.append((sum(sum(abs(x - median(days[a:b])) for x in days[a:b]) for a, b in zip(edges, edges[1:])) + k * price, k, cuts))
    return list(min(ways)[2])


def test_cuts_equal_every_way_to_cut():
    r = random.Random(12)
    found = 0
    for n in range(6, 17):
        for _ in range(12):
            days = [r.choice([0, 1, 2]) * 2 + 20 * (i >= r.choice([4, 5, 9])) for i in range(n)]
            found += len(patterns.cut(days, 3))
            assert patterns.cut(days, 3) == best_cuts(days, 3), days
    assert found > 50
    assert patterns.cut([5] * 20 + [900] + [5] * 20) == [] and patterns.cut([5] * 20 + [9] * 20) == [20]


def test_levels_of_planted_shifts(spark):
    day = lambda n: dt.date(2024, 9, 1) + dt.timedelta(days=n)
    rows = [(f"{w}-{n}-{h}", w, day(n), "COMPUTE", q) for w in (1, 2) for n in range(40) for h in range(2)
            for q in [(5.0 if n < 25 else 12.0) if w == 1 else (800.0 if n == 13 else 6.0)] if n % 40 != 7] + [("x", 1, day(3), "STORAGE", 1e9), ("y", 1, day(3), "COMPUTE", None)]
    usage = spark.createDataFrame(rows + rows[:9], "record_id string, workspace_id long, usage_date date, usage_type string, usage_quantity double")
    assert [tuple(r) for r in patterns.change_points(usage).collect()] == [(1, day(25), 10.0, 24.0)]
    assert patterns.change_points(usage.limit(0)).count() == 0


@pytest.mark.parametrize("stray", [dt.date(2031, 1, 1), dt.date(1970, 1, 1)])
def test_a_stray_date_moves_no_report(spark, stray):
    usage = spark.range(3000).select(F.date_add(F.lit(dt.date(2024, 9, 1)), (F.col("id") % 50).cast("int")).alias("usage_date"))
    more = spark.createDataFrame([(stray,), (None,)], "usage_date date")
    assert reports.usage_end_date(usage.unionAll(more)) == reports.usage_end_date(usage) == dt.date(2024, 10, 21)
