"""Results do not depend on the session time zone."""

from __future__ import annotations

import pytest

from lakeops.operators import medallion as M
from lakeops.plans import reports as R
from lakeops.sources import tables

JOBS = {
    "gold": lambda s, d: M.gold_from_silver(M.silver_from_bronze(tables.raw_events(s, d)), "r"),
    "late_arrivals_daily": R.late_arrivals_daily,
    "failure_patterns": R.failure_patterns,
    "job_failures": R.job_failures,
    "run_concurrency_peak": R.run_concurrency_peak,
    "weekly_cohort_retention": R.weekly_cohort_retention,
    "cost_anomalies": R.cost_anomalies,
    "top_users": R.top_users,
}


def snapshot(df):
    return sorted((tuple(str(v) for v in r) for r in df.collect()))


@pytest.mark.parametrize("name", sorted(JOBS))
def test_same_result_in_another_zone(spark, sf_small, name):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        other = JOBS[name](spark, sf_small)
        # timestamps come back as local wall-clock values; compare the instants
        other = other.select([
            (other[c].cast("long") if t == "timestamp" else other[c]).alias(c) for c, t in other.dtypes])
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        base = JOBS[name](spark, sf_small)
        base = base.select([(base[c].cast("long") if t == "timestamp" else base[c]).alias(c) for c, t in base.dtypes])
        assert snapshot(other) == snapshot(base)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
