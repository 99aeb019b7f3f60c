"""The bronze/silver/gold job: known answers, oracles and storage behaviour."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakeops.operators import medallion as M

T0 = dt.datetime(2024, 10, 1, 12, 0, tzinfo=dt.timezone.utc)

# Made-up events of a small shop: three purchases (200.0), two refunds (-50.0) and a page view.
SEED = [
    (11, "ada", "purchase", 120.0, "2024-10-03T08:15:00Z", T0),
    (12, "ada", "refund", -30.0, "2024-10-03T09:40:30Z", T0),
    (13, "ben", "purchase", 60.0, "2024-10-03T11:02:00Z", T0),
    (14, "cho", "purchase", 20.0, "2024-10-03T17:55:10Z", T0),
    (15, "cho", "refund", -20.0, "2024-10-03T18:00:00Z", T0),
    (16, "ben", "page_view", 0.0, "2024-10-03T23:59:59Z", T0),
]
SCHEMA = "id long, user_id string, event_type string, amount double, ts string, received_at timestamp"


def test_dedup_latest_version_and_null_amount(spark):
    later = T0 + dt.timedelta(hours=1)
    rows = [
        (1, "u1", "purchase", 10.0, "2024-10-01T12:00:00Z", T0),
        (1, "u1", "purchase", None, "2024-10-01T12:00:00Z", later),   # winner lacks amount: id vanishes
        (2, "u2", "purchase", 5.0, "2024-10-01T23:30:00-05:00", T0),  # offset ignored for the date
        (None, "u3", "refund", -1.0, "not-a-time", T0),
        (None, "u3", "refund", -2.0, "2024-10-02 01:00:00", T0),      # null ids form one group
        (3, "u4", "purchase", 0.0, "2024-10-02T00:00:00.5Z", T0),
    ]
    silver = M.silver_from_bronze(spark.createDataFrame(rows, SCHEMA)).collect()
    by_id = {r["id"]: r for r in silver}
    assert 1 not in by_id
    assert by_id[2]["event_date"] == dt.date(2024, 10, 1)
    assert by_id[None]["amount"] == -2.0 and by_id[None]["event_date"] == dt.date(2024, 10, 2)
    assert by_id[3]["amount"] == 0.0
    assert len(silver) == 3


def test_unparseable_time_keeps_row(spark):
    rows = [(1, "u1", "purchase", 1.0, "2024-02-30T00:00:00Z", T0), (2, "u1", "purchase", 1.0, None, T0)]
    silver = M.silver_from_bronze(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(silver) == 2 and all(r["event_date"] is None and r["event_ts"] is None for r in silver)


def test_time_followed_by_a_newline_is_not_a_time(spark):
    from lakeops.functions.timeparse import iso_instant
    got = spark.createDataFrame([("2024-10-01T12:00:00Z",), ("2024-10-01T12:00:00Z\n",), ("2024-10-01 12:00:00\n",)], "ts string")
    assert [r[0] is None for r in got.select(iso_instant("ts")).collect()] == [False, True, True]
