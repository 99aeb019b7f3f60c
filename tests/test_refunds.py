"""Refunds against a ledger that is read row by row."""

from __future__ import annotations

import random
from collections import defaultdict, deque
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lakeops.operators import refunds, timeline
from lakeops.plans import reports


def ledger(rows):
    """(refund, purchase or None) -> amount, from rows (user, id, time, type, amount)."""
    taken, open_purchases = {}, defaultdict(deque)
    for user, event, _, kind, amount in sorted(rows, key=lambda r: (r[2], r[1])):
        left = Decimal(str(round(amount, 2)))
        if kind == "purchase" and left > 0:
            open_purchases[user].append([event, left])
        elif kind == "refund" and left:
            left, mine = abs(left), open_purchases[user]
            while left and mine:
                part = min(left, mine[0][1])
                taken[event, mine[0][0]] = float(part)
                left -= part
                mine[0][1] -= part
                if not mine[0][1]:
                    mine.popleft()
            if left:
                taken[event, None] = float(left)
    return taken


@pytest.mark.parametrize("stretch", [1_000_000, 30])
def test_matching_equals_a_ledger(spark, monkeypatch, stretch):
    """Few users with many events, among them one amount far above all others; lines of money cut anywhere."""
    monkeypatch.setattr(refunds, "STRETCH", stretch)
    r = random.Random(8)
    rows = [(r.choice("aab"), n, r.randint(0, 400) * 3_600_000_000, r.choice(["purchase", "refund", "refund", "other"]),
             r.choice([0.0, 0.1, -5.0, 5.0, 19.99, 20.0, 70.5])) for n in range(600)]
    rows += [("a", 1000, 5, "purchase", 1e15), ("a", 1001, 399 * 3_600_000_000, "refund", -1e14)] if stretch > 100 else []
    silver = spark.createDataFrame(rows, "user_id string, id long, t long, event_type string, amount double") \
        .withColumn("event_ts", F.timestamp_micros("t")).repartition(4)
    got = {(x["refund_id"], x["purchase_id"]): x["refunded_amount"] for x in refunds.match_refunds(silver).collect()}
    assert got == ledger(rows) and any(p is None for _, p in got)
    assert refunds.match_refunds(silver.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_matching_over_the_feed(spark, request, folder):
    folder = request.getfixturevalue(folder)
    silver = reports.silver(spark, folder).filter("id is not null and event_ts is not null").select(
        "user_id", "id", F.unix_micros("event_ts"), "event_type", "amount")
    got = {(x["refund_id"], x["purchase_id"]): x["refunded_amount"] for x in reports.refund_matching(spark, folder).collect()}
    assert got == ledger(map(tuple, silver.collect()))


def test_state_in_force_across_slices(spark):
    r = random.Random(9)
    states = [(r.choice("ab"), r.randint(-50, 50), n) for n in range(12)]
    rows = [(r.choice("abc"), r.randint(-60, 90), n) for n in range(200)]
    got = timeline.in_force(spark.createDataFrame(rows, "k string, at long, n long"),
                            spark.createDataFrame(states, "k string, at long, state long"), ["k"], width=10)
    latest = lambda k, at: max(((a, s) for key, a, s in states if key == k and a <= at), default=(0, None))[1]
    assert {(x["n"], x["state"]) for x in got.collect()} == {(n, latest(k, at)) for k, at, n in rows}


def test_overlaps_are_found_once(spark):
    r = random.Random(10)
    spans = lambda n: [(r.choice("ab"), i, b, b + r.randint(0, 40)) for i in range(n) for b in [r.randint(-50, 50)]]
    left, right = spans(40), spans(40)
    frame = lambda rows, name: spark.createDataFrame(rows, f"k string, {name} long, begin long, end long")
    got = [tuple(x) for x in timeline.overlaps(frame(left, "l"), frame(right, "r"), ["k"], width=7).select("l", "r", "overlap").collect()]
    assert sorted(got) == sorted((i, j, min(d, f) - max(b, e)) for k, i, b, d in left for q, j, e, f in right if k == q and min(d, f) > max(b, e))
