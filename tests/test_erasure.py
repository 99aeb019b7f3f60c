"""Erasing users leaves the layers as if their events had never arrived. Users and events are made up."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from lakeops.plans import erasure
from lakeops.session import fresh_dir, local_path
from lakeops.sources import tables

USERS = ["u1001", "nobody", " u1002"]


def contents(df):
    return sorted(map(tuple, df.collect()), key=repr)


def named(spark, users):
    return spark.createDataFrame([(u,) for u in users], "user_id string")


SOME = [(1, "u1", "purchase", 5.0, "2024-09-01T10:00:00Z", 1), (1, "u1001", "purchase", 7.0, "2024-09-02T10:00:00Z", 2),  # the older version returns
        (2, "u1001", "refund", -1.0, "2024-09-03T10:00:00Z", 3), (2, "u1001", "refund", -1.0, "2024-09-03T10:00:00Z", 3),
        (30, "u1001", "purchase", 2.0, "2024-09-04T10:00:00Z", 4),  # alone in its bucket
        (40, "u2", "purchase", 3.0, "2024-09-05T10:00:00Z", 5), (None, "u1001", "purchase", 3.0, None, 6), (None, "u3", "purchase", 4.0, "?", 5)]


def landed(spark):
    raw = spark.createDataFrame(SOME, "id long, user_id string, event_type string, amount double, ts string, t long") \
        .withColumn("received_at", F.timestamp_seconds("t")).drop("t")
    base = fresh_dir(spark, "erasure-test")
    erasure.land(spark, base, raw, id_range=10)
    return raw, base


def test_an_erasure_keeps_no_copy_of_the_layers(spark):
    """Only the list of touched buckets is checkpointed."""
    _, base = landed(spark)
    folder = os.path.dirname(local_path(base))
    before = set(os.listdir(folder))
    erasure.erase_users(spark, base, named(spark, USERS), "a")
    assert len(set(os.listdir(folder)) - before) == 1
