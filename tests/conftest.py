"""Shared fixtures: one local Spark session, DuckDB views over the same tables."""

from __future__ import annotations

import math
import os
import tempfile
from collections import Counter
from datetime import date, datetime, timezone

import duckdb
import pytest

from lakeops.session import build_session

TABLES = ["raw_events", "billing_usage", "job_runs", "workspaces", "inventory_exports", "cluster_history",
          "job_cluster_hours"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("lakeops-tests", master="local[8]", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
    })
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="lakeops-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_small() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def sf_tiny() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


def duck_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, date):
        return ("d", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", round(v, 6))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return ("m", tuple(sorted((k, _norm(x)) for k, x in v.items())))
    if hasattr(v, "__int__") and not isinstance(v, (bool, int, str)):
        return ("f", round(float(v), 6))
    if isinstance(v, int) and not isinstance(v, bool):
        return ("f", round(float(v), 6))
    return v


def assert_same_rows(spark_df, duck_rel, columns=None, ordered=False):
    """Compare a Spark result with a DuckDB result as multisets (or lists when ordered)."""
    cols = columns or spark_df.columns
    left = [tuple(_norm(r[c]) for c in cols) for r in spark_df.select(*cols).collect()]
    names = [d[0] for d in duck_rel.description]
    idx = [names.index(c) for c in cols]
    right = [tuple(_norm(row[i]) for i in idx) for row in duck_rel.fetchall()]
    if ordered:
        assert left == right
    else:
        lc, rc = Counter(left), Counter(right)
        only_left = list((lc - rc).elements())[:5]
        only_right = list((rc - lc).elements())[:5]
        assert lc == rc, f"spark-only {only_left} duckdb-only {only_right} ({len(left)} vs {len(right)} rows)"
