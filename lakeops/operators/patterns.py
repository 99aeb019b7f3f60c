"""Patterns over time: jobs that fail together, and days on which usage moves to a new level."""

from __future__ import annotations

from bisect import insort
from decimal import Decimal
from math import log

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeops.functions.rates import exact_sum_decimal
from lakeops.operators.jobs import UNSUCCESSFUL
from lakeops.operators.timeline import HOUR, slice_of
from lakeops.session import shared_dir


def failing_hours(runs: DataFrame) -> DataFrame:
    """Distinct UTC hours (since 1970) in which each job has an unsuccessful run."""
    return runs.filter(F.col("result_state").isin(*UNSUCCESSFUL)).select(
        "job_id", slice_of(F.unix_micros(F.coalesce("end_time", "start_time")), HOUR).alias("hour")).distinct()


def co_failing(runs: DataFrame, min_hours: int = 2, share: float = 0.1) -> DataFrame:
    """Groups of jobs that fail within the same hours, of any size.

    A group counts if its jobs share ``min_hours`` hours and ``share`` of the failing hours of each. A pair that has
    to share h hours also shares one outside the h - 1 most crowded hours of either job, so only hours outside
    those propose pairs, and an outage that fails very many jobs at once proposes none. Larger groups grow from
    those one job smaller. Each carries the hours its jobs have in common, at most as many as the time covered has.
    """
    spark = runs.sparkSession
    shared_dir(spark)
    least = F.greatest(F.lit(min_hours), F.ceil(F.col("most") * F.lit(Decimal(str(share))))).cast("int")
    hours = failing_hours(runs)
    crowd = hours.groupBy("hour").agg(F.count("*").alias("crowd"))
    jobs = hours.join(crowd, "hour").groupBy("job_id").agg(F.sort_array(F.collect_list(F.struct("crowd", "hour")))["hour"].alias("hours"))
    jobs = jobs.withColumn("most", F.size("hours")).filter(F.col("most") >= min_hours).checkpoint()
    quiet = jobs.select("job_id", F.explode(F.slice("hours", F.lit(1), F.col("most") - least + 1)).alias("hour"))
    pairs = quiet.join(quiet.withColumnRenamed("job_id", "last"), "hour").filter("job_id < last").select("job_id", "last").distinct()
    one = lambda name: jobs.select(F.col("job_id").alias(name), F.struct("hours", "most").alias(f"_{name}"))
    grown = pairs.join(one("job_id"), "job_id").join(one("last"), "last").select(
        F.array("job_id", "last").alias("jobs"), F.array_intersect("_job_id.hours", "_last.hours").alias("hours"),
        F.greatest("_job_id.most", "_last.most").alias("most"))
    found = None
    while True:
        groups = grown.filter(F.size("hours") >= least).checkpoint()
        found = groups if found is None else found.unionAll(groups)
        if groups.isEmpty():
            break
        a = groups.withColumn("first", F.slice("jobs", F.lit(1), F.size("jobs") - 1))
        b = a.select("first", F.element_at("jobs", -1).alias("last"), F.col("hours").alias("_hours"), F.col("most").alias("_most"))
        grown = a.join(b, "first").filter(F.element_at("jobs", -1) < F.col("last")).select(
            F.concat("jobs", F.array("last")).alias("jobs"), F.array_intersect("hours", "_hours").alias("hours"), F.greatest("most", "_most").alias("most"))
    return found.select("jobs", F.size("hours").cast("long").alias("hours_together"), (F.size("hours") / F.col("most")).alias("lowest_share"))


def cut(days: list[int], least: int = 7) -> list[int]:
    """Where to cut a daily series so that distances from the stretches' medians and the price of cuts add up to least.

    A cut costs ln(number of days) times the mean change from day to day. Stretches have ``least`` days or more. Of
    equally good results the one with the fewest cuts counts, then the one that cuts earliest.
    """
    n = len(days)
    if n < 2 * least:
        return []
    price = log(n) * sum(abs(b - a) for a, b in zip(days, days[1:])) / (n - 1)
    # For each start, from the last to the first: total distance, number of cuts and end of the first stretch.
    best: dict[int, tuple[int, int, int]] = {n: (0, -1, n)}
    for start in range(n - least, -1, -1):
        seen: list[int] = []
        apart, choices = 0, []
        for end in range(start + 1, n + 1):
            x, half = days[end - 1], len(seen) // 2
            if seen:
                # A new day adds its distance from the median, or from the nearer of two middle values.
                low, high = (seen[half], seen[half]) if len(seen) % 2 else (seen[half - 1], seen[half])
                apart += max(0, low - x, x - high)
            insort(seen, x)
            if end - start >= least and end in best:
                rest, cuts, _ = best[end]
                choices.append((apart + rest + (cuts + 1) * price, cuts + 1, end, apart + rest))
        if choices:
            _, cuts, end, total = min(choices)
            best[start] = total, cuts, end
    cuts, at = [], best[0][2]
    while at < n:
        cuts.append(at)
        at = best[at][2]
    return cuts


def change_points(usage: DataFrame, least: int = 7) -> DataFrame:
    """Days on which a workspace's compute usage moves to another level and stays there for ``least`` days or more.

    Usage is added up by day first, so a workspace is as many values as it has days.
    """
    daily = (usage.filter(F.col("usage_type") == "COMPUTE").dropDuplicates(["record_id"]).groupBy("workspace_id", "usage_date")
             .agg((F.coalesce(exact_sum_decimal("usage_quantity"), F.lit(0)) * 1_000_000).cast("decimal(38,0)").cast("string").alias("millionths")))

    def levels(own: pd.DataFrame) -> pd.DataFrame:
        series = pd.Series([int(x) for x in own["millionths"]], index=pd.to_datetime(own["usage_date"]), dtype=object)
        series = series.reindex(pd.date_range(series.index.min(), series.index.max()), fill_value=0)
        cuts = cut(series.tolist(), least)
        edges = [0, *cuts, len(series)]
        medians = [float(series.iloc[a:b].astype(float).median()) / 1e6 for a, b in zip(edges, edges[1:])]
        return pd.DataFrame({"workspace_id": own["workspace_id"].iloc[0], "change_date": pd.Series([series.index[c].date() for c in cuts], dtype=object),
                             "level_before": medians[:-1], "level_after": medians[1:]})

    return daily.groupBy("workspace_id").applyInPandas(levels, "workspace_id bigint, change_date date, level_before double, level_after double")


# Pairs of jobs by the plain definition; larger groups need a level each.
CO_FAILING_PAIRS_SQL = """
WITH hours AS (
  SELECT DISTINCT job_id, epoch_us(coalesce(end_time, start_time)) // 3600000000 AS hour FROM job_runs
  WHERE result_state IN ('FAILED', 'TIMEDOUT', 'CANCELED')
), jobs AS (SELECT job_id, count(*) AS n FROM hours GROUP BY job_id),
pairs AS (
  SELECT a.job_id AS a, b.job_id AS b, count(*) AS together
  FROM hours a JOIN hours b ON a.hour = b.hour AND a.job_id < b.job_id GROUP BY ALL
)
SELECT [a, b] AS jobs, together AS hours_together, together / greatest(x.n, y.n) AS lowest_share
FROM pairs JOIN jobs x ON x.job_id = a JOIN jobs y ON y.job_id = b
WHERE together >= 2 AND together * 10 >= greatest(x.n, y.n)
"""
