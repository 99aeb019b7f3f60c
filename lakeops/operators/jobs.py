"""Job-run reliability, duration and cost reports over the run timeline.

The timeline holds in-flight snapshots next to final rows, and exact repeats.
``current_runs`` reduces it to one row per run: the finished row when there
is one, else RUNNING before PENDING, else the latest start.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeops.functions.rates import exact_sum_decimal
from lakeops.functions.timeparse import duration_minutes, minutes_between, utc_date
from lakeops.operators.medallion import latest_version
from lakeops.sources.inventory import INVENTORY_CLUSTERS_SQL

UNSUCCESSFUL = ("FAILED", "TIMEDOUT", "CANCELED")
RUN_COLUMNS = ["workspace_id", "job_id", "job_name", "run_id", "run_state", "result_state", "start_time",
               "end_time", "error_message", "cluster_id"]


def run_preference() -> list[Column]:
    """Order in which a run's rows are preferred (first wins); later keys only break ties."""
    return [
        F.col("result_state").isNull().asc(),
        (F.col("run_state") == "RUNNING").desc(),
        F.col("start_time").desc_nulls_last(),
        F.col("end_time").desc_nulls_last(),
        F.col("result_state").asc_nulls_last(),
        F.col("run_state").asc_nulls_last(),
        F.col("error_message").asc_nulls_last(),
        F.col("cluster_id").asc_nulls_last(),
    ]


def current_runs(runs: DataFrame) -> DataFrame:
    """One row per run_id: its finished row if any, else RUNNING before PENDING, else the latest start."""
    return latest_version(runs.select(*RUN_COLUMNS), key="run_id", order=run_preference())


def _as_instant(as_of) -> dt.datetime:
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of.replace("Z", "+00:00"))
    if isinstance(as_of, dt.date) and not isinstance(as_of, dt.datetime):
        as_of = dt.datetime(as_of.year, as_of.month, as_of.day, tzinfo=dt.timezone.utc)
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    return as_of


def lookback_runs(runs: DataFrame, as_of, days: int) -> DataFrame:
    """Runs starting at or after ``as_of - days`` (inclusive, no upper bound)."""
    since = _as_instant(as_of) - dt.timedelta(days=days)
    return runs.filter(F.col("start_time") >= F.lit(since))


def job_failures(runs: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Recent FAILED, TIMEDOUT and CANCELED rows, newest first, with whole-minute durations."""
    return (lookback_runs(runs, as_of, days)
            .filter(F.col("result_state").isin(*UNSUCCESSFUL))
            .select("job_id", "job_name", "run_id", "run_state", "result_state", "start_time", "end_time",
                    minutes_between("start_time", "end_time").alias("duration_minutes"), "error_message")
            .orderBy(F.col("start_time").desc()))


def failure_patterns(runs: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Per job name: FAILED rows in the window and distinct UTC days with a failure."""
    return (lookback_runs(runs, as_of, days).filter(F.col("result_state") == "FAILED")
            .groupBy("job_name")
            .agg(F.count(F.lit(1)).alias("failure_count"),
                 F.countDistinct(utc_date("start_time")).alias("days_with_failures"))
            .orderBy(F.col("failure_count").desc()))


def cluster_sizes(clusters: DataFrame) -> DataFrame:
    """Workers per (workspace, cluster): num_workers, else the autoscale maximum (first listing wins)."""
    return (clusters.select("workspace_id", "cluster_id", "position",
                            F.coalesce("num_workers", "autoscale_max").alias("size"))
            .groupBy("workspace_id", "cluster_id").agg(F.min_by("size", "position").alias("size")))


def wasted_compute(failures: DataFrame, sizes: DataFrame) -> DataFrame:
    """Worker-minutes of unsuccessful runs per job, with runs of unknown size or duration counted apart.

    ``failures`` are job_failures rows carrying workspace_id and cluster_id.
    """
    joined = failures.join(sizes, ["workspace_id", "cluster_id"], "left")
    known = F.col("size").isNotNull() & F.col("duration_minutes").isNotNull() & (F.col("duration_minutes") >= 0)
    return joined.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("failed_runs"),
        F.coalesce(F.sum(F.when(known, F.col("duration_minutes") * F.col("size"))), F.lit(0)).cast("long")
        .alias("worker_minutes"),
        F.count_if(~known).alias("unknown_runs"))


def finished(runs: DataFrame) -> DataFrame:
    return runs.filter(F.col("result_state").isNotNull())


def nearest_rank(df: DataFrame, key: str, value: str, quantiles: dict[str, float]) -> DataFrame:
    """Exact nearest-rank percentiles of ``value`` (minutes) per ``key``: the value at rank ceil(q x n).

    A key may hold a large share of all rows, so its values are not ranked in one task. Equal values
    are counted first. Slices then grow with the value: 60 ms wide near zero, a thousandth of the value
    further up, so a slice of times in microseconds holds few different values however many rows there are.
    A small table of slice sizes turns ranks within a slice into ranks within the key.
    NULL values are left out of both rank and count.
    """
    width = F.log1p(F.abs(F.col(value))) * 1000
    counted = (df.filter(F.col(value).isNotNull())
               .groupBy(key, value, (F.signum(value) * F.floor(width)).cast("int").alias("_slice")).agg(F.count("*").alias("_rows")))
    upto = Window.partitionBy("_slice", key).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = counted.withColumn("_local", F.sum("_rows").over(upto))
    sizes = local.groupBy("_slice", key).agg(F.sum("_rows").alias("_size"))
    before = Window.partitionBy(key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(before), F.lit(0)))
               .withColumn("_n", F.sum("_size").over(Window.partitionBy(key))))
    ranked = local.join(offsets, ["_slice", key]).withColumn("_rank", F.col("_offset") + F.col("_local"))
    # The first value whose rank reaches the one asked for.
    picks = [F.min(F.when(F.col("_rank") >= F.greatest(F.lit(1), F.ceil(F.lit(q) * F.col("_n"))), F.col(value)))
             .alias(name) for name, q in quantiles.items()]
    return ranked.groupBy(key).agg(*picks)


def stalled_jobs(runs: DataFrame, as_of: dt.datetime, factor: float = 3, min_runs: int = 10) -> DataFrame:
    """Jobs silent for longer than ``factor`` times the usual gap between their starts.

    A run starts at its earliest row; runs after ``as_of`` don't count. Gaps are taken within each UTC day
    and then between days, so a job with very many runs is not sorted in one task.
    """
    now = F.unix_micros(F.lit(as_of))
    starts = (runs.groupBy("job_id", "run_id").agg(F.min(F.unix_micros("start_time")).alias("at")).filter(F.col("at") <= now)
              .withColumn("day", F.floor(F.col("at") / F.lit(86_400_000_000))))
    within = F.lag("at").over(Window.partitionBy("job_id", "day").orderBy("at"))
    days = starts.groupBy("job_id", "day").agg(F.min("at").alias("at"), F.max("at").alias("last"))
    between = F.lag("last").over(Window.partitionBy("job_id").orderBy("day"))
    minutes = lambda before: ((F.col("at") - before) / F.lit(60_000_000)).alias("gap")
    gaps = starts.select("job_id", minutes(within)).unionByName(days.select("job_id", minutes(between)))
    typical = nearest_rank(gaps, "job_id", "gap", {"typical": 0.5}).withColumn("typical", F.round(F.col("typical") * 60_000_000))
    jobs = starts.groupBy("job_id").agg(F.count("*").alias("runs"), F.max("at").alias("last")).filter(F.col("runs") >= min_runs)
    silent = now - F.col("last")
    return jobs.join(typical, "job_id").filter(silent > F.lit(factor) * F.col("typical")).select(
        "job_id", "runs", F.timestamp_micros("last").alias("last_start"),
        (F.col("typical") / 3.6e9).alias("typical_gap_hours"), (silent / 3.6e9).alias("silent_hours"))


def reliability_scorecard(runs: DataFrame) -> DataFrame:
    """Per job: finished runs, successes, success rate and exact nearest-rank p50/p95 minutes."""
    done = finished(current_runs(runs)).withColumn(
        "_minutes", F.when(F.col("end_time").isNotNull(), duration_minutes("start_time", "end_time")))
    counts = done.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("result_state") == "SUCCESS").alias("successes"))
    pct = nearest_rank(done, "job_id", "_minutes", {"p50_minutes": 0.5, "p95_minutes": 0.95})
    return (counts.join(pct, "job_id", "left")
            .select("job_id", "runs", "successes", (F.col("successes") / F.col("runs")).alias("success_rate"),
                    "p50_minutes", "p95_minutes"))


def approx_duration_percentiles(runs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per workspace: finished runs and approximate p50/p90/p99 minutes (rank error about 1/accuracy)."""
    done = (finished(current_runs(runs)).filter(F.col("end_time").isNotNull())
            .withColumn("_minutes", duration_minutes("start_time", "end_time")))
    q = F.percentile_approx("_minutes", [0.5, 0.9, 0.99], accuracy)
    return (done.groupBy("workspace_id").agg(F.count(F.lit(1)).alias("runs"), q.alias("_q"))
            .select("workspace_id", "runs", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def error_signature(message: Column) -> Column:
    """First line, trimmed; quoted text becomes '?', digit runs '#', white space runs one space."""
    first = F.regexp_extract(message, r"^([^\r\n]*)", 1)
    text = F.regexp_replace(first, r"^\s+|\s+$", "")
    text = F.regexp_replace(text, r"`[^`]*`|'[^']*'", "?")
    text = F.regexp_replace(text, r"[0-9]+", "#")
    return F.regexp_replace(text, r"\s+", " ")


def error_signatures(runs: DataFrame) -> DataFrame:
    """Per failure signature: runs, distinct jobs and the latest start."""
    cur = current_runs(runs).filter(F.col("error_message").isNotNull()
                                    & (F.regexp_replace("error_message", r"\s", "") != ""))
    return (cur.withColumn("signature", error_signature(F.col("error_message")))
            .groupBy("signature")
            .agg(F.count(F.lit(1)).alias("runs"), F.countDistinct("job_id").alias("jobs"),
                 F.max("start_time").alias("last_seen")))


def concurrency_peak(runs: DataFrame) -> DataFrame:
    """Peak number of runs executing at one instant, per workspace and UTC day.

    Each run [start, end) is cut at midnights into day segments, so a run
    spanning midnight counts on both days. Starts (+1) and ends (-1) are summed per
    instant, and a sweep over each minute gives its highest count. Only the minutes of a
    day are then read in order, so a busy workspace's day is spread over many tasks.
    """
    spans = (current_runs(runs)
             .filter(F.col("end_time").isNotNull() & (F.col("end_time") > F.col("start_time")))
             .select("workspace_id", "start_time", "end_time"))
    days = spans.withColumn("day", F.explode(F.sequence(utc_date("start_time"),
                                                       utc_date(F.col("end_time") - F.expr("INTERVAL 1 MICROSECOND")))))
    day_start = F.timestamp_micros(F.unix_date("day").cast("long") * F.lit(86_400_000_000))
    seg = days.select("workspace_id", "day",
                      F.greatest("start_time", day_start).alias("s"),
                      F.least("end_time", day_start + F.expr("INTERVAL 1 DAY")).alias("e"))
    changes = (seg.select("workspace_id", "day", F.inline(F.array(
        F.struct(F.unix_micros("s").alias("t"), F.lit(1).alias("delta")),
        F.struct(F.unix_micros("e").alias("t"), F.lit(-1).alias("delta")))))
        .groupBy("workspace_id", "day", "t", F.floor(F.col("t") / 60_000_000).alias("minute")).agg(F.sum("delta").alias("delta")))
    sweep = (Window.partitionBy("workspace_id", "day", "minute").orderBy("t")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    minutes = (changes.withColumn("open", F.sum("delta").over(sweep))
               .groupBy("workspace_id", "day", "minute").agg(F.max("open").alias("open"), F.sum("delta").alias("delta")))
    earlier = Window.partitionBy("workspace_id", "day").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    return (minutes.withColumn("open", F.col("open") + F.coalesce(F.sum("delta").over(earlier), F.lit(0)))
            .groupBy("workspace_id", "day").agg(F.max("open").alias("peak"))
            .filter(F.col("peak") >= 1))


def failure_streaks(runs: DataFrame) -> DataFrame:
    """Per job: the longest run of consecutive FAILED finished runs and the streak ending at the last run.

    A job may hold a large share of all runs, so its timeline is not scanned
    in one task: each UTC day of a job is summarised (length, leading and
    trailing failures, longest streak inside, all failed), and the days of a
    job are folded in order with ``aggregate``.
    """
    done = finished(current_runs(runs)).select("job_id", "run_id", "start_time",
                                               (F.col("result_state") == "FAILED").alias("failed"))
    sliced = done.withColumn("_slice", utc_date("start_time"))
    order = Window.partitionBy("_slice", "job_id").orderBy("start_time", "run_id")
    by_outcome = Window.partitionBy("_slice", "job_id", "failed").orderBy("start_time", "run_id")
    seq = sliced.withColumns({"_n": F.row_number().over(order), "_k": F.row_number().over(by_outcome)})
    islands = (seq.filter("failed").groupBy("_slice", "job_id", (F.col("_n") - F.col("_k")).alias("_island"))
               .agg(F.count(F.lit(1)).alias("_len"), F.min("_n").alias("_first"), F.max("_n").alias("_end")))
    sizes = seq.groupBy("_slice", "job_id").agg(F.count(F.lit(1)).alias("n"))
    zero = F.lit(0).cast("long")
    slices = (sizes.join(islands, ["_slice", "job_id"], "left")
              .groupBy("_slice", "job_id", "n")
              .agg(F.coalesce(F.max("_len"), zero).alias("best"),
                   F.coalesce(F.max(F.when(F.col("_first") == 1, F.col("_len"))), zero).alias("lead"),
                   F.coalesce(F.max(F.when(F.col("_end") == F.col("n"), F.col("_len"))), zero).alias("trail"))
              .withColumn("all", F.col("lead") == F.col("n")))
    folded = slices.groupBy("job_id").agg(F.sort_array(F.collect_list(F.struct(
        "_slice", F.col("n").cast("long").alias("n"), F.col("best").cast("long").alias("best"),
        F.col("lead").cast("long").alias("lead"), F.col("trail").cast("long").alias("trail"), "all"))).alias("_parts"))

    def combine(acc, x):
        return F.struct(
            (acc["n"] + x["n"]).alias("n"),
            F.greatest(acc["best"], x["best"], acc["trail"] + x["lead"]).alias("best"),
            F.when(acc["all"], acc["n"] + x["lead"]).otherwise(acc["lead"]).alias("lead"),
            F.when(x["all"], acc["trail"] + x["n"]).otherwise(x["trail"]).alias("trail"),
            (acc["all"] & x["all"]).alias("all"))

    start = F.struct(zero.alias("n"), zero.alias("best"), zero.alias("lead"), zero.alias("trail"),
                     F.lit(True).alias("all"))
    total = F.aggregate("_parts", start, combine)
    return folded.select("job_id", total["best"].alias("longest_streak"), total["trail"].alias("current_streak"))


def job_cost_reliability(usage: DataFrame, runs: DataFrame) -> DataFrame:
    """Per job billed in usage: DBUs, finished and unsuccessful runs, and DBUs lost to failures."""
    billed = (usage.filter((F.col("usage_type") == "COMPUTE") & F.col("usage_metadata.job_id").isNotNull())
              .groupBy(F.col("usage_metadata.job_id").alias("job_id"))
              .agg(exact_sum_decimal("usage_quantity").cast("double").alias("total_dbus")))
    outcomes = finished(current_runs(runs)).groupBy("job_id").agg(
        F.count(F.lit(1)).alias("finished_runs"),
        F.count_if(F.col("result_state").isin(*UNSUCCESSFUL)).alias("failed_runs"))
    zero = F.lit(0).cast("long")
    return (billed.join(outcomes, "job_id", "left")
            .select("job_id", "total_dbus", F.coalesce("finished_runs", zero).alias("finished_runs"),
                    F.coalesce("failed_runs", zero).alias("failed_runs"))
            .withColumn("wasted_dbus", F.when(F.col("finished_runs") > 0,
                                              F.col("total_dbus") * F.col("failed_runs") / F.col("finished_runs"))))


def duration_outliers(runs: DataFrame, factor: float = 5.0, min_runs: int = 10) -> DataFrame:
    """Finished runs longer than median + factor x MAD of their job (lower middle values, MAD > 0)."""
    done = (finished(current_runs(runs))
            .filter(F.col("end_time").isNotNull() & (F.col("end_time") >= F.col("start_time")))
            .select("run_id", "job_id", duration_minutes("start_time", "end_time").alias("duration_minutes")))
    sizes = done.groupBy("job_id").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= min_runs)
    kept = done.join(sizes, "job_id", "left_semi")
    med = nearest_rank(kept, "job_id", "duration_minutes", {"median_minutes": 0.5})
    dev = kept.join(med, "job_id").withColumn("_dev", F.abs(F.col("duration_minutes") - F.col("median_minutes")))
    mad = nearest_rank(dev, "job_id", "_dev", {"mad_minutes": 0.5})
    return (dev.join(mad, "job_id")
            .filter((F.col("mad_minutes") > 0)
                    & (F.col("duration_minutes") > F.col("median_minutes") + factor * F.col("mad_minutes")))
            .select("run_id", "job_id", "duration_minutes", "median_minutes", "mad_minutes"))


# ---- DuckDB statements (as_of 2024-11-01T00:00:00Z, 7 days) ---------------------------------

JOB_FAILURES_SQL = """
SELECT job_id, job_name, run_id, run_state, result_state, start_time, end_time,
       CAST(trunc((epoch_us(end_time) - epoch_us(start_time)) / 60000000.0) AS BIGINT) AS duration_minutes,
       error_message
FROM job_runs
WHERE start_time >= TIMESTAMPTZ '2024-11-01 00:00:00+00' - INTERVAL 7 DAY
  AND result_state IN ('FAILED', 'TIMEDOUT', 'CANCELED')
ORDER BY start_time DESC
"""

FAILURE_PATTERNS_SQL = """
SELECT job_name, count(*) AS failure_count, count(DISTINCT CAST(timezone('UTC', start_time) AS DATE)) AS days_with_failures
FROM job_runs
WHERE start_time >= TIMESTAMPTZ '2024-11-01 00:00:00+00' - INTERVAL 7 DAY AND result_state = 'FAILED'
GROUP BY job_name ORDER BY failure_count DESC
"""

CURRENT_RUNS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY (result_state IS NULL), (run_state = 'RUNNING') DESC,
         start_time DESC NULLS LAST, end_time DESC NULLS LAST, result_state NULLS LAST, run_state NULLS LAST,
         error_message NULLS LAST, cluster_id NULLS LAST) AS rn
  FROM job_runs) WHERE rn = 1
"""

JOB_RELIABILITY_SCORECARD_SQL = f"""
WITH runs AS ({CURRENT_RUNS_SQL}), done AS (
  SELECT *, CASE WHEN end_time IS NOT NULL THEN (epoch_us(end_time) - epoch_us(start_time)) / 60000000.0 END AS m
  FROM runs WHERE result_state IS NOT NULL
)
SELECT job_id, count(*) AS runs, count(*) FILTER (WHERE result_state = 'SUCCESS') AS successes,
       count(*) FILTER (WHERE result_state = 'SUCCESS') / count(*) AS success_rate,
       quantile_disc(m, 0.5) AS p50_minutes, quantile_disc(m, 0.95) AS p95_minutes
FROM done GROUP BY job_id
"""

ERROR_SIGNATURES_SQL = f"""
WITH runs AS ({CURRENT_RUNS_SQL}), msgs AS (
  SELECT job_id, start_time,
         regexp_replace(regexp_replace(regexp_replace(
           regexp_replace(regexp_extract(error_message, '^([^\\r\\n]*)', 1), '^\\s+|\\s+$', '', 'g'),
           '`[^`]*`|''[^'']*''', '?', 'g'), '[0-9]+', '#', 'g'), '\\s+', ' ', 'g') AS signature
  FROM runs WHERE error_message IS NOT NULL AND regexp_replace(error_message, '\\s', '', 'g') <> ''
)
SELECT signature, count(*) AS runs, count(DISTINCT job_id) AS jobs, max(start_time) AS last_seen
FROM msgs GROUP BY signature
"""

FAILURE_STREAKS_SQL = f"""
WITH runs AS ({CURRENT_RUNS_SQL}), seq AS (
  SELECT job_id, result_state = 'FAILED' AS failed,
         row_number() OVER (PARTITION BY job_id ORDER BY start_time, run_id) AS n,
         row_number() OVER (PARTITION BY job_id, result_state = 'FAILED' ORDER BY start_time, run_id) AS k
  FROM runs WHERE result_state IS NOT NULL
), isl AS (
  SELECT job_id, n - k AS island, count(*) AS len, max(n) AS e FROM seq WHERE failed GROUP BY ALL
), last AS (SELECT job_id, max(n) AS l FROM seq GROUP BY ALL)
SELECT l.job_id, CAST(coalesce(max(i.len), 0) AS BIGINT) AS longest_streak,
       CAST(coalesce(max(CASE WHEN i.e = l.l THEN i.len END), 0) AS BIGINT) AS current_streak
FROM last l LEFT JOIN isl i USING (job_id) GROUP BY l.job_id
"""

JOB_COST_RELIABILITY_SQL = f"""
WITH runs AS ({CURRENT_RUNS_SQL}), billed AS (
  SELECT usage_metadata.job_id AS job_id, CAST(sum(CAST(usage_quantity AS DECIMAL(18,6))) AS DOUBLE) AS total_dbus
  FROM billing_usage WHERE usage_type = 'COMPUTE' AND usage_metadata.job_id IS NOT NULL GROUP BY ALL
), o AS (
  SELECT job_id, count(*) AS f, count(*) FILTER (WHERE result_state IN ('FAILED','TIMEDOUT','CANCELED')) AS x
  FROM runs WHERE result_state IS NOT NULL GROUP BY ALL
)
SELECT b.job_id, b.total_dbus, CAST(coalesce(o.f, 0) AS BIGINT) AS finished_runs,
       CAST(coalesce(o.x, 0) AS BIGINT) AS failed_runs,
       CASE WHEN coalesce(o.f, 0) > 0 THEN b.total_dbus * o.x / o.f END AS wasted_dbus
FROM billed b LEFT JOIN o USING (job_id)
"""

RUN_DURATION_OUTLIERS_SQL = f"""
WITH runs AS ({CURRENT_RUNS_SQL}), d AS (
  SELECT run_id, job_id, (epoch_us(end_time) - epoch_us(start_time)) / 60000000.0 AS duration_minutes
  FROM runs WHERE result_state IS NOT NULL AND end_time IS NOT NULL AND end_time >= start_time
), m AS (
  SELECT job_id, quantile_disc(duration_minutes, 0.5) AS median_minutes FROM d GROUP BY ALL HAVING count(*) >= 10
), a AS (
  SELECT job_id, quantile_disc(abs(duration_minutes - median_minutes), 0.5) AS mad_minutes
  FROM d JOIN m USING (job_id) GROUP BY ALL
)
SELECT run_id, job_id, duration_minutes, median_minutes, mad_minutes
FROM d JOIN m USING (job_id) JOIN a USING (job_id)
WHERE mad_minutes > 0 AND duration_minutes > median_minutes + 5 * mad_minutes
"""


WASTED_COMPUTE_SQL = f"""
WITH clusters AS ({INVENTORY_CLUSTERS_SQL}),
sizes AS (
  SELECT workspace_id, cluster_id, arg_min(coalesce(num_workers, autoscale_max), position) AS size
  FROM clusters GROUP BY ALL
), f AS (
  SELECT job_id, workspace_id, cluster_id,
         CAST(trunc((epoch_us(end_time) - epoch_us(start_time)) / 60000000.0) AS BIGINT) AS d
  FROM job_runs
  WHERE start_time >= TIMESTAMPTZ '2024-11-01 00:00:00+00' - INTERVAL 7 DAY
    AND result_state IN ('FAILED', 'TIMEDOUT', 'CANCELED')
)
SELECT f.job_id, count(*) AS failed_runs,
       CAST(coalesce(sum(CASE WHEN s.size IS NOT NULL AND f.d >= 0 THEN f.d * s.size END), 0) AS BIGINT) AS worker_minutes,
       count(*) FILTER (WHERE s.size IS NULL OR f.d IS NULL OR f.d < 0) AS unknown_runs
FROM f LEFT JOIN sizes s ON s.workspace_id = f.workspace_id AND s.cluster_id = f.cluster_id
GROUP BY f.job_id
"""
