"""Report jobs over a data folder: events, usage and cost, job runs.

Look-back reports take ``as_of``; when it is not given they report as of
the end of the loaded data (midnight after the latest record), so a rerun
over the same tables always gives the same answer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeops.functions.timeparse import utc_date
from lakeops.operators import clusters as C
from lakeops.operators import events as E
from lakeops.operators import jobs as J
from lakeops.operators.models import failure_model, usage_segments
from lakeops.operators import usage as U
from lakeops.operators.medallion import silver_from_bronze
from lakeops.operators.patterns import change_points, co_failing
from lakeops.operators.quality import column_profile
from lakeops.operators.refunds import match_refunds
from lakeops.session import fresh_dir
from lakeops.sources import inventory as inv
from lakeops.sources import tables

#: First day of metered usage; forecasts count days from here.
METERED_SINCE = dt.date(2024, 9, 1)
RAW_PROFILE_COLUMNS = ["id", "user_id", "event_type", "amount", "ts", "received_at"]


def last_day(dates: DataFrame, gap: int = 30) -> dt.date | None:
    """The last day of the stretch that holds most of ``dates`` (one column ``day``), where over ``gap`` days without any end a stretch.

    So a record dated years ahead doesn't move the end of the data. Rows are counted by day first.
    """
    days = dates.filter("day is not null").groupBy("day").agg(F.count("*").alias("n"))
    order = Window.orderBy("day")
    begins = F.coalesce(F.datediff("day", F.lag("day").over(order)) > gap, F.lit(True)).cast("int")
    stretches = days.withColumn("begins", begins).withColumn("stretch", F.sum("begins").over(order))
    row = stretches.groupBy("stretch").agg(F.sum("n").alias("n"), F.max("day").alias("last")).orderBy(F.desc("n"), F.desc("last")).first()
    return row["last"] if row else None


def usage_end_date(usage: DataFrame) -> dt.date:
    """The day after the latest usage date, strays aside (one scalar)."""
    return (last_day(usage.select(F.col("usage_date").alias("day"))) or dt.date.today()) + dt.timedelta(days=1)


def runs_end_instant(runs: DataFrame) -> dt.datetime:
    """Midnight UTC after the latest run start, strays aside (one scalar)."""
    last = last_day(runs.select(utc_date("start_time").alias("day")))
    if last is None:
        return dt.datetime.now(dt.timezone.utc)
    day = last + dt.timedelta(days=1)
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)


def silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows derived from the folder's raw feed (not stored)."""
    return silver_from_bronze(tables.raw_events(spark, data_dir))


# ---- raw feed and silver --------------------------------------------------------------------

def event_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return column_profile(tables.raw_events(spark, data_dir), RAW_PROFILE_COLUMNS)


def event_source_validation(spark: SparkSession, data_dir: str,
                            quarantine_path: str | None = None) -> DataFrame:
    """Validate the raw feed, store the failing rows with their reason, and return every row."""
    validated = E.validate_events(tables.raw_events(spark, data_dir))
    path = quarantine_path or f"{fresh_dir(spark, 'quarantine')}/quarantine"
    validated.filter(~F.col("valid")).write.mode("overwrite").parquet(path)
    return validated


def duplicate_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.duplicate_id_conflicts(tables.raw_events(spark, data_dir))


def late_arrivals_daily(spark: SparkSession, data_dir: str, threshold_hours: float = 24.0) -> DataFrame:
    return E.late_arrivals_daily(tables.raw_events(spark, data_dir), threshold_hours)


def event_type_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.event_type_variants(tables.raw_events(spark, data_dir))


def daily_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.revenue_rollup(silver(spark, data_dir))


def rolling_revenue_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.rolling_revenue_7d(silver(spark, data_dir))


def user_spend_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.user_spend_summary(silver(spark, data_dir))


def weekly_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.weekly_cohort_retention(silver(spark, data_dir))


def approx_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.approx_daily_active_users(silver(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.approx_amount_quantiles(silver(spark, data_dir))


def heavy_hitter_users(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    return E.heavy_hitters(tables.raw_events(spark, data_dir), share)


def qa_event_sample(spark: SparkSession, data_dir: str, fraction: float = 0.001,
                    seed: int = 42) -> DataFrame:
    place = [F.col("_metadata.file_name"), F.col("_metadata.row_index")]
    return E.stratified_sample(tables.raw_events(spark, data_dir), place, fraction, seed)


# ---- usage and cost -----------------------------------------------------------------------

def _usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.billing_usage(spark, data_dir)


def top_users(spark: SparkSession, data_dir: str, as_of=None, days: int = 30,
              limit: int = 100) -> DataFrame:
    usage = _usage(spark, data_dir)
    return U.top_users(usage, as_of or usage_end_date(usage), days, limit)


def cost_allocation(spark: SparkSession, data_dir: str, as_of=None, days: int = 30,
                    rate: str = U.DEFAULT_RATE) -> DataFrame:
    usage = _usage(spark, data_dir)
    return U.cost_allocation(usage, as_of or usage_end_date(usage), days, rate)


def chargeback_summary(spark: SparkSession, data_dir: str, as_of=None, days: int = 30,
                       rate: str = U.DEFAULT_RATE) -> DataFrame:
    usage = _usage(spark, data_dir)
    return U.chargeback_summary(usage, as_of or usage_end_date(usage), days, rate)


def untagged_usage(spark: SparkSession, data_dir: str, as_of=None, days: int = 30) -> DataFrame:
    usage = _usage(spark, data_dir)
    return U.untagged_usage(usage, as_of or usage_end_date(usage), days)


def monthly_chargeback(spark: SparkSession, data_dir: str, rate: str = U.DEFAULT_RATE) -> DataFrame:
    return U.monthly_chargeback(_usage(spark, data_dir), rate)


def cost_center_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.cost_center_running_total(_usage(spark, data_dir))


def workspace_cost_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.workspace_cost_trend(_usage(spark, data_dir))


def cost_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.cost_anomalies(_usage(spark, data_dir))


def tag_hygiene_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.tag_hygiene(_usage(spark, data_dir))


def usage_forecast(spark: SparkSession, data_dir: str, start: dt.date = METERED_SINCE, horizon: int = 7) -> DataFrame:
    """Trend of each workspace's daily DBUs from ``start`` on, days without usage included."""
    usage = _usage(spark, data_dir)
    return U.usage_forecast(usage, start, usage.agg(F.max("usage_date")).first()[0], horizon)


def sku_cost_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.sku_cost_mix(_usage(spark, data_dir))


def usage_tag_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    clusters = inv.clusters(inv.documents(tables.inventory_exports(spark, data_dir)))
    return U.tag_backfill(_usage(spark, data_dir), clusters)


def all_purpose_cluster_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    clusters = inv.clusters(inv.documents(tables.inventory_exports(spark, data_dir)))
    return U.all_purpose_cost(_usage(spark, data_dir), clusters)


# ---- job runs -----------------------------------------------------------------------------

def _runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.job_runs(spark, data_dir)


def job_failures(spark: SparkSession, data_dir: str, as_of=None, days: int = 7) -> DataFrame:
    runs = _runs(spark, data_dir)
    return J.job_failures(runs, as_of or runs_end_instant(runs), days)


def failure_patterns(spark: SparkSession, data_dir: str, as_of=None, days: int = 7) -> DataFrame:
    runs = _runs(spark, data_dir)
    return J.failure_patterns(runs, as_of or runs_end_instant(runs), days)


def wasted_compute(spark: SparkSession, data_dir: str, as_of=None, days: int = 7) -> DataFrame:
    runs = _runs(spark, data_dir)
    as_of = as_of or runs_end_instant(runs)
    failures = (J.lookback_runs(runs, as_of, days).filter(F.col("result_state").isin(*J.UNSUCCESSFUL))
                .select("job_id", "workspace_id", "cluster_id",
                        J.minutes_between("start_time", "end_time").alias("duration_minutes")))
    sizes = J.cluster_sizes(inv.clusters(inv.documents(tables.inventory_exports(spark, data_dir))))
    return J.wasted_compute(failures, sizes)


def job_reliability_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return J.reliability_scorecard(_runs(spark, data_dir))


def approx_job_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return J.approx_duration_percentiles(_runs(spark, data_dir))


def error_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    return J.error_signatures(_runs(spark, data_dir))


def run_concurrency_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    return J.concurrency_peak(_runs(spark, data_dir))


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return J.failure_streaks(_runs(spark, data_dir))


def job_cost_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    return J.job_cost_reliability(_usage(spark, data_dir), _runs(spark, data_dir))


def run_duration_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return J.duration_outliers(_runs(spark, data_dir))


# ---- models ---------------------------------------------------------------------------------

def job_failure_model(spark: SparkSession, data_dir: str, split=None, holdout_days: int = 15) -> DataFrame:
    """Failure risk of each finished run in the last ``holdout_days`` days, learned from the runs before."""
    runs = _runs(spark, data_dir)
    split = split or runs_end_instant(runs) - dt.timedelta(days=holdout_days)
    clusters = inv.clusters(inv.documents(tables.inventory_exports(spark, data_dir)))
    return failure_model(runs, clusters, split)


def cluster_usage_segments(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    clusters = inv.clusters(inv.documents(tables.inventory_exports(spark, data_dir)))
    return usage_segments(_usage(spark, data_dir), clusters, k)


def user_sessions(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    return E.user_sessions(silver(spark, data_dir), gap_minutes)


def stalled_jobs(spark: SparkSession, data_dir: str, as_of=None, factor: float = 3, min_runs: int = 10) -> DataFrame:
    runs = _runs(spark, data_dir)
    return J.stalled_jobs(runs, as_of or runs_end_instant(runs), factor, min_runs)


def run_cost_attribution(spark: SparkSession, data_dir: str, rate: float = 0.20) -> DataFrame:
    """DBUs of each job run, from the metered hours of the cluster it ran on."""
    return C.run_costs(_runs(spark, data_dir), tables.job_cluster_hours(spark, data_dir), rate)


def cluster_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs and failures before and after each change of a cluster's settings."""
    return C.change_impact(tables.cluster_history(spark, data_dir), _runs(spark, data_dir))


def refund_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which purchases each refund reverses, oldest first, and which refunds no purchase covers."""
    return match_refunds(silver(spark, data_dir))


def co_failing_jobs(spark: SparkSession, data_dir: str, min_hours: int = 2, share: float = 0.1) -> DataFrame:
    """Groups of jobs that keep failing within the same hour."""
    return co_failing(_runs(spark, data_dir), min_hours, share)


def usage_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a workspace's compute usage moves to a new level and stays there."""
    return change_points(_usage(spark, data_dir))
