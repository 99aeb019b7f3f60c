"""What clusters cost and how changes of their settings turn out, seen from the job runs on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeops.operators.jobs import UNSUCCESSFUL, finished
from lakeops.operators.medallion import latest_version
from lakeops.operators.timeline import in_force, overlaps

SETTINGS = ("node_type_id", "spark_version", "num_workers", "autoscale_min_workers", "autoscale_max_workers",
            "autotermination_minutes")


def run_costs(runs: DataFrame, metered: DataFrame, rate: float = 0.20) -> DataFrame:
    """DBUs and estimated cost of every finished run, from the metered hours of its cluster.

    An hour's quantity is split among the runs on the cluster in proportion to the time each took of it. Runs
    that no metered hour overlaps have null DBUs.
    """
    order = [F.col(c).desc_nulls_last() for c in ("end_time", "start_time", "workspace_id", "job_id", "result_state", "cluster_id")]
    final = latest_version(finished(runs).select("run_id", "workspace_id", "job_id", "result_state", "start_time", "end_time", "cluster_id"),
                           "run_id", order)
    hours = metered.dropDuplicates(["record_id"]).select(
        "workspace_id", "cluster_id", "record_id", F.coalesce("usage_quantity", F.lit(0.0)).alias("quantity"),
        F.unix_micros("usage_start_time").alias("begin"), F.unix_micros("usage_end_time").alias("end"))
    # No run is cut into more slices than were metered, however long it claims to have taken.
    first, last = metered.agg(F.min(F.unix_micros("usage_start_time")), F.max(F.unix_micros("usage_end_time"))).first()
    spans = final.filter(F.col("end_time") > F.col("start_time")).select(
        "run_id", "workspace_id", "cluster_id", F.greatest(F.unix_micros("start_time"), F.lit(first)).alias("begin"),
        F.least(F.unix_micros("end_time"), F.lit(last)).alias("end"))
    shared = overlaps(spans, hours, ["workspace_id", "cluster_id"])
    share = F.col("quantity") * F.col("overlap") / F.sum("overlap").over(Window.partitionBy("record_id"))
    costs = shared.withColumn("share", share).groupBy("run_id").agg(F.count("*").alias("metered_hours"), F.sum("share").alias("dbus"))
    return final.join(costs, "run_id", "left").select(
        "run_id", "workspace_id", "job_id", "result_state", F.coalesce("metered_hours", F.lit(0)).cast("long").alias("metered_hours"),
        "dbus", F.round(F.col("dbus") * rate, 2).alias("estimated_cost_usd"))


def change_impact(history: DataFrame, runs: DataFrame) -> DataFrame:
    """For each change of a cluster's settings: what differs, and runs and failures before and after it.

    A change is in force until the cluster's next one. Each cluster's first change and deletions are left out, but
    runs before a change are those under the one it replaced, whatever that was.
    """
    cluster = ["workspace_id", "cluster_id"]
    changes = history.dropDuplicates(["change_id"])
    states = changes.select(*cluster, F.unix_micros("changed_at").alias("at"), F.col("change_id").alias("state"))
    ended = finished(runs).filter(F.col("cluster_id").isNotNull()).select(
        *cluster, F.unix_micros("start_time").alias("at"), "run_id", F.col("result_state").isin(*UNSUCCESSFUL).alias("failed"))
    counts = (in_force(ended, states, cluster).filter(F.col("state").isNotNull())
              .groupBy(F.col("state").alias("change_id"), "run_id").agg(F.max("failed").alias("failed"))
              .groupBy("change_id").agg(F.count("*").alias("runs"), F.count_if("failed").alias("failures")))
    order = Window.partitionBy(*cluster).orderBy("changed_at", "change_id")
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("long")
    before = lambda c: F.lag(c).over(order)
    differs = F.array(*(F.when(~F.col(c).eqNullSafe(before(c)), F.lit(c)) for c in SETTINGS))
    return (changes.join(counts, "change_id", "left")
            .withColumns({"_place": F.row_number().over(order), "changed_settings": F.array_compact(differs),
                          "runs_before": zero(before("runs")), "failed_before": zero(before("failures")),
                          "runs_after": zero(F.col("runs")), "failed_after": zero(F.col("failures"))})
            .filter((F.col("_place") > 1) & ~F.col("change").eqNullSafe("DELETE"))
            .select("change_id", *cluster, "changed_at", "changed_settings", "runs_before", "failed_before", "runs_after", "failed_after"))


# DBUs of every finished run by the plain definition.
RUN_COSTS_SQL = """
WITH final AS (
  SELECT * FROM job_runs WHERE result_state IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY end_time DESC NULLS LAST, start_time DESC NULLS LAST,
    workspace_id DESC NULLS LAST, job_id DESC NULLS LAST, result_state DESC NULLS LAST, cluster_id DESC NULLS LAST) = 1
), hours AS (SELECT DISTINCT ON (record_id) * FROM job_cluster_hours),
shared AS (
  SELECT run_id, record_id, coalesce(usage_quantity, 0) AS quantity,
         epoch_us(least(end_time, usage_end_time)) - epoch_us(greatest(start_time, usage_start_time)) AS overlap
  FROM final JOIN hours USING (workspace_id, cluster_id)
  WHERE end_time > start_time AND start_time < usage_end_time AND usage_start_time < end_time
), shares AS (SELECT run_id, quantity * overlap / sum(overlap) OVER (PARTITION BY record_id) AS dbus FROM shared),
costs AS (SELECT run_id, count(*) AS metered_hours, sum(dbus) AS dbus FROM shares GROUP BY run_id)
SELECT run_id, workspace_id, job_id, result_state, coalesce(metered_hours, 0) AS metered_hours, dbus,
       round(dbus * 0.20, 2) AS estimated_cost_usd
FROM final LEFT JOIN costs USING (run_id)
"""

# Runs and failures under each change, by comparing every run with every change's period.
CHANGE_IMPACT_SQL = """
WITH changes AS (SELECT DISTINCT ON (change_id) * FROM cluster_history),
periods AS (
  SELECT *, lead(changed_at) OVER w AS until, lag(change_id) OVER w AS previous,
    [x FOR x IN [
      CASE WHEN node_type_id IS DISTINCT FROM lag(node_type_id) OVER w THEN 'node_type_id' END,
      CASE WHEN spark_version IS DISTINCT FROM lag(spark_version) OVER w THEN 'spark_version' END,
      CASE WHEN num_workers IS DISTINCT FROM lag(num_workers) OVER w THEN 'num_workers' END,
      CASE WHEN autoscale_min_workers IS DISTINCT FROM lag(autoscale_min_workers) OVER w THEN 'autoscale_min_workers' END,
      CASE WHEN autoscale_max_workers IS DISTINCT FROM lag(autoscale_max_workers) OVER w THEN 'autoscale_max_workers' END,
      CASE WHEN autotermination_minutes IS DISTINCT FROM lag(autotermination_minutes) OVER w THEN 'autotermination_minutes' END
    ] IF x IS NOT NULL] AS changed_settings
  FROM changes WINDOW w AS (PARTITION BY workspace_id, cluster_id ORDER BY changed_at, change_id)
), counts AS (
  SELECT change_id, count(DISTINCT run_id) AS runs,
         count(DISTINCT CASE WHEN result_state IN ('FAILED', 'TIMEDOUT', 'CANCELED') THEN run_id END) AS failures
  FROM periods LEFT JOIN job_runs r ON r.workspace_id = periods.workspace_id AND r.cluster_id = periods.cluster_id
    AND r.result_state IS NOT NULL AND r.start_time >= changed_at AND (until IS NULL OR r.start_time < until)
  GROUP BY change_id
)
SELECT p.change_id, workspace_id, cluster_id, changed_at, changed_settings, b.runs AS runs_before,
       b.failures AS failed_before, a.runs AS runs_after, a.failures AS failed_after
FROM periods p JOIN counts a ON a.change_id = p.change_id JOIN counts b ON b.change_id = p.previous
WHERE change <> 'DELETE'
"""
