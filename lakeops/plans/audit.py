"""Fleet compliance audit over the exported inventory of every workspace.

``compliance_audit_run`` stores the findings table, the per-workspace
summary and one JSON report per workspace, and returns the overall exit
code for schedulers. The other functions return one view of the same audit.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeops.operators.audit import checks as C
from lakeops.operators.audit import report as R
from lakeops.operators.audit import rules as RU
from lakeops.functions.rates import exact_sum
from lakeops.operators.jobs import UNSUCCESSFUL
from lakeops.operators.usage import REQUIRED_TAGS, compute_only, dedup_records, noncompliant_cost
from lakeops.plans.reports import runs_end_instant
from lakeops.session import fresh_dir
from lakeops.sources import inventory as inv
from lakeops.sources import tables

FINDING_COLUMNS = ["workspace_id", "check_name", "severity", "check_order", "message", "details"]


@dataclass
class Audit:
    """The audit of one inventory snapshot, as lazily evaluated DataFrames."""
    workspaces: DataFrame
    documents: DataFrame
    state: DataFrame
    results: DataFrame
    findings: DataFrame


def audit(workspaces: DataFrame, exports: DataFrame, settings: C.AuditSettings = C.AuditSettings(),
          which: str = "latest", extra_checks: Sequence[Callable[[DataFrame], DataFrame]] = ()) -> Audit:
    """Audit one inventory snapshot.

    ``extra_checks`` are further checks: functions from the per-workspace
    state (one row per workspace, see ``checks.workspace_state``) to finding
    rows with the columns of ``checks.findings``; their rows join the others.
    """
    docs = inv.documents(exports, which)
    state = C.workspace_state(workspaces, docs, settings)
    results = C.check_results(state, settings)
    found = C.findings(results, settings)
    for check in extra_checks:
        found = found.unionByName(check(state))
    return Audit(workspaces, docs, state, results, found)


def _audit(spark: SparkSession, data_dir: str, which: str = "latest",
           settings: C.AuditSettings = C.AuditSettings()) -> Audit:
    return audit(tables.workspaces(spark, data_dir), tables.inventory_exports(spark, data_dir), settings, which)


def _docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return inv.documents(tables.inventory_exports(spark, data_dir))


def run_audit(spark: SparkSession, workspaces: DataFrame, exports: DataFrame, out_path: str,
              settings: C.AuditSettings = C.AuditSettings()) -> int:
    """Store findings, summary and reports under ``out_path``; return the fleet exit code.

    The findings are written once and every later output reads the stored
    table, so the documents are parsed a single time.
    """
    a = audit(workspaces, exports, settings)
    findings_path, summary_path, reports_path = (f"{out_path}/findings", f"{out_path}/summary",
                                                 f"{out_path}/reports")
    a.findings.write.mode("overwrite").parquet(findings_path)
    stored = spark.read.parquet(findings_path)
    R.summary(stored, workspaces).write.mode("overwrite").parquet(summary_path)
    summary_df = spark.read.parquet(summary_path)
    # One JSON line per workspace: file count follows the data volume, not the number of workspaces.
    R.report_documents(stored, summary_df).select("document").write.mode("overwrite").text(reports_path)
    return int(R.gate(summary_df).first()["exit_code"])


# ---- jobs over a data folder --------------------------------------------------------------

def compliance_audit_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit every workspace, store all outputs, and return the stored findings."""
    out = fresh_dir(spark, "audit")
    run_audit(spark, tables.workspaces(spark, data_dir), tables.inventory_exports(spark, data_dir), out)
    return spark.read.parquet(f"{out}/findings").select(*FINDING_COLUMNS)


def inventory_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the typed table of clusters and return it."""
    path = fresh_dir(spark, "inventory")
    inv.clusters(_docs(spark, data_dir)).select(*inv.CLUSTER_COLUMNS).write.parquet(path)
    return spark.read.parquet(path)


def inventory_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    return inv.policies(_docs(spark, data_dir)).select(*inv.POLICY_COLUMNS)


def inventory_load_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return inv.load_errors(_docs(spark, data_dir))


def policy_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return RU.policy_rules(RU.target_definitions(_audit(spark, data_dir).state)).select(*RU.RULE_COLUMNS)


def audit_policy_exists(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.policy_exists(_audit(spark, data_dir).results)


def audit_policy_definition(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.policy_definition(_audit(spark, data_dir).results)


def audit_auto_termination(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.auto_termination(_audit(spark, data_dir).results)


def audit_max_workers(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.max_workers(_audit(spark, data_dir).results)


def audit_required_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.required_tags(_audit(spark, data_dir).results)


def audit_all_purpose_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.all_purpose_clusters(_audit(spark, data_dir).results)


def audit_secret_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.secret_scope(_audit(spark, data_dir).results)


def audit_workspace_conf(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.workspace_conf(_audit(spark, data_dir).results)


def audit_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.errors(_audit(spark, data_dir).results)


def audit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    a = _audit(spark, data_dir)
    return R.summary(a.findings, a.workspaces)


def audit_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    a = _audit(spark, data_dir)
    return R.gate(R.summary(a.findings, a.workspaces))


def findings_by_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.by_severity(_audit(spark, data_dir).findings)


def audit_report_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the per-workspace JSON reports and read them back as (workspace_id, document)."""
    out = fresh_dir(spark, "audit")
    run_audit(spark, tables.workspaces(spark, data_dir), tables.inventory_exports(spark, data_dir), out)
    return (spark.read.text(f"{out}/reports")
            .select(F.get_json_object("value", "$.workspace_id").cast("long").alias("workspace_id"),
                    F.col("value").alias("document")))


def fleet_compliance_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.fleet_overview(_audit(spark, data_dir).findings)


def compliance_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checks whose outcome changed between each workspace's previous and latest inventory.

    Only workspaces holding an older snapshot of some document can differ,
    so only those are audited; the others would give identical findings twice. Both
    snapshots go through one audit, with the snapshot as part of the workspace's id.
    """
    exports = tables.inventory_exports(spark, data_dir)
    changed = (exports.groupBy("workspace_id", "kind").agg(F.countDistinct("exported_at").alias("_n"))
               .filter(F.col("_n") > 1).select("workspace_id").distinct())
    workspaces = tables.workspaces(spark, data_dir).join(changed, "workspace_id", "left_semi")
    exports = exports.join(changed, "workspace_id", "left_semi")
    both = lambda rows: reduce(DataFrame.unionByName, [
        rows(s).withColumn("workspace_id", F.struct("workspace_id", F.lit(s).alias("snapshot"))) for s in ("previous", "latest")])
    state = C.workspace_state(both(lambda s: workspaces), both(lambda s: inv.documents(exports, s)))
    found = C.findings(C.check_results(state))
    severity = lambda s: F.max(F.when(F.col("workspace_id.snapshot") == s, F.col("severity")))
    return (found.groupBy(F.col("workspace_id.workspace_id").alias("workspace_id"), "check_name")
            .agg(severity("previous").alias("previous_severity"), severity("latest").alias("current_severity"))
            .filter(~F.col("previous_severity").eqNullSafe(F.col("current_severity"))))


def cluster_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    a = _audit(spark, data_dir)
    return RU.rule_violations(inv.clusters(a.documents), RU.policy_rules(RU.target_definitions(a.state)))


def idle_cluster_risk(spark: SparkSession, data_dir: str, limit: int = 15) -> DataFrame:
    return RU.idle_clusters(inv.clusters(_docs(spark, data_dir)), limit)


def noncompliant_cluster_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    return noncompliant_cost(tables.billing_usage(spark, data_dir), cluster_rule_violations(spark, data_dir))


def inventory_freshness(spark: SparkSession, data_dir: str, max_lag_hours: float = 24.0) -> DataFrame:
    return inv.freshness(tables.workspaces(spark, data_dir), tables.inventory_exports(spark, data_dir),
                         max_lag_hours)


def policy_default_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters whose settings differ from the defaults of their workspace's baseline policy."""
    a = _audit(spark, data_dir)
    return RU.default_drift(inv.clusters(a.documents), RU.policy_rules(RU.target_definitions(a.state)))


def workspace_health_report(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None, usage_days: int = 30,
                            run_days: int = 7) -> DataFrame:
    """Per workspace: audit outcome, recent compute usage and how much of it is untagged, recent runs and failures."""
    runs, workspaces = tables.job_runs(spark, data_dir), tables.workspaces(spark, data_dir)
    as_of = as_of or runs_end_instant(runs)
    checked = workspaces.dropDuplicates(["workspace_id"])
    compliance = R.summary(audit(checked, tables.inventory_exports(spark, data_dir)).findings, checked).select(
        "workspace_id", "environment", "exit_code", F.col("fail").alias("failed_checks"))
    usage = dedup_records(compute_only(tables.billing_usage(spark, data_dir)).filter(
        F.col("usage_date") >= F.lit(as_of.date() - dt.timedelta(days=usage_days))))
    untagged = reduce(Column.__or__, [F.try_element_at("usage_metadata.custom_tags", F.lit(t)).isNull() for t in REQUIRED_TAGS])
    usage = usage.groupBy("workspace_id").agg(
        exact_sum("usage_quantity").alias("total_dbus"), exact_sum(F.when(untagged, F.col("usage_quantity"))).alias("untagged_dbus"))
    recent = runs.filter(F.col("start_time") >= F.lit(as_of - dt.timedelta(days=run_days)))
    recent = recent.groupBy("workspace_id").agg(
        F.countDistinct(F.when(F.col("result_state").isNotNull(), F.col("run_id"))).alias("finished_runs"),
        F.countDistinct(F.when(F.col("result_state").isin(*UNSUCCESSFUL), F.col("run_id"))).alias("failed_runs"))
    joined = reduce(lambda a, b: a.join(b, "workspace_id", "left"), [compliance, usage, recent], workspaces)
    return joined.select("workspace_id", "workspace_name", "cloud_region", "environment", "exit_code", "failed_checks",
                         *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ("total_dbus", "untagged_dbus")],
                         *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("finished_runs", "failed_runs")])
