"""Every job that has a DuckDB statement returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt

import pytest
from lakeops.operators import medallion as M
from lakeops.operators.audit import statements as AS
from lakeops.plans import audit as A
from lakeops.plans import reports as R
from tests.conftest import assert_same_rows, duck_over

AS_OF_DAY = dt.date(2024, 11, 1)
AS_OF = dt.datetime(2024, 11, 1, tzinfo=dt.timezone.utc)


def test_default_as_of_is_end_of_data(spark, sf_small):
    usage = R._usage(spark, sf_small)
    assert R.usage_end_date(usage) == AS_OF_DAY
    assert R.runs_end_instant(R._runs(spark, sf_small)) == AS_OF


def test_rollup_levels(spark, sf_small):
    rows = R.daily_revenue_rollup(spark, sf_small).collect()
    by_level = {}
    for r in rows:
        by_level.setdefault(r["level"], []).append(r)
    assert len(by_level["all"]) == 1
    total = by_level["all"][0]
    assert sum(r["events"] for r in by_level["date"]) == total["events"]
    assert sum(r["events"] for r in by_level["type"]) == total["events"]
    gold = duck_over(sf_small).sql(M.GOLD_SQL).fetchall()
    assert len(by_level["date_type"]) == len(gold)


AUDIT_CASES = {
    "audit_policy_exists": (A.audit_policy_exists, AS.AUDIT_POLICY_EXISTS_SQL),
    "audit_policy_definition": (A.audit_policy_definition, AS.AUDIT_POLICY_DEFINITION_SQL),
    "audit_auto_termination": (A.audit_auto_termination, AS.AUDIT_AUTO_TERMINATION_SQL),
    "audit_max_workers": (A.audit_max_workers, AS.AUDIT_MAX_WORKERS_SQL),
    "audit_required_tags": (A.audit_required_tags, AS.AUDIT_REQUIRED_TAGS_SQL),
    "audit_all_purpose_clusters": (A.audit_all_purpose_clusters, AS.AUDIT_ALL_PURPOSE_CLUSTERS_SQL),
    "audit_secret_scope": (A.audit_secret_scope, AS.AUDIT_SECRET_SCOPE_SQL),
    "audit_workspace_conf": (A.audit_workspace_conf, AS.AUDIT_WORKSPACE_CONF_SQL),
    "audit_errors": (A.audit_errors, AS.AUDIT_ERRORS_SQL),
    "compliance_audit_run": (lambda s, d: A.compliance_audit_run(s, d).drop("message", "details"),
                             AS.COMPLIANCE_AUDIT_RUN_SQL),
    "audit_summary": (A.audit_summary, AS.AUDIT_SUMMARY_SQL),
    "audit_gate": (A.audit_gate, AS.AUDIT_GATE_SQL),
    "findings_by_severity": (A.findings_by_severity, AS.FINDINGS_BY_SEVERITY_SQL),
    "fleet_compliance_overview": (A.fleet_compliance_overview, AS.FLEET_COMPLIANCE_OVERVIEW_SQL),
    "policy_rules": (A.policy_rules, AS.POLICY_RULES_SQL),
    "cluster_rule_violations": (A.cluster_rule_violations, AS.CLUSTER_RULE_VIOLATIONS_SQL),
    "noncompliant_cluster_cost": (A.noncompliant_cluster_cost, AS.NONCOMPLIANT_CLUSTER_COST_SQL),
    "policy_default_drift": (A.policy_default_drift, AS.POLICY_DEFAULT_DRIFT_SQL),
}


@pytest.mark.parametrize("name", sorted(AUDIT_CASES))
@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_audit_matches_duckdb(spark, name, scale):
    from tests.conftest import data_root
    import os
    folder = os.path.join(data_root(), scale)
    job, sql = AUDIT_CASES[name]
    assert_same_rows(job(spark, folder), duck_over(folder).sql(sql))
