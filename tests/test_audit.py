"""Compliance audit: known answers and every branch of the policy checks.

All inventory documents here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeops.operators.audit import checks as C
from lakeops.operators.audit import report as R
from lakeops.plans import audit as A
from lakeops.sources import inventory as inv
from lakeops.sources.tables import INVENTORY_EXPORTS_SCHEMA, WORKSPACES_SCHEMA

T1 = dt.datetime(2024, 11, 1, 3, 0, tzinfo=dt.timezone.utc)
T0 = T1 - dt.timedelta(days=7)

COMPLIANT_RULES = {
    "autotermination_minutes": {"type": "range", "minValue": 4, "maxValue": 12, "defaultValue": 9},
    "num_workers": {"type": "range", "minValue": 2, "maxValue": 6},
    "autoscale.min_workers": {"type": "range", "maxValue": 3},
    "autoscale.max_workers": {"type": "range", "minValue": 2, "maxValue": 7},
    "node_type_id": {"type": "allowlist", "values": ["mem-4", "cpu-16"], "defaultValue": "mem-4"},
    "driver_node_type_id": {"type": "allowlist", "values": ["mem-4", "mem-8"]},
    "custom_tags.env": {"type": "allowlist", "values": ["lab", "live"]},
    "custom_tags.owner": {"type": "unlimited", "defaultValue": "harbour-crew"},
    "custom_tags.cost_center": {"type": "fixed", "value": "cc-0417"},
}
JOB_CLUSTER = {"cluster_id": "tide-7", "cluster_name": "tide tables", "state": "TERMINATED", "cluster_source": "JOB",
               "node_type_id": "cpu-16", "num_workers": 3, "autotermination_minutes": 11,
               "custom_tags": {"env": "lab", "cost_center": "cc-0417", "owner": "harbour-crew"}}


def policies_doc(definition, name="cost-baseline", extra=()):
    item = {"policy_id": "P1", "name": name}
    if definition is not None:
        item["definition"] = definition if isinstance(definition, str) else json.dumps(definition)
    return json.dumps({"policies": [{"policy_id": "P0", "name": "other"}, item, *extra]})


def workspace_docs(ws, policies=None, clusters=None, scopes=None, conf=None):
    docs = {
        "policies": policies if policies is not None else policies_doc(COMPLIANT_RULES),
        "clusters": clusters if clusters is not None else json.dumps({"clusters": [JOB_CLUSTER]}),
        "secret_scopes": scopes if scopes is not None else json.dumps(
            {"scopes": [{"name": "platform", "backend_type": "MANAGED"}]}),
        "workspace_conf": conf if conf is not None else json.dumps({"a": "1", "b": None, "c": "x"}),
    }
    return [(ws, kind, T1, body) for kind, body in docs.items() if body != "SKIP"]


def run(spark, workspaces, exports, settings=C.AuditSettings()):
    ws = spark.createDataFrame(workspaces, WORKSPACES_SCHEMA)
    ex = spark.createDataFrame(exports, INVENTORY_EXPORTS_SCHEMA)
    return A.audit(ws, ex, settings), ws


def ws_row(ws, dry=False):
    return (ws, f"ws-{ws}", "region-1", dry, T0)


def findings_of(audit, ws):
    rows = audit.findings.filter(F.col("workspace_id") == ws).collect()
    return {r["check_name"]: r["severity"] for r in rows}


def test_compliant_workspace_real_and_dry(spark):
    audit, ws = run(spark, [ws_row(1), ws_row(2, dry=True)], workspace_docs(1) + workspace_docs(2))
    real = findings_of(audit, 1)
    assert real == {"cluster_policy_exists": "OK", "auto_termination_enforced": "OK", "max_workers_enforced": "OK",
                    "required_tags_enforced": "OK", "no_all_purpose_clusters": "OK",
                    "platform_secret_scope_exists": "OK", "workspace_configuration_baseline": "OK"}
    dry = findings_of(audit, 2)
    assert dry["no_all_purpose_clusters"] == "WARN" and list(dry.values()).count("OK") == 6
    summary = {r["workspace_id"]: r for r in R.summary(audit.findings, ws).collect()}
    assert (summary[1]["total"], summary[1]["ok"], summary[1]["exit_code"]) == (7, 7, 0)
    assert (summary[2]["warn"], summary[2]["exit_code"], summary[2]["environment"]) == (1, 2, "DRY-RUN")
    gate = R.gate(R.summary(audit.findings, ws)).first()
    assert (gate["exit_code"], gate["workspaces"], gate["failing"], gate["warning"]) == (2, 2, 0, 1)


@pytest.mark.parametrize("definition, expected", [
    (None, {"cluster_policy_exists": "OK", "auto_termination_enforced": "WARN", "max_workers_enforced": "WARN",
            "required_tags_enforced": "FAIL"}),
    ({}, {"cluster_policy_exists": "OK", "auto_termination_enforced": "WARN", "max_workers_enforced": "WARN",
          "required_tags_enforced": "FAIL"}),
    ("{x", {"cluster_policy_exists": "OK", "cluster_policy_definition": "FAIL"}),
    ("[1]", {"cluster_policy_exists": "OK", "cluster_policy_check": "FAIL", "tags_cost_controls_check": "FAIL"}),
    ({**COMPLIANT_RULES, "autotermination_minutes": {"type": "range", "maxValue": 60}},
     {"cluster_policy_exists": "OK", "auto_termination_enforced": "FAIL", "max_workers_enforced": "OK",
      "required_tags_enforced": "OK"}),
    ({**COMPLIANT_RULES, "autotermination_minutes": {"type": "range", "maxValue": 16}},
     {"cluster_policy_exists": "OK", "auto_termination_enforced": "FAIL", "max_workers_enforced": "OK",
      "required_tags_enforced": "OK"}),
    ({**COMPLIANT_RULES, "autotermination_minutes": {"type": "range", "maxValue": "15"}},
     {"cluster_policy_exists": "OK", "cluster_policy_check": "FAIL", "max_workers_enforced": "OK",
      "required_tags_enforced": "OK"}),
    ({**COMPLIANT_RULES, "autotermination_minutes": 15},
     {"cluster_policy_exists": "OK", "cluster_policy_check": "FAIL", "max_workers_enforced": "OK",
      "required_tags_enforced": "OK"}),
    ({**COMPLIANT_RULES, "autotermination_minutes": {"type": "fixed", "value": 15}},
     {"cluster_policy_exists": "OK", "auto_termination_enforced": "WARN", "max_workers_enforced": "OK",
      "required_tags_enforced": "OK"}),
    ({**COMPLIANT_RULES, "num_workers": {"type": "range", "maxValue": 9}},
     {"cluster_policy_exists": "OK", "auto_termination_enforced": "OK", "max_workers_enforced": "FAIL",
      "required_tags_enforced": "OK"}),
    ({**COMPLIANT_RULES, "num_workers": {"type": "range", "maxValue": None}},
     {"cluster_policy_exists": "OK", "auto_termination_enforced": "OK", "tags_cost_controls_check": "FAIL"}),
    ({**COMPLIANT_RULES, "num_workers": "oops"},
     {"cluster_policy_exists": "OK", "auto_termination_enforced": "OK", "max_workers_enforced": "OK",
      "required_tags_enforced": "OK"}),
    ({k: v for k, v in COMPLIANT_RULES.items() if k != "custom_tags.env"} | {"custom_tags.owner": {}},
     {"cluster_policy_exists": "OK", "auto_termination_enforced": "OK", "max_workers_enforced": "OK",
      "required_tags_enforced": "FAIL"}),
])
def test_policy_branches(spark, definition, expected):
    docs = workspace_docs(5, policies=policies_doc(definition))
    audit, _ = run(spark, [ws_row(5)], docs)
    got = {k: v for k, v in findings_of(audit, 5).items() if k not in (
        "no_all_purpose_clusters", "platform_secret_scope_exists", "workspace_configuration_baseline")}
    assert got == expected


def test_policy_missing_lists_available(spark):
    docs = workspace_docs(6, policies=policies_doc(COMPLIANT_RULES, name="Cost-Baseline"))
    audit, _ = run(spark, [ws_row(6)], docs)
    row = C.policy_exists(audit.results).first()
    assert row["severity"] == "FAIL" and row["available_policies"] == ["other", "Cost-Baseline"]
    assert findings_of(audit, 6)["cluster_policy_exists"] == "FAIL"
    assert "auto_termination_enforced" not in findings_of(audit, 6)


def test_first_policy_with_the_name_wins(spark):
    later = {"policy_id": "P9", "name": "cost-baseline",
             "definition": json.dumps({"num_workers": {"type": "range", "maxValue": 99}})}
    docs = workspace_docs(7, policies=policies_doc(COMPLIANT_RULES, extra=[later]))
    audit, _ = run(spark, [ws_row(7)], docs)
    assert C.policy_exists(audit.results).first()["policy_id"] == "P1"
    assert C.max_workers(audit.results).first()["max_values"] == [7.0, 6.0]


def test_unusable_documents_become_errors(spark):
    docs = workspace_docs(8, policies='{"policies": [', clusters="<html>502</html>", scopes="",
                          conf="[1, 2]")
    audit, ws = run(spark, [ws_row(8)], docs)
    assert findings_of(audit, 8) == {"cluster_policy_check": "FAIL", "tags_cost_controls_check": "FAIL",
                                      "clusters_check": "FAIL", "check_secret_scopes": "FAIL",
                                      "workspace_settings_check": "WARN"}
    errors = {r["kind"] for r in inv.load_errors(audit.documents).collect()}
    assert errors == {"policies", "clusters", "secret_scopes", "workspace_conf"}


def test_workspace_without_documents(spark):
    audit, _ = run(spark, [ws_row(9)], workspace_docs(1))
    assert findings_of(audit, 9) == {"cluster_policy_exists": "FAIL", "no_all_purpose_clusters": "OK",
                                      "platform_secret_scope_exists": "FAIL",
                                      "workspace_configuration_baseline": "WARN"}


def test_all_purpose_clusters_and_scope_spelling(spark):
    ui = dict(JOB_CLUSTER, cluster_id="c2", cluster_source="UI")
    no_source = {k: v for k, v in JOB_CLUSTER.items() if k != "cluster_source"} | {"cluster_id": "c3"}
    docs = workspace_docs(10, clusters=json.dumps({"clusters": [JOB_CLUSTER, ui, no_source]}),
                          scopes=json.dumps({"scopes": [{"name": "Platform", "backend_type": "X"},
                                                        {"name": "platform ", "backend_type": "Y"}]}))
    audit, _ = run(spark, [ws_row(10)], docs)
    row = C.all_purpose_clusters(audit.results).first()
    assert row["severity"] == "FAIL" and row["offending_clusters"] == ["c2", "c3"] and row["cluster_count"] is None
    assert C.secret_scope(audit.results).first()["severity"] == "FAIL"


def test_latest_snapshot_and_repeats(spark):
    old = (11, "clusters", T0, json.dumps({"clusters": [dict(JOB_CLUSTER, cluster_source="UI")]}))
    docs = workspace_docs(11) + [old, old]
    audit, _ = run(spark, [ws_row(11)], docs + [docs[1]])
    assert findings_of(audit, 11)["no_all_purpose_clusters"] == "OK"
    prev = A.audit(audit.workspaces, spark.createDataFrame(docs, INVENTORY_EXPORTS_SCHEMA), which="previous")
    changed = drift(prev.findings, audit.findings).collect()
    assert [(r["check_name"], r["previous_severity"], r["current_severity"]) for r in changed] == [
        ("no_all_purpose_clusters", "FAIL", "OK")]


def test_findings_order_and_overview(spark):
    docs = workspace_docs(12, policies=policies_doc({**COMPLIANT_RULES, "num_workers": {"maxValue": 20}}))
    audit, _ = run(spark, [ws_row(12, dry=True)], docs)
    ranked = [(r["rank"], r["check_name"]) for r in R.by_severity(audit.findings).orderBy("rank").collect()]
    assert ranked[0] == (1, "max_workers_enforced") and ranked[1] == (2, "no_all_purpose_clusters")
    assert [n for _, n in ranked[2:]] == ["cluster_policy_exists", "auto_termination_enforced",
                                          "required_tags_enforced", "platform_secret_scope_exists",
                                          "workspace_configuration_baseline"]
    overview = {r["check_name"]: r for r in R.fleet_overview(audit.findings).collect()}
    assert overview["max_workers_enforced"]["fail_share"] == 1.0


def test_fleet_counts_over_the_tables(spark, sf_small):
    findings = A.compliance_audit_run(spark, sf_small)
    summary = A.audit_summary(spark, sf_small).collect()
    assert all(r["ok"] + r["warn"] + r["fail"] == r["total"] for r in summary)
    assert findings.count() == sum(r["total"] for r in summary)
    per_check = findings.groupBy("workspace_id", "check_name").count().filter("count > 1").count()
    assert per_check == 0
    docs = A.audit_report_documents(spark, sf_small).collect()
    assert len(docs) == len(summary)
    parsed = json.loads(docs[0]["document"])
    assert set(parsed) == {"workspace_id", "timestamp", "environment", "dry_run", "findings", "summary"}
    assert parsed["timestamp"].endswith("Z") and len(parsed["timestamp"]) == 27


def test_extra_check_joins_the_findings(spark):
    def region_check(state):
        return state.select("workspace_id", F.lit("region_pinned").alias("check_name"), F.lit("OK").alias("severity"),
                            F.lit(6).alias("check_order"), F.lit(1).alias("emit_order"),
                            F.lit("made-up check").alias("message"), F.lit("{}").alias("details"))
    ws = spark.createDataFrame([ws_row(1)], WORKSPACES_SCHEMA)
    ex = spark.createDataFrame(workspace_docs(1), INVENTORY_EXPORTS_SCHEMA)
    a = A.audit(ws, ex, extra_checks=[region_check])
    assert findings_of(a, 1)["region_pinned"] == "OK" and len(findings_of(a, 1)) == 8


def drift(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Checks whose severity changed between two audits, or which exist in only one."""
    p = previous.select("workspace_id", "check_name", F.col("severity").alias("previous_severity"))
    c = current.select("workspace_id", "check_name", F.col("severity").alias("current_severity"))
    return (p.join(c, ["workspace_id", "check_name"], "full_outer")
            .filter(~F.col("previous_severity").eqNullSafe(F.col("current_severity"))))


def test_drift_restricted_to_changed_workspaces_is_exact(spark, sf_small):
    restricted = {tuple(r) for r in A.compliance_drift(spark, sf_small).collect()}
    full = drift(A._audit(spark, sf_small, "previous").findings, A._audit(spark, sf_small, "latest").findings)
    assert restricted == {tuple(r) for r in full.collect()}


@pytest.mark.parametrize("text, valid", [
    ('{"a": 1}', True), ('{"a": 1} xyz', False), ('{"a": 1}]', False), ('{"a": 1}, {"b": 2}', False), ("", False), (" {} ", True)])
def test_text_behind_a_json_value(spark, text, valid):
    from lakeops.functions.jsontypes import whole_json
    row = spark.createDataFrame([(7, "clusters", T1, text)], INVENTORY_EXPORTS_SCHEMA)
    assert row.select(whole_json(F.col("body")).isNotNull()).first()[0] is valid
    assert inv.documents(row).first()["usable"] is valid
