"""The audit checks, evaluated over one state row per workspace.

Checks, in report order (check_order, then emission order in the group):

1. policy: ``cluster_policy_exists``, ``cluster_policy_definition``,
   ``auto_termination_enforced``, error ``cluster_policy_check``
2. tags and cost: ``max_workers_enforced``, ``required_tags_enforced``,
   error ``tags_cost_controls_check``
3. clusters: ``no_all_purpose_clusters``, error ``clusters_check``
4. secret scopes: ``platform_secret_scope_exists``, error ``check_secret_scopes``
5. settings: ``workspace_configuration_baseline``, error ``workspace_settings_check``

An unusable document turns into an error finding for the checks that need
it, while every other check still runs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeops.functions.jsontypes import as_double, is_empty, json_kind, vget, whole_json
from lakeops.sources import inventory as inv


@dataclass(frozen=True)
class AuditSettings:
    policy_name: str = "cost-baseline"
    scope: str = "platform"
    auto_termination_limit: float = 15
    max_workers_limit: float = 8
    required_tags: tuple[str, ...] = ("owner", "cost_center", "env")
    worker_rules: tuple[str, ...] = ("autoscale.max_workers", "num_workers")


def _key_path(key: str, field: str | None = None) -> str:
    path = '$["' + key.replace('"', '\\"') + '"]'
    return f"{path}.{field}" if field else path


def workspace_state(workspaces: DataFrame, docs: DataFrame, settings: AuditSettings = AuditSettings()) -> DataFrame:
    """One row per workspace with everything the checks read.

    The chosen documents are pivoted to one row per workspace (one small
    aggregation), and each list is then read with array functions on that
    row - the first policy with the target name, the clusters not created by
    jobs, the matching secret scope - so no list is exploded and joined back.
    """
    pivot = docs.groupBy("workspace_id").agg(*[
        F.first(F.when(F.col("kind") == kind, F.struct("top", "usable")), ignorenulls=True).alias(f"_{kind}")
        for kind in inv.KINDS])
    state = workspaces.select("workspace_id", "dry_run").join(pivot, "workspace_id", "left")

    def status(kind):
        doc = F.col(f"_{kind}")
        return F.when(doc.isNull(), F.lit(None).cast("string")).when(doc["usable"], "ok").otherwise("unusable")

    def items(kind, key, element):
        parsed = F.from_json(F.col(f"_{kind}")["top"].getItem(key), T.ArrayType(element))
        return F.coalesce(parsed, F.array().cast(T.ArrayType(element)))

    state = state.withColumns({f"{kind}_doc": status(kind) for kind in inv.KINDS})
    state = state.withColumns({
        "_policies_list": items("policies", "policies", inv.POLICY_ELEMENT),
        "_clusters_list": items("clusters", "clusters", inv.CLUSTER_ELEMENT),
        "_scopes_list": items("secret_scopes", "scopes", inv.SCOPE_ELEMENT),
    })
    targets = F.filter("_policies_list", lambda p: p["name"] == F.lit(settings.policy_name))
    scope_hits = F.filter("_scopes_list", lambda x: x["name"] == F.lit(settings.scope))
    offenders = F.filter("_clusters_list", lambda c: ~c["cluster_source"].eqNullSafe(F.lit("JOB")))
    state = state.withColumns({
        "_names": F.transform("_policies_list", lambda p: p["name"]),
        "_target": F.try_element_at(targets, F.lit(1)),
        "_n_clusters": F.size("_clusters_list"),
        "_offenders": F.transform(offenders, lambda c: F.struct(
            *[c[f].alias(f) for f in ("cluster_id", "cluster_name", "state", "cluster_source")])),
        "_scope_hits": F.size(scope_hits),
        "_scope_backend": F.try_element_at(scope_hits, F.lit(1))["backend_type"],
        "config_count": F.when(F.col("workspace_conf_doc") == "ok",
                               F.size(F.col("_workspace_conf")["top"]).cast("long")),
    })

    definition_text = F.col("_target.definition")
    state = state.withColumns({
        "policy_usable": F.col("policies_doc").isNull() | (F.col("policies_doc") == "ok"),
        "available_policies": F.coalesce(F.col("_names"), F.array().cast("array<string>")),
        "has_target": F.col("_target").isNotNull(),
        "policy_id": F.col("_target.policy_id"),
        "definition": definition_text,
        "_def": whole_json(F.coalesce(definition_text, F.lit("{}"))),
    })
    state = state.withColumns({
        "definition_is_json": F.col("_def").isNotNull(),
        "definition_is_object": json_kind(F.col("_def")) == "object",
    })

    # auto-termination: the rule must be an object (absent counts as {}), its maxValue a number or null
    # Every policy value the checks read is extracted once as a named column, so each
    # type test refers to a column instead of repeating the path lookup.
    values = {"_auto_rule": _key_path("autotermination_minutes"),
              "_auto_max": _key_path("autotermination_minutes", "maxValue")}
    for i, key in enumerate(settings.worker_rules):
        values[f"_worker{i}"] = _key_path(key)
        values[f"_worker{i}_max"] = _key_path(key, "maxValue")
    for t in settings.required_tags:
        values[f"_tag_{t}"] = _key_path(f"custom_tags.{t}")
    state = state.withColumns({name: vget(F.col("_def"), path) for name, path in values.items()})
    state = state.withColumns({f"{name}_kind": json_kind(F.col(name)) for name in values})

    state = state.withColumns({
        "auto_max_value": as_double(F.col("_auto_max"), F.col("_auto_max_kind")),
        "auto_error": F.col("definition_is_object") & (
            ~F.col("_auto_rule_kind").isin("absent", "object")
            | ~F.col("_auto_max_kind").isin("absent", "null", "number")),
    })

    # worker caps: collect maxValue from each worker rule that is an object holding the key
    collected = [
        F.when((F.col(f"_worker{i}_kind") == "object") & (F.col(f"_worker{i}_max_kind") != "absent"),
               F.struct(F.col(f"_worker{i}_max_kind").alias("kind"),
                        as_double(F.col(f"_worker{i}_max"), F.col(f"_worker{i}_max_kind")).alias("value")))
        for i in range(len(settings.worker_rules))]
    state = state.withColumn("_workers", F.array_compact(F.array(*collected)))
    state = state.withColumns({
        "worker_error": F.col("definition_is_object") & F.exists("_workers", lambda x: x["kind"] != "number"),
        "max_values": F.transform("_workers", lambda x: x["value"]),
        "_worker_sections": F.array(*[
            F.coalesce(f"_worker{i}", F.parse_json(F.lit("{}"))) for i in range(len(settings.worker_rules))]),
        "missing_tags": F.array_compact(F.array(*[
            F.when(is_empty(F.col(f"_tag_{t}"), F.col(f"_tag_{t}_kind")), F.lit(t)) for t in settings.required_tags])),
    })

    state = state.withColumns({
        "cluster_count": F.col("_n_clusters").cast("long"),
        "offending_clusters": F.col("_offenders.cluster_id"),
        "scope_found": F.col("_scope_hits") > 0,
        "scope_backend": F.col("_scope_backend"),
    })
    return state


def _finding(check: str, order: int, emit: int, severity: Column, message: Column, details: Column) -> Column:
    return F.struct(
        F.lit(check).alias("check_name"), severity.alias("severity"), F.lit(order).alias("check_order"),
        F.lit(emit).alias("emit_order"), message.alias("message"), details.alias("details"))


def _when(cond: Column, finding: Column) -> Column:
    return F.when(cond, finding)


def check_results(state: DataFrame, settings: AuditSettings = AuditSettings()) -> DataFrame:
    """Typed result columns of every check, one row per workspace (NULL where a check emits nothing)."""
    s = settings
    pol_ok = F.col("policy_usable")
    target = pol_ok & F.col("has_target")
    judged = target & F.col("definition_is_object")
    auto_sev = (F.when(F.col("_auto_max_kind").isin("absent", "null"), F.lit("WARN"))
                .when(F.col("auto_max_value") <= s.auto_termination_limit, F.lit("OK"))
                .otherwise(F.lit("FAIL")))
    worker_sev = (F.when(F.size("max_values") == 0, F.lit("WARN"))
                  .when(F.forall("max_values", lambda v: v <= s.max_workers_limit), F.lit("OK"))
                  .otherwise(F.lit("FAIL")))
    clusters_ok = F.col("clusters_doc").isNull() | (F.col("clusters_doc") == "ok")
    cluster_sev = (F.when(F.col("cluster_count") == 0, F.lit("OK"))
                   .when(F.col("dry_run"), F.lit("WARN"))
                   .when(F.size("offending_clusters") > 0, F.lit("FAIL"))
                   .otherwise(F.lit("OK")))
    scopes_ok = F.col("secret_scopes_doc").isNull() | (F.col("secret_scopes_doc") == "ok")
    conf_ok = F.col("workspace_conf_doc").isNull() | (F.col("workspace_conf_doc") == "ok")
    return state.withColumns({
        "exists_sev": F.when(pol_ok, F.when(F.col("has_target"), "OK").otherwise("FAIL")),
        "definition_sev": F.when(target & ~F.col("definition_is_json"), F.lit("FAIL")),
        "auto_sev": F.when(judged & ~F.col("auto_error"), auto_sev),
        "workers_sev": F.when(judged & ~F.col("worker_error"), worker_sev),
        "tags_sev": F.when(judged & ~F.col("worker_error"),
                           F.when(F.size("missing_tags") == 0, "OK").otherwise("FAIL")),
        "clusters_sev": F.when(clusters_ok, cluster_sev),
        "scope_sev": F.when(scopes_ok, F.when(F.col("scope_found"), "OK").otherwise("FAIL")),
        "conf_sev": F.when(conf_ok, F.when(F.coalesce(F.col("config_count"), F.lit(0)) > 0, "OK").otherwise("WARN")),
        "policy_error": (F.col("policies_doc") == "unusable")
                        | (target & F.col("definition_is_json") & ~F.col("definition_is_object"))
                        | (judged & F.col("auto_error")),
        "tags_error": (F.col("policies_doc") == "unusable")
                      | (target & F.col("definition_is_json") & ~F.col("definition_is_object"))
                      | (judged & F.col("worker_error")),
        "clusters_error": F.col("clusters_doc") == "unusable",
        "scopes_error": F.col("secret_scopes_doc") == "unusable",
        "conf_error": F.col("workspace_conf_doc") == "unusable",
    })


def findings(results: DataFrame, settings: AuditSettings = AuditSettings()) -> DataFrame:
    """All findings, one row each: workspace_id, check_name, severity, check_order, emit_order, message, details."""
    s = settings
    c = F.col
    mode = F.when(c("dry_run"), F.lit("DRY-RUN")).otherwise(F.lit("REAL"))
    error_text = F.lit("inventory document is not a JSON object")
    items = [
        _when(c("exists_sev").isNotNull(), _finding(
            "cluster_policy_exists", 1, 1, c("exists_sev"),
            F.when(c("exists_sev") == "OK", F.lit(f"Baseline policy '{s.policy_name}' is defined"))
             .otherwise(F.lit(f"No cluster policy is named '{s.policy_name}'")),
            F.when(c("exists_sev") == "OK", F.to_json(F.struct(c("policy_id").alias("policy_id"))))
             .otherwise(F.to_json(F.struct(c("available_policies").alias("available_policies")))))),
        _when(c("definition_sev").isNotNull(), _finding(
            "cluster_policy_definition", 1, 2, c("definition_sev"),
            F.lit("Baseline policy definition is not valid JSON"),
            F.to_json(F.struct(c("definition").alias("definition"))))),
        _when(c("auto_sev").isNotNull(), _finding(
            "auto_termination_enforced", 1, 3, c("auto_sev"),
            F.when(c("auto_sev") == "WARN", F.lit("Policy sets no auto-termination cap"))
             .when(c("auto_sev") == "OK", F.format_string(
                 "Auto-termination capped at %s minutes (limit %s)", c("auto_max_value"), F.lit(s.auto_termination_limit)))
             .otherwise(F.format_string("Auto-termination cap of %s minutes is above the limit of %s",
                                        c("auto_max_value"), F.lit(s.auto_termination_limit))),
            F.when(c("auto_sev") == "WARN", F.to_json(F.struct(
                F.coalesce(c("_auto_rule"), F.parse_json(F.lit("{}"))).alias("policy_section"))))
             .when(c("auto_sev") == "OK", F.to_json(F.struct(c("auto_max_value").alias("max_value"))))
             .otherwise(F.to_json(F.struct(c("auto_max_value").alias("max_value"),
                                           F.lit(f"<={s.auto_termination_limit:g}").alias("expected")))))),
        _when(c("policy_error"), _finding(
            "cluster_policy_check", 1, 4, F.lit("FAIL"), F.lit("Baseline policy could not be evaluated"),
            F.to_json(F.struct(error_text.alias("error"))))),
        _when(c("workers_sev").isNotNull(), _finding(
            "max_workers_enforced", 2, 1, c("workers_sev"),
            F.when(c("workers_sev") == "WARN", F.lit("Policy sets no worker cap"))
             .when(c("workers_sev") == "OK", F.format_string(
                 "Workers capped at %s (limit %s)", F.array_max("max_values"), F.lit(s.max_workers_limit)))
             .otherwise(F.format_string("Worker cap of %s is above the limit of %s", F.array_max("max_values"),
                                        F.lit(s.max_workers_limit))),
            F.when(c("workers_sev") == "WARN", F.to_json(F.struct(c("_worker_sections").alias("policy_sections"))))
             .when(c("workers_sev") == "OK", F.to_json(F.struct(c("max_values").alias("max_values"))))
             .otherwise(F.to_json(F.struct(c("max_values").alias("max_values"),
                                           F.lit(f"<={s.max_workers_limit:g}").alias("expected")))))),
        _when(c("tags_sev").isNotNull(), _finding(
            "required_tags_enforced", 2, 2, c("tags_sev"),
            F.when(c("tags_sev") == "OK", F.lit("Policy enforces the tags " + ", ".join(s.required_tags)))
             .otherwise(F.concat(F.lit("Policy does not enforce the tags "), F.array_join("missing_tags", ", "))),
            F.when(c("tags_sev") == "OK", F.to_json(F.struct(
                F.array(*[F.lit(t) for t in s.required_tags]).alias("tags"))))
             .otherwise(F.to_json(F.struct(
                 c("missing_tags").alias("missing_tags"),
                 F.array_except(F.array(*[F.lit(t) for t in s.required_tags]), "missing_tags").alias("configured_tags")))))),
        _when(c("tags_error"), _finding(
            "tags_cost_controls_check", 2, 3, F.lit("FAIL"), F.lit("Worker and tag rules could not be evaluated"),
            F.to_json(F.struct(error_text.alias("error"))))),
        _when(c("clusters_sev").isNotNull(), _finding(
            "no_all_purpose_clusters", 3, 1, c("clusters_sev"),
            F.when(c("cluster_count") == 0, F.lit("Workspace lists no clusters"))
             .when(c("clusters_sev") == "WARN", F.lit("Dry-run inventory: cluster sources are not judged"))
             .when(c("clusters_sev") == "FAIL", F.format_string(
                 "%d cluster(s) not created by jobs", F.size("offending_clusters")))
             .otherwise(F.lit("Every cluster was created by a job")),
            F.when(c("clusters_sev") == "FAIL", F.to_json(F.struct(c("_offenders").alias("clusters"))))
             .otherwise(F.to_json(F.struct(c("cluster_count").alias("cluster_count")))))),
        _when(c("clusters_error"), _finding(
            "clusters_check", 3, 2, F.lit("FAIL"), F.lit("Cluster inventory could not be read"),
            F.to_json(F.struct(error_text.alias("error"))))),
        _when(c("scope_sev").isNotNull(), _finding(
            "platform_secret_scope_exists", 4, 1, c("scope_sev"),
            F.when(c("scope_sev") == "OK", F.lit(f"Secret scope '{s.scope}' is present"))
             .otherwise(F.lit(f"Secret scope '{s.scope}' is missing")),
            F.to_json(F.struct(F.lit(s.scope).alias("scope_name"), c("scope_backend").alias("backend_type"))))),
        _when(c("scopes_error"), _finding(
            "check_secret_scopes", 4, 2, F.lit("FAIL"), F.lit("Secret scope inventory could not be read"),
            F.to_json(F.struct(error_text.alias("error"))))),
        _when(c("conf_sev").isNotNull(), _finding(
            "workspace_configuration_baseline", 5, 1, c("conf_sev"),
            F.when(c("conf_sev") == "OK", F.lit("Workspace settings were read"))
             .otherwise(F.lit("No workspace settings are available")),
            F.when(c("conf_sev") == "OK", F.to_json(F.struct(c("config_count").alias("config_count"),
                                                             mode.alias("mode"))))
             .otherwise(F.lit("{}")))),
        _when(c("conf_error"), _finding(
            "workspace_settings_check", 5, 2, F.lit("WARN"), F.lit("Workspace settings could not be read"),
            F.to_json(F.struct(error_text.alias("error"))))),
    ]
    return results.select("workspace_id", F.inline(F.array_compact(F.array(*items))))


# ---- one result table per check ------------------------------------------------------------

def policy_exists(results: DataFrame) -> DataFrame:
    ok = F.col("exists_sev") == "OK"
    return results.filter(F.col("exists_sev").isNotNull()).select(
        "workspace_id", F.lit("cluster_policy_exists").alias("check_name"), F.col("exists_sev").alias("severity"),
        F.when(ok, F.col("policy_id")).alias("policy_id"),
        F.when(~ok, F.col("available_policies")).alias("available_policies"))


def policy_definition(results: DataFrame) -> DataFrame:
    return results.filter(F.col("definition_sev").isNotNull()).select(
        "workspace_id", F.lit("cluster_policy_definition").alias("check_name"),
        F.col("definition_sev").alias("severity"), "definition")


def auto_termination(results: DataFrame) -> DataFrame:
    return results.filter(F.col("auto_sev").isNotNull()).select(
        "workspace_id", F.lit("auto_termination_enforced").alias("check_name"), F.col("auto_sev").alias("severity"),
        F.col("auto_max_value").alias("max_value"))


def max_workers(results: DataFrame) -> DataFrame:
    return results.filter(F.col("workers_sev").isNotNull()).select(
        "workspace_id", F.lit("max_workers_enforced").alias("check_name"), F.col("workers_sev").alias("severity"),
        "max_values")


def required_tags(results: DataFrame) -> DataFrame:
    return results.filter(F.col("tags_sev").isNotNull()).select(
        "workspace_id", F.lit("required_tags_enforced").alias("check_name"), F.col("tags_sev").alias("severity"),
        F.when(F.col("tags_sev") == "FAIL", F.col("missing_tags")).alias("missing_tags"))


def all_purpose_clusters(results: DataFrame) -> DataFrame:
    fail = F.col("clusters_sev") == "FAIL"
    return results.filter(F.col("clusters_sev").isNotNull()).select(
        "workspace_id", F.lit("no_all_purpose_clusters").alias("check_name"), F.col("clusters_sev").alias("severity"),
        F.when(~fail, F.col("cluster_count")).alias("cluster_count"),
        F.when(fail, F.col("offending_clusters")).alias("offending_clusters"))


def secret_scope(results: DataFrame) -> DataFrame:
    return results.filter(F.col("scope_sev").isNotNull()).select(
        "workspace_id", F.lit("platform_secret_scope_exists").alias("check_name"), F.col("scope_sev").alias("severity"),
        F.when(F.col("scope_sev") == "OK", F.col("scope_backend")).alias("backend_type"))


def workspace_conf(results: DataFrame) -> DataFrame:
    ok = F.col("conf_sev") == "OK"
    return results.filter(F.col("conf_sev").isNotNull()).select(
        "workspace_id", F.lit("workspace_configuration_baseline").alias("check_name"),
        F.col("conf_sev").alias("severity"),
        F.when(ok, F.col("config_count")).alias("config_count"),
        F.when(ok, F.when(F.col("dry_run"), "DRY-RUN").otherwise("REAL")).alias("mode"))


ERROR_CHECKS = [
    ("policy_error", "cluster_policy_check", "FAIL"),
    ("tags_error", "tags_cost_controls_check", "FAIL"),
    ("clusters_error", "clusters_check", "FAIL"),
    ("scopes_error", "check_secret_scopes", "FAIL"),
    ("conf_error", "workspace_settings_check", "WARN"),
]


def errors(results: DataFrame) -> DataFrame:
    rows = [F.when(F.col(flag), F.struct(F.lit(name).alias("check_name"), F.lit(sev).alias("severity")))
            for flag, name, sev in ERROR_CHECKS]
    return results.select("workspace_id", F.inline(F.array_compact(F.array(*rows))))
