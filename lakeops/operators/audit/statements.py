"""DuckDB statements of the audit checks over ``workspaces`` and ``inventory_exports``.

They restate each check with DuckDB's JSON functions (policy 'cost-baseline',
scope 'platform', limits 15 and 8), as an independent statement of what the
Spark checks return.
"""

from lakeops.sources.inventory import INVENTORY_CLUSTERS_SQL, INVENTORY_POLICIES_SQL

_NUMERIC = "('BIGINT', 'UBIGINT', 'DOUBLE')"

_STATE_SQL = f"""
WITH latest AS (
  SELECT workspace_id, kind, arg_max(body, exported_at) AS body FROM inventory_exports GROUP BY ALL
), status AS (
  SELECT workspace_id, kind,
         coalesce(CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT', false) AS usable, body
  FROM latest
), pols AS ({INVENTORY_POLICIES_SQL}),
names AS (SELECT workspace_id, list(name ORDER BY position) AS names FROM pols GROUP BY ALL),
target AS (
  SELECT workspace_id, arg_min(policy_id, position) AS policy_id, arg_min(definition, position) AS definition,
         true AS has_target
  FROM pols WHERE name = 'cost-baseline' GROUP BY ALL
), clus AS ({INVENTORY_CLUSTERS_SQL}),
cagg AS (
  SELECT workspace_id, count(*) AS n,
         list(cluster_id ORDER BY position) FILTER (WHERE cluster_source IS DISTINCT FROM 'JOB') AS offenders
  FROM clus GROUP BY ALL
), scopes AS (
  SELECT workspace_id, s.name AS name, s.backend_type AS backend_type, position FROM (
    SELECT workspace_id, generate_subscripts(arr, 1) - 1 AS position, unnest(arr) AS s FROM (
      SELECT workspace_id, from_json(json_extract(body, '$.scopes'), '[{{"name":"VARCHAR","backend_type":"VARCHAR"}}]') AS arr
      FROM status WHERE kind = 'secret_scopes' AND usable))
), sagg AS (
  SELECT workspace_id, arg_min(backend_type, position) AS backend FROM scopes WHERE name = 'platform' GROUP BY ALL
), conf AS (
  SELECT workspace_id, len(json_keys(body)) AS config_count FROM status WHERE kind = 'workspace_conf' AND usable
), base AS (
  SELECT w.workspace_id, w.dry_run,
         (SELECT CASE WHEN usable THEN 'ok' ELSE 'unusable' END FROM status s WHERE s.workspace_id = w.workspace_id AND kind = 'policies') AS pol_doc,
         (SELECT CASE WHEN usable THEN 'ok' ELSE 'unusable' END FROM status s WHERE s.workspace_id = w.workspace_id AND kind = 'clusters') AS clu_doc,
         (SELECT CASE WHEN usable THEN 'ok' ELSE 'unusable' END FROM status s WHERE s.workspace_id = w.workspace_id AND kind = 'secret_scopes') AS scp_doc,
         (SELECT CASE WHEN usable THEN 'ok' ELSE 'unusable' END FROM status s WHERE s.workspace_id = w.workspace_id AND kind = 'workspace_conf') AS cnf_doc,
         coalesce(n.names, []) AS available_policies, coalesce(t.has_target, false) AS has_target, t.policy_id,
         t.definition, coalesce(t.definition, '{{}}') AS def,
         coalesce(c.n, 0) AS cluster_count, coalesce(c.offenders, []) AS offenders,
         g.backend, g.workspace_id IS NOT NULL AS scope_found, f.config_count
  FROM workspaces w LEFT JOIN names n USING (workspace_id) LEFT JOIN target t USING (workspace_id)
       LEFT JOIN cagg c USING (workspace_id) LEFT JOIN sagg g USING (workspace_id) LEFT JOIN conf f USING (workspace_id)
), parsed AS (
  SELECT *, coalesce(pol_doc, 'ok') = 'ok' AS pol_ok, json_valid(def) AS def_json,
         coalesce(CASE WHEN json_valid(def) THEN json_type(def) END = 'OBJECT', false) AS def_obj
  FROM base
), rules AS (
  SELECT *,
    CASE WHEN def_obj THEN json_extract(def, '$."autotermination_minutes"') END AS auto_rule,
    CASE WHEN def_obj THEN json_extract(def, '$."autoscale.max_workers"') END AS w1,
    CASE WHEN def_obj THEN json_extract(def, '$."num_workers"') END AS w2,
    CASE WHEN def_obj THEN json_extract(def, '$."custom_tags.owner"') END AS t_owner,
    CASE WHEN def_obj THEN json_extract(def, '$."custom_tags.cost_center"') END AS t_cc,
    CASE WHEN def_obj THEN json_extract(def, '$."custom_tags.env"') END AS t_env
  FROM parsed
), kinds AS (
  SELECT *,
    json_type(auto_rule) AS auto_kind,
    CASE WHEN json_type(auto_rule) = 'OBJECT' THEN json_extract(auto_rule, '$.maxValue') END AS auto_max,
    CASE WHEN json_type(w1) = 'OBJECT' THEN json_extract(w1, '$.maxValue') END AS m1,
    CASE WHEN json_type(w2) = 'OBJECT' THEN json_extract(w2, '$.maxValue') END AS m2
  FROM rules
), judged AS (
  SELECT *,
    def_obj AND ((auto_kind IS NOT NULL AND auto_kind <> 'OBJECT')
                 OR (json_type(auto_max) IS NOT NULL AND json_type(auto_max) <> 'NULL'
                     AND json_type(auto_max) NOT IN {_NUMERIC})) AS auto_error,
    def_obj AND ((m1 IS NOT NULL AND json_type(m1) NOT IN {_NUMERIC})
                 OR (m2 IS NOT NULL AND json_type(m2) NOT IN {_NUMERIC})) AS worker_error,
    list_concat(CASE WHEN m1 IS NOT NULL THEN [TRY_CAST(m1 AS DOUBLE)] ELSE [] END,
                CASE WHEN m2 IS NOT NULL THEN [TRY_CAST(m2 AS DOUBLE)] ELSE [] END) AS max_values
  FROM kinds
)
"""


def _empty(entry: str) -> str:
    return (f"({entry} IS NULL OR CAST({entry} AS VARCHAR) IN ('null', '{{}}', '[]', '\"\"', 'false') "
            f"OR (json_type({entry}) IN {_NUMERIC} AND CAST({entry} AS DOUBLE) = 0))")


AUDIT_POLICY_EXISTS_SQL = _STATE_SQL + """
SELECT workspace_id, 'cluster_policy_exists' AS check_name, CASE WHEN has_target THEN 'OK' ELSE 'FAIL' END AS severity,
       CASE WHEN has_target THEN policy_id END AS policy_id,
       CASE WHEN NOT has_target THEN available_policies END AS available_policies
FROM judged WHERE pol_ok
"""

AUDIT_POLICY_DEFINITION_SQL = _STATE_SQL + """
SELECT workspace_id, 'cluster_policy_definition' AS check_name, 'FAIL' AS severity, definition
FROM judged WHERE pol_ok AND has_target AND NOT def_json
"""

AUDIT_AUTO_TERMINATION_SQL = _STATE_SQL + """
SELECT workspace_id, 'auto_termination_enforced' AS check_name,
       CASE WHEN auto_max IS NULL OR json_type(auto_max) = 'NULL' THEN 'WARN'
            WHEN CAST(auto_max AS DOUBLE) <= 15 THEN 'OK' ELSE 'FAIL' END AS severity,
       CASE WHEN json_type(auto_max) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(auto_max AS DOUBLE) END AS max_value
FROM judged WHERE pol_ok AND has_target AND def_obj AND NOT auto_error
"""

AUDIT_MAX_WORKERS_SQL = _STATE_SQL + """
SELECT workspace_id, 'max_workers_enforced' AS check_name,
       CASE WHEN len(max_values) = 0 THEN 'WARN' WHEN list_max(max_values) <= 8 THEN 'OK' ELSE 'FAIL' END AS severity,
       max_values
FROM judged WHERE pol_ok AND has_target AND def_obj AND NOT worker_error
"""

AUDIT_REQUIRED_TAGS_SQL = _STATE_SQL + f"""
, tags AS (
  SELECT *, list_concat(CASE WHEN {_empty('t_owner')} THEN ['owner'] ELSE [] END,
                        CASE WHEN {_empty('t_cc')} THEN ['cost_center'] ELSE [] END,
                        CASE WHEN {_empty('t_env')} THEN ['env'] ELSE [] END) AS missing
  FROM judged WHERE pol_ok AND has_target AND def_obj AND NOT worker_error
)
SELECT workspace_id, 'required_tags_enforced' AS check_name, CASE WHEN len(missing) = 0 THEN 'OK' ELSE 'FAIL' END AS severity,
       CASE WHEN len(missing) > 0 THEN missing END AS missing_tags
FROM tags
"""

AUDIT_ALL_PURPOSE_CLUSTERS_SQL = _STATE_SQL + """
SELECT workspace_id, 'no_all_purpose_clusters' AS check_name,
       CASE WHEN cluster_count = 0 THEN 'OK' WHEN dry_run THEN 'WARN' WHEN len(offenders) > 0 THEN 'FAIL' ELSE 'OK' END
         AS severity,
       CASE WHEN cluster_count = 0 OR dry_run OR len(offenders) = 0 THEN cluster_count END AS cluster_count,
       CASE WHEN NOT (cluster_count = 0 OR dry_run OR len(offenders) = 0) THEN offenders END AS offending_clusters
FROM judged WHERE coalesce(clu_doc, 'ok') = 'ok'
"""

AUDIT_SECRET_SCOPE_SQL = _STATE_SQL + """
SELECT workspace_id, 'platform_secret_scope_exists' AS check_name, CASE WHEN scope_found THEN 'OK' ELSE 'FAIL' END AS severity,
       CASE WHEN scope_found THEN backend END AS backend_type
FROM judged WHERE coalesce(scp_doc, 'ok') = 'ok'
"""

AUDIT_WORKSPACE_CONF_SQL = _STATE_SQL + """
SELECT workspace_id, 'workspace_configuration_baseline' AS check_name,
       CASE WHEN coalesce(config_count, 0) > 0 THEN 'OK' ELSE 'WARN' END AS severity,
       CASE WHEN coalesce(config_count, 0) > 0 THEN config_count END AS config_count,
       CASE WHEN coalesce(config_count, 0) > 0 THEN CASE WHEN dry_run THEN 'DRY-RUN' ELSE 'REAL' END END AS mode
FROM judged WHERE coalesce(cnf_doc, 'ok') = 'ok'
"""

AUDIT_ERRORS_SQL = _STATE_SQL + """
SELECT workspace_id, 'cluster_policy_check' AS check_name, 'FAIL' AS severity FROM judged
WHERE pol_doc = 'unusable' OR (pol_ok AND has_target AND def_json AND NOT def_obj)
   OR (pol_ok AND has_target AND def_obj AND auto_error)
UNION ALL
SELECT workspace_id, 'tags_cost_controls_check', 'FAIL' FROM judged
WHERE pol_doc = 'unusable' OR (pol_ok AND has_target AND def_json AND NOT def_obj)
   OR (pol_ok AND has_target AND def_obj AND worker_error)
UNION ALL SELECT workspace_id, 'clusters_check', 'FAIL' FROM judged WHERE clu_doc = 'unusable'
UNION ALL SELECT workspace_id, 'check_secret_scopes', 'FAIL' FROM judged WHERE scp_doc = 'unusable'
UNION ALL SELECT workspace_id, 'workspace_settings_check', 'WARN' FROM judged WHERE cnf_doc = 'unusable'
"""


def _check_rows(sql: str, order: int, emit: int) -> str:
    return f"SELECT workspace_id, check_name, severity, {order} AS check_order, {emit} AS emit_order FROM ({sql})"


_ERROR_ORDER = """
CASE check_name WHEN 'cluster_policy_check' THEN 1 WHEN 'tags_cost_controls_check' THEN 2
  WHEN 'clusters_check' THEN 3 WHEN 'check_secret_scopes' THEN 4 ELSE 5 END"""
_ERROR_EMIT = """
CASE check_name WHEN 'cluster_policy_check' THEN 4 WHEN 'tags_cost_controls_check' THEN 3 ELSE 2 END"""

# Every finding of the audit: the check statements above, with report order.
AUDIT_FINDINGS_SQL = " UNION ALL ".join([
    _check_rows(AUDIT_POLICY_EXISTS_SQL, 1, 1),
    _check_rows(AUDIT_POLICY_DEFINITION_SQL, 1, 2),
    _check_rows(AUDIT_AUTO_TERMINATION_SQL, 1, 3),
    _check_rows(AUDIT_MAX_WORKERS_SQL, 2, 1),
    _check_rows(AUDIT_REQUIRED_TAGS_SQL, 2, 2),
    _check_rows(AUDIT_ALL_PURPOSE_CLUSTERS_SQL, 3, 1),
    _check_rows(AUDIT_SECRET_SCOPE_SQL, 4, 1),
    _check_rows(AUDIT_WORKSPACE_CONF_SQL, 5, 1),
    f"SELECT workspace_id, check_name, severity, {_ERROR_ORDER} AS check_order, {_ERROR_EMIT} AS emit_order "
    f"FROM ({AUDIT_ERRORS_SQL})",
])

COMPLIANCE_AUDIT_RUN_SQL = f"""
SELECT workspace_id, check_name, severity, CAST(check_order AS INTEGER) AS check_order
FROM ({AUDIT_FINDINGS_SQL})
"""

AUDIT_SUMMARY_SQL = f"""
WITH f AS ({AUDIT_FINDINGS_SQL}), c AS (
  SELECT workspace_id, count(*) AS total, count(*) FILTER (WHERE severity = 'OK') AS ok,
         count(*) FILTER (WHERE severity = 'WARN') AS warn, count(*) FILTER (WHERE severity = 'FAIL') AS fail
  FROM f GROUP BY ALL
)
SELECT w.workspace_id, coalesce(total, 0) AS total, coalesce(ok, 0) AS ok, coalesce(warn, 0) AS warn,
       coalesce(fail, 0) AS fail, CASE WHEN w.dry_run THEN 'DRY-RUN' ELSE 'REAL' END AS environment,
       CAST(CASE WHEN coalesce(fail, 0) > 0 THEN 3 WHEN coalesce(warn, 0) > 0 THEN 2 ELSE 0 END AS INTEGER) AS exit_code
FROM workspaces w LEFT JOIN c USING (workspace_id)
"""

AUDIT_GATE_SQL = f"""
WITH s AS ({AUDIT_SUMMARY_SQL})
SELECT CAST(coalesce(max(exit_code), 0) AS INTEGER) AS exit_code, count(*) AS workspaces,
       count(*) FILTER (WHERE exit_code = 3) AS failing, count(*) FILTER (WHERE exit_code = 2) AS warning
FROM s
"""

FINDINGS_BY_SEVERITY_SQL = f"""
SELECT workspace_id,
       CAST(row_number() OVER (PARTITION BY workspace_id ORDER BY
            CASE severity WHEN 'FAIL' THEN 0 WHEN 'WARN' THEN 1 ELSE 2 END, check_order, emit_order) AS INTEGER) AS rank,
       check_name, severity
FROM ({AUDIT_FINDINGS_SQL})
"""

FLEET_COMPLIANCE_OVERVIEW_SQL = f"""
SELECT check_name, count(DISTINCT workspace_id) FILTER (WHERE severity = 'OK') AS ok,
       count(DISTINCT workspace_id) FILTER (WHERE severity = 'WARN') AS warn,
       count(DISTINCT workspace_id) FILTER (WHERE severity = 'FAIL') AS fail,
       count(DISTINCT workspace_id) FILTER (WHERE severity = 'FAIL')
         / (count(DISTINCT workspace_id) FILTER (WHERE severity = 'OK')
            + count(DISTINCT workspace_id) FILTER (WHERE severity = 'WARN')
            + count(DISTINCT workspace_id) FILTER (WHERE severity = 'FAIL')) AS fail_share
FROM ({AUDIT_FINDINGS_SQL}) GROUP BY check_name
"""


def _scalar_text(expr: str) -> str:
    """Text of a JSON scalar (strings as they are, numbers and booleans as written); NULL otherwise."""
    return (f"CASE WHEN json_type({expr}) IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') "
            f"THEN json_extract_string({expr}, '$') END")


def _number(expr: str) -> str:
    return f"CASE WHEN json_type({expr}) IN {_NUMERIC} THEN CAST({expr} AS DOUBLE) END"


POLICY_RULES_SQL = _STATE_SQL + f"""
, defs AS (
  SELECT workspace_id, def FROM judged WHERE pol_ok AND has_target AND def_obj
), entries AS (
  SELECT workspace_id, k AS attribute, json_extract(def, '$."' || k || '"') AS r
  FROM (SELECT workspace_id, def, unnest(json_keys(def)) AS k FROM defs)
), parts AS (
  SELECT workspace_id, attribute, json_type(r) = 'OBJECT' AS obj,
         json_extract(r, '$.type') AS t, json_extract(r, '$.minValue') AS mn, json_extract(r, '$.maxValue') AS mx,
         json_extract(r, '$.values') AS vs, json_extract(r, '$.value') AS v, json_extract(r, '$.defaultValue') AS dv
  FROM entries
)
SELECT workspace_id, attribute,
       CASE WHEN obj THEN {_scalar_text('t')} END AS rule_type,
       CASE WHEN obj THEN {_number('mn')} END AS min_value,
       CASE WHEN obj THEN {_number('mx')} END AS max_value,
       CASE WHEN obj AND json_type(vs) = 'ARRAY'
                 AND coalesce(list_bool_and(list_transform(CAST(json_extract(vs, '$[*]') AS JSON[]),
                                                           lambda x: json_type(x) = 'VARCHAR')), true)
            THEN CAST(from_json(vs, '["VARCHAR"]') AS VARCHAR[]) END AS allowed_values,
       CASE WHEN obj THEN {_scalar_text('v')} END AS fixed_value,
       CASE WHEN obj THEN {_scalar_text('dv')} END AS default_value
FROM parts
"""

CLUSTER_RULE_VIOLATIONS_SQL = f"""
WITH rules AS ({POLICY_RULES_SQL}), clusters AS ({INVENTORY_CLUSTERS_SQL}),
pairs AS (
  SELECT c.workspace_id, c.position, c.cluster_id, r.attribute, r.rule_type, r.min_value, r.max_value,
         r.allowed_values, r.fixed_value,
         CASE r.attribute
           WHEN 'num_workers' THEN CAST(c.num_workers AS VARCHAR)
           WHEN 'autoscale.min_workers' THEN CAST(c.autoscale_min AS VARCHAR)
           WHEN 'autoscale.max_workers' THEN CAST(c.autoscale_max AS VARCHAR)
           WHEN 'autotermination_minutes' THEN CAST(c.autotermination_minutes AS VARCHAR)
           WHEN 'node_type_id' THEN c.node_type_id
           WHEN 'driver_node_type_id' THEN c.driver_node_type_id
           ELSE CASE WHEN starts_with(r.attribute, 'custom_tags.') THEN c.custom_tags[substr(r.attribute, 13)] END
         END AS actual
  FROM clusters c JOIN rules r USING (workspace_id)
  WHERE r.rule_type IN ('range', 'allowlist', 'fixed')
)
SELECT workspace_id, position, cluster_id, attribute, rule_type, actual FROM pairs
WHERE CASE rule_type
  WHEN 'range' THEN actual IS NOT NULL AND (TRY_CAST(actual AS DOUBLE) IS NULL
                     OR (min_value IS NOT NULL AND TRY_CAST(actual AS DOUBLE) < min_value)
                     OR (max_value IS NOT NULL AND TRY_CAST(actual AS DOUBLE) > max_value))
  WHEN 'allowlist' THEN actual IS NOT NULL AND allowed_values IS NOT NULL AND NOT list_contains(allowed_values, actual)
  ELSE actual IS DISTINCT FROM fixed_value END
"""

NONCOMPLIANT_CLUSTER_COST_SQL = f"""
WITH v AS (SELECT DISTINCT workspace_id, cluster_id, attribute FROM ({CLUSTER_RULE_VIOLATIONS_SQL})),
u AS (
  SELECT workspace_id, usage_metadata.cluster_id AS cluster_id, usage_quantity FROM billing_usage
  WHERE usage_type = 'COMPUTE'
)
SELECT v.workspace_id, v.attribute, count(DISTINCT u.cluster_id) AS clusters, count(*) AS usage_records,
       CAST(sum(CAST(u.usage_quantity AS DECIMAL(18,6))) AS DOUBLE) AS total_dbus
FROM u JOIN v ON u.workspace_id = v.workspace_id AND u.cluster_id = v.cluster_id
GROUP BY v.workspace_id, v.attribute
"""

POLICY_DEFAULT_DRIFT_SQL = f"""
WITH rules AS ({POLICY_RULES_SQL}), clusters AS ({INVENTORY_CLUSTERS_SQL}),
pairs AS (
  SELECT c.workspace_id, c.position, c.cluster_id, r.attribute, r.default_value,
         CASE r.attribute
           WHEN 'num_workers' THEN CAST(c.num_workers AS VARCHAR)
           WHEN 'autoscale.min_workers' THEN CAST(c.autoscale_min AS VARCHAR)
           WHEN 'autoscale.max_workers' THEN CAST(c.autoscale_max AS VARCHAR)
           WHEN 'autotermination_minutes' THEN CAST(c.autotermination_minutes AS VARCHAR)
           WHEN 'node_type_id' THEN c.node_type_id
           WHEN 'driver_node_type_id' THEN c.driver_node_type_id
           ELSE CASE WHEN starts_with(r.attribute, 'custom_tags.') THEN c.custom_tags[substr(r.attribute, 13)] END
         END AS actual
  FROM clusters c JOIN rules r USING (workspace_id)
  WHERE r.default_value IS NOT NULL
)
SELECT workspace_id, position, cluster_id, attribute, default_value, actual FROM pairs
WHERE actual IS NOT NULL AND actual <> default_value
"""
